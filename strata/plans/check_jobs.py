"""Data-quality jobs over the landing tables.

Each job applies one check of :mod:`strata.operators.checks` to a feed with
the bank's parameters and returns the violations (or one status row per
column or table). Jobs read the raw landing tables unless they say they use
the current load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import checks as C
from strata.operators.suite import Check, run_checks
from strata.sources.feeds import current_load, file_day, first_load, read_table

CHANNELS = ["ONLINE", "BRANCH", "AGENT", "CALL_CENTER", "PARTNER_APP"]
# Accepted driver categories (CORPORATE is expected but absent from the feed).
CATEGORY_SET = ["RETAIL", "PREMIUM", "SME", "PRIVATE", "STUDENT", "CORPORATE"]
# Currency / channel pairs the bank books.
CURRENCY_CHANNEL_PAIRS = [("USD", "ONLINE"), ("USD", "BRANCH"), ("EUR", "ONLINE"), ("EUR", "BRANCH"),
                          ("USD", "AGENT"), ("EUR", "AGENT")]
# A well-formed e-mail address somewhere in the value.
EMAIL_PATTERN = r"[^@ ]+@[^@ ]+\.[A-Za-z]+"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- strings

def value_length_check(spark: SparkSession, root: str) -> DataFrame:
    """customerId must be 14 characters; address 5 to 200 (code points)."""
    cdc = _t(spark, root, "customer_cdc")
    ids = C.value_lengths_equal(cdc, "customerId", 14).select(
        "record_id", F.lit("customerId").alias("column_name"), F.length("customerId").alias("length"))
    addr = C.value_lengths_between(cdc, "address", 5, 200).select(
        "record_id", F.lit("address").alias("column_name"), F.length("address").alias("length"))
    return ids.unionByName(addr)


def like_pattern_check(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that start with neither CUS nor CU5 (case-sensitive)."""
    cdc = _t(spark, root, "customer_cdc")
    return C.like_pattern_list(cdc, "customerId", ["CUS%", "CU5%"], "any").select("record_id", "customerId")


def regex_check(spark: SparkSession, root: str) -> DataFrame:
    """E-mails without a well-formed address in them; NULL fails."""
    cdc = _t(spark, root, "customer_cdc")
    return C.regex_match(cdc, "email", EMAIL_PATTERN).select("record_id", "email")


def consistent_casing_check(spark: SparkSession, root: str) -> DataFrame:
    """Gender spellings that differ only by case."""
    return C.consistent_casing(_t(spark, root, "customer_cdc"), "gender")


# ---------------------------------------------------------------- aggregates

def min_max_check(spark: SparkSession, root: str) -> DataFrame:
    """Days whose lowest rate is below 5 % or whose largest loan exceeds 1,000,000."""
    loans = _t(spark, root, "loan_trx")
    per_day = loans.groupBy("date").agg(F.min("interest_rate").alias("min_rate"),
                                        F.max("loanAmount").alias("max_amount"))
    bad = (C.fails(C.between_predicate(F.col("min_rate"), min_value=0.05))
           | C.fails(C.between_predicate(F.col("max_amount"), max_value=1_000_000)))
    return per_day.where(bad)


def sum_mean_check(spark: SparkSession, root: str) -> DataFrame:
    """Categories whose mean health score is outside 300..800."""
    drivers = _t(spark, root, "customer_drivers")
    return C.mean_between(drivers, "health_score", 300, 800, group_by=["category"]).select(
        "category", F.col("expression").alias("mean_score"))


def stddev_check(spark: SparkSession, root: str) -> DataFrame:
    """Channels whose interest-rate standard deviation is outside 0.07..0.09."""
    loans = _t(spark, root, "loan_trx")
    return C.stddev_between(loans, "interest_rate", 0.07, 0.09, group_by=["evaluationChannel"]).select(
        "evaluationChannel", F.col("expression").alias("stddev_rate"))


def quantile_check(spark: SparkSession, root: str) -> DataFrame:
    """Currencies whose median loan amount is outside 5,000..10,000."""
    loans = _t(spark, root, "loan_trx")
    return C.median_between(loans, "loanAmount", 5000, 10000, group_by=["currencyType"]).select(
        "currencyType", F.col("expression").alias("median_amount"))


def distinct_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Days without exactly five channels or with a period count outside 6..7."""
    loans = _t(spark, root, "loan_trx")
    per_day = loans.groupBy("date").agg(F.count_distinct("evaluationChannel").alias("n_channels"),
                                        F.count_distinct("paymentPeriod").alias("n_periods"))
    bad = (F.col("n_channels") != 5) | C.fails(C.between_predicate(F.col("n_periods"), 6, 7))
    return per_day.where(bad)


def unique_proportion_check(spark: SparkSession, root: str) -> DataFrame:
    """Days on which fewer than 99 % of the non-NULL e-mails are distinct."""
    cdc = _t(spark, root, "customer_cdc")
    return C.proportion_unique_between(cdc, "email", 0.99, 1, group_by=["date"]).select(
        "date", F.col("expression").alias("ratio"))


def distinct_values_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Driver categories outside the accepted set, and accepted ones never seen."""
    return C.distinct_values_equal_set(_t(spark, root, "customer_drivers"), "category", CATEGORY_SET)


def expression_is_true_check(spark: SparkSession, root: str) -> DataFrame:
    """USD loans whose yearly interest (amount x rate) reaches 20,000."""
    loans = _t(spark, root, "loan_trx")
    value = F.col("loanAmount") * F.col("interest_rate")
    return (C.expression_is_true(loans, value < 20000, row_condition=F.col("currencyType") == "USD")
            .select("record_id", value.alias("expr_value")))


def expression_between_check(spark: SparkSession, root: str) -> DataFrame:
    """Days holding less than 1 % or more than 3 % of all loan lines."""
    loans = _t(spark, root, "loan_trx")
    total = loans.select(F.count(F.lit(1))).scalar()
    return C.row_count_between(loans, F.lit(0.01) * total, F.lit(0.03) * total,
                               group_by=["date"]).select("date", F.col("expression").alias("row_count"))


def most_common_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the second most frequent channel is ONLINE or BRANCH."""
    return C.most_common_value_at_rank(_t(spark, root, "loan_trx"), "evaluationChannel",
                                       ["ONLINE", "BRANCH"], 2)


def multicolumn_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Days whose salary and debt totals do not add up to the expected 0."""
    return C.multicolumn_sum_equal(_t(spark, root, "customer_drivers"),
                                   ["monthly_salary", "current_debt"], 0, group_by=["date"])


def not_null_proportion_check(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-NULL values of every driver column against 96 %."""
    return C.not_null_proportion(_t(spark, root, "customer_drivers"), at_least=0.96)


def at_least_one_and_not_constant_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the loan feed with no value, or with a single distinct value."""
    return C.at_least_one_and_not_constant(_t(spark, root, "loan_trx"))


def row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Driver files with no rows or more than 2.5 times the median file size."""
    drivers = _t(spark, root, "customer_drivers")
    per_file = drivers.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    median = per_file.select(F.percentile(F.col("row_count"), 0.5)).scalar()
    return per_file.where(C.fails(C.between_predicate(F.col("row_count"), 1, F.lit(2.5) * median)))


def group_sum_zscore_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose loan total is more than 3 deviations from the mean total."""
    return C.within_n_stdevs(_t(spark, root, "loan_trx"), "loanAmount", ["customerId"], 3).select(
        "customerId", "s", "z")


def moving_stddev_anomaly_check(spark: SparkSession, root: str,
                                as_of: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Channel-days whose log daily total jumps more than 3 moving deviations."""
    out = C.within_n_moving_stdevs(_t(spark, root, "loan_trx"), "loanAmount", "date",
                                   group_by=["evaluationChannel"], as_of=as_of)
    return out.select("evaluationChannel", F.col("period").alias("date"), "z")


# ---------------------------------------------------------------- keys and values

def unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Record ids repeated among active customer change rows."""
    cdc = _t(spark, root, "customer_cdc")
    return C.unique(cdc, "record_id", row_condition=F.col("is_active"))


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Active customers without an e-mail."""
    cdc = _t(spark, root, "customer_cdc")
    return C.not_null(cdc, "email", row_condition=F.col("is_active")).select("record_id")


def null_check(spark: SparkSession, root: str) -> DataFrame:
    """Loans without a period that nevertheless carry an amount."""
    loans = _t(spark, root, "loan_trx")
    return C.null(loans, "loanAmount", row_condition=F.col("paymentPeriod").isNull()).select(
        "record_id", "loanAmount")


def compound_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Driver rows repeating (date, customerId, source_file)."""
    return C.compound_unique(_t(spark, root, "customer_drivers"), ["date", "customerId", "source_file"])


def unique_combination_check(spark: SparkSession, root: str) -> DataFrame:
    """Loan lines repeating (date, customerId, paymentPeriod), NULLs included."""
    return C.unique_combination(_t(spark, root, "loan_trx"), ["date", "customerId", "paymentPeriod"])


def range_check(spark: SparkSession, root: str) -> DataFrame:
    """Health scores outside 100..900; NULL passes."""
    return C.between(_t(spark, root, "customer_drivers"), "health_score", 100, 900).select(
        "record_id", "health_score")


def in_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Loan currencies that are not exactly USD or EUR; NULL fails."""
    return C.in_set(_t(spark, root, "loan_trx"), "currencyType", ["USD", "EUR"]).select(
        "record_id", "currencyType")


def not_in_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Blank driver categories ('' and ' ') that occur, with their counts."""
    return C.not_accepted_values(_t(spark, root, "customer_drivers"), "category", ["", " "])


def increasing_check(spark: SparkSession, root: str) -> DataFrame:
    """Loan rows not emitted strictly after the previous row of their file."""
    loans = _t(spark, root, "loan_trx").select("source_file", "emitted_at", "record_id")
    return C.increasing(loans, "emitted_at", sort_column=["emitted_at", "record_id"],
                        group_by=["source_file"]).select("record_id")


def sequential_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Driver rows not exactly one day after the customer's previous row."""
    drivers = _t(spark, root, "customer_drivers").select("customerId", "date")
    return C.sequential_values(drivers, "date", 1, "day", group_by=["customerId"]).select(
        "customerId", "date", F.col("prev_date").alias("previous_date"))


def mutually_exclusive_ranges_check(spark: SparkSession, root: str,
                                    horizon: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Customer validity ranges that overlap, invert, leave gaps or lack bounds."""
    dates = _t(spark, root, "customer_cdc").select("customerId", "date").distinct()
    w = Window.partitionBy("customerId").orderBy("date")
    ranges = dates.select("customerId", F.col("date").alias("lower_bound"),
                          F.coalesce(F.lead("date").over(w), F.lit(horizon)).alias("upper_bound"))
    return C.mutually_exclusive_ranges(ranges, "lower_bound", "upper_bound", ["customerId"],
                                       gaps="not_allowed").select("customerId", "lower_bound", "upper_bound")


def pair_greater_check(spark: SparkSession, root: str) -> DataFrame:
    """Drivers whose yearly salary does not exceed their current debt."""
    drivers = _t(spark, root, "customer_drivers")
    a, b = F.col("monthly_salary") * 12, F.col("current_debt")
    return C.pair_greater(drivers, a, b).select("record_id", a.alias("a"), b.alias("b"))


def pair_equal_check(spark: SparkSession, root: str) -> DataFrame:
    """Loan lines whose date differs from the day of the file that carried them."""
    loans = _t(spark, root, "loan_trx")
    day = file_day()
    return C.pair_equal(loans, "date", day).select("record_id", "date", day.alias("file_day"))


def pair_in_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose (currency, channel) is not a booked pair."""
    return C.pair_in_set(_t(spark, root, "loan_trx"), "currencyType", "evaluationChannel",
                         CURRENCY_CHANNEL_PAIRS).select("record_id")


def unique_within_record_check(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose first name, last name and address are not all different."""
    return C.unique_within_record(_t(spark, root, "customer_cdc"),
                                  ["firstName", "lastName", "address"]).select("record_id")


# ---------------------------------------------------------------- across tables

def row_count_vs_other_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Days whose loan line count differs from the driver line count."""
    out = C.row_count_equal_other_table(_t(spark, root, "loan_trx"), _t(spark, root, "customer_drivers"),
                                        group_by=["date"], factor=1)
    return out.select(F.col("col_1").alias("date"), F.col("expression").cast("bigint").alias("a"),
                      F.col("compare_expression").cast("bigint").alias("b"))


def equal_rowcount_check(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the customer and driver feeds compared."""
    return C.rowcount_comparison(_t(spark, root, "customer_cdc"), _t(spark, root, "customer_drivers"))


def table_equality_check(spark: SparkSession, root: str) -> DataFrame:
    """Loan lines of each file's first load versus its current load."""
    loans = _t(spark, root, "loan_trx")
    cols = ["date", "customerId", "loanAmount"]
    return C.equality(first_load(loans).select(*cols), current_load(loans).select(*cols), parts=4096)


def cardinality_equality_check(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose driver line count differs from their loan line count."""
    return C.cardinality_equality(_t(spark, root, "customer_drivers"), "customerId",
                                  _t(spark, root, "loan_trx"), "customerId")


def orphan_keys_check(spark: SparkSession, root: str,
                      since: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """March loans whose customer id matches no active customer."""
    return C.relationships_where(_t(spark, root, "loan_trx"), "customerId",
                                 _t(spark, root, "customer_cdc"), "customerId",
                                 from_condition=F.col("date") >= F.lit(since),
                                 to_condition=F.col("is_active")).select("record_id", "customerId")


# ---------------------------------------------------------------- freshness

def recency_check(spark: SparkSession, root: str,
                  as_of: dt.datetime = dt.datetime(2024, 4, 3)) -> DataFrame:
    """Whether each feed was loaded within two days of the as-of time."""
    parts = [C.recency(_t(spark, root, name), "emitted_at", "day", 2, as_of)
             .select(F.lit(name).alias("table_name"), "latest", "passed")
             for name in ("loan_trx", "customer_drivers", "customer_cdc")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recent_data_check(spark: SparkSession, root: str,
                      as_of: dt.datetime = dt.datetime(2024, 3, 20)) -> DataFrame:
    """Whether loans were emitted within the day before the as-of time."""
    return C.recent_data(_t(spark, root, "loan_trx"), "emitted_at", "day", 1, as_of)


def grouped_recent_data_check(spark: SparkSession, root: str,
                              as_of: dt.datetime = dt.datetime(2024, 3, 31)) -> DataFrame:
    """Customers whose latest driver line is more than 14 days old."""
    return C.grouped_recent_data(_t(spark, root, "customer_drivers"), ["customerId"], "date",
                                 "day", 14, as_of)


def date_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Days without any change row of a CU5 customer."""
    return C.data_for_every_n_datepart(_t(spark, root, "customer_cdc"), "date",
                                       row_condition=F.col("customerId").startswith("CU5"))


# ---------------------------------------------------------------- schema

FEED_CONTRACT = {
    "loan_trx": {
        "contain": ["DATE", "CUSTOMERID", "PAYMENTPERIOD", "LOANAMOUNT", "CURRENCYTYPE",
                    "EVALUATIONCHANNEL", "INTEREST_RATE"],
        "position": ("CUSTOMERID", 2),
        "types": ("PAYMENTPERIOD", ["int", "bigint"]),
    },
    "customer_drivers": {"not_contain": ["EMAIL"], "count_between": (5, 8)},
    "customer_cdc": {"count_equal": 12},
}


def audit_schemas(spark: SparkSession, root: str, contract: dict | None = None) -> DataFrame:
    """Compare the feeds' columns and types with a declared contract.

    The schemas become a DataFrame of (table, ordinal, column, type); every
    rule is a join or aggregate over it, so adding tables adds rows, not code.
    """
    contract = contract or FEED_CONTRACT
    names = set(contract) | {spec["count_equal_table"] for spec in contract.values()
                             if "count_equal_table" in spec}
    tables = {name: _t(spark, root, name) for name in sorted(names)}
    cols = C.schema_table(tables).withColumn("upper_name", F.upper("column_name"))
    rules = []
    for table, spec in contract.items():
        t = cols.where(F.col("table_name") == table)
        if "contain" in spec:
            want = spark.createDataFrame([(c,) for c in spec["contain"]], "upper_name string")
            rules.append(want.join(t, "upper_name", "left_anti").select(
                F.lit(table).alias("table_name"), F.lit("expect_table_columns_to_contain_set").alias("rule"),
                F.concat(F.lit("missing column "), F.col("upper_name")).alias("detail")))
        if "not_contain" in spec:
            rules.append(t.where(F.col("upper_name").isin(spec["not_contain"])).select(
                "table_name", F.lit("expect_table_columns_to_not_contain_set").alias("rule"),
                F.concat(F.lit("forbidden column "), F.col("column_name")).alias("detail")))
        if "position" in spec:
            name, pos = spec["position"]
            found = t.where((F.col("upper_name") == name) & (F.col("ordinal") == pos))
            probe = spark.createDataFrame([(table,)], "table_name string")
            rules.append(probe.join(found, "table_name", "left_anti").select(
                "table_name", F.lit("expect_column_to_exist").alias("rule"),
                F.lit(f"{name} is not at position {pos}").alias("detail")))
        if "types" in spec:
            name, allowed = spec["types"]
            rules.append(t.where((F.col("upper_name") == name) & ~F.col("data_type").isin(allowed)).select(
                "table_name", F.lit("expect_column_values_to_be_in_type_list").alias("rule"),
                F.concat(F.col("column_name"), F.lit(" has type "), F.col("data_type")).alias("detail")))
        for key, ordered in (("match_set", False), ("match_ordered", True)):
            if key in spec:
                rules.append(C.columns_match_set(cols, table, spec[key], ordered).select(
                    "table_name",
                    F.lit("expect_table_columns_to_match_ordered_list" if ordered
                          else "expect_table_columns_to_match_set").alias("rule"),
                    F.concat_ws(" ", "column_name", "issue").alias("detail")))
        if "count_equal_table" in spec:
            other = spec["count_equal_table"]
            rules.append(C.column_count_equal_other_table(cols, table, other).select(
                F.lit(table).alias("table_name"),
                F.lit("expect_table_column_count_to_equal_other_table").alias("rule"),
                F.format_string(f"%d columns, {other} has %d", "n_a", "n_b").alias("detail")))
        counts = t.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        if "count_equal" in spec:
            rules.append(counts.where(F.col("n") != spec["count_equal"]).select(
                "table_name", F.lit("expect_table_column_count_to_equal").alias("rule"),
                F.format_string(f"%d columns, expected {spec['count_equal']}", F.col("n")).alias("detail")))
        if "count_between" in spec:
            lo, hi = spec["count_between"]
            rules.append(counts.where((F.col("n") < lo) | (F.col("n") > hi)).select(
                "table_name", F.lit("expect_table_column_count_to_be_between").alias("rule"),
                F.format_string(f"%d columns, expected {lo} to {hi}", F.col("n")).alias("detail")))
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- suite

FEED_SUITE = [
    Check("customer_cdc", "customerId", "not_null"),
    Check("customer_cdc", "record_id", "unique", severity="warn"),
    Check("customer_cdc", "email", "not_null", severity="warn", warn_if=">50"),
    Check("customer_cdc", "gender", "in_set", {"values": ["Female", "Male"]},
          warn_if=">0", error_if=">1000"),
    Check("customer_drivers", "health_score", "between", {"min_value": 0, "max_value": 950}),
    Check("customer_drivers", "monthly_salary", "between", {"min_value": 600, "max_value": 150000},
          severity="warn"),
    Check("customer_drivers", "category", "accepted_values_set", {"values": CATEGORY_SET[:5]},
          warn_if=">0", error_if=">10"),
    Check("loan_trx", "loanAmount", "between", {"min_value": 1000}, severity="warn",
          where="paymentPeriod IS NOT NULL"),
    Check("loan_trx", "interest_rate", "between", {"min_value": 0.0, "max_value": 1.0}),
    Check("loan_trx", "currencyType", "in_set", {"values": ["USD", "EUR"]}, error_if=">100"),
    Check("loan_trx", "customerId", "not_null"),
    Check("loan_trx", "paymentPeriod", "expression",
          {"expression": "paymentPeriod IN (12, 18, 24, 36, 48, 60, 72)"}, warn_if=">0", error_if=">5"),
]


def run_check_suite(spark: SparkSession, root: str, suite: list[Check] | None = None) -> DataFrame:
    """One status row per check of the feed suite, honouring severity and thresholds."""
    tables = {name: _t(spark, root, name) for name in ("customer_cdc", "customer_drivers", "loan_trx")}
    return run_checks(tables, suite or FEED_SUITE)


# Phone numbers the bank can dial, and marks of e-mail addresses that were typed by hand.
PHONE_FORMS = [r"^\([0-9]{3}\) 555-", r"^\+1 "]
EMAIL_FAULTS = [" at ", "[^ -~]"]


def regex_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Phones of no accepted form, and e-mail addresses with any forbidden mark."""
    cdc = _t(spark, root, "customer_cdc")
    phones = C.regex_list_match(cdc, "phone", PHONE_FORMS)
    emails = C.regex_list_not_match(cdc, "email", EMAIL_FAULTS, match_on="all")
    return (phones.select(F.lit("phone").alias("rule"), "record_id", F.col("phone").alias("value"))
            .unionByName(emails.select(F.lit("email").alias("rule"), "record_id", F.col("email").alias("value"))))


def distinct_count_vs_other_table_check(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of different customers in the loan and driver feeds, if they differ."""
    found = C.distinct_count_equal_other_table(_t(spark, root, "loan_trx"), _t(spark, root, "customer_drivers"),
                                               "customerId", "customerId")
    return found.select(F.col("expression").alias("a"), F.col("compare_expression").alias("b"))
