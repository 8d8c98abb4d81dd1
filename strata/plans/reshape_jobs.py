"""Reshaping, set-operation and profiling jobs over the bank feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import reshape as R
from strata.sources.feeds import LOAN_FEED_SCHEMA, file_day, read_table

FEED_COLUMNS = [f.name for f in LOAN_FEED_SCHEMA.fields]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def pivot_loans_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, loan counts for USD and EUR (exact text), 0 when absent."""
    return R.pivot(_t(spark, root, "loan_trx"), ["evaluationChannel"], "currencyType", ["USD", "EUR"],
                   names={"USD": "usd", "EUR": "eur"})


def unpivot_customer_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Driver measures as (field_name, value) rows keyed by date and customer."""
    return R.unpivot(_t(spark, root, "customer_drivers"), exclude=["date", "customerId"],
                     remove=["source_file", "emitted_at", "record_id"])


def union_feeds_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The three feeds unioned by name, each row tagged with its source table."""
    feeds = {n: _t(spark, root, n) for n in ("customer_cdc", "customer_drivers", "loan_trx")}
    return R.union_relations(feeds, source_column_name="source_relation")


def union_tables_by_pattern(spark: SparkSession, root: str, pattern: str = "CUSTOMER%",
                            exclude: str = "%cdc") -> DataFrame:
    """Catalog tables matching a case-insensitive pattern, minus exclusions, unioned.

    The landing tables are registered in the session catalog under their own
    names first.
    """
    for name in ("customer_cdc", "customer_drivers", "loan_trx", "roster_responses"):
        _t(spark, root, name).createOrReplaceTempView(name)
    return R.relations_by_pattern(spark, pattern, exclude, source_column_name="source_relation")


def select_all_except(spark: SparkSession, root: str) -> DataFrame:
    """Loan columns but the record id and source file, renamed l_<name>_raw."""
    return R.star(_t(spark, root, "loan_trx"), except_=["RECORD_ID", "Source_File"],
                  prefix="l_", suffix="_raw")


def blank_strings_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Customer change rows with empty strings turned into NULL."""
    return R.nullcheck_table(_t(spark, root, "customer_cdc"))


def column_value_frequencies(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The five most frequent driver categories (NULL included) with counts."""
    return R.column_values(_t(spark, root, "customer_drivers"), "category", max_records=top)


def distinct_except(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 3, 15)) -> DataFrame:
    """Distinct loan lines dated ``day`` that the file named for ``day`` does not carry."""
    loans = _t(spark, root, "loan_trx")
    a = loans.where(F.col("date") == F.lit(day)).select(*FEED_COLUMNS)
    b = loans.where(file_day() == F.lit(day)).select(*FEED_COLUMNS)
    return R.except_distinct(a, b)


def distinct_intersect(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 3, 1),
                       end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Distinct (date, customerId) pairs present in both drivers and loans in March."""
    def pairs(name):
        return (_t(spark, root, name).where(F.col("date").between(F.lit(start), F.lit(end)))
                .select("date", "customerId"))
    return R.intersect_distinct(pairs("customer_drivers"), pairs("loan_trx"))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """MD5 key of (date, customerId, paymentPeriod) for every loan line."""
    keyed = R.surrogate_key(_t(spark, root, "loan_trx"), ["date", "customerId", "paymentPeriod"],
                            name="loan_key")
    return keyed.select("record_id", "loan_key")


def exact_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of loan amounts per channel."""
    return R.percentiles(_t(spark, root, "loan_trx"), ["evaluationChannel"], "loanAmount",
                         {"p50": 0.5, "p90": 0.9})


def approximate_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of loan amounts per channel (bounded memory)."""
    return R.approximate_percentiles(_t(spark, root, "loan_trx"), ["evaluationChannel"], "loanAmount",
                                     {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of the loan feed."""
    return R.profile(_t(spark, root, "loan_trx"))
