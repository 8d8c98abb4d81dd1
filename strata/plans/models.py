"""Bronze, silver and gold models of the bank warehouse as DataFrame transforms.

Bronze projects a landing table to the feed columns with lower-case names.
Silver applies the bank's cleaning rules for one day (or a range of days).
Gold joins a day's loans to that day's drivers and to the customer version in
force on the loan's day, and aggregates the result for Finance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = ["date", "customerid", "firstname", "lastname", "phone", "email",
                    "gender", "address", "is_active"]
DRIVER_COLUMNS = ["date", "customerid", "monthlysalary", "healthscore", "currentdebt",
                  "category", "isriskycustomer"]
LOAN_COLUMNS = ["date", "customerid", "paymentperiod", "loanamount", "currencytype",
                "evaluationchannel", "interestrate"]
ENRICHED_COLUMNS = LOAN_COLUMNS + ["gender", "monthlysalary", "healthscore", "currentdebt",
                                   "category", "isriskycustomer"]
AGG_KEYS = ["date", "paymentperiod", "evaluationchannel", "category", "currencytype", "gender"]

# Keys the silver and gold tables are upserted on.
CUSTOMER_KEY = ["customerid"]
DRIVER_KEY = ["date", "customerid"]
LOAN_KEY = ["date", "customerid", "paymentperiod"]

# Imputation rules of the risk-driver table.
DEFAULT_MONTHLY_SALARY = 1500.0
MIN_HEALTH_SCORE = 100
DEFAULT_CURRENT_DEBT = 0.0
UNCLASSIFIED_CATEGORY = "NOT-CLASSIFIED"
# Loans below the floor are booked at the floor.
LOAN_AMOUNT_FLOOR = 1000.0


def _day_filter(df: DataFrame, day: dt.date | None, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    if day is not None:
        return df.where(F.col("date") == F.lit(day))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


# ---------------------------------------------------------------- bronze

def bronze_customer_cdc(landing: DataFrame) -> DataFrame:
    """Typed view of the customer change feed: the nine feed columns."""
    return landing.select(
        F.col("date").cast("date").alias("date"),
        F.col("customerId").alias("customerid"),
        F.col("firstName").alias("firstname"),
        F.col("lastName").alias("lastname"),
        F.col("phone"),
        F.col("email"),
        F.col("gender"),
        F.col("address"),
        F.col("is_active"),
    )


def bronze_customer_drivers(landing: DataFrame) -> DataFrame:
    """Typed view of the risk-driver feed: six columns, salary as double."""
    return landing.select(
        F.col("date").cast("date").alias("date"),
        F.col("customerId").alias("customerid"),
        F.col("monthly_salary").cast("double").alias("monthly_salary"),
        F.col("health_score"),
        F.col("current_debt"),
        F.col("category"),
    )


def bronze_loan_transactions(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of the loan feed; ``interest_rate`` becomes ``interestrate``.

    ``keep`` names loader columns to carry along.
    """
    return landing.select(
        F.col("date").cast("date").alias("date"),
        F.col("customerId").alias("customerid"),
        F.col("paymentPeriod").alias("paymentperiod"),
        F.col("loanAmount").cast("double").alias("loanamount"),
        F.col("currencyType").alias("currencytype"),
        F.col("evaluationChannel").alias("evaluationchannel"),
        F.col("interest_rate").cast("double").alias("interestrate"),
        *keep,
    )


# ---------------------------------------------------------------- silver

def customer_batch(bronze: DataFrame, day: dt.date | None = None, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """The customer changes of a day (or range) in silver layout."""
    return _day_filter(bronze, day, start, end).select(*CUSTOMER_COLUMNS)


def clean_drivers(bronze: DataFrame, day: dt.date | None = None, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Risk drivers with the bank's imputation rules and the risky flag.

    The flag reads the raw score, so an imputed 100 does not hide a score that
    was below 100; a missing score is not risky.
    """
    score = F.col("health_score")
    category = F.col("category")
    return _day_filter(bronze, day, start, end).select(
        F.col("date"),
        F.col("customerid"),
        F.coalesce(F.col("monthly_salary"), F.lit(DEFAULT_MONTHLY_SALARY)).alias("monthlysalary"),
        F.when(score.isNull() | (score < MIN_HEALTH_SCORE), F.lit(MIN_HEALTH_SCORE))
         .otherwise(score).cast("int").alias("healthscore"),
        F.coalesce(F.col("current_debt").cast("double"),
                   F.lit(DEFAULT_CURRENT_DEBT)).alias("currentdebt"),
        F.when(category.isNull() | (category == F.lit("")), F.lit(UNCLASSIFIED_CATEGORY))
         .otherwise(category).alias("category"),
        F.coalesce(score < MIN_HEALTH_SCORE, F.lit(False)).alias("isriskycustomer"),
    )


def floored_amount(amount: Column) -> Column:
    """Amounts below the floor are raised to it; NULL stays NULL."""
    return F.when(amount < LOAN_AMOUNT_FLOOR, F.lit(LOAN_AMOUNT_FLOOR)).otherwise(amount)


def clean_loans(bronze: DataFrame, day: dt.date | None = None, start: dt.date | None = None,
                end: dt.date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loans with amounts below the floor raised to it; ``keep`` names further columns to carry along."""
    return _day_filter(bronze, day, start, end).select(
        "date", "customerid", "paymentperiod",
        floored_amount(F.col("loanamount")).alias("loanamount"),
        "currencytype", "evaluationchannel", "interestrate", *keep,
    )


def latest_customer_rows(customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer, all its rows of the latest change date (up to ``as_of``).

    This is the customer table after upserting every day in date order. The
    latest date is a partial aggregate per customer, joined back on
    (customerid, date); a customer with many rows never lands whole in one
    task of a window.
    """
    if as_of is not None:
        customers = customers.where(F.col("date") <= F.lit(as_of))
    latest = customers.groupBy("customerid").agg(F.max("date").alias("date"))
    return customers.join(latest, ["customerid", "date"], "left_semi").select(*customers.columns)


def drivers_with_gender(customers: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driver lines with the gender of the customer version in force that day.

    Each (customer, change date) becomes one row holding that day's genders (a
    day has one or two rows, so the list is tiny). Driver lines are unioned in,
    and an ordered window per customer carries the latest change forward. A
    customer has few driver lines a day, so the window's size is bounded by the
    calendar, not by the number of loans. A version with two rows yields two
    rows; without a version the gender is NULL.
    """
    measures = [c for c in drivers.columns if c not in ("date", "customerid")]
    versions = customers.groupBy("customerid", "date").agg(F.collect_list(F.struct("gender")).alias("_genders"))
    lines = drivers.select("customerid", "date", F.struct(*measures).alias("_line"))
    w = (Window.partitionBy("customerid").orderBy("date", F.col("_line").isNotNull())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = versions.unionByName(lines, allowMissingColumns=True).withColumn(
        "_in_force", F.last("_genders", ignorenulls=True).over(w))
    return (carried.where(F.col("_line").isNotNull())
            .select("customerid", "date", "_line.*", F.explode_outer("_in_force").alias("_version"))
            .select("customerid", "date", *measures, F.col("_version.gender").alias("gender")))


# ---------------------------------------------------------------- gold

def enrich_loans(loans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Loans paired with the same-day driver lines of their customer (inner).

    ``profiles`` are driver lines with a gender. The loans meet them in a
    single join, which adaptive execution can split for a customer with a
    large share of all loans.
    """
    d = profiles.select("date", "customerid", "gender", "monthlysalary", "healthscore", "currentdebt",
                        "category", "isriskycustomer")
    return loans.join(d, ["date", "customerid"]).select(*ENRICHED_COLUMNS)


def aggregate_loans(enriched: DataFrame) -> DataFrame:
    """Finance's daily aggregate over six keys; NULL is a group of its own."""
    return (enriched.groupBy(*AGG_KEYS).agg(
        F.sum("loanamount").alias("sum_loanamount"),
        F.avg("loanamount").alias("avg_loanamount"),
        F.sum("currentdebt").alias("sum_currentdebt"),
        F.avg("currentdebt").alias("avg_currentdebt"),
        F.max("interestrate").alias("max_interestrate"),
        F.min("interestrate").alias("min_interestrate"),
        F.avg("interestrate").alias("avg_interestrate"),
        F.avg("healthscore").alias("health_score"),
        F.avg("monthlysalary").alias("monthly_salary"),
    ))
