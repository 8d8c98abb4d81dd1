"""Column-enrichment and calendar jobs over the feeds and the roster answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.functions import measures as M
from strata.functions import text as X
from strata.functions import times as TZ
from strata.functions import url as U
from strata.operators.ranking import with_neighbour
from strata.plans import calendar as CAL
from strata.sources import roster as RO
from strata.sources.feeds import read_table

# Reference day for the relative-period labels.
AS_OF = dt.date(2024, 3, 20)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _date_bounds(df: DataFrame, column: str = "date") -> tuple[dt.date | None, dt.date | None]:
    """Min and max of a column: one small aggregate, two scalars."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


# ---------------------------------------------------------------- generated tables

def integer_series(spark: SparkSession, root: str) -> DataFrame:
    """Integers 1..n, n = number of distinct loan dates."""
    n = _t(spark, root, "loan_trx").select(F.count_distinct("date")).first()[0]
    return CAL.generate_series(spark, n)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the first loan date up to, not including, the last."""
    start, end = _date_bounds(_t(spark, root, "loan_trx"))
    if start is None:
        return spark.createDataFrame([], "date_day date")
    return CAL.date_spine(spark, "day", start, end)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The 35-column calendar covering every loan date."""
    start, end = _date_bounds(_t(spark, root, "loan_trx"))
    if start is None:
        start = end = dt.date(1970, 1, 1)
        return CAL.date_dimension(spark, start, end)
    return CAL.date_dimension(spark, start, end + dt.timedelta(days=1))


def loan_days_last_month(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Loan lines of the newest loan date and each of the ``days`` before it, 0 for days without any.

    Shows at a glance on which recent days a feed brought nothing.
    """
    loans = _t(spark, root, "loan_trx")
    _, newest = _date_bounds(loans)
    if newest is None:
        return spark.createDataFrame([], "day date, loans bigint")
    calendar = CAL.base_dates(spark, n_dateparts=days, as_of=newest).select(F.col("date_day").cast("date").alias("day"))
    per_day = (loans.where(F.col("date") >= newest - dt.timedelta(days=days))
               .groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("loans")))
    return calendar.join(per_day, "day", "left").select("day", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"))


def _order_calendar(spark: SparkSession, root: str) -> DataFrame:
    start, end = _date_bounds(_t(spark, root, "orders"), "o_orderdate")
    return CAL.date_dimension(spark, start.date() if isinstance(start, dt.datetime) else start,
                              (end.date() if isinstance(end, dt.datetime) else end) + dt.timedelta(days=1))


def fiscal_year_dates(spark: SparkSession, root: str, year_end_month: int = 1) -> DataFrame:
    """52/53-week fiscal years over the order-date calendar (years end in January)."""
    return CAL.fiscal_year_dates(_order_calendar(spark, root), year_end_month=year_end_month)


def fiscal_periods(spark: SparkSession, root: str, year_end_month: int = 1) -> DataFrame:
    """4-5-4 fiscal periods over the order-date calendar."""
    return CAL.fiscal_periods(_order_calendar(spark, root), year_end_month=year_end_month)


# ---------------------------------------------------------------- dates

def add_calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of each distinct loan date."""
    days = _t(spark, root, "loan_trx").select("date").distinct()
    return D.add_calendar(days, "date")


def shift_and_diff_dates(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of each loan line in days, Sunday weeks and months; due date; load hour."""
    loans = _t(spark, root, "loan_trx")
    return loans.select(
        "record_id",
        D.datediff("date", "emitted_at", "day").alias("days_late"),
        D.datediff("date", "emitted_at", "week").alias("weeks_late"),
        D.datediff("date", "emitted_at", "month").alias("months_late"),
        D.dateadd("month", F.col("paymentPeriod"), "date").cast("date").alias("due_date"),
        D.date_trunc("hour", "emitted_at").alias("load_hour"),
    )


def label_relative_periods(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each distinct loan date tagged relative to the as-of date."""
    days = _t(spark, root, "loan_trx").select("date").distinct()
    return D.label_relative_periods(days, "date", as_of)


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    """Server epoch and request times of the squad calls in UTC and Los Angeles time."""
    calls = _t(spark, root, "roster_responses")
    epoch = TZ.to_unixtimestamp("requested_at")
    return calls.select(
        "response_id",
        TZ.from_unixtimestamp("server_epoch").alias("server_ts"),
        TZ.convert_timezone("requested_at", "America/Los_Angeles").alias("requested_local"),
        epoch.alias("requested_epoch"),
        (F.col("server_epoch") - epoch).alias("lag_seconds"),
    )


# ---------------------------------------------------------------- text, measures, urls

def clean_customer_text(spark: SparkSession, root: str) -> DataFrame:
    """Full name, e-mail domain and '@' position, phone digits, last-name length."""
    cdc = _t(spark, root, "customer_cdc")
    return cdc.select(
        "record_id",
        X.concat("firstName", F.lit(" "), "lastName").alias("full_name"),
        X.text_after("email", "@").alias("email_domain"),
        X.position("@", "email").alias("at_pos"),
        X.strip_chars("phone", "()-.+ ").alias("phone_digits"),
        X.length("lastName").alias("name_length"),
    )


def derive_loan_measures(spark: SparkSession, root: str) -> DataFrame:
    """Total cost with NULLs as 0, amount buckets of 5,000 and log amount."""
    loans = _t(spark, root, "loan_trx")
    amount = F.col("loanAmount")
    return loans.select(
        "record_id",
        M.safe_add(amount, amount * F.col("interest_rate")).cast("double").alias("total_cost"),
        M.width_bucket(amount, 0, 50000, 10).alias("amount_bucket"),
        M.log_natural(amount).alias("log_amount"),
    )


def add_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each team to the team with the next larger id.

    Coordinates are derived from the team id. The next team comes from an
    exact rank over the distinct ids (range-partitioned, not one task).
    """
    teams = _t(spark, root, "roster_responses").select("team_id").distinct()
    nxt = with_neighbour(teams, [], ["team_id"], ["team_id"]).where(F.col("prev_team_id").isNotNull())

    def lat(t):
        return F.pmod(t, F.lit(180)) - 90

    def lon(t):
        return F.pmod(t, F.lit(360)) - 180

    a, b = F.col("prev_team_id"), F.col("team_id")
    miles = M.haversine_distance(lat(a), lon(a), lat(b), lon(b), "mi")
    return nxt.select(a.alias("team_a"), b.alias("team_b"), miles.alias("distance_mi"),
                      (miles * F.lit(M.KM_PER_MILE)).alias("distance_km"))


def add_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and the v / size parameters of every distinct player photo URL."""
    photos = (RO.flatten_roster(_t(spark, root, "roster_responses"))
              .select("photo").where(F.col("photo").isNotNull()).distinct())
    return U.add_url_parts(photos, "photo", ["v", "size"])
