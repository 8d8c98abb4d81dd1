"""Warehouse jobs over the landing tables: bronze views, silver and gold builds.

Every job takes a Spark session and the folder holding the landing tables
(``customer_cdc``, ``customer_drivers``, ``loan_trx`` as Parquet) and returns
a DataFrame. Jobs that build tables write them under a fresh folder of the
warehouse root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import checks as C
from strata.operators.upsert import upsert
from strata.plans import models as M
from strata.plans import quarantine as Q
from strata.plans import warehouse as W
from strata.session import new_run_dir
from strata.operators.reshape import with_group_quantile
from strata.sources.feeds import current_load, file_day, number_loads, read_table as read_source

# Business calendar of the landing data and the day the single-day jobs run.
RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 3, 31)
RUN_DAY = dt.date(2024, 3, 15)
RERUN_DAY = dt.date(2024, 2, 10)
# Nights that run one by one, each at six in the morning after its day.
NIGHTS = (dt.date(2024, 3, 29), dt.date(2024, 3, 30), dt.date(2024, 3, 31))
RUN_TIME = dt.time(6)
# When the gold tables that late loads restate were built.
FIRST_BUILD = dt.datetime(2024, 3, 16, 6)


def _feed(spark: SparkSession, root: str, name: str, current: bool = True) -> DataFrame:
    df = read_source(spark, root, name)
    return current_load(df) if current else df


# ---------------------------------------------------------------- bronze

def bronze_customer_cdc(spark: SparkSession, source_root: str) -> DataFrame:
    """Typed view of the customer change landing table (every row)."""
    return M.bronze_customer_cdc(_feed(spark, source_root, "customer_cdc", current=False))


def bronze_customer_drivers(spark: SparkSession, source_root: str) -> DataFrame:
    """Typed view of the risk-driver landing table (every row)."""
    return M.bronze_customer_drivers(_feed(spark, source_root, "customer_drivers", current=False))


def bronze_loan_transactions(spark: SparkSession, source_root: str) -> DataFrame:
    """Typed view of the loan landing table (every row)."""
    return M.bronze_loan_transactions(_feed(spark, source_root, "loan_trx", current=False))


# ---------------------------------------------------------------- silver

def customer_current_state(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                           end: dt.date = RANGE_END) -> DataFrame:
    """Current-customer table after applying every day's changes in date order.

    Written to silver ``customer_information`` through the keyed upsert.
    """
    feeds = W.load_feeds(spark, source_root)
    state = M.latest_customer_rows(M.customer_batch(feeds.customers, start=start, end=end))
    wh = new_run_dir(spark, "customer_current_state")
    return upsert(spark, state, f"{wh}/{W.SILVER_CUSTOMERS}", M.CUSTOMER_KEY)


def daily_customer_drivers(spark: SparkSession, source_root: str, day: dt.date = RUN_DAY) -> DataFrame:
    """One day's risk drivers cleaned and flagged, upserted on (date, customerid)."""
    drivers = M.bronze_customer_drivers(_feed(spark, source_root, "customer_drivers"))
    wh = new_run_dir(spark, "daily_customer_drivers")
    table = upsert(spark, M.clean_drivers(drivers, day), f"{wh}/{W.SILVER_DRIVERS}",
                   M.DRIVER_KEY, partition_by="date")
    return table.where(F.col("date") == F.lit(day))


def current_drivers_by_category(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                                nights: tuple[dt.date, ...] = NIGHTS) -> DataFrame:
    """Each customer's latest risk drivers in a table split by category, after a first load and several nightly upserts.

    Segments read only their own folder. A customer who changes category leaves
    the old one, and categories without a customer of the night stay as they are.
    """
    drivers = M.bronze_customer_drivers(_feed(spark, source_root, "customer_drivers"))
    path = f"{new_run_dir(spark, 'current_drivers_by_category')}/silver/current_customer_drivers"
    loaded = M.clean_drivers(drivers, start=start, end=nights[0] - dt.timedelta(days=1))
    table = upsert(spark, M.latest_customer_rows(loaded), path, M.CUSTOMER_KEY, partition_by="category")
    for night in nights:
        table = upsert(spark, M.clean_drivers(drivers, night), path, M.CUSTOMER_KEY, partition_by="category")
    return table


def silver_loan_transactions(spark: SparkSession, source_root: str, day: dt.date = RUN_DAY) -> DataFrame:
    """One day's loans with the amount floor, upserted on the loan key."""
    loans = M.bronze_loan_transactions(_feed(spark, source_root, "loan_trx"))
    wh = new_run_dir(spark, "silver_loan_transactions")
    table = upsert(spark, M.clean_loans(loans, day), f"{wh}/{W.SILVER_LOANS}",
                   M.LOAN_KEY, partition_by="date")
    return table.where(F.col("date") == F.lit(day))


# ---------------------------------------------------------------- gold

def loans_with_drivers(spark: SparkSession, source_root: str, day: dt.date = RUN_DAY,
                       start: dt.date = RANGE_START) -> DataFrame:
    """One day's loans with same-day drivers and the gender in force that day."""
    feeds = W.load_feeds(spark, source_root)
    enriched = W.enriched_range(feeds, start, day).where(F.col("date") == F.lit(day))
    wh = new_run_dir(spark, "loans_with_drivers")
    table = upsert(spark, enriched, f"{wh}/{W.GOLD_ENRICHED}", M.LOAN_KEY, partition_by="date")
    return table.where(F.col("date") == F.lit(day))


def agg_loan_transactions(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                          end: dt.date = RANGE_END) -> DataFrame:
    """Finance's aggregate of every day's enriched loans, upserted on its six keys."""
    feeds = W.load_feeds(spark, source_root)
    agg = M.aggregate_loans(W.enriched_range(feeds, start, end))
    wh = new_run_dir(spark, "agg_loan_transactions")
    return upsert(spark, agg, f"{wh}/{W.GOLD_AGG}", M.AGG_KEYS, partition_by="date")


def warehouse_daily_run(spark: SparkSession, source_root: str, day: dt.date = RUN_DAY) -> DataFrame:
    """Run one day through bronze, silver and gold on empty targets.

    Writes all five tables, refuses drifting batches, runs the column tests
    after publishing, and returns the day's loan aggregate.
    """
    feeds = W.load_feeds(spark, source_root)
    wh = new_run_dir(spark, "warehouse_daily_run")
    out = W.run_day(spark, feeds, day, wh, check=True)
    return out["agg_loan_transactions"]


def backfill_loans_with_drivers(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                                end: dt.date = RANGE_END) -> DataFrame:
    """Gold enriched loans for a whole range in one job, equal to daily runs."""
    feeds = W.load_feeds(spark, source_root)
    wh = new_run_dir(spark, "backfill")
    return W.backfill(spark, feeds, start, end, wh, aggregates=False)["loan_transactions_w_drivers"]


def backfill_loan_aggregates(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                             end: dt.date = RANGE_END) -> DataFrame:
    """Daily aggregates for a whole range from the backfilled enriched loans."""
    feeds = W.load_feeds(spark, source_root)
    wh = new_run_dir(spark, "backfill")
    return W.backfill(spark, feeds, start, end, wh)["agg_loan_transactions"]


def rerun_past_day(spark: SparkSession, source_root: str, day: dt.date = RERUN_DAY,
                   start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """Customer table after a backfill followed by a re-run of an earlier day.

    The last run wins: customers in the re-run day's batch end with that
    day's rows even if they changed later.
    """
    feeds = W.load_feeds(spark, source_root)
    wh = new_run_dir(spark, "rerun_past_day")
    W.backfill(spark, feeds, start, end, wh)
    return W.run_day(spark, feeds, day, wh, check=False)["customer_information"]


def nightly_runs_standing_warehouse(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                                    nights: tuple[dt.date, ...] = NIGHTS, warehouse: str | None = None) -> DataFrame:
    """Enriched loans of a standing warehouse after a first load and several nightly runs.

    The first load covers every day before the first night. Each run sees only
    what had landed by then, upserts its day into the tables the run before
    left, and ends with the column tests. ``warehouse`` names the folder of the
    tables; by default a new one is taken.
    """
    wh = warehouse or new_run_dir(spark, "standing_warehouse")

    def seen_after(day: dt.date) -> W.Feeds:
        return W.load_feeds(spark, source_root, before=dt.datetime.combine(day + dt.timedelta(days=1), RUN_TIME))

    loaded = nights[0] - dt.timedelta(days=1)
    W.backfill(spark, seen_after(loaded), start, loaded, wh)
    W.warehouse_checks(spark, wh)
    for night in nights:
        W.run_day(spark, seen_after(night), night, wh)
    return W.warehouse_tables(spark, wh)["loan_transactions_w_drivers"]


def restate_gold_after_late_loads(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                                  end: dt.date = RANGE_END, built: dt.datetime = FIRST_BUILD) -> DataFrame:
    """Days whose enriched loans changed through loads that came after the gold tables were built."""
    wh = new_run_dir(spark, "restated_gold")
    W.build_gold(spark, W.load_feeds(spark, source_root, before=built), start, end, wh)
    return W.restate_gold(spark, source_root, built, start, end, wh)


def quarantine_failing_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Load all feeds into silver, hold back the rows that fail a column check, and list why."""
    return Q.load_checked(spark, source_root, new_run_dir(spark, "checked_load"))


def customer_validity_ranges(spark: SparkSession, source_root: str) -> DataFrame:
    """Validity range of each customer version: [change date, next change date).

    The window runs over distinct (customer, date) pairs only, so its size per
    customer is bounded by the calendar.
    """
    customers = M.bronze_customer_cdc(_feed(spark, source_root, "customer_cdc"))
    dates = customers.select("customerid", "date").distinct()
    w = Window.partitionBy("customerid").orderBy("date")
    ranges = dates.withColumn("valid_to", F.lead("date").over(w))
    return (customers.join(ranges, ["customerid", "date"])
            .select("customerid", F.col("date").alias("valid_from"), "valid_to", "gender", "is_active"))


def warehouse_checks(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                     end: dt.date = RANGE_END) -> DataFrame:
    """The fifteen column tests on the tables a full backfill leaves."""
    feeds = W.load_feeds(spark, source_root)
    wh = new_run_dir(spark, "warehouse_checks")
    W.backfill(spark, feeds, start, end, wh, aggregates=False)
    return W.warehouse_checks(spark, wh)


def reconcile_aggregates(spark: SparkSession, source_root: str, tolerance_percent: float = 0.001) -> DataFrame:
    """Dates whose raw loan total differs from the current-load total by > 0.1 %."""
    raw = _feed(spark, source_root, "loan_trx", current=False)
    current = current_load(raw)
    diffs = C.equal_expression(raw, F.sum("loanAmount"), current, F.sum("loanAmount"),
                               group_by=["date"], tolerance_percent=tolerance_percent)
    return diffs.select(F.col("col_1").alias("date"), F.col("expression").cast("double").alias("a"),
                        F.col("compare_expression").cast("double").alias("b"))


def loan_exposure_by_risk(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                          end: dt.date = RANGE_END) -> DataFrame:
    """Finance's risk view: per day and channel, loans of risky versus other customers.

    Counts each loan with a same-day driver line once: loan count, loan total
    and current-debt total for customers flagged risky (raw health score below
    100) and for the rest, with the risky share of the loan total. A customer
    with several driver lines on a day is risky if any of them is, and has the
    largest of their debts.
    """
    feeds = W.load_feeds(spark, source_root)
    profiles = (M.clean_drivers(feeds.drivers, start=start, end=end).groupBy("date", "customerid")
                .agg(F.bool_or("isriskycustomer").alias("isriskycustomer"), F.max("currentdebt").alias("currentdebt")))
    enriched = M.clean_loans(feeds.loans, start=start, end=end).join(profiles, ["date", "customerid"])
    risky = F.col("isriskycustomer")
    out = enriched.groupBy("date", "evaluationchannel").agg(
        F.count_if(risky).alias("risky_loans"),
        F.count_if(~risky).alias("other_loans"),
        F.sum(F.when(risky, F.col("loanamount"))).alias("risky_amount"),
        F.sum(F.when(~risky, F.col("loanamount"))).alias("other_amount"),
        F.sum(F.when(risky, F.col("currentdebt"))).alias("risky_debt"),
    )
    return out.withColumn("risky_share", F.try_divide(
        F.coalesce(F.col("risky_amount"), F.lit(0.0)),
        F.coalesce(F.col("risky_amount"), F.lit(0.0)) + F.coalesce(F.col("other_amount"), F.lit(0.0))))


def late_line_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Per feed and file day: lines, late lines and the largest lateness in days.

    A line is late when its business date is before the day of the file that
    carried it; such lines are only picked up by re-running their own date,
    so this sizes the re-runs a load needs. Counts use each feed's current load.
    """
    parts = []
    for feed in ("customer_cdc", "customer_drivers", "loan_trx"):
        rows = _feed(spark, source_root, feed).select("date", file_day().alias("file_day"))
        lateness = F.datediff(F.col("file_day"), F.col("date"))
        parts.append(rows.groupBy("file_day").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(lateness > 0).alias("late_lines"),
            F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0)).alias("max_days_late"),
        ).select(F.lit(feed).alias("feed"), "file_day", "lines", "late_lines", "max_days_late"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_history_scd2(spark: SparkSession, source_root: str) -> DataFrame:
    """Type-2 customer history: every customer version with its validity range.

    One row per current-load customer row: the version's attributes, valid
    from its change date to the customer's next change date (exclusive),
    ``is_current`` for the latest version. Gold rows of any past day can be
    rebuilt from it with an equi-join on the version in force.
    """
    customers = M.bronze_customer_cdc(_feed(spark, source_root, "customer_cdc"))
    dates = customers.select("customerid", "date").distinct()
    w = Window.partitionBy("customerid").orderBy("date")
    ranges = dates.withColumn("valid_to", F.lead("date").over(w))
    return (customers.join(ranges, ["customerid", "date"])
            .select("customerid", F.col("date").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    "firstname", "lastname", "phone", "email", "gender", "address", "is_active"))


def driver_coverage_gaps(spark: SparkSession, source_root: str, start: dt.date = RANGE_START,
                         end: dt.date = RANGE_END) -> DataFrame:
    """Loans that gold leaves out because their customer has no driver line that day.

    Per day and channel: the number and total amount of current-load loans
    with no same-day driver row (keys compared as exact text), so Finance can
    see what the inner join to the drivers drops.
    """
    feeds = W.load_feeds(spark, source_root)
    loans = M.clean_loans(feeds.loans, start=start, end=end)
    drivers = M.clean_drivers(feeds.drivers, start=start, end=end).select("date", "customerid").distinct()
    missing = loans.join(drivers, ["date", "customerid"], "left_anti")
    return missing.groupBy("date", "evaluationchannel").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loanamount").alias("amount"))


def loan_rate_outliers(spark: SparkSession, source_root: str, tolerance: float = 0.5) -> DataFrame:
    """Loan lines whose rate is far from the median rate of their period and channel.

    The median is exact (interpolated) per (paymentPeriod, evaluationChannel),
    NULL groups included, computed with the skew-safe ranking; a line is an
    outlier when its rate differs from that median by more than ``tolerance``
    times the median. Lines or groups without a rate are not flagged.
    """
    loans = _feed(spark, source_root, "loan_trx", current=False).select(
        "record_id", "paymentPeriod", "evaluationChannel", "interest_rate")
    scored = with_group_quantile(loans, ["paymentPeriod", "evaluationChannel"], "interest_rate", 0.5,
                                 "median_rate")
    deviation = F.abs(F.col("interest_rate") - F.col("median_rate"))
    return (scored.where(deviation > F.lit(tolerance) * F.col("median_rate"))
            .select("record_id", "paymentPeriod", "evaluationChannel", "interest_rate", "median_rate"))


def file_load_timeline(spark: SparkSession, source_root: str) -> DataFrame:
    """Per feed and daily file, every load: when it ran, its rows, and which is current.

    A file loaded twice shows two loads; the current one (the latest) is the
    load the warehouse reads. Rows re-emitted unchanged count in ``rows`` and
    once in ``records``. The three feeds are numbered in one pass.
    """
    cols = ["source_file", "emitted_at", "record_id"]
    rows = None
    for feed in ("customer_cdc", "customer_drivers", "loan_trx"):
        part = _feed(spark, source_root, feed, current=False).select(F.lit(feed).alias("feed"), *cols)
        rows = part if rows is None else rows.unionByName(part)
    loads = number_loads(rows, file_cols=("feed", "source_file"))
    per_load = loads.groupBy("feed", "source_file", "load_no").agg(
        F.min("emitted_at").alias("first_emitted"), F.max("emitted_at").alias("last_emitted"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("records"))
    # One row per daily file of each feed: bounded by the calendar.
    latest = per_load.groupBy("feed", "source_file").agg(F.max("load_no").alias("_last"))
    return per_load.join(F.broadcast(latest), ["feed", "source_file"]).select(
        "feed", "source_file", "load_no", "first_emitted", "last_emitted", "rows", "records",
        (F.col("load_no") == F.col("_last")).alias("is_current"))


def customer_activity_changes(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month: new customers, deactivations and reactivations.

    Each customer's versions are its distinct change days (a day with several
    rows is active if any row is active); each version is compared with the
    customer's last known state, so days without a flag change nothing. The
    window runs over distinct days per customer, so its size is bounded by the
    calendar.
    """
    customers = M.bronze_customer_cdc(_feed(spark, source_root, "customer_cdc"))
    versions = customers.groupBy("customerid", "date").agg(F.bool_or("is_active").alias("active"))
    w = Window.partitionBy("customerid").orderBy("date")
    prev = versions.withColumn("_prev", F.last("active", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "_first", F.row_number().over(w) == 1)
    month = F.trunc("date", "month").alias("month")
    return prev.groupBy(month).agg(
        F.count_if(F.col("_first")).alias("new_customers"),
        F.count_if(~F.col("_first") & F.col("_prev") & ~F.col("active")).alias("deactivated"),
        F.count_if(~F.col("_first") & ~F.col("_prev") & F.col("active")).alias("reactivated"))
