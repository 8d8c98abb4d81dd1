"""Reports for the bank's departments, from the current load of the feeds.

Every job takes a Spark session and the folder holding the landing tables and
returns a DataFrame. "The latest row" of a customer always means latest date,
then latest emission, then largest record id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.operators import checks as C
from strata.operators.ranking import with_neighbour
from strata.operators.summaries import merge_summaries, summarize
from strata.operators.tables import write_version
from strata.plans.models import UNCLASSIFIED_CATEGORY, clean_drivers, floored_amount
from strata.session import new_run_dir
from strata.sources.feeds import RELOAD_WINDOW_HOURS, current_load, read_table

FEEDS = ("customer_cdc", "customer_drivers", "loan_trx")
EMAIL_PATTERN = r"[^@ ]+@[^@ ]+\.[A-Za-z]+"
SNAPSHOT_DAYS = (dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31))
TREND_DAY = dt.date(2024, 3, 20)
REPORT_TIME = dt.datetime(2024, 3, 20, 5)
REPORT_ZONE = "America/Los_Angeles"
AUDITED_FIELDS = ("firstName", "lastName", "phone", "email", "gender", "address", "is_active")
FIRST_MORNING, LAST_MORNING, REPORT_HOUR = dt.date(2024, 1, 2), dt.date(2024, 4, 10), 6


def _current(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return current_load(read_table(spark, root, feed))


def _latest(columns: list[str]) -> Column:
    """The latest row's ``columns``, as an aggregate that combines on the map side."""
    return F.max_by(F.struct(*columns), F.struct("date", "emitted_at", "record_id"))


def customer_churn_by_category(spark: SparkSession, source_root: str) -> DataFrame:
    """Customer deactivations per month and risk category.

    A deactivation is an inactive row right after an active one; rows without a
    flag are passed over. The category is the one of the customer's latest
    driver line up to that day. Changes are ordered with the skew-safe rank;
    the as-of window holds one row per customer and day.
    """
    changes = (_current(spark, source_root, "customer_cdc").where(F.col("is_active").isNotNull())
               .select("customerId", "date", "emitted_at", "record_id", "is_active"))
    ordered = with_neighbour(changes, ["customerId"], ["date", "emitted_at", "record_id"], ["is_active"])
    left = (ordered.where(F.col("prev_is_active") & ~F.col("is_active"))
            .groupBy("customerId", "date").agg(F.count(F.lit(1)).alias("n")))
    category = F.when(F.coalesce("category", F.lit("")) == "", UNCLASSIFIED_CATEGORY).otherwise(F.col("category"))
    days = (_current(spark, source_root, "customer_drivers").withColumn("category", category)
            .groupBy("customerId", "date").agg(_latest(["category"])["category"].alias("category")))
    # A day's driver line comes before the day's deactivations.
    so_far = (Window.partitionBy("customerId").orderBy("date", F.col("n").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (days.unionByName(left, allowMissingColumns=True)
            .withColumn("category", F.last("category", ignorenulls=True).over(so_far))
            .where(F.col("n").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month"), "category").agg(F.sum("n").alias("deactivations")))


def _as_of(rows: DataFrame, days: tuple[dt.date, ...], columns: list[str]) -> DataFrame:
    """Per snapshot day and customer, the latest row's ``columns`` up to that day.

    Rows are first reduced to one per customer and period between snapshots,
    so only these few are copied to the later snapshots.
    """
    snapshots = F.array(*[F.lit(d) for d in days])
    reached = F.filter(snapshots, lambda d: d >= F.col("date"))
    order = F.struct("date", "emitted_at", "record_id")
    periods = (rows.withColumn("_days", reached).where(F.size("_days") > 0)
               .groupBy("customerId", "_days").agg(F.max(order).alias("_order"), F.max_by(F.struct(*columns), order).alias("_row")))
    return (periods.withColumn("snapshot_day", F.explode("_days"))
            .groupBy("snapshot_day", "customerId").agg(F.max_by("_row", "_order").alias("_row"))
            .select("snapshot_day", "customerId", "_row.*"))


def customer_monthly_snapshot(spark: SparkSession, source_root: str,
                              days: tuple[dt.date, ...] = SNAPSHOT_DAYS, recent_days: int = 30) -> DataFrame:
    """Month-end position of every customer: status, risk drivers and recent borrowing as they stood that day."""
    customers = _as_of(_current(spark, source_root, "customer_cdc"), days, ["gender", "is_active"])
    drivers = _as_of(_current(spark, source_root, "customer_drivers"), days,
                     ["date", "monthly_salary", "health_score", "current_debt", "category"])
    drivers = drivers.select("snapshot_day", F.col("customerId").alias("_id"), "date", "monthly_salary", "health_score",
                             "current_debt", "category")
    cleaned = clean_drivers(drivers.withColumn("customerid", F.struct("snapshot_day", "_id"))).select(
        F.col("customerid.snapshot_day").alias("snapshot_day"), F.col("customerid._id").alias("customerId"),
        "monthlysalary", "healthscore", "category")
    per_day = (_current(spark, source_root, "loan_trx").groupBy("customerId", "date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(floored_amount(F.col("loanAmount")), F.lit(0.0))).alias("amount")))
    recent = F.datediff("snapshot_day", "date") < recent_days
    loans = (per_day.withColumn("snapshot_day", F.explode(F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= F.col("date"))))
             .groupBy("snapshot_day", "customerId")
             .agg(F.sum(F.when(recent, F.col("n"))).alias("loans_30d"), F.sum(F.when(recent, F.col("amount"))).alias("amount_30d"),
                  F.max("date").alias("_last")))
    return (customers.join(cleaned, ["snapshot_day", "customerId"], "left").join(loans, ["snapshot_day", "customerId"], "left")
            .select("snapshot_day", F.col("customerId").alias("customerid"), "gender", "is_active", "monthlysalary", "healthscore",
                    "category", F.coalesce("loans_30d", F.lit(0)).cast("bigint").alias("loans_30d"),
                    F.coalesce("amount_30d", F.lit(0.0)).alias("amount_30d"),
                    F.datediff("snapshot_day", "_last").alias("days_since_loan")))


def marketing_contact_list(spark: SparkSession, source_root: str) -> DataFrame:
    """Active customers who can be reached by e-mail or phone, with their current risk drivers.

    Only a customer's latest row counts; an older one never supplies a value
    that the latest lacks.
    """
    phone = F.regexp_replace("phone", "[^0-9]", "")
    customers = (_current(spark, source_root, "customer_cdc").groupBy("customerId")
                 .agg(_latest(["firstName", "lastName", "email", "phone", "is_active"]).alias("c")).select("customerId", "c.*")
                 .where("is_active")
                 .withColumn("email", F.when(F.col("email").rlike(EMAIL_PATTERN), F.col("email")))
                 .withColumn("phone", F.when(phone != "", phone))
                 .where(F.col("email").isNotNull() | F.col("phone").isNotNull()))
    latest = (_current(spark, source_root, "customer_drivers").groupBy("customerId")
              .agg(_latest(["date", "monthly_salary", "health_score", "current_debt", "category"]).alias("d"))
              .select(F.col("customerId").alias("customerid"), "d.*"))
    drivers = clean_drivers(latest).select("customerid", "category", "isriskycustomer")
    return (customers.withColumnRenamed("customerId", "customerid").join(drivers, "customerid", "left")
            .select("customerid", F.col("firstName").alias("firstname"), F.col("lastName").alias("lastname"), "email", "phone",
                    "category", "isriskycustomer"))


def loan_repayment_calendar(spark: SparkSession, source_root: str) -> DataFrame:
    """Principal falling due per future month and currency, in equal monthly parts.

    Loans are added up per first month, period and currency before they are
    spread over the months, so the spread rows follow the calendar.
    """
    loans = _current(spark, source_root, "loan_trx").where(F.col("loanAmount").isNotNull() & (F.col("paymentPeriod") >= 1))
    books = (loans.groupBy(F.trunc("date", "month").alias("booked"), "paymentPeriod",
                           F.upper(F.trim("currencyType")).alias("currency"))
             .agg((F.sum(floored_amount(F.col("loanAmount"))) / F.col("paymentPeriod")).alias("part"), F.count(F.lit(1)).alias("n")))
    return (books.withColumn("k", F.explode(F.sequence(F.lit(1), "paymentPeriod")))
            .groupBy(F.add_months("booked", F.col("k")).alias("month"), "currency")
            .agg(F.sum("part").alias("due"), F.sum("n").alias("loans")))


def channel_daily_trend(spark: SparkSession, source_root: str, today: dt.date = TREND_DAY, days: int = 28,
                        average_days: int = 7) -> DataFrame:
    """Daily loans and moving average per sales channel, days without loans included."""
    loans = _current(spark, source_root, "loan_trx").where(F.col("evaluationChannel").isNotNull())
    first = F.date_sub(F.lit(today), days + average_days - 1)
    per_day = (loans.groupBy("evaluationChannel", "date")
               .agg(F.count(F.lit(1)).alias("loans"),
                    F.sum(F.coalesce(floored_amount(F.col("loanAmount")), F.lit(0.0))).alias("amount")))
    grid = per_day.select("evaluationChannel").distinct().withColumn("date", F.explode(F.sequence(first, F.lit(today))))
    window = Window.partitionBy("evaluationChannel").orderBy("date").rowsBetween(1 - average_days, 0)
    return (grid.join(per_day, ["evaluationChannel", "date"], "left").fillna({"loans": 0, "amount": 0.0})
            .withColumn("avg_amount_7d", F.sum("amount").over(window) / average_days)
            .where(F.col("date") >= F.date_sub(F.lit(today), days))
            .select(F.col("date").cast("timestamp_ntz").alias("date_day"), F.col("evaluationChannel").alias("evaluationchannel"),
                    "loans", "amount", "avg_amount_7d"))


def missed_sync_slots(spark: SparkSession, source_root: str, due_hour: int = 2, slot_hours: int = 2) -> DataFrame:
    """Nights on which no row of a feed landed in the slot of its nightly sync."""
    parts = []
    for feed in FEEDS:
        rows = read_table(spark, source_root, feed).select("emitted_at")
        first, last = (rows.select(F.date_trunc("day", edge("emitted_at")).cast("timestamp_ntz")).scalar() for edge in (F.min, F.max))
        gaps = C.data_for_every_n_datepart(rows, "emitted_at", "hour", slot_hours, test_start_date=first, test_end_date=last,
                                           exclusion_condition=F.hour("date_hour") == due_hour)
        parts.append(gaps.select(F.lit(feed).alias("feed"), F.col("date_hour").alias("slot_start")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rows_landed_by_local_period(spark: SparkSession, source_root: str, now: dt.datetime = REPORT_TIME,
                                zone: str = REPORT_ZONE) -> DataFrame:
    """Rows each feed landed today, yesterday, last week and last month, by the local calendar of ``zone``."""
    parts = []
    for feed in FEEDS:
        landed = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("emitted_at")).cast("date")
        rows = read_table(spark, source_root, feed).select("record_id", landed.alias("landed")).distinct()
        labelled = D.label_relative_periods(rows, "landed", D.today(now, zone))
        parts.append(labelled.agg(
            F.count_if(F.col("days_ago") == 0).alias("today"), F.count_if("is_yesterday").alias("yesterday"),
            F.count_if("is_last_week").alias("last_week"), F.count_if("is_last_month").alias("last_month"))
            .select(F.lit(feed).alias("feed"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def period_figures_from_daily_summaries(spark: SparkSession, source_root: str) -> DataFrame:
    """Loans, borrowers and median amount per channel and week, month and quarter, from stored daily summaries.

    The loans are read once, to store a small summary per day and channel. A day
    that is loaded again replaces only its own summaries.
    """
    loans = _current(spark, source_root, "loan_trx").select("date", "evaluationChannel", "customerId", "loanAmount")
    path = f"{new_run_dir(spark, 'daily_summaries')}/gold/loan_summaries"
    daily = write_version(spark, summarize(loans, ["date", "evaluationChannel"], "customerId", "loanAmount"), path, "date", [])
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("date", name).alias("period_start"))
                                  for name in ("week", "month", "quarter")]))
    figures = merge_summaries(daily.select("*", periods.alias("_in")).select("*", "_in.*"),
                              ["period", "period_start", "evaluationChannel"])
    return figures.select("period", "period_start", F.col("evaluationChannel").alias("evaluationchannel"), F.col("n").alias("loans"),
                          F.col("different").alias("customers"), F.col("quantile").alias("median_amount"))


def customer_field_changes(spark: SparkSession, source_root: str) -> DataFrame:
    """Every change of a single customer field, with its old and new value and the line that brought it.

    Values are compared exactly, and NULL is a value. A customer's first line changes nothing.
    """
    lines = with_neighbour(_current(spark, source_root, "customer_cdc"), ["customerId"], ["date", "emitted_at", "record_id"],
                           ["record_id", *AUDITED_FIELDS])
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"prev_{f}").cast("string").alias("old_value"),
                                F.col(f).cast("string").alias("new_value")) for f in AUDITED_FIELDS])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return (lines.where(F.col("prev_record_id").isNotNull())
            .select("record_id", "date", F.col("customerId").alias("customerid"), F.inline(changed))
            .select("record_id", "field", "date", "customerid", "old_value", "new_value"))


def monthly_loans_as_reported(spark: SparkSession, source_root: str, first: dt.date = FIRST_MORNING, last: dt.date = LAST_MORNING,
                              hour: int = REPORT_HOUR, window_hours: int = RELOAD_WINDOW_HOURS) -> DataFrame:
    """Monthly loan totals as they could be read each morning.

    A row is reported from the first morning after its emission until the first
    one that knows a later load of its file. Rows are added up per such span, so
    only these sums are copied to the mornings, never the loans.
    """
    def next_morning(emitted: Column) -> Column:
        return F.date_add((emitted - F.make_interval(hours=F.lit(hour))).cast("date"), 1)

    loans = read_table(spark, source_root, "loan_trx").select("record_id", "source_file", "emitted_at", "date", "loanAmount")
    # A file has few mornings with news: one per load.
    news = (loans.groupBy("source_file", next_morning(F.col("emitted_at")).alias("morning")).agg(F.max("emitted_at").alias("latest"))
            .groupBy("source_file").agg(F.collect_list(F.struct("morning", "latest")).alias("news")))
    replaced = F.array_min(F.transform(
        F.filter("news", lambda n: n["latest"] >= F.col("emitted_at") + F.make_interval(hours=F.lit(window_hours))),
        lambda n: n["morning"]))
    spans = (loans.distinct().join(news, "source_file")
             .select(F.greatest(next_morning(F.col("emitted_at")), F.lit(first)).alias("start"),
                     F.least(F.date_sub(replaced, 1), F.lit(last)).alias("end"), F.trunc("date", "month").alias("month"), "loanAmount")
             .where(F.col("start") <= F.col("end"))
             .groupBy("start", "end", "month")
             .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.coalesce(floored_amount(F.col("loanAmount")), F.lit(0.0))).alias("amount")))
    return (spans.withColumn("reported_on", F.explode(F.sequence("start", "end")))
            .groupBy("reported_on", "month").agg(F.sum("loans").alias("loans"), F.sum("amount").alias("amount")))
