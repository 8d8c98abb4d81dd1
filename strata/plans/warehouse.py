"""Daily runs, backfills and re-runs of the layered bank warehouse.

Layout under a warehouse folder::

    silver/customer_information        unpartitioned, key customerid
    silver/daily_customer_drivers      by date, key (date, customerid)
    silver/loan_transactions           by date, key (date, customerid, paymentperiod)
    gold/loan_transactions_w_drivers   by date, key (date, customerid, paymentperiod)
    gold/agg_loan_transactions         by date, key: the six group columns
    audit/check_results                appended suite results

A daily run upserts one day's batch into each table in layer order and then
runs the warehouse's column tests. A backfill computes the tables that
running every day in order would leave, in one job per table: the customer
table keeps each customer's rows of its latest change date, and gold takes
the customer version in force on each loan's day via an as-of lookup.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.suite import Check, append_results, run_checks
from strata.operators.tables import current_version, read_table, write_version
from strata.operators.upsert import guard_schema, upsert
from strata.plans import models as M
from strata.session import ensure_checkpoint_dir
from strata.sources.feeds import DRIVER_FEED_SCHEMA, LOAN_FEED_SCHEMA, current_load, read_table as read_source

SILVER_CUSTOMERS = "silver/customer_information"
SILVER_DRIVERS = "silver/daily_customer_drivers"
SILVER_LOANS = "silver/loan_transactions"
GOLD_ENRICHED = "gold/loan_transactions_w_drivers"
GOLD_AGG = "gold/agg_loan_transactions"
CHECK_RESULTS = "audit/check_results"

# The warehouse's own column tests, as declared for the silver and gold models.
WAREHOUSE_SUITE = [
    Check("customer_information", "customerid", "unique"),
    Check("customer_information", "customerid", "not_null"),
    Check("customer_information", "firstname", "not_null"),
    Check("customer_information", "lastname", "not_null"),
    Check("daily_customer_drivers", "customerid", "unique"),
    Check("daily_customer_drivers", "customerid", "not_null"),
    Check("daily_customer_drivers", "monthlysalary", "between",
          {"min_value": 600, "max_value": 150000}),
    Check("daily_customer_drivers", "healthscore", "between",
          {"min_value": 100, "max_value": 900}),
    Check("loan_transactions", "customerid", "unique"),
    Check("loan_transactions", "customerid", "not_null"),
    Check("loan_transactions", "paymentperiod", "between", {"min_value": 12}),
    Check("loan_transactions", "loanamount", "between", {"min_value": 1000}),
    Check("loan_transactions", "interestrate", "between", {"min_value": 0.05}),
    Check("loan_transactions_w_drivers", "customerid", "unique"),
    Check("loan_transactions_w_drivers", "customerid", "not_null"),
]


@dataclass
class Feeds:
    """Bronze views over the current load of each feed."""

    customers: DataFrame
    drivers: DataFrame
    loans: DataFrame


def load_feeds(spark: SparkSession, source_root: str, before: dt.datetime | None = None) -> Feeds:
    """Bronze projections of the de-duplicated current load of every feed.

    With ``before`` they are what a run at that time (UTC) would have seen.
    """
    def current(name: str) -> DataFrame:
        rows = read_source(spark, source_root, name)
        if before is not None:
            rows = rows.where(F.col("emitted_at") < F.lit(before.isoformat(" ")).cast("timestamp_ntz"))
        return current_load(rows)

    return Feeds(
        customers=M.bronze_customer_cdc(current("customer_cdc")),
        drivers=M.bronze_customer_drivers(current("customer_drivers")),
        loans=M.bronze_loan_transactions(current("loan_trx")),
    )


def _p(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def warehouse_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The silver and gold tables of a warehouse folder, by model name."""
    return {
        "customer_information": read_table(spark, _p(warehouse, SILVER_CUSTOMERS)).select(*M.CUSTOMER_COLUMNS),
        "daily_customer_drivers": read_table(spark, _p(warehouse, SILVER_DRIVERS)).select(*M.DRIVER_COLUMNS),
        "loan_transactions": read_table(spark, _p(warehouse, SILVER_LOANS)).select(*M.LOAN_COLUMNS),
        "loan_transactions_w_drivers": read_table(spark, _p(warehouse, GOLD_ENRICHED)).select(*M.ENRICHED_COLUMNS),
    }


def warehouse_checks(spark: SparkSession, warehouse: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Run the fifteen column tests, append them to the results table, return them."""
    results = run_checks(warehouse_tables(spark, warehouse), WAREHOUSE_SUITE).select(
        "table_name", "column_name", "test", "failures", "status")
    stamp = run_at or dt.datetime.now()
    table = append_results(spark, results, _p(warehouse, CHECK_RESULTS), stamp)
    # Return this run's rows as written, so the suite is evaluated once.
    return (table.where(F.col("run_at") == F.lit(stamp).cast("timestamp_ntz"))
            .select("table_name", "column_name", "test", "failures", "status"))


def run_day(spark: SparkSession, feeds: Feeds, day: dt.date, warehouse: str,
            check: bool = True) -> dict[str, DataFrame]:
    """Run bronze -> silver -> gold for one day, upserting each table.

    Gold takes gender from the customer table as it stands after this day's
    upsert. Returns the day's rows of each table.
    """
    customer_batch = M.customer_batch(feeds.customers, day)
    driver_batch = M.clean_drivers(feeds.drivers, day)
    loan_batch = M.clean_loans(feeds.loans, day)
    # Every batch schema is checked against its existing target before the
    # first write, so a drifting feed leaves all tables of the day untouched.
    gold_batch = M.enrich_loans(loan_batch, driver_batch.join(
        customer_batch.select("customerid", "gender"), "customerid", "left"))
    for table, batch in ((SILVER_CUSTOMERS, customer_batch), (SILVER_DRIVERS, driver_batch),
                         (SILVER_LOANS, loan_batch), (GOLD_ENRICHED, gold_batch),
                         (GOLD_AGG, M.aggregate_loans(gold_batch))):
        existing = current_version(spark, _p(warehouse, table))
        if existing is not None:
            guard_schema(existing.schema, batch.schema)
    customers = upsert(spark, customer_batch, _p(warehouse, SILVER_CUSTOMERS), M.CUSTOMER_KEY)
    drivers = upsert(spark, driver_batch, _p(warehouse, SILVER_DRIVERS), M.DRIVER_KEY, partition_by="date")
    loans = upsert(spark, loan_batch, _p(warehouse, SILVER_LOANS), M.LOAN_KEY, partition_by="date")
    day_loans = loans.where(F.col("date") == F.lit(day))
    day_drivers = drivers.where(F.col("date") == F.lit(day))
    profiles = day_drivers.join(customers.select("customerid", "gender"), "customerid", "left")
    enriched = upsert(spark, M.enrich_loans(day_loans, profiles),
                      _p(warehouse, GOLD_ENRICHED), M.LOAN_KEY, partition_by="date")
    agg = upsert(spark, M.aggregate_loans(enriched.where(F.col("date") == F.lit(day))),
                 _p(warehouse, GOLD_AGG), M.AGG_KEYS, partition_by="date")
    out = {
        "customer_information": customers,
        "daily_customer_drivers": day_drivers,
        "loan_transactions": day_loans,
        "loan_transactions_w_drivers": enriched.where(F.col("date") == F.lit(day)),
        "agg_loan_transactions": agg.where(F.col("date") == F.lit(day)),
    }
    if check:
        out["checks"] = warehouse_checks(spark, warehouse)
    return out


def enriched_range(feeds: Feeds, start: dt.date, end: dt.date) -> DataFrame:
    """Gold enriched loans of every day in [start, end], as day-by-day runs leave them."""
    customers = M.customer_batch(feeds.customers, start=start, end=end)
    loans = M.clean_loans(feeds.loans, start=start, end=end)
    drivers = M.clean_drivers(feeds.drivers, start=start, end=end)
    return M.enrich_loans(loans, M.drivers_with_gender(customers, drivers))


def build_gold(spark: SparkSession, feeds: Feeds, start: dt.date, end: dt.date, warehouse: str) -> None:
    """Build the two gold tables for [start, end] straight from the feeds."""
    enriched = write_version(spark, enriched_range(feeds, start, end), _p(warehouse, GOLD_ENRICHED), partition_by="date")
    write_version(spark, M.aggregate_loans(enriched), _p(warehouse, GOLD_AGG), partition_by="date")


def daily_state(enriched: DataFrame) -> DataFrame:
    """Per day: rows, their total amount and a digest that does not depend on their order.

    Two days with equal digests hold the same rows equally often, up to a
    chance of one in 2^128. Every column's NULLs count, as hashing skips them.
    """
    columns = [F.col(c) for c in M.ENRICHED_COLUMNS]
    values = [*columns, *[c.isNull() for c in columns]]
    digests = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in (1, 2)]
    return enriched.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("loanamount", F.lit(0.0))).alias("amount"),
        F.struct(*digests).alias("digest"))


def lines_changed_since(landing: DataFrame, columns: list[str], since: dt.datetime) -> DataFrame:
    """Distinct lines that loads from ``since`` on added to a feed's current load or removed from it.

    Only files with such loads are read. ``columns`` are those that matter, so a
    file that was loaded again with the same values there changed nothing.
    """
    late = F.col("emitted_at") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    # One row per daily file, bounded by the calendar. Joined by a shuffle, each file would land whole in one task.
    files = F.broadcast(landing.where(late).select("source_file").distinct())
    rows = landing.join(files, "source_file", "left_semi")
    before, now = [current_load(part).select(*columns, F.lit(sign).alias("_sign"))
                   for part, sign in ((rows.where(~late), -1), (rows, 1))]
    return (before.unionByName(now).groupBy(*columns).agg(F.sum("_sign").alias("_more"))
            .where(F.col("_more") != 0).drop("_more"))


def days_to_restate(spark: SparkSession, source_root: str, since: dt.datetime, start: dt.date, end: dt.date) -> list[dt.date]:
    """Days in [start, end] whose enriched loans may differ through loads from ``since`` on.

    These are the days of changed loan and driver lines, and the days on which
    a customer borrowed while a version with a changed gender was in force.
    """
    def changed(name: str, columns: list[str]) -> DataFrame:
        return lines_changed_since(read_source(spark, source_root, name), columns, since).where(F.col("date").between(start, end))

    customers = M.customer_batch(M.bronze_customer_cdc(current_load(read_source(spark, source_root, "customer_cdc"))),
                                 start=start, end=end)
    versions = changed("customer_cdc", ["customerId", "date", "gender"]).select("customerid", "date").distinct()
    later = customers.select("customerid", F.col("date").alias("_later"))
    in_force = (versions.join(later, (versions["customerid"] == later["customerid"]) & (later["_later"] > versions["date"]), "left")
                .groupBy(versions["customerid"], "date").agg(F.min("_later").alias("until")).withColumnRenamed("date", "since"))
    loans = read_source(spark, source_root, "loan_trx").select(F.col("customerId").alias("customerid"), "date").distinct()
    borrowed = loans.join(in_force, "customerid").where(
        F.col("date").between(F.col("since"), F.lit(end)) & (F.col("until").isNull() | (F.col("date") < F.col("until"))))
    days = (borrowed.select("date").unionAll(changed("loan_trx", LOAN_FEED_SCHEMA.names).select("date"))
            .unionAll(changed("customer_drivers", DRIVER_FEED_SCHEMA.names).select("date")))
    # Bounded by the calendar.
    return sorted(row.date for row in days.distinct().collect())


def restate_gold(spark: SparkSession, source_root: str, built: dt.datetime, start: dt.date, end: dt.date,
                 warehouse: str) -> DataFrame:
    """Bring gold tables that were built at ``built`` up to date with later loads; only days that changed are rewritten.

    Only days that a late load can have affected are computed again. Returns one
    row per changed day: ``date``, and ``rows`` and ``amount`` before and after.
    Without new loads nothing is written.
    """
    ensure_checkpoint_dir(spark)
    suspects = days_to_restate(spark, source_root, built, start, end)
    on_suspects = F.col("date").isin(suspects)
    feeds = load_feeds(spark, source_root)
    feeds = Feeds(feeds.customers, feeds.drivers.where(on_suspects), feeds.loans.where(on_suspects))
    fresh = enriched_range(feeds, start, end).checkpoint()
    stored = read_table(spark, _p(warehouse, GOLD_ENRICHED)).where(on_suspects)
    old, new = daily_state(stored).alias("old"), daily_state(fresh).alias("new")
    changes = (old.join(new, "date", "full_outer").where(~F.col("old.digest").eqNullSafe(F.col("new.digest")))
               .select("date", *[F.coalesce(f"{side}.{c}", F.lit(0)).alias(f"{c}_{when}") for c in ("rows", "amount")
                                 for side, when in (("old", "before"), ("new", "after"))]).checkpoint())
    days = changes.select("date", "rows_after").collect()
    if days:
        changed = fresh.where(F.col("date").isin([r.date for r in days]))
        gone = [str(r.date) for r in days if not r.rows_after]
        write_version(spark, changed, _p(warehouse, GOLD_ENRICHED), "date", gone)
        write_version(spark, M.aggregate_loans(changed), _p(warehouse, GOLD_AGG), "date", gone)
    return changes


def backfill(spark: SparkSession, feeds: Feeds, start: dt.date, end: dt.date,
             warehouse: str, aggregates: bool = True) -> dict[str, DataFrame]:
    """Build every table for [start, end] on empty targets in one job per table.

    Without ``aggregates`` Finance's daily aggregate is left out.

    Equal to running each day in order: silver tables hold every day's batch
    (their keys include the date) and the customers' latest rows; gold pairs
    each loan with the customer version in force on its day.
    """
    customers = write_version(spark, M.latest_customer_rows(
        M.customer_batch(feeds.customers, start=start, end=end)), _p(warehouse, SILVER_CUSTOMERS))
    drivers = write_version(spark, M.clean_drivers(feeds.drivers, start=start, end=end),
                        _p(warehouse, SILVER_DRIVERS), partition_by="date")
    loans = write_version(spark, M.clean_loans(feeds.loans, start=start, end=end),
                      _p(warehouse, SILVER_LOANS), partition_by="date")
    history = M.customer_batch(feeds.customers, start=start, end=end)
    enriched = write_version(spark, M.enrich_loans(loans, M.drivers_with_gender(history, drivers)),
                         _p(warehouse, GOLD_ENRICHED), partition_by="date")
    out = {
        "customer_information": customers,
        "daily_customer_drivers": drivers,
        "loan_transactions": loans,
        "loan_transactions_w_drivers": enriched,
    }
    if aggregates:
        out["agg_loan_transactions"] = write_version(spark, M.aggregate_loans(enriched), _p(warehouse, GOLD_AGG), partition_by="date")
    return out
