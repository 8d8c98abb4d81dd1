"""Erase customers from every table of a warehouse, for good.

A register keeps a digest of each erased customer's id. All rows that land pass
by it, so a file that is loaded again brings nobody back. Tables are rewritten
only on days that hold an erased customer. Aggregates name no customer and stay.

The folders that held the erased rows stay on disk for running readers.
``superseded_folders`` lists them; the data is gone once these are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.tables import current_version, read_table, read_version, write_version
from strata.plans.warehouse import GOLD_ENRICHED, SILVER_CUSTOMERS, SILVER_DRIVERS, SILVER_LOANS
from strata.session import ensure_checkpoint_dir
from strata.sources.feeds import FEED_SCHEMAS

REGISTER = "audit/erased_customers"
FEED_TABLES = {feed: f"landing/{feed}" for feed in FEED_SCHEMAS}
PERSONAL_TABLES = [*FEED_TABLES.values(), SILVER_CUSTOMERS, SILVER_DRIVERS, SILVER_LOANS, GOLD_ENRICHED]


def customer_digest(customer_id: Column) -> Column:
    """Digest of an id. Surrounding spaces and case do not tell customers apart."""
    return F.sha2(F.lower(F.trim(customer_id)), 256)


def erased_digests(spark: SparkSession, warehouse: str) -> DataFrame:
    """The register, sent to the tables' rows as long as a million digests (about 100 MB) can hold it."""
    return broadcast_if_small(read_table(spark, f"{warehouse}/{REGISTER}"), 1_000_000)


def without_erased(spark: SparkSession, rows: DataFrame, warehouse: str) -> DataFrame:
    """``rows`` without those of registered customers. Rows without a customer id stay."""
    if current_version(spark, f"{warehouse}/{REGISTER}") is None:
        return rows
    register = erased_digests(spark, warehouse)
    return rows.join(register, customer_digest(rows["customerId"]) == register["digest"], "left_anti")


def land_rows(spark: SparkSession, rows: DataFrame, warehouse: str, feed: str) -> DataFrame:
    """Add loaded rows to a feed's landing table, except those of erased customers; returns the table."""
    return write_version(spark, without_erased(spark, rows, warehouse), f"{warehouse}/{FEED_TABLES[feed]}", "date", added=True,
                         gather=False)


def register_requests(spark: SparkSession, requests: DataFrame, warehouse: str) -> None:
    """Add the customers in ``requests`` (column ``customerId``) to the register, each once."""
    path = f"{warehouse}/{REGISTER}"
    asked = requests.select(customer_digest(F.col("customerId")).alias("digest")).where(F.col("digest").isNotNull()).distinct()
    if current_version(spark, path) is not None:
        asked = asked.join(read_table(spark, path), "digest", "left_anti")
    write_version(spark, asked, path, added=True)


def erase_from(spark: SparkSession, path: str, warehouse: str) -> DataFrame:
    """Take registered customers out of one table; per date, the rows erased and left.

    The first pass reads only dates and ids. The second one rewrites the days
    on which it found somebody.
    """
    version = current_version(spark, path)
    table = read_version(spark, path, version)
    register = erased_digests(spark, warehouse)
    marked = table.select("date", customer_digest(F.col("customerId")).alias("digest")).join(
        register.withColumn("erased", F.lit(1)), "digest", "left")
    report = marked.groupBy("date").agg(F.count("erased").alias("rows_erased"),
                                        F.count_if(F.col("erased").isNull()).alias("rows_left")).checkpoint()
    # Bounded by the calendar.
    days = [row.day for row in report.where("rows_erased > 0").select(F.col("date").cast("string").alias("day")).collect()]
    if days:
        touched = read_version(spark, path, version, days if version.partition_by else None)
        write_version(spark, without_erased(spark, touched, warehouse), path, version.partition_by,
                      days if version.partition_by else None, gather=False)
    return report


def erase_customers(spark: SparkSession, requests: DataFrame, warehouse: str) -> DataFrame:
    """Erase the customers in ``requests`` from all tables; per table and date, the rows erased and left.

    The register is written first. After a stop, running this again completes
    the work; its report then counts only what was still there.
    """
    ensure_checkpoint_dir(spark)
    register_requests(spark, requests, warehouse)
    reports = [erase_from(spark, f"{warehouse}/{table}", warehouse).select(F.lit(table).alias("table_name"), "*")
               for table in PERSONAL_TABLES if current_version(spark, f"{warehouse}/{table}") is not None]
    return reduce(DataFrame.unionByName, reports)
