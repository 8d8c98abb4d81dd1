"""Incremental-load jobs: keyed upsert, layer publishing, insert by period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.periods import insert_by_period
from strata.operators.upsert import upsert
from strata.plans import models as M
from strata.session import new_run_dir
from strata.sources.feeds import file_day, read_table
from strata.sources.files import materialize


def keyed_upsert(spark: SparkSession, root: str,
                 target_days: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 2, 29)),
                 batch_days: tuple[dt.date, dt.date] = (dt.date(2024, 2, 20), dt.date(2024, 3, 31))) -> DataFrame:
    """Upsert the loan lines of later files into a table built from earlier ones.

    Key (date, customerId, paymentPeriod), NULLs matching NULLs. The table is
    partitioned by date; only the dates the batch touches are rewritten.
    """
    loans = read_table(spark, root, "loan_trx")
    day = file_day()
    target_rows = loans.where(day.between(F.lit(target_days[0]), F.lit(target_days[1])))
    batch = loans.where(day.between(F.lit(batch_days[0]), F.lit(batch_days[1])))
    path = f"{new_run_dir(spark, 'keyed_upsert')}/loan_trx"
    key = ["date", "customerId", "paymentPeriod"]
    upsert(spark, target_rows, path, key, partition_by="date")
    return upsert(spark, batch, path, key, partition_by="date")


def publish_layer_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the bronze loan view as table ``bronze.raw_daily_loan_transactions``, twice.

    A full rebuild replaces the table, so the second publish leaves one copy.
    """
    bronze = M.bronze_loan_transactions(read_table(spark, root, "loan_trx"))
    location = f"{new_run_dir(spark, 'publish')}/bronze.db"
    materialize(spark, bronze, "bronze", "raw_daily_loan_transactions", "table", location)
    return materialize(spark, bronze, "bronze", "raw_daily_loan_transactions", "table", location)


def insert_by_period_loans(spark: SparkSession, root: str,
                           start: dt.datetime = dt.datetime(2024, 1, 1),
                           stop: dt.datetime = dt.datetime(2024, 4, 15)) -> DataFrame:
    """Weekly resumable append of landed loan rows by emission time."""
    target = f"{new_run_dir(spark, 'insert_by_period')}/loan_trx"
    loans = read_table(spark, root, "loan_trx")
    return insert_by_period(spark, loans, target, "emitted_at", start, stop, "week").select(*loans.columns)
