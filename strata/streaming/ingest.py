"""Streaming ingest of loan file loads into a silver loan table.

The loader lands the loads of the daily files in a folder; a load may come in
several files, and these may arrive in different micro-batches. A load is
therefore known by its source file and emission times, not by the file it
landed in: rows of one source file belong together unless more than twelve
hours lie between them.

Each load replaces the target rows whose key it carries. The target keeps where
its rows came from, and a small log beside it (``<target>__loads``) says when
each load ran. So a later part of a load joins the earlier part instead of
replacing it, and a micro-batch can be applied twice without any change: the
stream's checkpoint and this make every load count exactly once. The log has one
folder per source file, and a micro-batch reads those of its own files and of the
rows that it may replace. So its time does not grow with the number of past loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import match_null_safe, null_safe_condition
from strata.operators.tables import current_version, read_table, read_version
from strata.operators.upsert import upsert
from strata.plans import models as M
from strata.session import ensure_checkpoint_dir
from strata.sources.feeds import RELOAD_WINDOW_HOURS

ORIGIN = ("source_file", "emitted_at", "record_id")
LOG_SCHEMA = "source_file string, first timestamp_ntz, last timestamp_ntz"


def load_stream(spark: SparkSession, landing: str, schema: T.StructType,
                max_files_per_trigger: int = 16) -> DataFrame:
    """Landed load files as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)


def emission_times(rows: DataFrame) -> DataFrame:
    """First and last emission per source file and hour: a few rows, whatever the size of a load."""
    return (rows.groupBy("source_file", F.date_trunc("hour", "emitted_at").alias("_hour"))
            .agg(F.min("emitted_at").alias("first"), F.max("emitted_at").alias("last")).drop("_hour"))


def log_folder(source_file: str = "source_file") -> Column:
    """Log folder of a source file. Two files may share one; their rows still carry the file's name."""
    return F.xxhash64(source_file)


def logged_times(spark: SparkSession, log: str, rows: DataFrame) -> DataFrame:
    """Emission times of the source files of ``rows``; a micro-batch touches as many as the calendar allows."""
    folders = [r.folder for r in rows.select(log_folder().alias("folder")).distinct().collect()]
    return spark.read.schema(LOG_SCHEMA).parquet(*[f"{log}/folder={folder}" for folder in folders])


def find_loads(times: DataFrame, window_hours: int = RELOAD_WINDOW_HOURS) -> DataFrame:
    """``source_file``, ``load_at`` and ``load_end`` of every load, from its emission times."""
    in_order = Window.partitionBy("source_file").orderBy("first", "last")
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = so_far.isNull() | (F.col("first") > so_far + F.make_interval(hours=F.lit(window_hours)))
    return (times.withColumn("_starts", starts.cast("int"))
            .withColumn("_load", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("source_file", "_load").agg(F.min("first").alias("load_at"), F.max("last").alias("load_end")).drop("_load"))


def latest_load_rows(rows: DataFrame, loads: DataFrame, key: list[str]) -> DataFrame:
    """Per key (NULL-safe), the rows of the latest load carrying it. A repeated record id counts once."""
    dated = (rows.dropDuplicates(["record_id"]).join(loads, "source_file")
             .where(F.col("emitted_at").between(F.col("load_at"), F.col("load_end"))))
    latest = dated.groupBy(*key).agg(F.max("load_at").alias("_latest"))
    cond = null_safe_condition(dated, latest, key) & (dated["load_at"] == latest["_latest"])
    return dated.join(latest, cond, "left_semi").select(*rows.columns)


def apply_loan_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Upsert one micro-batch of landed loan rows into the silver loan table."""
    ensure_checkpoint_dir(spark)
    batch = batch.checkpoint()
    log = f"{target.rstrip('/')}__loads"
    if batch.isEmpty():
        return
    emission_times(batch).withColumn("folder", log_folder()).coalesce(1).write.mode("append").partitionBy("folder").parquet(log)
    rows = M.clean_loans(M.bronze_loan_transactions(batch, ORIGIN), keep=ORIGIN)
    current = current_version(spark, target)
    if current is not None:
        # Business dates of the batch, perhaps with NULL: bounded by the calendar.
        days = [r.day for r in rows.select(F.col("date").cast("string").alias("day")).distinct().collect()]
        stored = read_version(spark, target, current, days)
        rows = rows.unionByName(match_null_safe(stored, rows, M.LOAN_KEY, "left_semi"))
    rows = rows.checkpoint()
    kept = latest_load_rows(rows, find_loads(logged_times(spark, log, rows)), M.LOAN_KEY)
    upsert(spark, kept.checkpoint(), target, M.LOAN_KEY, partition_by="date")


def ingest_loan_loads(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      schema: T.StructType, max_files_per_trigger: int = 16) -> DataFrame:
    """Process every landed load not yet committed, then stop; return the table.

    Safe to run repeatedly: the checkpoint skips committed files.
    """
    query = (load_stream(spark, landing, schema, max_files_per_trigger)
             .writeStream
             .foreachBatch(lambda df, _epoch: apply_loan_batch(spark, df, target))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_table(spark, target).select(*M.LOAN_COLUMNS)
