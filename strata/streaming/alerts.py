"""Alerts for loans whose risk drivers stay away, raised while the feeds land.

Finance's report drops a loan without a driver line of its customer and day. An
alert names such a loan once the driver feed has had its time, so that somebody
can ask for the missing lines before the report is read.

Rows that may still matter wait in a table beside the alerts (``<alerts>__recent``),
by day of emission, and each micro-batch joins those that it needs. So a
micro-batch may be larger than the memory of the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.tables import current_version, drop_partitions, partition_value, read_table, write_version
from strata.sources.feeds import landing_schema

WAIT_HOURS, EARLIER_DAYS = 24, 30
# How much later than newer rows a row may land.
DELAY = dt.timedelta(hours=1)
ALERT_COLUMNS = ["record_id", "date", "customerid", "loanamount", "alert_at"]


def _time(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def loans_without_drivers(loans: DataFrame, drivers: DataFrame, wait_hours: int = WAIT_HOURS,
                          earlier_days: int = EARLIER_DAYS) -> DataFrame:
    """Loan rows without a driver row of equal date and customer in the time around them.

    A driver row counts if it was emitted from ``earlier_days`` before to
    ``wait_hours`` after the loan row.
    """
    waiting = loans.select("record_id", "date", F.col("customerId").alias("customerid"), F.col("loanAmount").alias("loanamount"),
                           (F.col("emitted_at") + F.make_interval(hours=F.lit(wait_hours))).alias("alert_at"),
                           F.col("emitted_at").alias("loan_at"))
    known = drivers.select(F.col("date").alias("driver_date"), F.col("customerId").alias("driver_customer"),
                           F.col("emitted_at").alias("driver_at"))
    covers = F.expr(f"date = driver_date AND customerid = driver_customer"
                    f" AND driver_at >= loan_at - INTERVAL '{earlier_days}' DAY AND driver_at <= alert_at")
    # Copies of a row are covered alike, so only those left over need comparing.
    return waiting.join(known, covers, "left_anti").dropDuplicates(["record_id"]).select(*ALERT_COLUMNS)


def feed_stream(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """Landed files of a feed as a stream. Each run takes all new files at once, so their order does not matter."""
    return spark.readStream.schema(landing_schema(feed)).parquet(landing)


def closing_mark(spark: SparkSession, feed: str, at: Column) -> DataFrame:
    """A row that says nothing but a time: the feed has no more rows up to ``at``.

    Waiting times end only when later rows arrive. Land a mark in both feeds to
    end them while the feeds are silent.
    """
    return spark.range(1).select(*[(at if f.name == "emitted_at" else F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in landing_schema(feed)])


def judge_due_loans(spark: SparkSession, landed: DataFrame, alerts: str) -> None:
    """Keep newly landed rows of both feeds, and store alerts for the loans whose waiting time is over.

    Each time ends with a row in ``alerts`` that has no record id and says up to
    when loans were judged. It appears together with the alerts, so the same
    rows may come again without any change.
    """
    path = f"{alerts.rstrip('/')}__recent"
    recent = write_version(spark, landed.withColumn("day", F.to_date("emitted_at")), path, "day", added=True)
    newest = [row.at for row in recent.groupBy("feed").agg(F.max("emitted_at").alias("at")).collect()]
    if len(newest) < 2:
        return
    until = min(newest) - DELAY
    judged = None
    if current_version(spark, alerts) is not None:
        judged = read_table(spark, alerts).agg(F.max("alert_at")).first()[0]
    if judged is not None and until <= judged:
        return
    # Loans emitted up to ``last`` have had their time.
    wait = dt.timedelta(hours=WAIT_HOURS)
    last = until - wait
    due = recent.where((F.col("feed") == "loan_trx") & F.col("record_id").isNotNull() & (F.col("emitted_at") <= _time(last)))
    drivers = recent.where((F.col("feed") == "customer_drivers") & (F.col("emitted_at") <= _time(until)))
    if judged is not None:
        due = due.where(F.col("emitted_at") > _time(judged - wait))
        drivers = drivers.where(F.col("emitted_at") >= _time(judged - wait - dt.timedelta(days=EARLIER_DAYS)))
    found = loans_without_drivers(due, drivers)
    mark = spark.range(1).select(*[(_time(until) if f.name == "alert_at" else F.lit(None)).cast(f.dataType).alias(f.name)
                                   for f in found.schema])
    write_version(spark, found.unionAll(mark), alerts, added=True)
    # Later loans look back no further than this.
    oldest = (last - dt.timedelta(days=EARLIER_DAYS)).date().isoformat()
    days = {partition_value(folder) for folder in current_version(spark, path).folders}
    drop_partitions(spark, path, {day for day in days if day is not None and day < oldest})


def raise_alerts(spark: SparkSession, loan_landing: str, driver_landing: str, alerts: str, checkpoint: str) -> DataFrame:
    """Take up all newly landed files, store the alerts that are due and return all alerts so far.

    Run it after each landing. A stop and a restart neither lose nor repeat an
    alert: the checkpoint knows which files were taken up, and a micro-batch may
    be applied twice.
    """
    loans = feed_stream(spark, loan_landing, "loan_trx").select(
        F.lit("loan_trx").alias("feed"), "record_id", "date", "customerId", "loanAmount", "emitted_at")
    drivers = feed_stream(spark, driver_landing, "customer_drivers").select(
        F.lit("customer_drivers").alias("feed"), F.lit(None).cast("string").alias("record_id"), "date", "customerId",
        F.lit(None).cast("double").alias("loanAmount"), "emitted_at")
    query = (loans.unionAll(drivers).writeStream
             .foreachBatch(lambda landed, _epoch: judge_due_loans(spark, landed, alerts))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if current_version(spark, alerts) is None:
        return spark.createDataFrame([], "record_id string, date date, customerid string, loanamount double, alert_at timestamp_ntz")
    return read_table(spark, alerts).where(F.col("record_id").isNotNull())
