"""Borrowing of customers as it stood on a past day, for the risk and marketing models.

A model that is trained on figures from after the event looks better than it
is. Everything here therefore uses only rows dated before the day in question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.feeds import current_load, read_table

RECENT_DAYS = 30
SCORING_DAY = dt.date(2024, 2, 29)
DRIVERS = ["health_score", "current_debt", "category"]


def loan_training_features(spark: SparkSession, source_root: str, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Every loan with its customer's borrowing and risk drivers as they stood before the loan's day.

    Loans and driver lines are first reduced to one row per customer and day.
    Only these go through the window, so its size per customer is bounded by
    the calendar, however many loans an account has.
    """
    loans = current_load(read_table(spark, source_root, "loan_trx")).select("record_id", "date", "customerId", "loanAmount")
    drivers = current_load(read_table(spark, source_root, "customer_drivers"))
    borrowed = loans.groupBy("customerId", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("loanAmount", F.lit(0.0))).alias("amount"))
    known = drivers.groupBy("customerId", "date").agg(
        F.max_by(F.struct(*DRIVERS), F.struct("emitted_at", "record_id")).alias("drivers"))
    by_day = Window.partitionBy("customerId").orderBy(F.unix_date("date"))
    recent, earlier = by_day.rangeBetween(-recent_days, -1), by_day.rangeBetween(Window.unboundedPreceding, -1)
    before = (borrowed.unionByName(known, allowMissingColumns=True)
              .select("*", F.sum("n").over(recent).alias("loans_30d"), F.sum("amount").over(recent).alias("amount_30d"),
                      F.max(F.when(F.col("n").isNotNull(), F.col("date"))).over(earlier).alias("last_loan"),
                      F.last("drivers", ignorenulls=True).over(earlier).alias("before"))
              .where(F.col("n").isNotNull())
              .select("customerId", "date", "loans_30d", "amount_30d", "last_loan", "before.*"))
    return loans.join(before, ["customerId", "date"]).select(
        "record_id", "date", F.col("customerId").alias("customerid"), F.col("loanAmount").alias("loanamount"),
        F.coalesce("loans_30d", F.lit(0)).cast("bigint").alias("loans_30d"), F.coalesce("amount_30d", F.lit(0.0)).alias("amount_30d"),
        F.datediff("date", "last_loan").alias("days_since_loan"), *DRIVERS)


def customer_position(customers: DataFrame, drivers: DataFrame, loans: DataFrame, day: dt.date) -> DataFrame:
    """One row per customer known by ``day``, with figures that mean the same on any day.

    Counts are taken over fixed periods before ``day``, as an ever-growing total
    would be larger on the day of scoring than on the day of training.
    """
    def ago(column: str):
        return F.datediff(F.lit(day), column)

    def so_far(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("date") <= F.lit(day))

    order = F.struct("date", "emitted_at", "record_id")
    known = so_far(customers).groupBy("customerId").agg(F.max_by("is_active", order).alias("is_active"))
    borrowed = so_far(loans).groupBy("customerId").agg(
        F.count_if(ago("date") < 7).alias("week"), F.count_if(ago("date") < RECENT_DAYS).alias("month"),
        F.min(ago("date")).alias("since"))
    rated = so_far(drivers).groupBy("customerId").agg(
        F.count_if(ago("date") < RECENT_DAYS).alias("lines"), F.max_by("health_score", order).alias("health"))
    return (known.join(borrowed, "customerId", "left").join(rated, "customerId", "left").select(
        "customerId",
        F.coalesce(F.col("is_active").cast("double"), F.lit(0.5)).alias("active"),
        F.log1p(F.coalesce("week", F.lit(0))).alias("loans_in_week"),
        F.log1p(F.coalesce("month", F.lit(0))).alias("loans_in_month"),
        F.log1p(F.least(F.coalesce("since", F.lit(RECENT_DAYS)), F.lit(RECENT_DAYS)).cast("double")).alias("days_since_loan"),
        F.log1p(F.coalesce("lines", F.lit(0))).alias("driver_lines"),
        (F.coalesce("health", F.lit(500)) / 1000).alias("health")))


def next_month_borrowers(spark: SparkSession, source_root: str, today: dt.date = SCORING_DAY) -> DataFrame:
    """How likely each customer is to borrow in the month after ``today``, the last day of a month.

    A logistic regression learns from the month that ends today: from every
    customer's position on the day before it began, and whether a loan followed.
    It is then applied to today's positions. Later rows are never read.
    """
    customers, drivers, loans = [current_load(read_table(spark, source_root, feed)).where(F.col("date") <= F.lit(today))
                                 for feed in ("customer_cdc", "customer_drivers", "loan_trx")]
    month_before = today.replace(day=1) - dt.timedelta(days=1)
    followed = loans.where(F.col("date") > F.lit(month_before)).select("customerId", F.lit(1.0).alias("label")).distinct()
    past = (customer_position(customers, drivers, loans, month_before).join(followed, "customerId", "left")
            .fillna(0.0, ["label"]))
    now = customer_position(customers, drivers, loans, today)
    vectors = VectorAssembler(inputCols=[c for c in now.columns if c != "customerId"], outputCol="features")
    model = LogisticRegression(regParam=0.01).fit(vectors.transform(past))
    return model.transform(vectors.transform(now)).select(
        F.col("customerId").alias("customerid"), vector_to_array("probability")[1].alias("score"))
