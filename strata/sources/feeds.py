"""Feed schemas, landing-table reads and the current load of a feed.

Each bank feed arrives as one CSV per day. A loader copies every line into a
landing table and appends three columns: the file that carried the line
(``source_file``), when the loader wrote it (``emitted_at``) and a row id
(``record_id``). Files may be loaded more than once; the loader may also
re-emit a row unchanged. ``current_load`` keeps the latest load of each file,
once per record.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


LOADER_COLUMNS = ["source_file", "emitted_at", "record_id"]

# Column layout of the daily customer change file.
CUSTOMER_FEED_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

# Column layout of the daily risk-driver file.
DRIVER_FEED_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("monthly_salary", T.DoubleType()),
    T.StructField("health_score", T.IntegerType()),
    T.StructField("current_debt", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

# Column layout of the daily loan transaction file.
LOAN_FEED_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("paymentPeriod", T.IntegerType()),
    T.StructField("loanAmount", T.DoubleType()),
    T.StructField("currencyType", T.StringType()),
    T.StructField("evaluationChannel", T.StringType()),
    T.StructField("interest_rate", T.DoubleType()),
])

LOADER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("emitted_at", T.TimestampNTZType()),
    T.StructField("record_id", T.StringType()),
])

FEED_SCHEMAS = {
    "customer_cdc": CUSTOMER_FEED_SCHEMA,
    "customer_drivers": DRIVER_FEED_SCHEMA,
    "loan_trx": LOAN_FEED_SCHEMA,
}


# A file's later load starts at least a day after the earlier one, and one load
# is written within minutes, so rows within this window of a file's newest row
# belong to its latest load.
RELOAD_WINDOW_HOURS = 12


def landing_schema(feed: str) -> T.StructType:
    """Feed columns followed by the loader columns."""
    return T.StructType(list(FEED_SCHEMAS[feed].fields) + list(LOADER_SCHEMA.fields))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def file_latest_emission(landing: DataFrame) -> DataFrame:
    """Newest ``emitted_at`` per ``source_file`` (one row per file)."""
    return landing.groupBy("source_file").agg(F.max("emitted_at").alias("_file_latest"))


def current_load(landing: DataFrame, window_hours: int = RELOAD_WINDOW_HOURS) -> DataFrame:
    """Rows of each file's latest load, one row per ``record_id``.

    The per-file maximum is a partial aggregate with one row per daily file,
    so its size is bounded by the number of days the feed covers (a century
    of files is under 40,000 rows). It is broadcast instead of shuffling the
    feed by file, which would put a whole (possibly hot) file in one task.

    Rows that share a ``record_id`` are exact copies (the loader re-emits a
    row unchanged), so de-duplicating whole rows keeps one row per record.
    Grouping on every column is a hash aggregate with map-side combining,
    and because no column can be pruned from it, every consumer of the
    current load shares one exchange instead of recomputing it.
    """
    cols = landing.columns
    latest = F.broadcast(file_latest_emission(landing))
    kept = (landing.join(latest, "source_file")
            .where(F.col("emitted_at") >
                   F.col("_file_latest") - F.make_interval(hours=F.lit(window_hours)))
            .select(*cols))
    return kept.distinct()


def first_load(landing: DataFrame, window_hours: int = RELOAD_WINDOW_HOURS) -> DataFrame:
    """Rows of each file's first load (within the window of its oldest row)."""
    cols = landing.columns
    # One row per daily file: bounded by the calendar, see current_load.
    first = F.broadcast(
        landing.groupBy("source_file").agg(F.min("emitted_at").alias("_file_first")))
    return (landing.join(first, "source_file")
            .where(F.col("emitted_at") <
                   F.col("_file_first") + F.make_interval(hours=F.lit(window_hours)))
            .select(*cols))


def file_day(source_file_col: str = "source_file"):
    """The ``YYYY-MM-DD`` day in a daily file's name, as a date."""
    return F.try_to_date(F.regexp_extract(F.col(source_file_col), r"(\d{4}-\d{2}-\d{2})\.csv$", 1))


def number_loads(landing: DataFrame, window_hours: int = RELOAD_WINDOW_HOURS,
                 file_cols: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Add ``load_no`` (1, 2, ... per file in emission order) and ``load_start``.

    A load is a run of a file's rows each emitted within ``window_hours`` (at
    least one) of the previous row; ``file_cols`` identify a file (add a feed
    column to number several feeds in one pass). Rows of one hour belong
    together, so the first and last emission per file and hour tell the loads
    apart, and no task has to put a file's rows in order. The load starts form a
    small table, one row per load of a daily file, so it is broadcast; each row
    finds its load by file and emission time.
    """
    files = list(file_cols)
    hours = (landing.where(F.col("emitted_at").isNotNull()).groupBy(*files, F.date_trunc("hour", "emitted_at").alias("_hour"))
             .agg(F.min("emitted_at").alias("load_start"), F.max("emitted_at").alias("_last")))
    before = F.lag("_last").over(Window.partitionBy(*files).orderBy("_hour"))
    gap = F.col("load_start") > F.col("_before") + F.make_interval(hours=F.lit(window_hours))
    keys = [F.col(c).alias(f"_f_{c}") for c in files]
    per_file = Window.partitionBy(*[f"_f_{c}" for c in files]).orderBy("load_start")
    starts = (hours.withColumn("_before", before).where(F.col("_before").isNull() | gap).select(*keys, "load_start")
              .withColumn("load_no", F.row_number().over(per_file))
              .withColumn("_next_start", F.lead("load_start").over(per_file)))
    in_load = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in files], F.col("emitted_at") >= F.col("load_start"))
    in_load = in_load & (F.col("_next_start").isNull() | (F.col("emitted_at") < F.col("_next_start")))
    return landing.join(F.broadcast(starts), in_load).select(*landing.columns, "load_no", "load_start")
