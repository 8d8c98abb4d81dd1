"""File sources and sinks: daily CSV feeds, landing tables, TSV exports, splits,
layer publishing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# CSV writers trim values by default, and escape quotes in a way that loses a value's last backslash.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

# What a quoted empty field reads as, until it becomes empty text. An unquoted one is NULL.
_EMPTY_TEXT = "\x00"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """CSV rows of the declared schema, in which ``""`` is empty text and an empty field NULL."""
    rows = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("emptyValue", _EMPTY_TEXT).options(**options).csv(path))
    return rows.select(*[F.when(F.col(f.name) == _EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, path: str, schema: T.StructType, pattern: str = "*.csv",
              line_breaks: bool = False) -> DataFrame:
    """Every CSV file of a feed folder (and its subfolders) as one table.

    Files have a header line; a UTF-8 byte-order mark and CRLF line ends are
    accepted. An empty field reads as NULL, and ``""`` as empty text. A line
    that does not fit the declared schema fails the job (no silent NULLs).

    Set ``line_breaks`` for feeds whose quoted values contain line breaks. Each
    file is then read by one task; other feeds' files are split over several.
    """
    return _read_csv(spark, path, schema, enforceSchema=False, recursiveFileLookup=True, pathGlobFilter=pattern,
                     multiLine=line_breaks)


def land(df: DataFrame, path: str) -> DataFrame:
    """Replace a landing table whole (full refresh); returns it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def land_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
              num_partitions: int = 8) -> None:
    """Replace a landing table in an external database over JDBC (full refresh).

    At most ``num_partitions`` connections write in parallel, so a large
    DataFrame does not open one connection per Spark partition.
    """
    (df.coalesce(num_partitions).write.mode("overwrite")
     .option("truncate", True)
     .jdbc(url, table, properties=properties or {}))


def write_daily_drop(df: DataFrame, root: str, day: dt.date | None = None,
                     date_col: str = "date") -> None:
    """Write a day's extract (or several days) to the raw zone as CSV.

    The output is partitioned by ``date_col`` with dynamic overwrite, so the
    written days replace their folders and every other day stays untouched.
    Each file starts with a header line.
    """
    if day is not None:
        df = df.where(F.col(date_col) == F.lit(day))
    (df.hint("rebalance", date_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True)
     .options(**_EXACT_TEXT)
     .partitionBy(date_col)
     .csv(root))


def read_daily_drops(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned CSV raw zone back with the feed schema.

    Values may contain line breaks, so one task reads each file; the writer
    splits large days into several.
    """
    return _read_csv(spark, root, schema, multiLine=True, escape='"')


# NULL in bulk-load text files, and how they write characters that would end a field or line.
TSV_NULL = "\\N"
TSV_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _tsv_field(value: Column) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, escaped in TSV_ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(TSV_NULL))


def _tsv_value(field: Column) -> Column:
    def unescape(part: Column) -> Column:
        for char, escaped in TSV_ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    # Between escaped backslashes, every other backslash starts an escape.
    parts = F.transform(F.split(field, r"\\\\", -1), unescape)
    return F.when(field != TSV_NULL, F.array_join(parts, "\\"))


def export_tsv(df: DataFrame, path: str) -> None:
    """Headerless tab-separated lines, as databases bulk-load them.

    NULL is written as ``\\N``; tabs, line breaks and backslashes inside values
    as ``\\t``, ``\\n``, ``\\r`` and ``\\\\``, so every row is one line.
    """
    df.select(F.concat_ws("\t", *[_tsv_field(F.col(c)) for c in df.columns])).write.mode("overwrite").text(path)


def reload_tsv(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Empty the target and bulk-load tab-separated lines into it by position.

    A line with more or fewer fields than the target has columns, or with a
    value of another type, fails the load.
    """
    fields = F.split("value", "\t", -1)
    fitting = F.when(F.size(fields) == len(schema), fields).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {len(schema)} fields: "), F.col("value"))))
    lines = spark.read.text(path).select(fitting.alias("fields"))
    rows = lines.select(*[_tsv_value(F.col("fields")[i]).cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def split_by_value(df: DataFrame, column: str, values: list, path: str) -> None:
    """One table per listed value, all replaced, in a single pass.

    Rows whose value is listed are written partitioned by ``column`` with a
    static overwrite, so a value that no longer has rows loses its old
    table; other values and NULL go nowhere.
    """
    (df.where(F.col(column).isin(values)).hint("rebalance", column)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(column).parquet(path))


def read_split(spark: SparkSession, path: str, schema: T.StructType, column: str, value) -> DataFrame:
    """The table of one value written by :func:`split_by_value` (empty if none)."""
    return spark.read.schema(schema).parquet(path).where(F.col(column) == F.lit(value))


def materialize(spark: SparkSession, df: DataFrame, layer: str, name: str, kind: str = "table",
                location: str | None = None) -> DataFrame:
    """Publish a result as a view or a fully rebuilt table in the layer's schema.

    ``kind='table'`` creates the schema named exactly as the layer (at
    ``location`` when it does not exist yet) and replaces the table;
    ``kind='view'`` registers a temporary view ``<layer>_<name>``.
    """
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}")
        return spark.table(f"{layer}_{name}")
    if kind != "table":
        raise ValueError("kind must be 'table' or 'view'")
    if not spark.catalog.databaseExists(layer):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}{where}")
    df.write.mode("overwrite").saveAsTable(f"{layer}.{name}")
    return spark.table(f"{layer}.{name}")
