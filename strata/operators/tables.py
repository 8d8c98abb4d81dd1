"""Parquet tables that change in one step.

Each write goes to new folders, ``<partition>/_version=<id>``. A small list in
``_versions`` names the folders that make up the table, and a change takes
effect when the next list appears under its final name. A stop before that
leaves the old table, whole; folders that no list names are never read.
Partitions that a change does not touch keep their folders.

The list also holds the schema, so types never depend on folder names or on
what the first file holds. One writer per table is assumed. Old folders stay on
disk, so that running readers can finish; they can be removed once no reader
needs them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTS, STAMP = "_versions", "_version"
# Folder name that Spark gives to NULL and to empty text.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """The folders that make up a table after its ``number``-th change."""

    number: int
    schema: T.StructType
    partition_by: str | None
    folders: tuple[str, ...]


def partition_value(folder: str) -> str | None:
    """Value of a folder's partition, as text."""
    value = unquote(folder.split("/")[0].partition("=")[2])
    return None if value == _NO_VALUE else value


def _files(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, path: str) -> Version | None:
    """What the table at ``path`` consists of; None if no write to it was ever completed."""
    lists, files = _files(spark, f"{path.rstrip('/')}/{LISTS}")
    if not files.exists(lists):
        return None
    names = [status.getPath().getName() for status in files.listStatus(lists)]
    numbers = [int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit()]
    if not numbers:
        return None
    source = files.open(_files(spark, f"{path.rstrip('/')}/{LISTS}/{max(numbers):08d}.json")[0])
    try:
        content = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()
    return Version(max(numbers), T.StructType.fromJson(content["schema"]), content["partition_by"], tuple(content["folders"]))


def publish(spark: SparkSession, path: str, version: Version) -> None:
    """Make ``version`` the current one; fails if another writer took its number."""
    lists = f"{path.rstrip('/')}/{LISTS}"
    draft, files = _files(spark, f"{lists}/.{uuid.uuid4().hex}")
    final, _ = _files(spark, f"{lists}/{version.number:08d}.json")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps({"schema": version.schema.jsonValue(), "partition_by": version.partition_by,
                                    "folders": version.folders}).encode()))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"version {version.number} of {path} was published by another writer")


def read_version(spark: SparkSession, path: str, version: Version, values: Iterable[str | None] | None = None) -> DataFrame:
    """Rows of a version, of all partitions or of those with one of ``values`` (as text)."""
    wanted = None if values is None else set(values)
    folders = [f for f in version.folders if wanted is None or partition_value(f) in wanted]
    if not folders:
        return spark.createDataFrame([], version.schema)
    stamped = T.StructType([*version.schema.fields, T.StructField(STAMP, T.StringType())])
    root = path.rstrip("/")
    return (spark.read.schema(stamped).option("basePath", root).parquet(*[f"{root}/{folder}" for folder in folders])
            .select(*version.schema.names))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as it is now."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return read_version(spark, path, version)


def write_version(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None,
                  replaced: Iterable[str | None] | None = None, figures: Mapping[str, Column] | None = None,
                  observation: Observation | None = None, added: bool = False, gather: bool = True) -> DataFrame:
    """Write ``df`` and publish it as part of the table; returns the table.

    Without ``replaced`` it becomes the whole table. Else it takes the place of
    the partitions that it has rows for and of those with a value in
    ``replaced``, and the others stay. ``df`` may read the table itself. With
    ``added`` its rows come on top of all that the table holds.

    Rows are gathered by partition before they are written. Set ``gather`` to
    False for rows that lie by partition already, as those of a daily file or of
    a partitioned table do: they are then written without a shuffle.

    ``figures`` are aggregates of the written rows, which ``observation`` has
    afterwards. They are taken in the tasks that write, so nothing is read twice
    and a repeated task counts once.
    """
    current = current_version(spark, path)
    stamp = uuid.uuid4().hex
    rows = df.withColumn(STAMP, F.lit(stamp))
    if partition_by and gather:
        # Each task writes few partitions, and adaptive execution splits a hot one over several tasks.
        rows = rows.hint("rebalance", partition_by)
    if observation:
        rows = rows.observe(observation, *[figure.alias(name) for name, figure in figures.items()])
    (rows.write.mode("append").partitionBy(*([partition_by] if partition_by else []), STAMP)
     .option("compression", "zstd").parquet(path))

    pattern, files = _files(spark, f"{path.rstrip('/')}/{'*/' if partition_by else ''}{STAMP}={stamp}")
    found = [status.getPath() for status in files.globStatus(pattern) or []]
    new = [f"{folder.getParent().getName()}/{folder.getName()}" if partition_by else folder.getName() for folder in found]
    kept = []
    if current and added:
        kept = list(current.folders)
    elif current and replaced is not None:
        gone = {partition_value(folder) for folder in new} | set(replaced)
        kept = [folder for folder in current.folders if partition_value(folder) not in gone]
    version = Version(current.number + 1 if current else 1, df.schema, partition_by, tuple(sorted([*kept, *new])))
    publish(spark, path, version)
    return read_version(spark, path, version)


def drop_partitions(spark: SparkSession, path: str, values: Iterable[str | None]) -> None:
    """Take the partitions with one of ``values`` (as text) out of the table. Their folders stay on disk."""
    current, gone = current_version(spark, path), set(values)
    kept = tuple(folder for folder in current.folders if partition_value(folder) not in gone)
    if kept != current.folders:
        publish(spark, path, Version(current.number + 1, current.schema, current.partition_by, kept))


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` that the current version no longer names, for whoever cleans up the storage."""
    version = current_version(spark, path)
    used = set(version.folders) if version else set()
    pattern, files = _files(spark, f"{path.rstrip('/')}/{'*/' if version and version.partition_by else ''}{STAMP}=*")
    found = [status.getPath() for status in files.globStatus(pattern) or []]
    names = {(f"{f.getParent().getName()}/{f.getName()}" if version and version.partition_by else f.getName()): str(f) for f in found}
    return sorted(place for name, place in names.items() if name not in used)
