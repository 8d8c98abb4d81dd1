"""Resumable period-by-period append (insert by period).

The target grows one period at a time: each slice is appended and committed
as its own job, so a stop between slices loses nothing committed and a later
run resumes after the target's newest timestamp. Every slice is a filtered,
distributed scan of the source (the timestamp filter reaches the Parquet
reader as a pushed predicate).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import path_exists

_PERIOD = {
    "hour": dt.timedelta(hours=1),
    "day": dt.timedelta(days=1),
    "week": dt.timedelta(weeks=1),
}


def _has_rows_or_schema(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was ever completed; a first write that was stopped leaves a folder without data files."""
    if not path_exists(spark, path):
        return False
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return False
        raise


def _advance(ts: dt.datetime, period: str, n: int) -> dt.datetime:
    """``ts`` moved by ``n`` periods; a day that the month lacks becomes its last day."""
    if period in _PERIOD:
        return ts + _PERIOD[period] * n
    months = {"month": 1, "quarter": 3, "year": 12}[period] * n
    y, m = divmod(ts.year * 12 + ts.month - 1 + months, 12)
    return ts.replace(year=y, month=m + 1, day=min(ts.day, calendar.monthrange(y, m + 1)[1]))


def period_slices(start: dt.datetime, stop: dt.datetime, period: str) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open slices (start + i*period, start + (i+1)*period] up to ``stop``."""
    slices, i = [], 0
    while True:
        lo = _advance(start, period, i)
        if lo >= stop:
            return slices
        slices.append((lo, _advance(start, period, i + 1)))
        i += 1


def insert_by_period(spark: SparkSession, source: DataFrame, target: str, timestamp_field: str,
                     start_date: dt.datetime, stop_date: dt.datetime | None = None,
                     period: str = "week", full_refresh: bool = False,
                     max_slices: int | None = None) -> DataFrame:
    """Append ``source`` rows to ``target`` one period at a time.

    The load starts after the target's newest ``timestamp_field`` (or at
    ``start_date`` for a new table or a full refresh) and stops one
    millisecond before ``stop_date`` (default: now). Rows at or before the
    start are never loaded. ``max_slices`` bounds how many slices this run
    commits (the rest is picked up by the next run). Slices without rows are
    passed over and do not count.
    """
    stop = (stop_date or dt.datetime.now()) - dt.timedelta(milliseconds=1)
    start = start_date
    fresh = full_refresh or not _has_rows_or_schema(spark, target)
    if not fresh:
        newest = spark.read.parquet(target).agg(F.max(timestamp_field)).first()[0]
        if newest is not None:
            start = newest
    ts = F.col(timestamp_field)
    done, following = 0, None
    for lo, hi in period_slices(start, stop, period):
        if max_slices is not None and done >= max_slices:
            break
        if following is None:
            following = source.where((ts > F.lit(lo)) & (ts < F.lit(stop))).agg(F.min(ts)).first()[0]
            if following is None:
                break
        if following > hi:
            continue
        piece = source.where((ts > F.lit(lo)) & (ts <= F.lit(hi)) & (ts < F.lit(stop)))
        piece.write.mode("overwrite" if fresh and not done else "append").parquet(target)
        done, following = done + 1, None
    if fresh and not done:
        source.limit(0).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
