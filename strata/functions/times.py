"""Time-zone and epoch conversions as Column expressions.

Timestamps are wall-clock values without zone (``timestamp_ntz``); the
session zone is pinned to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone used when a conversion names no target zone.
DEFAULT_TARGET_TZ = "America/Los_Angeles"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def convert_timezone(column, target_tz: str | None = None, source_tz: str | None = None) -> Column:
    """Wall clock in ``source_tz`` (UTC by default) to wall clock in ``target_tz``."""
    return F.convert_timezone(F.lit(source_tz or "UTC"), F.lit(target_tz or DEFAULT_TARGET_TZ),
                              _c(column).cast("timestamp_ntz"))


_UNIT = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}


def _epoch() -> Column:
    """The epoch as a wall-clock value; arithmetic against it ignores the session time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def from_unixtimestamp(epochs, fmt: str = "seconds") -> Column:
    """Epoch seconds (or milli/microseconds) to a UTC wall-clock timestamp; fractions kept."""
    micros = F.round(_c(epochs) * F.lit(_UNIT[fmt])).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_unixtimestamp(column) -> Column:
    """UTC wall-clock timestamp to epoch seconds, fraction kept."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _c(column).cast("timestamp_ntz")) / F.lit(1_000_000.0)
