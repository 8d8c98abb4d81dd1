"""Null-safe arithmetic, buckets, logs and great-circle distance as Column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by the distance formula, in miles, and miles-to-km factor.
EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_add(*fields) -> Column:
    """Sum of any number of columns, NULL counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_c(f), F.lit(0)) for f in fields])


def width_bucket(expr, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket; 0 below the range, ``num_buckets + 1`` at or above its end."""
    return F.width_bucket(_c(expr), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))


def log_natural(x) -> Column:
    """Natural log; NULL for NULL or non-positive input."""
    c = _c(x)
    return F.when(c > 0, F.ln(c))


def rand(seed: int | None = None) -> Column:
    """Uniform random number in [0, 1)."""
    return F.rand(seed)


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance in miles (``mi``) or kilometres (``km``)."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    a1, o1, a2, o2 = (_c(v) for v in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin(F.radians((a2 - a1) / 2)), 2)
         + F.cos(F.radians(a1)) * F.cos(F.radians(a2)) * F.pow(F.sin(F.radians((o2 - o1) / 2)), 2))
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(h))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
