"""Small daily summaries that add up to the figures of any period.

A summary holds a row count, a HyperLogLog sketch of different keys and a KLL
sketch of values. Summaries merge without their rows: a key that occurs on
several days counts once, and quantiles are those of all values together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts are off by 0.8 % in the standard case, ranks of quantiles by 0.4 %.
DISTINCT_BITS, QUANTILE_SIZE = 14, 800


def summarize(df: DataFrame, groups: list[str], key: str, value: str) -> DataFrame:
    """One summary per group: ``n``, ``keys`` (text ``key``) and ``amounts`` (double ``value``); NULLs are in ``n`` only."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(key, F.lit(DISTINCT_BITS)).alias("keys"),
        F.kll_sketch_agg_double(value, F.lit(QUANTILE_SIZE)).alias("amounts"))


def merge_summaries(summaries: DataFrame, groups: list[str], quantile: float = 0.5) -> DataFrame:
    """``n``, ``different`` keys and the ``quantile`` of each group of summaries; NULL without values."""
    merged = summaries.groupBy(*groups).agg(
        F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("different"),
        F.kll_merge_agg_double("amounts", F.lit(QUANTILE_SIZE)).alias("_amounts"))
    return merged.select(*groups, "n", "different", F.when(
        F.kll_sketch_get_n_double("_amounts") > 0, F.kll_sketch_get_quantile_double("_amounts", F.lit(quantile))).alias("quantile"))
