"""Exact ranks, neighbouring rows and quantiles within groups, skew-safe.

A window partitioned by a group key sends the whole group to one task. When
one key holds a large share of the rows (a house account, a hot source file)
that task decides the job's run time and memory. The functions here rank rows
by range-partitioning on (group, order) instead, so a hot group is spread
over many tasks; each task numbers its slice locally and a small table of
per-slice counts turns local numbers into exact group ranks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.session import ensure_checkpoint_dir


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    if not keys:
        # Without keys the right side is one global aggregate row: its values
        # become scalar subqueries instead of a join.
        return left.select("*", *[right.select(c).scalar().alias(c) for c in right.columns])
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list,
                       rank_col: str = "_rank", num_slices: int | None = None) -> DataFrame:
    """Add a 1-based row number per group in ``order_cols`` order.

    Rows are range-partitioned on (group, order) and sorted in each slice; a
    checkpoint pins the slice layout so retried tasks number rows the same
    way. ``num_slices`` fixes the slice count; by default it follows the
    session's shuffle partitioning. Groups may be NULL (NULL is a group of
    its own). Ties in the order are numbered in slice order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + \
           [(_as_col(o) if not isinstance(o, str) else F.col(o).asc_nulls_last()) for o in order_cols]
    # Without an explicit count the slices follow the session's shuffle sizing
    # and adaptive execution merges small neighbours; merged slices stay
    # contiguous ranges in (group, order) order, which is all the numbering needs.
    ranged = (df.repartitionByRange(num_slices, *keys) if num_slices
              else df.repartitionByRange(*keys))
    sliced = (ranged
              .sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    chunks = (sliced.groupBy(*group_cols, "_slice")
              .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = null_safe_join(sliced, broadcast_if_small(chunks.drop("_n")), group_cols + ["_slice"])
    return (joined.withColumn(rank_col, F.col("_mid") - F.col("_first") + F.col("_before") + 1)
            .drop("_slice", "_mid", "_first", "_before"))


def with_neighbour(df: DataFrame, group_cols: list[str], order_cols: list, value_cols: list[str],
                   prefix: str = "prev_", following: bool = False) -> DataFrame:
    """Add the ``value_cols`` of the previous (or ``following``) row in order, per group.

    Rows are range-partitioned on (group, order), so a hot group is spread over
    many slices. Each slice compares its own rows; only its edge row is carried
    to the next slice. The first row of a group gets NULLs. Groups may be NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + [
        F.col(o).asc_nulls_last() if isinstance(o, str) else _as_col(o) for o in order_cols]
    # The checkpoint pins the slices, so that edges and rows agree on them.
    sliced = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    row = F.struct(F.struct(F.lit(0), *group_cols).alias("group"), F.struct(*value_cols).alias("values"))
    direction = F.desc if following else F.asc
    # One row per slice, so neither the window nor the broadcast grows with the data of a slice.
    edges = (sliced.groupBy("_slice").agg((F.min_by if following else F.max_by)(row, "_mid").alias("_edge"))
             .withColumn("_edge", F.lag("_edge").over(Window.orderBy(direction("_slice")))))
    within = Window.partitionBy("_slice").orderBy(direction("_mid"))
    near = sliced.join(F.broadcast(edges), "_slice").withColumn("_near", F.coalesce(F.lag(row).over(within), "_edge"))
    same_group = reduce(and_, [F.col(f"_near.group.{g}").eqNullSafe(F.col(g)) for g in group_cols], F.col("_near").isNotNull())
    return near.select(*df.columns, *[F.when(same_group, F.col(f"_near.values.{v}")).alias(prefix + v) for v in value_cols])


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Continuous (interpolated) quantiles of non-NULL values per group.

    For n sorted values the quantile q sits at position q*(n-1); the result
    interpolates between the two neighbouring ranks. Equal values are counted
    first, so a value that fills a group costs one row. The counted values are
    range-partitioned; row counts per slice tell which slices hold the wanted
    ranks, and only those are put in order. Groups with no non-NULL value get
    NULL.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    sliced = (values.repartitionByRange(*[F.col(c).asc_nulls_last() for c in [*group_cols, "_v"]])
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    group = Window.partitionBy(*group_cols)
    slices = (sliced.groupBy(*group_cols, "_slice").agg(F.sum("_n").alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(group.orderBy("_slice")) - F.col("_rows"))
              .withColumn("_cnt", F.sum("_rows").over(group)))
    position = {name: F.lit(q) * (F.col("_cnt") - 1) for name, q in quantiles.items()}
    ranks = F.array(*[rounded(p).cast("bigint") + 1 for p in position.values() for rounded in (F.floor, F.ceil)])
    wanted = slices.where(F.exists(ranks, lambda r: (r > F.col("_before")) & (r <= F.col("_before") + F.col("_rows"))))
    in_slice = Window.partitionBy(*group_cols, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ordered = (null_safe_join(sliced, wanted.drop("_rows"), [*group_cols, "_slice"])
               .withColumn("_last", F.col("_before") + F.sum("_n").over(in_slice)))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_n")), F.col("_v")))

    found = []
    for name, p in position.items():
        low, high = value_at(F.floor(p) + 1), value_at(F.ceil(p) + 1)
        found.append((low + (high - low) * F.max(p - F.floor(p))).alias(name))
    return null_safe_join(df.select(*group_cols).distinct(), ordered.groupBy(*group_cols).agg(*found), group_cols, "left")
