"""Mix a corpus to target weights by hierarchical budgeting.

The corpus is a tree, for example domain, language, source. A token budget
flows from the root to the leaves in proportion to the weights. A child that
cannot use its share hands the rest to its siblings; only what a whole subtree
cannot use reaches the siblings of its ancestors. Each leaf then repeats its
documents for whole seeded epochs and takes a prefix of one more.

No leaf is ever sorted as a whole: the prefix is located over slices of the
seeded order, and only the slice that holds its end is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import attach, checkpointed, split_words

SLICES_BITS = 14


def _weight(path: Column, weights: Mapping[tuple, float]) -> Column:
    """Weight of a node; nodes that are not named weigh 1."""
    if not weights:
        return F.lit(1.0)
    named = F.create_map(*[x for key, w in weights.items()
                           for x in (F.array(*[F.lit(k).cast("string") for k in key]), F.lit(float(w)))])
    return F.coalesce(F.element_at(named, path), F.lit(1.0))


def budget_leaves(leaves: DataFrame, depth: int, weights: Mapping[tuple, float], budget: Column,
                  max_epochs: int) -> DataFrame:
    """Token budget of every leaf.

    ``leaves`` has ``path`` (array of ``depth`` node names) and ``tokens``. A
    leaf can use its tokens ``max_epochs`` times. Siblings are filled in order
    of room per weight: those whose room is below the common level are full,
    and the others share what is left by weight.
    """
    # A branch that is left out has no room at any level, so its parent hands on no budget for it.
    open_path = reduce(and_, [_weight(F.slice("path", 1, level), weights) > 0 for level in range(1, depth + 1)])
    room = leaves.select("path", F.when(open_path, F.col("tokens") * F.lit(max_epochs)).otherwise(0).cast("double").alias("room"))
    nodes = room.agg(F.coalesce(F.sum("room"), F.lit(0.0)).alias("room"),
                     F.coalesce(F.sum(F.col("room") / max_epochs), F.lit(0.0)).alias("tokens"))
    nodes = nodes.select(F.array().cast("array<string>").alias("parent"),
                         F.least(F.col("room"), budget).alias("given"))
    for level in range(1, depth + 1):
        children = (room.groupBy(F.slice("path", 1, level).alias("path")).agg(F.sum("room").alias("room"))
                    .withColumn("parent", F.slice("path", 1, level - 1))
                    .withColumn("weight", _weight(F.col("path"), weights))
                    .join(nodes, "parent"))
        siblings = Window.partitionBy("parent")
        filled = siblings.orderBy("ratio", "path").rowsBetween(Window.unboundedPreceding, -1)
        children = (children
                    .withColumn("ratio", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0))
                    .withColumn("before", F.coalesce(F.sum("room").over(filled), F.lit(0.0)))
                    .withColumn("left", F.sum("weight").over(siblings)
                                - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
                    .withColumn("level", F.when(F.col("left") > 1e-12, (F.col("given") - F.col("before")) / F.col("left")))
                    .withColumn("full", F.coalesce(F.col("ratio") <= F.col("level"), F.lit(True)))
                    .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(siblings)))
        nodes = children.select(
            F.col("path").alias("parent"),
            F.greatest(F.lit(0.0), F.when(F.col("full"), F.col("room")).otherwise(
                F.least("room", F.col("common") * F.col("weight")))).alias("given"))
    return nodes.select(F.col("parent").alias("path"), F.col("given").alias("budget"))


def mix_to_weights(docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple, float],
                   budget_share: float = 0.5, max_epochs: int = 4, seed: int = 17,
                   text: str = "text", key: str = "doc_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of the mixed corpus: one per document and epoch that it is used in.

    ``levels`` are the columns of the tree from the top down and ``weights``
    maps node paths such as ``("web", "en")`` to weights (1 if not named, 0
    leaves a branch out). The budget is ``budget_share`` of the corpus' tokens
    (words). A leaf's prefix ends before or after the first document that does
    not fit, whichever is nearer to its budget, so that one long text does not
    leave a small leaf far below its weight. It misses by half a document at most.

    Returns ``columns`` of ``docs`` (all by default) with ``mix_path``,
    ``n_tokens`` and ``epoch`` (from 0), which replace columns of these names.
    NULL is a node of its own at every level. Rows equal in ``key`` count as
    one unit of the order, NULL keys included. Texts without words cost no
    budget; they stay where their leaf's prefix or epochs reach them.
    """
    keep = [c for c in (columns if columns is not None else docs.columns)
            if c.lower() not in ("mix_path", "n_tokens", "epoch")]
    path = F.array(*[c.cast("string") for c in levels])
    counted = docs.select(*dict.fromkeys([*keep, key]), path.alias("mix_path"),
                          F.size(split_words(F.col(text))).cast("long").alias("n_tokens"))
    sizes = checkpointed(counted.select("mix_path", key, "n_tokens"))
    leaves = checkpointed(sizes.groupBy(F.col("mix_path").alias("path")).agg(F.sum("n_tokens").alias("tokens")))
    budgets = budget_leaves(leaves, len(levels), weights, F.col("tokens") * budget_share, max_epochs)
    plan = (leaves.join(budgets, "path")
            .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                        .otherwise(0).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0), F.floor(F.col("budget") - F.col("epochs") * F.col("tokens")
                                                             + 1e-6)).cast("long"))
            .select(F.col("path").alias("mix_path"), "epochs", "rest"))

    def place(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col(key))

    # End of the prefix: first over slices of the seeded order, then inside the slice it falls into.
    placed = (attach(sizes, plan, ["mix_path"], "inner").filter(F.col("rest") > 0)
              .withColumn("place", place(F.col("epochs")))
              .withColumn("slice", F.shiftright("place", 64 - SLICES_BITS)))
    in_order = Window.partitionBy("mix_path").orderBy("slice")
    ends = (placed.groupBy("mix_path", "rest", "slice").agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("until", F.sum("tokens").over(in_order))
            .filter((F.col("until") > F.col("rest")) & (F.col("until") - F.col("tokens") <= F.col("rest")))
            .groupBy("mix_path").agg(F.min(F.struct("slice", (F.col("until") - F.col("tokens")).alias("before"))).alias("end"))
            .select("mix_path", F.col("end.slice").alias("slice"), F.col("end.before").alias("before")))
    ends = checkpointed(ends)
    inside = Window.partitionBy("mix_path").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (placed.join(ends, ["mix_path", "slice"])
            .groupBy("mix_path", "rest", "before", "place").agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("until", F.col("before") + F.sum("tokens").over(inside))
            # The second condition holds for a document that exceeds the budget by less than it would leave unused.
            .filter((F.col("until") <= F.col("rest")) | (2 * F.col("until") - F.col("tokens") < 2 * F.col("rest")))
            .groupBy("mix_path").agg(F.max("place").alias("last_place")))
    # Without a document inside the end slice the prefix stops right before that slice.
    plan = (plan.join(ends.select("mix_path", F.shiftleft(F.col("slice").cast("long"), 64 - SLICES_BITS).alias("first")),
                      "mix_path", "left")
            .join(last, "mix_path", "left")
            .select("mix_path", "epochs", "rest", "first", "last_place"))
    chosen = attach(counted, plan, ["mix_path"], "inner")
    order = place(F.col("epochs"))
    partial = (F.col("rest") > 0) & (F.col("first").isNull() | (order < F.col("first"))
                                     | F.coalesce(order <= F.col("last_place"), F.lit(False)))
    times = F.col("epochs") + partial.cast("int")
    return (chosen.withColumn("_times", times).filter("_times > 0")
            .select(*keep, "mix_path", "n_tokens",
                    F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch")))
