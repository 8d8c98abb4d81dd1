"""K-means over whole-number vectors, with exact distances and exact means.

Each vector finds its nearest centroid by the threshold algorithm. Per dimension
the centroids are listed by value; from the vector's own value each list is
walked outward, one centroid at a time. A centroid that a walk reaches gets its
exact distance. One that no walk has reached yet is at least as far away as the
current steps together, so the search ends once these exceed the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components of this size still give distances that fit 64 bits, in up to 64 dimensions.
_LARGEST = 1 << 27
_FAR = 1 << 40
_ROWS = 4096


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; the smaller number wins a tie."""
    k, dims = centroids.shape
    dim = np.arange(dims)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    right = np.stack([np.searchsorted(values[:, d], points[:, d]) for d in dim], axis=1)
    left = right - 1
    label, best = np.full(len(points), k), np.full(len(points), np.iinfo(np.int64).max)
    met = np.zeros((len(points), k), bool)
    active = np.arange(len(points))
    while active.size:
        at, lo, hi = points[active], left[active], right[active]
        below = np.where(lo >= 0, at - values[np.maximum(lo, 0), dim], _FAR)
        above = np.where(hi < k, values[np.minimum(hi, k - 1), dim] - at, _FAR)
        down = below <= above
        reached = order[np.where(down, lo, hi), dim]
        new = np.zeros((active.size, k), bool)
        new[np.arange(active.size)[:, None], reached] = True
        new &= ~met[active]
        met[active] |= new
        for c in np.flatnonzero(new.any(axis=0)).tolist():
            rows = active[new[:, c]]
            distance = ((points[rows] - centroids[c]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (c < label[rows]))
            best[rows[closer]], label[rows[closer]] = distance[closer], c
        left[active], right[active] = lo - down, hi + ~down
        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        active = active[(frontier <= best[active]) & ~met[active].all(axis=1)]
    return label, best


def whole_vectors(vectors: DataFrame, scale: int, dims: int, vector: str, key: str) -> DataFrame:
    """``vec_id`` and ``point``, floor(``scale`` * x) per component, of rows with ``dims`` finite components."""
    def component(x: Column) -> Column:
        value = F.floor(F.lit(float(scale)) * x.cast("double"))
        return F.when(F.abs(value) < _LARGEST, value).otherwise(F.raise_error(F.lit("vector component too large")).cast("bigint"))

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector))
            .filter((F.size(vector) == dims) & finite).select("vec_id", F.transform(vector, component).alias("point")))


def _points(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, dims)


def cluster_sums(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster its size, total distance and component sums.

    Every task adds up its own vectors first, so only one row per cluster and
    4,096 vectors is shuffled and one per cluster reaches the driver.
    """
    dims = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _points(batches, dims):
            label, distance = nearest(rows, centroids)
            used = np.unique(label).tolist()
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array(used, pa.int32()), "n": pa.array([int((label == c).sum()) for c in used], pa.int64()),
                "distance": [sum(distance[label == c].tolist()) for c in used],
                "sums": pa.array([rows[label == c].sum(axis=0).tolist() for c in used], pa.list_(pa.int64()))},
                schema=pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("distance", pa.decimal128(38, 0)),
                                  ("sums", pa.list_(pa.int64()))]))

    parts = points.mapInArrow(add_up, "cluster int, n bigint, distance decimal(38,0), sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n"), F.sum("distance"), *[
        F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(dims)])
    return {row[0]: (row[1], int(row[2]), [int(s) for s in row[3:]]) for row in totals.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64,
                    dims: int = 64, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Cluster and squared distance of every vector, with figures of its cluster.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256. Each round assigns every vector and moves each centroid to the
    floor of its vectors' mean; empty ones stay. Then vectors are assigned once
    more. Only the centroids and their sums meet in the driver.

    Rows with another number of components, or with a NULL or non-finite one,
    are left out; components beyond 2^27 after scaling raise an error. A NULL id
    counts as an empty one. With fewer vectors than clusters there is a centroid
    per vector, and without any the result is empty. Repeated rows are vectors
    of their own. Columns: ``vec_id``, ``cluster``, ``distance``,
    ``cluster_inertia``, ``inertia``, ``centroid_sha256``.
    """
    schema = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
              "centroid_sha256 string")
    points = whole_vectors(vectors, scale, dims, vector, key)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "point").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.array([row.point for row in first], np.int64)
    for _ in range(rounds):
        for cluster, (n, _, sums) in cluster_sums(points, centroids).items():
            centroids[cluster] = [total // n for total in sums]

    inertia = {cluster: distance for cluster, (_, distance, _) in cluster_sums(points, centroids).items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _points(batches, dims):
            label, distance = nearest(rows, centroids)
            labels = label.tolist()
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(labels, pa.int32()), pa.array(distance), pa.array([inertia[c] for c in labels], pa.int64()),
                 pa.array([sum(inertia.values())] * len(labels), pa.int64()), pa.array([digests[c] for c in labels])],
                names=[part.split()[0] for part in schema.split(", ")])

    return points.mapInArrow(assign, schema)
