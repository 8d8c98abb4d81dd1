"""SimHash near-duplicates, linked through sharded BK-trees.

Every text gets a 64-bit fingerprint whose bits are majority votes of its word
shingles. Fingerprints within a small Hamming distance are linked, and linked
texts form components.

Equal fingerprints are merged before anything else, so thousands of copies cost
one row. The 64 bits are cut into eight blocks; two fingerprints that differ in
at most two bits agree in six blocks, and meet in the shard of those six. All
members of a shard share 48 bits, so it never exceeds 65,536 members, whatever
the data. A BK-tree per shard then finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

BLOCKS, BLOCK_BITS = 8, 8
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    size = min(shingle, len(words))
    n = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), (ends[size - 1:] - 1).tolist())],
                         np.uint64, n)
    votes = np.zeros(64, np.int64)
    for k in range(0, n, _CHUNK):
        bits = np.unpackbits(hashes[k:k + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, a hash of the text, and the fingerprint of each row as a signed 64-bit number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(v.as_py(), shingle) for v in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, text_hash bigint, fingerprint bigint")


class BKTree:
    """Fingerprints under integer Hamming distance; a child's key is its distance to the parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int) -> None:
        at = 0
        self.nodes.append((value, {}))
        new = len(self.nodes) - 1
        while new:
            node, children = self.nodes[at]
            distance = (node ^ value).bit_count()
            if distance not in children:
                children[distance] = new
                return
            at = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the members at most ``radius`` away."""
        found, open_nodes = [], [0] if self.nodes else []
        while open_nodes:
            at = open_nodes.pop()
            node, children = self.nodes[at]
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            open_nodes += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect a shard's members exactly as all pairs within ``radius`` do.

    Each member is searched in the tree of those before it; a found neighbour
    whose group is already joined adds no link.
    """
    tree, group, links = BKTree(), list(range(len(members))), []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, value in enumerate(members):
        for j in tree.within(value, radius):
            a, b = root(i), root(j)
            if a != b:
                group[a] = b
                links.append((value, members[j]))
        tree.add(value)
    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints within ``radius`` bits, enough to connect every component."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    masks = []
    for kept in combinations(range(BLOCKS), BLOCKS - radius):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in kept)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    # Each fingerprint is copied into many shards, so even a small table is worth many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(tasks, "fingerprint").select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("shard", "mask"))
    shards = (keyed.groupBy("shard", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("common"))
              .agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [pair for members in batch.column(0) for pair in shard_links(
                [m & 0xFFFFFFFFFFFFFFFF for m in sorted(members.as_py())], radius)]
            values = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values[:, 0]), pa.array(values[:, 1])], names=["a", "b"])

    return shards.mapInArrow(link, "a bigint, b bigint").distinct()


def _digest(links: DataFrame) -> tuple:
    """Count and order-free checksum of distinct links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over undirected ``links`` (a, b).

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest neighbour, then its smaller ones. Chains shrink
    by half or more per round, and no node's neighbours are ever gathered.
    """
    edges = checkpointed(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = checkpointed(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = checkpointed(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .filter("a <> b").unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        same = _digest(small) == _digest(edges)
        edges = small
        if same:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, radius: int = 2, shingle: int = 3, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id`` of every row.

    ``component`` is the smallest fingerprint that is reachable; two components
    can share a ``component_id`` only if different texts share an id.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits, the document itself included. Texts without
    words, NULL included, share fingerprint 0 and are linked like any others.
    Rows without an id get a component through their text, but never name one:
    among themselves they have a NULL component. Repeated rows are returned
    as often as they occur.
    """
    prints = checkpointed(with_fingerprints(docs, shingle, text, key))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    links = fingerprint_links(distinct, radius)
    connected = smallest_reachable(links)
    labels = (distinct.join(connected, distinct.fingerprint == connected.node, "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    ids = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labels.join(ids, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, radius: int = 2, shingle: int = 3, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component.

    Rows without an id cannot be compared by id; they are kept. Of near copies
    that share an id one is kept; unrelated texts that share an id both stay.
    """
    groups = near_duplicates(docs, radius, shingle, text, key)
    leaders = (groups.filter("doc_id = component_id").groupBy("doc_id", "component")
               .agg(F.min("text_hash").alias("text_hash")))
    named = docs.filter(F.col(key).isNotNull())
    leads = (named[key] == leaders["doc_id"]) & (F.xxhash64(named[text]) == leaders["text_hash"])
    return (named.join(leaders, leads, "left_semi").dropDuplicates([key, text])
            .unionByName(docs.filter(F.col(key).isNull())))
