"""Find benchmark items inside long documents.

A short test item hidden in a long document has almost no Jaccard similarity
with it, so the search asks for containment: which share of the item's word
shingles does the document hold? Items are partitioned by size. Each size has
its own MinHash sketch: the smallest shingle hashes of an item, one more than
the item may lack at the threshold. A document that contains enough of an item
therefore always holds a hash of its sketch, and no true match is missed.
Candidates are then verified on the shingles themselves.

Documents never move: the items go to them, in blocks of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation."""
    return _WORD.findall((text or "").lower())


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = hashes[:n].copy()
    for k in range(1, size):
        mixed *= _MIX
        mixed += hashes[k:n + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed


class ItemIndex:
    """Sketches of a block of items, by shingle length and size partition."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, threshold: float):
        self.threshold = threshold
        self.shingles: dict[int, set[tuple]] = {}
        self.items: list[int] = []
        owners: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        by_size = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if words:
                by_size[len(words)].append((item_id, words))
        for n_words, group in sorted(by_size.items()):
            length = min(shingle, n_words)
            for item_id, words in group:
                k = len(self.items)
                self.items.append(item_id)
                own = set(zip(*[words[i:] for i in range(length)]))
                self.shingles[k] = own
                sketch = len(own) - math.ceil(threshold * len(own) - 1e-9) + 1
                hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
                for h in np.unique(window_hashes(hashes, length))[:sketch].tolist():
                    owners[length][h].append(k)
        self.owners = {length: dict(found) for length, found in owners.items()}
        self.screens = {}
        for length, found in self.owners.items():
            screen = np.zeros(1 << 20, bool)
            screen[np.fromiter(found, np.uint64, len(found)) >> np.uint64(44)] = True
            self.screens[length] = screen

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item, shared shingles, shingles of the item) for items that the text contains."""
        words = words_of(text)
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        result = []
        for length, found in self.owners.items():
            windows = window_hashes(hashes, length)
            near = windows[self.screens[length][windows >> np.uint64(44)]]
            candidates = {k for h in set(near.tolist()) for k in found.get(h, ())}
            if candidates:
                own = set(zip(*[words[i:] for i in range(length)]))
                for k in candidates:
                    shared = len(self.shingles[k] & own)
                    if shared >= self.threshold * len(self.shingles[k]) - 1e-9:
                        result.append((self.items[k], shared, len(self.shingles[k])))
        return result


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle: int = 5,
                    text: str = "text", key: str = "doc_id", block: int = 20_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``shared`` and ``shingles`` (distinct word
    shingles shared, and of the item) and ``containment``, for every pair with
    ``shared / shingles >= threshold``. Case and punctuation do not count. Items
    shorter than ``shingle`` words are one shingle; items without words match
    nothing, and neither does a NULL text. ``items`` has ``item_id`` and
    ``text``; up to ``block`` items are searched for per pass over the documents.
    """
    numbered = checkpointed(items.select("item_id", "text").filter(F.length("text") > 0)
                            .withColumn("part", F.monotonically_increasing_id()))
    blocks = max(1, math.ceil(numbered.count() / block))
    if blocks > 1:
        numbered = checkpointed(numbered.repartitionByRange(blocks, "part"))
    schema = "doc_id bigint, item_id bigint, shared bigint, shingles bigint"
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    pairs = None
    for i in range(blocks):
        own = numbered if blocks == 1 else numbered.filter(F.spark_partition_id() == i)
        known = [(r.item_id, r.text) for r in own.select("item_id", "text").toLocalIterator()]

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(known, shingle, threshold)
            for batch in batches:
                out = [(doc, *hit) for doc, value in zip(batch.column(0).to_pylist(), batch.column(1))
                       for hit in index.search(value.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in out], pa.int64()) for c in range(4)],
                    names=["doc_id", "item_id", "shared", "shingles"])

        found = rows.mapInArrow(search, schema)
        pairs = found if pairs is None else pairs.unionAll(found)
    return pairs.withColumn("containment", F.col("shared") / F.col("shingles"))


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Documents that contain at least one item: ``doc_id`` and their number of ``items``."""
    return contained_items(docs, items, **options).groupBy("doc_id").agg(F.countDistinct("item_id").alias("items"))
