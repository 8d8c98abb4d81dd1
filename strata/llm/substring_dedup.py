"""Remove passages that earlier documents already hold.

Documents are parsed relative to the rest of the corpus, as in relative
Lempel-Ziv compression: a document becomes a row of factors, stretches of words
that occur in a reference, and words that are new. Factors of ``window`` words
or more are duplicate spans.

The references are the documents with smaller ids, indexed as blocks. A block
holds a range of phrase hashes, a phrase being ``window`` neighbouring words, so
each phrase of a document needs one block instead of all of them. The blocks
report where a phrase was seen before; neighbouring reports join into factors,
and as every phrase of a document is looked up, phrases across the boundary of
two factors are found too.

A block takes its phrases from all documents as sorted, packed arrays. Tasks
read about two million words at a time; of the documents there that share a
phrase only the one with the smallest id asks the block about it, as the others
have been answered. So a passage that is repeated everywhere costs its block one
entry per batch of documents. Phrases are equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
FLUSH_WORDS = 1 << 21
BLOCK_WORDS = 1 << 22
_LAST = np.iinfo(np.int64).max

# What a packed row holds. Reports reach a group of documents before its texts.
PACKED = "block kind doc_id data docs"
REPORT, TEXT, PHRASES = range(3)


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring word hashes."""
    n = max(0, len(words) - size + 1)
    mixed = words[:n].copy()
    for k in range(1, size):
        mixed *= _MIX
        mixed += words[k:n + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed byte planes."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(len(columns[0]).to_bytes(8, "little") + b"".join(planes))


def unpack(data: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns that ``pack`` was given."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    n, at, columns = int(raw[:8].view("<u8")[0]), 8, []
    for kind in kinds:
        width = np.dtype(kind).itemsize
        columns.append(np.ascontiguousarray(raw[at:at + n * width].reshape(width, n).T).view(kind).ravel())
        at += n * width
    return columns


def _row_group(doc_id: int | None, groups: int) -> int:
    """Group of documents in which a text meets the reports on it."""
    return xxhash.xxh3_64_intdigest(str(_LAST if doc_id is None else doc_id)) % groups


def _check(text: bytes) -> int:
    """Tells rows apart that share an id."""
    return xxhash.xxh32_intdigest(text)


def _batch(names: str, *columns: list) -> pa.RecordBatch:
    kinds = {"block": pa.int32(), "kind": pa.int32(), "doc_id": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names.split(), columns)],
                                      names=names.split())


def _reports(ids: np.ndarray, checks: np.ndarray, at: np.ndarray, groups: int) -> pa.RecordBatch:
    """Places ``at`` of phrases that a document with a smaller id also holds, packed by group of documents."""
    order = np.lexsort((at, checks, ids))
    ids, checks, at = ids[order], checks[order], at[order]
    cuts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1])]) if len(ids) else []
    by_group = defaultdict(list)
    for start, end in zip(cuts, [*cuts[1:], len(ids)]):
        by_group[_row_group(int(ids[start]), groups)].append((start, end))
    out = [(group, pack(np.concatenate([at[a:b] for a, b in parts])),
            pack(ids[[a for a, _ in parts]], checks[[a for a, _ in parts]],
                 np.array([b - a for a, b in parts], np.uint32))) for group, parts in by_group.items()]
    return _batch(PACKED, [r[0] for r in out], [REPORT] * len(out), [None] * len(out), *([r[i] for r in out] for i in (1, 2)))


def least_id(phrases: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For sorted ``phrases``, the smallest of the ``ids`` that hold the same one."""
    if not len(phrases):
        return ids
    starts = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]])
    return np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.r_[starts, len(phrases)]))


def _phrases(window: int, blocks: int):
    """Pack the phrases of all texts by block, and report those that the same batch holds under a smaller id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        hashes, ids, checks = [], [], []

        def flush() -> Iterator[pa.RecordBatch]:
            sizes = np.array([len(h) for h in hashes])
            starts = np.r_[0, np.cumsum(sizes)]
            whole = phrase_hashes(np.concatenate(hashes), window)
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)[:len(whole)]
            place = np.arange(len(whole), dtype=np.int64)
            inside = place <= starts[1:][owner] - window
            whole, place = whole[inside], place[inside]
            order = np.argsort(whole, kind="stable")
            whole, place = whole[order], place[order]
            own = np.array(ids)[owner[place]]
            first = own == least_id(whole, own)
            known = place[~first]
            yield _reports(own[~first], np.array(checks, np.uint32)[owner[known]],
                           (known - starts[owner[known]]).astype(np.uint32), blocks)
            whole, place = whole[first], place[first]
            # Blocks are equal ranges of the upper half of the hash.
            edges = np.array([-(-(b << 32) // blocks) << 32 for b in range(1, blocks)], np.uint64)
            cuts = np.r_[0, np.searchsorted(whole, edges), len(whole)]
            out = []
            for b in range(blocks):
                part, at = whole[cuts[b]:cuts[b + 1]], place[cuts[b]:cuts[b + 1]]
                if len(part):
                    docs, local = np.unique(owner[at], return_inverse=True)
                    offsets = np.r_[0, np.cumsum(sizes[docs])]
                    at = (at - starts[docs][local] + offsets[local]).astype(np.uint32)
                    out.append((b, pack(np.diff(part, prepend=np.uint64(0)), at), pack(
                        np.array(ids)[docs], np.array(checks, np.uint32)[docs], offsets[:-1].astype(np.uint32))))
            yield _batch(PACKED, [r[0] for r in out], [PHRASES] * len(out), [None] * len(out), *([r[i] for r in out] for i in (1, 2)))

        waiting = 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or b""
                words = text.split()
                if len(words) >= window:
                    hashes.append(np.fromiter(map(digest, words), np.uint64, len(words)))
                    ids.append(_LAST if doc_id is None else doc_id)
                    checks.append(_check(text))
                    waiting += len(words)
                if waiting >= FLUSH_WORDS:
                    yield from flush()
                    hashes, ids, checks, waiting = [], [], [], 0
        if hashes:
            yield from flush()

    return run


def _seen_before(groups: int):
    """Report the phrases of a block that a document with a smaller id also holds; earlier reports pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            reports = pc.equal(batch.column("kind"), REPORT)
            yield batch.filter(reports)
            asked = batch.filter(pc.invert(reports))
            for phrases, docs in zip(asked.column("data"), asked.column("docs")):
                steps, at = unpack(phrases.as_py(), np.uint64, np.uint32)
                ids, checks, offsets = unpack(docs.as_py(), np.int64, np.uint32, np.uint32)
                local = np.searchsorted(offsets, at, "right") - 1
                found.append((np.cumsum(steps, dtype=np.uint64), ids[local], checks[local], at - offsets[local]))
        if not found:
            return
        phrase, ids, checks, at = (np.concatenate(c) for c in zip(*found))
        found.clear()
        order = np.argsort(phrase, kind="stable")
        again = order[ids[order] > least_id(phrase[order], ids[order])]
        yield _reports(ids[again], checks[again], at[again], groups)

    return run


def _texts(groups: int):
    """The texts themselves, compressed for the way to their group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = [v.as_py() or b"" for v in batch.column(1)]
            yield _batch(PACKED, [_row_group(i, groups) for i in ids], [TEXT] * len(ids), ids,
                         [small.compress(t) for t in texts], [None] * len(ids))

    return run


def _factors(window: int):
    """Join the reports on each document into factors and cut these out."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, block, reports = zstandard.ZstdDecompressor(), None, defaultdict(list)
        for batch in batches:
            out = []
            for own, kind, doc_id, data, docs in zip(*(batch.column(i).to_pylist() for i in range(3)),
                                                     batch.column(3), batch.column(4)):
                if own != block:
                    block, reports = own, defaultdict(list)
                if kind == REPORT:
                    ids, checks, counts = unpack(docs.as_py(), np.int64, np.uint32, np.uint32)
                    parts = np.split(unpack(data.as_py(), np.uint32)[0], np.cumsum(counts[:-1]))
                    for row, places in zip(zip(ids.tolist(), checks.tolist()), parts):
                        reports[row].append(places)
                    continue
                text = plain.decompress(data.as_py())
                words, row = text.split(), (_LAST if doc_id is None else doc_id, _check(text))
                starts = np.unique(np.concatenate(reports[row])).astype(np.int64) if row in reports else ()
                spans = []
                if len(starts):
                    new = np.flatnonzero(np.r_[True, starts[1:] > starts[:-1] + window])
                    spans = list(zip(starts[new].tolist(), (starts[np.r_[new[1:] - 1, len(starts) - 1]] + window).tolist()))
                kept, done = [], 0
                for start, end in spans:
                    kept += words[done:start]
                    done = end
                kept += words[done:]
                out.append({"doc_id": doc_id, "n_words": len(words), "n_removed": len(words) - len(kept),
                            "spans": [{"start": a, "end": b} for a, b in spans],
                            "kept_text": b" ".join(kept).decode("utf-8", "replace")})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut every passage of ``window`` or more words that a document with a smaller id holds too.

    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (word
    positions, end exclusive) and ``kept_text`` (the other words, joined by one
    space). Passages are judged on the input texts, not on what is left of
    them. A NULL text has no words. A NULL id counts as larger than all others;
    rows that share an id never cut each other.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Enough blocks that the phrases of one fit into a task's memory.
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // 6 // BLOCK_WORDS + 1)
    packed = "block int, kind int, doc_id bigint, data binary, docs binary"
    seen = (rows.mapInArrow(_phrases(window, blocks), packed).repartitionById(blocks, "block")
            .mapInArrow(_seen_before(blocks), packed))
    texts = rows.mapInArrow(_texts(blocks), packed)
    return (seen.unionAll(texts).repartitionById(blocks, "block").sortWithinPartitions("block", "kind")
            .mapInArrow(_factors(window), "doc_id bigint, n_words bigint, n_removed bigint, "
                        "spans array<struct<start:bigint,end:bigint>>, kept_text string"))
