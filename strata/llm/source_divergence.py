"""How much the sources of a language differ in their words.

Texts are cut at white space, which no term crosses. Chunks are counted per
document and then added up, so each distinct chunk is split into its terms once,
whatever the number of documents that hold it; the terms then take over the
chunk's counts.

Occurrences add up exactly. Documents do not: one that holds both ``word`` and
``word,`` would count twice for the same term. So the counts give bounds, and
these settle whether nearly every term is common enough. Documents that hold a
chunk of one of the few open terms are then looked up and counted one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

# A term is a run of letters; characters beyond ASCII count as letters.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Shares are counted in parts of this number, with so many occurrences added to each term.
PARTS, SMOOTHING = 1_000_000_000, 5

_HELD_CHUNKS = 3 << 18
_BITS = 1 << 26


def chunk_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``chunk``, and the documents and occurrences of each chunk there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (documents, occurrences) in groups.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(documents), pa.string()), pa.array([source] * len(documents), pa.string()),
                     pa.array(list(documents), pa.binary()).cast(pa.string()), pa.array(list(documents.values()), pa.int64()),
                     pa.array([occurrences[chunk] for chunk in documents], pa.int64())],
                    names=["lang", "source", "chunk", "n_docs", "n"])
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                chunks = text.as_py().split()
                documents, occurrences = groups[lang, source]
                held -= len(documents)
                documents.update(set(chunks))
                occurrences.update(chunks)
                held += len(documents)
                if held > _HELD_CHUNKS:
                    yield from flush()
                    held = 0
        yield from flush()

    parts = (docs.select("lang", "source", F.col("text").cast("binary"))
             .mapInArrow(count, "lang string, source string, chunk string, n_docs bigint, n bigint"))
    return parts.groupBy("lang", "source", "chunk").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def split_chunks(chunks: DataFrame) -> DataFrame:
    """``chunk``, ``term`` and ``times`` for the terms of each distinct chunk."""
    terms = F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return (chunks.select("chunk").distinct().select("chunk", F.explode(terms).alias("term"))
            .groupBy("chunk", "term").agg(F.count(F.lit(1)).alias("times")))


def _bit_table(chunks: DataFrame) -> bytes:
    """A table of fixed size that has the bit of every chunk set, and few others."""
    bit = F.pmod(F.xxhash64("chunk"), F.lit(_BITS)) + 1
    rows = (chunks.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    size = _BITS // 8 // 4096
    table = np.zeros((size, 4096), np.uint8)
    for row in rows:
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return table.tobytes()


def documents_with(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``n_docs``, the number of documents that hold any of the term's ``chunks``.

    ``chunks`` has ``lang``, ``chunk`` and ``term``. Only documents' chunks whose
    bit is set leave the scan; the join then drops those that share a bit by chance.
    """
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(chunks))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column(2)):
                held = list(set(text.as_py().split()))
                at = np.fromiter((xxhash.xxh64_intdigest(chunk, 42) for chunk in held), np.uint64, len(held)) % _BITS
                hits = np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).tolist()
                rows += [i] * len(hits)
                found += [held[hit] for hit in hits]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), batch.column(1).take(pa.array(rows, pa.int64())),
                 pa.array(found, pa.binary()).cast(pa.string())], names=["row", "lang", "chunk"])

    # Row numbers are only good within one attempt of a task, and a written table keeps just one.
    held = stored(docs.select(F.monotonically_increasing_id().alias("row"), "lang", F.col("text").cast("binary"))
                  .mapInArrow(look_up, "row bigint, lang string, chunk string"))
    return (held.join(chunks, ["lang", "chunk"]).select("lang", "term", "row").distinct()
            .groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n_docs")))


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and occurrences ``n`` of terms in at least ``min_docs`` documents of their language."""
    chunks = stored(chunk_counts(docs))
    terms = stored(split_chunks(chunks))
    # A term is in as many documents of a source as its commonest chunk, or more, and at most in as many as all its chunks.
    # Dealing rows by language and term serves both groupings; rare terms then end here.
    by_source = (chunks.join(terms, "chunk").repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum(F.col("n") * F.col("times")).alias("n"), F.max("n_docs").alias("least"), F.sum("n_docs").alias("most")))
    counts = stored(by_source.groupBy("lang", "term").agg(
        F.sum("least").alias("least"), F.sum("most").alias("most"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("most") >= min_docs))
    is_open = F.col("least") < min_docs
    open_chunks = stored(counts.filter(is_open).select("lang", "term").join(terms, "term").select("lang", "chunk", "term"))
    settled = documents_with(docs, open_chunks).filter(F.col("n_docs") >= min_docs)
    kept = counts.filter(~is_open).unionByName(counts.join(settled, ["lang", "term"], "left_semi"))
    return kept.select("lang", "term", F.inline("sources")).select("lang", "source", "term", "n")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, in whole parts."""
    n, total, terms = [c.cast("decimal(18,0)") for c in (n, total, terms)]
    return 1 + F.call_function("div", F.lit(PARTS) * (n + SMOOTHING), total + SMOOTHING * terms)


def pair_distances(shares: DataFrame, unseen: dict[str, dict[str, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: absolute differences between two sources, summed over all terms.

    ``unseen`` has every source's share of a term that it lacks. Each task sums
    over its own terms first.
    """
    schema = "lang string, source string, item string, value bigint"

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, sources in unseen.items()}
        places = {lang: {source: i for i, source in enumerate(sources)} for lang, sources in unseen.items()}
        for batch in batches:
            terms = defaultdict(list)
            for lang, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                terms[lang].append(seen)
            for lang, rows in terms.items():
                grid = np.tile(np.array(list(unseen[lang].values()), np.int64), (len(rows), 1))
                for i, seen in enumerate(rows):
                    for cell in seen:
                        grid[i, places[lang][cell["source"]]] = cell["share"]
                for i in range(grid.shape[1]):
                    sums[lang][i] += np.abs(grid - grid[:, i:i + 1]).sum(axis=0)
        for lang, table in sums.items():
            names = list(unseen[lang])
            for name, row in zip(names, table):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([name] * len(names)), pa.array(names),
                                                  pa.array(row)], names=["lang", "source", "item", "value"])

    rows = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("seen"))
    return (rows.select("lang", "seen").mapInArrow(sum_up, schema).filter("source <> item")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    ``docs`` has ``text``, ``lang`` and ``source``; NULLs are empty texts. A
    document is a row, so repeated rows count as often as they occur. Only terms
    in at least ``min_docs`` documents of their language count.

    Part ``pair`` has a row for every other source (``item``) of the language,
    part ``term`` the ``top`` terms whose share is furthest above the language's
    own. ``value`` is the difference of shares in billionths, ``rank`` orders the
    items of a source by it. Languages with a single source have no pairs, and
    without common terms all distances are 0. The numbers of sources are held in
    the driver; the result has a row per pair of them.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(term_counts(docs, min_docs))
    groups = docs.select("lang", "source").distinct()
    terms = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = stored(groups.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0))

    unseen = defaultdict(dict)
    known = sizes.filter("terms > 0").select("lang", "source", share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    for row in known.collect():
        unseen[row.lang][row.source] = row.share
    shares = counts.join(sizes, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))

    others = (sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang")
              .filter("source <> item"))
    pairs = (others.join(pair_distances(shares, dict(unseen)), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    of_lang = sizes.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(of_lang, "lang")
             .select("lang", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("usual")))
    overused = (shares.join(usual, ["lang", "term"]).filter("share > usual")
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        (F.col("share") - F.col("usual")).alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(overused.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)))
