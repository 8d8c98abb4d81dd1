"""Count the tokens of whole texts, huge ones in overlapping windows.

Most texts are counted in one go. A text longer than a window is cut into
windows that overlap, so that many tasks share it. Where a window starts, its
first tokens may be wrong, as the cut can split a word; soon after it starts
words where its neighbour does. From such a common start on, both read the same:
the tokenizer decides on a word by the text from its start on, never by what
lies before. There the two are spliced. If two neighbours have no common start,
as one word fills their overlap, the text is cut again, with windows and overlaps
eight times as long.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import checkpointed

# A single space between two other characters always starts a word.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
# Contractions such as 'll are decided by three characters.
_LOOKAHEAD = 3
_KNOWN_WORDS = 1 << 20
_GROWTH = 8


def check_tokenizer(path: str) -> None:
    """Refuse tokenizers that look back: only byte-level ones with the common split pattern are known not to."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split = parts["pre_tokenizer"] or {}
    marks = [mark for mark in parts["added_tokens"] if mark["lstrip"] or mark["rstrip"] or mark["single_word"]]
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or marks:
        raise ValueError(f"{os.path.basename(path)} is not a byte-level tokenizer that splits by text to the right alone")


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def count_words(tokenizer: Tokenizer, text: str, known: dict[str, int]) -> int:
    """Tokens of a text; ``known`` keeps the counts of words met before."""
    first, *rest = _BREAK.split(text)
    words = [first, *[" " + word for word in rest]]
    new = list({word for word in words if word not in known})
    if len(known) + len(new) > _KNOWN_WORDS:
        known.clear()
        new = list(set(words))
    for i in range(0, len(new), 1024):
        part = new[i:i + 1024]
        known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    return sum(map(known.__getitem__, words))


def word_starts(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Where words start, how many tokens lie before each, and the number of all tokens."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    before = np.flatnonzero(np.diff(np.array(encoding.word_ids, np.int64), prepend=-1))
    offsets = encoding.offsets
    return np.array([offsets[i][0] for i in before.tolist()], np.int64), before, len(offsets)


def _count_short(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(SparkFiles.get(tokenizer_file)), {}
        for batch in batches:
            counts = pa.array([count_words(tokenizer, text.as_py(), known) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    return count


def _cut(window: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                starts = range(0, max(len(text) - overlap, 1), window - overlap)
                for number, start in enumerate(starts):
                    yield pa.RecordBatch.from_pylist([{
                        "digest": digest, "number": number, "start": start, "last": number == len(starts) - 1,
                        "text": text[start:start + window]}], schema=_WINDOWS)
    return cut


_WINDOWS = pa.schema([("digest", pa.string()), ("number", pa.int32()), ("start", pa.int64()), ("last", pa.bool_()),
                      ("text", pa.string())])
_JOINTS = "digest string, joint int, at bigint, before_left bigint, before_right bigint"


def _encode(tokenizer_file: str, overlap: int):
    """Word starts in the overlaps of each window.

    Joint n lies between windows n and n + 1. The left window names the joint
    even if no word starts in it; the last window closes the text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(SparkFiles.get(tokenizer_file))
        unsure = _LOOKAHEAD + max([0, *[len(mark.content) for mark in tokenizer.get_added_tokens_decoder().values()]])
        for batch in batches:
            for window in batch.to_pylist():
                starts, before, total = word_starts(tokenizer, window["text"])
                size, number, offset = len(window["text"]), window["number"], window["start"]
                rows = []
                if number:
                    head = (starts > 0) & (starts <= overlap)
                    rows += [(number - 1, offset + at, None, n) for at, n in zip(starts[head].tolist(), before[head].tolist())]
                if window["last"]:
                    rows.append((number, offset + size, total, 0))
                else:
                    tail = (starts >= size - overlap) & (starts <= size - unsure)
                    rows += [(number, offset + at, n, None) for at, n in zip(starts[tail].tolist(), before[tail].tolist())]
                    rows.append((number, -1, 0, None))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), *[pa.int64()] * 3])]
                yield pa.RecordBatch.from_arrays([pa.array([window["digest"]] * len(rows)), *columns],
                                                 names=[part.split()[0] for part in _JOINTS.split(", ")])
    return encode


def _count_windows(texts: DataFrame, tokenizer_file: str, window: int, overlap: int) -> DataFrame:
    """``digest`` and ``n_tokens`` of each text; NULL where two neighbouring windows have no common word start."""
    windows = texts.mapInArrow(_cut(window, overlap), "digest string, number int, start bigint, last boolean, text string")
    starts = windows.repartition("digest", "number").mapInArrow(_encode(tokenizer_file, overlap), _JOINTS)
    common = (starts.groupBy("digest", "joint", "at")
              .agg((F.max("before_left") - F.max("before_right")).alias("tokens")))
    splices = common.groupBy("digest", "joint").agg(
        F.min(F.when(F.col("tokens").isNotNull(), F.struct("at", "tokens"))).alias("splice"))
    return splices.groupBy("digest").agg(
        F.when(F.count("splice") == F.count(F.lit(1)), F.sum("splice.tokens")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", window: int = 1 << 16,
                 overlap: int = 1 << 10) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer file, which Spark hands
    to the executors. No begin or end tokens are added; special strings in a
    text count as the one token they stand for. ``window`` and ``overlap`` are
    in characters. A NULL text is empty and has no tokens. Rows are returned as
    often as they occur, with or without an id; other columns are not read.
    """
    if not 0 < 2 * overlap < window:
        raise ValueError("overlap must be less than half of the window")
    check_tokenizer(tokenizer)
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    rows = (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "text"))
    is_long = F.length("text") > window
    short = rows.filter(~is_long).mapInArrow(_count_short(name), "doc_id bigint, n_bytes bigint, n_tokens bigint")

    long = rows.filter(is_long).withColumn("digest", F.sha2("text", 256))
    texts, counts = long.select("digest", "text"), []
    while True:
        found = checkpointed(_count_windows(texts, name, window, overlap))
        counts.append(found.filter(F.col("n_tokens").isNotNull()))
        open_texts = found.filter(F.col("n_tokens").isNull())
        if open_texts.isEmpty():
            break
        texts = texts.join(open_texts, "digest", "left_semi")
        window, overlap = window * _GROWTH, overlap * _GROWTH
    counted = functools.reduce(DataFrame.unionAll, counts)
    return short.unionByName(long.drop("text").join(counted, "digest").select("doc_id", "n_bytes", "n_tokens"))
