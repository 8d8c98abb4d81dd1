"""Turn conversations into token sequences with a loss mask.

Each text is encoded on its own, so its tokens never depend on its neighbours,
and turn marks are reserved ids that no text can produce. The marks also have a
readable form; where a text contains such a form, it is escaped with a
backslash, which reading back removes again. The loss mask marks the tokens of
assistant texts and follows from the lengths of the segments.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that the byte-level vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Reserved ids follow the vocabulary in this order. Other roles are spelled out between
# "### " and ": ".
MARKS = ("### System: ", "### User: ", "### Assistant: ", "### ", ": ", "\n</turn>\n")
KNOWN_ROLES = ("system", "user", "assistant")
OPEN_ROLE, CLOSE_ROLE, END_TURN = 3, 4, 5

_CONTROL = re.compile(r"\\*(?:### |: |</turn>)")
_TEXT_CONTROL = re.compile(r"\\*(?:### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |: |</turn>))")
_TEXT_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")

_LONG_BLANKS = re.compile(r"\s{1000}")

CHUNK = 1 << 16


def escape(text: str, role: bool = False) -> str:
    """Put one more backslash before every control string of ``text``."""
    return (_CONTROL if role else _TEXT_CONTROL).sub(lambda m: "\\" + m[0], text)


def unescape(text: str, role: bool = False) -> str:
    """Undo ``escape``."""
    return (_ESCAPED if role else _TEXT_ESCAPED).sub(r"\1", text)


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoding of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text. The split pattern looks back over a whole run of white space, so long runs are encoded in parts."""
    ends = [0, *(blanks.end() for blanks in _LONG_BLANKS.finditer(text)), len(text)]
    return [i for start, end in zip(ends, ends[1:]) for i in encoding.encode_ordinary(text[start:end])]


def turn_segments(role: str, text: str, encoding: tiktoken.Encoding) -> list[tuple[list[int], int]]:
    """Segments (ids, in loss) of one turn."""
    base = encoding.n_vocab
    body = encode_text(encoding, escape(text))
    if role in KNOWN_ROLES:
        head = [([base + KNOWN_ROLES.index(role)], 0)]
    else:
        head = [([base + OPEN_ROLE], 0), (encode_text(encoding, escape(role, True)), 0), ([base + CLOSE_ROLE], 0)]
    return [*head, (body, int(role == "assistant")), ([base + END_TURN], 0)]


def assemble(segments: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray]:
    """One id sequence and its loss mask.

    A segment in the loss adds one where it starts and takes one away where it
    ends; the running sum of these steps is the mask.
    """
    bounds = [0, *accumulate(len(ids) for ids, _ in segments)]
    ids = np.fromiter((i for part, _ in segments for i in part), np.int32, bounds[-1])
    steps = np.zeros(bounds[-1] + 1, np.int64)
    for (_, loss), start, end in zip(segments, bounds, bounds[1:]):
        if loss:
            steps[start] += 1
            steps[end] -= 1
    return ids, np.cumsum(steps[:-1]).astype(np.int8)


def format_conversations(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Token sequences of all conversations.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``vocabulary``
    is the path of a file of token ranks, which Spark hands to the executors.
    Turns are ordered by ``turn``, equal ones by role and text; NULL roles and
    texts are empty, and a NULL ``conv_id`` is a conversation like any other.

    Returns ``conv_id``, ``chunk``, ``input_ids`` and ``loss_mask``. A chunk
    holds whole turns and is closed once it has 65,536 ids, so a usual
    conversation is one chunk and a huge one streams through in many. Chunks
    of a conversation follow each other within one partition.
    """
    rows.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        key, chunk, segments, size, out = None, 0, [], 0, []

        def close():
            ids, mask = assemble(segments)
            out.append((key, chunk, ids, mask))

        def flush():
            kind = pa.list_(pa.int32()), pa.list_(pa.int8())
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.int32()),
                 pa.array([r[2] for r in out], kind[0]), pa.array([r[3] for r in out], kind[1])],
                names=["conv_id", "chunk", "input_ids", "loss_mask"])

        waiting = 0
        for batch in batches:
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if segments and (conv != key or size >= CHUNK):
                    close()
                    waiting += size
                    chunk = chunk + 1 if conv == key else 0
                    segments, size = [], 0
                    if waiting >= 16 * CHUNK:
                        yield flush()
                        out, waiting = [], 0
                key = conv
                new = turn_segments(role, text, encoding)
                segments += new
                size += sum(len(ids) for ids, _ in new)
        if segments:
            close()
        if out:
            yield flush()

    ordered = (rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"), "turn")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        encode, "conv_id bigint, chunk int, input_ids array<int>, loss_mask array<tinyint>")


def read_turns(ids: np.ndarray, mask: np.ndarray, encoding: tiktoken.Encoding) -> Iterator[tuple[str, str, str, int]]:
    """(role, text, text under the loss mask, rendered length) of each turn of a token sequence."""
    base = encoding.n_vocab

    def decode(part: np.ndarray) -> str:
        return encoding.decode_bytes(part.tolist()).decode("utf-8", "replace")

    start = 0
    for end in np.flatnonzero(ids == base + END_TURN).tolist():
        first = int(ids[start]) - base
        if first == OPEN_ROLE:
            body = start + int(np.flatnonzero(ids[start:end] == base + CLOSE_ROLE)[0]) + 1
            spelled = decode(ids[start + 1:body - 1])
            role, head = unescape(spelled, True), MARKS[OPEN_ROLE] + spelled + MARKS[CLOSE_ROLE]
        else:
            body, role, head = start + 1, KNOWN_ROLES[first], MARKS[first]
        text = decode(ids[body:end])
        learned = decode(ids[start:end + 1][mask[start:end + 1] == 1]) if mask[start:end + 1].any() else ""
        yield role, unescape(text), unescape(learned), len(head) + len(text) + len(MARKS[END_TURN])
        start = end + 1
