"""Check figures of formatted conversations, read back from the token sequences."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from strata.llm.chat_format import format_conversations, load_encoding, read_turns

SCHEMA = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
          "formatted_chars bigint, n_tokens bigint")


def digest_conversations(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Format ``rows`` and describe what the sequences say, one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line break; ``loss_sha256`` and ``loss_chars`` cover the texts under the
    loss mask; ``formatted_chars`` is the length of the readable form. A
    conversation's chunks follow each other, so running digests suffice.
    """
    name = os.path.basename(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, state, out = load_encoding(SparkFiles.get(name)), None, []

        def close() -> None:
            conv_id, turns, all_text, chars, loss_text, formatted, tokens = state
            out.append((conv_id, turns, all_text.hexdigest(), chars, loss_text.hexdigest(), formatted, tokens))

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)

        for batch in batches:
            for conv_id, chunk, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                 batch.column(2), batch.column(3)):
                if chunk == 0:
                    if state:
                        close()
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                for role, text, learned, rendered in read_turns(ids, mask, encoding):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                    state[5] += rendered
                state[6] += len(ids)
            if out:
                yield flush()
                out = []
        if state:
            close()
            yield flush()

    return format_conversations(rows, vocabulary).mapInArrow(read, SCHEMA)
