"""Allow and block web addresses by host and path rules.

The rules become one file: sorted 64-bit digests, and behind them the full rule
strings. Spark hands the file to every executor, whose Python workers map it
into memory and share its pages. An address is looked up with binary searches
over whole batches; a digest that matches is confirmed on the stored string.
"""

from __future__ import annotations

import hashlib
import uuid
import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

VERDICTS = ("allow", "block")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both '' without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The rule file: a JSON header line, then digests, string ends, verdicts and strings.

    A rule is (verdict, host followed by path), as in ``("block", "example.com/en/")``.
    """
    by_text = {text: verdict for verdict, text in rules}
    coded = sorted((xxhash.xxh64_intdigest(text), text.encode(), VERDICTS.index(v)) for text, v in by_text.items())
    keys = np.array([k for k, _, _ in coded], "<u8")
    ends = np.cumsum([0] + [len(t) for _, t, _ in coded]).astype("<u8")
    codes = np.array([c for _, _, c in coded], "u1")
    head = json.dumps({"n": len(coded), "labels": max((t.partition("/")[0].count(".") + 1 for t in by_text), default=0),
                       "paths": sorted({len(t) - len(t.partition("/")[0]) for t in by_text})})
    head = (head + " " * (-(len(head) + 1) % 8) + "\n").encode()
    return head + keys.tobytes() + ends.tobytes() + codes.tobytes() + b"".join(t for _, t, _ in coded)


class DigestArray:
    """Read-only view of a rule file."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        start = bytes(whole[:1 << 16]).index(b"\n") + 1
        head = json.loads(bytes(whole[:start]))
        n = head["n"]
        self.path_lengths, self.labels = head["paths"], head["labels"]
        self.keys = whole[start:start + 8 * n].view("<u8")
        self.ends = whole[start + 8 * n:start + 16 * n + 8].view("<u8")
        self.codes = whole[start + 16 * n + 8:start + 17 * n + 8]
        self.texts = whole[start + 17 * n + 8:]

    def find(self, candidates: Sequence[str]) -> np.ndarray:
        """Index of each candidate among the rules, or -1."""
        found = np.full(len(candidates), -1, np.int64)
        if not len(self.keys) or not len(candidates):
            return found
        digests = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.keys, digests)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == digests):
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == digests[i]:
                if self.text(k) == candidates[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def text(self, k: int) -> str:
        return bytes(self.texts[int(self.ends[k]):int(self.ends[k + 1])]).decode()


def share_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> str:
    """Write the rule file to the shared folder and let executors fetch it; returns its name."""
    content = pack_rules(rules)
    name = f"url-rules-{hashlib.sha256(content).hexdigest()[:24]}.bin"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(ensure_checkpoint_dir(spark), name)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        # Renamed once complete, so a stop half-way leaves no file that looks whole.
        draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"{name}.{uuid.uuid4().hex}")
        out = files.create(draft, True)
        out.write(bytearray(content))
        out.close()
        if not files.rename(draft, target) and not files.exists(target):
            raise OSError(f"cannot write {target}")
    spark.sparkContext.addFile(files.makeQualified(target).toString())
    return name


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url",
                    otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule fits its host and all subdomains if the address' path starts with
    the rule's path; the longest rule wins. Without a fitting rule ``rule`` is
    NULL and the verdict is ``otherwise``; this also holds for NULL and
    malformed addresses, whose host and path are ''. Existing columns with the
    four names are replaced.
    """
    name = share_rules(pages.sparkSession, list(rules))
    host, path = address_parts(F.col(url))
    rows = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    schema = rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("")}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(SparkFiles.get(name))
        for batch in batches:
            candidates, owner = [], []
            for i, (h, p) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                labels = h.rsplit(".", index.labels)[-index.labels:] if h and index.labels else []
                for k in range(len(labels)):
                    for n in index.path_lengths:
                        if n <= len(p):
                            candidates.append(".".join(labels[k:]) + p[:n])
                            owner.append(i)
            best = [None] * batch.num_rows
            verdict = [otherwise] * batch.num_rows
            found = index.find(candidates)
            for c in np.flatnonzero(found >= 0):
                if best[owner[c]] is None or len(candidates[c]) > len(best[owner[c]]):
                    best[owner[c]] = candidates[c]
                    verdict[owner[c]] = VERDICTS[index.codes[found[c]]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(verdict, pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    return rows.mapInArrow(judge, schema)
