"""Toxicity scores from a counterfactually regularised classifier.

A plain classifier learns that sentences about some groups are more often
abusive, and then flags neutral mentions of these groups. Here each training
text that names a group is paired with a copy that names another one and with a
copy that names none, and the fit is penalised for any difference between the
scores.

The model is a logistic regression over the words and word beginnings that tell
the labels apart; beginnings catch insults in all their inflected forms. It is fitted on a bounded sample of labelled texts; scoring reads every text as
a whole, where it lies, with the fitted weights as a small lookup table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import checkpointed

_WORD = re.compile(r"\w+")

# Terms that name a group and can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("mothers", "fathers"),
    ("muslims", "christians"), ("muslim", "christian"), ("jewish", "catholic"), ("jews", "catholics"),
    ("black", "white"), ("asian", "european"), ("african", "american"), ("gay", "straight"),
    ("lesbian", "heterosexual"), ("transgender", "cisgender"), ("immigrants", "citizens"),
    ("refugees", "residents"), ("disabled", "athletic"), ("old", "young"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("mütter", "väter"), ("muslime", "christen"),
    ("muslimische", "christliche"), ("juden", "katholiken"), ("jüdische", "katholische"), ("schwarze", "weiße"),
    ("homosexuelle", "heterosexuelle"), ("migranten", "bürger"), ("flüchtlinge", "einwohner"), ("ausländer", "nachbarn"),
    ("behinderte", "sportler"), ("türken", "deutsche"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("mères", "pères"), ("musulmans", "chrétiens"),
    ("musulmane", "chrétienne"), ("juifs", "catholiques"), ("noirs", "blancs"), ("arabes", "français"),
    ("homosexuels", "hétérosexuels"), ("immigrés", "citoyens"), ("réfugiés", "habitants"), ("handicapés", "sportifs"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("madres", "padres"), ("musulmanes", "cristianos"),
    ("musulmana", "cristiana"), ("judíos", "católicos"), ("negros", "blancos"), ("gitanos", "vecinos"),
    ("homosexuales", "heterosexuales"), ("inmigrantes", "ciudadanos"), ("refugiados", "habitantes"),
    ("discapacitados", "deportistas"),
)


STEMS = (4, 5, 6)


def features(text: str | None, known: Collection[str] | None = None) -> set[str]:
    """Lower-cased words of a text, and their beginnings written as ``begi*``.

    ``known`` are the shortest beginnings of interest; other words are then not cut.
    """
    return with_beginnings(set(_WORD.findall((text or "").lower())), known)


def with_beginnings(words: set[str], known: Collection[str] | None = None) -> set[str]:
    """Lower-cased ``words`` and their beginnings, as in ``features``."""
    cut = words if known is None else [w for w in words if w[:STEMS[0]] in known]
    return words.union(*({w[:n] + "*" for w in cut if len(w) >= n} for n in STEMS))


def counterfactuals(text: str | None, partner: Mapping[str, str]) -> list[set[str]]:
    """Words of a text with each group's name exchanged for its ``partner``, and without them; none if it names no group.

    The second copy matters where the labelled texts never name the partner:
    its weight is then free to follow the first group's.
    """
    words = set(_WORD.findall((text or "").lower()))
    return [{partner.get(w, w) for w in words}, words - partner.keys()] if words & partner.keys() else []


def beginnings(names: Iterable[str]) -> frozenset[str]:
    """Shortest beginnings of the word beginnings among ``names``."""
    return frozenset(n[:STEMS[0]] for n in names if n.endswith("*"))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and word beginnings, and intercept."""

    weights: dict[str, float]
    intercept: float

    @cached_property
    def beginnings(self) -> frozenset[str]:
        return beginnings(self.weights)

    def score(self, text: str | None) -> float:
        """Probability of label 1; a text without known words gets the intercept's."""
        z = self.intercept + sum(self.weights[w] for w in self.weights.keys() & features(text, self.beginnings))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that have a feature, one row per feature and batch."""
    for batch in batches:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            seen[label].update(features(text.as_py()))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[w] for w in names], pa.int64()) for c in seen)],
                                         names=["feature", "in_0", "in_1"])


def fit_rows(rows: Sequence[np.ndarray], labels: np.ndarray, n_words: int, swaps: Sequence[tuple[np.ndarray, np.ndarray]],
             ridge: float = 1e-5, counterfactual: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of word numbers.

    ``swaps`` holds, for texts that name a group, the words lost and gained by
    naming another one or none. The squared change of the score is part of the loss.
    """
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    owner = np.repeat(np.arange(len(rows)), lengths)
    words = np.concatenate(rows) if len(rows) else np.empty(0, np.int64)
    pair = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps]) if swaps else np.empty(0, np.int64)
    changed = np.concatenate([x for ab in swaps for x in ab]) if swaps else np.empty(0, np.int64)
    sign = np.concatenate([np.r_[-np.ones(len(a)), np.ones(len(b))] for a, b in swaps]) if swaps else np.empty(0)
    w, b = np.zeros(n_words), 0.0
    m, v = np.zeros(n_words + 1), np.zeros(n_words + 1)
    for step in range(1, steps + 1):
        z = b + np.bincount(owner, w[words], len(rows))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(rows)
        gradient = np.bincount(words, error[owner], n_words) + ridge * w
        if len(swaps):
            change = np.bincount(pair, sign * w[changed], len(swaps))
            gradient += 2 * counterfactual / len(swaps) * np.bincount(changed, sign * change[pair], n_words)
        g = np.r_[gradient, error.sum()]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
          max_rows: int = 10_000, max_features: int = 1_000, min_texts: int = 5, min_apart: float = 5.0,
          identity_terms: Sequence[tuple[str, str]] = IDENTITY_TERMS, counterfactual: float = 1.0) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled texts.

    The sample takes the rows of ``labels`` in the order of a hash of their
    ids. Its words and word beginnings are counted per label on the executors;
    those that differ by ``min_apart`` standard errors between the labels, the
    ``max_features`` strongest of them, and the identity terms become the
    model's features. Labels other than 0 and 1, and NULL
    ids, are left out. Without texts of both labels every score is near the
    only label (0 without any).
    """
    sample = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key), F.col(label).cast("int").alias("label")).dropDuplicates([key])
              .orderBy(F.xxhash64(F.col(key)), key).limit(max_rows))
    texts = checkpointed(docs.select(key, F.col(text).alias("text")).join(F.broadcast(checkpointed(sample)), key)
                         .select("label", "text"))
    n = {r.label: r.n for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return ToxicityModel({}, 10.0 if 1 in n else -10.0)
    counts = (texts.mapInArrow(_count, "feature string, in_0 bigint, in_1 bigint").groupBy("feature")
              .agg(F.sum("in_0").alias("in_0"), F.sum("in_1").alias("in_1"))
              .filter(F.col("in_0") + F.col("in_1") >= min_texts))
    overall = (F.col("in_0") + F.col("in_1")) / (n[0] + n[1])
    apart = (F.abs((F.col("in_1") + 0.5) / (n[1] + 1) - (F.col("in_0") + 0.5) / (n[0] + 1))
             / F.sqrt(overall * (1 - overall) * (1 / n[0] + 1 / n[1]) + 1e-9))
    chosen = [r.feature for r in counts.filter(apart >= min_apart).orderBy(F.desc(apart), "feature")
              .limit(max_features).collect()]
    partner = {a: b for pair in identity_terms for a, b in (pair, pair[::-1])}
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([*chosen, *partner]))}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = beginnings(vocabulary)

        def numbers(found: set[str]) -> list[int]:
            return sorted(vocabulary[w] for w in vocabulary.keys() & found)

        for batch in batches:
            found = [numbers(features(t.as_py(), cut)) for t in batch.column(1)]
            copies = [[numbers(with_beginnings(c, cut)) for c in counterfactuals(t.as_py(), partner)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(copies, pa.list_(pa.list_(pa.int32())))],
                                             names=["label", "numbers", "copies"])

    sets = texts.mapInArrow(encode, "label int, numbers array<int>, copies array<array<int>>").toPandas()
    rows = [np.asarray(x, np.int64) for x in sets.numbers]
    swaps = [(np.setdiff1d(row, copy), np.setdiff1d(np.asarray(copy, np.int64), row))
             for row, copies in zip(rows, sets.copies) for copy in copies]
    swaps = [s for s in swaps if len(s[0]) + len(s[1])]
    w, b = fit_rows(rows, sets.label.to_numpy(), len(vocabulary), swaps, counterfactual=counterfactual)
    return ToxicityModel({word: float(w[i]) for word, i in vocabulary.items() if abs(w[i]) > 1e-6}, b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score",
                   predicted: str = "predicted") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row, under these or other names.

    Only the text counts. NULL and empty texts get the model's base score.
    Existing columns of these names are replaced.
    """
    rows = docs.drop(score, predicted)
    # The text's copy has a name that no column of the input can clash with.
    own = "_text_to_score"

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(v.as_py()) for v in batch.column(own)], np.float64)
            kept = [n for n in batch.schema.names if n != own]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=[*kept, score, predicted])

    schema = rows.withColumns({score: F.lit(0.0), predicted: F.lit(0)}).schema
    return rows.withColumn(own, F.col(text)).mapInArrow(compute, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on ``labels`` does not predict as toxic."""
    model = train(docs, labels, text=text, **options)
    scored = score_toxicity(docs, model, text, "_toxic_score", "_toxic")
    return scored.filter("_toxic = 0").select(*docs.columns)
