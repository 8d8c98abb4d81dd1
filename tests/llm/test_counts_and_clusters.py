"""Source divergence, token counts and vector clusters against straightforward single-machine versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from strata.llm import centroid_clusters, queries, source_divergence, token_counts

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_audit(docs, min_docs, top):
    """Rows of the audit, term by term and pair by pair."""
    found, counts, rows = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in [[value or "" for value in doc] for doc in docs]:
        terms = [t.translate(ASCII_LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        found[lang].update(set(terms))
        counts[lang, source].update(terms)
    for lang in {lang for lang, _ in counts}:
        terms = [t for t, n in found[lang].items() if n >= min_docs]
        sources = sorted(source for of, source in counts if of == lang)

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in terms), o) for o in sources if o != s]
            over = [(own[s][t] - usual[t], t) for t in terms if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, items, limit in (("pair", pairs, None), ("term", over, top)):
                ordered = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:limit]
                rows |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)}
    return rows


def test_source_audit(spark, root):
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect()]
    got = [tuple(r) for r in queries.compare_sources(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(docs, 30, 50)


def test_terms_that_only_documents_can_settle(spark):
    """Chunks of one term overlap in some documents, so their counts alone do not say how many hold it."""
    docs = [("word, Word word-word x", "en", "a")] * 2 + [("word.", "en", "b"), ("(other", "en", "b"), ("other)", "en", "a"),
                                                             ("other", "en", None), (None, "en", "c"), ("", None, None)]
    rows = spark.createDataFrame(docs, "text string, lang string, source string")
    for least in (1, 2, 3, 4, 5):
        got = [tuple(r) for r in source_divergence.audit_sources(rows, least, 2).collect()]
        assert set(got) == plain_audit(docs, least, 2), least
    assert source_divergence.audit_sources(rows.limit(0)).count() == 0


def test_token_counts(spark, root, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = Counter()
    for doc_id, text in docs:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        want[doc_id, len((text or "").encode()), n, n > 1024] += 1
    assert Counter(tuple(r) for r in queries.count_document_tokens(spark, root).collect()) == want


def test_windows_splice_to_the_count_of_the_whole_text(spark, tokenizer_file):
    """Made-up texts: words cut by every window, special strings, long white space, and words longer than a window."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["It's what they'll see, naïve <|endoftext|> 漢字と 12345!? " * 40, "<|endoftext|>" * 60, "x  \n\n \t y'" * 90,
             "a" * 1000 + " b" * 300, " " * 3000, "no breaks'here" * 100 + "é" * 700 + "   " * 99, "short", "", None,
             "short", "ab " * 500, "ab " * 500]
    rows = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_tokens int")
    want = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts))
    for window, overlap in ((64, 24), (101, 50), (1 << 16, 1 << 10)):
        got = token_counts.count_tokens(rows, tokenizer_file, window=window, overlap=overlap).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == want
    assert token_counts.count_tokens(rows.limit(0), tokenizer_file).count() == 0
    with pytest.raises(ValueError):
        token_counts.count_tokens(rows, os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json"))


def plain_clusters(vectors, k, rounds, dims):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, n) in zip(kept, assign()):
            members[n].append(v)
        for n, of in members.items():
            centroids[n] = [sum(column) // len(of) for column in zip(*of)]
    final, inertia = assign(), Counter()
    for distance, n in final:
        inertia[n] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digests[n]) for (i, _), (d, n) in zip(kept, final))


def test_clusters(spark, root):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert Counter(tuple(r) for r in queries.cluster_embeddings(spark, root).collect()) == plain_clusters(vectors, 16, 3, 64)


def test_clusters_of_odd_vectors(spark):
    """Ties, repeated rows, wrong lengths, NULL and non-finite components, fewer vectors than clusters, none at all."""
    vectors = [(i, [float(i % 3), -0.5 * (i % 2)]) for i in range(12)] + [
        (1, [1.0, -0.5]), (20, None), (21, [1.0]), (22, [1.0, None]), (23, [1.0, float("nan")]), (24, [float("-inf"), 1.0]), (25, [])]
    rows = spark.createDataFrame([(*v, "x") for v in vectors], "vec_id bigint, embedding array<double>, cluster string")
    for k in (1, 3, 5, 50):
        got = centroid_clusters.cluster_vectors(rows, clusters=k, dims=2).collect()
        assert Counter(tuple(r) for r in got) == plain_clusters(vectors, k, 3, 2)
    assert centroid_clusters.cluster_vectors(rows.limit(0), dims=2).count() == 0
