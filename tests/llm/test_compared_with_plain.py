"""Operators against straightforward single-machine versions, on whole small tables."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import plain
from strata.llm import queries
from strata.llm.chat_digest import digest_conversations


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def docs(spark, root):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]


def test_quality_figures(spark, root, docs):
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                 for r in queries.judge_quality(spark, root).collect())
    assert got == sorted((i, *plain.quality(t)) for i, t in docs)


def test_secret_formats(spark, root, docs):
    got = {r.doc_id: (r.base_sha256, r.n_assign + r.n_access + r.n_hex) for r in queries.scan_secrets(spark, root).collect()}
    for i, t in docs:
        spans = plain.secrets(t)
        assert got[i] == (plain.sha(",".join(spans)), len(spans))


def test_repeated_passages(spark, root, docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.cut_repeated_passages(spark, root).collect()}
    want = plain.repeated_passages(docs)
    assert got == {i: (n, gone, plain.sha(kept)) for i, (n, gone, kept) in want.items()}


def test_simhash_components(spark, root, docs):
    prints = {i: plain.simhash(t) for i, t in docs}
    want = plain.components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.group_near_duplicates(spark, root).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_benchmark_leaks(spark, root, docs):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    got = {(r.doc_id, r.item_id) for r in queries.find_benchmark_leaks(spark, root).collect()}
    assert got == {(i, k) for i, t in docs for k, item in items if plain.containment(item, t) >= 0.8}


def test_conversations_read_back(spark, root):
    rows = spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in digest_conversations(rows, vocabulary).collect()}
    grouped = plain.by_key((r.conv_id, (r.turn if r.turn is not None else -1, r.role, r.text)) for r in rows.collect())
    assert got == {i: plain.conversation(turns) for i, turns in grouped.items()}
