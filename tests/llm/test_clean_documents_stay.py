"""Inputs that once crashed a text operator or lost clean text. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import html_extract, line_quality, mixture, secret_scan, simhash_dedup, substring_dedup
from strata.llm.chat_digest import digest_conversations

PROSE = " ".join(f"Word{i} follows the one before it, and so on." for i in range(12))


def test_long_white_space_in_a_chat(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "### " + "\t" * 2_500]
    rows = spark.createDataFrame([(i, 0, "assistant", t) for i, t in enumerate(texts)], "conv_id int, turn int, role string, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert {r.conv_id: r.loss_chars for r in digest_conversations(rows, vocabulary).collect()} == {i: len(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("depth", [2, 45, 300])
def test_menu_beside_a_deeply_nested_article(spark, depth):
    page = ("<div>" * depth + "<div class=links><a href=/a>One</a> <a href=/b>Two</a></div>"
            f"<a name=top><div class=text><p>{PROSE}</p></div>" + "</div>" * depth)
    rows = spark.createDataFrame([("http://a.example/", page, "x", "y")], "url string, html string, _host string, _path string")
    got = html_extract.extract_articles(rows).first()
    assert got.article == PROSE and (got._host, got._path) == ("x", "y")


def test_unrelated_texts_that_share_an_id_both_stay(spark):
    texts = [(1, PROSE), (1, "Nothing here is like the other text at all, not one line of it."), (1, PROSE), (2, PROSE), (3, None)]
    rows = spark.createDataFrame(texts, "doc_id int, text string")
    assert sorted(simhash_dedup.keep_one_of_each(rows).collect(), key=str) == sorted([texts[0], texts[1], texts[4]], key=str)


def test_names_and_paths_are_no_secrets_but_random_keys_are(spark):
    draw = random.Random(5)
    words = ("get set user account service order item value factory handler request response list map builder config manager "
             "payment customer loan report daily index table column reader writer stream batch source target").split()
    names = ["".join(w.title() for w in draw.choices(words, k=5)) for _ in range(200)]
    names = [name[0].lower() + name[1:] for name in names]
    paths = ["/".join(["src", "main", *draw.choices(words, k=4), draw.choice(words).title()]) for _ in range(200)]
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    found = []
    for texts in (names, paths, keys):
        rows = secret_scan.find_secrets(spark.createDataFrame([(t, 1) for t in texts], "text string, _random int"))
        assert "_random" in rows.columns
        found.append(rows.filter(F.size("secret_spans") > 0).count())
    assert found[0] <= 2 and found[1] <= 2 and found[2] >= 190, found


def test_branches_without_weight_leave_their_budget_to_others(spark):
    leaves = spark.createDataFrame([(["web", "en"], 1000), (["web", "de"], 100), (["forum", "en"], 1000)],
                                   "path array<string>, tokens bigint")
    got = mixture.budget_leaves(leaves, 2, {("web", "en"): 0}, F.lit(400.0), 1).collect()
    assert {tuple(r.path): round(r.budget) for r in got} == {("web", "en"): 0, ("web", "de"): 100, ("forum", "en"): 300}


def test_poems_recipes_and_code_are_no_menus(spark):
    poem = "\n".join(["The wind sleeps", "The tide turns", "No bird sings", "The lamp burns", "A door creaks", "The snow falls",
                      "One bell rings", "Night calls"])
    recipe = "\n".join(["200 g flour", "2 eggs", "100 ml milk", "1 pinch salt", "20 g butter", "some sugar", "3 apples", "a lemon"])
    code = "\n".join(["def add(a, b)", "    c = a", "    c += b", "    return c", "end", "x = 3", "y = 4", "z = add x y", "print z"])
    menu = "\n".join(["Home", "Products", "Prices", "About us", "Contact"])
    rows = spark.createDataFrame([(0, poem), (1, recipe), (2, code), (3, menu + "\n" + PROSE)], "_words int, text string")
    got = [(r.kept, r.clean_text) for r in line_quality.clean_lines(rows, max_repeated=100).orderBy("_words").collect()]
    assert got == [(True, poem), (True, recipe), (True, code), (True, PROSE)]


def test_a_repeated_passage_costs_its_block_one_entry_per_batch(spark):
    """100,000 copies ask about their phrases once, and all but the first are still cut."""
    passage = " ".join(f"w{i}" for i in range(15))
    sizes = []
    for copies in (10, 100_000):
        ids = pa.array(range(copies), pa.int64())
        batch = pa.RecordBatch.from_arrays([ids, pa.array([passage.encode()] * copies)], names=["doc_id", "text"])
        rows = [r for b in substring_dedup._phrases(13, 4)(iter([batch])) for r in b.to_pylist()]
        asked = [substring_dedup.unpack(r["data"], np.uint64, np.uint32)[0] for r in rows if r["kind"] == substring_dedup.PHRASES]
        sizes.append(sum(map(len, asked)))
    assert sizes == [3, 3]
    docs = spark.range(2000, numPartitions=3).select(F.col("id").alias("doc_id"), F.lit(passage).alias("text"))
    got = substring_dedup.remove_repeated_passages(docs).groupBy("n_removed").count().collect()
    assert {r.n_removed: r["count"] for r in got} == {0: 1, 15: 1999}
