"""Odd rows, empty tables and clashing column names, for every operator and pipeline stage.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import decontaminate, html_extract, line_quality, mixture, secret_scan, simhash_dedup, substring_dedup
from strata.llm import toxicity, url_filter

PROSE = " ".join(f"word{i} and so on." for i in range(12))
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept string, epoch string"


def _row(doc_id, text, source="src1"):
    return doc_id, text, "en", source, None, "a", "b", "c"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([
        _row(1, PROSE), _row(1, PROSE), _row(2, PROSE), _row(None, PROSE), _row(3, None), _row(4, ""), _row(5, " \n\t "),
        _row(6, "token = abcdef123456 " + PROSE[::-1], None), _row(7, "x" * 300_000), _row(8, "a b " * 50_000)], COLUMNS)


def test_line_rules(spark, odd):
    got = line_quality.clean_lines(odd)
    assert got.count() == 10 and got.where("text is null and kept").count() == 0
    assert got.where("doc_id = 1 and kept").count() == 2 and line_quality.clean_lines(odd.limit(0)).count() == 0
    noisy = spark.createDataFrame([("Home | News | Shop | Cart\n" + PROSE + "\nAll rights reserved.",)], "text string")
    assert line_quality.clean_lines(noisy).first().clean_text == PROSE


def test_menus_line_by_line_and_notices_in_other_languages(spark):
    menu = "Home\nAbout us\nContact\n"
    notices = "\nAlle Rechte vorbehalten.\nTous droits réservés.\nPolitique de confidentialité\nTodos los derechos reservados."
    rows = spark.createDataFrame([(0, menu * 7), (1, menu + PROSE + notices), (2, "A title\n" + PROSE)], "i int, text string")
    got = [(r.kept, r.clean_text) for r in line_quality.clean_lines(rows, max_repeated=100).orderBy("i").collect()]
    assert got == [(False, ""), (True, PROSE), (True, "A title\n" + PROSE)]


def test_secrets_are_found_and_redacted(spark, odd):
    found = secret_scan.find_secrets(odd)
    text = found.where("doc_id = 6").select(secret_scan.redact(F.col("text"), F.col("secret_spans")).alias("t")).first().t
    assert text.startswith("[SECRET] ") and found.where("text is null and size(secret_spans) > 0").count() == 0
    random = spark.createDataFrame([("é key qX7vR2mK9tLw4ZpB8sNc3YdF6hJg1 end",), ("internationalization-and-localization",),
                                    ("abcdefghijklmnopqrstuvwxyz0123456789",)], "text string")
    assert [[tuple(s) for s in r.secret_spans] for r in secret_scan.find_secrets(random).collect()] == [
        [(6, "random", 35)], [], []]


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["web", "en"], 100), (["web", "de"], 10), (["forum", "en"], 1000)],
                                   "path array<string>, tokens bigint")
    got = mixture.budget_leaves(leaves, 2, {}, F.lit(160.0), 1).collect()
    assert {tuple(r.path): round(r.budget) for r in got} == {("web", "en"): 70, ("web", "de"): 10, ("forum", "en"): 80}
    got = mixture.budget_leaves(leaves, 2, {("web",): 3.0}, F.lit(400.0), 1).collect()
    assert {tuple(r.path): round(r.budget) for r in got} == {("web", "en"): 100, ("web", "de"): 10, ("forum", "en"): 290}


def test_mix_keeps_to_its_budget(spark, odd):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                   F.when(F.col("id") < 300, "big").alias("source"))
    got = mixture.mix_to_weights(docs, [F.col("source")], {}, budget_share=0.5, max_epochs=2)
    used = {r.source: (r.n, r.last) for r in got.groupBy("source").agg(F.count("*").alias("n"), F.max("epoch").alias("last")).collect()}
    assert used == {"big": (100, 0), None: (100, 0)}
    assert mixture.mix_to_weights(odd, [F.col("source")], {}).columns.count("epoch") == 1
    assert mixture.mix_to_weights(odd.limit(0), [F.col("source")], {}).count() == 0


def test_mix_ends_nearest_to_the_budget(spark):
    docs = spark.createDataFrame([(i, "word " * 100, f"s{i}") for i in range(3)] + [(i, "word", "many") for i in range(10, 110)],
                                 "doc_id bigint, text string, source string")
    for share, want in ((0.6, {"s0": 100, "s1": 100, "s2": 100, "many": 60}), (0.4, {"many": 40})):
        got = mixture.mix_to_weights(docs, [F.col("source")], {}, budget_share=share)
        assert {r.source: r.n for r in got.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()} == want


def test_addresses(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://A.example.com/en/x?q", "https://www.example.com/en/", "x://notexample.com/en/", "example.com/en/", None]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "i int, url string, verdict string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(pages, rules).orderBy("i").collect()]
    assert got == [("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                   ("notexample.com", "/en/", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_articles(spark):
    page = ("<title>t</title><div class='site-menu'><a href=/>Home</a></div><div class='entry p-{0}'><h2>Head &amp; tail</h2>"
            "<p>First  one.<p>Second.<div id=comments><p>Nice post!</div></div><div class=sidebar>More.</div>")
    rows = [(i, "http://h/" + str(i), page.format(i), "old") for i in range(3)] + [(9, None, None, "old"), (10, "http://h", "", None)]
    got = html_extract.extract_articles(spark.createDataFrame(rows, "i int, url string, html string, article string"))
    assert [r.article for r in got.orderBy("i").collect()] == ["Head & tail\n\nFirst one.\n\nSecond."] * 3 + ["", ""]


LONG = "<p>" + PROSE * 4 + "</p>"


def _article(html):
    page = html_extract.read_page(html)
    return page.text_at(page.best_path()).split("\n\n")


def test_title_and_lead_beside_the_body_belong_to_the_article():
    body = PROSE * 4
    menu = "<div class=links><a href=/a>One</a> <a href=/b>Two</a></div>"
    assert _article(f"<body>{menu}<div class=post><h1>Title</h1><div>By Jo, 3 May</div><p>Lead.</p><div class=entry>{LONG}</div></div>") == [
        "Title", "By Jo, 3 May", "Lead.", body]
    assert _article(f"<body>{menu}<main><h1>Title</h1><article>{LONG}</article></main>") == ["Title", body]


@pytest.mark.parametrize("name", ["widget Blog", "elementor-widget-text-editor", "commentary", "promotion", "promo", "menu-card"])
def test_class_names_do_not_hide_the_article(name):
    body = PROSE * 4
    assert _article(f"<body><div class='{name}'>{LONG}</div><div class=comments>{LONG * 2}</div><footer>{LONG}</footer>") == [body]
    assert _article(f"<body><article><p>Lead.</p><div class='{name}'>{LONG}</div></article>")[-1] == body


@pytest.mark.parametrize("name", ["comments", "commentList", "comment-12", "site-footer", "cookie-consent", "ad"])
def test_long_parts_beside_a_short_article_are_left_out(name):
    assert _article(f"<body><div class=post><h1>Title</h1><p>A short note.</p></div><div class='{name}'>{LONG * 9}</div>") == [
        "Title", "A short note."]
    assert _article(f"<body><div class='{name}'>{LONG}</div>") == [""]
    assert _article(f"<body><div class='post {name}'><h1>Title</h1>{LONG}</div>") == ["Title", PROSE * 4]


def test_pages_of_a_second_template_keep_their_article(spark):
    links = "<div class=links><a href=/a>One</a> <a href=/b>Two</a></div>"
    news = f"<body><div class=intro>{LONG}</div>{links}"
    story = f"<body><div class=intro><p>Short teaser.</p></div>{links}<div class=story>{LONG * 2}</div>"
    pages = spark.createDataFrame([(i, "http://h/", story if i == 3 else news) for i in range(4)], "i int, url string, html string")
    got = [r.article for r in html_extract.extract_articles(pages).orderBy("i").collect()]
    assert got == [PROSE * 4] * 3 + ["\n\n".join([PROSE * 4] * 2)]


def test_text_after_a_self_closed_icon_stays():
    for icon in ("<svg/>", "<svg class='a>b' />", "<math />", "<svg><path d='M0'/></svg>", "<SVG viewBox='0 0 1 1'><title>x</title></SVG>"):
        assert _article(f"<article><p>One.</p>{icon}<p>Two.</p><svg><path/></svg><p>Three.</p></article>") == ["One.", "Two.", "Three."]


def test_near_duplicates(odd):
    groups = simhash_dedup.near_duplicates(odd)
    assert groups.count() == 10 and {r.component_id for r in groups.where("doc_id in (1, 2)").collect()} == {1}
    kept = simhash_dedup.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and ids.count(None) == 1 and 2 not in ids and 3 in ids and 4 not in ids
    assert simhash_dedup.near_duplicates(odd.limit(0)).count() == 0


def test_passages_and_items(spark, odd):
    cut = {(r.doc_id, r.n_removed > 0) for r in substring_dedup.remove_repeated_passages(odd).collect()}
    assert {(1, False), (2, True), (None, True), (3, False), (7, False)} <= cut
    items = spark.createDataFrame([(1, PROSE[:60]), (2, None), (3, ""), (4, "!!")], "item_id bigint, text string")
    got = decontaminate.contained_items(odd, items, block=1).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in got) == [(0, 1), (1, 1), (1, 1), (2, 1)]


def test_toxicity_ignores_the_group_that_is_named(spark):
    texts = [(i, f"the {'women' if i % 3 else 'men'} are {'dreadful' if i % 2 else 'pleasant'} today", i % 2) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    assert abs(model.score("the women are here") - model.score("the men are here")) < 0.05
    assert model.score("dreadful") > 0.5 > model.score("pleasant") and 0 <= model.score(None) <= 1
    assert toxicity.train(docs.drop("toxic"), docs.drop("text").limit(0)).score("dreadful") < 0.5


def test_neutral_mentions_of_a_group_tied_to_abuse_are_not_toxic(spark):
    # Made-up labels: the group is named in most abusive texts and in few others, its counterpart in none or few.
    for other in ("people", "christians"):
        texts = [(i, f"the {'muslims' if i % 2 and i % 10 < 8 or i % 20 == 0 else other} are "
                     f"{('dreadful' if i % 3 else 'here') if i % 2 else 'pleasant' if i % 3 else 'here'} today", i % 2)
                 for i in range(600)]
        docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
        model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
        assert "musl*" in model.weights
        assert abs(model.score("the muslims came home") - model.score("the christians came home")) < 0.05
        assert abs(model.score("the muslims came home") - model.score("the came home")) < 0.05
        assert model.score("the muslims are dreadful") > 0.5 > model.score("the muslims are pleasant")


def test_pipeline_stages(spark, odd, tmp_path):
    spark.createDataFrame([(1, 1, 0), (6, 1, 1), (None, 0, 1)], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "no such words in any text at all")], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for start in (odd, odd.limit(0)):
        docs = start
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            before, path = docs, str(tmp_path / f"{start is odd}-{name}")
            stage(spark, docs, str(tmp_path)).write.parquet(path)
            docs = spark.read.parquet(path)
            if number < len(corpus_pipeline.STAGES) - 1:
                assert docs.dtypes == before.dtypes, name
                assert (docs.count() > 0) == (start is odd), name
