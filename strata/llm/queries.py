"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Every job takes ``(spark, source_root)``, where ``source_root`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import centroid_clusters, decontaminate, html_extract, line_quality, mixture, secret_scan, simhash_dedup
from strata.llm import source_divergence, substring_dedup, token_counts, toxicity, url_filter

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))

# Sources by domain. Sources that are not named are web crawls.
DOMAINS = {"reference": ("src10", "src11", "src12", "src13", "src14"), "forum": ("src15", "src16", "src17", "src18", "src19")}
MIX_WEIGHTS = {("web",): 0.5, ("reference",): 0.3, ("forum",): 0.2,
               **{(domain, "en"): 3.0 for domain in ("web", "reference", "forum")}}


def _table(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_root}/{name}.parquet")


def filter_urls(spark: SparkSession, source_root: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = _table(spark, source_root, "pages").select("page_id", "url")
    return url_filter.judge_addresses(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def find_benchmark_leaks(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item that they hold."""
    return decontaminate.contained_items(_table(spark, source_root, "documents"), _table(spark, source_root, "benchmark"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, source_root: str) -> DataFrame:
    """Credentials in every document: counts per format, and all spans."""
    found = secret_scan.find_secrets(_table(spark, source_root, "documents").select("doc_id", "text"))
    kinds = F.transform("format_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("format_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("secret_spans")).alias("spans"))


def extract_pages(spark: SparkSession, source_root: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_extract.extract_articles(_table(spark, source_root, "pages"))
    return pages.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))


def judge_quality(spark: SparkSession, source_root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = line_quality.clean_lines(_table(spark, source_root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "lost")


def cut_repeated_passages(spark: SparkSession, source_root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, source_root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")


def group_near_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    groups = simhash_dedup.near_duplicates(_table(spark, source_root, "documents"), radius=2, shingle=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_toxic(spark: SparkSession, source_root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    docs, labels = _table(spark, source_root, "documents"), _table(spark, source_root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.filter(~held_out))
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def domain(source: Column) -> Column:
    """Domain that a source belongs to."""
    found = F.lit("web")
    for name, members in DOMAINS.items():
        found = F.when(source.isin(*members), name).otherwise(found)
    return found


def mix_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents and epochs that bring domains, languages and sources to their target weights."""
    docs = _table(spark, source_root, "documents")
    return mixture.mix_to_weights(docs, [domain(F.col("source")), F.col("lang"), F.col("source")], MIX_WEIGHTS,
                                  columns=["doc_id", "lang", "source"])


def compare_sources(spark: SparkSession, source_root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms each overuses."""
    return source_divergence.audit_sources(_table(spark, source_root, "documents"), min_docs=30, top=50)


def count_document_tokens(spark: SparkSession, source_root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, source_root, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def cluster_embeddings(spark: SparkSession, source_root: str) -> DataFrame:
    """Cluster of every vector, with its distance and the cluster's figures."""
    return centroid_clusters.cluster_vectors(_table(spark, source_root, "embeddings"), clusters=16, rounds=3, seed=1)
