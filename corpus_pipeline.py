"""The corpus pipeline: from raw documents to a training mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the step before kept and ``sf_dir`` holds the other tables as
``<name>.parquet``, and returns a DataFrame. All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, mixture, queries, secret_scan, simhash_dedup, toxicity
from strata.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier predicts as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return simhash_dedup.keep_one_of_each(docs, radius=2, shingle=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    leaks = decontaminate.flag_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    own = {name: f"_own_{name}" for name in ("format_spans", "secret_spans")}
    found = secret_scan.find_secrets(docs.withColumnsRenamed(own))
    return (found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans"))).drop(*own)
            .withColumn("n_chars", F.length("text").cast("long"))
            .withColumnsRenamed({new: name for name, new in own.items()}).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; one row per document and epoch."""
    return mixture.mix_to_weights(docs, [queries.domain(F.col("source")), F.col("lang"), F.col("source")],
                                  queries.MIX_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
