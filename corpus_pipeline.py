"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, exact_dedup, near_dedup, toxicity
from strata.llm.batches import documents, stored
from strata.llm.queries import tokenizer_file
from strata.operators.sizing import broadcast_if_small
from strata.runtime import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a classifier learnt from ``labels`` takes for toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    toxic = stored(toxicity.score_texts(docs, model).where("score >= 0.5").select("doc_id").distinct(), "toxic")
    return docs.join(broadcast_if_small(toxic), "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.round_trip(docs, path).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), F.decode("text", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
