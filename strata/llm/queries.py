"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns the full result for its
table.  Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, exact_dedup, fill_in_middle, language, licenses, near_dedup
from strata.llm import neighbours, repeats, secrets, token_files, toxicity
from strata.llm.batches import documents, stored
from strata.runtime import new_run_dir, table_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, by a forest trained on their undoubted findings and on typical cases."""
    docs = documents(spark, data_dir)
    dictionary = secrets.common_words(docs)
    found = stored(secrets.candidates(docs), "candidates")
    model = secrets.fit(secrets.label_by_format(found), dictionary, secrets.typical_findings(spark))
    return secrets.judge(found, model, dictionary)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each of the equal texts."""
    return exact_dedup.label_duplicates(documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two folds of three."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four folds of five."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontaminate.find_leaks(documents(spark, data_dir), items)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.group_near_duplicates(documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is a repeat of 200 bytes or more, and a digest of the rest."""
    found = repeats.remove_repeats(documents(spark, data_dir))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe what is read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    return bpe.round_trip(documents(spark, data_dir), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-middle forms of all documents, cut at lines, with digests of output and restored text."""
    moved = fill_in_middle.move_middles(documents(spark, data_dir))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
