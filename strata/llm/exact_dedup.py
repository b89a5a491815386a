"""Exact duplicates of whole texts, merged without a hot task.

Texts are equal when identical after replacing each run of white space by one
space.  Groups are merged in three steps that all compare the full text: within
each map task (partial aggregation), within digest groups salted by the task
that read the row, and across the salts.  A text that holds a third of all rows
therefore reaches the last step as at most ``salts`` rows.

A null text counts as empty.  A document is known by its ``doc_id``; of equal
texts the smallest id stays, and null ids come after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64


def normal_text(text: Column) -> Column:
    """The text with every run of white space (tab to carriage return, space) as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id``, ``group_size``."""
    salted = docs.select(
        docs["doc_id"], normal_text(docs["text"]).alias("content"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    )
    within = salted.groupBy("salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return within.groupBy("content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
    ).select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")


def label_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows that repeat both id and text are one document twice; all of them read
    ``kept``.  ``drop_duplicates`` keeps one of them.
    """
    keyed = docs.select(docs["doc_id"], F.sha2(normal_text(docs["text"]), 256).alias("text_sha256"))
    return keyed.join(text_groups(docs, salts), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, exactly one for each distinct text, with all columns."""
    id_key = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    winners = text_groups(docs, salts).select(
        F.struct("text_sha256", id_key("keep_id").alias("id")).alias("_winner"))
    row = F.struct(F.sha2(normal_text(docs["text"]), 256).alias("text_sha256"),
                   F.coalesce(docs["doc_id"].cast("string"), F.lit("")).alias("id"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), row.alias("_winner"))
    return rows.join(winners, "_winner", "left_semi").dropDuplicates(["_winner"]).select("_row.*")
