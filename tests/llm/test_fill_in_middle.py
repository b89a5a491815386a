"""Fill-in-middle texts against a plain version on Python strings.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import fill_in_middle as fim


def plain_version(doc_id, text, unit, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit", ["line", "char"])
def test_moved_middles(spark, unit):
    rng = random.Random(8)
    parts = ["a", "word ", "\n", "\n\n", "é", "中文", "🙂", "\r\n", "<", "<P", ">", " ", "\0"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 40)))) for i in range(300)]
    rows += [(None, "no id\nat all"), (1000, None), (1001, ""), (1001, ""), (1002, "has a <S> mark\n"), (1003, "\n"),
             (1004, "é" * 30_000 + "\n" + "x" * 30_000)]
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in rows], "doc_id long, text string, n int, form string")
    moved = fim.move_middles(docs.repartition(3), unit=unit)
    got = moved.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    order = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted((plain_version(i, t, unit) for i, t in rows), key=order)


def test_shares_and_marks(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one\ntwo\nthree").alias("text"))
    marks = fim.Marks("[[prefix]]", "[[suffix]]", "[[middle]]")
    moved = fim.move_middles(docs, percent=60, spm_percent=25, marks=marks)
    assert moved.where(fim.restored(F.col("output"), F.col("form"), marks) != "one\ntwo\nthree").count() == 0
    shares = {r["form"]: r["count"] / 2000 for r in moved.groupBy("form").count().collect()}
    assert abs(shares["plain"] - 0.4) < 0.05 and abs(shares["spm"] - 0.15) < 0.04
    assert fim.move_middles(docs.limit(0)).count() == 0


def test_marks_that_could_be_confused():
    for marks in (("<a", "a>", "<m>"), ("<p>", "<p>", "<m>"), ("", "<s>", "<m>"), ("<<p>>", "p", "<m>")):
        with pytest.raises(ValueError):
            fim.Marks(*marks)
