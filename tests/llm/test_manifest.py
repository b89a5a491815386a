"""The Merkle manifest against a plain, recursive one.  All documents are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, block int"


def digest(row) -> str:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha256("".join(map(field, row)).encode()).hexdigest()


def climb(digests: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf the digests beside its way up."""
    beside = [[] for _ in digests]
    tier, span = digests, 1
    while len(tier) > 1:
        for i, own in enumerate(beside):
            node = i // span
            first = node - node % fanout
            own += [tier[j] for j in range(first, min(first + fanout, len(tier))) if j != node]
        tier = [sha256("".join(tier[i : i + fanout]).encode()).hexdigest() for i in range(0, len(tier), fanout)]
        span *= fanout
    return tier[0], beside


def expected(rows, fanout: int) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0, digest(r)) for r in rows if r[1] == s)) for s in sources}
    trees = {s: climb([leaf for _, _, leaf in leaves[s]], fanout) for s in sources}
    root, tops = climb([trees[s][0] for s in sources], fanout)
    return [(i if known else None, leaf, trees[s][0], root, "".join(below + top))
            for s, top in zip(sources, tops) for (known, i, leaf), below in zip(leaves[s], trees[s][1])]


def prove(spark, rows, fanout, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)  # the last two clash with columns of the result
    beside = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "")
    found = manifest.prove(docs, fanout=fanout, **options)
    return found.select("doc_id", "leaf", "subroot", "root", beside.alias("beside"),
                        manifest.folded(F.col("received"), F.col("proof")).alias("folded"))


@pytest.mark.parametrize("fanout, block_levels", [(16, 3), (3, 1), (2, 2)])
def test_manifest_equals_a_plain_one(spark, fanout, block_levels):
    rng = random.Random(3)
    rows = [(i, rng.choice(["hot", "hot", "hot", "b", "é", None]), "en", i, f"Text {i}") for i in range(150)]
    rows += [(None, "hot", None, None, None), (7, "hot", "en", 1, ""), (7, "hot", "en", 1, ""), (500, "single", "de", 3, "ü\n"),
             *((600 + i, f"s{i:02d}", None, 0, "y" * 2000) for i in range(20))]
    rng.shuffle(rows)
    got = [tuple(r) for r in prove(spark, rows, fanout, block_levels=block_levels).collect()]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted((r[:5] for r in got), key=order) == sorted(expected(rows, fanout), key=order)
    assert all(r[5] == r[3] for r in got)


def test_small_manifests(spark):
    assert prove(spark, [], 16).count() == 0
    only = (1, None, None, None, None)
    assert [tuple(r) for r in prove(spark, [only], 16).collect()] == [(1, *[digest(only)] * 3, "", digest(only))]


def test_changed_documents_fail(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"Text {i}", None, None) for i in range(40)], SCHEMA)
    changed = manifest.record_digest({"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))})
    proofs = manifest.prove(docs, changed)
    wrong = proofs.where(manifest.folded(F.col("received"), F.col("proof")) != F.col("root"))
    assert sorted(r["doc_id"] for r in wrong.collect()) == list(range(0, 40, 3))
