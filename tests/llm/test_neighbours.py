"""Nearest neighbours against a search of all vectors.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from strata.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"
ODD = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [1.0] * 23 + [None]), (9005, [float("nan")] * 24),
       (9006, [float("inf")] + [1.0] * 23), (9007, [1.0] * 7), (None, [1.0] * 24)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], 1) for i, v in rows], SCHEMA)


def all_neighbours(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    want = {}
    for own, query in queries:
        scores = np.sqrt(((vectors - np.array(query, dtype=np.float32).astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, scores)) if ids[i] != own][:k]
        want[own] = [(int(ids[i]), scores[i]) for i in order]
    return want


def found(spark, rows, queries, k):
    got = {}
    for r in neighbours.nearest(frame(spark, rows), frame(spark, queries), k).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    return got


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24)) * 3
    vectors = centres[rng.integers(12, size=9000)] + rng.normal(size=(9000, 24))
    rows = list(enumerate(vectors.tolist()))
    queries = rows[::150]
    want, got = all_neighbours(rows, queries, 10), found(spark, rows + ODD, queries + ODD, 10)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    exact = {q: dict(w) for q, w in want.items()}
    hits = sum(i in exact[q] for q, g in got.items() for i, _ in g)
    assert hits / (10 * len(queries)) >= 0.9
    by_id = dict(rows)
    for q, g in got.items():
        assert g == sorted(g, key=lambda x: (x[1], x[0]))
        for i, score in g:
            a, b = (np.array(by_id[x], dtype=np.float32).astype(float) for x in (q, i))
            assert abs(score - np.sqrt(((a - b) ** 2).sum())) < 1e-12


def test_many_equal_vectors_and_repeated_rows(spark):
    same = [0.25] * 24
    other = [(2000 + i, np.random.default_rng(i).normal(size=24).tolist()) for i in range(5)]
    rows = [(i, same) for i in range(1000, 0, -1)] + [(3, same), (3, same)] + other
    got = found(spark, rows, [(3, same), (700, same), (700, same)], 10)
    assert [i for i, _ in got[3]] == [1, 2, *range(4, 12)]
    assert [i for i, _ in got[700]] == list(range(1, 11))
    assert {s for g in got.values() for _, s in g} == {0.0}


def test_few_vectors_and_none(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    assert [i for i, _ in found(spark, rows, rows[:1], 10)[1]] == [3, 2]
    assert found(spark, [], [], 10) == {}
    assert found(spark, ODD[:3], ODD[:3], 10) == {}


def test_chi_square_quantile():
    # Published values of the distribution.
    assert abs(neighbours.chi_square_quantile(0.95, 16) - 26.296) < 1e-3
    assert abs(neighbours.chi_square_quantile(0.5, 2) - 1.386) < 1e-3
