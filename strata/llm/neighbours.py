"""Approximate nearest neighbours by low-dimensional stable projections.

Every vector is projected to 16 dimensions with normally distributed weights.
The squared ratio of projected to true distance then follows a chi-square
distribution, whatever the data.  A search walks through the candidates in
order of projected distance and verifies them on the original vectors.  It stops
at the first candidate so far out that, with 95% certainty, nothing beyond it
could be nearer than the worst neighbour found.

The projected space is cut into the cells of a kd-tree, whose planes are fitted
on a bounded sample; all vectors are indexed.  A query first visits the cell it
lies in.  The same test, applied to the distance of the other cells, then tells
which of them it has to visit.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do those of another length than most or without an id.  Of equal vectors, only
those with the smallest ids can be among the nearest, so no more of them are
indexed.  A repeated row counts once; rows with one id but different vectors are
candidates of their own.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import map_texts, stored

DIMENSIONS = 16
CERTAINTY = 0.95
CELL_ROWS = 4096  # vectors compared with a pack of queries at once
PACK = 256
MOST_CELLS = 4096
SAMPLE = 20_000  # vectors on which the planes are fitted
STEP = 128  # candidates verified between two tests


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The value below which a chi-square variable of an even number of dimensions lies with this probability."""
    def below(x: float) -> float:
        terms = (math.exp(i * math.log(x / 2) - math.lgamma(i + 1) - x / 2) for i in range(dimensions // 2))
        return 1 - sum(terms)

    low, high = 1e-9, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass(frozen=True)
class CellTree:
    """Projection weights and the planes of a kd-tree with ``2**len(axes)`` cells."""

    weights: np.ndarray
    axes: np.ndarray  # the axis cut at each level
    cuts: np.ndarray  # the planes, in the order of a heap

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for axis in self.axes:
            node = 2 * node + 1 + (points[:, axis] >= self.cuts[node])
        return node - len(self.cuts)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of every point to every cell."""
        beyond = np.zeros((len(points), 1, self.weights.shape[1]))
        first = 0
        for axis in self.axes:
            gap = points[:, axis, None] - self.cuts[first : 2 * first + 1]
            first = 2 * first + 1
            below, above = beyond.copy(), beyond
            below[:, :, axis] = np.maximum(below[:, :, axis], gap)
            above[:, :, axis] = np.maximum(above[:, :, axis], -gap)
            beyond = np.stack((below, above), axis=2).reshape(len(points), first + 1, -1)
        return (beyond**2).sum(axis=2)


def fit(sample: np.ndarray, rows: int, seed: int = 5) -> CellTree:
    """A tree with about ``CELL_ROWS`` of ``rows`` vectors in a cell, ``MOST_CELLS`` cells at most."""
    weights = np.random.default_rng(seed).normal(size=(sample.shape[1], DIMENSIONS))
    points = sample @ weights
    wanted = min(rows / CELL_ROWS, MOST_CELLS, len(sample) / 8)
    levels = max(0, math.ceil(math.log2(max(wanted, 1))))
    axes = np.argsort(-points.var(axis=0))[np.arange(levels) % DIMENSIONS] if levels else np.zeros(0, dtype=np.int64)
    cuts, groups = [], [points]
    for axis in axes:
        planes = [float(np.median(g[:, axis])) if len(g) else 0.0 for g in groups]
        cuts += planes
        groups = [part for g, cut in zip(groups, planes) for part in (g[g[:, axis] < cut], g[g[:, axis] >= cut])]
    return CellTree(weights, axes, np.array(cuts))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors found nearest to each query by Euclidean distance, its own id excepted.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1; of equal distances the smaller id comes first), ``vec_id`` and
    ``score``, the distance in double precision.
    """
    vectors, queries = usable(vectors), usable(queries)
    common = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, rows = common or (0, 0)
    vectors, queries = (v.where(F.size("embedding") == length) for v in (vectors, queries))
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = vectors.where(share < SAMPLE / max(rows, 1)).select("embedding").toArrow().column(0).combine_chunks()
    tree = fit(matrix(sample, length), rows)
    cells = len(tree.cuts) + 1
    parts = max(1, round(rows / (cells * CELL_ROWS)))  # more than one only beyond MOST_CELLS

    alike = Window.partitionBy("embedding").orderBy("vec_id")
    first = vectors.withColumn("_nth", F.dense_rank().over(alike)).where(F.col("_nth") <= k + 1).drop("_nth")
    located = map_texts(first.dropDuplicates(["embedding", "vec_id"]), _locate(tree), "vec_id long, embedding array<double>, cell long")
    index = stored(
        located.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("vectors")), "vector-index")

    packs = max(1, -(-queries.count() // PACK))

    def visit(asked: DataFrame) -> DataFrame:
        packed = (
            asked.select("query_id", "embedding", "worst", F.explode("cells").alias("cell"))
            .groupBy("cell", F.pmod(F.xxhash64("query_id"), F.lit(packs)).alias("pack"))
            .agg(F.collect_list(F.struct("query_id", "embedding", "worst")).alias("queries")))
        pairs = index.join(packed, "cell").select("vectors", "queries")
        return map_texts(pairs, _search(tree, k), "query_id long, vec_id long, score double")

    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    unbounded = queries.withColumn("worst", F.lit(float("inf")))
    home = stored(visit(map_texts(unbounded, _choose_cells(tree, home=True), ASKED)), "home-cells")
    worst = home.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") == k)
    bounded = queries.join(worst.select("query_id", F.col("score").alias("worst")), "query_id", "left").fillna(float("inf"), "worst")
    away = visit(map_texts(bounded, _choose_cells(tree, home=False), ASKED))
    return home.union(away).withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


ASKED = "query_id long, embedding array<double>, worst double, cells array<long>"
REACH = chi_square_quantile(CERTAINTY, DIMENSIONS)


def matrix(vectors: pa.Array, length: int | None = None) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), length if length is not None else -1) if len(vectors) else values.reshape(0, length or 0)


def slack(points: np.ndarray) -> np.ndarray:
    """What rounding may add to the squared projected distance of equal vectors."""
    return 1e-9 * (points**2).sum(axis=-1)


def _locate(tree: CellTree):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("embedding")
                cells = tree.cell_of(tree.project(matrix(vectors)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), vectors.cast(pa.list_(pa.float64())), pa.array(cells)], ["vec_id", "embedding", "cell"])
    return work


def _choose_cells(tree: CellTree, home: bool):
    """The cell a query lies in, or all others that may hold something nearer than ``worst``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64)
                points = tree.project(matrix(rows.column("embedding")))
                own = tree.cell_of(points)
                if home:
                    cells = [[cell] for cell in own]
                else:
                    reach = REACH * rows.column("worst").to_numpy() ** 2 + slack(points)
                    open_ = tree.squared_distances(points) <= reach[:, None]
                    open_[np.arange(len(own)), own] = False
                    cells = [np.flatnonzero(row) for row in open_]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("query_id"), rows.column("embedding").cast(pa.list_(pa.float64())), rows.column("worst"),
                     pa.array(cells, pa.list_(pa.int64()))], ["query_id", "embedding", "worst", "cells"])
    return work


def _search(tree: CellTree, k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for near, asked in zip(batch.column("vectors"), batch.column("queries")):
                ids, vectors = near.values.field("vec_id").to_numpy(), matrix(near.values.field("embedding"))
                points = tree.project(vectors)
                own, worst = (asked.values.field(c).to_numpy() for c in ("query_id", "worst"))
                found = [
                    _nearest_in_cell(ids, vectors, points, query, own[i], worst[i], tree.project(query), k)
                    for i, query in enumerate(matrix(asked.values.field("embedding")))]
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, counts)), *(pa.array(np.concatenate([f[i] for f in found])) for i in range(2))],
                    ["query_id", "vec_id", "score"])
    return work


def _nearest_in_cell(ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, query: np.ndarray, own: int,
                     worst: float, point: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the nearest vectors of a cell, if nearer than ``worst``."""
    far = ((points - point) ** 2).sum(axis=1)
    spare = slack(point)
    inside = np.flatnonzero((far <= REACH * worst**2 + spare) & (ids != own))
    inside = inside[np.argsort(far[inside])]
    best, scores = ids[:0], np.zeros(0)
    for start in range(0, len(inside), STEP):
        if far[inside[start]] > REACH * worst**2 + spare:
            break
        step = inside[start : start + STEP]
        best = np.concatenate((best, ids[step]))
        scores = np.concatenate((scores, np.sqrt(((vectors[step] - query) ** 2).sum(axis=1))))
        order = np.lexsort((best, scores))[:k]
        best, scores = best[order], scores[order]
        if len(best) == k:
            worst = min(worst, scores[-1])
    return best, scores
