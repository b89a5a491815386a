"""Connected components of links between random-looking keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (columns ``a`` and ``b``).

    In each pass every node moves to its smallest neighbour and the links follow,
    until none is left.  Nodes are digests, so their order is random and a pass
    removes a constant share of them whatever the shape of the component.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next")).select(
            "node", F.least("node", "next").alias("next")), "moves")
        if roots is None:
            roots = moves.withColumnRenamed("next", "root")
        else:
            step = moves.select(F.col("node").alias("root"), "next")
            roots = stored(roots.join(step, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "roots")
        to_a, to_b = (moves.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}")) for c in "ab")
        links = stored(links.join(to_a, "a").join(to_b, "b").select(
            F.col("next_a").alias("a"), F.col("next_b").alias("b")).where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
