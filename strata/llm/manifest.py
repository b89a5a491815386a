"""A Merkle manifest of a corpus: one root digest, and for every document a proof that it belongs to it.

Documents are the leaves.  Those of one source form a tree, in order of their
ids: ``fanout`` digests at a time are hashed into their parent until one is left.
The sources' roots form the upper tree in the same way.

Leaves are dealt into blocks of neighbours (4,096 by default) and each block
hashes its own subtree.  From there on the blocks exchange digests like a
butterfly: in every round, the blocks at the same place of up to ``fanout``
neighbouring subtrees swap the roots of these, and each hashes the common parent
for itself.  After the last
round every block knows the root and all digests beside its way up, so no pass
back down the tree is needed, and no task ever holds more than one block.

Null columns count as missing values, which differ from empty ones.  A null id
comes first, and so does a null source.  Documents with equal ids are ordered by
their digests; repeated rows are leaves of their own.  Only the five columns of
a document count, others are ignored.  An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import id_type, map_texts, stored
from strata.operators.sizing import broadcast_if_small

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"


def record_digest(doc: dict[str, Column] | None = None) -> Column:
    """The digest of a document: each column as its length in bytes, a colon and its value, or ``-``.

    ``doc`` may replace columns, for example by what another copy holds.
    """
    values = [(doc or {}).get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(
        F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values)), 256)


def ranked(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``position`` within its group, from 0, and the ``size`` of the group.

    Rows are sorted in ranges over all tasks, so a large group takes many of
    them; only the number of rows per range and group is summed up.
    """
    rows = stored(df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn(
        "_row", F.monotonically_increasing_id()), "ranked")
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    runs = rows.groupBy(*group, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    so_far = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_range"))
    runs = runs.select(
        *(F.col(g).alias(f"_{g}") for g in group), F.col("_range").alias("_in"),
        (so_far - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*group)).alias("size"))
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group], F.col("_range") == F.col("_in"))
    return rows.join(broadcast_if_small(runs), same).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size")


def exchange(nodes: DataFrame, tree: list[str], fanout: int) -> DataFrame:
    """Hash the nodes of each tree into one root, in rounds of a butterfly exchange.

    ``nodes`` has the columns of ``tree``, ``position`` (from 0), ``size`` (nodes
    in the tree) and ``digest``; others are passed on.  Every node gets its tree's
    root as ``digest``, and in ``proof`` what stands beside it in each run on the way up.
    """
    rows = nodes.withColumn("proof", F.array().cast(PROOF))
    names = rows.columns
    largest = rows.agg(F.max("size")).first()[0] or 0
    span = 1  # leaves below each node that is hashed in this round
    while span < largest:
        lane, child = F.col("position") % span, F.floor(F.col("position") / span)
        parent = F.floor(F.col("position") / (span * fanout))
        # A tree's last subtree may have fewer members than the others; each then serves several lanes.
        members = F.least(F.lit(span), F.col("size") - child * span)
        lanes = F.least(F.lit(span), F.col("size") - parent * span * fanout)
        sent = rows.select("*", lane.alias("lane"), child.alias("child"), parent.alias("parent"),
                           F.explode(F.sequence(lane, lanes - 1, members)).alias("to"))
        run = F.array_sort(F.collect_list(F.struct("child", "digest")).over(Window.partitionBy(*tree, "parent", "to")))
        text = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["digest"]), "")
        beside = F.struct(text(lambda x: x["child"] < F.col("child")).alias("before"),
                          text(lambda x: x["child"] > F.col("child")).alias("after"))
        swapped = sent.withColumn("run", run).where("lane = to").withColumn("beside", beside)
        above = F.sha2(F.concat("beside.before", "digest", "beside.after"), 256)
        more = F.col("size") > span
        rows = swapped.withColumns({
            "digest": F.when(more, above).otherwise(F.col("digest")),
            "proof": F.when(more, F.concat("proof", F.array("beside"))).otherwise(F.col("proof"))}).select(*names)
        span *= fanout
    return rows


def block_tiers(leaves: list[str], size: int, fanout: int, levels: int) -> list[list[str]]:
    """The digests of a block's subtree, level by level, in a tree of ``size`` leaves."""
    tiers = [leaves]
    while size > 1 and len(tiers) <= levels:
        below = tiers[-1]
        tiers.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
        size = -(-size // fanout)
    return tiers


def prove(docs: DataFrame, received: Column | None = None, fanout: int = 16, block_levels: int = 3) -> DataFrame:
    """The manifest of ``docs`` with a proof for every document.

    ``received`` is the digest of the document as someone else holds it
    (:func:`record_digest`), kept beside the true one to be checked.  A block
    hashes ``block_levels`` levels of the tree by itself.

    Returns one row per row of ``docs``: ``doc_id``, ``leaf``, ``received``,
    ``subroot`` (the source's), ``root`` and ``proof``: for every level up to the
    root, the digests ``before`` and ``after`` the document's own in its run.
    """
    leaf = record_digest()
    leaves = docs.select("source", "doc_id", leaf.alias("leaf"), (leaf if received is None else received).alias("received"))
    per_block = fanout**block_levels
    blocks = stored(
        ranked(leaves, ["source"], ["doc_id", "leaf"])
        .groupBy("source", F.floor(F.col("position") / per_block).alias("block"), "size")
        .agg(F.array_sort(F.collect_list(F.struct("position", "doc_id", "leaf", "received"))).alias("leaves")), "blocks")
    roots = map_texts(blocks.select("source", "block", "size", F.col("leaves.leaf").alias("leaves")), _hash_blocks(fanout, block_levels),
                      "source string, position long, size long, digest string")
    lifted = stored(exchange(roots, ["source"], fanout), "subroots")
    subroots = lifted.where("position = 0").select("source", "digest")
    top = exchange(ranked(subroots, [], ["source"]), [], fanout).select(
        F.col("source").alias("_source"), F.col("digest").alias("root"), F.col("proof").alias("_last"))
    above = lifted.join(broadcast_if_small(top), F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("position").alias("_block"), F.col("digest").alias("subroot"), "root",
        F.concat("proof", "_last").alias("above"))
    known = blocks.join(broadcast_if_small(above), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    return map_texts(known.select("size", "leaves", "subroot", "root", "above"), _prove_leaves(fanout, block_levels),
                     f"doc_id {id_type(docs)}, leaf string, received string, subroot string, root string, proof {PROOF}")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a document's digest and its proof."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def _hash_blocks(fanout: int, levels: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_pylist()
            roots = [block_tiers(leaves.as_py(), size, fanout, levels)[-1][0]
                     for leaves, size in zip(batch.column("leaves"), sizes)]
            in_blocks = pa.array([-(-size // fanout**levels) for size in sizes], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("block"), in_blocks, pa.array(roots, pa.string())],
                ["source", "position", "size", "digest"])
    return work


def _prove_leaves(fanout: int, levels: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, leaves, subroot, root, above = (column[row] for column in batch.columns)
                leaves = leaves.values
                tiers = block_tiers(leaves.field("leaf").to_pylist(), size.as_py(), fanout, levels)
                yield pa.RecordBatch.from_arrays(
                    [leaves.field("doc_id"), leaves.field("leaf"), leaves.field("received"),
                     pa.repeat(subroot, len(leaves)), pa.repeat(root, len(leaves)), _proofs(tiers, above.as_py(), fanout)],
                    ["doc_id", "leaf", "received", "subroot", "root", "proof"])
    return work


def _proofs(tiers: list[list[str]], above: list[dict], fanout: int) -> pa.ListArray:
    """The proof of every leaf of a block.  Each node's neighbours are joined once and shared by the leaves below it."""
    leaves = np.arange(len(tiers[0]))
    before, after, places = [], [], []
    for level, tier in enumerate(tiers[:-1]):
        places.append(len(before) + leaves // fanout**level)
        for i in range(len(tier)):
            first = i - i % fanout
            before.append("".join(tier[first:i]))
            after.append("".join(tier[i + 1 : first + fanout]))
    for level in above:
        places.append(np.full(len(leaves), len(before)))
        before.append(level["before"])
        after.append(level["after"])
    beside = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    chosen = np.stack(places, axis=1).ravel() if places else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(leaves) + 1) * len(places), pa.int32()), beside.take(pa.array(chosen)))
