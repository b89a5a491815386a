"""Near duplicates by order-aware MinHash and banded alignment.

A text is the sequence of its five-word shingles (lower case, letters and
digits only), each labelled with how often it occurred before.  Each of many
hash functions picks the two shingles with the smallest values and keeps them in
text order, so a sketch agrees only if the texts share both and in that order.
Texts that agree in a band of sketches are candidates.  They are near copies if
an alignment of their shingles within the band that the threshold allows finds
enough matches: matches / (all shingles - matches) >= ``similarity``.

Equal word sequences are merged first, and the rest of the work sees one of
them.  In a bucket of candidates each text is first compared with the one that
shares most buckets with others, which in a group of edited copies is the least
edited.  After that only texts in different components are compared, and of them
only those that could be similar at all: a text's matches are bounded by how many
of its shingles any other such text has, and the shingles that a pair does not
share are at least as many as the bits in which the texts' parities differ.  Both
bounds are exact, so no candidate link between components is left out.

Null and wordless texts take part with their characters as one word.  A group is
named by its smallest ``doc_id``; rows without an id are left alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import coded_pieces, id_and_text, id_type, map_texts, slices, stored
from strata.llm.components import components
from strata.operators.sizing import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 3
#: The low bits of a hash value hold the shingle's position.
POSITION = np.uint64((1 << 28) - 1)
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: 64-bit words of a text's parities: each bit tells whether an odd number of shingles falls on it.
PARITY_WORDS = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Labelled shingle hashes of all texts in a row, each text's first position, and its digest."""
    words = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "), " ")
    words = pc.if_else(pc.equal(words, ""), pc.replace_substring(texts, " ", "_"), words)
    pieces, codes, starts = coded_pieces(words)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), dtype=np.uint64, count=len(pieces))[codes]
    counts = np.diff(starts, append=len(codes))
    room = np.maximum(counts, SHINGLE_WORDS)  # short texts are filled up to one shingle
    begins = np.cumsum(room) - room
    padded = np.zeros(int(room.sum()), dtype=np.uint64)
    padded[np.repeat(begins - starts, counts) + np.arange(len(codes))] = hashed
    rolled = np.zeros(len(padded) - SHINGLE_WORDS + 1, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = mixed(rolled + padded[k : len(padded) - SHINGLE_WORDS + 1 + k])
    sizes = room - SHINGLE_WORDS + 1
    firsts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    flat = rolled[np.repeat(begins - firsts, sizes) + np.arange(len(text))]
    keys = mixed(flat + text.astype(np.uint64) * MIX)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    places = np.arange(len(order))
    earlier = places - np.maximum.accumulate(np.where(new, places, 0))
    again = np.flatnonzero(earlier)
    flat[order[again]] = mixed(flat[order[again]] + earlier[again].astype(np.uint64))
    return flat, firsts, [xxhash.xxh3_128_digest(w.as_buffer()) for w in words]


def band_keys(flat: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The bucket keys of every text, one column per band."""
    place = np.arange(len(flat)) - np.repeat(firsts, np.diff(firsts, append=len(flat)))
    place = place.astype(np.uint64)
    keys = np.empty((len(firsts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(firsts), band, dtype=np.uint64)
        for factor in FACTORS[band * ROWS : (band + 1) * ROWS]:
            value = (flat * factor) & ~POSITION | place
            least = np.minimum.reduceat(value, firsts)
            value[firsts + (least & POSITION).astype(np.int64)] = LAST
            next_ = np.minimum.reduceat(value, firsts)
            swap = (next_ & POSITION) < (least & POSITION)
            first, second = np.where(swap, next_, least), np.where(swap, least, next_)
            key = mixed(mixed(key + (first & ~POSITION)) + (second & ~POSITION))
        keys[:, band] = key
    return keys.view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (digest of the word sequence) and ``keys`` of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            flat, firsts, digests = shingles(batch.column("text"))
            keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(flat, firsts).reshape(-1)), BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), keys.cast(pa.list_(pa.int64()))],
                ["doc_id", "node", "keys"])

    return map_texts(id_and_text(docs), work, f"doc_id {id_type(docs)}, node binary, keys array<long>")


def parities(short: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One row of ``PARITY_WORDS`` words per text, from the hash and text number of every shingle."""
    words = np.zeros(texts * PARITY_WORDS, dtype=np.uint64)
    place = text * PARITY_WORDS + (short >> np.uint32(6)) % np.uint32(PARITY_WORDS)
    np.bitwise_xor.at(words, place, np.uint64(1) << (short & np.uint32(63)).astype(np.uint64))
    return words.view(np.int64)


def sequences(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, its ``shingles`` (32-bit hashes) and their ``parity`` for ``nodes`` with a ``doc_id`` each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            flat, firsts, digests = shingles(batch.column("text"))
            short = (flat >> np.uint64(32)).astype(np.uint32)
            lists = pa.ListArray.from_arrays(pa.array([*firsts, len(flat)], pa.int32()), pa.array(short.view(np.int32)))
            text = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(flat)))
            parity = pa.FixedSizeListArray.from_arrays(pa.array(parities(short, text, len(firsts))), PARITY_WORDS)
            # An id can stand for several texts; only the wanted one counts.
            digests = pa.array(digests, pa.binary())
            same = pc.equal(digests, batch.column("node").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [digests, lists, parity.cast(pa.list_(pa.int64()))], ["node", "shingles", "parity"]).filter(same)

    wanted = id_and_text(docs).join(broadcast_if_small(nodes), "doc_id").select("text", "node")
    return map_texts(wanted, work, "node binary, shingles array<int>, parity array<long>").dropDuplicates(["node"])


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of shingles that a banded alignment of ``a`` and ``b`` matches; 0 if surely under ``least``.

    Labels make the shingles of a text distinct, so the best alignment is the
    longest increasing run of matched positions.
    """
    total = len(a) + len(b)
    band = total - 2 * least * total / (1 + least) + 1e-9
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    if total - 2 * near.sum() > band:
        return 0.0
    places = at_b[near][np.argsort(at_a[near])]
    if (np.diff(places) > 0).all():
        matched = len(places)
    else:
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        matched = len(tails)
    return matched / (total - matched)


def confirmed(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar enough."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similarity(x.values.to_numpy(), y.values.to_numpy(), least) >= least
                    for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs
    for side in "ab":
        both = both.join(texts.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return map_texts(both, work, "a binary, b binary")


def shared_shingles(texts: DataFrame) -> DataFrame:
    """``node``, ``parity``, the number of shingles ``n``, and how many of them another text has too (``common``)."""
    each = texts.select("node", F.explode("shingles").alias("shingle"))
    repeated = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    common = each.join(repeated, "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("common"))
    return texts.select("node", "parity", F.size("shingles").alias("n")).join(common, "node")


def enough_shared(common: Column, total: Column, least: float) -> Column:
    """Whether ``common`` matches of ``total`` shingles can reach ``least``; a tie counts despite rounding."""
    return common * (1 + least) >= total * least - 1e-6


def group_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per input row: ``doc_id``, ``group_id``, ``group_size``, ``kept``."""
    sketches = stored(sketch(docs).where("doc_id is not null"), "sketches")
    nodes = sketches.groupBy("node").agg(F.min(F.struct("doc_id", "keys")).alias("row"))
    buckets = nodes.select("node", "row.doc_id", F.explode("row.keys").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes, "key"), "buckets")
    texts = stored(sequences(docs, shared.select("doc_id", "node").distinct()), "shingles")
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    hubs = shared.join(company, "node").groupBy("key").agg(F.max(F.struct("company", "node")).alias("hub"))
    pairs = ordered(shared.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub.node").alias("b")))
    links = stored(confirmed(pairs, texts, least), "links")
    roots = components(links)

    # What is left: members of a bucket that are in different components so far.
    members = stored(shared.select("key", "node").join(roots, "node", "left").select(
        "key", "node", F.coalesce("root", "node").alias("root")), "members")
    parts = members.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("n", "root")).alias("top"), F.count(F.lit(1)).alias("roots"))
    open_ = members.join(largest.where("roots > 1").select("key", F.col("top.root").alias("top")), "key")
    reach = stored(shared_shingles(texts.join(open_.select("node").distinct(), "node", "left_semi")).where(
        F.col("common") >= F.col("n") * least - 1e-6), "reach")
    open_ = stored(open_.join(reach, "node"), "open")
    few = open_.where("root != top").select(
        "key", *(F.col(c).alias(f"{c}_a") for c in ("node", "root", "n", "common", "parity")))
    total = F.col("n") + F.col("n_a")
    enough = enough_shared(F.least("common", "common_a"), total, least)
    differ = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_a", F.lit(i)))) for i in range(PARITY_WORDS))
    alike = differ * (1 + least) <= total * (1 - least) + 1e-6
    once = (F.col("root") == F.col("top")) | (F.col("node_a") < F.col("node"))
    rest = few.join(open_, "key").where((F.col("root") != F.col("root_a")) & once & enough & alike)
    rest = ordered(rest.select(F.col("node_a").alias("a"), F.col("node").alias("b")))
    more = confirmed(rest.join(pairs, ["a", "b"], "left_anti"), texts, least)
    roots = components(links.unionByName(more))

    rooted = sketches.select("doc_id", "node").join(roots, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return rooted.join(groups, "root").select(
        "doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, the smaller key first."""
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without those that a near copy with a smaller ``doc_id`` stands for."""
    dropped = stored(group_near_duplicates(docs, least).where("not kept").select("doc_id").distinct(), "near-copies")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
