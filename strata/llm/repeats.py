"""Byte strings that occur more than once anywhere in a corpus, and their removal.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts somewhere
else, in another text or the same one.  Matches never cross texts.

Every such string is filed under an anchor: of its 32-byte parts, the leftmost
with the least hash.  Neighbouring strings mostly share an anchor, so a text has
one run of strings per hundred bytes or so, and equal strings lie in runs with the
same anchor.  Runs that are equal as a whole are settled by counting them.  Only
where runs with one anchor differ, at the ends of a repeated passage, are they cut
into blocks, and only the blocks that still differ into single strings.  All counting is by key with partial sums, so a
passage that a third of all texts share costs no task more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, id_type, map_texts, slices, stored
from strata.llm.near_dedup import mixed
from strata.operators.sizing import broadcast_if_small

LENGTH = 200
PART = 32
SLICE = 2 << 20
#: Starts in a block where runs differ.
STEP = 16
BASE = 0x5851F42D4C957F2D
BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The low bits of a part's hash hold its position.
POSITION = np.uint64((1 << 28) - 1)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Rolling:
    """Hashes of any part of a byte array, from sums over its beginning."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.inverse = powers(pow(BASE, -1, 1 << 64), n + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(BASE, n), dtype=np.uint64)))

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, anchor position, first and last start of each run of strings.

    ``data`` holds texts in a row, ``ends`` where each ends.
    """
    width = LENGTH - PART + 1
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    rolling = Rolling(data)
    at = np.arange(len(data) - PART + 1)
    parts = rolling.part(at, at + PART)
    packed = (parts & ~POSITION) | (at.astype(np.uint64) & POSITION)
    # Least value of every window, from running minima within blocks of its width.
    blocks = np.full(-(-len(packed) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(packed)] = packed
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    start = np.arange(len(data) - LENGTH + 1)
    least = np.minimum(after[: len(start)], before[width - 1 : width - 1 + len(start)])
    text = np.searchsorted(ends, start, side="right") if len(ends) > 1 else np.zeros(len(start), np.int64)
    inside = start + LENGTH <= ends[text]
    start, least, text = start[inside], least[inside], text[inside]
    if not len(start):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    first, last = start[new], start[np.concatenate((new[1:], [len(start)])) - 1]
    anchor = first + (((least[new] & POSITION).astype(np.int64) - first) & int(POSITION))
    content = mixed(rolling.part(first, last + LENGTH) + (anchor - first).astype(np.uint64))
    return parts[anchor], content, anchor, first, last


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text ends."""
    whole = b"".join(t.as_buffer() for t in texts)
    return np.frombuffer(whole, dtype=np.uint8), np.cumsum([len(t.as_buffer()) for t in texts])


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a ``key`` of both, as an id may stand for several texts."""
    texts = id_and_text(docs)
    return texts.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def find_runs(docs: DataFrame) -> DataFrame:
    """Every run of strings: ``anchor``, ``content``, ``key`` of its text, position
    ``at`` of the anchor, ``first`` and ``last`` start."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            data, ends = flat_bytes(batch.column("text"))
            anchor, content, at, first, last = runs(data, ends)
            text = np.searchsorted(ends, first, side="right")
            begin = (ends - np.diff(ends, prepend=0))[text]
            keys = batch.column("key").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(keys),
                 *(pa.array((x - begin).astype(np.int32)) for x in (at, first, last))],
                ["anchor", "content", "key", "at", "first", "last"])

    return map_texts(keyed(docs), work, "anchor long, content long, key long, at int, first int, last int")


def with_spans(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text``, ``key`` and all ``wanted`` runs of each text that has any, as ``spans``."""
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "at", "first", "last")).alias("spans"))
    by_text = stored(by_text, "spans")
    texts = keyed(docs).join(broadcast_if_small(by_text.select("key")), "key", "left_semi")
    return texts.join(by_text, "key").dropDuplicates(["key"]).select("text", "key", "spans")


def cut_runs(docs: DataFrame, wanted: DataFrame, step: int) -> DataFrame:
    """The ``wanted`` runs cut into ``block``s of ``step`` starts, counted back from the anchor.

    ``inner`` is the hash of the bytes that all strings of a block share, ``outer``
    that of all bytes they cover.  Equal strings lie in blocks of the same number.
    If no other ``inner`` is equal, no string of the block repeats; if another
    ``outer`` is, all do.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            data, ends = flat_bytes(batch.column("text"))
            rolling = Rolling(data)
            sizes = [len(s.values) for s in batch.column("spans")]
            text = np.repeat(np.arange(len(sizes)), sizes)
            begin, end = (ends - np.diff(ends, prepend=0))[text], ends[text]
            anchor, at, first, last = (x.to_numpy() for x in batch.column("spans").flatten().flatten())
            low, high = (at - last) // step, (at - first) // step
            count = high - low + 1
            row = np.repeat(np.arange(len(at)), count)
            block = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            near, far = begin[row] + at[row] - block * step, begin[row] + at[row] - block * step - step + 1
            inner = rolling.part(near, far + LENGTH)
            inside = (far >= begin[row]) & (near + LENGTH <= end[row])
            outer = rolling.part(np.where(inside, far, 0), np.where(inside, near + LENGTH, 0))
            key = batch.column("key").to_numpy()[text[row]]
            alone = mixed(mixed(key.view(np.uint64)) + near.astype(np.uint64) - begin[row].astype(np.uint64))
            starts = np.maximum(far - begin[row], first[row]), np.minimum(near - begin[row], last[row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[row]), pa.array(block.astype(np.int32)), pa.array(inner.view(np.int64)),
                 pa.array(np.where(inside, outer, alone).view(np.int64)), pa.array(key), pa.array(at[row]),
                 *(pa.array(x.astype(np.int32)) for x in starts)],
                ["anchor", "block", "inner", "outer", "key", "at", "first", "last"])

    return map_texts(with_spans(docs, wanted), work,
                     "anchor long, block int, inner long, outer long, key long, at int, first int, last int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key``, ``first`` and ``last`` start of strings that also start elsewhere."""
    # The runs are found twice, which takes less than keeping them all: most have an anchor of their own.
    found, kind, spans = find_runs(docs), ["anchor", "content"], []
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    found = stored(found.join(anchors.select("anchor"), "anchor"), "shared-runs")
    for step in (STEP, 1, None):
        # Runs of one kind are equal as a whole.  Where kinds with one anchor differ, their parts are compared.
        whole = kind if step != 1 else [*kind, "outer"]
        variants = stored(found.groupBy(*whole).agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "at", "first", "last")).alias("run")), "variants")
        repeated = variants.where("copies > 1").select(*whole)
        spans.append(found.join(repeated, whole, "left_semi").select("key", "first", "last"))
        if step is None:
            break
        group = ["anchor"] if step == STEP else kind
        differ = variants.groupBy(*group).agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least"))
        differ = differ.where("kinds > 1 and least = 1").select(*group)
        found = stored(cut_runs(docs, variants.join(differ, group, "left_semi").select("anchor", "run.*"), step), "parts")
        kind = ["anchor", "block", "inner"]
    return spans[0].unionByName(spans[1]).unionByName(spans[2])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay) and ``removed``, the spans that go.

    A null text counts as empty.
    """
    spans = repeated_spans(docs).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    texts = keyed(docs).join(stored(spans, "repeats"), "key", "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, removed, sizes = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                edges = np.zeros(len(data) + 2, dtype=np.int64)
                if spans.is_valid:
                    np.add.at(edges, spans.values.field(0).to_numpy() + 1, 1)
                    np.add.at(edges, spans.values.field(1).to_numpy() + LENGTH + 1, -1)
                gone = np.cumsum(edges)[: len(data) + 1] > 0  # shifted by one, so that it begins with False
                turns = np.flatnonzero(np.diff(np.concatenate((gone, [False]))))
                removed.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])])
                kept.append(data[~gone[1:]].tobytes())
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, span)],
                ["doc_id", "n_bytes", "kept", "removed"])

    return map_texts(texts.select("doc_id", "text", "spans"), work,
                     f"doc_id {id_type(docs)}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
