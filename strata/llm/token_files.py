"""Token ids in compact blocks: frequency-ranked, byte-aligned, control bytes apart.

Every document's ids are replaced by their rank in the corpus (0 for the most
frequent), so common ids take one byte.  A value takes one to four bytes; its
length is two bits in a separate control stream, four values to a control byte.
Decoding looks up the lengths of each control byte in a table and gathers the
data bytes with numpy.

Files are Parquet, so they can lie in any store that Spark writes: one row per
block with ``part``, ``block``, the documents' ids and token counts, ``control``
and ``data``.  Parts follow one another in ascending ``doc_id`` order.  The
ranks are a second table beside the blocks.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import coded_pieces, id_and_text, id_type, joined, map_texts, slices, stored
from strata.llm.bpe import byte_letters

END_ID = 1
BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 300_000

#: Lengths of the four values that a control byte describes, for each control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ``values``."""
    values = np.ascontiguousarray(values, dtype="<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    codes[: len(values)] = extra
    quads = codes.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` stored."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), dtype=np.uint8)
    out[np.arange(4, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").reshape(-1)


class PieceEncoder:
    """Encodes texts with a lower-casing tokenizer that drops white space, one distinct piece at a time.

    White space separates tokens in such a tokenizer, so the ids of a text are
    those of its pieces between spaces in order.  A piece of lower-case letters
    is a single word and goes straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[str, np.ndarray] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        pieces, codes, starts = coded_pieces(spaced(texts))
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        known, mixed = self.known, []
        for piece in pieces:
            if piece not in known:
                if piece.isalpha() and piece.lower() == piece and unicodedata.is_normalized("NFC", piece):
                    word = piece if piece.isascii() else "".join(map(self.letters.__getitem__, piece.encode()))
                    known[piece] = np.array([t.id for t in self.model.tokenize(word)], dtype=np.uint32)
                else:
                    mixed.append(piece)
        for at in range(0, len(mixed), 4096):
            part = mixed[at : at + 4096]
            for piece, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[piece] = np.array(found.ids, dtype=np.uint32)
        flat, ends = joined([known[p] for p in pieces], codes)
        stops = ends[np.concatenate((starts[1:], [len(codes)])) - 1]
        return flat, np.diff(stops, prepend=0)


def spaced(texts: pa.Array) -> pa.Array:
    """Texts with the same tokens and fewer distinct pieces.

    Lower case, and a space between a word and the point or comma behind it.
    Texts with a run of punctuation, which is one token, with a letter that lower
    case turns into a letter and a mark, or with the start of a
    special token stay as they are.
    """
    plain = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
    for mark in ".,":
        plain = pc.replace_substring(plain, mark + " ", f" {mark} ")
    return pc.if_else(pc.match_substring_regex(texts, r"[^\pL\pN\s][^\pL\pN\s]|[<İ]"), texts, plain)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file; it outlives a task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


BLOCK_SCHEMA = ("part int, block int, doc_ids array<{id}>, counts array<bigint>, "
                "ranked_ids binary, id_counts binary, control binary, data binary")


def encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Blocks of encoded documents in ascending ``doc_id`` order, rows without an id first.

    ``end_id`` closes each document.  Values are ranks within the block:
    ``ranked_ids`` lists the block's ids by falling frequency and ``id_counts``
    says how often each occurs, so the corpus counts need no second encoding.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, block = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        for batch in slices(batches):
            ids, counts = own.encode(batch.column("text"))
            held.append((batch.column("doc_id"), counts + 1, np.insert(ids, np.cumsum(counts), end_id)))
            if sum(len(h[2]) for h in held) >= BLOCK_TOKENS:
                yield _block(part, block, held)
                held, block = [], block + 1
        if held:
            yield _block(part, block, held)

    ordered = id_and_text(docs).orderBy(F.asc_nulls_first("doc_id"))
    return map_texts(ordered, work, BLOCK_SCHEMA.format(id=id_type(docs)))


def _block(part: int, block: int, held: list[tuple]) -> pa.RecordBatch:
    ids = np.concatenate([h[2] for h in held])
    occurrences = np.bincount(ids)
    ranked = np.argsort(-occurrences, kind="stable")[: np.count_nonzero(occurrences)]
    ranks = np.zeros(len(occurrences), dtype=np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    return _block_row(part, block, pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held]),
                      ranked.astype("<u4").tobytes(), occurrences[ranked].astype("<i8").tobytes(), ranks[ids])


def _block_row(part, block, doc_ids: pa.Array, counts: np.ndarray, ranked, id_counts, values) -> pa.RecordBatch:
    one = lambda array: pa.ListArray.from_arrays(pa.array([0, len(array)], pa.int32()), array)
    control, data = pack(values)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([block], pa.int32()), one(doc_ids), one(pa.array(counts, pa.int64())),
         *(pa.array([x], pa.binary()) for x in (ranked, id_counts, control, data))],
        ["part", "block", "doc_ids", "counts", "ranked_ids", "id_counts", "control", "data"])


def count_ids(blocks: DataFrame) -> DataFrame:
    """How often each id occurs in all blocks: ``id``, ``n``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids, counts in zip(batch.column("ranked_ids"), batch.column("id_counts")):
                ids = np.frombuffer(ids.as_buffer(), dtype="<u4")
                total = np.pad(total, (0, max(0, int(ids.max()) + 1 - len(total))))
                total[ids] += np.frombuffer(counts.as_buffer(), dtype="<i8")
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["id", "n"])

    return map_texts(blocks.select("ranked_ids", "id_counts"), work, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` and write ``blocks`` and ``ranks`` under ``path``.

    The id ranks go to every task; there are never more than the vocabulary has.
    """
    spark = docs.sparkSession
    drafts = stored(encode_blocks(docs, tokenizer_path, end_id), "token-blocks")
    counts = count_ids(drafts).toPandas().sort_values(["n", "id"], ascending=[False, True])
    by_rank = counts["id"].to_numpy(dtype=np.int64)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, doc_ids, counts, ranked, _, control, data in zip(*batch.columns):
                counts = counts.values.to_numpy()
                own = ranks[np.frombuffer(ranked.as_buffer(), dtype="<u4")]
                values = own[unpack(control.as_buffer(), data.as_buffer(), int(counts.sum()))]
                yield _block_row(part.as_py(), block.as_py(), doc_ids.values, counts, None, None, values)

    map_texts(drafts, work, drafts.schema).drop("ranked_ids", "id_counts").write.parquet(f"{path}/blocks")
    spark.createDataFrame([(by_rank.astype("<u4").tobytes(),)], "ids_by_rank binary").write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files at ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(f"{path}/blocks")
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids_by_rank"], dtype="<u4")
    sizes = table.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in parts], np.cumsum([0, *[r["n"] for r in parts]]).tolist()))
    offsets = sizes.select("part", "block", (
        F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")).alias("offset"))
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, doc_ids, counts, control, data, offset in zip(*batch.columns):
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                raw = by_rank[unpack(control.as_buffer(), data.as_buffer(), int(ends[-1]))].tobytes()
                cells = [raw[(end - n) * 4 : end * 4] for end, n in zip(ends.tolist(), counts.tolist())]
                starts = before[part.as_py()] + offset.as_py() + ends - counts
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts), pa.array(counts), pa.array(cells, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return map_texts(table.join(offsets, ["part", "block"]).select(
        "part", "block", "doc_ids", "counts", "control", "data", "offset"), work,
        f"doc_id {kind}, start long, n_tokens long, ids binary")
