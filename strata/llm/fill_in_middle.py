"""Fill-in-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between units (lines or characters) and are drawn from a hash of the
document id, so every run cuts alike.  Texts stay UTF-8 bytes throughout.  A
:class:`CharIndex` records only the characters that take more than one byte;
positions are turned from bytes into characters and back by a search in that
short list, and by plain arithmetic between its entries.

A text that is empty, or that already holds one of the marks, is kept as it is
(form ``plain``).  A null text counts as empty and a null id is hashed as an
empty one.  Repeated rows give repeated results, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, id_type, map_texts, slices

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Marks:
    """The texts put before the three parts.  No mark may overlap or hold another one, so
    that the parts can be told apart again."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for a in self.all():
            for b in self.all():
                if (a != b and a in b) or any(a[-n:] == b[:n] for n in range(1, min(len(a), len(b)))):
                    raise ValueError(f"the marks {a!r} and {b!r} overlap")
        if not all(self.all()) or len(set(self.all())) < 3:
            raise ValueError("three different marks are needed")

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class CharIndex:
    """Byte and character positions of UTF-8 data, from its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        # How many bytes beyond one the characters up to each entry took.
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.at_char = self.at_byte - self.excess[:-1]

    def char_of(self, byte: np.ndarray) -> np.ndarray:
        """The number of characters before each byte position (the start of a character, or the end)."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def byte_of(self, char: np.ndarray) -> np.ndarray:
        """The byte position at which each character begins."""
        return char + self.excess[np.searchsorted(self.at_char, char)]


def draw(doc_id: Column, seed: int, number: int) -> Column:
    """The ``number``-th 32-bit draw of a document, from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def move_middles(docs: DataFrame, seed: int = 7, unit: str = "line", percent: int = 100, spm_percent: int = 50,
                 marks: Marks = Marks()) -> DataFrame:
    """Cut each text at two drawn units and move the part between them to the end.

    ``percent`` of the texts are changed; of these, ``spm_percent`` put the
    suffix first (``spm``), the others the prefix (``psm``).  A line ends after
    its line feed; ``unit="char"`` cuts between code points instead.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (units in the text),
    ``form``, ``prefix_chars`` and ``middle_chars`` (code points, null for
    ``plain``) and ``output``.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unknown unit {unit!r}")
    drawn = id_and_text(docs).select(
        "doc_id", "text", *(draw(F.col("doc_id"), seed, i).alias(f"cut{i}") for i in (0, 1)),
        (draw(F.col("doc_id"), seed, 2) % 100 < percent).alias("moved"),
        (draw(F.col("doc_id"), seed, 3) % 100 < spm_percent).alias("suffix_first"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _move(batch, unit, marks)

    return map_texts(drawn, work, f"doc_id {id_type(docs)}, n long, form string, prefix_chars long, "
                                  "middle_chars long, output string")


def _move(batch: pa.RecordBatch, unit: str, marks: Marks) -> pa.RecordBatch:
    texts = batch.column("text").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    utf8 = (texts.buffers()[2] or pa.py_buffer(b""))[int(ends[0]) : int(ends[-1])]
    data, ends = np.frombuffer(utf8, dtype=np.uint8), ends - ends[0]
    start, end = ends[:-1], ends[1:]
    chars = CharIndex(data)
    if unit == "line":
        feeds = np.flatnonzero(data == 10)
        first = np.searchsorted(feeds, start)
        full = np.searchsorted(feeds, end) - first
        units = full + ((end > start) & (data[np.maximum(end, 1) - 1] != 10) if len(data) else 0)
        after = np.concatenate((feeds + 1, [0]))
        byte = lambda k: np.where(k == 0, start, np.where(k > full, end, after[first + np.maximum(k, 1) - 1]))
    else:
        first = chars.char_of(start)
        units = chars.char_of(end) - first
        byte = lambda k: chars.byte_of(first + k)
    drawn = np.sort([batch.column(c).to_numpy() % (units + 1) for c in ("cut0", "cut1")], axis=0)
    low, high = byte(drawn[0]), byte(drawn[1])

    plain = pc.or_(pc.equal(pc.binary_length(texts), 0), pc.invert(batch.column("moved")))
    for mark in marks.all():
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    # The three parts of every text lie one after the other in the same bytes.
    bounds = np.concatenate((np.stack((start, low, high), axis=1).ravel(), ends[-1:]))
    parts = pa.LargeStringArray.from_buffers(3 * len(texts), pa.py_buffer(bounds), utf8)
    prefix, middle, suffix = (parts.take(pa.array(np.arange(i, 3 * len(texts), 3))) for i in range(3))
    text = lambda s: pa.scalar(s, pa.large_string())
    join = lambda *columns: pc.binary_join_element_wise(*columns, text(""))
    spm = batch.column("suffix_first")
    output = pc.case_when(
        pc.make_struct(plain, spm), texts,
        join(text(marks.suffix), suffix, text(marks.prefix), prefix, text(marks.middle), middle),
        join(text(marks.prefix), prefix, text(marks.suffix), suffix, text(marks.middle), middle))
    at = chars.char_of(np.stack((start, low, high)))
    counts = [pc.if_else(plain, None, pa.array(at[i + 1] - at[i], pa.int64())) for i in range(2)]
    form = pc.case_when(pc.make_struct(plain, spm), PLAIN, SPM, PSM)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(units, pa.int64()), form, *counts, output.cast(pa.string())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks.all()), -1)
    part = lambda *order: F.concat(*(F.get(parts, F.lit(i)) for i in order))
    return F.when(form == PSM, part(1, 3, 2)).when(form == SPM, part(2, 3, 1)).otherwise(output)
