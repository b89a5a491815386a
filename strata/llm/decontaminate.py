"""Benchmark passages hidden in texts, found up to a few edits.

An item may differ from its copy by ``error_rate`` of its length.  It is cut
into one piece more than that number of edits, so at least one piece survives
unchanged in every such copy.  All pieces are searched at once in each text
(Aho-Corasick), and the text around every hit is compared with the whole item
by Myers' bit-parallel edit distance.

Case and white space do not count.  Items go to the tasks in blocks of
``block_items``, one pass over the texts per block, so any number of items
works.  Items shorter than ``min_chars`` would match by chance with edits, so they
count only as exact copies between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, id_type, map_texts, slices, stored

ERROR_RATE = 0.08
MIN_CHARS = 40
BLOCK_ITEMS = 20_000


def match_end(pattern_masks: dict[str, int], size: int, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of a pattern to any part of ``text``, and where that part ends.

    ``None`` if every part is more than ``most`` edits away.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance, best = full, 0, size, None
    for at, char in enumerate(text):
        same = pattern_masks.get(char, 0)
        zero = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(zero | up)), up & zero
        if more & top:
            distance += 1
        elif less & top:
            distance -= 1
        if distance <= most and (best is None or distance < best[0]):
            best = distance, at + 1
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(zero | more)), more & zero
    return best


def same_word(before: str, after: str) -> bool:
    """Whether no word ends between two characters.  Scripts from U+2E80 on are written without spaces."""
    return before.isalnum() and after.isalnum() and max(before, after) < "\u2e80"


class ItemIndex:
    """The pieces of a block of items, ready to search."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float, min_chars: int = MIN_CHARS):
        self.items, self.min_chars, pieces = [], min_chars, {}
        for item_id, text in items:
            most = int(len(text) * error_rate) if len(text) >= min_chars else 0
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, len(text), most, masks))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, int]]:
        """Item, edit distance and end of the best copy of every item in a normalised text."""
        regions: dict[int, list[list[int]]] = {}
        for end, (length, places) in self.search.iter(text):
            for item, offset in places:
                _, size, most, _ = self.items[item]
                start = end + 1 - length - offset
                if size < self.min_chars and (start and same_word(text[start - 1], text[start])
                                              or end + 1 < len(text) and same_word(text[end], text[end + 1])):
                    continue
                low, high = max(0, start - most), start + size + most
                areas = regions.setdefault(item, [])
                if areas and low <= areas[-1][1]:
                    areas[-1] = [min(low, areas[-1][0]), max(high, areas[-1][1])]
                else:
                    areas.append([low, high])
        for item, areas in regions.items():
            item_id, size, most, masks = self.items[item]
            found = [(m[0], low + m[1]) for low, high in areas if (m := match_end(masks, size, text[low:high], most))]
            if found:
                yield item_id, *min(found)


def normal(text):
    """Lower case, with every run of white space as one space."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row for each document and item it holds: ``doc_id``, ``item_id``, ``distance``, ``end``.

    ``items`` has ``item_id`` and ``text``.  ``end`` is the position after the
    copy in the normalised text.  Null texts hold nothing and are in nothing.
    """
    wanted = items.select("item_id", normal(items["text"]).alias("text")).where(F.length("text") > 0)
    blocks = max(1, -(-wanted.count() // block_items))
    texts = id_and_text(docs)
    texts = texts.select("doc_id", normal(texts["text"]).alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type(docs)}, item_id {item_type}, distance int, end long"
    found = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r["item_id"], r["text"]) for r in part.collect()]
        shared = docs.sparkSession.sparkContext.broadcast(rows)
        leaks = map_texts(texts, _searcher(shared, error_rate, min_chars), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _searcher(shared, error_rate: float, min_chars: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value:
            return
        index = ItemIndex(shared.value, error_rate, min_chars)
        for batch in slices(batches):
            rows = [(row, *match) for row, text in enumerate(batch.column("text")) for match in index.matches(text.as_py())]
            if rows:
                at, item, distance, end = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column("doc_id"), pa.array(at)), pa.array(item), pa.array(distance, pa.int32()),
                     pa.array(end, pa.int64())], ["doc_id", "item_id", "distance", "end"])

    return work


def drop_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that hold no item.  Rows without a ``doc_id`` are judged together."""
    bad = stored(find_leaks(docs, items, **options).select("doc_id").distinct(), "leaks").withColumnRenamed(
        "doc_id", "_leak")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_leak"]), "left_anti")
