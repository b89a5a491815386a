"""License notices in texts, found by how much each license helps to compress them.

The words around every cue such as "license" are a block.  A block is compressed
alone and with the wordings of each license as a raw zstandard dictionary.  The
licenses that save bytes are candidates, and the exact wording confirms them: a
standard notice may differ in a few words but in none that names a license, and a
short notice has to grant its title ("under the terms of ...", "License: ...",
"... licensed").  A text that only mentions a license has no notice.  Where
confirmed notices overlap, the one whose license saves most bytes wins.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from strata.llm import notices
from strata.llm.batches import id_and_text, id_type, map_texts, slices

CUE = (r"(?i)licen[sc]e|copyright|all rights reserved|permission is hereby|permission to use|redistribution and use|"
       r"public domain|free software|creative commons|\bcc0\b|\bcc[ -]by|\b[al]?gpl")
#: A version such as "v. 2.0" or "version 2+" is one word.
WORD = re.compile(r"\bv(?:ersion)?\b[.\s]*(\d+(?:\.\d+)*\+?)|\bv(\d+(?:\.\d+)*\+?)|\w+(?:[.+-]+\w+)*\+?", re.IGNORECASE)
#: Words that tell one license from another; a notice must have just those of its template.
NAMING = re.compile(r"v\d.*|\d+\.\d+\+?|[al]?gpl.*|gnu|general|lesser|library|affero|later|newer|apache|mozilla|eclipse|"
                    r"boost|mit|isc|bsd|\d-clause|neither|cc.*|by-.*|attribution.*|creative|commons|organization|unlicense")
#: What makes the title after it a grant, up to the title's first letter.
GRANT = re.compile(
    r"(?:\b(?:this\s+\w+\s+is\s+)?(?:(?:[\w-]+ed|available)\s+)?(?:under|subject\s+to|(?:governed|covered)\s+by)\b"
    r"|\b(?:spdx-)?licen[sc]e(?:-identifier)?[\"'*\s]*[:=\n][\"'*#=\s-]*)"
    r"(?P<more>(?:[\s\"'(\[*]*\b(?:the|an?|terms?|conditions?|and|or|of|either|both)\b)*)[\s\"'(\[*]*\Z", re.IGNORECASE)
GRANT_BYTES = 160
TAIL = b"\n0123456789"
#: What joins a title to one that is granted just before it.
JOINED = re.compile(r"(?:\s+licen[sc]e)?[\s,)\]]*(?:/|\b(?:and/or|and|or)\b)[\s(\[]*(?:(?:terms\s+of\s+)?(?:the|an?)\s+)?", re.IGNORECASE)
LICENSED = re.compile(r"\s+licen[sc]ed\b", re.IGNORECASE)
#: What may follow a title that could also name something else, such as "MIT".
ENDS = re.compile(r"\s*(?:\Z|\n|[^\w\s]|licen[sc]|or\b|and\s+(?:the\s+)?(?:apache|bsd|l?gpl|mozilla|cc)\b)", re.IGNORECASE)


def word_masks(wanted: list[str]) -> dict[str, int]:
    """The places of each word as bits."""
    masks: dict[str, int] = {}
    for i, word in enumerate(wanted):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def match_ends(masks: dict[str, int], size: int, there: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Changed words and end of every passage of ``there`` that is at most ``most`` word edits from a template.

    Myers' bit-parallel edit distance, with words for characters.  Of ends in a row the best one counts.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance, best = full, 0, size, None
    for at, word in enumerate(there):
        same = masks.get(word, 0)
        zero = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(zero | up)), up & zero
        distance += bool(more & top) - bool(less & top)
        if distance <= most:
            best = min(best or (distance, at + 1), (distance, at + 1))
        elif best:
            yield best
            best = None
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(zero | more)), more & zero
    if best:
        yield best


class License:
    """All wordings of one license as a dictionary for zstandard."""

    def __init__(self, wordings: list[str]):
        raw = zstandard.ZstdCompressionDict(b"\n".join(map(plain_words, wordings)), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=3)
        self.primed = zstandard.ZstdCompressor(level=3, dict_data=raw)

    def saved(self, block: bytes, alone: int) -> int:
        """Bytes that this license saves on a block that takes ``alone`` bytes without it."""
        return alone - len(self.primed.compress(block))


class NoticeMatcher:
    """Licenses ready to be compared with the words of a text."""

    def __init__(self, headers: list[tuple[str, str]], titles: list[tuple[str, str]], most_changed: float):
        self.plain, self.cue, self.headers = zstandard.ZstdCompressor(level=3), re.compile(CUE), []
        wordings: dict[str, list[str]] = {}
        self.titles: dict[str, list[tuple[list[str], str]]] = {}
        for name, title in titles:
            wordings.setdefault(name, []).append(f"licensed under the {title} license {title} licensed")
            title_words = words(title)
            self.titles.setdefault(title_words[0], []).append((title_words, name))
        for found in self.titles.values():
            found.sort(key=lambda title: -len(title[0]))
        for name, text in headers:
            wordings.setdefault(name, []).append(text)
            wanted = words(text)
            most = int(most_changed * len(wanted))
            self.headers.append((name, wanted, most, word_masks(wanted), word_masks(wanted[::-1])))
        self.licenses = {name: License(texts) for name, texts in wordings.items()}
        # A wording can only be where one of its ``most + 1`` rarest words is.
        uses, self.by_word = Counter(word for _, _, _, masks, _ in self.headers for word in masks), {}
        for at, (_, _, most, masks, _) in enumerate(self.headers):
            for word in sorted(masks, key=uses.get)[: most + 1]:
                self.by_word.setdefault(word, []).append(at)
        self.reach = max((len(wanted) + most for _, wanted, most, _, _ in self.headers), default=20)

    def blocks(self, text: str, starts: list[int]) -> list[list[int]]:
        """Ranges of words that are near enough to a cue to be in a notice with it."""
        blocks: list[list[int]] = []
        for found in self.cue.finditer(text):
            at = bisect_right(starts, found.start()) - 1
            low, high = max(0, at - self.reach), at + self.reach + 1
            if blocks and low <= blocks[-1][1]:
                blocks[-1][1] = high
            else:
                blocks.append([low, high])
        return blocks

    def candidates(self, block: str) -> set[str]:
        """The licenses whose wordings save bytes on ``block``, whatever its case and marks."""
        data = plain_words(block)
        alone = len(self.plain.compress(data))
        return {name for name, license_ in self.licenses.items() if license_.saved(data, alone) > 0}

    def standard(self, there: list[str], likely: set[str]) -> Iterator[tuple[str, int, int, list[str]]]:
        """License, first and last word and changes of the standard wordings in a block."""
        known = set(there)
        for at in {at for word in known & self.by_word.keys() for at in self.by_word[word]}:
            name, wanted, most, masks, backward = self.headers[at]
            if name not in likely or len(masks.keys() - known) > most:
                continue
            for _, end in match_ends(masks, len(wanted), there, most):
                before = there[max(0, end - len(wanted) - most) : end][::-1]
                start = end - min(match_ends(backward, len(wanted), before, most))[1]
                if naming(there[start:end]) == naming(wanted):
                    yield name, start, end, changes(wanted, there[start:end])

    def granted(self, text: str, spans: list[tuple[int, int]], there: list[str], likely: set[str]
                ) -> Iterator[tuple[str, int, int, list[str]]]:
        """License, first and last character and added words of the short notices in a block."""
        at, last = 0, None
        while at < len(there):
            title = next((t for t in self.titles.get(there[at], ()) if there[at : at + len(t[0])] == t[0]), None)
            if title is None:
                at += 1
                continue
            (start, _), (_, end) = spans[at], spans[at + len(title[0]) - 1]
            at += len(title[0])
            if title[1] not in likely or (title[0][0].isalpha() and len(title[0]) == 1 and not (
                    ENDS.match(text, end) or LICENSED.match(text, end))):
                continue
            before, after = GRANT.search(text, max(0, start - GRANT_BYTES), start), LICENSED.match(text, end)
            if before:
                more = [word for word in before["more"].lower().split() if word not in ("the", "a", "an")]
                yield title[1], before.start(), end, [f" -> {' '.join(more)}"] if more else []
            elif after:
                end = after.end()
                yield title[1], start, end, []
            elif last is not None and JOINED.fullmatch(text, last, start):
                yield title[1], start, end, []
            else:
                continue
            last = end

    def notices(self, text: str) -> list[tuple[str, int, float, list[str]]]:
        """Name, start, share of bytes saved and changed words of every notice in ``text``."""
        spans, there, found = [m.span() for m in WORD.finditer(text)], words(text), []
        for low, high in self.blocks(text, [a for a, _ in spans]):
            high = min(high, len(spans))
            likely = self.candidates(text[spans[low][0] : spans[high - 1][1]])
            confirmed = [(name, spans[low + start][0], spans[low + end - 1][1], changed)
                         for name, start, end, changed in self.standard(there[low:high], likely)]
            confirmed += self.granted(text, spans[low:high], there[low:high], likely)
            for name, start, end, changed in confirmed:
                passage = plain_words(text[start:end])
                alone = len(self.plain.compress(passage))
                saved = self.licenses[name].saved(passage, alone)
                found.append((-saved, start - end, start, end, name, saved / alone, changed))
        rows: list[tuple[str, int, float, list[str]]] = []
        taken = bytearray(len(text))
        for _, _, start, end, name, share, changed in sorted(found):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                rows.append((name, start, share, changed))
        return sorted(rows, key=lambda row: row[1])


def changes(wanted: list[str], there: list[str]) -> list[str]:
    steps = SequenceMatcher(None, wanted, there, autojunk=False).get_opcodes()
    return [f"{' '.join(wanted[a:b])} -> {' '.join(there[c:d])}" for kind, a, b, c, d in steps if kind != "equal"]


def words(text: str) -> list[str]:
    """The words of ``text`` in lower case; "version 2.0" and "v2" are the same."""
    return [f"v{re.sub(r'(?:[.]0)+(?=[+]?$)', '', m[1] or m[2])}" if m[1] or m[2] else m[0].lower().replace("licence", "license")
            for m in WORD.finditer(text)]


def plain_words(text: str) -> bytes:
    """The words of ``text`` for the compressor, which finds no match that starts in the last bytes: hence the tail."""
    return " ".join(words(text)).encode() + TAIL


def naming(there: list[str]) -> list[str]:
    return [word for word in there if NAMING.fullmatch(word)]


def standard_matcher(most_changed: float = 0.1) -> NoticeMatcher:
    """A matcher for the licenses of ``notices``."""
    return NoticeMatcher(notices.headers(), notices.titles(), most_changed)


def find_licenses(docs: DataFrame, most_changed: float = 0.1) -> DataFrame:
    """One row per notice: ``doc_id``, ``license``, ``start``, ``saved`` and ``changes``.

    ``start`` is the position of its first character, ``saved`` the share of its
    compressed bytes that the license's wordings save.  A standard wording may have
    ``most_changed`` of its words changed.  Null and empty texts have no notice.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = standard_matcher(most_changed)
        for batch in slices(batches):
            hits = pc.indices_nonzero(pc.match_substring_regex(batch.column("text"), CUE)).to_pylist()
            rows = [(row, *notice) for row in hits for notice in matcher.notices(batch.column("text")[row].as_py())]
            if rows:
                at, name, start, saved, changed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column("doc_id"), pa.array(at)), pa.array(name), pa.array(start, pa.int64()),
                     pa.array(saved), pa.array(changed, pa.list_(pa.string()))],
                    ["doc_id", "license", "start", "saved", "changes"])

    return map_texts(id_and_text(docs), work,
                     f"doc_id {id_type(docs)}, license string, start long, saved double, changes array<string>")
