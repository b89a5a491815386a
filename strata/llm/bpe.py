"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton reads tokens; its state is the token read last.  It starts with
one arc per byte from every state.  Merges are then added in order of rank,
each as a gadget: a new arc labelled with the merged token, and a cut of the
path that reads the two halves one after the other.  What remains is one path
for each byte string, and its labels are the encoding.

The full table would have one cell per pair of tokens, so only the pairs that
occur are compiled into a sparse one, each when it is met first.  Whether such a
transition is cut follows from the gadgets (halves and rank of each token, merged
token of each pair) along the right edge of the first token and the left edge of
the second.  Words are encoded together,
one byte position at a time, by numpy lookups in these tables.  Decoding emits
the arc labels.

Encoding equals that of the tokenizers library for byte-level files without
normalizer, including its special tokens within a text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from strata.llm.batches import id_and_text, id_type, map_texts, slices

#: The published split pattern of byte-level files.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Letters alone, after a space or not, are always one word.  Only letters that every definition knows are listed.
ONE_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: A space before something that no definition counts as white space always starts a word.
WORD_START = re.compile(r"(?= [^\s\x1c-\x1f\x85])")
ODD_SPACES = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}] | [\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
CACHED_PIECES = 150_000  # pieces whose ids a worker keeps while a task runs
ARC_BITS = 20  # the table of transitions holds so many bits' worth of arcs
#: Bytes of text encoded at once; the tables of a slice take up to forty times as much.
SLICE = 1 << 20
NONE = -1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, with its byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def arc_labels(path: str) -> dict[int, bytes]:
    """The bytes that each id of a vocabulary file stands for."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    labels = {i: bytes(map(letters.__getitem__, name)) for name, i in spec["model"]["vocab"].items()
              if all(c in letters for c in name)}
    return labels | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


class PairTable:
    """Lookup of 64-bit keys in numpy arrays (open addressing)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = int(np.ceil(np.log2(max(len(keys), 1) * 4 + 4)))
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE, dtype=np.int32)
        left, at = np.arange(len(keys)), self._slot(keys)
        self.steps = 0
        while len(left):
            self.steps += 1
            free = self.keys[at[left]] == -1
            slots, first = np.unique(at[left][free], return_index=True)
            placed = left[free][first]
            self.keys[slots], self.values[slots] = keys[placed], values[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class Runs:
    """Many runs of ids in one array: where each begins and how long it is."""

    def __init__(self, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray):
        self.ids, self.begins, self.sizes = ids, begins, sizes

    @staticmethod
    def joined(*runs: "Runs") -> "Runs":
        """The runs of all, in a row."""
        shifts = np.cumsum([0, *(len(r.ids) for r in runs)])
        return Runs(np.concatenate([r.ids for r in runs]), np.concatenate([r.begins + s for r, s in zip(runs, shifts)]),
                    np.concatenate([r.sizes for r in runs]))

    def take(self, which: np.ndarray) -> "Runs":
        """The chosen runs, copied one after the other."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        shift = self.begins[which] - (ends - sizes)
        return Runs(self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))], ends - sizes, sizes)

    def merged(self, counts: np.ndarray) -> "Runs":
        """Every next ``counts`` runs as one; they must lie in a row."""
        bounds = np.concatenate(([0], np.cumsum(self.sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        return Runs(self.ids, bounds[:-1], np.diff(bounds))


class TokenAutomaton:
    """The automaton of one vocabulary file.  States and arc labels are numbered by rank:
    bytes first, then merged tokens in order of their merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.labels = [bytes([b]) for b in range(256)]
        names = [""] * 256
        for letter, byte in letters.items():
            names[byte] = letter
        state = {name: i for i, name in enumerate(names)}
        left, right = list(range(256)), list(range(256))
        for merge in spec["model"]["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            state[a + b] = len(names)
            left.append(state[a])
            right.append(state[b])
            names.append(a + b)
            self.labels.append(self.labels[state[a]] + self.labels[state[b]])
        self.left, self.right = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)
        merged = np.arange(256, len(names))
        self.merges = PairTable(self.left[merged] << 32 | self.right[merged], merged)
        self.ids = np.array([vocab[name] for name in names], dtype=np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_or_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.lengths = np.fromiter(map(len, self.labels), dtype=np.int64, count=len(self.labels))
        self.longest = int(self.lengths.max())
        # Some merged tokens never arise, as an earlier merge takes their middle.
        arises = np.ones(len(names), dtype=bool)
        arises[merged] = self.allowed(self.left[merged], self.right[merged], merged)
        for token in merged[~(arises[self.left[merged]] & arises[self.right[merged]])]:
            arises[token] = False
        # The label trie: node 0 is the root, a node's arc for a byte leads on, token_at names the label ending there.
        nodes: dict[tuple[int, int], int] = {}
        token_at = [NONE]
        for token, label in enumerate(self.labels):
            node = 0
            for byte in label:
                node = nodes.setdefault((node, byte), len(nodes) + 1)
                if node == len(token_at):
                    token_at.append(NONE)
            token_at[node] = token if arises[token] else NONE
        self.token_at = np.array(token_at, dtype=np.int64)
        self.arcs = PairTable(np.array([n << 8 | b for n, b in nodes]), np.array(list(nodes.values())))
        self.arc_names, self.arc_open = np.full(1 << ARC_BITS, -1, dtype=np.int64), np.zeros(1 << ARC_BITS, dtype=bool)
        self.forget()

    def allowed(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether the arc labelled ``second`` leaves state ``first``, of the merges before ``limit``.

        The halves along the seam are undone from the latest merge back.  The
        arc is cut if at some point the two tokens at the seam have a merge of
        lower rank than those that built them.
        """
        ok = np.ones(len(first), dtype=bool)
        at = np.arange(len(first))
        a, b = first.astype(np.int64), second.astype(np.int64)
        limit = np.full(len(first), np.iinfo(np.int64).max) if limit is None else limit
        while len(at):
            joined = self.merges.get(a << 32 | b)
            cut = (joined != NONE) & (joined < limit)
            ok[at[cut]] = False
            # Equal merges happen from the left, so the right token is undone first when both are alike.
            undo_a = a > b
            whole = np.where(undo_a, a, b) < 256
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            on = ~cut & ~whole
            at, a, b, limit = at[on], a[on], b[on], limit[on]
        return ok

    def arc_exists(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Read transitions from the table; those met for the first time are worked out and entered."""
        arcs = first << 32 | second
        at = ((arcs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - ARC_BITS)).astype(np.int64)
        exists = self.arc_open[at]
        new = np.flatnonzero(self.arc_names[at] != arcs)
        if len(new):
            exists[new] = self.allowed(first[new], second[new])
            self.arc_names[at[new]], self.arc_open[at[new]] = arcs[new], exists[new]
        return exists

    def encode_words(self, words: pa.Array) -> "Runs":
        """The ids of each word, by transitions from byte position to byte position."""
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        width = int(sizes.max(initial=0))
        offsets = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()) + bytes(width + 1), dtype=np.uint8).astype(np.int64)
        # All labels that occur: word, start, token, in order of their end and then from the longest.
        word, start = np.repeat(np.arange(len(words)), sizes), np.arange(int(sizes.sum()))
        node, end = np.zeros(len(start), dtype=np.int64), start.copy()
        stop = np.repeat(offsets + sizes, sizes)
        found: list[tuple] = []
        for length in range(1, self.longest + 1):
            inside = end < stop
            word, start, node, end, stop = (x[inside] for x in (word, start, node, end, stop))
            if not len(node):
                break
            node = self.arcs.get(node << 8 | text[end]).astype(np.int64)
            on = node != NONE
            word, start, node, end, stop = (x[on] for x in (word, start, node, end + 1, stop))
            token = self.token_at[node]
            hit = token != NONE
            found.append((start[hit] - offsets[word[hit]], end[hit] - start[hit], start[hit], token[hit]))
        at, length, start, token = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        order = np.lexsort((-length, at + length))
        at, length, start, token = at[order], length[order], start[order], token[order]
        ends = at + length
        bounds = np.searchsorted(ends, np.arange(width + 2))
        last = np.full(len(text) + 1, NONE, dtype=np.int64)  # the token that ends after each byte
        for position in range(1, width + 1):
            here = slice(bounds[position], bounds[position + 1])
            a, s, t, n = at[here], start[here], token[here], length[here]
            before = np.where(a > 0, last[s - 1], NONE)
            fits = a == 0
            ask = np.flatnonzero(~fits)
            fits[ask] = self.arc_exists(before[ask], t[ask])
            last[s[fits] + n[fits] - 1] = t[fits]
        return self._paths(last, offsets, sizes)

    def _paths(self, last: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> "Runs":
        """Follow the labels back from the end of every word."""
        read = np.full(int(sizes.sum()), NONE, dtype=np.int64)  # the token that begins at each byte
        words = np.flatnonzero(sizes)
        cursor, low = (offsets + sizes)[words], offsets[words]
        while len(cursor):
            token = last[cursor - 1]
            cursor = cursor - self.lengths[token]
            read[cursor] = token
            on = cursor > low
            cursor, low = cursor[on], low[on]
        bounds = np.concatenate(([0], np.cumsum(read != NONE)))
        return Runs(self.ids[read[read != NONE]], bounds[offsets], bounds[offsets + sizes] - bounds[offsets])

    def encode_pieces(self, pieces: pa.Array) -> "Runs":
        """The ids of each piece; a piece never shares a word with its neighbours."""
        at = pc.index_in(pieces, value_set=self.known)
        new = pc.unique(pieces.filter(pc.is_null(at)))
        if len(new):
            one_word = pc.match_substring_regex(new, ONE_WORD)
            words, others = new.filter(one_word), new.filter(pc.invert(one_word))
            split = [WORDS.findall(p) for p in others.to_pylist()]
            parts = pa.array([w for ws in split for w in ws], pa.string()).dictionary_encode()
            ids = self.encode_words(parts.dictionary).take(parts.indices.to_numpy())
            self.known = pa.concat_arrays([self.known, words, others])
            self.known_ids = Runs.joined(self.known_ids, self.encode_words(words), ids.merged(np.array([len(ws) for ws in split], dtype=np.int64)))
            at = pc.index_in(pieces, value_set=self.known)
        found = self.known_ids.take(at.to_numpy(zero_copy_only=False))
        if len(self.known) > CACHED_PIECES:
            self.forget()
        return found

    def forget(self) -> None:
        """Drop the ids of the pieces seen so far."""
        self.known = pa.array([], pa.string())
        self.known_ids = Runs(self.ids[:0], np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def encode(self, texts: pa.Array) -> "Runs":
        """The ids of each text."""
        slow = pc.match_substring_regex(texts, ODD_SPACES)
        for name in self.special:
            slow = pc.or_(slow, pc.match_substring(texts, name))
        out = [self._encode_parts(text) for text in texts.filter(slow).to_pylist()]
        odd = Runs.joined(*out) if out else Runs(self.ids[:0], np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        lists = pc.split_pattern(texts.filter(pc.invert(slow)), " ")
        coded = lists.flatten().dictionary_encode()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        starts, codes = np.cumsum(counts) - counts, coded.indices.to_numpy().astype(np.int64)
        firsts = coded.dictionary.take(pa.array(codes[starts]))  # only these have no space before them
        codes[starts] = len(coded.dictionary) + np.arange(len(starts))
        spaced = pc.binary_join_element_wise(" ", coded.dictionary, "")
        plain = self.encode_pieces(pa.concat_arrays([spaced, firsts])).take(codes).merged(counts)
        rows = slow.to_numpy(zero_copy_only=False)
        order = np.empty(len(texts), dtype=np.int64)
        order[~rows], order[rows] = np.arange(len(plain.sizes)), len(plain.sizes) + np.arange(len(out))
        return Runs.joined(plain, odd).take(order) if len(out) else plain

    def _encode_parts(self, text: str) -> "Runs":
        """For texts with special tokens or runs of white space that a cut at every space would break."""
        found = []
        for part in self.special_or_text.split(text):
            if part in self.special:
                found.append(Runs(np.array([self.special[part]]), np.array([0]), np.array([1])))
            elif part:
                found.append(self.encode_pieces(pa.array(WORD_START.split(part), pa.string())))
        whole = Runs.joined(*found)
        return whole.merged(np.array([len(whole.sizes)]))


_AUTOMATA: dict[str, TokenAutomaton] = {}


def automaton(path: str) -> TokenAutomaton:
    """The automaton of this Python worker for a vocabulary file; it outlives a task."""
    if path not in _AUTOMATA:
        _AUTOMATA[path] = TokenAutomaton(path)
    return _AUTOMATA[path]


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    own = automaton(path)
    try:
        for batch in slices(batches, SLICE):
            found = own.encode(batch.column("text"))
            offsets = pa.array(np.concatenate(([0], np.cumsum(found.sizes))), pa.int32())
            ids = pa.ListArray.from_arrays(offsets, pa.array(found.ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])
    finally:
        own.forget()  # the worker lives on and needs its memory for other tasks


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    labels = arc_labels(path)
    for batch in batches:
        for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
            texts = [b"".join(map(labels.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None
                     for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's ``doc_id`` and ``ids``.  A null text has no ids."""
    return map_texts(id_and_text(docs), lambda batches: _encode(batches, tokenizer_path),
                     f"doc_id {id_type(docs)}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with the ``text`` that the ids stand for.

    The text is binary, as ids may end within a character.  Null ids give a null text.
    """
    return map_texts(encoded.select("doc_id", "ids"), lambda batches: _decode(batches, tokenizer_path),
                     f"doc_id {id_type(encoded)}, ids array<int>, text binary")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``decode_ids(encode_texts(docs))`` in one pass through Python."""
    return map_texts(id_and_text(docs), lambda batches: _decode(_encode(batches, tokenizer_path), tokenizer_path),
                     f"doc_id {id_type(docs)}, ids array<int>, text binary")
