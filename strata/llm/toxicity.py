"""Toxicity classifier on averaged subword embeddings.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself, a text's vector the mean over its words, and a linear softmax on
top gives the probability of a toxic text.  Both layers are trained together.
A misspelt or inflected word shares most n-grams with the one it comes from, so
it scores like it without having been seen.

Training uses at most ``max_texts`` labelled texts of each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, id_type, map_texts, sample_rows, slices

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4, 5)
#: Texts' means are this much larger than plain ones, so that a few words among hundreds can decide.
SCALE = 50.0
#: How much more common an n-gram must be in one class than in the other to count.
MIN_LIFT = 20.0
MIN_USES = 6
SLICE = 4 << 20  # bytes of text scored at once


def words_of(texts: pa.Array) -> pa.ListArray:
    """The lower-case words of each text, with empty ones where it starts or ends with something else."""
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"\PL+")


def subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of all words, then of their n-grams of each length, each with the number of its word."""
    edged = [f"<{w}>" for w in words.to_pylist()]
    lengths = np.fromiter(map(len, edged), dtype=np.int64, count=len(edged))
    letters = np.frombuffer("".join(edged).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(edged)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - starts[word]
    factor = np.cumprod(np.full(max(int(lengths.max(initial=0)), *GRAMS), 0x9E3779B97F4A7C15, dtype=np.uint64))
    bucket = lambda h: ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    if len(edged):
        yield bucket(np.add.reduceat(letters * factor[place], starts)), np.arange(len(edged))
    for n in GRAMS:
        first = np.flatnonzero(place + n <= lengths[word])
        yield bucket(sum(letters[first + i] * factor[i] for i in range(n)) + np.uint64(n)), word[first]


@dataclass
class ToxicityModel:
    """``margin`` of each bucket is its embedding times the difference of the two output rows."""

    margin: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; without letters it is that of the bias."""
        lists = words_of(texts)
        coded = lists.flatten().dictionary_encode()
        total, parts = np.zeros((2, len(coded.dictionary)))
        for bucket, word in subwords(coded.dictionary):
            total += np.bincount(word, self.margin[bucket], len(total))
            parts += np.bincount(word, minlength=len(parts))
        is_word = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
        each = np.stack((is_word, np.where(is_word, total / np.maximum(parts, 1), 0)), axis=1)
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        words, margins = np.add.reduceat(each[coded.indices.to_numpy()], np.cumsum(counts) - counts, axis=0).T
        return 1 / (1 + np.exp(-np.clip(margins / np.maximum(words, 1) + self.bias, -50, 50)))


def fit(labelled: DataFrame, max_texts: int = 2_000, size: int = 4, steps: int = 50, rate: float = 0.2,
        decay: float = 1e-3, seed: int = 7) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out."""
    rows = labelled.where("text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    table = sample_rows(rows.where("toxic = 1"), max_texts).unionByName(
        sample_rows(rows.where("toxic = 0"), max_texts)).toPandas()
    words = [[w for w in ws if w] for ws in words_of(pa.array(table["text"], pa.string())).to_pylist()]
    return train(words, table["toxic"].to_numpy(), size, steps, rate, decay, seed)


def train(texts: list[list[str]], toxic: np.ndarray, size: int, steps: int, rate: float, decay: float,
          seed: int) -> ToxicityModel:
    """Fit embeddings and softmax with Adam on all texts at once."""
    numbers: dict[str, int] = {}
    bags = [np.unique([numbers.setdefault(w, len(numbers)) for w in ws], return_counts=True) if ws else None
            for ws in texts]
    use = np.array([b is not None for b in bags], dtype=bool)
    if not use.any() or len(np.unique(toxic[use])) < 2:
        share = (toxic.sum() + 1) / (len(toxic) + 2) if len(toxic) else 0.01
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    bags, toxic = [b for b in bags if b is not None], toxic[use]
    sizes = np.array([len(b[0]) for b in bags])
    word = np.concatenate([b[0] for b in bags])
    weight = np.concatenate([b[1] * (SCALE / b[1].sum()) for b in bags])
    text = np.repeat(np.arange(len(bags)), sizes)
    common = np.bincount(word, minlength=len(numbers)) >= 2 + len(bags) // 1000  # rarer words teach nothing about other texts
    keep = common[word]
    text, weight = text[keep], weight[keep]
    word = (np.cumsum(common) - 1)[word[keep]]
    used = pa.array([w for w, c in zip(numbers, common) if c], pa.string())
    if not len(used):
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(toxic.mean() / (1 - toxic.mean()))))
    gram, gram_word = map(np.concatenate, zip(*subwords(used)))
    lengths = np.bincount(gram_word)
    # N-grams about as common in either class say nothing; without them the rest cannot fit noise.
    per_class = [np.bincount(gram, np.bincount(word[toxic[text] == c], minlength=len(used))[gram_word], BUCKETS)
                 for c in (0, 1)]
    shares = [(n + 0.5) / (toxic == c).sum() for c, n in enumerate(per_class)]
    telling = (np.abs(np.log(shares[1] / shares[0])) > np.log(MIN_LIFT)) & (sum(per_class) >= MIN_USES)

    rng = np.random.default_rng(seed)
    embed, out, bias = np.zeros((size, BUCKETS)), rng.normal(0, 1, (2, size)), np.zeros(2)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (embed, out, bias)]
    wanted = np.eye(2)[toxic]
    balance = (0.5 / np.bincount(toxic, minlength=2))[toxic][:, None]
    for step in range(1, steps + 1):
        words = [np.bincount(gram_word, e[gram], len(used)) / lengths for e in embed]
        means = np.stack([np.bincount(text, w[word] * weight, len(bags)) for w in words], axis=1)
        logits = means @ out.T + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        wrong = (chance - wanted) * balance
        back = wrong @ out
        slope = np.empty_like(embed)
        for k in range(size):
            per_word = np.bincount(word, back[text, k] * weight, len(used)) / lengths
            slope[k] = np.bincount(gram, per_word[gram_word], BUCKETS)
        slope = np.where(telling, slope + decay * embed, 0)
        for value, grad, (first, second) in zip((embed, out, bias), (slope, wrong.T @ means, wrong.sum(axis=0)), moments):
            first += 0.1 * (grad - first)
            second += 0.01 * (grad * grad - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    difference = out[1] - out[0]
    margin = SCALE * (difference @ embed)
    return ToxicityModel(margin, float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            scores = pa.array(shared.value.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return map_texts(id_and_text(docs), work, f"doc_id {id_type(docs)}, score double")
