"""Language identification that trusts words first and character n-grams second.

A word seen in training scores the log of its relative frequency in each
language.  An unseen word backs off to its longest character n-grams that were
seen, and from there to ever shorter ones.  A text takes the language with the
best mean over its words.

Scripts without spaces form long runs of letters.  These are cut into words of
``LONGEST_WORD`` letters, in training and prediction alike.

The model is fitted on about ``max_texts`` labelled texts.  It keeps the words and
n-grams that make up at least a given share of their language, so there are at
most ``1 / share`` of each length and the model can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import coded_pieces, id_and_text, id_type, map_texts, sample_rows, slices, stored

LONGEST_WORD = 40
LETTERS = rf"\p{{L}}{{1,{LONGEST_WORD}}}"
WORD = regex.compile(LETTERS)
UNKNOWN = "und"
LONGEST_GRAM = 5
#: Log relative frequency of what a language has not shown.
PENALTY = -16.0
CACHED_PIECES = 400_000


@dataclass
class LanguageModel:
    """Languages and, for each known word (spaced) or n-gram, a row of log frequencies."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    known: dict[str, tuple[int, np.ndarray]] = field(default_factory=dict)

    def word(self, word: str) -> np.ndarray:
        """Score of one lower-case word in each language."""
        row = self.rows.get(f" {word} ")
        if row is not None:
            return self.scores[row]
        edged = f"_{word}_"
        for n in range(min(LONGEST_GRAM, len(edged)), 0, -1):
            found = [self.rows[g] for i in range(len(edged) - n + 1) if (g := edged[i : i + n]) in self.rows]
            if found:
                return self.scores[found].mean(axis=0)
        return np.full(len(self.languages), PENALTY)

    def piece(self, piece: str) -> tuple[int, np.ndarray]:
        """Number of words in a piece of text, and the sum of their scores."""
        if (found := self.known.get(piece)) is None:
            words = WORD.findall(piece.lower())
            total = sum(map(self.word, words)) if words else np.zeros(len(self.languages))
            found = self.known[piece] = (len(words), total)
        return found

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text, and its share of the likelihood of a mean word."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        pieces, codes, starts = coded_pieces(texts)
        found = list(map(self.piece, pieces))
        words = np.add.reduceat(np.array([n for n, _ in found])[codes], starts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        totals = np.add.reduceat(np.array([s for _, s in found])[codes], starts, axis=0)
        means = totals / np.maximum(words, 1)[:, None]
        best = means.argmax(axis=1)
        share = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, words)]
        return names, np.where(words > 0, share, 0.0)


def count_parts(labelled: DataFrame) -> DataFrame:
    """How often (``n``) each language has each ``part``: words (between spaces, ``kind`` 0) and n-grams (``kind`` n).

    ``_`` marks the edges of a word in its n-grams.
    """
    words = labelled.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    edged = F.concat(F.lit("_"), F.col("word"), F.lit("_"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(edged)))
    grams = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(edged) - n + 1), lambda i: F.substring(edged, i, n))))
    parts = words.select("lang", F.lit(0).alias("kind"), F.concat(F.lit(" "), "word", F.lit(" ")).alias("part"), "n")
    grams = words.select("lang", F.explode(grams).alias("part"), "n").select("lang", F.length("part").alias("kind"), "part", "n")
    return parts.unionByName(grams).groupBy("lang", "kind", "part").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, max_texts: int = 20_000, word_share: float = 1e-6, gram_share: float = 1e-5) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are left out."""
    rows = sample_rows(labelled.where("text is not null and lang is not null").select("text", "lang"), max_texts)
    counts = stored(count_parts(rows), "language-parts")
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    table = counts.join(F.broadcast(totals), ["lang", "kind"]).where(
        share >= F.when(F.col("kind") == 0, word_share).otherwise(gram_share)).select("lang", "part", F.log(share).alias("score")).toPandas()
    languages = sorted(table["lang"].unique())
    row, names = table["part"].factorize()
    scores = np.full((len(names), len(languages)), PENALTY)
    scores[row, np.searchsorted(languages, table["lang"]) if languages else row] = table["score"]
    return LanguageModel(languages, {name: i for i, name in enumerate(names)}, scores)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    A text that is null or has no letters is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return map_texts(id_and_text(docs), work, f"doc_id {id_type(docs)}, lang_pred string, score double")
