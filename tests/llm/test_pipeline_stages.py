"""The scoring, tokenizing and filtering steps that the corpus pipeline is made of.  All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from strata.llm import bpe, toxicity

SCHEMA = "doc_id long, text string, score int, ids int"
ODD = [(1, None), (2, ""), (2, ""), (None, "no id"), (3, "..."), (4, "x" * 50_000), (5, "zzqro İß 中文"), (6, "a\n b")]


def test_scores_equal_a_word_by_word_version(spark):
    margin = np.random.default_rng(1).normal(size=toxicity.BUCKETS)
    model = toxicity.ToxicityModel(margin, 0.3)
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in ODD], SCHEMA)
    got = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}

    def word_margin(word: str) -> float:
        buckets = np.concatenate([bucket for bucket, _ in toxicity.subwords(pa.array([word]))])
        assert len(buckets) == 1 + sum(max(0, len(word) + 3 - n) for n in toxicity.GRAMS)
        return margin[buckets].mean()

    for doc_id, text in ODD:
        words = [w for w in toxicity.words_of(pa.array([text or ""]))[0].as_py() if w]
        mean = np.mean([word_margin(w) for w in words]) if words else 0.0
        assert abs(got[doc_id] - 1 / (1 + np.exp(-mean - 0.3))) < 1e-9
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_misspellings_share_subwords():
    share = lambda a, b: len(np.intersect1d(*(np.concatenate([x for x, _ in toxicity.subwords(pa.array([w]))]) for w in (a, b))))
    assert share("horrible", "horribble") >= 8 and share("horrible", "quantum") == 0


def test_one_pass_equals_encoding_and_decoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in ODD], SCHEMA)
    both = bpe.round_trip(docs, path)
    steps = bpe.decode_ids(bpe.encode_texts(docs, path), path)
    rows = lambda df: sorted((r["doc_id"] or 0, list(r["ids"]), bytes(r["text"])) for r in df.collect())
    assert rows(both) == rows(steps)
    assert [text.decode() for _, _, text in rows(both)] == [t or "" for _, t in sorted(ODD, key=lambda r: r[0] or 0)]
