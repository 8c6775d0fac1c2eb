"""The language model on made-up texts: exact counts, chances that add up to one, and what it learns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import language_model

DOCS = "doc_id long, text string, learned string"
ODD = [None, "", " \n", "One", "one\ttwo\x0bONE", "É é", "x" * 5000, "one one one"]


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in w) for w in words] + [None]


@pytest.mark.parametrize("common", [200_000, 2])  # the second sends most words through the join
def test_counts_and_base_score(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(ODD)], DOCS).repartition(2)
    rows = language_model.score_texts(docs, F.coalesce(F.length("text"), F.lit(0)) < 9).collect()
    counts = Counter(w for t in ODD if len(t or "") < 9 for w in tokens(t))
    n, kinds = sum(counts.values()), len(counts)
    expected = sorted((len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                       round(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in tokens(t)), 9)) for t in ODD)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 9)) for r in rows) == expected
    assert {r.train_tokens for r in rows} == {n} and all(r.score < 0 for r in rows)


def test_chances_add_up_to_one(spark):
    """After any context, over all known words, the end of the text and an unknown word for each ending."""
    texts = ["a b c", "b c a a", "c b", "a"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    counts = language_model.count_words(docs.select(F.col("text").cast("binary")))
    vocabulary = language_model.Vocabulary(counts)
    chance = vocabulary.weight / vocabulary.weight.sum()
    model = language_model.LogBilinear(chance)
    rng = np.random.default_rng(2)
    for _ in range(20):
        model.learn(*rng.integers(0, 4, (3, 50)), rng.integers(0, 512, 32))
    near, far, norm = model.log_tables()
    for before, earlier in ((0, 0), (1, 2), (3, 0)):
        assert np.exp(near[before] + far[earlier] - norm[before, earlier]).sum() == pytest.approx(1, abs=1e-5)
    known = {w: c for w, c in zip(vocabulary.words, vocabulary.counts.tolist())}
    assert known == {b"a": 4, b"b": 3, b"c": 3} and vocabulary.texts == 4
    assert vocabulary.weight[:4].tolist() == [5, 5, 4, 4]  # the end and the three words, each count plus one


def test_learns_what_follows(spark):
    """Two made-up languages that share no word: the model sees which one a text is in, counts alone don't."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice(("ka", "ko", "ku", "ke") if i % 2 else ("ma", "mo", "mu", "me")) for _ in range(60)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    rows = language_model.score_texts(docs, F.col("doc_id") % 4 > 0).where("not learned").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.2  # log10; knowing the language halves the choice, a gain of 0.3


def test_empty_tables_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], DOCS)
    row = language_model.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_long_texts_are_cut_at_white_space():
    text = b"ab cd\n" * 50
    pieces = list(language_model.words_of(text, size=7))
    assert len(pieces) > 10 and sum(pieces, []) == text.split()
