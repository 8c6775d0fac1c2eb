"""The word models of toxicity against a plain statement of the same chances."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import toxicity

# Made-up texts, some labelled as toxic.
TEXTS = [("you fool go away", 1, True), ("you fool go home", 1, True), ("You fool!", 1, False), ("go home you", 1, True),
         ("we go home today", 0, True), ("we go home and you go home", 0, False), ("fool gold", 0, True), ("", 0, True)]
QUESTIONS = ["you fool", "we go home", "you go home and away", "fool fool fool", "unseen words", "unseen fool"]


def likelihood(text, own, both, known):
    """Log-likelihood of a text under the pairs of one class; a word that no text has counts for nothing."""
    before = Counter(w for _, w in own)
    shared = Counter(w for _, w in both)
    words, total = ["<>", *text.split(), "<>"], 0.0
    for v, w in zip(words, words[1:]):
        after = {pair: n for pair, n in own.items() if pair[0] == v}
        left = len(after) / sum(after.values()) if after else 1.0
        if w in known:
            chance = (max(before[w] - 0.75, 0) + 0.75 * len(before) * shared[w] / len(both)) / len(own)
            seen = max(own[v, w] - 1, 0) / sum(after.values()) if after else 0
            total += math.log(seen + left * chance)
        else:
            total += math.log(left)
    return total / (len(words) - 1)


@pytest.mark.parametrize("ratio", ["ratio", "early_ratio"])
def test_word_models_equal_a_plain_statement(spark, ratio):
    labelled = spark.createDataFrame(TEXTS, "text string, toxic int, early boolean")
    counts = [Counter(), Counter()]
    for text, toxic, early in TEXTS:
        words = text.lower().strip("!").split()
        if words and (early or ratio == "ratio"):
            counts[toxic].update(zip(["<>", *words], [*words, "<>"]))
    both = counts[0] + counts[1]
    known = {w for _, w in both}
    docs = spark.createDataFrame([(t,) for t in QUESTIONS], "text string").withColumn("_text", F.xxhash64("text"))
    found = docs.withColumn("features", F.array().cast("array<double>"))
    scored = toxicity.with_sequences(found, docs, toxicity.word_models(labelled), ratio).collect()
    assert len(scored) == len(QUESTIONS)
    for row in scored:
        expected = likelihood(row.text, counts[1], both, known) - likelihood(row.text, counts[0], both, known)
        assert row.features[0] == pytest.approx(expected), row.text


@pytest.mark.parametrize("held", [0, 6])
def test_rare_words_and_pairs_count_like_frequent_ones(spark, monkeypatch, held):
    labelled = spark.createDataFrame(TEXTS * 3, "text string, toxic int, early boolean")
    docs = spark.createDataFrame([(t,) for t in [*QUESTIONS, "", None, "you fool"]], "text string").withColumn("_text", F.xxhash64("text"))
    found = docs.withColumn("features", F.array().cast("array<double>"))

    def scores():
        rows = toxicity.with_sequences(found, docs, toxicity.word_models(labelled), "ratio").collect()
        return sorted((r.text or "", r.features[0]) for r in rows)

    expected = scores()
    for limit, value in {"COMMON_WORDS": held, "FREQUENT": held, "PAIRS_AT_ONCE": 7}.items():
        monkeypatch.setattr(toxicity, limit, value)
    for (text, score), (same, other) in zip(scores(), expected, strict=True):
        assert text == same and score == pytest.approx(other)


def test_a_rare_word_is_looked_up_once_for_each_text(spark):
    ratios = spark.createDataFrame([(n, 1, 0.5) for n in (11, -12, 2**62)], "sequence long, n long, ratio double")
    bits = toxicity._filter_of(ratios)
    none = np.array([np.iinfo(np.int64).max]), np.zeros(1), np.zeros(1 << toxicity.FIRST_BITS, np.int32)  # nothing is held
    batch = pa.RecordBatch.from_pydict({"_text": [1, 2, 3, 4], "words": [[11, 11, -12, 11], [-12, 2**62], [], None]})
    rows = [r for b in toxicity._looked_up(batch, *none, bits) for r in b.to_pylist()]
    assert [(r["_text"], r["_words"]) for r in rows if not r["_times"]] == [(1, 5), (2, 3), (3, 0), (4, 0)]
    found = {(r["_text"], r["sequence"]): r["_times"] for r in rows if r["sequence"] in (11, -12, 2**62)}
    assert found == {(1, 11): 3, (1, -12): 1, (2, -12): 1, (2, 2**62): 1}
    assert len({(r["_text"], r["sequence"]) for r in rows}) == len(rows)


def test_scores_find_the_rare_sequences_once(spark, monkeypatch):
    calls, find = [], toxicity._filter_of
    monkeypatch.setattr(toxicity, "_filter_of", lambda sequences: calls.append(1) or find(sequences))
    labelled = spark.createDataFrame([(t, k, int(early)) for t, k, early in TEXTS], "text string, toxic int, part int")
    assert toxicity.score_toxicity(labelled.select("text"), labelled).count() == len(TEXTS)
    assert len(calls) == 1


def test_few_shares_tell_about_a_word():
    rng, n, parts = np.random.default_rng(2), 50_000, 10
    words = np.sort(rng.integers(-2**63, 2**63 - 1, 2_000))  # made-up hashes of words, from the rarest to the most frequent
    v, w = (words[(2_000 * rng.random(n) ** 0.2).astype(int)] for _ in range(2))
    kind, times = np.zeros(n, np.int8), np.arange(2_000)

    def added(*times):
        packed = toxicity._packed([(v, w, kind)], words, parts, *times)
        return [r for at in range(packed.num_rows) for r in toxicity._added(pa.Table.from_batches([packed.slice(at, 1)]), words).to_pylist()]

    plain, dealt = added(), added(times)
    told = [Counter(), Counter()]
    for sums, rows in zip(told, (plain, dealt)):
        for r in rows:
            sums.update({(r["v"], r["w"], c): n for c, n in r.items() if c not in ("v", "w", "common") and n})
    assert told[0] == told[1]
    assert sum(r["w"] is None for r in dealt) < 0.8 * sum(r["w"] is None for r in plain)


def test_frequent_words_are_dealt_to_all_shares(monkeypatch):
    monkeypatch.setattr(toxicity, "OWN_SHARE", 5)
    v, w = np.zeros(100, np.int64), np.arange(100)
    for often, shares in ((5, 1), (6, 8)):
        times = np.full(100, 1_000)
        times[0] = often
        assert len(np.unique(toxicity._share(*toxicity._by_rarer(v, w, times), 8))) == shares


def test_scoring_makes_no_row_of_every_word(spark):
    labelled = spark.createDataFrame(TEXTS, "text string, toxic int, early boolean")
    docs = spark.createDataFrame([(t,) for t in QUESTIONS], "text string").withColumn("_text", F.xxhash64("text"))
    found = docs.withColumn("features", F.array().cast("array<double>"))
    scored = toxicity.with_sequences(found, docs, toxicity.word_models(labelled), "ratio")
    assert "Generate" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_counting_pairs_takes_little_room():
    rng, n = np.random.default_rng(1), 200_000
    words = rng.integers(-2**63, 2**63 - 1, 20_000)  # made-up hashes of words
    common = np.unique(words[:5_000])
    v, w, kind = words[rng.integers(0, len(words), n)], words[rng.integers(0, len(words), n)], rng.integers(0, 4, n).astype(np.int8)
    expected = Counter(zip(v.tolist(), w.tolist()))
    tracemalloc.start()
    try:
        packed = pa.Table.from_batches([toxicity._packed([(v, w, kind)], common, 1)])
        counting = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        added = toxicity._added(packed, common)
        adding = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counting < 150 * n and adding < 300 * n
    # A pair is kept if a class has it more than once.
    pairs = {(r["v"], r["w"]): r["toxic"] + r["ordinary"] for r in added.to_pylist() if r["w"] is not None}
    assert pairs and all(expected[pair] == count for pair, count in pairs.items())


def test_each_scoring_uses_its_own_letter_models(spark):
    docs = spark.createDataFrame([("you fool",)], "text string").coalesce(1)
    plain = np.zeros((toxicity.SLOTS, 6), np.float32)
    told = plain.copy()
    told[toxicity._slot("  f")], told[toxicity._slot("  |3")] = [9, 0, 0, 0, 0, 0], [0, 0, 10, 10, 1, 1]  # toxic words begin with f
    nothing, something = (toxicity.with_features(docs, spark.sparkContext.broadcast(c)) for c in (plain, told))
    assert nothing.first().features == [0, 0, 0]
    assert something.first().features[0] > 0
