"""Log-probabilities of texts under a log-bilinear neural model of their words.

The model predicts each token's class from the two tokens before it. The most frequent words are
classes of their own, the other words share one class for each kind of ending; within a class a
word's chance follows its count in the whole corpus. The network is trained by noise-contrastive
estimation in every task on the task's own rows, and the tasks' weights are averaged after each
round. As it is bilinear, the scores of all pairs of classes come from two matrix products, and so
do the exact sums that normalise them: scoring a token takes three look-ups.

All counts cover the whole corpus. Words too rare for the table that every task holds are joined
to their counts instead.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table, staged, worker_state
from lakeloom.session import fresh_name

SHORTLIST, ENDINGS = 383, 128  #: words with a class of their own, and classes of the other words
CLASSES = 1 + SHORTLIST + ENDINGS  #: class 0 is the end of a text
COMMON_WORDS = 200_000  #: words whose counts every task holds
WIDTH = 24  #: of a class's vector
ROUNDS = 4  #: each learns from a part of the rows; together they use every row once
STEP_TOKENS, NOISE, NOISE_PER_TOKEN, RATE = 2048, 32, 16, 0.1
COUNTED_AT_ONCE = 400_000  #: different words that a task counts before it passes them on
TOKENS_AT_ONCE = 400_000
MERGERS = 16  #: tasks that add up the weights of all learning tasks

END = b""  #: stands for the end of a text among the words
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_PARAMETERS = {"target": (CLASSES, WIDTH), "bias": (CLASSES,), "context": (CLASSES, WIDTH),
               "first": (WIDTH, WIDTH), "second": (WIDTH, WIDTH)}


def words_of(text: bytes | None, size: int = 1 << 22):
    """The text's words with A-Z lowered, in lists for about ``size`` bytes each."""
    text, at = text or b"", 0
    while at < len(text):
        space = _SPACE.search(text, at + size)
        stop = space.start() if space else len(text)
        yield text[at:stop].lower().split()
        at = stop


def count_words(texts: DataFrame) -> DataFrame:
    """Per different token of ``texts`` (text, as binary): ``word`` and ``n``, how often it occurs."""
    def run(batches):
        counts = Counter()

        def found():
            return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                counts[END] += 1
                for words in words_of(text.as_py()):
                    counts.update(words)
                if len(counts) > COUNTED_AT_ONCE:
                    yield found()
                    counts.clear()
        yield found()

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_common(counts: DataFrame, most: int) -> list:
    """The words more frequent than a limit that at most ``most`` words exceed; found without sorting them."""
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # a thousand at most
    kept = [r["level"] for r, total in zip(levels, accumulate(r["count"] for r in levels)) if total <= most]
    return counts.where(level >= min(kept)).collect() if kept else []


class Vocabulary:
    """The common words with their counts, and what all words of a class weigh together."""

    def __init__(self, counts: DataFrame):
        ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int").alias("ending")
        kinds = counts.where(F.length("word") > 0).groupBy(ending).agg(F.sum("n"), F.count("*")).collect()
        common = sorted(_most_common(counts.where(F.length("word") > 0), COMMON_WORDS), key=lambda r: (-r["n"], r["word"]))
        texts = counts.where(F.length("word") == 0).first()
        self.texts = texts["n"] if texts else 0
        self.words = [bytes(r["word"]) for r in common]
        self.counts = np.array([r["n"] for r in common], dtype=np.int64)
        self.tokens = self.texts + sum(r[1] for r in kinds)
        self.distinct = (self.texts > 0) + sum(r[2] for r in kinds)
        own = min(SHORTLIST, len(self.words))
        weight = np.zeros(CLASSES)  # of each class: the counts of its words, each plus one
        weight[0], weight[1:own + 1] = self.texts + 1, self.counts[:own] + 1
        weight[1 + SHORTLIST:] = 1  # an unknown word
        for r in kinds:
            weight[1 + SHORTLIST + r[0]] += r[1] + r[2]
        for word, n in zip(self.words[:own], self.counts.tolist()):
            weight[self.ending(word)] -= n + 1
        self.weight = np.maximum(weight, 1)

    @staticmethod
    def ending(word: bytes) -> int:
        return 1 + SHORTLIST + zlib.crc32(word[-2:]) % ENDINGS


class _Codes(dict):
    """Numbers the common words; a rare one gets the number of its ending, beyond all of them."""

    def __init__(self, words: list[bytes], counts: np.ndarray, texts: int):
        super().__init__((w, i) for i, w in enumerate(words))
        self.rare = len(words) + 1
        self[END] = len(words)
        own = [1 + i if i < SHORTLIST else Vocabulary.ending(w) for i, w in enumerate(words)]
        self.classes = np.array([*own, 0, *range(1 + SHORTLIST, CLASSES)], dtype=np.int16)
        self.logs = np.log10(np.concatenate([counts, [texts], np.zeros(ENDINGS)]) + 1)

    def __missing__(self, word: bytes) -> int:
        return self.rare + zlib.crc32(word[-2:]) % ENDINGS


def encode_classes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` (binary) by what the model needs of it.

    ``classes`` holds 0 and then each token's class, as 16-bit numbers; ``rare`` the words that
    the common ones lack; ``n_tokens``, ``n_common`` and ``logs``, the sum of log10(count + 1),
    are of the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.words, vocabulary.counts, vocabulary.texts))
    kept, name = [c for c in docs.columns if c != "text"], fresh_name("words-")

    def run(batches):
        codes = worker_state(name, lambda: _Codes(*shared.value))
        end_known = shared.value[2] > 0
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                classes, rare, tokens, logs = [b"\0\0"], [], 1, float(codes.logs[codes[END]])
                for words in words_of(text.as_py()):
                    found = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
                    classes.append(codes.classes[found].tobytes())
                    logs += float(codes.logs[found].sum())
                    tokens += len(words)
                    rare += [words[i] for i in np.flatnonzero(found >= codes.rare).tolist()]
                rows.append((b"".join([*classes, b"\0\0"]), rare, tokens, tokens - len(rare) - (not end_known), logs))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.float64()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns],
                                                 names=[*kept, "classes", "rare", "n_tokens", "n_common", "logs"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{types}, classes binary, rare array<binary>, n_tokens long, n_common long, logs double")


def _streams(batch: pa.RecordBatch):
    """The rows' classes one after another, and where each row starts, for some rows at a time."""
    rows, size = [], 0
    for row in batch.column("classes"):
        rows.append(np.frombuffer(row.as_py(), "<i2"))
        size += len(rows[-1])
        if size > TOKENS_AT_ONCE:
            yield np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])
            rows, size = [], 0
    if rows:
        yield np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])


def _with_context(stream: np.ndarray):
    """Each token with the one before and the one before that; texts begin after two ends."""
    padded = np.concatenate([np.zeros(2, dtype=stream.dtype), stream])
    return padded[1:-1], padded[:-2]


class LogBilinear:
    """The network and its training. ``state`` has the weights and, second, their summed squared steps."""

    def __init__(self, chance: np.ndarray, state: np.ndarray | None = None):
        self.chance, self.noise = chance, np.log(chance * NOISE_PER_TOKEN).astype(np.float32)
        sizes = [math.prod(shape) for shape in _PARAMETERS.values()]
        if state is None:
            rng = np.random.default_rng(1)
            start = {"bias": np.log(chance), "first": np.eye(WIDTH), "second": np.eye(WIDTH)}
            flat = [np.ravel(start[k]) if k in start else rng.normal(0, 0.1, n) for k, n in zip(_PARAMETERS, sizes)]
            state = np.stack([np.concatenate(flat), np.full(sum(sizes), 0.1)])
        self.state = state.astype(np.float32)
        cuts = np.cumsum(sizes)[:-1]
        self.weights, self.steps = ({k: part.reshape(shape) for (k, shape), part in zip(_PARAMETERS.items(), np.split(half, cuts))}
                                    for half in self.state)

    @staticmethod
    def _by_class(classes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The values of each class added up."""
        order = np.argsort(classes, kind="stable")
        ordered = classes[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        out = np.zeros((CLASSES, *values.shape[1:]), dtype=np.float32)
        out[ordered[starts]] = np.add.reduceat(values[order], starts, axis=0)
        return out

    def learn(self, token: np.ndarray, before: np.ndarray, earlier: np.ndarray, noise: np.ndarray) -> None:
        """One step: tell the tokens from classes drawn at random, given the same two before them."""
        w = self.weights
        near, far, target, drawn = w["context"][before], w["context"][earlier], w["target"][token], w["target"][noise]
        predicted = near @ w["first"] + far @ w["second"]
        true = (predicted * target).sum(1) + w["bias"][token] - self.noise[token]
        false = predicted @ drawn.T + w["bias"][noise] - self.noise[noise]
        miss = -1 / (1 + np.exp(np.clip(true, -30, 30)))
        alarm = NOISE_PER_TOKEN / len(noise) / (1 + np.exp(-np.clip(false, -30, 30)))
        back = miss[:, None] * target + alarm @ drawn
        slopes = {
            "target": self._by_class(token, miss[:, None] * predicted) + self._by_class(noise, alarm.T @ predicted),
            "bias": self._by_class(token, miss) + self._by_class(noise, alarm.sum(0)),
            "context": self._by_class(before, back @ w["first"].T) + self._by_class(earlier, back @ w["second"].T),
            "first": near.T @ back, "second": far.T @ back}
        for name, slope in slopes.items():
            slope = slope / math.sqrt(len(token))
            self.steps[name] += slope * slope
            w[name] -= RATE * slope / np.sqrt(self.steps[name])

    def log_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of a class (second index) after the class before and after the earlier one (first
        index), and the logarithm of their exponentials' sum for each pair of the two."""
        w = self.weights
        near, far = (w["context"] @ w[k] @ w["target"].T for k in ("first", "second"))
        near = near + w["bias"]
        top_near, top_far = near.max(1, keepdims=True), far.max(1, keepdims=True)
        sums = np.exp(near - top_near).astype(float) @ np.exp(far - top_far).astype(float).T
        return near, far, np.log(sums) + top_near + top_far.T


def train(texts: DataFrame, chance: np.ndarray) -> LogBilinear:
    """Train on ``texts`` (row: a number, classes): every task on its own rows, averaged after each round."""
    model = LogBilinear(chance)
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model.state)

        def learn(batches):
            own, tokens, rng = LogBilinear(chance, shared.value), 0, np.random.default_rng(turn)
            for batch in batches:
                for stream, starts in _streams(batch):
                    before, earlier = _with_context(stream)
                    real = np.ones(len(stream), dtype=bool)
                    real[starts] = False
                    rows = np.stack([stream, before, earlier])[:, real]
                    for at in range(0, rows.shape[1], STEP_TOKENS):
                        own.learn(*rows[:, at:at + STEP_TOKENS], rng.choice(CLASSES, NOISE, p=chance))
                    tokens += rows.shape[1]
            if tokens:
                yield _weighted(tokens, own.state.astype(float) * tokens)

        def add(batches):
            tokens, total = 0, 0
            for batch in batches:
                for n, state in zip(batch.column("tokens").to_pylist(), batch.column("state")):
                    tokens, total = tokens + n, total + np.array(state.values)
            if tokens:
                yield _weighted(tokens, total)

        kind = "tokens long, state array<double>"
        part = texts.where(F.col("row") % ROUNDS == turn).select("classes").mapInArrow(learn, kind)
        sums = part.repartition(MERGERS).mapInArrow(add, kind).toArrow().to_pylist()
        shared.unpersist()
        if sums:
            mean = sum(np.array(s["state"]) for s in sums) / sum(s["tokens"] for s in sums)
            model = LogBilinear(chance, mean.reshape(2, -1))
    return model


def _weighted(tokens: int, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"tokens": [tokens], "state": pa.array([np.ravel(state)], pa.list_(pa.float64()))})


def with_class_scores(texts: DataFrame, model: LogBilinear, weight: np.ndarray) -> DataFrame:
    """Replace ``classes`` by ``class_score``: the log10 probability of the classes, less log10 of their weights."""
    shared = texts.sparkSession.sparkContext.broadcast((*model.log_tables(), np.log10(weight)))
    kept = [c for c in texts.columns if c != "classes"]

    def run(batches):
        near, far, norm, weights = shared.value
        for batch in batches:
            sums = []
            for stream, starts in _streams(batch):
                before, earlier = _with_context(stream)
                logs = (near[before, stream].astype(float) + far[earlier, stream] - norm[before, earlier]) / math.log(10) - weights[stream]
                logs[starts] = 0
                sums.append(np.add.reduceat(logs, starts))
            if sums:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate(sums))],
                                                 names=[*kept, "class_score"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields if f.name != "classes")
    return texts.mapInArrow(run, f"{types}, class_score double")


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id") -> DataFrame:
    """The log10 probability of every text of ``docs`` (``key``, text), by those where ``learn`` is true.

    Tokens are the words between ASCII white space, with A-Z lowered, and one end for each text.
    Returns ``key``, ``learned`` (whether the text was learned from), ``n_tokens``, ``n_known``
    (tokens that the learned texts have), ``train_tokens`` (all tokens learned from),
    ``base_score`` (by the tokens' counts alone, each plus one) and ``score`` (by the model). A null
    text is an empty one; rows with the same key stay apart; other columns are left out. If nothing
    is learned, both scores tell nothing, and every token counts as unknown.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(True)).alias("learned"), F.col("text").cast("binary").alias("text"))
    counts = staged(count_words(texts.where("learned").select("text")), "words")
    vocabulary = Vocabulary(counts)
    encoded = staged(encode_classes(texts.withColumn("row", F.monotonically_increasing_id()), vocabulary), "classes")
    seen = vocabulary.weight / vocabulary.weight.sum()
    model = train(encoded.where("learned").select("row", "classes"), seen)
    scored = with_class_scores(encoded.drop("rare"), model, vocabulary.weight)
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    every = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "learned", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * every).alias("base_score"),
        (F.col("class_score") + logs).alias("score"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a seventh of the ids, by checksum, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
