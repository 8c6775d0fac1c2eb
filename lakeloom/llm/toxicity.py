"""Toxicity by Kneser-Ney models of toxic and of ordinary documents.

Each class has a model of words and one of letters. The word models give the chance of a word after
the one before it, from counts of every pair of words in the labelled texts. The letter models give the chance of
a letter after the four before it, and so judge words that no labelled text has. Long contexts are counted per
class; the shortest are shared, so that a rare expression, for which one class has no counts, is
judged by what both know. A document's log-likelihoods under the two classes are compared per word and per letter.
"""

from __future__ import annotations

import re
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table, staged, staged_meanwhile, with_maybe, worker_state
from lakeloom.session import fresh_name

ORDER = 5  #: letters of the longest sequence counted
SHARED_ORDER = 2  #: sequences up to this length have one count for both classes
DISCOUNT = 0.75
SLOTS = 1 << 20  #: counters; letter sequences are hashed to them, so the model has a fixed size
PAIR = 0x5DEECE66D1CE4E5B  #: keeps the hash of a pair apart from those of its words
EDGE = 0  #: stands for both ends of a text among the hashes of its words
CALIBRATION_ROWS = 50_000  #: labelled documents, about, that fit the final curve
CACHED_WORDS = 400_000  #: words, and letter sequences, that a worker remembers

WORD = r"\w+"
_WORD = re.compile(WORD)
_COLUMNS = ("toxic", "ordinary", "toxic_after", "ordinary_after", "toxic_kinds", "ordinary_kinds")
_EARLY_COLUMNS = tuple(f"early_{c}" for c in _COLUMNS)
CLASSES = ("toxic", "ordinary", "early_toxic", "early_ordinary")
_COUNTED = (*CLASSES, *(f"{c}_{what}" for what in ("after", "kinds", "before") for c in CLASSES), "both", "early_both")

COMMON_WORDS = 250_000  #: words that pairs name by a small number on their way between tasks
PAIRS_AT_ONCE = 2_000_000  #: pairs of words that a task counts together
OWN_SHARE = PAIRS_AT_ONCE // 200  #: a word that occurs more often has its pairs dealt to all tasks
ROWS_AT_ONCE = 500  #: texts whose words are looked up or counted in one go
FREQUENT = 2_000_000  #: words and pairs whose log ratios every task holds
FIRST_BITS = 20  #: of a hash, that tell about where it is among sorted ones
FILTER_BITS = 1 << 27  #: tells which other words and pairs have a log ratio


def _slot(gram: str) -> int:
    return zlib.crc32(gram.encode()) % SLOTS


class _Numbers(dict):
    """Numbers words as they are met; ``new`` has those that were not yet dealt with."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row


class LetterModels:
    """Compares the two models word by word, from one table of hashed counters."""

    def __init__(self, counters: np.ndarray):
        self.counters = counters
        self._forget()

    def _forget(self) -> None:
        self.grams: dict[str, float] = {}
        self.words, self.sums = _Numbers(), np.zeros((0, 4))

    def _ratios(self, grams: list[str]) -> np.ndarray:
        """Log ratios of each sequence's last letter's chance after the others: toxic to ordinary."""
        chances = np.full((len(grams), 2), 1 / 256)
        for n in range(1, ORDER + 1):
            ends = [gram[-n:] for gram in grams]
            seen = self.counters[[_slot(end) for end in ends]].astype(float)
            context = self.counters[[_slot(f"{end[:-1]}|{n}") for end in ends]].astype(float)
            count, after, kinds = seen[:, :2], context[:, 2:4], context[:, 4:]
            if n <= SHARED_ORDER:
                count, after, kinds = (c.sum(axis=1, keepdims=True) for c in (count, after, kinds))
            found = (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * chances) / np.maximum(after, 1)
            chances = np.where(after > 0, found, chances)
        chances = np.log(np.maximum(chances, 1e-12))
        return chances[:, 0] - chances[:, 1]

    def _sums(self, words: list[str]) -> np.ndarray:
        """For each word: the sum of its letters' log ratios, of their parts above one and above two, and their number."""
        text = " " * (ORDER - 1) + (" " * ORDER).join(words) + " "
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        inside = letters != ord(" ")
        ends = np.flatnonzero(inside[ORDER - 1:] | inside[ORDER - 2:-1])  # a word's last sequence ends with the space after it
        hashes = np.zeros(len(letters) - ORDER + 1, np.uint64)
        for n in range(ORDER):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + letters[n:n + len(hashes)]
        _, first, which = np.unique(hashes[ends], return_index=True, return_inverse=True)
        grams = [text[at:at + ORDER] for at in ends[first].tolist()]
        if new := [gram for gram in grams if gram not in self.grams]:
            self.grams.update(zip(new, self._ratios(new).tolist()))
        ratios = np.array([self.grams[gram] for gram in grams])[which]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        parts = (ratios, np.maximum(ratios - 1, 0), np.maximum(ratios - 2, 0))
        return np.stack([*(np.add.reduceat(part, np.cumsum(sizes) - sizes) for part in parts), sizes], axis=1)

    def features(self, texts: list[str]) -> np.ndarray:
        """Per letter of each text: the log ratio, and its parts above one and above two."""
        if max(len(self.words), len(self.grams)) > CACHED_WORDS:
            self._forget()
        rows, sizes = [], np.zeros(len(texts), np.int64)
        for at, text in enumerate(texts):
            words = _WORD.findall(text.lower())
            sizes[at] = len(words)
            rows.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if self.words.new:
            self.sums = np.concatenate([self.sums, self._sums(self.words.new)])
            self.words.new = []
        found = np.zeros((len(texts), 4))
        for at in np.flatnonzero(sizes):
            found[at] = self.sums.take(rows[at], axis=0).sum(axis=0)
        return found[:, :3] / np.maximum(found[:, 3:], 1)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each ``word`` of ``docs`` (text, toxic: 1 or 0, early: boolean) occurs per class, in all and in the early ones."""
    members = {"toxic": F.col("toxic"), "ordinary": 1 - F.col("toxic")}
    members |= {f"early_{c}": F.when(F.col("early"), n).otherwise(0) for c, n in members.items()}
    # An outer explode, because Spark checks the size of an inner one's array early, computing it twice.
    words = docs.select(*(n.alias(c) for c, n in members.items()), F.explode_outer(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)"))).alias("word"))
    return words.where("word is not null").groupBy("word").agg(*(F.sum(c).alias(c) for c in members))


def count_letters(words: DataFrame) -> DataFrame:
    """Hashed counters of the letter sequences of ``words``, as ``count_words`` returns them.

    Sequences of ``ORDER`` letters count how often they occur, shorter ones how many letters come
    before them. The result has at most ``SLOTS`` rows, however many words there are. Each counter
    comes twice, over all documents and over the early ones.
    """
    words, members = words.select("word", *(F.col(c).cast("double").alias(c) for c in CLASSES)), CLASSES
    padded = F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" "))
    grams = words.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
                  ).alias("gram"), *members,
    ).groupBy("gram").agg(*(F.sum(c).alias(c) for c in members))
    levels = grams
    for _ in range(ORDER - 1):
        grams = grams.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(
            *(F.sum((F.col(c) > 0).cast("double")).alias(c) for c in members))
        levels = levels.unionByName(grams)
    none, seen, before = F.lit(0.0), [], []
    for pair in (("toxic", "ordinary"), ("early_toxic", "early_ordinary")):
        seen += [*pair, none, none, none, none]
        before += [none, none, *pair, *((F.col(c) > 0).cast("double") for c in pair)]
    context = F.concat(F.expr("left(gram, length(gram) - 1)"), F.lit("|"), F.length("gram"))
    entries = F.explode(F.array(F.struct(F.col("gram").alias("key"), F.array(*seen).alias("n")),
                                F.struct(context.alias("key"), F.array(*before).alias("n"))))
    return levels.select(entries.alias("e")).groupBy(
        (F.crc32(F.col("e.key").cast("binary")) % SLOTS).cast("int").alias("slot")
    ).agg(*(F.sum(F.col("e.n")[i]).cast("float").alias(c) for i, c in enumerate((*_COLUMNS, *_EARLY_COLUMNS))))


def counter_tables(counts: DataFrame) -> list[np.ndarray]:
    """The counters over all documents and over the early ones, each an array with a row per slot."""
    found, tables = counts.toArrow(), []
    for columns in (_COLUMNS, _EARLY_COLUMNS):
        table = np.zeros((SLOTS, len(columns)), dtype=np.float32)
        table[found.column("slot").to_numpy()] = np.stack([found.column(c).to_numpy() for c in columns], axis=1)
        tables.append(table)
    return tables


def with_features(docs: DataFrame, counters: Broadcast) -> DataFrame:
    """Replace ``text`` by ``features``, the per-letter comparison of the two models."""
    key = fresh_name("letters-")

    def run(batches):
        models = worker_state(key, lambda: LetterModels(counters.value))
        for batch in _few_rows(batches):
            found = list(models.features([t or "" for t in batch.column("text").to_pylist()]))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(found, type=pa.list_(pa.float64()))],
                names=[*rest, "features"])

    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(run, ", ".join([*rest, "features array<double>"]))


def word_hashes(text: str = "text") -> Column:
    """The words of a text as 64-bit hashes."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)(\w+)")), lambda w: F.xxhash64(w))


def _few_rows(batches):
    """The same rows in smaller batches, because arrays of every word take more room than the texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def with_following(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of some texts, the one after it, and how many pairs each text has.

    A mark comes before the first and after the last word; a text without words has no pairs.
    """
    sizes = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    v = np.insert(words.flatten().to_numpy(zero_copy_only=False), starts, EDGE)
    return v, np.append(v[1:], EDGE)[:len(v)], sizes + (sizes > 0)  # the mark before a text also ends the one before


def pair_hash(v: str, w: str) -> Column:
    """Names a pair by the hashes of its words; the first is turned by a bit, so that their order counts."""
    turned = F.shiftleft(v, 1).bitwiseOR(F.shiftrightunsigned(v, 63))
    return turned.bitwiseXOR(F.col(w)).bitwiseXOR(F.lit(PAIR))


def pair_hashes(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``pair_hash`` of arrays."""
    turned = v.view(np.uint64)
    return ((turned << np.uint64(1)) | (turned >> np.uint64(63))).view(np.int64) ^ w ^ PAIR


def most_frequent(counts: DataFrame, key: str, most: int) -> Column:
    """A condition that at most ``most`` rows of ``counts`` (``key``: a hash, n) meet, those with the largest ``n``.

    It is found without sorting them: rows are counted by steps of ``n``, each divided by the hash.
    """
    step = F.floor(F.log2("n") * 16).cast("int") * 16 + F.pmod(key, F.lit(16)).cast("int")
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # some thousands at most
    kept = [r["step"] for r, total in zip(steps, accumulate(r["count"] for r in steps)) if total <= most]
    return step >= min(kept) if kept else F.lit(False)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers in few bytes if most are small: their first bytes lie together, then their second ones."""
    return zlib.compress(np.ascontiguousarray(numbers.reshape(-1, 1).view(np.uint8).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _add_up(keys: tuple[np.ndarray, ...], counts) -> tuple[list[np.ndarray], np.ndarray]:
    """The different keys in order, the first array being the main one, and for each array of ``counts`` their sums."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    sums = np.zeros((len(counts), len(starts)), np.int64)
    for own, c in zip(sums, counts if len(starts) else ()):  # one at a time, as a copy of all takes much room
        np.add.reduceat(c[order], starts, dtype=np.int64, out=own)
    return [k[starts] for k in keys], sums


def _by_rarer(v: np.ndarray, w: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of numbered words, what decides on its share: the rarer word alone, unless that is frequent too.

    So few shares have anything to tell about a word, and none gets all pairs of a frequent one.
    """
    often = [np.where((x >= 0) & (x < len(times)), times[np.clip(x, 0, len(times) - 1)], 0) for x in (v, w)]
    rarer = np.where(often[0] <= often[1], v, w)
    alone = np.minimum(*often) <= OWN_SHARE
    return np.where(alone, rarer, v), np.where(alone, rarer, w)


def _share(v: np.ndarray, w: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` shares each pair belongs to."""
    mixed = (v.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + w.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def _numbered(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The place in ``common`` (sorted) of every hash that it has; other hashes stay."""
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, at, hashes)


def _packed(found: list[tuple], common: np.ndarray, parts: int, times: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each share of the pairs ``found`` (arrays of first words, second words and classes); empties that list.

    ``times`` is how often each of the ``common`` words occurs; without it they count as equally rare.
    """
    v, w, kind = map(np.concatenate, zip(*found))
    found.clear()
    v, w = _numbered(v, common), _numbered(w, common)
    times = np.zeros(len(common), np.int64) if times is None else times
    (part, v, w), counts = _add_up((_share(*_by_rarer(v, w, times), parts), v, w), [kind == k for k in range(4)])
    rows = []
    for at, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]):
        rows.append((int(part[at]), _pack(np.diff(v[at:end], prepend=0)), _pack(w[at:end]), _pack(counts[:, at:end].ravel())))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                      names=["part", "v", "w", "counts"])


def _added(table: pa.Table, common: np.ndarray) -> pa.Table:
    """What ``count_pairs`` returns of one share, from all its packed rows."""
    rows = table.to_pylist()
    v = np.concatenate([np.cumsum(_unpack(r["v"])) for r in rows])
    w = np.concatenate([_unpack(r["w"]) for r in rows])
    (v, w), n = _add_up((v, w), np.concatenate([_unpack(r["counts"]).reshape(4, -1) for r in rows], axis=1))
    # So far, texts that aren't early were counted apart.
    n = np.stack([n[0] + n[2], n[1] + n[3], n[0], n[1]])
    has = n > 0
    (first,), after = _add_up((v,), [*n, *has])
    (second,), before = _add_up((w,), [*has, has[0] | has[1], has[2] | has[3]])
    told = np.zeros((len(after) + len(before), len(first) + len(second)), np.int64)
    told[:len(after), :len(first)], told[len(after):, len(first):] = after, before
    (word,), told = _add_up((np.concatenate([first, second]),), told)
    again = n[:2].max(axis=0) > 1
    v, w, n = v[again], w[again], n[:, again]
    numbered = [(x >= 0) & (x < len(common)) for x in (v, w, word)]
    hashes = [np.where(own, common[np.where(own, x, 0)], x) for own, x in zip(numbered, (v, w, word))]
    none, no_words = pa.nulls(len(word), pa.int64()), pa.nulls(len(v), pa.int64())
    columns = [pa.chunked_array([hashes[0], hashes[2]]), pa.chunked_array([pa.array(hashes[1]), none]),
               pa.chunked_array([numbered[0] & numbered[1], numbered[2]])]
    columns += [pa.chunked_array([pa.array(c), none]) for c in n]
    columns += [pa.chunked_array([no_words, pa.array(c)]) for c in told]
    return pa.table(columns, names=["v", "w", "common", *_COUNTED])


def count_pairs(texts: DataFrame, common: np.ndarray, parts: int, times: np.ndarray | None = None) -> DataFrame:
    """Count every word with the one after it in ``texts`` (toxic: 1 or 0, early: boolean, words: ``word_hashes``).

    Tasks count their own pairs and pack them for the tasks that add them up, each one of ``parts``
    shares of all pairs. ``common``, the sorted hashes of frequent words, makes them small; ``times``, how often
    each of these occurs, leaves fewer shares with something to tell about a word. Two kinds of rows result:

    * pairs ``v``, ``w`` that a class has more than once, with their counts in the ``CLASSES``;
    * words ``v`` (``w`` is null), with what one share tells: how often the word comes first in a pair
      (``_after``), in how many different pairs it comes first (``_kinds``) and second (``_before``; in any class: ``both``).

    ``common`` is true if the row's words are among the frequent ones.
    """
    shared = texts.sparkSession.sparkContext.broadcast((common, times))

    def count(batches):
        (common, times), found, size = shared.value, [], 0
        for batch in _few_rows(batches):
            v, w, sizes = with_following(batch.column("words"))
            if not len(v):
                continue
            late = 1 - batch.column("early").cast(pa.int32()).to_numpy()
            found.append((v, w, np.repeat((1 - batch.column("toxic").to_numpy() + 2 * late).astype(np.int8), sizes)))
            size += len(v)
            if size >= PAIRS_AT_ONCE:
                yield _packed(found, common, parts, times)
                size = 0
        if found:
            yield _packed(found, common, parts, times)

    counted = texts.select("toxic", "early", "words").mapInArrow(count, "part int, v binary, w binary, counts binary")
    return counted.groupBy("part").applyInArrow(
        lambda table: _added(table, shared.value[0]), ", ".join(["v long, w long, common boolean", *(f"{c} long" for c in _COUNTED)]))


def word_models(labelled: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """What words and pairs of words tell, from ``labelled`` (text, toxic: 1 or 0, early: boolean).

    ``words`` are the texts' words as ``count_words`` returns them; without it they are counted here.

    Each class has a Kneser-Ney model of a word after the one before it. It backs off to the number of
    different words that precede the word in the class, and from there to that number over both classes. A
    pair is discounted by one, so a pair seen once counts only through what it adds to the shorter contexts.

    The log ratio of a text's likelihoods is a sum over its words and pairs: ``ratio`` is what a ``sequence``
    (the hash of a word, or of a pair) adds to the estimate without it, and ``early_ratio`` the same in
    models of the early texts. A word that no labelled text has is as likely in both classes and adds nothing.
    ``n`` is how often the sequence occurs.
    """
    sizes = (count_words(labelled) if words is None else words).select(F.xxhash64("word").alias("word"), (F.col("toxic") + F.col("ordinary")).alias("n"))
    frequent = sizes.where(most_frequent(sizes, "word", COMMON_WORDS)).toArrow()
    common, first = np.unique(np.append(EDGE, frequent.column("word").to_numpy()), return_index=True)  # sorted
    times = np.append(np.iinfo(np.int64).max, frequent.column("n").to_numpy())[first]
    parts = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // PAIRS_AT_ONCE
    with staged_meanwhile(count_pairs(labelled.select("toxic", "early", word_hashes().alias("words")), common, parts, times), "word-pairs") as found:
        return staged(_log_ratios(found), "sequences")


def _log_ratios(found: DataFrame) -> DataFrame:
    """The result of ``word_models`` from that of ``count_pairs``."""
    kinds, classes, names = ("", "early_"), ("toxic", "ordinary"), CLASSES
    pairs = found.where("w is not null").select("v", "w", "common", *names)
    words = staged(found.where("w is null").groupBy(F.col("v").alias("word")).agg(
        F.bool_or("common").alias("common"), *(F.sum(c).alias(c) for c in found.columns if c not in ("v", "w", "common", *names))), "words")
    totals = words.agg(*(F.sum(f"{c}_before").alias(c) for c in names), *(F.count_if(F.col(f"{c}_before") > 0).alias(f"{c}_words") for c in names),
                       *(F.sum(f"{kind}both").alias(f"{kind}both") for kind in kinds)).first()

    def chance(c: str, kind: str) -> Column:
        """Of a word in a class, whatever comes before it; a class without texts has the shared chance."""
        shared = F.col(f"{kind}both") / float(totals[f"{kind}both"] or 1)
        if not totals[c]:
            return shared
        return (F.greatest(F.col(f"{c}_before") - DISCOUNT, F.lit(0.0)) + DISCOUNT * totals[f"{c}_words"] * shared) / float(totals[c])

    # What a context leaves to shorter ones; all of it if the class lacks the context.
    left = {c: F.when(F.col(f"{c}_after") > 0, F.col(f"{c}_kinds") / F.col(f"{c}_after")).otherwise(1.0) for c in names}
    known = words.select("word", "common", (F.col("toxic_after") + F.col("ordinary_after")).alias("n"), *(F.col(f"{c}_after") for c in names), *(left[c].alias(f"{c}_left") for c in names),
                         *(chance(f"{kind}{c}", kind).alias(f"{kind}{c}_chance") for kind in kinds for c in classes))

    def log_ratio(kind: str, part: str) -> Column:
        toxic, ordinary = F.col(f"{kind}toxic_{part}"), F.col(f"{kind}ordinary_{part}")
        return F.when((toxic > 0) & (ordinary > 0), F.log(toxic / ordinary)).otherwise(0.0)

    single = known.select(F.col("word").alias("sequence"), "n", *((log_ratio(k, "left") + log_ratio(k, "chance")).alias(f"{k}ratio") for k in kinds))
    first = known.select(F.col("word").alias("v"), "common", *(c for c in known.columns if c.endswith(("_after", "_left"))))
    second = known.select(F.col("word").alias("w"), "common", *(c for c in known.columns if c.endswith("_chance")))
    # Most pairs are of common words, and find both in a small table that every task gets.
    near = [F.broadcast(t.where("common").drop("common")) for t in (first, second)]
    far = [t.drop("common") for t in (first, second)]
    told = pairs.where("common").join(near[0], "v").join(near[1], "w").unionByName(
        pairs.where("not common").join(far[0], "v").join(far[1], "w"))
    told = told.select("*", *((F.greatest(F.col(c) - 1, F.lit(0)) / F.greatest(f"{c}_after", F.lit(1)) + F.col(f"{c}_left") * F.col(f"{c}_chance")
                               ).alias(f"{c}_full") for c in names))
    double = told.select(pair_hash("v", "w").alias("sequence"), (F.col("toxic") + F.col("ordinary")).alias("n"), *(
        (log_ratio(k, "full") - log_ratio(k, "left") - log_ratio(k, "chance")).alias(f"{k}ratio") for k in kinds))
    return single.unionByName(double)


def _filter_of(sequences: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits, in 64-bit numbers; two bits of one number are set for each of ``sequences``."""
    bit = F.pmod("sequence", F.lit(FILTER_BITS))
    found = sequences.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(F.bit_or(F.expr(
        "shiftleft(1L, cast(pmod(sequence, 64) as int)) | shiftleft(1L, cast(shiftrightunsigned(sequence, 58) as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _may_have(bits: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Whether ``_filter_of`` found each of ``asked``; true for a few others too."""
    found = bits[(asked & (FILTER_BITS - 1)) >> 6]
    return (found >> (asked & 63)) & (found >> ((asked >> 58) & 63)) & 1 == 1


def _first_places(hashes: np.ndarray) -> np.ndarray:
    """Where those with the same first bits begin in sorted ``hashes``."""
    return np.searchsorted(hashes, np.arange(-1 << (FIRST_BITS - 1), 1 << (FIRST_BITS - 1)) << (64 - FIRST_BITS)).astype(np.int32)


def _places(hashes: np.ndarray, first: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` in few steps, as hashes are spread evenly. The last of ``hashes`` is the largest number there is."""
    at = first[(asked >> (64 - FIRST_BITS)) + (1 << (FIRST_BITS - 1))]
    behind = np.flatnonzero(hashes[at] < asked)
    while len(behind):
        at[behind] += 1
        behind = behind[hashes[at[behind]] < asked[behind]]
    return at


def split_sequences(ratios: DataFrame) -> tuple[Column, Broadcast]:
    """A condition for the words and pairs whose ratios every task holds, and the filter of the others. Both suit any ratio."""
    frequent = most_frequent(ratios, "sequence", FREQUENT)
    return frequent, ratios.sparkSession.sparkContext.broadcast(_filter_of(ratios.where(~frequent)))


def hold_ratios(ratios: DataFrame, ratio: str, split: tuple[Column, Broadcast]) -> tuple[Broadcast, Broadcast, DataFrame]:
    """The ``ratio`` of the most frequent words and pairs, for every task to hold, and the filter and table of the others.

    ``split`` comes from ``split_sequences``; who needs several ratios finds it once.
    """
    frequent, bits = split
    others, table = ratios.where(~frequent).select("sequence", ratio), ratios.where(frequent).select("sequence", ratio).toArrow()
    order = np.argsort(table.column("sequence").to_numpy())
    held = [np.append(table.column(c).to_numpy()[order], end) for c, end in (("sequence", np.iinfo(np.int64).max), (ratio, 0.0))]
    del table, order  # large
    return ratios.sparkSession.sparkContext.broadcast((*held, _first_places(held[0]))), bits, others


_LOOKED_UP = {"_text": "long", "sequence": "long", "_times": "int", "_sum": "double", "_words": "int"}


def _looked_up(batch: pa.RecordBatch, sequences: np.ndarray, values: np.ndarray, first: np.ndarray, bits: np.ndarray):
    """A row for each text of ``batch`` (_text, words), with its words and the sum of the ratios that the task holds.

    Another follows for each sequence of the text that may have another ratio, with how many times it occurs
    there: what is rare elsewhere often comes several times in one text.
    """
    def rows(*columns):
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns, kinds, strict=True)], names=[*_LOOKED_UP])

    texts, (v, w, sizes) = batch.column("_text").to_numpy(), with_following(batch.column("words"))
    row, sums, rare = np.repeat(np.arange(len(texts)), sizes), np.zeros(len(texts)), []
    for asked in (v, pair_hashes(v, w)):
        at = _places(sequences, first, asked)
        hit = sequences[at] == asked
        sums += np.bincount(row, np.where(hit, values[at], 0.0), len(texts))
        missed = np.flatnonzero(~hit)
        maybe = missed[_may_have(bits, asked[missed])]
        rare.append(_add_up((texts[row[maybe]], asked[maybe]), [np.ones(len(maybe), np.int64)]))
    yield rows(texts, texts, np.zeros(len(texts), np.int32), sums, sizes)
    for (text, sequence), (times,) in rare:
        yield rows(text, sequence, times, np.zeros(len(text)), np.zeros(len(text), np.int32))


def with_sequences(found: DataFrame, docs: DataFrame, ratios: DataFrame, ratio: str, held: tuple[Broadcast, Broadcast, DataFrame] | None = None) -> DataFrame:
    """Append the log ratio of the text's likelihoods per word, by ``ratio``, to the ``features`` of ``found``.

    ``found`` and ``docs`` have the hash of the text as ``_text``, so that equal texts share one value.
    Every task holds the ratios of the most frequent words and pairs. Only what may have another
    ratio is joined to it. A caller that wants to free what tasks hold passes it as ``held``, from ``hold_ratios``.
    """
    shared, bits, others = held or hold_ratios(ratios, ratio, split_sequences(ratios))

    def look_up(batches):
        for batch in _few_rows(batches):
            yield from _looked_up(batch, *shared.value, bits.value)

    rows = docs.select("_text", word_hashes().alias("words")).mapInArrow(look_up, ", ".join(f"{c} {kind}" for c, kind in _LOOKED_UP.items()))
    known = rows.join(others, "sequence", "left").where((F.col("_words") > 0) | F.col(ratio).isNotNull())
    value = F.col("_sum") + F.col("_times") * F.coalesce(ratio, F.lit(0.0))
    means = known.groupBy("_text").agg((F.sum(value) / F.nullif(F.sum("_words"), F.lit(0))).alias("_mean"))
    joined = found.join(means, "_text", "left")
    return joined.withColumn("features", F.concat("features", F.array(F.coalesce("_mean", F.lit(0.0))))).drop("_text", "_mean")


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic curve over the features, by Newton's method."""
    scale = features.std(axis=0) + 1e-9 if len(features) else np.ones(features.shape[1])
    x = np.hstack([features / scale, np.ones((len(features), 1))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += np.clip(step, -5, 5)
    return w[:-1] / scale, float(w[-1])


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score ``docs`` by what ``labelled`` (text, toxic, part: a small integer) teaches.

    Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) in place of ``text``; other columns
    stay. A null or empty text has no letters and gets the score of a text that tells nothing.
    Rows of ``labelled`` without a label are left out. The curve that turns features into scores
    is fitted on labelled rows of the highest ``part``, judged by models that haven't seen them;
    the models that score ``docs`` count every labelled row.
    """
    labelled = labelled.where("toxic in (0, 1) and text is not null").withColumn("toxic", F.col("toxic").cast("int"))
    sizes = {r["part"]: r["n"] for r in labelled.groupBy("part").agg(F.count("*").alias("n")).collect()}
    last = max(sizes, default=0)
    dated = labelled.withColumn("early", F.col("part") != last)
    with staged_meanwhile(count_words(dated), "counted-words") as words:
        counters, early = map(labelled.sparkSession.sparkContext.broadcast, counter_tables(count_letters(words)))
        ratios = word_models(dated, words)
    share = min(1.0, CALIBRATION_ROWS / max(sizes.get(last, 0), 1))
    chosen = labelled.where((F.col("part") == last) & (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)))
    chosen = chosen.select("text", "toxic", F.xxhash64("text").alias("_text"))
    split = split_sequences(ratios)
    held = hold_ratios(ratios, "early_ratio", split)
    seen = with_sequences(with_features(chosen, early), chosen, ratios, "early_ratio", held).toArrow()
    for shared in (early, held[0]):  # nothing needs them any more, and every executor has a copy
        shared.destroy()
    rows = np.array(seen.column("features").to_pylist(), dtype=float).reshape(-1, 4)
    weights, offset = fit_curve(rows, seen.column("toxic").to_numpy().astype(float))
    docs = docs.withColumn("_text", F.xxhash64("text"))
    found = with_sequences(with_features(docs, counters), docs, ratios, "ratio", hold_ratios(ratios, "ratio", split))
    value = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(offset))
    scored = found.withColumn("score", 1 / (1 + F.exp(-value)))
    return scored.drop("features").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the ids, by checksum, is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    part = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).cast("int")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where("toxic is not null")
    labelled = with_maybe(docs, labels, "doc_id").where("_maybe").join(labels, "doc_id")
    labelled = labelled.select("text", "toxic", part.alias("part")).where("part != 0")
    with staged_meanwhile(labelled, "labelled") as labelled:
        scored = score_toxicity(docs.withColumn("held_out", part == 0), labelled)
    return scored.select("doc_id", "held_out", "score", "predicted")
