"""Documents that share most of their word shingles, joined into components.

How many words a shingle has and what percentage two sets must share is up to the caller.

Two sets that are so alike must share one of the first tokens of each, whatever order all tokens
are put in. Candidates are found by these prefixes under one order and must also share prefix
tokens under two others, as far as masks of these can tell, before their texts are read again and
their whole sets compared. All orders begin with shingles
that hold a rare word, so that boilerplate, which many documents share, comes last.

Large groups of copies are not compared pair by pair. First every set meets a few sets of its
group, the same few for all tokens that the group shares. What that leaves unconnected is then
compared with all candidates outside its component, in blocks of bounded size, by short summaries
that only pairs which may be linked pass. Of these, each component first tries the closest; one
link joins it to a whole group, so few pairs are left when all others are tried.
Links are so left out only between sets that are connected anyway.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import beside_other_columns, read_table, staged, staged_meanwhile

SHINGLE, PERCENT = 3, 90  #: words of a shingle and percentage shared, unless a caller says otherwise
WORD_SLOTS = 1 << 20  #: counters of words, which are hashed to them; fixed, so the table can go to every task
HUBS = 4  #: sets of a group that all others are compared with first
PARTS = 256  #: parts that a set's tokens are dealt to; each part's byte tells whether it differs
CLOSEST = 4  #: pairs that each component tries first among those that may link it to others
BLOCK = 1000  #: sets of a group, about, that one task compares with each other at once
MASK = 256  #: bits of a mask of prefix tokens; masks without a common bit share no token
ROW_SLOTS = 1 << 20  #: size of the filter that keeps the texts of other rows out of a join
SLICE_BYTES = 1 << 20  #: text worked on at once

_MIX, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def _letters() -> np.ndarray:
    """A number for each byte: nothing for blanks, the same for A to Z as for a to z."""
    values = _mixed(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[_BLANKS] = 0
    return values


_LETTERS = _letters()


def texts_in_slices(column: pa.Array):
    """First row, bytes and offsets of runs of texts of bounded size; nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and per text the place of its first (one more at the end)."""
    visible = ~_BLANKS[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = visible[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.multiply.accumulate(np.full(lengths.max(), _MIX))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(_LETTERS[data[starts[0]:]] * powers[place], starts - starts[0])
    return _mixed(sums), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, common: np.ndarray | None = None, shingle: int = SHINGLE):
    """Per text: its sorted distinct shingles, and how common the rarest word of each is."""
    words, first = word_hashes(data, offsets)
    heads = [_mixed(words[i:], i + 1) for i in range(shingle)]
    whole = max(len(words) - shingle + 1, 0)
    shingles = _mixed(sum((h[:whole] for h in heads[1:]), heads[0][:whole]))
    level = common[(words % np.uint64(WORD_SLOTS)).astype(np.int64)] if common is not None else np.zeros(len(words), np.uint8)
    rarest = np.minimum.reduce([level[i:whole + i] for i in range(shingle)])
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= shingle:
            found, at = np.unique(shingles[a:b - shingle + 1], return_index=True)
            yield found, rarest[a:b - shingle + 1][at]
        elif b > a:
            yield _mixed(sum((heads[i][a:a + 1] for i in range(b - a)), np.full(1, b - a, np.uint64))), level[a:a + 1]
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.uint8)


def prefix(tokens: np.ndarray, rarest: np.ndarray, order: int, percent: int = PERCENT) -> np.ndarray:
    """The tokens of which any set that is alike must have one, under the given order."""
    keep = len(tokens) - -(-percent * len(tokens) // 100) + 1
    if keep >= len(tokens):
        return tokens
    key = (rarest.astype(np.uint64) << np.uint64(56)) | (_mixed(tokens, order) >> np.uint64(8))
    return tokens[np.argpartition(key, keep - 1)[:keep]]


def word_levels(docs: DataFrame) -> np.ndarray:
    """The binary logarithm of how often the words of each slot occur in all texts of ``docs``."""

    def count(batches):
        total = np.zeros(WORD_SLOTS, np.int64)
        for batch in batches:
            for _, data, offsets in texts_in_slices(batch.column("text")):
                slots = (word_hashes(data, offsets)[0] % np.uint64(WORD_SLOTS)).astype(np.int64)
                total += np.bincount(slots, minlength=WORD_SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(
        F.floor(F.log2(F.sum("n"))).cast("byte").alias("level")).toArrow()
    levels = np.zeros(WORD_SLOTS, np.uint8)
    levels[counts.column("slot").to_numpy()] = counts.column("level").to_numpy()
    return levels


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def part_sums(tokens: np.ndarray) -> np.ndarray:
    """A byte for each part of a set. Sets differ in at least as many tokens as they do in bytes."""
    weights = ((tokens >> np.uint64(8)) & np.uint64(0xFF)).astype(float)
    return (np.bincount((tokens % np.uint64(PARTS)).astype(np.int64), weights, PARTS) % 256).astype(np.uint8)


def prefix_masks(tokens: np.ndarray, rarest: np.ndarray, percent: int) -> bytes:
    """Which bits the prefix tokens have under the second and the third order."""
    bits = np.zeros((2, MASK), bool)
    for row, order in zip(bits, (2, 3)):
        row[(prefix(tokens, rarest, order, percent) % np.uint64(MASK)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def summarise(docs: DataFrame, levels, shingle: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (row, doc_id, text): ``node``, which names its set, the set's size, its
    prefix, its ``parts`` and the ``masks`` of its prefixes under two more orders."""

    def run(batches):
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                sets = list(shingle_sets(data, offsets, levels.value, shingle))
                nodes = np.array([_mixed(_mixed(s, 7).sum(keepdims=True), len(s))[0] for s, _ in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(nodes.view(np.int64)),
                     pa.array([len(s) for s, _ in sets], pa.int64()), _lists([prefix(*s, 1, percent) for s in sets]),
                     pa.array([part_sums(s).tobytes() for s, _ in sets], pa.binary()),
                     pa.array([prefix_masks(*s, percent) for s in sets], pa.binary())],
                    names=["row", "doc_id", "node", "n_shingles", "prefix", "parts", "masks"])

    return docs.mapInArrow(run, "row long, doc_id long, node long, n_shingles long, prefix array<long>, parts binary, masks binary")


def whole_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``docs`` (node, text): all tokens."""

    def run(batches):
        for batch in batches:
            for row, data, offsets in texts_in_slices(batch.column("text")):
                sets = [s for s, _ in shingle_sets(data, offsets, shingle=shingle)]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(row, len(sets)), _lists(sets)], names=["node", "tokens"])

    return docs.mapInArrow(run, "node long, tokens array<long>")


def possible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sizes, parts and prefixes under all orders allow a link.

    No link is lost here: linked sets differ in few tokens, and so in no more parts, and they share
    a prefix token under any order, and so a bit of its mask.
    """
    nodes = rows.groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("parts").alias("parts"), F.first("masks").alias("masks"))
    left, right = (nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("size", "parts", "masks"))) for side in "ab")
    joined = pairs.join(left, "a").join(right, "b").where(_similar_size(F.col("a_size"), F.col("b_size"), percent))

    def fitting(batches):
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(may_be_linked(
                    *(np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                      for c in ("a_parts", "b_parts", "a_masks", "b_masks")), sizes, percent)))

    return joined.mapInArrow(fitting, "a long, b long")


def may_be_linked(a_parts, b_parts, a_masks, b_masks, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each row of the arrays, whether the summaries of two sets allow a link."""
    fits = np.count_nonzero(a_parts != b_parts, axis=1) <= sizes * (100 - percent) / (100 + percent) + 1e-6
    shared = (a_masks & b_masks).reshape(len(sizes), 2, -1)
    return fits & shared.any(axis=2).all(axis=1)


def alike(pairs: DataFrame, rows: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are linked, by their whole sets.

    Only the texts behind the pairs are read again. A filter of fixed size on the hashes of their
    rows keeps nearly all others from being shuffled.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = staged(rows.groupBy("node").agg(F.min("row").alias("row")).join(wanted, "node"), "chosen")
    slot = F.pmod("row", F.lit(ROW_SLOTS)).cast("int").alias("slot")
    texts = docs.withColumn("slot", slot).join(F.broadcast(chosen.select(slot).distinct()), "slot", "left_semi")
    texts = texts.select("row", "text").join(chosen, "row").dropDuplicates(["row"]).select("node", "text")
    with staged_meanwhile(whole_sets(texts, shingle), "sets") as sets:
        left, right = (sets.select(F.col("node").alias(side), F.col("tokens").alias(f"{side}_tokens")) for side in "ab")
        shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
        linked = shared * 100 >= (F.size("a_tokens") + F.size("b_tokens") - shared) * percent
        return staged(pairs.join(left, "a").join(right, "b").where(linked).select("a", "b"), "links")


def closest_of_each(owners: np.ndarray, apart: np.ndarray, closest: int) -> np.ndarray:
    """Which pairs are among the ``closest`` ones, those least ``apart``, of their owner."""
    order = np.lexsort((apart, owners))
    owners = owners[order]
    chosen = np.zeros(len(order), bool)
    chosen[order[np.arange(len(order)) - np.searchsorted(owners, owners) < closest]] = True
    return chosen


def close_in_groups(rows: pa.Table, percent: int, closest: int | None = None) -> pa.RecordBatch:
    """The pairs of ``rows`` (sorted by key) that have the same key and may be linked.

    Each row meets the next one of its group, then the next but one, and so on; all groups at once.
    With ``closest``, only so many pairs of each component are returned, those that differ least.
    """
    key, node, size, component, block, alone = (
        rows.column(c).to_numpy() for c in ("key", "node", "size", "component", "block", "alone"))
    parts = np.frombuffer(b"".join(rows.column("parts").to_pylist()), np.uint8).reshape(-1, PARTS)
    ends, at, step = np.searchsorted(key, key, side="right"), np.arange(len(key)), 1
    found = [np.zeros((3, 0), np.int64)]
    while len(at := at[at + step < ends[at]]):
        fits = (component[at] != component[at + step]) & (alone[at] | (block[at] != block[at + step]))
        a = at[fits & _similar_size(size[at], size[at + step], percent)]
        most = (size[a] + size[a + step]) * (100 - percent) / (100 + percent)
        apart = np.count_nonzero(parts[a] != parts[a + step], axis=1)
        near = apart <= most + 1e-6
        found.append(np.stack([a[near], a[near] + step, apart[near]]))
        step += 1
    a, b, apart = np.concatenate(found, axis=1)
    if closest:
        chosen = closest_of_each(component[a], apart, closest) | closest_of_each(component[b], apart, closest)
        a, b = a[chosen], b[chosen]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.sort([node[a], node[b]], axis=0)], names=["a", "b"])


def possible_in_groups(members: DataFrame, percent: int = PERCENT, closest: int | None = None) -> DataFrame:
    """Pairs (a, b) of ``members`` of a group that lie in different components and may be linked.

    ``members`` holds token, members (how many the group has), node, size, component and parts.
    Groups of more than ``BLOCK`` sets are dealt to blocks, and each two blocks meet in a task of
    their own, so that no task holds a whole group. Only possible pairs leave the tasks, or with
    ``closest`` about so many of each component.
    """
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode_outer(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    keyed = dealt.select(
        F.xxhash64("token", F.least("block", "other"), F.greatest("block", "other")).alias("key"),
        "node", "size", "component", "block", (F.col("block") == F.col("other")).alias("alone"), "parts")

    def compare(batches):
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = rows.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            rest = rows.slice(last)  # its group may go on in the next batch
            yield close_in_groups(rows.slice(0, last), percent, closest)
        if rest is not None:
            yield close_in_groups(rest, percent, closest)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b): the smallest node that it is connected with, as ``component``.

    Every round takes the smallest label among the neighbours and then that label's own label, so
    that chains shorten by half; it ends when no label changes.
    """
    both = staged(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    labels = staged(labels, "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        parents = labels.select(F.col("node").alias("next"), F.col("component").alias("parent"))
        found = staged(nearer.join(parents, "next").select(
            "node", F.least("next", "parent").alias("component"), (F.least("next", "parent") < F.col("component")).alias("changed")),
            "labels")
        labels = found.drop("changed")
        if not found.where("changed").limit(1).count():
            return labels


def _similar_size(a, b, percent: int):
    """Whether sets of sizes ``a`` and ``b`` (columns or arrays) can be linked."""
    return (a * 100 >= b * percent) & (b * 100 >= a * percent)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``row``, doc_id, n_shingles and ``component_id``.

    Two rows are linked if they share at least ``percent`` of all distinct runs of ``shingle``
    words that they have together.
    ``component_id`` is the smallest doc_id of all rows connected by links. Rows with equal sets
    are linked; null, empty and blank texts have no shingles and only themselves. ``row`` is a
    hash of id and text, by which results can be joined to the rows again. ``component`` tells
    components apart even if unrelated texts share an id; it is null for rows without shingles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    levels = spark.sparkContext.broadcast(word_levels(docs))
    rows = staged(summarise(docs, levels, shingle, percent), "summaries")
    levels.unpersist()
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix"))
    tokens = nodes.select("node", "size", F.explode("prefix").alias("token")).repartition("token")
    hubs = [F.min_by("node", F.xxhash64("node", F.lit(i))).alias(f"hub{i}") for i in range(HUBS)]
    groups = tokens.groupBy("token").agg(F.count("size").alias("members"), *hubs).where("members > 1")
    shared = staged(tokens.join(groups, "token"), "shared")

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

    first = shared.select(F.col("node").alias("a"), F.explode(F.array(*(f"hub{i}" for i in range(HUBS)))).alias("b"))
    first = staged(ordered(first), "pairs")
    labels = components(alike(staged(possible(first, rows, percent), "possible"), rows, docs, shingle, percent))
    parts = rows.groupBy("node").agg(F.first("parts").alias("parts"))
    unconnected, tried = shared, first
    for closest in (CLOSEST, None):
        placed = unconnected.select("token", "node", "size").join(labels, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        # Tokens that the same sets have in their prefixes make the same group, which is compared once.
        same = [F.count("node").alias("members"), *(F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"same{i}") for i in (0, 1))]
        mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), *same)
        mixed = mixed.where("low < high").groupBy("members", "same0", "same1").agg(F.min("token").alias("token"))
        unconnected = staged(placed.join(mixed.select("token", "members"), "token"), "unconnected")
        rest = possible_in_groups(unconnected.join(parts, "node"), percent, closest)
        rest = staged(rest.join(tried, ["a", "b"], "left_anti"), "possible")
        links = alike(staged(possible(rest, rows, percent), "possible"), rows, docs, shingle, percent)
        labels = components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))
        tried = tried.unionByName(rest)
    ids = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    ids = ids.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = ids.join(smallest, "component").select("node", "component", "component_id")
    return rows.join(ids, "node", "left").select(
        "row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"), "component")


def keep_first(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest doc_id stays.

    Of rows that share that id and are linked, one stays. Rows without shingles all stay, and so
    do those without an id. All columns stay.
    """
    return beside_other_columns(docs, lambda rows: _first_of_each(rows, shingle, percent), "doc_id", "text")


def _first_of_each(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    found = near_duplicates(docs, shingle, percent).where("n_shingles > 0 and doc_id is not null and doc_id = component_id")
    chosen = staged(found.groupBy("component").agg(F.min("row").alias("_row")).select("_row"), "kept")
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))
    blank = F.coalesce(~F.col("text").rlike(r"[^ \t-\r]"), F.lit(True)) | F.col("doc_id").isNull()
    kept = keyed.where(~blank).dropDuplicates(["_row"]).join(chosen, "_row", "left_semi")
    return kept.unionByName(keyed.where(blank))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, by nine tenths of the three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=90).drop("row", "component")
