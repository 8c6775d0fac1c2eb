"""Benchmark items inside training documents, found by the SimHash of item-sized windows.

A document is cut into blocks of ``BLOCK`` words. Each run of 1, 2 or 4 blocks is a window with
a fingerprint: bit ``i`` is set if more than half of its words have bit ``i`` in their hash.
Items are fingerprinted the same way at every offset that blocks can have in a document that
holds them. Fingerprints within ``RADIUS`` bits agree, up to one bit, in one of four fields, so
a lookup of each field finds all of them. A part of an item can be a match too, so windows are
chosen to fit the shortest such part; where that may hold no whole block, the item is looked up by
a few of its shingles at every word instead. What is found is then compared shingle by shingle.
Everything is built from column expressions and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.shared import beside_other_columns, read_table, row_key, staged, with_maybe

BLOCK, FIELDS = 8, 4
RADIUS = 7  #: bits in which prints may differ; an edited word moves about as many
SHINGLE, SIMILARITY = 5, 0.8
ALIGNED = 2 * BLOCK - 1  #: words that hold a whole block wherever they start
SLACK = 2  #: words taken more on either side of a window, for added or missing ones
ITEMS_PER_PASS = 2000  #: bounds the lookup table that every task gets; more items take more passes

#: A word hash is split into 7 numbers that hold 9 of its bits each, 7 places apart, so that adding
#: these numbers counts 63 bits at once.
LANES, GAP = 7, 7
ONES = sum(1 << (GAP * i) for i in range(9))


def word_hashes(text: str) -> Column:
    """Hashes of the lower-cased words of ``text``; none for a null text."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _majority(counts: list[Column], words: int) -> Column:
    """The fingerprint of a window of ``words`` words from its bit counts."""
    above = F.lit((63 - words // 2) * ONES)  # lifts counts above the half to 64 or more
    out = F.lit(0).cast("long")
    for lane, count in enumerate(counts):
        out = out.bitwiseOR(F.shiftrightunsigned((count + above).bitwiseAND(F.lit(64 * ONES)), GAP - 1 - lane))
    return out


def with_windows(df: DataFrame, words: str = "words") -> DataFrame:
    """Add ``windows``: place (in blocks), blocks and fingerprint of every window of the ``words``."""
    lanes = [f"_one{i}" for i in range(LANES)]
    pairs = [f"_two{i}" for i in range(LANES)]
    blocks = F.floor(F.size(words) / BLOCK).cast("int")

    def over(count: Column, value) -> Column:
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), value)).otherwise(F.array())

    def block_counts(lane: int):
        return lambda at: sum((F.shiftrightunsigned(F.get(words, at * BLOCK + i), lane).bitwiseAND(F.lit(ONES))
                               for i in range(1, BLOCK)),
                              F.shiftrightunsigned(F.get(words, at * BLOCK), lane).bitwiseAND(F.lit(ONES)))

    def window(size: int, columns: list[str], step: int):
        def at_place(at: Column) -> Column:
            counts = [F.get(c, at) + F.get(c, at + step) if step else F.get(c, at) for c in columns]
            return F.struct(at.alias("place"), F.lit(size).alias("blocks"), _majority(counts, size * BLOCK).alias("print"))
        return at_place

    def doubled(one: str):
        return lambda at: F.get(one, at) + F.get(one, at + 1)

    df = df.withColumn("_blocks", blocks).withColumns({c: over(F.col("_blocks"), block_counts(i)) for i, c in enumerate(lanes)})
    df = df.withColumns({
        **{two: over(F.col("_blocks") - 1, doubled(one)) for one, two in zip(lanes, pairs, strict=True)},
        "_small": F.concat(over(F.col("_blocks"), window(1, lanes, 0)), over(F.col("_blocks") - 1, window(2, lanes, 1)))})
    df = df.withColumn("windows", F.concat("_small", over(F.col("_blocks") - 3, window(4, pairs, 2))))
    return df.drop("_blocks", "_small", *lanes, *pairs)


def _field(print_: Column, field: int) -> Column:
    return F.shiftrightunsigned(print_, 16 * field).bitwiseAND(F.lit(0xFFFF))


def _key(blocks: Column, field: int, value: Column) -> Column:
    return (blocks * FIELDS + field) * 65536 + value


def _shingles(words: str, length: Column) -> Column:
    """Hashes of all runs of five ``words``, or of ``length`` words if that is less."""
    last = F.greatest(F.size(words) - F.least(length, F.lit(SHINGLE)), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(
        *(F.when(length > i, F.get(words, at + i)) for i in range(SHINGLE))))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0.0), lambda total, s: total + s["weight"])


def item_table(items: DataFrame) -> DataFrame:
    """Per item of ``items`` (item_id, text): its words, its weighted shingles and ``part``.

    A shingle weighs less the more items share it; the heaviest come first. An item of fewer than
    five words is one shingle. ``part`` is the number of words that a passage must at least share
    with the item to be a match. Repeated items count once; items without words are left out.
    """
    items = items.select("item_id", word_hashes("text").alias("words")).where(F.size("words") > 0).distinct()
    shingles = items.select("item_id", "words", F.explode(F.array_distinct(_shingles("words", F.size("words")))).alias("h"))
    spread = shingles.groupBy("h").agg((1 / F.log2(1 + F.count_distinct("item_id"))).alias("weight"))
    table = shingles.join(spread, "h").groupBy("item_id", "words").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("weight", "h")))).alias("shingles"),
        (F.sum("weight") * SIMILARITY - 1e-9).alias("enough"))
    fewest = F.aggregate(
        "shingles", F.struct(F.lit(0.0).alias("held"), F.lit(0).alias("n")),
        lambda so_far, s: F.struct((so_far["held"] + s["weight"]).alias("held"),
                                   (so_far["n"] + (so_far["held"] < F.col("enough")).cast("int")).alias("n")))["n"]
    return table.withColumn("part", F.least(F.size("words"), fewest + SHINGLE - 1)).drop("enough")


def lookup_table(items: DataFrame) -> DataFrame:
    """Keys under which the windows of ``items`` are found.

    The largest windows that fit the shortest part of an item have every value of a field that is
    at most one bit away as a key. They cover the item's first and last words at each offset to the
    blocks. Every single block of the item has one key more, by which it is found unchanged: edits
    that spoil all large windows leave such a block.
    """
    size, part = F.size("words"), F.col("part")
    blocks = F.when(part >= 4 * BLOCK + 7, 4).when(part >= 2 * BLOCK + 7, 2).otherwise(1)
    spare = size - blocks * BLOCK
    offsets = F.array_distinct(F.concat(*(
        F.sequence(F.greatest(F.lit(0), a), F.greatest(F.lit(0), b)) for a, b in (
            (F.lit(0), F.least(spare, F.lit(BLOCK - 1))), (spare - BLOCK + 1, spare)))))

    def cuts(places: Column, count: Column, whole: bool) -> Column:
        return F.transform(places, lambda at: F.struct(at.alias("offset"), count.alias("size"), F.lit(whole).alias("unchanged")))

    every = F.sequence(F.lit(0), F.greatest(size - BLOCK, F.lit(0)))
    cut = items.where(part >= ALIGNED).select("item_id", size.alias("length"), "words", F.explode(
        F.concat(cuts(offsets, blocks, False), cuts(every, F.lit(1), True))).alias("cut")).select("*", "cut.*").drop("cut")
    cut = cut.withColumn("words", F.expr(f"slice(words, offset + 1, size * {BLOCK})"))
    found = with_windows(cut).select("item_id", "length", "size", "offset", "unchanged", F.explode_outer("windows").alias("w"))
    found = found.where("w.place = 0 and w.blocks = size").withColumn("known", F.col("w.print"))
    found = found.withColumn("radius", F.when(F.col("unchanged"), 0).otherwise(RADIUS))
    flips = [0, *(1 << i for i in range(16))]
    keys = F.array(*(_key(F.col("size"), i, _field(F.col("known"), i).bitwiseXOR(F.lit(flip).cast("long")))
                     for i in range(FIELDS) for flip in flips))
    keys = F.when(F.col("unchanged"), F.slice(keys, 1, 1)).otherwise(keys)
    return found.select("item_id", "length", "offset", "known", "radius", F.explode(keys).alias("key"))


def anchor_table(items: DataFrame) -> DataFrame:
    """The places of a few shingles of each of ``items``, one of which every match must hold.

    The heaviest shingles are taken, just so many that a passage without them lacks too much. The
    columns are those of ``lookup_table``; a shingle is its own fingerprint and key.
    """
    count = F.floor(F.size("shingles") * (1 - SIMILARITY) + 1e-9).cast("int") + 1
    placed = items.select("item_id", F.size("words").alias("length"), F.slice("shingles", F.lit(1), count)["h"].alias("anchors"),
                          F.posexplode(_shingles("words", F.size("words"))).alias("offset", "h"))
    return placed.where(F.array_contains("anchors", F.col("h"))).select(
        "item_id", "length", "offset", F.col("h").alias("known"), F.lit(0).alias("radius"), F.col("h").alias("key"))


def find_items(docs: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Which ``items`` (item_id, text) occur in which ``docs`` (``key``, text), and how fully.

    Returns ``key``, item_id, ``first_word`` (about where it starts) and ``similarity``, the
    weighted share of the item's five-word shingles that one window of the document holds, where
    that is at least ``SIMILARITY``. Items of any length are found wherever they stand.
    """
    table = staged(item_table(items), "items")
    passes = max(1, math.ceil(table.count() / ITEMS_PER_PASS))
    short = table.where(F.col("part") < ALIGNED)
    runs = [r["n"] for r in short.select(F.least(F.size("words"), F.lit(SHINGLE)).alias("n")).distinct().collect()]
    cut = with_windows(docs.select(key, word_hashes("text").alias("words")))
    looked_up = F.col("windows")
    if runs:  # every word of the document begins a window of no block, whose print is a shingle
        looked_up = F.concat(looked_up, *(F.transform(_shingles("words", F.lit(n)), lambda h, at: F.struct(
            at.alias("place"), F.lit(0).alias("blocks"), h.alias("print"))) for n in runs))
    # An outer explode, because Spark checks the size of an inner one's array early, computing it twice.
    w = F.col("w")
    keys = F.array(*(_key(w["blocks"], i, _field(w["print"], i)) for i in range(FIELDS)))
    windows = cut.select(key, F.explode_outer(looked_up).alias("w")).select(
        key, (w["place"] * F.when(w["blocks"] > 0, BLOCK).otherwise(1)).alias("at"), w["print"].alias("print"),
        F.explode(F.when(w["blocks"] > 0, keys).otherwise(F.array(w["print"]))).alias("key_"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("known"))) <= F.col("radius")
    found = None
    for nth in range(passes):
        chosen = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == nth
        known = lookup_table(table.where(chosen))
        if runs:
            known = known.unionByName(anchor_table(short.where(chosen)))
        more = windows.join(F.broadcast(known.withColumnRenamed("key", "key_")), "key_").where(near).select(
            key, "item_id", "length", F.greatest(F.col("at") - F.col("offset") - SLACK, F.lit(0)).alias("first_word")).distinct()
        found = more if found is None else found.unionByName(more)
    found = staged(found, "matches")
    texts = with_maybe(docs.select(key, "text"), found, key).where("_maybe")
    texts = texts.select(key, word_hashes("text").alias("words"))
    found = found.join(texts, key).select(
        key, "item_id", "length", "first_word", F.slice("words", F.col("first_word") + 1, F.col("length") + 2 * SLACK).alias("passage"))
    compared = found.withColumn("held", _shingles("passage", F.col("length"))).join(table.select("item_id", "shingles"), "item_id")
    share = _weight(F.filter("shingles", lambda s: F.array_contains(F.col("held"), s["h"]))) / _weight(F.col("shingles"))
    return compared.withColumn("similarity", share).where(F.col("similarity") >= SIMILARITY).groupBy(key, "item_id").agg(
        F.min_by("first_word", -F.col("similarity")).alias("first_word"), F.max("similarity").alias("similarity"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) without those that hold an item; all columns stay."""

    def clean(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_row", row_key("doc_id", "text"))
        found = staged(find_items(keyed, items, "_row").select("_row").distinct(), "contaminated")
        return keyed.join(found, "_row", "left_anti")

    return beside_other_columns(docs, clean, "doc_id", "text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, one row for each item in each of them."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "doc_id")
