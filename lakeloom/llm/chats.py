"""Chat logs: drop the snapshots of conversations that went on, render the rest.

A client that logs the whole conversation after every turn leaves many copies of its start. A
rolling hash over the turns names each prefix of a conversation; a conversation whose last hash
is an earlier hash of another one is such a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.shared import read_table, staged

PART_TURNS = 1000  #: span of turn numbers that is hashed and rendered together

START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn of ``turns`` (conv, turn, role, text): ``nth`` and ``prefix``, the hash of the
    conversation up to it.

    The hash combines the turns' own hashes, each taken with its position, by exclusive or.
    Partial results can so be combined, and a conversation of any length is worked on in parts.
    """
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1))
    rows = turns.select("conv", "turn", part.alias("part"), F.xxhash64("role", "text").alias("first"),
                        F.xxhash64("text", F.lit(1), "role").alias("second")).distinct()
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv", "part").orderBy("turn", "first", "second")
    sizes = rows.groupBy("conv", "part").agg(F.count("*").alias("n"))
    before = sizes.select("conv", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = rows.join(before, ["conv", "part"]).withColumn("nth", F.col("before") + F.row_number().over(within))
    rows = rows.select("conv", "part", "nth", *(F.xxhash64("nth", h).alias(h) for h in ("first", "second")))
    upto = Window.partitionBy("conv", "part").orderBy("nth")
    sums = rows.groupBy("conv", "part").agg(*(F.bit_xor(h).alias(h) for h in ("first", "second")))
    base = sums.select("conv", "part", *(F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before")
                                         for h in ("first", "second")))
    joined = rows.join(base, ["conv", "part"])
    return joined.select("conv", "nth", F.struct(*(
        F.bit_xor(h).over(upto).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in ("first", "second"))).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` that no other one continues: ``conv``, ``n_turns``, ``copies``.

    Of equal conversations the one with the smallest key stays; ``copies`` says how many there were.
    """
    hashes = staged(prefix_hashes(turns), "prefixes")
    whole = hashes.groupBy("conv").agg(F.max("nth").alias("n_turns"), F.max_by("prefix", "nth").alias("prefix"))
    lengths = whole.select("conv", "n_turns")
    earlier = hashes.join(lengths, "conv").where("nth < n_turns").select("prefix").distinct()
    key = F.struct(F.col("conv").try_cast("decimal(38,0)").alias("number"), "conv")  # 9 comes before 10
    distinct = whole.groupBy("prefix").agg(F.min(key)["conv"].alias("conv"), F.max("n_turns").alias("n_turns"),
                                           F.count("*").alias("copies"))
    return distinct.join(earlier, "prefix", "left_anti").drop("prefix")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Collapse and render ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, part, n_turns and copies of the whole conversation, and ``text``: its turns
    between role and end marks. One row holds the turns of ``PART_TURNS`` consecutive numbers, so
    a conversation of any length is written in bounded rows. Repeated rows count once; turns with
    one number come in the order of their role and text; turns without a number come first, in
    part -1. A null text is empty, a null role is ``user``; rows without a conv_id form one
    conversation. Other columns are left out.
    """
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "conv_id", "turn",
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kept = maximal_conversations(turns.drop("conv_id"))
    said = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END + "\n"))
    rows = turns.join(kept, "conv").select("conv", "conv_id", "n_turns", "copies", "turn", "role", said.alias("said"),
                                           F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)).alias("part"))
    parts = rows.groupBy("conv", "part").agg(
        F.first("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.first("copies").alias("copies"),
        F.sort_array(F.collect_set(F.struct("turn", "role", "said"))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns", "copies",
                        F.array_join(F.transform("turns", lambda t: t["said"]), "").alias("text"))


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The maximal logged conversations, rendered for training."""
    return render_conversations(read_table(spark, folder, "conversations"))
