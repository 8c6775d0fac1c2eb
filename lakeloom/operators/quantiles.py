"""Exact values at given ranks of large groups, found by narrowing ranges instead of sorting.

Each pass counts a group's values in equal parts of the range that holds the wanted rank, and goes on
with the one part where it lies. Tasks count their own rows, so no group is gathered, and few passes
lead from any range to a single value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096


def ranked_values(df: DataFrame, keys: list[str], value: str, ranks: dict[str, str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per group of ``keys``: its number of values, ``n``, and for each name in ``ranks`` the value at that rank.

    ``ranks`` are expressions over ``n``, from 1 to ``n`` in rising order of the values; equal values
    count separately, NULLs not at all. ``value`` is a whole number within 62 bits. ``store`` writes an
    intermediate result and reads it back.
    """
    values = store(df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("of"), F.col(value).cast("long").alias("value")))
    groups = values.groupBy("of").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.expr(rank).cast("long").alias("rank")) for name, rank in ranks.items())))
    found = store(groups.select("of", "n", wanted.alias("w"), "low", "high").select("of", "n", "w.*", "low", "high", F.lit(0).cast("long").alias("before")))
    while not found.where("low < high").isEmpty():
        ranges = found.where("low < high").select("of", "low", "high", "before").distinct()
        part = F.expr(f"(value - low) div ((high - low) div {PARTS} + 1)")
        counts = values.join(ranges, "of").where("value between low and high").groupBy("of", F.col("low").alias("from"), part.alias("part")).agg(
            F.count("*").alias("count"), F.min("value").alias("part_low"), F.max("value").alias("part_high"))
        upto = Window.partitionBy("of", "from").orderBy("part")
        counts = counts.withColumn("upto", F.sum("count").over(upto)).withColumnRenamed("of", "group")
        place = (F.col("of") == F.col("group")) & (F.col("low") == F.col("from")) & F.expr("rank - before between upto - count + 1 and upto")
        found = store(found.join(counts, place, "left").select(
            "of", "n", "name", "rank", F.coalesce("part_low", "low").alias("low"), F.coalesce("part_high", "high").alias("high"),
            (F.col("before") + F.coalesce(F.col("upto") - F.col("count"), F.lit(0))).alias("before")))
    return found.groupBy("of").agg(F.first("n").alias("n"), *(F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in ranks)).select(
        "of.*", "n", *ranks)
