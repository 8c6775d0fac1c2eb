"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: list[str], order: list[str], value: str, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``place``, the row's place in its group of ``keys`` from 1, and ``total``, the sum of ``value`` up to the row.

    Rows follow each other by ``order``, which tells the rows of a group apart. They are divided by ranges of
    group and order; a range starts with the sums of its group's earlier ranges, so a large group is
    spread over many tasks. NULL values add nothing. ``store`` writes an intermediate result and reads it back.
    """
    rows = df.select(F.struct(*keys).alias("of"), F.struct(*order).alias("by"), F.struct(*df.columns).alias("row"))
    rows = store(rows.repartitionByRange("of", "by").withColumn("range", F.spark_partition_id()))
    amount = F.coalesce(F.col("row")[value], F.lit(0))
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("of", "range").agg(F.count("*").alias("n"), F.sum(amount).alias("amount")).select(
        "of", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("amount"))
    upto = Window.partitionBy("of", "range").orderBy("by").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.select("*", F.row_number().over(upto).alias("place_here"), F.sum(amount).over(upto).alias("total_here"))
    return placed.join(sums, ["of", "range"]).select(
        "row.*", (F.col("n") + F.col("place_here")).alias("place"), (F.col("amount") + F.col("total_here")).alias("total"))
