"""Long ordered lists of a group's values, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_chunks(df: DataFrame, keys: list[str], value: str, size: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The values of each group of ``keys`` in rising order, ``size`` to a row: keys, ``chunk`` (from 0), ``first_place`` and ``values``.

    Rows are divided by ranges of key and value. A value's place is its place within its range plus the
    sizes of the group's earlier ranges, so a group of any size is spread over many tasks. NULLs are
    left out, repeated values stay. ``store`` writes an intermediate result and reads it back.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("of"), F.col(value).alias("value"))
    rows = store(rows.repartitionByRange("of", "value").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("of", "range").count().select("of", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("of", "range").orderBy("value")) - 1
    placed = rows.withColumn("within", within).join(sizes, ["of", "range"]).withColumn("place", F.col("before") + F.col("within"))
    chunk = F.expr(f"place div {int(size)}L")
    return placed.groupBy("of", chunk.alias("chunk")).agg(
        F.min("place").alias("first_place"), F.sort_array(F.collect_list("value")).alias("values")).select("of.*", "chunk", "first_place", "values")
