"""De-duplication with a deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One whole row per key: the one with the smallest ``order_by`` value.

    Expressed as ``min_by`` over a struct of the row: a partial aggregate on each task and a
    final one after the shuffle, so a hot key is reduced before it moves.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_by)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Number of distinct rows, NULLs counting as one value (unlike ``count(DISTINCT ...)``)."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
