"""Uniform samples of a fixed size without replacement."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, key_columns: Sequence[str], seed: int | None = None) -> DataFrame:
    """``min(n, count)`` distinct rows, each row equally likely.

    Rows are ranked by a seeded hash of their key, so a fixed seed returns the same rows
    however the data is partitioned, and the ranking is a top-k (each task keeps its best
    ``n``) rather than a full sort. Without a seed a fresh one is drawn.
    """
    if seed is None:
        seed = secrets.randbits(31)
    rank = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key_columns])
    return df.orderBy(rank, *key_columns).limit(n)
