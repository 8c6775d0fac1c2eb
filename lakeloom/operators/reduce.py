"""Custom per-group reductions that stay distributed.

A reduction is three vectorised pandas steps: ``partial`` reduces a batch of rows to one
small state per group, ``merge`` combines states of the same group, and ``finish`` turns a
group's merged state into the result. Partials run on each Arrow batch where the rows
already are, merges run per (group, salt) and then per group, so a group of any size,
even one holding a third of all rows, is never gathered whole: only small states move.
A reducer whose merge and finish Spark can express (sums, minima, a division) gives those
forms too; its states are then combined by built-in partial and final aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Reducer:
    state_fields: tuple[T.StructField, ...]
    partial: Callable[[pd.DataFrame, list, str], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.Series]
    result_type: T.DataType
    # Optional Spark forms of merge and finish: when given, states are combined by
    # built-in aggregates (partial and final, no Python) and finished by an expression.
    merge_aggregates: Callable[[], dict] | None = None
    finish_column: Callable[[], Column] | None = None


def _mean_partial(pdf: pd.DataFrame, keys: list, value: str) -> pd.DataFrame:
    vals = pdf[value].astype("float64")
    grouped = pdf.assign(_v=vals).groupby(keys, dropna=False, sort=False)["_v"]
    return grouped.agg(total="sum", n="count").reset_index()


def _sum_merge(states: pd.DataFrame, keys: list) -> pd.DataFrame:
    return states.groupby(keys, dropna=False, sort=False)[["total", "n"]].sum().reset_index()


def _mean_finish(states: pd.DataFrame) -> pd.Series:
    n = states["n"].astype("float64")
    return (states["total"] / n).where(n > 0, None)


# Arithmetic mean of the non-NULL values; NULL for a group without any.
MEAN = Reducer(
    state_fields=(T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())),
    partial=_mean_partial,
    merge=_sum_merge,
    finish=_mean_finish,
    result_type=T.DoubleType(),
    merge_aggregates=lambda: {"total": F.sum("total"), "n": F.sum("n")},
    finish_column=lambda: F.when(F.col("n") > 0, F.col("total") / F.col("n")),
)


def reduce_groups(df: DataFrame, keys: Sequence[str], value: str, reducer: Reducer,
                  result_name: str, salt_buckets: int = 64) -> DataFrame:
    """Apply ``reducer`` to ``value`` per group of ``keys``; one row per group."""
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    state_names = [f.name for f in reducer.state_fields]
    state_schema = T.StructType([*key_fields, *reducer.state_fields])

    def partials(batches):
        for pdf in batches:
            if len(pdf):
                yield reducer.partial(pdf, keys, value)[keys + state_names]

    def merge_states(pdf: pd.DataFrame) -> pd.DataFrame:
        return reducer.merge(pdf[keys + state_names], keys)[keys + state_names]

    def finish_group(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = reducer.merge(pdf[keys + state_names], keys)
        out = merged[keys].copy()
        out[result_name] = reducer.finish(merged).astype("object")
        return out

    result_schema = T.StructType([*key_fields, T.StructField(result_name, reducer.result_type)])
    stage1 = df.select(*keys, value).mapInPandas(partials, state_schema)
    if reducer.merge_aggregates and reducer.finish_column:
        merged = stage1.groupBy(*keys).agg(*[agg.alias(name) for name, agg in reducer.merge_aggregates().items()])
        return merged.select(*keys, reducer.finish_column().cast(reducer.result_type).alias(result_name))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(salt_buckets))
    stage2 = stage1.withColumn("_salt", salt).groupBy(*keys, "_salt").applyInPandas(
        lambda pdf: merge_states(pdf), state_schema)
    return stage2.groupBy(*keys).applyInPandas(finish_group, result_schema)
