"""Keyed upserts as plain DataFrame plans, for lake formats without ``MERGE``.

Rules shared by both upserts:

* keys match with ``=``, so a NULL key never matches and is inserted;
* a NULL source value overwrites the target's value;
* nothing is ever deleted;
* columns align by name and a schema mismatch raises;
* a source with two different rows for one key raises (exact copies are harmless).

Both plans shuffle target and source once on the key (or broadcast a small source), and
the target's keys are expected to be unique, as in any primary-keyed table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A change batch holds two different rows for the same key."""


def _check_columns(target: DataFrame, source: DataFrame) -> None:
    t = {f.name.lower(): f.dataType for f in target.schema.fields}
    s = {f.name.lower(): f.dataType for f in source.schema.fields}
    if set(t) != set(s):
        raise ValueError(f"upsert columns differ: target only {sorted(set(t) - set(s))}, "
                         f"source only {sorted(set(s) - set(t))}")
    bad = [n for n in t if t[n] != s[n]]
    if bad:
        raise ValueError(f"upsert column types differ for {bad}")


def _keys_present(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def distinct_per_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact copies, then raise if any key still has two rows.

    The check is one aggregation; rows with a NULL key are never matched, so they are
    exempt from it.
    """
    batch = source.dropDuplicates()
    clash = (batch.where(_keys_present(keys))
             .groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect())
    if clash:
        raise DuplicateKeyError(f"two different rows for key {clash[0].asDict()}")
    return batch


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Replace matched target rows whole, insert unmatched source rows, keep the rest."""
    keys = list(keys)
    _check_columns(target, source)
    source = source.select(*target.columns)
    if check:
        source = distinct_per_key(source, keys)
    return unmatched(target, source, keys).unionByName(source)


def unmatched(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target rows whose key the source doesn't hold. A small source is broadcast, so the
    target is not shuffled."""
    source_keys = source.select(*keys).where(_keys_present(keys))
    return target.join(source_keys, list(keys), "left_anti").select(*target.columns)


def partial_update(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   update_columns: Sequence[str], check: bool = True) -> DataFrame:
    """On a key match take only ``update_columns`` from the source (NULLs included).

    Unmatched source rows are inserted whole and unmatched target rows stay. A full outer
    join with presence flags tells "matched with a NULL value" from "not matched".
    """
    keys = list(keys)
    _check_columns(target, source)
    if check:
        source = distinct_per_key(source.select(*target.columns), keys)
    updates = {c.lower() for c in update_columns}
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in target.columns], F.lit(True).alias("_in_s"))
    cond = [t[f"t_{k}"] == s[f"s_{k}"] for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            value = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        elif c.lower() in updates:
            value = F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            value = F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}"))
        cols.append(value.alias(c))
    return joined.select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """The row with the highest ``order_column`` per key, as one partial+final aggregation.

    ``max_by`` over a struct of the row combines map-side, so a key with many versions
    never gathers its rows in one place.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), F.col(order_column)).alias("_row")))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)
