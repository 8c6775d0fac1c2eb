"""Find where two copies of a large table differ without bringing their rows together.

Each side is summed up by range of its key: how many rows there are, and the sum of their hashes,
which doesn't depend on their order. Only ranges whose sums differ are divided further, and only
the rows of the small ranges that still differ are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES, PARTS = 1024, 64  #: ranges of the key, and parts of each one that differs


def row_hash(columns: list[str]) -> Column:
    """A hash of all values. Spark's own hash skips NULLs, so where they stand is hashed too."""
    values = [_quoted(c) for c in columns]
    return F.xxhash64(*values, *(v.isNull() for v in values))


def _sums(rows: DataFrame, of: Column, columns: list[str], side: str) -> DataFrame:
    return rows.groupBy(of.alias("of")).agg(F.struct(F.count("*"), F.sum(row_hash(columns).cast("decimal(38,0)"))).alias(side))


def _differing(held: DataFrame, wanted: DataFrame, of: Column, columns: list[str]) -> DataFrame:
    sums = _sums(held, of, columns, "held").join(_sums(wanted, of, columns, "wanted"), "of", "full_outer")
    return sums.where(~F.col("held").eqNullSafe(F.col("wanted"))).select("of")


def differing_ranges(held: DataFrame, wanted: DataFrame, key: str) -> tuple[int, DataFrame]:
    """The width of a key range, and the numbers (``of``: key div width) of those in which the tables differ.

    ``key`` is a whole number. There are at most ``RANGES * PARTS`` ranges, whatever the tables' size.
    """
    columns = sorted(wanted.columns)
    low, high = held.select(key).unionByName(wanted.select(key)).agg(F.min(key), F.max(key)).first()
    part = ((high or 0) - (low or 0)) // (RANGES * PARTS - 1) + 1
    coarse = F.expr(f"`{key}` div {part * PARTS}L")
    found = [r["of"] for r in _differing(held, wanted, coarse, columns).collect()]  # as many as there are ranges at most
    fine = F.expr(f"`{key}` div {part}L")
    return part, _differing(held.where(coarse.isin(found)), wanted.where(coarse.isin(found)), fine, columns)


def table_changes(held: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """What turns ``held`` into ``wanted``, one row for each key whose rows differ.

    ``change`` is inserted, changed or deleted, ``changed_columns`` names the columns with other
    values in alphabetical order, and the table's own columns hold the wanted row (NULL but for the
    key if it is deleted). Both tables have the same columns and one row for each ``key``, a whole
    number. Values compare as stored, and NULL equals only NULL.
    """
    others = sorted(c for c in wanted.columns if c != key)
    width, ranges = differing_ranges(held, wanted, key)
    of = F.expr(f"`{key}` div {width}L")
    near = F.broadcast(ranges)  # a bounded number of ranges
    old = held.withColumn("of", of).join(near, "of", "left_semi").select(key, F.struct(*map(_quoted, others)).alias("old"))
    new = wanted.withColumn("of", of).join(near, "of", "left_semi").select(key, F.struct(*map(_quoted, others)).alias("new"))
    joined = old.join(new, key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("changed")
    names = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in others)))
    return joined.select(key, change.alias("change"), F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                         *(F.col("new")[c].alias(c) for c in others))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
