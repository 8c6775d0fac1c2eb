"""Find the key of a table that declares none."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ERROR = 0.02  #: standard error of the distinct counts that rule sets out; they may be off by five times as much
SETS_AT_ONCE = 100  #: column sets estimated in one pass


def whole_number_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind in ("tinyint", "smallint", "int", "bigint")]


def find_key(df: DataFrame, store: Callable[[DataFrame], DataFrame]) -> tuple[int, list[str]]:
    """The number of different rows of ``df``, and its smallest key: whole-number columns without NULL that tell them apart.

    Of keys with equally many columns, the one whose columns stand further left wins; the list is
    empty if there is none. Distinct-count sketches rule out most column sets, many in one pass; what
    is left is tested exactly, so estimates never decide. ``store`` writes an intermediate result and
    reads it back. Rows and the values of each column are counted while they are written.
    """
    columns = whole_number_columns(df)
    rows = df.dropDuplicates().select(*(f"`{c}`" for c in columns), F.lit(1).alias("_row"))
    written = Observation()
    rows = store(rows.observe(written, F.count("*").alias("rows"), *(F.count(f"`{c}`").alias(f"values_{i}") for i, c in enumerate(columns))))
    facts = written.get
    count = facts["rows"]
    columns = [c for i, c in enumerate(columns) if facts[f"values_{i}"] == count]
    if not columns:
        return count, []
    # The pass that tells whether there is a key also rules out single columns.
    most, *kinds = _rows_of_each(rows, columns).agg(F.max("_rows"), *(_kinds([c]) for c in columns)).first()
    if most is not None and most > 1:
        return count, []
    if len(columns) == 1:
        return count, columns
    enough = count * (1 - 5 * ERROR)
    for column, estimate in zip(columns, kinds):
        if estimate >= enough and _tells_apart(rows, [column]):
            return count, [column]
    for size in range(2, len(columns)):
        sets = list(combinations(columns, size))
        for at in range(0, len(sets), SETS_AT_ONCE):
            some = sets[at:at + SETS_AT_ONCE]
            for found, estimate in zip(some, rows.agg(*map(_kinds, some)).first()):
                if estimate >= enough and _tells_apart(rows, list(found)):
                    return count, list(found)
    return count, columns


def _kinds(columns: Sequence[str]) -> Column:
    """About how many different values the columns have together."""
    return F.approx_count_distinct(F.xxhash64(*(f"`{c}`" for c in columns)), ERROR)


def _rows_of_each(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*(f"`{c}`" for c in columns)).agg(F.count("*").alias("_rows"))


def _tells_apart(rows: DataFrame, columns: Sequence[str]) -> bool:
    return _rows_of_each(rows, columns).where("_rows > 1").isEmpty()
