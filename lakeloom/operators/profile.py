"""Column profiles: count, mean, deviation, extremes and approximate quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")

# Rank accuracy of the quartile sketch: rank error about 1/accuracy of the row count.
QUARTILE_ACCURACY = 10000


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per statistic (column ``summary``), one text column per profiled column.

    All statistics come from one aggregation pass. Mean and sample deviation are computed
    in double precision for every numeric type (decimals included, so no rounding to the
    decimal's scale); extremes keep the column's own values; quartiles are actual values
    from Spark's approximate percentile sketch.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        quartiles = F.percentile_approx(x, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
        aggs += [
            F.count(x).cast("string").alias(f"count|{c}"),
            F.avg(x.cast("double")).cast("string").alias(f"mean|{c}"),
            F.stddev_samp(x.cast("double")).cast("string").alias(f"stddev|{c}"),
            F.min(x).cast("string").alias(f"min|{c}"),
            quartiles.alias(f"q|{c}"),
            F.max(x).cast("string").alias(f"max|{c}"),
        ]
    row = df.agg(*aggs)

    def cell(stat: str, c: str):
        if stat in ("25%", "50%", "75%"):
            return F.col(f"`q|{c}`")[("25%", "50%", "75%").index(stat)].cast("string")
        return F.col(f"`{stat}|{c}`")

    per_stat = [F.struct(F.lit(stat).alias("summary"), *[cell(stat, c).alias(c) for c in columns])
                for stat in STATISTICS]
    return row.select(F.explode(F.array(*per_stat)).alias("s")).select("s.*")


DISTINCT_SIZE = 14  #: log2 of the hashes kept for distinct counts: exact up to 16,384 values, 1 % off beyond
RANK_SIZE = 800  #: of the sketch for medians, whose rank is off by 0.4 % at most in nearly all cases
ROUNDED = ("tinyint", "smallint", "int", "bigint")
BLANK = r"\A[ \t\r\n]*\z"


def column_sketches(df: DataFrame, table_name: str) -> DataFrame:
    """What is known of each column of ``df`` in a form that can be added up: one row for each column.

    Counts are exact; distinct values and ranks are kept as sketches. ``merge_sketches`` joins rows of
    several loads, ``profile`` reads them.
    """
    aggregates, cells = [F.count("*").alias("rows")], []
    for i, (name, kind) in enumerate(df.dtypes):
        c = F.col("`" + name.replace("`", "``") + "`")
        blank = F.count(F.when(c.rlike(BLANK), 1)) if kind == "string" else F.lit(None).cast("bigint")
        ranked = kind in ROUNDED or kind.startswith("decimal")
        aggregates += [
            F.count(c).alias(f"n{i}"), blank.alias(f"b{i}"),
            F.theta_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), DISTINCT_SIZE).alias(f"d{i}"),
            F.kll_sketch_agg_double(c.cast("double") if ranked else F.lit(None).cast("double"), RANK_SIZE).alias(f"r{i}")]
        cells.append(F.struct(F.lit(name).alias("column_name"), F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"n{i}")).alias("null_count"),
                              F.col(f"b{i}").alias("blank_count"), F.col(f"d{i}").alias("distinct_sketch"), F.col(f"r{i}").alias("rank_sketch")))
    return df.agg(*aggregates).select(F.lit(table_name).alias("table_name"), F.explode(F.array(*cells)).alias("c")).select("table_name", "c.*")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One row for each column out of those of several loads, in any order."""
    return sketches.groupBy("table_name", "column_name").agg(
        *(F.sum(c).alias(c) for c in ("row_count", "null_count", "blank_count")),
        F.theta_union_agg("distinct_sketch", DISTINCT_SIZE).alias("distinct_sketch"),
        F.kll_merge_agg_double("rank_sketch", RANK_SIZE).alias("rank_sketch"))


def profile(sketches: DataFrame) -> DataFrame:
    """Rows, NULLs, blank texts, distinct values and the median of each column; NULL where a figure doesn't apply."""
    ranked = F.when(F.kll_sketch_get_n_double("rank_sketch") > 0, F.kll_sketch_get_quantile_double("rank_sketch", F.lit(0.5)))
    return sketches.select("table_name", "column_name", "row_count", "null_count", "blank_count",
                           F.theta_sketch_estimate("distinct_sketch").alias("distinct_count"), ranked.alias("median"))
