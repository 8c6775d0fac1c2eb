"""Helpers that the text operators share: input tables, staging on shared storage, worker caches."""

from __future__ import annotations

import os
import sys
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.lake import quote_ident
from lakeloom.session import checkpoint_root, fresh_name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{fresh_name(name + '-')}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, so that later steps neither repeat
    its work nor depend on executors that may be lost."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged_meanwhile(df: DataFrame, name: str):
    """Like ``staged``, for large results that nothing reads after the block: the folder that was
    made for them is removed at its end."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_maybe(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Add ``_maybe``: true for every row whose ``columns`` occur in ``keys``, and null for nearly all others.

    Keys are hashed to a million slots, so the table that goes to every task has a fixed size.
    Rows that can't match need then not be shuffled to the join that tells for certain.
    """
    slot = F.pmod(F.xxhash64(*columns), F.lit(1 << 20)).cast("int").alias("_slot")
    slots = keys.select(slot).distinct().withColumn("_maybe", F.lit(True))
    return df.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left").drop("_slot")


def beside_other_columns(docs: DataFrame, work, *used: str) -> DataFrame:
    """The columns of ``docs`` for the rows that ``work`` returns when it is given only the columns ``used``.

    The others travel in one struct, so that their names can't clash with those that ``work`` adds.
    """
    columns, others = docs.columns, [c for c in docs.columns if c not in used]
    if others:
        docs = docs.select(*used, F.struct(*map(quote_ident, others)).alias("_others"))
    return work(docs).select(*(F.col("_others")[c].alias(c) if c in others else c for c in columns))


def row_key(key: str, text: str):
    """Names a row by its id and text, so that rows without an id or with a repeated one stay apart."""
    return F.md5(F.concat_ws(" ", F.col(key).cast("string"), F.coalesce(F.col(text).cast("string"), F.lit(""))))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    It is read where the job is planned and travels to the executors as a broadcast of a few
    megabytes, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def worker_state(key: str, build):
    """State that a Python worker keeps between its tasks, built on first use.

    Functions are shipped to workers by value, so their module's globals start afresh in every
    task; the interpreter's module table does not.
    """
    states = sys.modules.setdefault("_lakeloom_worker_state", {})
    if key not in states:
        states.clear()
        states[key] = build()
    return states[key]
