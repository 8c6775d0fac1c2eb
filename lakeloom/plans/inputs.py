"""Reading the source tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.sources.files import FolderSource


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return FolderSource(spark, source_dir).read(name)
