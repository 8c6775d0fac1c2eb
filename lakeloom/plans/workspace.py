"""A fresh lake per job run, under the session's shared lake root."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakeloom.lake import Lake
from lakeloom.session import fresh_name, lake_root


def fresh_lake(spark: SparkSession) -> Lake:
    """An empty lake of its own: a new folder under the lake root and catalog namespaces
    prefixed with the same run name, so runs never see each other's tables."""
    run = fresh_name("run")
    return Lake(spark, f"{lake_root(spark)}/{run}", namespace_prefix=f"{run}_")
