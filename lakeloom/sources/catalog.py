"""Discover what to load from the source catalog: tables of a schema and their primary keys.

Both work on the catalog as DataFrames, so the same code serves a JDBC
``information_schema`` and a folder export. Names compare without regard to letter case;
values come back as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_MARKER = "archive"
SYSTEM_SCHEMA = "sys"


def _not_history(name_col: str, marker: str) -> F.Column:
    return ~F.lower(F.col(name_col)).contains(marker.lower())


def source_tables(catalog_tables: DataFrame, schema: str, exclude: str = HISTORY_MARKER) -> DataFrame:
    """Tables and views of ``schema`` (any case) whose name does not contain ``exclude`` (any case)."""
    return (catalog_tables
            .where((F.lower(F.col("table_schema")) == schema.lower()) & _not_history("table_name", exclude))
            .select("table_schema", "table_name", "table_type"))


def primary_keys(catalog_tables: DataFrame, catalog_key_columns: DataFrame,
                 exclude: str = HISTORY_MARKER, system_schema: str = SYSTEM_SCHEMA) -> DataFrame:
    """Each loadable base table with its full primary key in key order (empty when it has none).

    Keys match on schema and table name together, so a same-named table elsewhere never
    lends its key. Only PRIMARY KEY constraints count.
    """
    tables = (catalog_tables
              .where((F.col("table_type") == "BASE TABLE")
                     & (F.lower(F.col("table_schema")) != system_schema.lower())
                     & _not_history("table_name", exclude))
              .select("table_schema", "table_name",
                      F.lower("table_schema").alias("_s"), F.lower("table_name").alias("_t")))
    keys = (catalog_key_columns
            .where(F.col("constraint_type") == "PRIMARY KEY")
            .groupBy(F.lower("table_schema").alias("_s"), F.lower("table_name").alias("_t"))
            .agg(F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("_k")))
    return (tables.join(keys, ["_s", "_t"], "left")
            .select("table_schema", "table_name",
                    F.coalesce(F.transform("_k", lambda e: e["column_name"]),
                               F.array().cast("array<string>")).alias("key_columns")))
