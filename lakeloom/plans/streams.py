"""The streaming jobs run over the landed files until everything available is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake
from lakeloom.session import checkpoint_root, fresh_name
from lakeloom.streaming.changes import stream_changes_to_lake, versioned_target
from lakeloom.streaming.invoices import run_weekly_counts

SCHEMA = "Sales"


def stream_order_changes_to_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake copy of the orders after the landed changes have streamed into it."""
    lake = fresh_lake(spark)
    versioned_target(lake, SCHEMA, "order_headers", table(spark, source_dir, "order_headers"))
    stream_changes_to_lake(spark, source_dir, "order_changes.parquet", lake, SCHEMA, "order_headers",
                           ["order_id"], "extract_run",
                           f"{checkpoint_root(spark)}/{fresh_name('order-changes-')}",
                           drop_columns=["extracted_at"])
    return lake.read(SCHEMA, "order_headers").select(
        "order_id", "customer_id", "comments", "picking_completed_when", "last_edited_by", "last_edited_when")


STREAM_ORDER_CHANGES_TO_LAKE_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extract_run DESC) AS rn FROM order_changes)
  WHERE rn = 1)
SELECT order_id, customer_id, comments, picking_completed_when, last_edited_by, last_edited_when
FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL
SELECT order_id, customer_id, comments, picking_completed_when, last_edited_by, last_edited_when FROM latest
"""


def streaming_weekly_invoice_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice counts per customer and ISO week after all invoices have streamed in."""
    lake = fresh_lake(spark)
    run_weekly_counts(spark, source_dir, "invoice_headers.parquet", lake, SCHEMA, "invoice_week_counts",
                      f"{checkpoint_root(spark)}/{fresh_name('invoice-weeks-')}")
    return lake.read(SCHEMA, "invoice_week_counts")


STREAMING_WEEKLY_INVOICE_COUNTS_SQL = """
SELECT customer_id, yearweek(invoice_date) // 100 AS invoice_week_year, weekofyear(invoice_date)::INT AS invoice_week,
       count(*) AS invoice_count
FROM invoice_headers GROUP BY 1, 2, 3
"""
