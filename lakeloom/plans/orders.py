"""Filters and projections over the orders table.

Every predicate is a Spark Column expression, so it is compiled into the scan's stage and,
where the file format allows, pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import decimal_prefix, whole_number_compare
from lakeloom.lake import lookup_marks
from lakeloom.plans.inputs import table
from lakeloom.sources.files import FolderSource

PO_COLUMNS = ["order_id", "customer_id", "customer_purchase_order_number", "comments"]


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "order_headers")


def orders_po_number_above(spark: SparkSession, source_dir: str, threshold: int = 19999) -> DataFrame:
    """Orders whose purchase-order number, read as a whole number, exceeds ``threshold``.

    The number is dirty text; non-numeric values never match and never raise.
    """
    return (_orders(spark, source_dir)
            .where(whole_number_compare("customer_purchase_order_number", threshold, ">"))
            .select(*PO_COLUMNS))


ORDERS_PO_NUMBER_ABOVE_SQL = """
SELECT order_id, customer_id, customer_purchase_order_number, comments FROM order_headers
WHERE regexp_full_match(trim(customer_purchase_order_number), '[+-]?[0-9]+')
  AND TRY_CAST(trim(customer_purchase_order_number) AS HUGEINT) > 19999
"""


def orders_po_number_equal(spark: SparkSession, source_dir: str, value: int = 19999) -> DataFrame:
    """Orders whose purchase-order number, read as a whole number, equals ``value``."""
    return (_orders(spark, source_dir)
            .where(whole_number_compare("customer_purchase_order_number", value, "="))
            .select(*PO_COLUMNS))


ORDERS_PO_NUMBER_EQUAL_SQL = """
SELECT order_id, customer_id, customer_purchase_order_number, comments FROM order_headers
WHERE regexp_full_match(trim(customer_purchase_order_number), '[+-]?[0-9]+')
  AND TRY_CAST(trim(customer_purchase_order_number) AS HUGEINT) = 19999
"""


def orders_comments_contain_n(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose comment contains a lower-case ``n`` (case-sensitive substring)."""
    return _orders(spark, source_dir).where(F.col("comments").contains("n")).select(*PO_COLUMNS)


ORDERS_COMMENTS_CONTAIN_N_SQL = """
SELECT order_id, customer_id, customer_purchase_order_number, comments FROM order_headers
WHERE strpos(comments, 'n') > 0
"""


def orders_comments_match_n_any_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose comment matches the unanchored pattern ``(?i)n`` (plain Latin n or N)."""
    return _orders(spark, source_dir).where(F.col("comments").rlike("(?i)n")).select(*PO_COLUMNS)


ORDERS_COMMENTS_MATCH_N_ANY_CASE_SQL = """
SELECT order_id, customer_id, customer_purchase_order_number, comments FROM order_headers
WHERE strpos(comments, 'n') > 0 OR strpos(comments, 'N') > 0
"""


def orders_in_id_list(spark: SparkSession, source_dir: str, ids: tuple[int, ...] = (211, 240)) -> DataFrame:
    """Orders whose id is in ``ids``."""
    return _orders(spark, source_dir).where(F.col("order_id").isin(list(ids))).select(*PO_COLUMNS)


ORDERS_IN_ID_LIST_SQL = """
SELECT order_id, customer_id, customer_purchase_order_number, comments FROM order_headers
WHERE order_id IN (211, 240)
"""


def orders_comments_start_ik(spark: SparkSession, source_dir: str, prefix: str = "Ik") -> DataFrame:
    """Orders whose comment starts with ``prefix``, character by character, no trimming."""
    return (_orders(spark, source_dir).where(F.col("comments").startswith(prefix))
            .select("order_id", "customer_id", "comments"))


ORDERS_COMMENTS_START_IK_SQL = """
SELECT order_id, customer_id, comments FROM order_headers WHERE starts_with(comments, 'Ik')
"""


def orders_customer_id_prefix_8(spark: SparkSession, source_dir: str, prefix: str = "8") -> DataFrame:
    """Orders whose customer id, written in decimal digits, starts with ``prefix``."""
    return (_orders(spark, source_dir).where(decimal_prefix("customer_id", prefix))
            .select("order_id", "customer_id"))


ORDERS_CUSTOMER_ID_PREFIX_8_SQL = """
SELECT order_id, customer_id FROM order_headers WHERE starts_with(CAST(customer_id AS VARCHAR), '8')
"""


def orders_comments_not_urgent(spark: SparkSession, source_dir: str, word: str = "URGENT") -> DataFrame:
    """Orders with a comment that does not contain ``word`` (case-sensitive); NULL comments drop."""
    return (_orders(spark, source_dir).where(~F.col("comments").contains(word))
            .select("order_id", "customer_id", "comments"))


ORDERS_COMMENTS_NOT_URGENT_SQL = """
SELECT order_id, customer_id, comments FROM order_headers WHERE comments NOT LIKE '%URGENT%'
"""


def orders_with_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that carry a comment; empty or blank comments count as filled."""
    return _orders(spark, source_dir).where(F.col("comments").isNotNull()).select("order_id", "comments")


ORDERS_WITH_COMMENTS_SQL = """
SELECT order_id, comments FROM order_headers WHERE comments IS NOT NULL
"""


def order_backorder_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag orders with a back-order and rename the back-order column to ``b_o_id``."""
    return (_orders(spark, source_dir)
            .select("order_id", "backorder_order_id")
            .withColumn("has_backorder", F.col("backorder_order_id").isNotNull())
            .withColumnRenamed("backorder_order_id", "b_o_id"))


ORDER_BACKORDER_STATUS_SQL = """
SELECT order_id, backorder_order_id AS b_o_id, backorder_order_id IS NOT NULL AS has_backorder FROM order_headers
"""


def changed_orders_since_mark(spark: SparkSession, source_dir: str, table_name: str = "order_headers") -> DataFrame:
    """Source orders edited strictly after the stored mark of ``table_name``.

    The mark is looked up in the load-state table (case-insensitive name, latest non-NULL
    mark, else the default), then the comparison is applied at the source scan.
    """
    wanted = spark.createDataFrame([(table_name,)], "table_name string")
    mark = lookup_marks(wanted, table(spark, source_dir, "load_marks")).first()["mark"]
    return (FolderSource(spark, source_dir).read_changed(table_name, "last_edited_when", mark)
            .select("order_id", "customer_id", "last_edited_by", "last_edited_when"))


CHANGED_ORDERS_SINCE_MARK_SQL = """
WITH m AS (
  SELECT coalesce(max(highest_update_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS mark
  FROM load_marks WHERE lower(table_name) = 'order_headers')
SELECT order_id, customer_id, last_edited_by, last_edited_when FROM order_headers, m
WHERE last_edited_when > m.mark
"""


def invoices_after_cutoff_customer_range(spark: SparkSession, source_dir: str, cutoff: str = "2016-04-30",
                                         first_customer: int = 1, last_customer: int = 1000) -> DataFrame:
    """Invoices dated after ``cutoff`` for customers in an inclusive id range."""
    inv = table(spark, source_dir, "invoice_headers")
    return (inv.where((F.col("invoice_date") > F.lit(cutoff).cast("date"))
                      & F.col("customer_id").between(first_customer, last_customer))
            .select("invoice_id", "customer_id", "invoice_date"))


INVOICES_AFTER_CUTOFF_CUSTOMER_RANGE_SQL = """
SELECT invoice_id, customer_id, invoice_date FROM invoice_headers
WHERE invoice_date > DATE '2016-04-30' AND customer_id BETWEEN 1 AND 1000
"""
