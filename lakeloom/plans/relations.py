"""Joins between orders, order lines, stock items and invoices.

Large-to-large joins (orders with their lines, orders with invoices) are shuffle joins on
the order id, which no key dominates. Spark broadcasts the stock items while they are small; beyond
that, adaptive execution splits the partition of the hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.functions.text import decimal_prefix
from lakeloom.operators.chains import follow_chains
from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake

SMALL_ORDER_ID = 100


def _orders(spark, source_dir):
    return table(spark, source_dir, "order_headers")


def _lines(spark, source_dir):
    return table(spark, source_dir, "order_lines")


def orders_with_lines_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with each of its lines; an order without lines once, with NULL line columns."""
    orders = _orders(spark, source_dir).select("order_id", "customer_id")
    lines = _lines(spark, source_dir).select("order_id", "order_line_id", "description")
    return orders.join(lines, "order_id", "left").select("order_id", "customer_id", "order_line_id", "description")


ORDERS_WITH_LINES_LEFT_SQL = """
SELECT o.order_id, o.customer_id, l.order_line_id, l.description
FROM order_headers o LEFT JOIN order_lines l ON l.order_id = o.order_id
"""


def orders_with_lines_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their order's customer; orphan lines and line-less orders drop out."""
    orders = _orders(spark, source_dir).select("order_id", "customer_id")
    lines = _lines(spark, source_dir).select("order_line_id", "order_id", "description")
    return lines.join(orders, "order_id", "inner").select("order_line_id", "order_id", "customer_id", "description")


ORDERS_WITH_LINES_INNER_SQL = """
SELECT l.order_line_id, l.order_id, o.customer_id, l.description
FROM order_lines l JOIN order_headers o ON o.order_id = l.order_id
"""


def _small_orders(spark, source_dir):
    return _orders(spark, source_dir).where(F.col("order_id") <= SMALL_ORDER_ID).select("order_id", "customer_id")


def _small_lines(spark, source_dir):
    return (_lines(spark, source_dir).where(F.col("order_id") <= SMALL_ORDER_ID)
            .select("order_line_id", "order_id", "description"))


def small_orders_lines_full_outer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join of orders with id <= 100 and lines with order id 50..150."""
    orders = _small_orders(spark, source_dir)
    lines = (_lines(spark, source_dir).where(F.col("order_id").between(50, 150))
             .select("order_line_id", F.col("order_id").alias("l_order_id"), "description"))
    joined = orders.join(lines, orders["order_id"] == lines["l_order_id"], "full_outer")
    return joined.select(F.coalesce("order_id", "l_order_id").alias("order_id"), "customer_id",
                         "order_line_id", "description")


SMALL_ORDERS_LINES_FULL_OUTER_SQL = """
SELECT coalesce(o.order_id, l.order_id) AS order_id, o.customer_id, l.order_line_id, l.description
FROM (SELECT order_id, customer_id FROM order_headers WHERE order_id <= 100) o
FULL OUTER JOIN (SELECT * FROM order_lines WHERE order_id BETWEEN 50 AND 150) l ON o.order_id = l.order_id
"""


def small_orders_lines_residual(spark: SparkSession, source_dir: str, below: int = 10) -> DataFrame:
    """Inner join of small orders and lines on id plus the extra condition ``id < below``."""
    orders = _small_orders(spark, source_dir)
    lines = _small_lines(spark, source_dir)
    joined = orders.join(lines, (orders["order_id"] == lines["order_id"]) & (orders["order_id"] < below), "inner")
    return joined.drop(lines["order_id"]).select("order_id", "customer_id", "order_line_id", "description")


SMALL_ORDERS_LINES_RESIDUAL_SQL = """
SELECT o.order_id, o.customer_id, l.order_line_id, l.description
FROM order_headers o JOIN order_lines l ON o.order_id = l.order_id AND o.order_id < 10
WHERE o.order_id <= 100 AND l.order_id <= 100
"""


def small_orders_prefix8_all_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Small orders of customers whose id starts with 8, paired with every small line.

    The pairing has no condition, so its size is the product of both sides, which are slices of
    the first hundred order ids at any size of the tables.
    """
    left = _small_orders(spark, source_dir).where(decimal_prefix("customer_id", "8"))
    right = _small_lines(spark, source_dir).withColumnRenamed("order_id", "line_order_id")
    return left.join(right, F.lit(True), "left").select("order_id", "customer_id", "order_line_id", "line_order_id", "description")


SMALL_ORDERS_PREFIX8_ALL_LINES_SQL = """
SELECT o.order_id, o.customer_id, l.order_line_id, l.order_id AS line_order_id, l.description
FROM (SELECT * FROM order_headers WHERE order_id <= 100 AND starts_with(CAST(customer_id AS VARCHAR), '8')) o
LEFT JOIN (SELECT * FROM order_lines WHERE order_id <= 100) l ON TRUE
"""


def small_orders_all_usb_lines(spark: SparkSession, source_dir: str, prefix: str = "USB") -> DataFrame:
    """Small orders paired with every small line whose description starts with ``prefix``."""
    left = _small_orders(spark, source_dir)
    right = (_small_lines(spark, source_dir).where(F.col("description").startswith(prefix))
             .withColumnRenamed("order_id", "line_order_id"))
    return left.join(right, F.lit(True), "left").select("order_id", "customer_id", "order_line_id", "line_order_id", "description")


SMALL_ORDERS_ALL_USB_LINES_SQL = """
SELECT o.order_id, o.customer_id, l.order_line_id, l.order_id AS line_order_id, l.description
FROM (SELECT * FROM order_headers WHERE order_id <= 100) o
LEFT JOIN (SELECT * FROM order_lines WHERE order_id <= 100 AND starts_with(description, 'USB')) l ON TRUE
"""


def small_orders_usb_lines_keyed(spark: SparkSession, source_dir: str, prefix: str = "USB") -> DataFrame:
    """Small orders left-joined on id to their small lines starting with ``prefix`` (filtered first)."""
    left = _small_orders(spark, source_dir)
    right = _small_lines(spark, source_dir).where(F.col("description").startswith(prefix))
    return left.join(right, "order_id", "left").select("order_id", "customer_id", "order_line_id", "description")


SMALL_ORDERS_USB_LINES_KEYED_SQL = """
SELECT o.order_id, o.customer_id, l.order_line_id, l.description
FROM (SELECT * FROM order_headers WHERE order_id <= 100) o
LEFT JOIN (SELECT * FROM order_lines WHERE order_id <= 100 AND starts_with(description, 'USB')) l
ON l.order_id = o.order_id
"""


def order_lines_with_stock_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with its stock item's name and list price.

    One item sits on about a tenth of all lines. Spark broadcasts the item list while it is
    small, and beyond that adaptive execution splits the partition of that item.
    """
    items = table(spark, source_dir, "stock_items").select(
        "stock_item_id", "stock_item_name", F.col("unit_price").alias("list_unit_price"))
    lines = _lines(spark, source_dir).select(
        "order_line_id", "stock_item_id", "description", "quantity", F.col("unit_price").alias("line_unit_price"))
    joined = lines.join(items, "stock_item_id", "inner")
    return joined.select("order_line_id", "stock_item_id", "stock_item_name", "description", "quantity",
                         "line_unit_price", "list_unit_price")


ORDER_LINES_WITH_STOCK_ITEMS_SQL = """
SELECT l.order_line_id, l.stock_item_id, s.stock_item_name, l.description, l.quantity,
       l.unit_price AS line_unit_price, s.unit_price AS list_unit_price
FROM order_lines l JOIN stock_items s ON s.stock_item_id = l.stock_item_id
"""


def backorder_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's back-order reference, whether that order exists and its date."""
    orders = _orders(spark, source_dir)
    refs = orders.where(F.col("backorder_order_id").isNotNull()).select("order_id", "backorder_order_id")
    targets = orders.select(F.col("order_id").alias("_target"), F.col("order_date").alias("backorder_order_date"))
    joined = refs.join(targets, refs["backorder_order_id"] == targets["_target"], "left")
    return joined.select("order_id", "backorder_order_id", F.col("_target").isNotNull().alias("backorder_exists"),
                         "backorder_order_date")


BACKORDER_LINKS_SQL = """
SELECT o.order_id, o.backorder_order_id, b.order_id IS NOT NULL AS backorder_exists, b.order_date AS backorder_order_date
FROM order_headers o LEFT JOIN order_headers b ON b.order_id = o.backorder_order_id
WHERE o.backorder_order_id IS NOT NULL
"""


def backorder_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with a back-order, and the order at the end of its chain of back-orders."""
    orders, lake = _orders(spark, source_dir), fresh_lake(spark)
    chains = follow_chains(orders, "order_id", "backorder_order_id", lambda df: ingest.stage(lake, "Sales", "backorder_chains", df))
    ends = orders.where("picking_completed_when is not null").select(F.col("order_id").alias("last_id"), "picking_completed_when")
    return chains.join(ends, (F.col("last") == F.col("last_id")) & (F.col("outcome") == "complete"), "left").select(
        "order_id", F.col("last").alias("final_order_id"), F.col("links").cast("int").alias("link_count"), "outcome",
        F.col("picking_completed_when").alias("completed_when"))


BACKORDER_CHAINS_SQL = """
WITH RECURSIVE c AS (
  SELECT order_id, order_id AS at, backorder_order_id AS next, [order_id] AS seen FROM order_headers WHERE backorder_order_id IS NOT NULL
  UNION ALL SELECT c.order_id, o.order_id, o.backorder_order_id, list_append(seen, o.order_id)
  FROM c JOIN order_headers o ON o.order_id = c.next WHERE NOT list_contains(c.seen, c.next)),
e AS (SELECT order_id, arg_max(c, len(seen)) AS c FROM c GROUP BY order_id),
r AS (SELECT order_id, c, CASE WHEN c.next IS NULL THEN 'complete' WHEN list_contains(c.seen, c.next) THEN 'cycle' ELSE 'missing' END AS outcome FROM e)
SELECT r.order_id, CASE WHEN outcome <> 'cycle' THEN c.at END AS final_order_id, CASE WHEN outcome <> 'cycle' THEN len(c.seen) - 1 END AS link_count,
       outcome, CASE WHEN outcome = 'complete' THEN o.picking_completed_when END AS completed_when
FROM r LEFT JOIN order_headers o ON o.order_id = r.c.at
"""


def invoice_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders matched to their invoices: invoiced, not invoiced, or invoice without an order.

    One full outer join on the order id; credit notes are left out before the join.
    """
    orders = _orders(spark, source_dir).select(F.col("order_id").alias("o_id"))
    invoices = (table(spark, source_dir, "invoice_headers").where(~F.col("is_credit_note"))
                .select("invoice_id", F.col("order_id").alias("i_order")))
    joined = orders.join(invoices, orders["o_id"] == invoices["i_order"], "full_outer")
    status = (F.when(F.col("o_id").isNotNull() & F.col("invoice_id").isNotNull(), "invoiced")
              .when(F.col("o_id").isNotNull(), "not_invoiced")
              .otherwise("invoice_without_order"))
    return (joined.where(F.col("o_id").isNotNull() | F.col("i_order").isNotNull())
            .select(F.coalesce("o_id", "i_order").alias("order_id"), "invoice_id", status.alias("status")))


INVOICE_ORDER_RECONCILIATION_SQL = """
WITH inv AS (SELECT invoice_id, order_id FROM invoice_headers WHERE NOT is_credit_note)
SELECT o.order_id, i.invoice_id, CASE WHEN i.invoice_id IS NULL THEN 'not_invoiced' ELSE 'invoiced' END AS status
FROM order_headers o LEFT JOIN inv i ON i.order_id = o.order_id
UNION ALL
SELECT i.order_id, i.invoice_id, 'invoice_without_order'
FROM inv i WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)
"""


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is not among the orders (an anti join on the order id)."""
    orders = _orders(spark, source_dir).select("order_id")
    return (_lines(spark, source_dir).join(orders, "order_id", "left_anti")
            .select("order_line_id", "order_id", "stock_item_id", "quantity"))
