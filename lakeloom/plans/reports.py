"""Business reports over orders, lines, invoices and their dimensions.

Facts are aggregated before they meet a dimension, so the join sees one row per group
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import iso_week, iso_week_year
from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake

MONEY = "decimal(38,2)"


def _line_value():
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, lines, first and last order date and ordered value."""
    customers = table(spark, source_dir, "customer_accounts").select("customer_id", "customer_name")
    orders = table(spark, source_dir, "order_headers").select("order_id", "customer_id", "order_date")
    lines = table(spark, source_dir, "order_lines").select("order_id", "quantity", "unit_price")
    per_order = (orders.groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("order_count"),
                      F.min("order_date").alias("first_order_date"),
                      F.max("order_date").alias("last_order_date")))
    line_facts = (lines.groupBy("order_id")
                  .agg(F.count(F.lit(1)).alias("_lines"), F.sum(_line_value()).alias("_value")))
    per_line = (line_facts.join(orders.select("order_id", "customer_id"), "order_id")
                .groupBy("customer_id")
                .agg(F.sum("_lines").alias("line_count"), F.sum("_value").cast(MONEY).alias("order_value")))
    return (customers.join(per_order, "customer_id", "left").join(per_line, "customer_id", "left")
            .select("customer_id", "customer_name",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    "first_order_date", "last_order_date", "order_value"))


CUSTOMER_ORDER_HISTORY_SQL = """
WITH o AS (
  SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM order_headers GROUP BY customer_id),
l AS (
  SELECT o.customer_id, count(*) AS line_count, sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS order_value
  FROM order_lines l JOIN order_headers o ON o.order_id = l.order_id GROUP BY o.customer_id)
SELECT c.customer_id, c.customer_name, coalesce(o.order_count, 0) AS order_count, coalesce(l.line_count, 0) AS line_count,
       o.first_order_date, o.last_order_date, l.order_value
FROM customer_accounts c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN l ON l.customer_id = c.customer_id
"""


def stock_item_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity and value per stock item, the hot item included."""
    orders = table(spark, source_dir, "order_headers").select(
        "order_id", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
    lines = table(spark, source_dir, "order_lines").select("order_id", "stock_item_id", "quantity", "unit_price")
    items = table(spark, source_dir, "stock_items").select("stock_item_id", "stock_item_name")
    monthly = (lines.join(orders, "order_id")
               .groupBy("stock_item_id", "order_year", "order_month")
               .agg(F.count(F.lit(1)).alias("line_count"),
                    F.sum("quantity").cast("bigint").alias("total_quantity"),
                    F.sum(_line_value()).cast(MONEY).alias("sales_value")))
    return (monthly.join(items, "stock_item_id", "left")
            .select("stock_item_id", "order_year", "order_month", "stock_item_name",
                    "line_count", "total_quantity", "sales_value"))


STOCK_ITEM_MONTHLY_SALES_SQL = """
SELECT l.stock_item_id, year(o.order_date)::INT AS order_year, month(o.order_date)::INT AS order_month,
       any_value(s.stock_item_name) AS stock_item_name, count(*) AS line_count, sum(l.quantity)::BIGINT AS total_quantity,
       sum(l.quantity * l.unit_price)::DECIMAL(38,2) AS sales_value
FROM order_lines l JOIN order_headers o ON o.order_id = l.order_id
LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
GROUP BY l.stock_item_id, year(o.order_date), month(o.order_date)
"""


def salesperson_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per salesperson and invoice year: invoices, credit notes and dry items."""
    invoices = table(spark, source_dir, "invoice_headers")
    staff = table(spark, source_dir, "staff").select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    totals = (invoices.groupBy("salesperson_person_id", F.year("invoice_date").alias("invoice_year"))
              .agg(F.count(F.when(~F.col("is_credit_note"), 1)).alias("invoice_count"),
                   F.count(F.when(F.col("is_credit_note"), 1)).alias("credit_note_count"),
                   F.sum("total_dry_items").cast("bigint").alias("total_dry_items")))
    return (totals.join(staff, "salesperson_person_id", "left")
            .select("salesperson_person_id", "invoice_year", "full_name", "invoice_count",
                    "credit_note_count", "total_dry_items"))


SALESPERSON_INVOICE_TOTALS_SQL = """
SELECT i.salesperson_person_id, year(i.invoice_date)::INT AS invoice_year, any_value(s.full_name) AS full_name,
       count(*) FILTER (WHERE NOT i.is_credit_note) AS invoice_count,
       count(*) FILTER (WHERE i.is_credit_note) AS credit_note_count,
       sum(i.total_dry_items)::BIGINT AS total_dry_items
FROM invoice_headers i LEFT JOIN staff s ON s.person_id = i.salesperson_person_id
GROUP BY i.salesperson_person_id, year(i.invoice_date)
"""


def orders_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and distinct ordering customers per calendar month."""
    orders = table(spark, source_dir, "order_headers")
    return (orders.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.countDistinct("customer_id").alias("customer_count")))


ORDERS_PER_MONTH_SQL = """
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM order_headers GROUP BY 1, 2
"""


def approx_distinct_customers_per_week(spark: SparkSession, source_dir: str, log_size: int = 14) -> DataFrame:
    """Approximate distinct invoiced customers per ISO week, from one theta sketch per week.

    A sketch keeps up to ``2 ** log_size`` hashes: counts below that are exact, and larger ones
    have a standard error of under one percent. Sketches combine on each task before they shuffle.
    """
    invoices = table(spark, source_dir, "invoice_headers").select(
        iso_week_year("invoice_date").alias("invoice_week_year"),
        iso_week("invoice_date").alias("invoice_week"), "customer_id")
    return invoices.groupBy("invoice_week_year", "invoice_week").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_size)).cast("bigint").alias("approx_customers"))


def stock_items_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of stock items that share orders, and how much more often than by chance (``lift``).

    An order's items are gathered once; the list of stock items bounds their number, and pairs are
    counted on each task before they shuffle.
    """
    lines = table(spark, source_dir, "order_lines").select("order_id", "stock_item_id")
    orders = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("stock_item_id")).alias("items"))
    later = orders.select("items", F.posexplode("items").alias("place", "stock_item_a"))
    pairs = later.select("stock_item_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("stock_item_b"))
    pairs = pairs.groupBy("stock_item_a", "stock_item_b").agg(F.count(F.lit(1)).alias("order_count"))
    each = later.groupBy("stock_item_a").agg(F.count(F.lit(1)).alias("a_orders"))
    total = lines.select("order_id").distinct().count()
    lift = F.col("order_count") * F.lit(float(total)) / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return (pairs.join(each, "stock_item_a")
            .join(each.select(F.col("stock_item_a").alias("stock_item_b"), F.col("a_orders").alias("b_orders")), "stock_item_b")
            .select("stock_item_a", "stock_item_b", "order_count", lift.alias("lift")))


STOCK_ITEMS_ORDERED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, stock_item_id FROM order_lines),
n AS (SELECT stock_item_id, count(*) AS orders FROM l GROUP BY 1),
p AS (SELECT a.stock_item_id AS a, b.stock_item_id AS b, count(*) AS order_count
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.stock_item_id < b.stock_item_id GROUP BY 1, 2)
SELECT a, b, order_count, order_count * (SELECT count(DISTINCT order_id) FROM l)::DOUBLE / (x.orders * y.orders) AS lift
FROM p JOIN n x ON x.stock_item_id = a JOIN n y ON y.stock_item_id = b
"""


SHORT_PICKS = """
SELECT s.stock_item_id, s.stock_item_name, count(*) AS short_lines, sum(l.quantity - l.picked_quantity) AS short_quantity,
       CAST(sum((l.quantity - l.picked_quantity) * l.unit_price) AS DECIMAL(38, 2)) AS short_value
FROM order_lines l JOIN stock_items s ON s.stock_item_id = l.stock_item_id
GROUP BY s.stock_item_id, s.stock_item_name
"""


def sql_over_loaded_tables(spark: SparkSession, source_dir: str, query: str = SHORT_PICKS,
                           condition: str = "picked_quantity < quantity") -> DataFrame:
    """An analyst's ``query`` over loaded tables, with a ``condition`` on the order lines.

    As it stands, it lists the stock items that were picked short.
    """
    lake = fresh_lake(spark)
    loaded = {"order_lines": "Sales", "stock_items": "Warehouse"}
    for name, schema in loaded.items():
        lake.write(schema, name, table(spark, source_dir, name))
    return lake.query(query, loaded, {"order_lines": condition})


SQL_OVER_LOADED_TABLES_SQL = """
WITH short AS (SELECT stock_item_id, quantity - picked_quantity AS missing, unit_price FROM order_lines WHERE picked_quantity < quantity)
SELECT stock_item_id, any_value(stock_item_name) AS stock_item_name, count(*) AS short_lines,
       sum(missing)::BIGINT AS short_quantity, sum(missing * unit_price)::DECIMAL(38, 2) AS short_value
FROM short JOIN (SELECT stock_item_id, stock_item_name FROM stock_items) USING (stock_item_id) GROUP BY stock_item_id
"""
