"""Bronze -> silver -> gold: customers with their recent invoices, then weekly invoice counts.

The gold table is saved, then published through views that read the saved table, so
every reader sees the same rows and the same run-date stamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.functions.dates import iso_week, iso_week_year
from lakeloom.lake import Lake
from lakeloom.operators.running import running_totals
from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake

MART_SCHEMA = "marts"
SILVER_TABLE = "silver_customer_invoice"
GOLD_TABLE = "gold_customer_invoiceweek"
CUTOFF = "2016-04-30"
STAMP_PATTERN = "yyyy/MM/dd"


def customer_invoices(customers: DataFrame, invoices: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Customers paired with their invoices dated strictly after ``cutoff``.

    The date filter runs at the invoice scan. Customer 1 holds about a tenth of all
    invoices: Spark broadcasts the customers while they are small, and beyond that adaptive
    execution splits the hot customer's partition.
    """
    recent = (invoices.where(F.col("invoice_date") > F.lit(cutoff).cast("date"))
              .select("customer_id", "invoice_date", "invoice_id"))
    names = customers.select("customer_id", "customer_name")
    return recent.join(names, "customer_id").select("customer_id", "customer_name", "invoice_date", "invoice_id")


def weekly_counts(silver: DataFrame, by_year: bool = False, run_date=None) -> DataFrame:
    """Invoices per customer and ISO week (with the ISO week-year when ``by_year``).

    ``last_update_time`` is the run day as ``yyyy/MM/dd``, one value for all rows.
    """
    weeks = {"invoice_week": iso_week("invoice_date")}
    if by_year:
        weeks = {"invoice_week_year": iso_week_year("invoice_date"), **weeks}
    run_day = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    per_week = silver.withColumns(weeks).groupBy("customer_id", *weeks)
    return per_week.agg(
        F.count("invoice_id").alias("invoice_count"),
        F.date_format(F.first(run_day), STAMP_PATTERN).alias("last_update_time"),
    )


def save_silver(lake: Lake, customers: DataFrame, invoices: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Save the silver table, replacing any earlier version, and return it as saved."""
    lake.write(MART_SCHEMA, SILVER_TABLE, customer_invoices(customers, invoices, cutoff))
    return lake.read(MART_SCHEMA, SILVER_TABLE)


def save_gold(lake: Lake, silver: DataFrame, by_year: bool = False, run_date=None) -> DataFrame:
    """Save the gold table, replacing the old one and its columns, and return it as saved."""
    lake.write(MART_SCHEMA, GOLD_TABLE, weekly_counts(silver, by_year, run_date))
    return lake.read(MART_SCHEMA, GOLD_TABLE)


def _silver(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    return save_silver(lake, table(spark, source_dir, "customer_accounts"), table(spark, source_dir, "invoice_headers"))


def silver_customer_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver layer: customers with their invoices after the cut-off, saved as a table."""
    return _silver(spark, source_dir, fresh_lake(spark))


SILVER_CUSTOMER_INVOICE_SQL = """
SELECT c.customer_id, c.customer_name, i.invoice_date, i.invoice_id
FROM invoice_headers i JOIN customer_accounts c ON c.customer_id = i.customer_id
WHERE i.invoice_date > DATE '2016-04-30'
"""


def gold_customer_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold layer: invoices per customer and week number, saved and exposed as a view."""
    lake = fresh_lake(spark)
    save_gold(lake, _silver(spark, source_dir, lake))
    view = lake.session_view(f"{lake.namespace(MART_SCHEMA)}_gold_week", MART_SCHEMA, GOLD_TABLE)
    # Files do not keep the order they were written in; the reader gets it back here.
    return view.orderBy("customer_id", "invoice_week")


GOLD_CUSTOMER_WEEK_SQL = """
SELECT i.customer_id, weekofyear(i.invoice_date)::INT AS invoice_week, count(*) AS invoice_count,
       strftime(current_date, '%Y/%m/%d') AS last_update_time
FROM invoice_headers i JOIN customer_accounts c ON c.customer_id = i.customer_id
WHERE i.invoice_date > DATE '2016-04-30'
GROUP BY 1, 2 ORDER BY 1, 2
"""


def gold_customer_week_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold counts keyed by ISO week-year and week, so weeks of different years stay apart."""
    lake = fresh_lake(spark)
    gold = save_gold(lake, _silver(spark, source_dir, lake), by_year=True)
    return gold.orderBy("customer_id", "invoice_week_year", "invoice_week")


GOLD_CUSTOMER_WEEK_BY_YEAR_SQL = """
SELECT i.customer_id, yearweek(i.invoice_date) // 100 AS invoice_week_year, weekofyear(i.invoice_date)::INT AS invoice_week,
       count(*) AS invoice_count, strftime(current_date, '%Y/%m/%d') AS last_update_time
FROM invoice_headers i JOIN customer_accounts c ON c.customer_id = i.customer_id
WHERE i.invoice_date > DATE '2016-04-30'
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def publish_views(lake: Lake, schema: str = MART_SCHEMA, table_name: str = GOLD_TABLE) -> DataFrame:
    """Publish the saved gold table: a session view, a catalog view and a refreshed stored copy.

    Returns what the catalog view reads: the saved rows, stamp included.
    """
    lake.session_view(f"{lake.namespace(schema)}_{table_name}_session", schema, table_name)
    lake.refresh_copy(f"{table_name}_copy", schema, table_name)
    return lake.catalog_view(f"{table_name}_view", schema, table_name)


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved gold table published through a session view, a catalog view and a stored copy."""
    lake = fresh_lake(spark)
    save_gold(lake, _silver(spark, source_dir, lake))
    return publish_views(lake)


def replace_gold_with_new_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the saved gold table with a result that has an extra column; read it back."""
    lake = fresh_lake(spark)
    silver = _silver(spark, source_dir, lake)
    save_gold(lake, silver)
    return save_gold(lake, silver, by_year=True)


def line_amounts() -> tuple[Column, Column]:
    """An order line's net amount and tax.

    Rounding the product of amount and percentage to a whole number rounds the tax to cents exactly.
    """
    net = F.col("quantity") * F.col("unit_price")
    return net.cast("decimal(38,2)"), (F.round(net * F.col("tax_rate"), 0) / 100).cast("decimal(38,2)")


def sales_lines(invoices: DataFrame, lines: DataFrame, customers: DataFrame, staff: DataFrame, items: DataFrame) -> DataFrame:
    """Every line of an invoiced order with names and amounts; credit notes are left out."""
    sold = invoices.where(~F.col("is_credit_note")).select(
        "invoice_id", "order_id", "invoice_date", "customer_id", "bill_to_customer_id", "salesperson_person_id")
    lines = lines.select("order_line_id", "order_id", "stock_item_id", "quantity", "unit_price", "tax_rate")
    people = staff.select(F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name"))
    net, tax = line_amounts()
    return (sold.join(lines, "order_id")
            .join(items.select("stock_item_id", "stock_item_name"), "stock_item_id", "left")
            .join(people, "salesperson_person_id", "left")
            .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("invoice_id", "order_line_id", "invoice_date", "customer_id", "customer_name", "bill_to_customer_id",
                    "salesperson_person_id", "salesperson_name", "stock_item_id", "stock_item_name", "quantity", "unit_price",
                    net.alias("net_amount"), tax.alias("tax_amount")))


def gold_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold layer: invoiced order lines ready for sales reports, saved as a table."""
    lake = fresh_lake(spark)
    names = ("invoice_headers", "order_lines", "customer_accounts", "staff", "stock_items")
    lake.write(MART_SCHEMA, "gold_sales_lines", sales_lines(*(table(spark, source_dir, name) for name in names)))
    return lake.read(MART_SCHEMA, "gold_sales_lines")


GOLD_SALES_LINES_SQL = """
SELECT i.invoice_id, l.order_line_id, i.invoice_date, i.customer_id, c.customer_name, i.bill_to_customer_id,
       i.salesperson_person_id, p.full_name AS salesperson_name, l.stock_item_id, s.stock_item_name, l.quantity, l.unit_price,
       l.quantity * l.unit_price AS net_amount,
       round(l.quantity * l.unit_price * l.tax_rate, 0)::DECIMAL(34, 0) * 0.01 AS tax_amount
FROM invoice_headers i JOIN order_lines l ON l.order_id = i.order_id
LEFT JOIN customer_accounts c ON c.customer_id = i.customer_id
LEFT JOIN staff p ON p.person_id = i.salesperson_person_id LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE NOT i.is_credit_note
"""


def account_sales_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice with its amount and what its account has been billed up to it; credit notes are left out.

    Lines are added up per order before they meet the invoices.
    """
    lake = fresh_lake(spark)
    parts = [F.coalesce(F.sum(amount), F.lit(0)) for amount in line_amounts()]
    amounts = table(spark, source_dir, "order_lines").groupBy("order_id").agg((parts[0] + parts[1]).alias("amount"))
    invoices = table(spark, source_dir, "invoice_headers").where(~F.col("is_credit_note")).join(amounts, "order_id", "left").select(
        "invoice_id", "bill_to_customer_id", "invoice_date", F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))
    found = running_totals(invoices, ["bill_to_customer_id"], ["invoice_date", "invoice_id"], "amount",
                           lambda df: ingest.stage(lake, MART_SCHEMA, "account_sales", df))
    return found.select("invoice_id", "bill_to_customer_id", "invoice_date", F.col("place").cast("long").alias("entry_no"), "amount",
                        F.col("total").cast("decimal(38,2)").alias("sales_to_date"))


ACCOUNT_SALES_TO_DATE_SQL = f"""
WITH s AS (SELECT invoice_id, sum(coalesce(net_amount, 0) + coalesce(tax_amount, 0)) AS amount FROM ({GOLD_SALES_LINES_SQL}) GROUP BY invoice_id),
i AS (SELECT invoice_id, bill_to_customer_id, invoice_date, coalesce(amount, 0)::DECIMAL(38, 2) AS amount
      FROM invoice_headers LEFT JOIN s USING (invoice_id) WHERE NOT is_credit_note)
SELECT invoice_id, bill_to_customer_id, invoice_date, row_number() OVER w AS entry_no, amount, sum(amount) OVER w AS sales_to_date
FROM i WINDOW w AS (PARTITION BY bill_to_customer_id ORDER BY invoice_date, invoice_id ROWS UNBOUNDED PRECEDING)
"""
