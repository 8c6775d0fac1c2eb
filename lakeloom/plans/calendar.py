"""Date parts, date arithmetic, timestamp text, sorting and sampling of orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import canonical_text, format_ts, iso_week, parse_canonical, parse_date
from lakeloom.operators.sampling import sample_rows
from lakeloom.plans.inputs import table


def _orders(spark, source_dir):
    return table(spark, source_dir, "order_headers")


def _in_years(first_year: int, last_year: int):
    """Dated in the year range; a plain comparison of the date, which the file scan can apply."""
    return (F.col("order_date") >= dt.date(first_year, 1, 1)) & (F.col("order_date") < dt.date(last_year + 1, 1, 1))


def orders_2014_2015_by_year(spark: SparkSession, source_dir: str, first_year: int = 2014,
                             last_year: int = 2015) -> DataFrame:
    """Orders dated in the year range with their year, month and day, by year ascending."""
    return (_orders(spark, source_dir)
            .where(_in_years(first_year, last_year))
            .select("order_id", "customer_id", "order_date",
                    F.year("order_date").alias("order_year"),
                    F.month("order_date").alias("order_month"),
                    F.dayofmonth("order_date").alias("order_day"))
            .orderBy("order_year", "order_id"))


ORDERS_2014_2015_BY_YEAR_SQL = """
SELECT order_id, customer_id, order_date, year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month, day(order_date)::INT AS order_day
FROM order_headers WHERE year(order_date) BETWEEN 2014 AND 2015
"""


def top5_orders_latest_year_2014_2015(spark: SparkSession, source_dir: str, k: int = 5,
                                      first_year: int = 2014, last_year: int = 2015) -> DataFrame:
    """The first ``k`` orders of the year range by year descending (a top-k, not a full sort)."""
    return (_orders(spark, source_dir)
            .where(_in_years(first_year, last_year))
            .select("order_id", F.year("order_date").alias("order_year"))
            .orderBy(F.desc("order_year"), "order_id")
            .limit(k))


def order_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month, day and ISO-8601 week of each order date."""
    return _orders(spark, source_dir).select(
        "order_id", "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.dayofmonth("order_date").alias("order_day"),
        iso_week("order_date").alias("order_week"))


ORDER_DATE_PARTS_SQL = """
SELECT order_id, order_date, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       day(order_date)::INT AS order_day, weekofyear(order_date)::INT AS order_week
FROM order_headers
"""


def order_date_shifts(spark: SparkSession, source_dir: str, days: int = 5) -> DataFrame:
    """Each order date shifted ``days`` each way, and signed day distances."""
    return (_orders(spark, source_dir)
            .select("order_id", "order_date", "expected_delivery_date",
                    F.date_add("order_date", days).alias("date_plus_5"),
                    F.date_sub("order_date", days).alias("date_min_5"))
            .select("order_id", "order_date", "date_plus_5", "date_min_5",
                    F.datediff("date_plus_5", "date_min_5").alias("days_between"),
                    F.datediff("expected_delivery_date", "order_date").alias("delivery_days")))


ORDER_DATE_SHIFTS_SQL = """
SELECT order_id, order_date, (order_date + INTERVAL 5 DAY)::DATE AS date_plus_5,
       (order_date - INTERVAL 5 DAY)::DATE AS date_min_5, 10 AS days_between,
       date_diff('day', order_date, expected_delivery_date)::INT AS delivery_days
FROM order_headers
"""


def order_edit_time_text(spark: SparkSession, source_dir: str, render: str = "yyyy/MM/dd hh:mm:ss",
                         parse: str = "yyyy/MM/dd HH:mm:ss") -> DataFrame:
    """Edit time rendered with ``render`` and its date parsed back with ``parse``.

    With the 12-hour ``hh`` and the 24-hour ``HH`` of the defaults the hour may change,
    but the date always survives.
    """
    rendered = _orders(spark, source_dir).select(
        "order_id", "last_edited_when", format_ts("last_edited_when", render).alias("edit_text"))
    return rendered.withColumn("edit_date", parse_date("edit_text", parse))


ORDER_EDIT_TIME_TEXT_SQL = """
SELECT order_id, last_edited_when, strftime(last_edited_when, '%Y/%m/%d %I:%M:%S') AS edit_text,
       CAST(last_edited_when AS DATE) AS edit_date
FROM order_headers
"""


def edit_time_text_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edit time as canonical text (trailing fraction zeros removed) and parsed back exactly."""
    text = _orders(spark, source_dir).select(
        "order_id", "last_edited_when", canonical_text("last_edited_when").alias("edit_string"))
    return text.withColumn("parsed_back", parse_canonical("edit_string"))


def orders_sorted_by_customer_and_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders by customer, then order date (a range-partitioned global sort)."""
    return (_orders(spark, source_dir).select("order_id", "customer_id", "order_date")
            .orderBy("customer_id", "order_date", "order_id"))


ORDERS_SORTED_BY_CUSTOMER_AND_DATE_SQL = """
SELECT order_id, customer_id, order_date FROM order_headers ORDER BY customer_id, order_date, order_id
"""


def newest_order_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders, newest edit first; orders without an edit time last."""
    return (_orders(spark, source_dir)
            .select("order_id", "customer_id", "last_edited_by", "last_edited_when")
            .orderBy(F.desc_nulls_last("last_edited_when"), "order_id"))


NEWEST_ORDER_EDITS_SQL = """
SELECT order_id, customer_id, last_edited_by, last_edited_when FROM order_headers
ORDER BY last_edited_when DESC NULLS LAST, order_id
"""


def sample_orders(spark: SparkSession, source_dir: str, n: int = 5, seed: int | None = None) -> DataFrame:
    """``n`` orders drawn uniformly at random without replacement."""
    orders = _orders(spark, source_dir).select("order_id", "customer_id", "order_date")
    return sample_rows(orders, n, ["order_id"], seed)


def source_preview(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows of the order lines: proof that the source table is reachable."""
    from lakeloom.sources.files import FolderSource

    return (FolderSource(spark, source_dir).preview("order_lines", n)
            .select("order_line_id", "order_id", "stock_item_id", "description"))
