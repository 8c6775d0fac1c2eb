"""De-duplication and aggregation over orders and order lines.

Built-in aggregates run as a partial aggregate on each task and a final one after the
shuffle, so a hot salesperson or customer is reduced where its rows are before anything
moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.dedup import count_distinct_rows, first_per_key
from lakeloom.operators.profile import summary_stats
from lakeloom.operators.reduce import MEAN, reduce_groups
from lakeloom.plans.inputs import table


def _orders(spark, source_dir):
    return table(spark, source_dir, "order_headers")


def distinct_salesperson_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (salesperson, comment) pair once; NULL comments are one value."""
    return _orders(spark, source_dir).select("salesperson_person_id", "comments").dropDuplicates()


DISTINCT_SALESPERSON_COMMENTS_SQL = """
SELECT DISTINCT salesperson_person_id, comments FROM order_headers
"""


def count_distinct_salesperson_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct (salesperson, comment) pairs there are, a missing comment counting once."""
    pairs = _orders(spark, source_dir).select("salesperson_person_id", "comments")
    return count_distinct_rows(pairs).withColumnRenamed("distinct_rows", "distinct_pairs")


COUNT_DISTINCT_SALESPERSON_COMMENTS_SQL = """
SELECT count(*) AS distinct_pairs FROM (SELECT DISTINCT salesperson_person_id, comments FROM order_headers)
"""


def first_order_per_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One order per distinct comment text: the one with the lowest order id."""
    orders = (_orders(spark, source_dir).where(F.col("comments").isNotNull())
              .select("comments", "order_id", "customer_id", "order_date"))
    return first_per_key(orders, ["comments"], "order_id")


FIRST_ORDER_PER_COMMENT_SQL = """
SELECT comments, min(order_id) AS order_id, arg_min(customer_id, order_id) AS customer_id,
       arg_min(order_date, order_id) AS order_date
FROM order_headers WHERE comments IS NOT NULL GROUP BY comments
"""


def orders_per_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders per salesperson."""
    return _orders(spark, source_dir).groupBy("salesperson_person_id").count()


ORDERS_PER_SALESPERSON_SQL = """
SELECT salesperson_person_id, count(*) AS count FROM order_headers GROUP BY salesperson_person_id
"""


def salesperson_orders_and_first_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per salesperson: order count (of non-NULL ids) and first order date, busiest first."""
    return (_orders(spark, source_dir).groupBy("salesperson_person_id")
            .agg(F.count("salesperson_person_id").alias("order_count"),
                 F.min("order_date").alias("first_order_date"))
            .orderBy(F.desc("order_count"), "salesperson_person_id"))


SALESPERSON_ORDERS_AND_FIRST_DATE_SQL = """
SELECT salesperson_person_id, count(salesperson_person_id) AS order_count, min(order_date) AS first_order_date
FROM order_headers GROUP BY salesperson_person_id
"""


def orders_per_salesperson_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per (salesperson, customer) pair, largest first."""
    return (_orders(spark, source_dir).groupBy("salesperson_person_id", "customer_id").count()
            .orderBy(F.desc("count"), "salesperson_person_id", "customer_id"))


ORDERS_PER_SALESPERSON_CUSTOMER_SQL = """
SELECT salesperson_person_id, customer_id, count(*) AS count FROM order_headers
GROUP BY salesperson_person_id, customer_id
"""


def busy_salespeople(spark: SparkSession, source_dir: str, threshold: int = 7300) -> DataFrame:
    """Salespeople with more than ``threshold`` orders."""
    return (_orders(spark, source_dir).groupBy("salesperson_person_id").count()
            .where(F.col("count") > threshold))


BUSY_SALESPEOPLE_SQL = """
SELECT salesperson_person_id, count(*) AS count FROM order_headers
GROUP BY salesperson_person_id HAVING count(*) > 7300
"""


def order_ids_per_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each salesperson's order ids gathered into one ascending list (duplicates kept).

    The list is the result itself, so it is as long as the group; the ids are gathered
    with a partial aggregate per task before the shuffle.
    """
    return (_orders(spark, source_dir).groupBy("salesperson_person_id")
            .agg(F.sort_array(F.collect_list("order_id")).alias("order_ids")))


ORDER_IDS_PER_SALESPERSON_SQL = """
SELECT salesperson_person_id, list_sort(list(order_id) FILTER (WHERE order_id IS NOT NULL)) AS order_ids
FROM order_headers GROUP BY salesperson_person_id
"""


def mean_order_id_per_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Custom reduction per salesperson: the mean of the group's order ids.

    Runs the reduction as vectorised partial states per Arrow batch, merged per group, so
    no group is ever collected whole.
    """
    orders = _orders(spark, source_dir).select("salesperson_person_id", "order_id")
    return reduce_groups(orders, ["salesperson_person_id"], "order_id", MEAN, "average_order_id")


MEAN_ORDER_ID_PER_SALESPERSON_SQL = """
SELECT salesperson_person_id, avg(order_id)::DOUBLE AS average_order_id FROM order_headers
GROUP BY salesperson_person_id
"""


def latest_order_edit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest edit time over all orders (NULL when there is none)."""
    return _orders(spark, source_dir).agg(F.max("last_edited_when").alias("max_last_edited_when"))


LATEST_ORDER_EDIT_SQL = """
SELECT max(last_edited_when) AS max_last_edited_when FROM order_headers
"""


def order_line_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of quantity, picked quantity and unit price, one row per statistic."""
    lines = table(spark, source_dir, "order_lines")
    return summary_stats(lines, ["quantity", "picked_quantity", "unit_price"])
