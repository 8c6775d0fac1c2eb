"""Lake tables kept current by what changed: counts, full reloads and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.operators.merge import distinct_per_key
from lakeloom.plans.changes import ORDERS, RUN, SCHEMA, VERSIONS_SQL, current_orders
from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake
from lakeloom.upkeep import MaintainedCounts


def gold_picked_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders picked per worker and day, kept current run by run from the changed orders alone."""
    lake, changes = fresh_lake(spark), table(spark, source_dir, "order_changes")
    lake.write(SCHEMA, ORDERS, table(spark, source_dir, ORDERS))
    gold = MaintainedCounts(
        lake, SCHEMA, ORDERS, ["order_id"], "gold_picked_orders",
        {"picked_by_person_id": F.col("picked_by_person_id"), "picking_date": F.col("picking_completed_when").cast("date")},
        F.col("picking_completed_when").isNotNull())
    gold.start()
    for run in sorted(r[0] for r in changes.select(RUN).distinct().collect()):
        gold.apply(distinct_per_key(changes.where(F.col(RUN) == run).drop(RUN, "extracted_at"), ["order_id"]), run)
    return gold.rows().select("picked_by_person_id", "picking_date", F.col("row_count").alias("order_count"),
                              F.col("last_changed").alias("last_changed_run"))


GOLD_PICKED_ORDERS_SQL = VERSIONS_SQL + """,
e AS (SELECT run, o.picked_by_person_id AS person, o.picking_completed_when::DATE AS day, 1 AS n FROM p
  UNION ALL SELECT run, old.picked_by_person_id, old.picking_completed_when::DATE, -1 FROM p WHERE old IS NOT NULL),
r AS (SELECT run, person, day, sum(n) AS n FROM e WHERE day IS NOT NULL GROUP BY ALL HAVING sum(n) <> 0)
SELECT person, day, sum(n)::BIGINT AS order_count, max(run) FILTER (WHERE run > 0) AS last_changed_run
FROM r GROUP BY person, day HAVING sum(n) > 0
"""


def refresh_changed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a full reload of the customers changes in the lake; only these rows are compared one by one and written."""
    lake = fresh_lake(spark)
    lake.write(SCHEMA, "customer_accounts", table(spark, source_dir, "customer_accounts"))
    changes = ingest.refresh_differences(lake, SCHEMA, "customer_accounts", table(spark, source_dir, "customer_reload"), "customer_id")
    return changes.select("customer_id", "change", "changed_columns")


REFRESH_CHANGED_CUSTOMERS_SQL = """
WITH v AS (SELECT coalesce(n.customer_id, o.customer_id) AS customer_id, n.customer_id AS new_id, o.customer_id AS old_id, list_filter([
  CASE WHEN n.account_opened_date IS DISTINCT FROM o.account_opened_date THEN 'account_opened_date' END,
  CASE WHEN n.bill_to_customer_id IS DISTINCT FROM o.bill_to_customer_id THEN 'bill_to_customer_id' END,
  CASE WHEN n.buying_group_id IS DISTINCT FROM o.buying_group_id THEN 'buying_group_id' END,
  CASE WHEN n.credit_limit IS DISTINCT FROM o.credit_limit THEN 'credit_limit' END,
  CASE WHEN n.customer_category_id IS DISTINCT FROM o.customer_category_id THEN 'customer_category_id' END,
  CASE WHEN n.customer_name IS DISTINCT FROM o.customer_name THEN 'customer_name' END,
  CASE WHEN n.delivery_city_id IS DISTINCT FROM o.delivery_city_id THEN 'delivery_city_id' END,
  CASE WHEN n.delivery_method_id IS DISTINCT FROM o.delivery_method_id THEN 'delivery_method_id' END,
  CASE WHEN n.delivery_postal_code IS DISTINCT FROM o.delivery_postal_code THEN 'delivery_postal_code' END,
  CASE WHEN n.is_on_credit_hold IS DISTINCT FROM o.is_on_credit_hold THEN 'is_on_credit_hold' END,
  CASE WHEN n.is_statement_sent IS DISTINCT FROM o.is_statement_sent THEN 'is_statement_sent' END,
  CASE WHEN n.payment_days IS DISTINCT FROM o.payment_days THEN 'payment_days' END,
  CASE WHEN n.phone_number IS DISTINCT FROM o.phone_number THEN 'phone_number' END,
  CASE WHEN n.primary_contact_person_id IS DISTINCT FROM o.primary_contact_person_id THEN 'primary_contact_person_id' END,
  CASE WHEN n.standard_discount_percentage IS DISTINCT FROM o.standard_discount_percentage THEN 'standard_discount_percentage' END,
  CASE WHEN n.valid_from IS DISTINCT FROM o.valid_from THEN 'valid_from' END,
  CASE WHEN n.valid_to IS DISTINCT FROM o.valid_to THEN 'valid_to' END,
  CASE WHEN n.website_url IS DISTINCT FROM o.website_url THEN 'website_url' END
  ], lambda name: name IS NOT NULL) AS names
  FROM customer_reload n FULL OUTER JOIN customer_accounts o ON o.customer_id = n.customer_id)
SELECT customer_id, CASE WHEN old_id IS NULL THEN 'inserted' WHEN new_id IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       CASE WHEN old_id IS NULL OR new_id IS NULL THEN [] ELSE names END AS changed_columns
FROM v WHERE len(names) > 0
"""


def remove_deleted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake's orders that the source no longer lists, removed from the lake with their lines."""
    lake = fresh_lake(spark)
    lake.write(SCHEMA, ORDERS, current_orders(table(spark, source_dir, ORDERS), table(spark, source_dir, "order_changes")))
    lake.write(SCHEMA, "order_lines", table(spark, source_dir, "order_lines"))
    return remove_unlisted(lake, table(spark, source_dir, "source_order_keys"))


def remove_unlisted(lake, listed: DataFrame) -> DataFrame:
    """Delete the orders whose id isn't ``listed``, lines first, so that a job that stopped in between finds them again."""
    orders, lines = lake.read(SCHEMA, ORDERS), lake.read(SCHEMA, "order_lines")
    gone = ingest.stage(lake, SCHEMA, ORDERS, orders.join(listed.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date"))
    line_ids = ingest.stage(lake, SCHEMA, "order_lines", lines.join(gone, "order_id", "left_semi").select("order_line_id", "order_id"))
    for name, key, ids in (("order_lines", "order_line_id", line_ids), (ORDERS, "order_id", gone)):
        if not ids.isEmpty():
            lake.upsert(SCHEMA, name, lake.read(SCHEMA, name).limit(0), [key], deleted=ids)
    counts = line_ids.groupBy("order_id").agg(F.count("*").alias("removed_lines"))
    return gone.join(counts, "order_id", "left").fillna(0, ["removed_lines"])


REMOVE_DELETED_ORDERS_SQL = """
WITH lake AS (
  SELECT order_id, customer_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extract_run DESC) AS n FROM (
      SELECT order_id, customer_id, order_date, 0 AS extract_run FROM order_headers
      UNION ALL SELECT order_id, customer_id, order_date, extract_run FROM order_changes))
  WHERE n = 1)
SELECT *, (SELECT count(*) FROM order_lines l WHERE l.order_id = lake.order_id) AS removed_lines
FROM lake WHERE order_id NOT IN (SELECT order_id FROM source_order_keys)
"""
