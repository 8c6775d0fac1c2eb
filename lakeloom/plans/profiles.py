"""What loaded tables hold: profiles, undeclared keys, and exact figures of large groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.lake import Lake
from lakeloom.operators.chunks import ordered_chunks
from lakeloom.operators.keys import find_key
from lakeloom.operators.profile import column_sketches, merge_sketches, profile
from lakeloom.operators.quantiles import ranked_values
from lakeloom.plans.changes import current_orders
from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake

SCHEMA, PROFILES = "Sales", "column_profiles"
PROFILED_TABLES = ("order_headers", "order_lines", "invoice_headers", "customer_accounts")
KEYLESS_TABLES = ("order_changes", "lineitem", "events", "conversations")
CHUNK = 10_000  #: ids in a row


def find_undeclared_keys(spark: SparkSession, source_dir: str, names=KEYLESS_TABLES) -> DataFrame:
    """The smallest key of each table that declares none, by which upserts could keep it current."""
    lake = fresh_lake(spark)
    found = [(name, *find_key(table(spark, source_dir, name), lambda df: ingest.stage(lake, SCHEMA, "rows", df))) for name in names]
    return spark.createDataFrame(found, "table_name string, distinct_rows bigint, key_columns array<string>")


def add_to_profile(lake: Lake, schema: str, table_name: str, rows: DataFrame) -> None:
    """Add newly loaded rows to the schema's stored profile; the rows loaded before aren't read."""
    new = column_sketches(rows, table_name)
    if lake.has_table(schema, PROFILES):
        held = lake.read(schema, PROFILES).where(F.col("table_name") == table_name)
        new = merge_sketches(held.unionByName(new))
        lake.upsert(schema, PROFILES, new, ["table_name", "column_name"])
    else:
        lake.write(schema, PROFILES, new)


def profile_loaded_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of the loaded tables, one row for each column, stored so that later loads can add to it."""
    lake = fresh_lake(spark)
    lake.write(SCHEMA, PROFILES, reduce(DataFrame.unionByName, (column_sketches(table(spark, source_dir, name), name) for name in PROFILED_TABLES)))
    return profile(lake.read(SCHEMA, PROFILES))


def delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries, late ones and exact lead times per delivery method and order year."""
    lake = fresh_lake(spark)
    orders = current_orders(table(spark, source_dir, "order_headers"), table(spark, source_dir, "order_changes"))
    sent = table(spark, source_dir, "invoice_headers").where("not is_credit_note and confirmed_delivery_time is not null")
    seconds = (F.col("confirmed_delivery_time") - F.col("order_date").cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")
    deliveries = sent.select("order_id", "delivery_method_id", "confirmed_delivery_time").join(
        orders.select("order_id", "order_date", "expected_delivery_date"), "order_id").select(
        "delivery_method_id", F.year("order_date").alias("order_year"), (seconds * 1_000_000).cast("long").alias("lead"),
        (F.col("confirmed_delivery_time").cast("date") > F.col("expected_delivery_date")).alias("late"))
    keys = ["delivery_method_id", "order_year"]
    deliveries = ingest.stage(lake, SCHEMA, "deliveries", deliveries)
    late = deliveries.groupBy(*keys).agg(F.count_if("late").alias("late_count"))
    ranked = ranked_values(deliveries, keys, "lead", {"lower": "(n + 1) div 2", "upper": "n div 2 + 1", "p90": "(9 * n + 9) div 10"},
                           lambda df: ingest.stage(lake, SCHEMA, "lead_times", df))
    hours = 3_600_000_000.0
    return ranked.join(late, keys).select(
        *keys, F.col("n").alias("delivery_count"), "late_count", ((F.col("lower") + F.col("upper")) / 2 / hours).alias("median_hours"),
        (F.col("p90") / hours).alias("p90_hours"))


DELIVERY_LEAD_TIMES_SQL = """
WITH o AS (
  SELECT order_id, order_date, expected_delivery_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run DESC) AS n FROM (
      SELECT order_id, order_date, expected_delivery_date, 0 AS run FROM order_headers
      UNION ALL SELECT order_id, order_date, expected_delivery_date, extract_run FROM order_changes))
  WHERE n = 1),
d AS (SELECT delivery_method_id, year(order_date)::INT AS order_year, date_diff('microsecond', order_date::TIMESTAMP, confirmed_delivery_time) AS lead,
             confirmed_delivery_time::DATE > expected_delivery_date AS late
      FROM invoice_headers JOIN o USING (order_id) WHERE NOT is_credit_note AND confirmed_delivery_time IS NOT NULL)
SELECT delivery_method_id, order_year, count(*) AS delivery_count, count(*) FILTER (WHERE late) AS late_count,
       quantile_cont(lead, 0.5) / 3600000000.0 AS median_hours, quantile_disc(lead, 0.9) / 3600000000.0 AS p90_hours
FROM d GROUP BY 1, 2
"""


def order_id_chunks_per_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each salesperson's order ids in rising order, ``CHUNK`` to a row, whatever the number of orders."""
    lake = fresh_lake(spark)
    return ordered_chunks(table(spark, source_dir, "order_headers"), ["salesperson_person_id"], "order_id", CHUNK,
                          lambda df: ingest.stage(lake, SCHEMA, "order_ids", df))


ORDER_ID_CHUNKS_PER_SALESPERSON_SQL = """
SELECT salesperson_person_id, place // 10000 AS chunk, min(place) AS first_place, list(order_id ORDER BY order_id) AS values
FROM (SELECT salesperson_person_id, order_id, row_number() OVER (PARTITION BY salesperson_person_id ORDER BY order_id) - 1 AS place
      FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY 1, 2
"""
