"""Delivery records that drivers return with an invoice, as a table of stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake


def parsed_deliveries(invoices: DataFrame) -> DataFrame:
    """Per invoice with delivery data: the parsed record and its ``stops``, NULL if unreadable."""
    records = invoices.where("returned_delivery_data is not null").select(
        "invoice_id", "returned_delivery_data", F.try_parse_json("returned_delivery_data").alias("record"))
    return records.withColumn("stops", F.try_variant_get("record", "$.stops", "array<variant>"))


def delivery_stops(deliveries: DataFrame) -> DataFrame:
    """One row for each stop of ``deliveries``, in the order of the record."""
    stops = deliveries.select("invoice_id", "record", F.posexplode("stops").alias("place", "stop"))

    def of(source: str, path: str, kind: str):
        return F.try_variant_get(source, f"$.{path}", kind)

    return stops.select(
        "invoice_id", (F.col("place") + 1).alias("stop_no"), of("record", "trip", "string").alias("trip"),
        of("stop", "kind", "string").alias("kind"),
        of("stop", "at", "string").try_cast("timestamp_ntz").alias("stopped_at"),
        of("stop", "driver", "bigint").alias("driver_person_id"), of("stop", "geo[0]", "double").alias("latitude"),
        of("stop", "geo[1]", "double").alias("longitude"), of("record", "signed_by", "string").alias("signed_by"))


def invoice_delivery_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery stops of all invoices; unreadable records go to a quarantine table."""
    lake = fresh_lake(spark)
    deliveries = parsed_deliveries(table(spark, source_dir, "invoice_headers").select("invoice_id", "returned_delivery_data"))
    lake.write("Sales", "delivery_quarantine", deliveries.where("stops is null").select("invoice_id", "returned_delivery_data"))
    return delivery_stops(deliveries)


INVOICE_DELIVERY_STOPS_SQL = """
WITH d AS (SELECT invoice_id, returned_delivery_data::JSON AS record FROM invoice_headers WHERE json_valid(returned_delivery_data)),
l AS (SELECT *, json_extract(record, '$.stops[*]') AS stops FROM d),
s AS (SELECT invoice_id, record, unnest(stops) AS stop, generate_subscripts(stops, 1) AS stop_no FROM l)
SELECT invoice_id, stop_no, record->>'trip' AS trip, stop->>'kind' AS kind, (stop->>'at')::TIMESTAMP AS stopped_at,
       (stop->>'driver')::BIGINT AS driver_person_id, (stop->>'$.geo[0]')::DOUBLE AS latitude,
       (stop->>'$.geo[1]')::DOUBLE AS longitude, record->>'signed_by' AS signed_by
FROM s
"""
