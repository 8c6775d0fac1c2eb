"""Invoice counts per customer and ISO week, kept current while invoices stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import iso_week, iso_week_year
from lakeloom.lake import Lake
from lakeloom.sources.files import stream_files

KEYS = ["customer_id", "invoice_week_year", "invoice_week"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def weekly_counts_stream(invoices: DataFrame) -> DataFrame:
    """Streaming aggregate: one running count per (customer, ISO week-year, ISO week).

    No watermark: a late invoice still counts, and the state holds one small row per
    group, which grows with customers times weeks, not with invoices.
    """
    return (invoices.select("customer_id", iso_week_year("invoice_date").alias("invoice_week_year"),
                            iso_week("invoice_date").alias("invoice_week"))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("invoice_count")))


def run_weekly_counts(spark: SparkSession, source_dir: str, file_glob: str, lake: Lake, schema: str,
                      table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Stream the invoice files into the counts table until all available files are in.

    Each micro-batch emits the groups it changed with their new totals (update mode); the
    batch upserts them into the lake table, which is therefore current after every batch.
    """
    counts = weekly_counts_stream(stream_files(spark, source_dir, file_glob, max_files_per_trigger))
    lake.create_namespace(schema)
    if not lake.has_table(schema, table):
        lake.write(schema, table, spark.createDataFrame(
            [], "customer_id bigint, invoice_week_year int, invoice_week int, invoice_count bigint"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        lake.upsert(schema, table, batch.select(*lake.read(schema, table).columns), KEYS)

    provider = "spark.sql.streaming.stateStore.providerClass"
    own = spark.conf.get(provider, None)
    spark.conf.set(provider, own or ROCKSDB)
    try:
        query = (counts.writeStream.outputMode("update").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:  # a started query has its own copy of the settings
        if not own:
            spark.conf.unset(provider)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
