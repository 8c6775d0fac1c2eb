"""Apply landed order changes to the lake copy continuously, in any batch split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.ingest import stage
from lakeloom.lake import Lake
from lakeloom.operators.merge import distinct_per_key, latest_per_key
from lakeloom.sources.files import stream_files

VERSION_COLUMN = "_batch_version"


def versioned_target(lake: Lake, schema: str, table: str, base: DataFrame) -> None:
    """Seed the streaming target: the base rows with version 0 (older than any batch)."""
    lake.create_namespace(schema)
    lake.write(schema, table, base.withColumn(VERSION_COLUMN, F.lit(0).cast("long")))


def newer_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], batch_column: str,
               drop_columns: Sequence[str] = ()) -> DataFrame:
    """What a micro-batch changes: per key the row of its highest batch, unless the target
    already holds a row from a later batch. Applying the same rows twice, or batches out
    of order, gives the same table."""
    keys = list(keys)
    landed = distinct_per_key(batch, [batch_column, *keys])
    latest = (latest_per_key(landed, keys, batch_column)
              .withColumn(VERSION_COLUMN, F.col(batch_column).cast("long"))
              .drop(batch_column, *drop_columns)
              .select(*target.columns))
    current = target.select(*keys, F.col(VERSION_COLUMN).alias("_current"))
    return (latest.join(current, keys, "left")
            .where(F.col("_current").isNull() | (F.col(VERSION_COLUMN) >= F.col("_current")))
            .drop("_current"))


def stream_changes_to_lake(spark: SparkSession, changes_dir: str, file_glob: str, lake: Lake, schema: str,
                           table: str, keys: Sequence[str], batch_column: str, checkpoint: str,
                           drop_columns: Sequence[str] = (), max_files_per_trigger: int | None = None) -> None:
    """Run the change stream until every landed file is applied (``availableNow``).

    The file source's offsets in ``checkpoint`` record which files were applied, so a
    restart continues with the next ones.
    """
    stream = stream_files(spark, changes_dir, file_glob, max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        # Read twice below, and the lake table that it is compared with then changes.
        newer = stage(lake, schema, table, newer_rows(lake.read(schema, table), batch, keys, batch_column, drop_columns))
        lake.upsert(schema, table, newer, keys)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
