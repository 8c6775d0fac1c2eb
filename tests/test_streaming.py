"""Streaming jobs over several landed files, with a stop and a restart in between."""

import os
import shutil

from pyspark.sql import functions as F

from lakeloom.plans.changes import current_orders
from lakeloom.plans.workspace import fresh_lake
from lakeloom.streaming.changes import stream_changes_to_lake, versioned_target
from lakeloom.streaming.invoices import run_weekly_counts
from tests.conftest import data_dir, rows_of

SF = "sf0.001"


def land_in_parts(spark, table, column, folder, parts):
    """Copy a table into one file per group of ``column`` values, as separate landings."""
    df = spark.read.parquet(f"{data_dir(SF)}/{table}.parquet")
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    groups = [values[i::parts] for i in range(parts)]
    for i, group in enumerate(groups):
        df.where(F.col(column).isin(group)).coalesce(1).write.parquet(f"{folder}/part{i}")
        src = [f for f in os.listdir(f"{folder}/part{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{folder}/part{i}/{src}", f"{folder}/{table}-{i:02d}.parquet")
    return df


def test_change_stream_resumes_and_matches_reconstruction(spark, tmp_path):
    changes = land_in_parts(spark, "order_changes", "extract_run", str(tmp_path / "landing"), 4)
    orders = spark.read.parquet(f"{data_dir(SF)}/order_headers.parquet")
    lake = fresh_lake(spark)
    versioned_target(lake, "Sales", "order_headers", orders)
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):  # the second start finds nothing new and must change nothing
        stream_changes_to_lake(spark, str(tmp_path / "landing"), "order_changes-*.parquet", lake, "Sales",
                               "order_headers", ["order_id"], "extract_run", ckpt,
                               drop_columns=["extracted_at"], max_files_per_trigger=1)
    got = lake.read("Sales", "order_headers").select(*orders.columns)
    exp = current_orders(orders, changes)
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in exp.collect()])


def test_invoice_counts_stream_restarts_without_double_counting(spark, tmp_path):
    invoices = land_in_parts(spark, "invoice_headers", "invoice_id", str(tmp_path / "landing"), 3)
    lake = fresh_lake(spark)
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):
        run_weekly_counts(spark, str(tmp_path / "landing"), "invoice_headers-*.parquet", lake, "Sales",
                          "counts", ckpt, max_files_per_trigger=1)
    got = lake.read("Sales", "counts")
    exp = (invoices.groupBy("customer_id", F.extract(F.lit("YEAROFWEEK"), "invoice_date").cast("int").alias("y"),
                            F.weekofyear("invoice_date").alias("w")).count())
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in exp.collect()])


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    invoices = spark.read.parquet(f"{data_dir(SF)}/invoice_headers.parquet")
    invoices.repartition(3).write.parquet(str(tmp_path / "source/invoice_headers.parquet"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before, lake = spark.conf.get(provider, None), fresh_lake(spark)
    run_weekly_counts(spark, str(tmp_path / "source"), "invoice_headers.parquet", lake, "Sales", "counts", str(tmp_path / "ckpt"))
    assert lake.read("Sales", "counts").agg(F.sum("invoice_count")).first()[0] == invoices.count()
    assert spark.conf.get(provider, None) == before
