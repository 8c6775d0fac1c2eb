"""Upserts by key range, deletion of old versions, comparison of lake and source, and ad-hoc SQL."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeloom.lake import Lake
from lakeloom.operators.merge import DuplicateKeyError
from lakeloom.plans import changes, deliveries
from lakeloom.plans.workspace import fresh_lake
from tests.conftest import assert_same_rows, data_dir, duck

SF = "sf0.001"


def test_upserted_copy_ends_as_the_current_orders(spark):
    lake, _ = changes.upserted_copy(spark, data_dir(SF))
    assert_same_rows(lake.read("Sales", "order_headers"), duck(SF), changes.RECONSTRUCT_CURRENT_ORDERS_SQL)


def test_runs_are_upserted_from_one_pass_over_the_landed_rows(spark, tmp_path, monkeypatch):
    passes, distinct = [], changes.distinct_per_key
    monkeypatch.setattr(changes, "distinct_per_key", lambda rows, keys: passes.append(keys) or distinct(rows, keys))
    order = "order_id long, order_date string, comments string"

    def save(name, rows, kind):
        spark.createDataFrame(rows, kind).withColumn("order_date", F.col("order_date").cast("date")).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")

    save("order_headers", [(1, "2016-01-05", "a"), (2, "2016-01-06", "b")], order)
    # Landed twice, without an id, moved to another month, and without a date.
    save("order_changes", [(1, "x", 1, "2016-01-05", "A"), (1, "y", 1, "2016-01-05", "A"), (1, "x", None, "2016-02-01", "n"),
                           (2, "x", 1, "2016-02-07", "A"), (2, "x", 3, None, "c")], f"extract_run int, extracted_at string, {order}")
    lake, report = changes.upserted_copy(spark, str(tmp_path))
    assert sorted((r[0], str(r[1]), *r[2:]) for r in report.collect()) == [
        (1, "2016-01-01", 0, 1, 0), (1, "2016-02-01", 1, 0, 0), (2, "2016-01-01", 0, 0, 1), (2, "2016-02-01", 0, 1, 0)]
    held = {(r.order_id, str(r.order_date), r.comments) for r in lake.read("Sales", "order_headers").collect()}
    assert held == {(1, "2016-02-07", "A"), (2, "2016-01-06", "b"), (3, "None", "c"), (None, "2016-02-01", "n")}
    assert len(passes) == 1

    save("order_changes", [], f"extract_run int, extracted_at string, {order}")
    assert changes.upserted_copy(spark, str(tmp_path))[1].count() == 0
    save("order_changes", [(1, "x", 1, None, "A"), (1, "x", 1, None, "B")], f"extract_run int, extracted_at string, {order}")
    with pytest.raises(DuplicateKeyError):
        changes.upserted_copy(spark, str(tmp_path))


def test_old_versions_are_deleted_but_not_those_of_others(spark):
    lake = fresh_lake(spark)
    other = Lake(spark, lake.root, namespace_prefix=lake.prefix + "other_")
    other.write("Sales", "notes", spark.range(1))
    for n in (2, 3, 4):
        lake.write("Sales", "notes", spark.range(n))
    with pytest.raises(Exception, match="made up"):  # leaves an unfinished version
        lake.write("Sales", "notes", spark.range(1).selectExpr("raise_error('made up') as id"))
    assert len(lake.delete_old_versions("Sales", "notes")) == 2
    assert len(glob.glob(f"{lake.table_dir('Sales', 'notes').replace('file:', '')}/v*")) == 3
    assert len(lake.delete_old_versions("Sales", "notes")) == 2 and lake.read("Sales", "notes").count() == 4


def test_two_versions_remain_after_the_replay(spark):
    found = sorted(changes.retire_old_lake_versions(spark, data_dir(SF)).collect())
    loaded = changes.incremental_load_orders(spark, data_dir(SF))
    assert [r.version_age for r in found] == [0, 1] and found[0].row_count == loaded.count() >= found[1].row_count


def test_differences_by_column(spark):
    kind = "id long, a string, b long"
    held = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "x", None), (5, "x", 5)], kind)
    wanted = spark.createDataFrame([(1, "X", 3), (2, "", 2), (3, "x", None), (4, None, None)], kind)
    assert sorted(map(tuple, changes.row_differences(held, wanted, "id").collect())) == [
        (1, "different", ["a", "b"]), (2, "different", ["a"]), (4, "missing", [])]


def test_drift_names_every_order_that_differs(spark):
    folder = data_dir(SF)
    found = {r.order_id for r in changes.lake_source_drift(spark, folder).collect()}
    source, lake = changes.reconstruct_current_orders(spark, folder), changes.incremental_load_orders(spark, folder)
    assert found == {r.order_id for r in source.exceptAll(lake).collect()}


def test_unreadable_delivery_records_give_no_stops(spark):
    # Delivery records made up for this test, most of them damaged.
    texts = [None, "", "{", "[1]", '{"trip": "a"}', '{"stops": null}', '{"stops": {}}', '{"stops": []}',
             '{"stops": [{"at": "2016-03-13T02:30:00.000001", "geo": [1.5, null], "driver": 7, "more": 1}, {}], "trip": "t"}']
    invoices = spark.createDataFrame(list(enumerate(texts)), "invoice_id long, returned_delivery_data string")
    parsed = deliveries.parsed_deliveries(invoices)
    assert {r.invoice_id for r in parsed.where("stops is null").collect()} == {1, 2, 3, 4, 5, 6}
    first, second = sorted(deliveries.delivery_stops(parsed).collect(), key=lambda r: r.stop_no)
    assert (first.trip, str(first.stopped_at), first.driver_person_id, first.latitude, first.longitude) == (
        "t", "2016-03-13 02:30:00.000001", 7, 1.5, None)
    assert (second.stop_no, second.trip, second.kind, second.stopped_at) == (2, "t", None, None)


def test_query_texts_over_loaded_tables(spark):
    lake = fresh_lake(spark)
    lake.write("Sales", "notes", spark.range(10))
    text = "select COUNT(*)  as n from Notes where ID > 3"
    assert lake.query(text, {"notes": "Sales"}, {"notes": "id  < 8"}).first().n == 4
    assert not spark.catalog.tableExists("notes")
    for wrong in ("select * from nowhere", "select colour from notes"):
        with pytest.raises(AnalysisException):
            lake.query(wrong, {"notes": "Sales"})
