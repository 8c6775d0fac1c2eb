"""The loader against a brute-force model, edge cases and restarts."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.lake import DEFAULT_MARK, Lake, LoadState
from lakeloom.operators.merge import upsert
from lakeloom.plans import changes as C
from lakeloom.plans import calendar, loads
from lakeloom.plans.workspace import fresh_lake
from lakeloom.sources.files import FolderSource
from tests.conftest import data_dir, rows_of

SF = "sf0.001"


def model_replay(sf, lookback=None):
    """Run-by-run replay in plain pandas: the expected result of the loader."""
    d = data_dir(sf)
    oh = pd.read_parquet(f"{d}/order_headers.parquet")
    ch = pd.read_parquet(f"{d}/order_changes.parquet")
    lm = pd.read_parquet(f"{d}/load_marks.parquet")
    marks = lm[lm.table_name.str.lower() == "order_headers"].highest_update_timestamp.dropna()
    mark = marks.max() if len(marks) else pd.Timestamp(DEFAULT_MARK)
    lake = {r.order_id: r for r in oh.itertuples(index=False)}
    missed = []
    for run in sorted(ch.extract_run.unique()):
        batch = ch[ch.extract_run == run].drop(columns=["extracted_at"]).drop_duplicates()
        since = mark - lookback if lookback else mark
        take = batch.last_edited_when.notna() & (batch.last_edited_when > since)
        for r in batch[~take].itertuples(index=False):
            missed.append((run, r.order_id, None if pd.isna(r.last_edited_when) else r.last_edited_when, mark,
                           "null_edit_time" if pd.isna(r.last_edited_when) else "not_after_mark"))
        applied = batch[take].drop(columns=["extract_run"])
        if len(applied) == 0:
            continue
        for r in applied.itertuples(index=False):
            lake[r.order_id] = r
        mark = max(x.last_edited_when for x in lake.values() if pd.notna(x.last_edited_when))
    return pd.DataFrame(list(lake.values()), columns=oh.columns), mark, missed


def frame_rows(pdf):
    return rows_of([tuple(None if pd.isna(v) else (v.to_pydatetime() if hasattr(v, "to_pydatetime") else v)
                          for v in r) for r in pdf.itertuples(index=False)])


@pytest.mark.parametrize("lookback", [None, dt.timedelta(days=3)])
def test_replay_matches_model(spark, lookback):
    lake = C.replayed_lake(spark, data_dir(SF), lookback)
    got = lake.read("Sales", "order_headers")
    exp, mark, _ = model_replay(SF, lookback)
    assert rows_of([tuple(r) for r in got.collect()]) == frame_rows(exp)
    state = {r.table_name: r for r in LoadState(lake, "Sales").rows().collect()}
    assert state["order_headers"].highest_update_timestamp == mark.to_pydatetime()
    before = {r.table_name: r for r in spark.read.parquet(f"{data_dir(SF)}/load_marks.parquet").collect()}
    for name, row in before.items():
        if name != "order_headers":
            assert tuple(state[name]) == tuple(row)
    # A rerun skips every batch already in the log and changes nothing.
    ingest.replay_batches(lake, "Sales", "order_headers", spark.read.parquet(f"{data_dir(SF)}/order_changes.parquet"),
                          "extract_run", ["order_id"], lookback=lookback, drop_columns=["extracted_at"])
    assert rows_of([tuple(r) for r in lake.read("Sales", "order_headers").collect()]) == frame_rows(exp)


def test_missed_changes_match_model(spark):
    got = C.missed_order_changes(spark, data_dir(SF))
    _, _, missed = model_replay(SF)
    exp = rows_of([(run, oid, None if e is None else e.to_pydatetime(), m.to_pydatetime(), why)
                   for run, oid, e, m, why in missed])
    assert rows_of([tuple(r) for r in got.collect()]) == exp


def test_rerun_after_stop_between_write_and_mark(spark):
    """Write the data of one batch, skip the mark and the log, then run again."""
    lake = C.adopt_lake(spark, data_dir(SF))
    changes = spark.read.parquet(f"{data_dir(SF)}/order_changes.parquet")
    first = changes.where(F.col("extract_run") == 1).drop("extract_run", "extracted_at")
    state = LoadState(lake, "Sales")
    mark = state.mark_of("order_headers")
    target = lake.read("Sales", "order_headers")
    cand = first.where(F.col("last_edited_when") > F.lit(str(mark)).cast("timestamp_ntz")).select(*target.columns)
    lake.write("Sales", "order_headers", upsert(target, cand, ["order_id"]))
    ingest.replay_batches(lake, "Sales", "order_headers", changes, "extract_run", ["order_id"],
                          drop_columns=["extracted_at"])
    exp, _, _ = model_replay(SF)
    assert rows_of([tuple(r) for r in lake.read("Sales", "order_headers").collect()]) == frame_rows(exp)


def test_bootstrap_is_idempotent_and_exact(spark):
    source = FolderSource(spark, data_dir(SF))
    lake = fresh_lake(spark)
    first = rows_of([tuple(r) for r in ingest.bootstrap_schema(source, lake, "Sales").collect()])
    second = rows_of([tuple(r) for r in ingest.bootstrap_schema(source, lake, "Sales").collect()])
    assert first == second
    assert {r[0] for r in first} == {"order_headers", "order_lines", "invoice_headers", "customer_accounts"}
    for name in ["order_lines", "customer_accounts"]:
        landed = lake.read("Sales", name)
        src = source.read(name)
        assert landed.schema == src.schema
        assert landed.exceptAll(src).count() == 0 and src.exceptAll(landed).count() == 0
    modes = {r[0]: r[2] for r in first}
    assert modes["customer_accounts"] == "full" and modes["order_headers"] == "incremental"
    state = {r.table_name: r.highest_update_timestamp for r in LoadState(lake, "Sales").rows().collect()}
    assert "customer_accounts" not in state and state["order_lines"] is not None


def test_full_refresh_propagates_deletes_and_keeps_old_copy_on_failure(spark, tmp_path):
    source = FolderSource(spark, data_dir(SF))
    lake = fresh_lake(spark)
    # A made-up extra customer in the old copy stands for a row deleted at the source.
    made_up = source.read("customer_accounts").unionByName(
        source.read("customer_accounts").limit(1).withColumn("customer_id", F.lit(-1).cast("long")))
    lake.write("Sales", "customer_accounts", made_up)
    out = ingest.full_refresh(source, lake, "Sales", "customer_accounts")
    assert out.where("customer_id = -1").count() == 0
    assert out.count() == source.read("customer_accounts").count()
    broken = FolderSource(spark, str(tmp_path / "missing"))
    with pytest.raises(Exception):
        ingest.full_refresh(broken, lake, "Sales", "customer_accounts")
    assert lake.read("Sales", "customer_accounts").count() == out.count()


def test_recover_picks_newest_complete_version(spark):
    source = FolderSource(spark, data_dir(SF))
    lake = fresh_lake(spark)
    ingest.bootstrap_schema(source, lake, "Sales")
    # An abandoned copy: files without a commit marker, newer than the good one.
    bad = f"{lake.table_dir('Sales', 'order_headers')}/v99999999999999999999-abandon"
    source.read("order_headers").limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(bad)
    assert not os.path.exists(bad.replace("file:", "") + "/_SUCCESS")
    again = Lake(spark, lake.root, namespace_prefix=lake.prefix + "again_")
    done = {t for _, t, _ in again.recover()}
    assert {"order_headers", "load_state"} <= done
    assert again.read("Sales", "order_headers").count() == source.read("order_headers").count()


def test_ensure_state_keeps_rows_and_creates_empty(spark):
    got = loads.ensure_load_state_table(spark, data_dir(SF))
    marks = spark.read.parquet(f"{data_dir(SF)}/load_marks.parquet")
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of([tuple(r) for r in marks.collect()])
    state = LoadState(fresh_lake(spark), "Sales")
    assert state.ensure().count() == 0 and state.ensure().count() == 0
    assert [f.dataType.simpleString() for f in state.rows().schema] == ["string", "timestamp_ntz", "timestamp_ntz"]


def test_csv_export_keeps_text_quirks(spark):
    # Made-up text values chosen to break naive CSV settings.
    odd = ["", "  padded  ", "\ttab", 'say "hi"', "line\nbreak", "emoji \U0001F600", None, "x" * 5000, "a,b", "\\N", "\\\\N", "\\"]
    df = spark.createDataFrame([(i, v, dt.datetime(2016, 1, 1, 0, 0, 0, i)) for i, v in enumerate(odd)],
                               "id long, t string, ts timestamp_ntz")
    lake = fresh_lake(spark)
    lake.write("Sales", "odd_csv", loads.guard_backslashes(df), fmt="csv", options=loads.CSV_OPTIONS)
    back = loads.unguard_backslashes(lake.read("Sales", "odd_csv"))
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_partitioned_read_covers_every_row_once(spark):
    got = loads.partitioned_source_read(spark, data_dir(SF), num_slices=8)
    assert got.rdd.getNumPartitions() >= 2
    ranges = sorted((r["lo"], r["hi"]) for r in got.groupBy(F.spark_partition_id().alias("p"))
                    .agg(F.min("order_line_id").alias("lo"), F.max("order_line_id").alias("hi")).collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    src = spark.read.parquet(f"{data_dir(SF)}/order_lines.parquet").select(*got.columns)
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_load_audit_actions(spark):
    got = {r.table_name: r for r in loads.load_audit(spark, data_dir(SF)).collect()}
    assert got["customer_accounts_Archive"].action == "excluded"
    assert got["customer_overview"].action == "view" and got["customer_overview"].rows_in_lake is None
    assert got["order_headers"].action == "incremental"
    assert got["customer_accounts"].action == "full_refresh" and got["customer_accounts"].lake_max_edit is None


def test_marks_survive_a_lost_catalog(spark):
    lake, source = fresh_lake(spark), FolderSource(spark, data_dir(SF))
    ingest.bootstrap_schema(source, lake, "Sales")
    before = rows_of(map(tuple, LoadState(lake, "Sales").rows().collect()))
    lake.drop_namespace("Sales")
    ingest.bootstrap_schema(source, lake, "Sales")
    assert before and rows_of(map(tuple, LoadState(lake, "Sales").rows().collect())) == before
    LoadState(lake, "Sales").replace(LoadState(lake, "Sales").rows().limit(0))
    lake.drop_namespace("Sales")
    ingest.bootstrap_schema(source, lake, "Sales")
    marks = [(r.table_name, r.highest_update_timestamp) for r in LoadState(lake, "Sales").rows().collect()]
    assert rows_of(marks) == [(r[0], r[2]) for r in before]


def test_recovery_of_every_kind_of_table(spark):
    lake = fresh_lake(spark)
    df = spark.createDataFrame([(1, "a", 2015), (2, None, 2016)], "id long, t string, year int")
    lake.write("Sales", "plain", df)
    lake.write("Sales", "text", df, fmt="csv", options=loads.CSV_OPTIONS)
    lake.write("Sales", "by_year", df, partition_by=["year"])
    lake.drop_namespace("Sales")
    assert len(lake.recover()) == 3
    for name in ("plain", "text", "by_year"):
        assert sorted(lake.read("Sales", name).select("id", "t", "year").collect()) == sorted(df.collect())
    lake.retire_versions("Sales")
    assert lake.complete_versions("Sales", "plain") == []


def test_changes_with_unknown_columns_raise(spark):
    lake = fresh_lake(spark)
    df = spark.createDataFrame([(1, dt.datetime(2016, 1, 1))], "id long, last_edited_when timestamp_ntz")
    lake.write("Sales", "notes", df)
    with pytest.raises(ValueError, match="colour"):
        ingest.apply_changes(lake, "Sales", "notes", df.withColumn("colour", F.lit("red")), ["id"])


def test_small_changes_leave_the_target_unshuffled(spark, capsys):
    target = spark.read.parquet(f"{data_dir(SF)}/order_headers.parquet")
    upsert(target, target.where("order_id < 5"), ["order_id"], check=False).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_year_range_reaches_the_scan(spark, capsys):
    calendar.top5_orders_latest_year_2014_2015(spark, data_dir(SF)).explain()
    assert "GreaterThanOrEqual(order_date,2014-01-01)" in capsys.readouterr().out


def test_first_scheduled_run_copies_each_table_once(spark):
    lake, source = fresh_lake(spark), FolderSource(spark, data_dir(SF))
    loaded = [r.table_name for r in ingest.load_schema(source, lake, "Sales").collect()]
    assert loaded and all(len(lake.complete_versions("Sales", name)) == 1 for name in loaded)
