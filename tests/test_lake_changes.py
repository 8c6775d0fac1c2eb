"""Tables kept as a whole copy and the changes since: what is written, and what a stop leaves behind."""

import datetime as dt
import glob
import os
import threading

import pytest
from pyspark.sql import functions as F

from lakeloom import ingest, lake as lake_module
from lakeloom.lake import Lake, LoadState
from lakeloom.plans.workspace import fresh_lake

NOTES = "id long, note string"


def written_bytes(lake, table):
    return sum(os.path.getsize(p) for p in glob.glob(f"{lake.table_dir('Sales', table).replace('file:', '')}/**/*", recursive=True)
               if os.path.isfile(p))


def rows(lake, table="notes"):
    return sorted((tuple(r) for r in lake.read("Sales", table).collect()), key=str)


@pytest.mark.parametrize("most", [8, 1, 0])  # with 0, every upsert writes a whole copy
def test_upserts_match_a_dictionary(spark, monkeypatch, most):
    monkeypatch.setattr(lake_module, "MOST_CHANGE_SETS", most)
    lake = fresh_lake(spark)
    lake.write("Sales", "notes", spark.range(6).selectExpr("id", "'old' as note"))
    expected = {i: "old" for i in range(6)}
    for changes, deleted in (({1: "a", 7: None}, []), ({1: None, 2: "b"}, [7, 3, 99]), ({3: "c", 7: "again"}, [1]), ({}, [2])):
        lake.upsert("Sales", "notes", spark.createDataFrame(list(changes.items()), NOTES), ["id"],
                    deleted=spark.createDataFrame([(d, "x") for d in deleted], "id long, other string"))
        expected = {k: v for k, v in (expected | changes).items() if k not in deleted}
        assert rows(lake) == sorted(expected.items(), key=str)
    assert rows(Lake(spark, lake.root, namespace_prefix=lake.prefix)) == sorted(expected.items(), key=str)
    again = Lake(spark, lake.root, namespace_prefix=lake.prefix + "again_")
    again.recover()
    assert rows(again) == rows(lake)


def test_null_keys_and_new_columns(spark):
    lake = fresh_lake(spark)
    lake.write("Sales", "notes", spark.createDataFrame([(None, "kept"), (1, "old")], NOTES))
    lake.upsert("Sales", "notes", spark.createDataFrame([(None, "added", 1.5), (1, "new", None)], NOTES + ", `a b` double"), ["id"])
    assert lake.read("Sales", "notes").columns == ["id", "note", "a b"]
    assert rows(lake) == sorted([(None, "kept", None), (None, "added", 1.5), (1, "new", None)], key=str)


def test_bytes_written_follow_the_changes(spark):
    sizes = []
    for n in (20_000, 200_000):
        lake = fresh_lake(spark)
        lake.write("Sales", "notes", spark.range(n).select("id", F.sha2(F.col("id").cast("string"), 256).alias("note")))
        before = written_bytes(lake, "notes")
        lake.upsert("Sales", "notes", spark.range(0, n, n // 100).select("id", F.lit("new").alias("note")), ["id"])
        sizes.append(written_bytes(lake, "notes") - before)
    assert sizes[1] < 1.2 * sizes[0] < 20_000


STEPS = [(Lake, "put_text"), (Lake, "_register_part"), (Lake, "_point"), (LoadState, "advance"), (ingest, "_log_batch")]


@pytest.mark.parametrize("owner, step, after, most", [(*s, after, 8) for s in STEPS for after in (False, True)] + [(*STEPS[0], True, 0), (*STEPS[2], False, 0)])
def test_a_stop_at_any_step_loses_no_row(spark, monkeypatch, owner, step, after, most):
    monkeypatch.setattr(lake_module, "MOST_CHANGE_SETS", most)
    lake, day = fresh_lake(spark), dt.datetime(2016, 5, 1)
    kind = "id long, note string, last_edited_when timestamp_ntz"
    lake.write("Sales", "notes", spark.createDataFrame([(i, "old", day) for i in range(5)], kind))
    state = LoadState(lake, "Sales")
    state.ensure()
    state.advance("notes", day)
    batches = [(1, 1, "a", day + dt.timedelta(1)), (1, 8, "b", day + dt.timedelta(1)), (2, 1, "c", day + dt.timedelta(2))]
    landed = spark.createDataFrame(batches, "run int, " + kind)

    def replay():
        with monkeypatch.context() as patched:
            done = getattr(owner, step)

            def stop(*args, **kwargs):
                if after:
                    done(*args, **kwargs)
                raise InterruptedError(step)

            patched.setattr(owner, step, stop)
            with pytest.raises(InterruptedError):
                ingest.replay_batches(lake, "Sales", "notes", landed, "run", ["id"])
        assert {r[0] for r in rows(lake)} >= set(range(5))
        return ingest.replay_batches(lake, "Sales", "notes", landed, "run", ["id"])

    log = replay().collect()
    assert [(r[0], r[1]) for r in rows(lake)] == [(0, "old"), (1, "c"), (2, "old"), (3, "old"), (4, "old"), (8, "b")]
    assert [r.batch_id for r in sorted(log, key=lambda r: r.batch_id)] == [1, 2]
    recovered = Lake(spark, lake.root, namespace_prefix=lake.prefix + "recovered_")
    recovered.recover()
    assert rows(recovered) == rows(lake)


def test_name_resolves_while_columns_change(spark):
    lake, stop, failures, seen = fresh_lake(spark), threading.Event(), [], set()
    shapes = [spark.range(3), spark.range(3).selectExpr("id", "'x' as note"), spark.range(3).selectExpr("'y' as other")]
    lake.write("Sales", "notes", shapes[0])

    def read():
        while not stop.is_set():
            try:
                seen.add(tuple(lake.read("Sales", "notes").columns))
            except Exception as error:
                failures.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for turn in range(12):
        lake.write("Sales", "notes", shapes[turn % 3])
    stop.set()
    reader.join()
    assert not failures and len(seen) == 3
