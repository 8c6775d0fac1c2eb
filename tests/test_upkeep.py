"""Maintained counts and reloads by difference, on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.lake import Lake
from lakeloom.operators import compare
from lakeloom.plans.upkeep import remove_unlisted
from lakeloom.plans.workspace import fresh_lake
from lakeloom.upkeep import MaintainedCounts

PETS = "id long, kind string, owner long"


def pets(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in rows.items()], PETS)


@pytest.mark.parametrize("stop_after_counts", [False, True])
def test_counts_equal_a_recount_after_every_batch(spark, monkeypatch, stop_after_counts):
    rng, lake = random.Random(1), fresh_lake(spark)

    def some(ids):
        return {i: (rng.choice(["cat", "dog", None]), rng.choice([1, None])) for i in ids}

    held = some(range(12))
    lake.write("Home", "pets", pets(spark, held))
    counts = MaintainedCounts(lake, "Home", "pets", ["id"], "pet_counts", {"kind": F.col("kind"), "owner": F.col("owner")},
                              F.col("id") != 3)
    counts.start()
    for number in range(1, 4):
        changed = some(rng.sample(range(16), 5))
        if stop_after_counts:
            upsert = Lake.upsert

            def stop(self, schema, table, *args, **kwargs):
                if table == "pets":
                    raise InterruptedError
                return upsert(self, schema, table, *args, **kwargs)

            with monkeypatch.context() as patched:
                patched.setattr(Lake, "upsert", stop)
                with pytest.raises(InterruptedError):
                    counts.apply(pets(spark, changed), number)
        counts.apply(pets(spark, changed), number)
        held |= changed
        expected = {}
        for i, group in held.items():
            if i != 3:
                expected[group] = expected.get(group, 0) + 1
        assert {(r.kind, r.owner): r.row_count for r in counts.rows().collect()} == expected


def test_only_differing_ranges_are_compared(spark):
    held = spark.range(200_000).selectExpr("id", "id % 7 as a", "cast(null as long) as b")
    wanted = held.where("id != 5").withColumn("a", F.when(F.col("id") == 70_000, None).otherwise(F.col("a")))
    wanted = wanted.unionByName(spark.createDataFrame([(300_000, 1, 2)], "id long, a long, b long"))
    _, ranges = compare.differing_ranges(held, wanted.repartition(3), "id")
    assert ranges.count() == 3
    found = sorted((r.id, r.change, r.changed_columns) for r in compare.table_changes(held, wanted, "id").collect())
    assert found == [(5, "deleted", []), (70_000, "changed", ["a"]), (300_000, "inserted", [])]


def test_values_that_swap_columns_differ(spark):
    held, wanted = (spark.createDataFrame([(1, *row)], "id long, `a.b` long, b long") for row in ((None, 4), (4, None)))
    assert compare.table_changes(held, wanted, "id").first().changed_columns == ["a.b", "b"]
    assert compare.table_changes(held.limit(0), wanted.limit(0), "id").collect() == []


def test_refresh_writes_only_what_differs(spark):
    lake = fresh_lake(spark)
    held = {i: ("cat", i) for i in range(50)}
    wanted = {i: row for i, row in held.items() if i != 7} | {9: ("dog", None), -80: (None, 1)}
    lake.write("Home", "pets", pets(spark, held))
    assert ingest.refresh_differences(lake, "Home", "pets", pets(spark, wanted), "id").count() == 3
    assert sorted(map(tuple, lake.read("Home", "pets").collect()), key=str) == sorted(((i, *row) for i, row in wanted.items()), key=str)
    version = lake.current_version("Home", "pets")
    assert ingest.refresh_differences(lake, "Home", "pets", pets(spark, wanted), "id").count() == 0
    assert lake.current_version("Home", "pets") == version
    assert spark.read.parquet(version).count() == 3


def test_removed_orders_take_their_lines_along(spark):
    lake = fresh_lake(spark)
    lake.write("Sales", "order_headers", spark.range(4).selectExpr("id as order_id", "id as customer_id", "date'2016-01-01' as order_date"))
    lake.write("Sales", "order_lines", spark.createDataFrame([(1, 0), (2, 2), (3, 2), (4, 9)], "order_line_id long, order_id long"))
    listed = spark.createDataFrame([(0,), (0,), (1,), (77,)], "order_id long")
    assert sorted((r.order_id, r.removed_lines) for r in remove_unlisted(lake, listed).collect()) == [(2, 2), (3, 0)]
    assert {r.order_line_id for r in lake.read("Sales", "order_lines").collect()} == {1, 4}
    assert remove_unlisted(lake, listed).count() == 0 and lake.read("Sales", "order_headers").count() == 2
