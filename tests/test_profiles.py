"""Keys, exact ranks, chunks and profiles against plain re-statements on made-up rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.operators import keys, quantiles
from lakeloom.operators.chunks import ordered_chunks
from lakeloom.operators.profile import profile
from lakeloom.plans.profiles import PROFILES, add_to_profile
from lakeloom.plans.workspace import fresh_lake


@pytest.fixture
def store(spark):
    lake = fresh_lake(spark)
    return lambda df: ingest.stage(lake, "Test", "rows", df)


def smallest_key(rows, columns):
    rows = set(rows)
    for size in range(1, len(columns) + 1):
        for some in itertools.combinations(range(len(columns)), size):
            if all(r[i] is not None for r in rows for i in some) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                return [columns[i] for i in some]
    return []


@pytest.mark.parametrize("spread", [(3, 4, 5, 2), (9, 9, 9, 1), (40, 2, 2, 2), (1, 1, 1, 1)])
def test_smallest_key(spark, store, spread):
    rng = random.Random(sum(spread))
    rows = [tuple(rng.randrange(n) for n in spread) for _ in range(30)]
    rows += rows[:5]
    df = spark.createDataFrame([(*r, "x") for r in rows], "a long, `b.c` int, d short, e long, text string")
    assert keys.find_key(df, store) == (len(set(rows)), smallest_key(rows, ["a", "b.c", "d", "e"]))


def test_keys_hold_no_null_and_only_whole_numbers(spark, store):
    df = spark.createDataFrame([(1, None, 1.0, "a"), (1, 2, 2.0, "b")], "a long, b long, c double, d string")
    assert keys.find_key(df, store) == (2, [])
    assert keys.find_key(df.select("c", "d"), store) == (2, [])


def test_a_key_of_one_column_takes_two_passes(spark, store, monkeypatch):
    passes, tells_apart, df = [], keys._tells_apart, spark.range(100).selectExpr("id % 7 as a", "id as b", "id as c", "if(id = 5, null, id) as d")
    agg = type(df).agg
    monkeypatch.setattr(keys, "_tells_apart", lambda rows, columns: passes.append(columns) or tells_apart(rows, columns))
    monkeypatch.setattr(type(df), "agg", lambda rows, *found: passes.append("all") or agg(rows, *found))
    assert keys.find_key(df.union(df), store) == (100, ["b"])
    assert passes == ["all", ["b"]]


@pytest.mark.parametrize("rows, found", [([], (0, ["a"])), ([(None, None)], (1, [])), ([(1, None), (1, None), (2, None)], (2, ["a"])), ([(1, 1), (1, None)], (2, []))])
def test_keys_of_few_rows(spark, store, rows, found):
    assert keys.find_key(spark.createDataFrame(rows, "a long, b long"), store) == found


def test_ranks_are_exact_on_skewed_groups(spark, store, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS", 7)
    rng = random.Random(3)
    groups = {"hot": [rng.choice([5, 5, 5, rng.randrange(-10**15, 10**15)]) for _ in range(900)], "one": [4], None: [2, 1], "same": [7] * 9}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]] + [("none", None)], "g string, v long").repartition(4)
    ranks = {"low": "(n + 1) div 2", "high": "n div 2 + 1", "p90": "(9 * n + 9) div 10", "top": "n"}
    got = {r.g: tuple(r)[1:] for r in quantiles.ranked_values(df, ["g"], "v", ranks, store).collect()}
    expected = {}
    for g, values in groups.items():
        values, n = sorted(values), len(values)
        expected[g] = (n, values[(n + 1) // 2 - 1], values[n // 2], values[-(-9 * n // 10) - 1], values[-1])
    assert got == expected


def test_chunks_hold_every_value_once_in_order(spark, store):
    rng = random.Random(8)
    groups = {1: [rng.randrange(300) for _ in range(500)], None: [3, 1, 2], 2: []}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g long, v long").repartition(5)
    rows = ordered_chunks(df, ["g"], "v", 60, store).collect()
    for g, values in groups.items():
        own = sorted((r for r in rows if r.g == g), key=lambda r: r.chunk)
        assert [v for r in own for v in r["values"]] == sorted(values)
        assert all(r.first_place == 60 * r.chunk and len(r["values"]) <= 60 for r in own)


def test_a_profile_grows_with_each_load(spark):
    lake = fresh_lake(spark)
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 90).alias("some"), F.when(F.col("id") % 2 == 0, " \n").alias("text"))
    for load in range(3):
        add_to_profile(lake, "Test", "rows", rows.where(F.col("id") % 3 == load))
    got = {r.column_name: tuple(r)[2:] for r in profile(lake.read("Test", PROFILES)).collect()}
    assert got["some"][:4] == (30_000, 10_000, None, 60)
    assert got["text"] == (30_000, 15_000, 15_000, 1, None)
    assert abs(got["id"][3] - 30_000) < 1500 and abs(got["id"][4] - 15_000) < 300
