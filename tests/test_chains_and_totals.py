"""Reference chains, running totals and loads that meet failures or changed columns, on small made-up tables."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.lake import LoadState
from lakeloom.operators.chains import follow_chains
from lakeloom.operators.running import running_totals
from lakeloom.plans.workspace import fresh_lake


@pytest.fixture
def store(spark):
    lake = fresh_lake(spark)
    return lambda df: ingest.stage(lake, "Home", "rows", df)


def walk(start, leads_to):
    at, seen = start, [start]
    while leads_to[at] is not None:
        if leads_to[at] in seen:
            return start, None, None, "cycle"
        if leads_to[at] not in leads_to:
            return start, at, len(seen) - 1, "missing"
        at = leads_to[at]
        seen.append(at)
    return start, at, len(seen) - 1, "complete"


def test_chains_end_where_a_walk_ends(spark, store):
    rng = random.Random(3)
    leads_to = {i: i + 1 for i in range(70)} | {70: None}  # a long chain
    leads_to |= {100: 101, 101: 102, 102: 100, 103: 101, 104: 104}  # cycles, and a chain into one
    leads_to |= {200: 999, 201: 200, 202: 201, 203: 5, 204: 5}  # a missing end, and chains that merge
    leads_to |= {i: rng.choice([None, *range(300, 360), 888]) for i in range(300, 350)}
    rows = spark.createDataFrame([*leads_to.items(), (None, 5)], "id long, next long")
    found = [tuple(r) for r in follow_chains(rows.where("id is not null"), "id", "next", store).collect()]
    assert sorted(found) == sorted(walk(i, leads_to) for i, n in leads_to.items() if n is not None)
    assert follow_chains(rows.limit(0), "id", "next", store).collect() == []


def test_running_totals_equal_a_plain_sum(spark, store):
    rng = random.Random(4)
    # One account holds most rows; extra columns are named like those used on the way.
    rows = [(rng.choice([7, 7, 7, 7, 1, None]), i, rng.choice([None, Decimal(rng.randrange(-500, 500)) / 100]), "x") for i in range(400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "account long, id long, amount decimal(38,2), range string").repartition(5)
    expected, sums, places = {}, {}, {}
    for account, i, amount, _ in sorted(rows, key=lambda r: r[1]):
        sums[account] = sums.get(account, 0) + (amount or 0)
        places[account] = places.get(account, 0) + 1
        expected[i] = (places[account], sums[account])
    found = running_totals(df, ["account"], ["id"], "amount", store)
    assert {r.id: (r.place, r.total) for r in found.collect()} == expected
    assert found.columns == [*df.columns, "place", "total"]


class PartlyBrokenSource:
    """Two readable tables and one that breaks off while it is copied, until it is mended."""

    rereads, broken = True, True

    def __init__(self, spark):
        self.spark, self.reads = spark, []

    def catalog_tables(self):
        return self.spark.createDataFrame([("Home", "pets", "BASE TABLE"), ("Home", "toys", "BASE TABLE"), ("Garden", "pets", "BASE TABLE"),
                                           ("sys", "pets", "BASE TABLE")], "table_schema string, table_name string, table_type string")

    def catalog_key_columns(self):
        return self.spark.createDataFrame([(s, "pets", "PRIMARY KEY", "id", 1) for s in ("Home", "Garden")], "table_schema string, "
                                          "table_name string, constraint_type string, column_name string, ordinal_position int")

    def read_whole(self, table, key_columns, schema):
        self.reads.append((schema, table))
        rows = self.spark.range(5).selectExpr("id", "timestamp_ntz'2020-01-01' as last_edited_when")
        if schema == "Garden" and self.broken:
            return rows.where(F.when(F.col("id") > 3, F.raise_error(F.lit("line lost"))).otherwise(True))
        return rows.limit(0) if table == "toys" else rows


def test_a_table_that_fails_leaves_nothing_and_is_tried_again(spark):
    source, lake = PartlyBrokenSource(spark), fresh_lake(spark)
    expected = {("Home", "pets", "loaded", 5), ("Home", "toys", "loaded", 0), ("Garden", "pets", "failed", None)}
    for run in (1, 2):
        source.reads = []
        assert {tuple(r) for r in ingest.load_available(source, lake).collect()} == expected
        assert ("Garden", "pets") in source.reads and len(source.reads) == (3 if run == 1 else 1)
        assert not lake.has_table("Garden", "pets") and lake._children(lake.table_dir("Garden", "pets")) == []
        assert LoadState(lake, "Garden").rows().count() == 0 and LoadState(lake, "Home").rows().count() == 1
        failures = ingest.load_failures(lake).collect()
        assert len(failures) == run and "line lost" in failures[0].cause
    source.broken = False
    assert ("Garden", "pets", "loaded", 5) in {tuple(r) for r in ingest.load_available(source, lake).collect()}
    assert LoadState(lake, "Garden").rows().count() == 1


def test_extracts_with_changed_columns(spark):
    lake = fresh_lake(spark)
    lake.write("Home", "pets", spark.createDataFrame([(1, "cat", "old"), (2, "dog", "old"), (None, "eel", "old")], "id long, kind string, note string"))
    first = spark.createDataFrame([(1, "cat", None), (1, "cat", None)], "id long, kind string, note string")
    second = spark.createDataFrame([(2, None, 4), (3, "owl", 2)], "id long, kind string, legs int")
    expected = [(1, "cat", None, None), (2, None, "old", 4), (3, "owl", None, 2), (None, "eel", "old", None)]
    for _ in range(2):  # the second time, both extracts are known
        found = ingest.apply_extracts(lake, "Home", "pets", [(2, second), (1, first)], ["id"])
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_incremental_changes_follow_the_source_columns(spark):
    lake = fresh_lake(spark)
    at = "timestamp_ntz'2020-01-0{}' as last_edited_when"
    lake.write("Home", "pets", spark.range(3).selectExpr("id", "'old' as note", at.format(1)))
    changes = spark.range(2, 4).selectExpr("id", "4 as legs", at.format(2))
    ingest.apply_changes(lake, "Home", "pets", changes, ["id"], follow_columns=True)
    assert sorted((r.id, r.note, r.legs) for r in lake.read("Home", "pets").where("id > 0").collect()) == [(1, "old", None), (2, "old", 4), (3, None, 4)]
