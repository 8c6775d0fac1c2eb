"""Operators on small rows built by each test, odd cases included."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.dates import canonical_text, iso_week, iso_week_year, parse_canonical, ts_literal
from lakeloom.functions.text import decimal_prefix, whole_number_compare
from lakeloom.operators.dedup import count_distinct_rows, first_per_key
from lakeloom.operators.merge import DuplicateKeyError, latest_per_key, partial_update, upsert
from lakeloom.operators.reduce import MEAN, reduce_groups
from lakeloom.operators.sampling import sample_rows


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, None), (4, "D"), (None, "N")], "k int, v string")
    got = sorted(upsert(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [tuple(r) for r in got] == [(1, "a"), (2, "B"), (3, None), (4, "D"), (None, "N"), (None, "n")]


def test_upsert_empty_sides_and_reordered_columns(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    empty = spark.createDataFrame([], "v string, k int")
    assert rows(upsert(target, empty, ["k"])) == [(1, "a")]
    assert rows(upsert(empty.select("k", "v"), spark.createDataFrame([("z", 9)], "v string, k int"), ["k"])) == [(9, "z")]


def test_upsert_composite_key_and_duplicates(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "a int, b int, v string")
    source = spark.createDataFrame([(1, 2, "B"), (1, 2, "B"), (2, 1, "c")], "a int, b int, v string")
    assert rows(upsert(target, source, ["a", "b"])) == [(1, 1, "a"), (1, 2, "B"), (2, 1, "c")]
    clash = spark.createDataFrame([(1, 2, "x"), (1, 2, "y")], "a int, b int, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(target, clash, ["a", "b"]).collect()


def test_upsert_schema_mismatch_raises(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(ValueError):
        upsert(target, spark.createDataFrame([(1, 2)], "k int, w int"), ["k"])


def test_partial_update_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, c string, d string")
    source = spark.createDataFrame([(2, None, "Y"), (3, "c", "z")], "k int, c string, d string")
    got = rows(partial_update(target, source, ["k"], ["c"]))
    assert got == [(1, "a", "x"), (2, None, "y"), (3, "c", "z")]


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (2, 2, "only")], "k int, run int, v string")
    assert rows(latest_per_key(df, ["k"], "run")) == [(1, 3, "new"), (2, 2, "only")]
    assert rows(first_per_key(df, ["k"], "run")) == [(1, 1, "old"), (2, 2, "only")]


def test_count_distinct_rows_counts_null_once(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, None)], "s int, c string")
    assert count_distinct_rows(df).first()[0] == 3


@pytest.mark.parametrize("spark_merge", [True, False])
def test_reduce_groups_mean_matches_avg(spark, spark_merge):
    reducer = MEAN if spark_merge else dataclasses.replace(MEAN, merge_aggregates=None, finish_column=None)
    data = [(k % 3 if k % 7 else None, float(k) if k % 5 else None) for k in range(200)]
    df = spark.createDataFrame(data, "g int, v double").repartition(7)
    got = {r.g: r.m for r in reduce_groups(df, ["g"], "v", reducer, "m", salt_buckets=4).collect()}
    exp = {r.g: r.m for r in df.groupBy("g").agg(F.avg("v").alias("m")).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k] == pytest.approx(exp[k])
    none_group = spark.createDataFrame([(1, None)], "g int, v double")
    assert reduce_groups(none_group, ["g"], "v", reducer, "m").first()["m"] is None


def test_whole_number_compare_on_dirty_text(spark):
    values = ["20000", " 19999 ", "019999", "9", None, "PO-19573", "", "   ", "+20000", "-30000", "1" + "0" * 40, "19999.0"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    above = [r.t for r in df.where(whole_number_compare("t", 19999, ">")).collect()]
    equal = [r.t for r in df.where(whole_number_compare("t", 19999, "=")).collect()]
    assert sorted(above) == sorted(["20000", "+20000", "1" + "0" * 40])
    assert sorted(equal) == sorted([" 19999 ", "019999"])


def test_decimal_prefix(spark):
    df = spark.createDataFrame([(8,), (80,), (812,), (18,), (None,)], "c long")
    assert sorted(r.c for r in df.where(decimal_prefix("c", "8")).collect()) == [8, 80, 812]


def test_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2014, 12, 29),), (dt.date(2016, 5, 1),),
                                (dt.date(2016, 5, 2),)], "d date")
    got = [(r.w, r.y) for r in df.select(iso_week("d").alias("w"), iso_week_year("d").alias("y")).collect()]
    assert got == [(53, 2015), (1, 2015), (17, 2016), (18, 2016)]


def test_canonical_text_roundtrip(spark):
    stamps = [dt.datetime(2016, 5, 1, 15, 4, 5, 120000), dt.datetime(2016, 5, 1, 0, 4, 5),
              dt.datetime(2016, 5, 1, 0, 4, 5, 123456), None]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    out = df.select("ts", canonical_text("ts").alias("s")).select("ts", "s", parse_canonical("s").alias("back")).collect()
    assert [r.s for r in out] == ["2016-05-01 15:04:05.12", "2016-05-01 00:04:05", "2016-05-01 00:04:05.123456", None]
    assert all(r.back == r.ts for r in out)


def test_twelve_hour_rendering(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1, 15, 4, 5),), (dt.datetime(2016, 1, 1, 0, 4, 5),)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(F.date_format("ts", "hh:mm:ss")).collect()] == ["03:04:05", "12:04:05"]


def test_ts_literal_keeps_microseconds_under_other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        mark = dt.datetime(2016, 5, 19, 22, 14, 7, 120001)
        assert spark.range(1).select(ts_literal(mark).alias("m")).first().m == mark
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_canonical_text_survives_a_skipped_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.createDataFrame([("2016-03-13 02:30:00",), ("no time",)], "s string")
        back = [r.s for r in text.select(parse_canonical("s").cast("string").alias("s")).collect()]
        assert back == ["2016-03-13 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_number_text_ends_with_its_digits(spark):
    text = spark.createDataFrame([("20001",), ("20001\n",), ("20001\r\n",)], "s string")
    assert [r[0] for r in text.select(whole_number_compare("s", 19999, ">")).collect()] == [True, False, False]


def test_sample_rows_fixed_seed_independent_of_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = {r.k for r in sample_rows(df, 5, ["k"], seed=7).collect()}
    b = {r.k for r in sample_rows(df.repartition(13), 5, ["k"], seed=7).collect()}
    assert a == b and len(a) == 5
    assert len(sample_rows(df.limit(3), 5, ["k"]).collect()) == 3


def test_times_that_a_zone_skips_keep_their_text(spark):
    from lakeloom.functions.dates import format_ts

    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT timestamp_ntz'2016-03-13 02:30:05' AS t UNION ALL SELECT NULL")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r[0] for r in rows.select(format_ts("t", "yyyy/MM/dd hh:mm:ss a")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"2016/03/13 02:30:05 AM", None}
