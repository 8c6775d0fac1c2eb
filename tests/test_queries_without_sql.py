"""Queries whose result SQL cannot state exactly: checked by properties and brute force."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeloom.plans import aggregates, calendar, loads, marts, reports
from tests.conftest import data_dir, duck, rows_of

SF = "sf0.001"


@pytest.fixture(scope="module")
def con():
    return duck(SF)


def test_top5_takes_the_latest_years(spark, con):
    got = calendar.top5_orders_latest_year_2014_2015(spark, data_dir(SF)).collect()
    years = con.execute("SELECT order_id, year(order_date) FROM order_headers WHERE year(order_date) BETWEEN 2014 AND 2015").fetchall()
    assert len(got) == min(5, len(years)) and len({r.order_id for r in got}) == len(got)
    chosen = {r.order_id for r in got}
    lowest_taken = min(r.order_year for r in got)
    assert all(y <= lowest_taken for oid, y in years if oid not in chosen)
    assert [r.order_year for r in got] == sorted([r.order_year for r in got], reverse=True)


def test_edit_time_text_roundtrip(spark):
    got = calendar.edit_time_text_roundtrip(spark, data_dir(SF)).collect()
    for r in got:
        assert r.parsed_back == r.last_edited_when
        if r.last_edited_when is not None:
            text = r.last_edited_when.strftime("%Y-%m-%d %H:%M:%S")
            if r.last_edited_when.microsecond:
                text += ("." + f"{r.last_edited_when.microsecond:06d}").rstrip("0")
            assert r.edit_string == text
        else:
            assert r.edit_string is None


def test_sample_orders(spark, con):
    got = calendar.sample_orders(spark, data_dir(SF), seed=11).collect()
    assert len(got) == 5 and len({r.order_id for r in got}) == 5
    stored = {r[0]: r for r in con.execute("SELECT order_id, customer_id, order_date FROM order_headers").fetchall()}
    assert all(tuple(r) == stored[r.order_id] for r in got)
    again = calendar.sample_orders(spark, data_dir(SF), seed=11).collect()
    assert {r.order_id for r in again} == {r.order_id for r in got}


def test_sample_is_uniform(spark):
    n_rows, k, trials = 40, 5, 400
    df = spark.range(n_rows).withColumnRenamed("id", "k")
    from lakeloom.operators.sampling import sample_rows
    counts = pd.Series(0, index=range(n_rows))
    for seed in range(trials):
        for r in sample_rows(df, k, ["k"], seed=seed).collect():
            counts[r.k] += 1
    expected = trials * k / n_rows
    sd = math.sqrt(trials * (k / n_rows) * (1 - k / n_rows))
    assert (abs(counts - expected) < 5 * sd).all()


def test_source_preview(spark, con):
    got = calendar.source_preview(spark, data_dir(SF)).collect()
    stored = {r[0]: r for r in con.execute("SELECT order_line_id, order_id, stock_item_id, description FROM order_lines").fetchall()}
    assert len(got) == 3 and all(tuple(r) == stored[r.order_line_id] for r in got)
    with pytest.raises(Exception):
        loads.FolderSource(spark, data_dir(SF)).preview("no_such_table", 3).collect()


def test_order_line_summary_stats(spark):
    got = {r.summary: r for r in aggregates.order_line_summary_stats(spark, data_dir(SF)).collect()}
    pdf = pd.read_parquet(f"{data_dir(SF)}/order_lines.parquet")
    for col in ["quantity", "picked_quantity", "unit_price"]:
        s = pdf[col].dropna().astype(float)
        assert int(got["count"][col]) == len(s)
        assert float(got["mean"][col]) == pytest.approx(s.mean(), rel=1e-9)
        assert float(got["stddev"][col]) == pytest.approx(s.std(ddof=1), rel=1e-9)
        assert float(got["min"][col]) == s.min() and float(got["max"][col]) == s.max()
        ordered = s.sort_values().reset_index(drop=True)
        for q, name in [(0.25, "25%"), (0.5, "50%"), (0.75, "75%")]:
            value = float(got[name][col])
            ranks = ordered.index[ordered == value]
            assert len(ranks) > 0
            target = q * len(ordered)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(ordered) + 1


def test_approx_distinct_customers(spark, con):
    got = {(r.invoice_week_year, r.invoice_week): r.approx_customers
           for r in reports.approx_distinct_customers_per_week(spark, data_dir(SF)).collect()}
    exact = {(y, w): n for y, w, n in con.execute(
        "SELECT yearweek(invoice_date) // 100, weekofyear(invoice_date), count(DISTINCT customer_id) FROM invoice_headers GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


def test_bootstrap_several_schemas(spark):
    got = rows_of([tuple(r) for r in loads.bootstrap_load_schemas(spark, data_dir(SF)).collect()])
    names = {(r[0], r[1]) for r in got}
    assert ("Warehouse", "stock_items") in names and ("Application", "staff") in names
    assert not any(s.lower() == "sys" for s, _ in names)
    assert not any("archive" in t.lower() for _, t in names)


def test_recover_lake_catalog(spark, con):
    got = {r.table_name: r.rows_registered for r in loads.recover_lake_catalog(spark, data_dir(SF)).collect()}
    for name in ["order_headers", "order_lines", "invoice_headers", "customer_accounts"]:
        assert got[name] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]


def test_full_refresh_customers(spark, con):
    got = loads.full_refresh_customers(spark, data_dir(SF))
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(con.execute("SELECT * FROM customer_accounts").fetchall())


def test_gold_views_and_replacement(spark):
    view = marts.publish_gold_views(spark, data_dir(SF))
    first = rows_of([tuple(r) for r in view.collect()])
    assert first == rows_of([tuple(r) for r in view.collect()])
    stamp = dt.date.today().strftime("%Y/%m/%d")
    assert {r[3] for r in first} == {stamp}
    replaced = marts.replace_gold_with_new_columns(spark, data_dir(SF))
    assert replaced.columns == ["customer_id", "invoice_week_year", "invoice_week", "invoice_count", "last_update_time"]
    by_year = marts.gold_customer_week_by_year(spark, data_dir(SF))
    assert rows_of([tuple(r) for r in replaced.collect()]) == rows_of([tuple(r) for r in by_year.collect()])


def test_ordered_results_keep_their_order(spark):
    gold = [(r.customer_id, r.invoice_week) for r in marts.gold_customer_week(spark, data_dir(SF)).collect()]
    assert gold == sorted(gold)
    newest = [r.last_edited_when for r in calendar.newest_order_edits(spark, data_dir(SF)).collect()]
    filled = [t for t in newest if t is not None]
    assert filled == sorted(filled, reverse=True) and newest[len(filled):] == [None] * (len(newest) - len(filled))
    by_customer = [(r.customer_id, r.order_date) for r in calendar.orders_sorted_by_customer_and_date(spark, data_dir(SF)).collect()]
    assert by_customer == sorted(by_customer)
