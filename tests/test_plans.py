"""Physical plans: filters reach the scan, joins take the intended strategy, no Python on
the plain paths."""

from lakeloom.plans import calendar, orders, relations, reports
from tests.conftest import data_dir, rows_of

SF = "sf0.001"


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_mark_filter_reaches_the_scan(spark, capsys):
    out = plan_of(orders.changed_orders_since_mark(spark, data_dir(SF)), capsys)
    assert "PushedFilters: [IsNotNull(last_edited_when), GreaterThan(last_edited_when," in out
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,last_edited_by:bigint,last_edited_when:timestamp_ntz>" in out


def test_prefix_and_range_filters_are_pushed(spark, capsys):
    assert "StringStartsWith(comments,Ik)" in plan_of(orders.orders_comments_start_ik(spark, data_dir(SF)), capsys)
    out = plan_of(orders.invoices_after_cutoff_customer_range(spark, data_dir(SF)), capsys)
    assert "GreaterThan(invoice_date,2016-04-30)" in out and "LessThanOrEqual(customer_id,1000)" in out


def test_small_dimensions_are_broadcast_without_a_hint(spark, capsys):
    assert "BroadcastHashJoin" in plan_of(relations.order_lines_with_stock_items(spark, data_dir(SF)), capsys)


def test_top_k_without_full_sort(spark, capsys):
    out = plan_of(calendar.top5_orders_latest_year_2014_2015(spark, data_dir(SF)), capsys)
    assert "TakeOrderedAndProject" in out


def test_aggregates_combine_before_the_shuffle_and_stay_in_the_jvm(spark, capsys):
    out = plan_of(reports.stock_item_monthly_sales(spark, data_dir(SF)), capsys)
    assert "partial_sum" in out and "partial_count" in out
    assert "Python" not in out and "ArrowEval" not in out
