"""The JDBC source against an in-memory embedded database (no server, no port)."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.plans.workspace import fresh_lake
from lakeloom.sources.jdbc import JdbcSource

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def run_sql(spark, url, statements):
    """Set up the test database through a plain JDBC connection."""
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(DRIVER)
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
    finally:
        conn.close()


@pytest.fixture(scope="module")
def source(spark):
    url = f"jdbc:derby:memory:src{uuid.uuid4().hex[:8]};create=true"
    # Made-up source rows for the test.
    run_sql(spark, url, [
        "CREATE SCHEMA sales",
        "CREATE TABLE sales.orders (order_id BIGINT PRIMARY KEY, note VARCHAR(50), last_edited_when TIMESTAMP)",
        "INSERT INTO sales.orders VALUES (1, 'first', TIMESTAMP('2016-05-20 10:00:00'))",
        "INSERT INTO sales.orders VALUES (2, NULL, TIMESTAMP('2016-05-20 11:00:00'))",
        "INSERT INTO sales.orders VALUES (3, 'late', TIMESTAMP('2016-05-20 12:00:00.000001'))",
        "INSERT INTO sales.orders VALUES (4, 'none', NULL)",
        "CREATE TABLE sales.customers (customer_id BIGINT PRIMARY KEY, name VARCHAR(50))",
        "INSERT INTO sales.customers VALUES (10, 'a'), (11, 'b')",
    ])
    catalog = ("SELECT 'db' AS table_catalog, s.schemaname AS table_schema, t.tablename AS table_name, "
               "'BASE TABLE' AS table_type FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid "
               "WHERE t.tabletype = 'T'")
    keys = ("SELECT RTRIM(c) AS constraint_name, RTRIM(t) AS constraint_type, "
            "RTRIM(s) AS table_schema, RTRIM(n) AS table_name, "
            "RTRIM(k) AS column_name, p AS ordinal_position FROM (VALUES "
            "('PK', 'PRIMARY KEY', 'SALES', 'ORDERS', 'ORDER_ID', 1), "
            "('PK2', 'PRIMARY KEY', 'SALES', 'CUSTOMERS', 'CUSTOMER_ID', 1)) AS v(c, t, s, n, k, p)")
    return JdbcSource(spark, url, {"driver": DRIVER, "preferTimestampNTZ": "true"}, limit_style="fetch_first", slice_style="row_number",
                      catalog_tables_sql=catalog, catalog_key_columns_sql=keys)


def test_read_preview_and_query(source):
    assert source.read("ORDERS", "SALES").count() == 4
    assert len(source.preview("ORDERS", 2, "SALES").collect()) == 2
    assert source.query("SELECT COUNT(*) AS n FROM sales.customers").first()[0] == 2
    with pytest.raises(Exception):
        source.read("NO_SUCH_TABLE", "SALES")


def test_changed_rows_filtered_at_the_source(source, capsys):
    mark = dt.datetime(2016, 5, 20, 12, 0, 0)
    changed = source.read_changed("ORDERS", "LAST_EDITED_WHEN", mark, "SALES")
    changed.explain()
    assert "PushedFilters: [*IsNotNull(LAST_EDITED_WHEN), *GreaterThan(LAST_EDITED_WHEN" in capsys.readouterr().out
    assert [r.ORDER_ID for r in changed.collect()] == [3]


def test_slices_cover_every_row_once(source):
    sliced = source.read_slices("ORDERS", "ORDER_ID", 3, "SALES")
    assert sliced.rdd.getNumPartitions() >= 3
    assert sorted(r.ORDER_ID for r in sliced.collect()) == [1, 2, 3, 4]


def test_bootstrap_and_incremental_from_jdbc(spark, source):
    lake = fresh_lake(spark)
    report = {r.table_name: r for r in ingest.bootstrap_schema(source, lake, "SALES", edit_column="last_edited_when").collect()}
    assert report["ORDERS"].load_mode == "incremental" and report["ORDERS"].rows_loaded == 4
    assert report["CUSTOMERS"].load_mode == "full"
    plan = [p for p in ingest.plan_schema(source, "SALES") if p.table_name == "ORDERS"][0]
    assert ingest.incremental_load(source, lake, "SALES", plan).rows_applied == 0
    run_sql(spark, source.url, ["UPDATE sales.orders SET note = 'again', last_edited_when = TIMESTAMP('2016-05-21 09:00:00') WHERE order_id = 1"])
    result = ingest.incremental_load(source, lake, "SALES", plan)
    assert result.rows_applied == 1 and result.mark_after == dt.datetime(2016, 5, 21, 9, 0, 0)
    notes = {r.ORDER_ID: r.NOTE for r in lake.read("SALES", "ORDERS").collect()}
    assert notes == {1: "again", 2: None, 3: "late", 4: "none"}


def test_copies_are_read_in_slices_of_the_key(source):
    whole = JdbcSource(source.spark, source.url, source.properties, slice_rows=2, slice_style="row_number").read_whole("ORDERS", ["ORDER_ID"], "SALES")
    assert whole.rdd.getNumPartitions() == 2
    assert sorted(r.ORDER_ID for r in whole.collect()) == [1, 2, 3, 4]


def test_slices_of_a_key_with_gaps_hold_similar_numbers_of_rows(spark):
    url = f"jdbc:derby:memory:gaps{uuid.uuid4().hex[:8]};create=true"
    ids = [*range(60), *range(10**9, 10**9 + 40)]  # made up: two runs of ids far apart
    run_sql(spark, url, ["CREATE TABLE far (id BIGINT)", f"INSERT INTO far VALUES {', '.join(f'({i})' for i in ids)}", "INSERT INTO far VALUES (NULL)"])
    sliced = JdbcSource(spark, url, {"driver": DRIVER}, slice_style="row_number").read_slices("FAR", "ID", 5)
    sizes = [r["count"] for r in sliced.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 101 and len(sizes) == 5 and max(sizes) <= 23
