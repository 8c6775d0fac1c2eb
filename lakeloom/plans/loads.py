"""Load jobs: discover the source, land it in the lake, keep marks, recover, export.

Each job runs against a fresh lake of its own (see ``workspace.fresh_lake``) and returns
what it reads back from that lake, so the result reflects what was really stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.functions.dates import ts_literal
from lakeloom.lake import Lake, LoadState, lookup_marks
from lakeloom.plans.inputs import table
from lakeloom.plans.relations import orphan_lines
from lakeloom.plans.workspace import fresh_lake
from lakeloom.sources.catalog import primary_keys, source_tables
from lakeloom.sources.files import FolderSource

SOURCE_SCHEMA = "Sales"
ALL_SCHEMAS = ("Sales", "Warehouse", "Application", "sys")
HELD_SCHEMAS = ("Sales", "Warehouse", "Application")

# CSV options under which text round-trips exactly: no trimming, NULL written as \N,
# quotes doubled, records may span lines, timestamps keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def discover_source_tables(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Tables and views of one source schema that a load should copy (history tables left out)."""
    return source_tables(FolderSource(spark, source_dir).catalog_tables(), schema)


DISCOVER_SOURCE_TABLES_SQL = """
SELECT table_schema, table_name, table_type FROM catalog_tables
WHERE lower(table_schema) = 'sales' AND NOT contains(lower(table_name), 'archive')
"""


def discover_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loadable base table with its full primary key in key order, scoped by schema."""
    src = FolderSource(spark, source_dir)
    return primary_keys(src.catalog_tables(), src.catalog_key_columns())


DISCOVER_PRIMARY_KEYS_SQL = """
SELECT t.table_schema, t.table_name,
       coalesce((SELECT list(k.column_name ORDER BY k.ordinal_position) FROM catalog_key_columns k
                 WHERE k.constraint_type = 'PRIMARY KEY' AND lower(k.table_schema) = lower(t.table_schema)
                   AND lower(k.table_name) = lower(t.table_name)), []) AS key_columns
FROM catalog_tables t
WHERE t.table_type = 'BASE TABLE' AND lower(t.table_schema) <> 'sys' AND NOT contains(lower(t.table_name), 'archive')
"""


def bootstrap_load_schema(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Create the lake schema and land every discovered base table of it that is not landed yet."""
    return ingest.bootstrap_schema(FolderSource(spark, source_dir), fresh_lake(spark), schema)


def bootstrap_load_schemas(spark: SparkSession, source_dir: str, schemas=ALL_SCHEMAS) -> DataFrame:
    """Bootstrap several source schemas in one run; the system schema is skipped."""
    return ingest.bootstrap_schemas(FolderSource(spark, source_dir), fresh_lake(spark), list(schemas))


def load_tolerating_failures(spark: SparkSession, source_dir: str, held=HELD_SCHEMAS) -> DataFrame:
    """Load every schema that the source lists into one lake; tables that can't be read are logged and reported as failed.

    The export holds the tables of the ``held`` schemas only.
    """
    return ingest.load_available(FolderSource(spark, source_dir, schemas=held), fresh_lake(spark))


LOAD_TOLERATING_FAILURES_SQL = """
WITH t AS (SELECT table_schema, table_name, lower(table_schema) IN ('sales', 'warehouse', 'application') AS held FROM catalog_tables
  WHERE table_type = 'BASE TABLE' AND lower(table_schema) <> 'sys' AND NOT contains(lower(table_name), 'archive'))
SELECT table_schema, table_name, CASE WHEN held THEN 'loaded' ELSE 'failed' END AS status, CASE WHEN held THEN CASE table_name
  WHEN 'order_headers' THEN (SELECT count(*) FROM order_headers) WHEN 'order_lines' THEN (SELECT count(*) FROM order_lines)
  WHEN 'invoice_headers' THEN (SELECT count(*) FROM invoice_headers) WHEN 'customer_accounts' THEN (SELECT count(*) FROM customer_accounts)
  WHEN 'stock_items' THEN (SELECT count(*) FROM stock_items) WHEN 'staff' THEN (SELECT count(*) FROM staff) END END AS rows_loaded
FROM t
"""


def ensure_load_state_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake's load-state table after ensuring it twice: existing rows are kept untouched.

    The lake's current state is the given ``load_marks`` table, adopted as the state.
    """
    state = LoadState(fresh_lake(spark), SOURCE_SCHEMA)
    state.replace(table(spark, source_dir, "load_marks"))
    state.ensure()
    return state.ensure()


def load_mark_lookup(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Each base table to load with its stored mark, or the default mark when it has none."""
    tables = (discover_source_tables(spark, source_dir, schema)
              .where(F.col("table_type") == "BASE TABLE").select("table_name"))
    return lookup_marks(tables, table(spark, source_dir, "load_marks"))


LOAD_MARK_LOOKUP_SQL = """
SELECT t.table_name,
       coalesce((SELECT max(m.highest_update_timestamp) FROM load_marks m WHERE lower(m.table_name) = lower(t.table_name)),
                TIMESTAMP '1900-01-01 00:00:00') AS mark
FROM catalog_tables t
WHERE lower(t.table_schema) = 'sales' AND NOT contains(lower(t.table_name), 'archive') AND t.table_type = 'BASE TABLE'
"""


def full_refresh_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake copy of the customers after a full reload (the table has no edit-time column)."""
    source, lake = FolderSource(spark, source_dir), fresh_lake(spark)
    for _ in range(2):  # the first run copies the table, the second compares it with the source
        ingest.full_refresh(source, lake, SOURCE_SCHEMA, "customer_accounts", key_columns=["customer_id"])
    return lake.read(SOURCE_SCHEMA, "customer_accounts")


def load_audit(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Per catalog table of the schema: what a bootstrap load did, with rows and marks."""
    src = FolderSource(spark, source_dir)
    lake = fresh_lake(spark)
    stored = table(spark, source_dir, "load_marks")
    ingest.bootstrap_schema(src, lake, schema)
    return ingest.load_audit(src, lake, schema, stored)


def recover_lake_catalog(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Land a schema, lose the catalog, and re-register every table from storage.

    The lost catalog is modelled by a second lake on the same storage with catalog names of
    its own, which starts empty. Returns the row count read by name per recovered table.
    """
    landed = fresh_lake(spark)
    ingest.bootstrap_schema(FolderSource(spark, source_dir), landed, schema)
    recovered = Lake(spark, landed.root, namespace_prefix=landed.prefix + "recovered_")
    restored = [(s, t) for s, t, _ in recovered.recover() if t not in ingest.INTERNAL_TABLES]
    parts = [recovered.read(s, t).agg(F.count(F.lit(1)).alias("rows_registered"))
             .select(F.lit(t).alias("table_name"), "rows_registered") for s, t in restored]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order lines to a lake location, register it by name, read it back by name."""
    lake = fresh_lake(spark)
    path = f"{lake.table_dir(SOURCE_SCHEMA, 'order_lines')}/current"
    lines = table(spark, source_dir, "order_lines")
    lines.write.format("parquet").mode("overwrite").save(path)
    lake.register_if_absent(SOURCE_SCHEMA, "order_lines", path)
    lake.register_if_absent(SOURCE_SCHEMA, "order_lines", path)
    by_location = spark.read.format("parquet").load(path)
    by_name = lake.read(SOURCE_SCHEMA, "order_lines")
    if by_location.schema != by_name.schema or by_name.schema != lines.schema:
        raise ValueError("the registered table does not read back with the written columns and types")
    return by_name.select(
        "order_line_id", "order_id", "stock_item_id", "description", "unit_price",
        "picking_completed_when", "last_edited_when")


LAKE_TABLE_ROUNDTRIP_SQL = """
SELECT order_line_id, order_id, stock_item_id, description, unit_price, picking_completed_when, last_edited_when
FROM order_lines
"""


def partitioned_source_read(spark: SparkSession, source_dir: str, num_slices: int | None = None) -> DataFrame:
    """The order lines read as parallel key ranges of the line id, more of them for a larger table."""
    return (FolderSource(spark, source_dir).read_slices("order_lines", "order_line_id", num_slices)
            .select("order_line_id", "order_id", "stock_item_id", "quantity", "last_edited_when"))


PARTITIONED_SOURCE_READ_SQL = """
SELECT order_line_id, order_id, stock_item_id, quantity, last_edited_when FROM order_lines
"""


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def guard_backslashes(df: DataFrame) -> DataFrame:
    r"""Double a text's first backslash, so that a text that reads ``\N`` isn't taken for NULL in a CSV file."""
    return df.withColumns({c: F.regexp_replace(F.col(c), r"\A\\", r"\\\\") for c in _texts(df)})


def unguard_backslashes(df: DataFrame) -> DataFrame:
    """Undo ``guard_backslashes``."""
    return df.withColumns({c: F.regexp_replace(F.col(c), r"\A\\\\", r"\\") for c in _texts(df)})


def export_orders_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders saved as a CSV catalog table and read back with their declared types."""
    lake = fresh_lake(spark)
    lake.write(SOURCE_SCHEMA, "order_headers_csv", guard_backslashes(table(spark, source_dir, "order_headers")),
               fmt="csv", options=CSV_OPTIONS)
    return unguard_backslashes(lake.read(SOURCE_SCHEMA, "order_headers_csv")).select(
        "order_id", "customer_purchase_order_number", "comments", "delivery_instructions",
        "picking_completed_when", "last_edited_when")


EXPORT_ORDERS_CSV_SQL = """
SELECT order_id, customer_purchase_order_number, comments, delivery_instructions, picking_completed_when, last_edited_when
FROM order_headers
"""


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is unknown, written to a quarantine table and read back."""
    lake = fresh_lake(spark)
    lake.write(SOURCE_SCHEMA, "order_lines_quarantine", orphan_lines(spark, source_dir))
    return lake.read(SOURCE_SCHEMA, "order_lines_quarantine")


ORPHAN_ORDER_LINES_SQL = """
SELECT order_line_id, order_id, stock_item_id, quantity FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = l.order_id)
"""


def scheduled_load_schema(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """Two scheduled runs of the whole loader over one source schema.

    The first run bootstraps every table; the second finds no edits after the stored marks
    for the incremental tables (nothing is rewritten) and refreshes the others in full.
    Returns the report of the second run, which must equal the source row counts.
    """
    source = FolderSource(spark, source_dir)
    lake = fresh_lake(spark)
    ingest.load_schema(source, lake, schema)
    return ingest.load_schema(source, lake, schema)


SCHEDULED_LOAD_SCHEMA_SQL = """
SELECT 'order_headers' AS table_name, count(*) AS rows_loaded, 'incremental' AS load_mode,
       max(last_edited_when) AS highest_update_timestamp FROM order_headers
UNION ALL SELECT 'order_lines', count(*), 'incremental', max(last_edited_when) FROM order_lines
UNION ALL SELECT 'invoice_headers', count(*), 'incremental', max(last_edited_when) FROM invoice_headers
UNION ALL SELECT 'customer_accounts', count(*), 'full', NULL FROM customer_accounts
"""


def load_freshness(spark: SparkSession, source_dir: str, schema: str = SOURCE_SCHEMA) -> DataFrame:
    """How far each incrementally loadable table's stored mark lags behind its source.

    Per base table with an edit-time column: the newest source edit, the stored mark (by
    the mark-lookup rule), the lag in seconds and the rows an incremental run would take
    now. Marks are a few rows of metadata; each table is scanned once for the figures.
    """
    source = FolderSource(spark, source_dir)
    plans = [p for p in ingest.plan_schema(source, schema) if p.edit_column]
    names = spark.createDataFrame([(p.table_name,) for p in plans], "table_name string")
    marks = {r["table_name"]: r["mark"] for r in lookup_marks(names, table(spark, source_dir, "load_marks")).collect()}
    parts = []
    for p in plans:
        edit = F.col(p.edit_column)
        mark = ts_literal(marks[p.table_name])
        parts.append(source.read(p.table_name).agg(
            F.max(edit).alias("source_max_edit"), F.count(F.when(edit > mark, 1)).alias("pending_rows"))
            .select(F.lit(p.table_name).alias("table_name"), "source_max_edit", mark.alias("stored_mark"),
                    F.floor((F.col("source_max_edit") - mark).cast("interval second").cast("decimal(20,6)")).cast("bigint").alias("lag_seconds"),
                    "pending_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LOAD_FRESHNESS_SQL = """
WITH m AS (
  SELECT t.table_name,
         coalesce((SELECT max(highest_update_timestamp) FROM load_marks l WHERE lower(l.table_name) = lower(t.table_name)),
                  TIMESTAMP '1900-01-01') AS mark
  FROM (VALUES ('order_headers'), ('order_lines'), ('invoice_headers')) t(table_name)),
s AS (
  SELECT 'order_headers' AS table_name, last_edited_when AS e FROM order_headers
  UNION ALL SELECT 'order_lines', last_edited_when FROM order_lines
  UNION ALL SELECT 'invoice_headers', last_edited_when FROM invoice_headers)
SELECT s.table_name, max(s.e) AS source_max_edit, any_value(m.mark) AS stored_mark,
       CAST(floor(date_diff('microsecond', any_value(m.mark), max(s.e)) / 1000000) AS BIGINT) AS lag_seconds,
       count(*) FILTER (WHERE s.e > m.mark) AS pending_rows
FROM s JOIN m USING (table_name) GROUP BY s.table_name
"""
