"""The landed order changes: de-duplication, audits, reconstruction and mark-based replay.

``order_changes`` holds the rows of daily change extractions (``extract_run``), with
whole-row copies where batches were landed twice. The lake copy of the orders starts as
``order_headers`` and the lake's load state as ``load_marks``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom import ingest
from lakeloom.functions.dates import ts_literal
from lakeloom.lake import Lake, LoadState
from lakeloom.operators.merge import distinct_per_key, latest_per_key, partial_update, upsert
from lakeloom.plans.inputs import table
from lakeloom.plans.workspace import fresh_lake

SCHEMA = "Sales"
ORDERS = "order_headers"
RUN = "extract_run"
LANDING_COLUMNS = (RUN, "extracted_at")
LOOKBACK = dt.timedelta(days=3)


def _changes(spark, source_dir):
    return table(spark, source_dir, "order_changes")


def distinct_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct landed change row once (all columns compared, NULLs equal)."""
    return _changes(spark, source_dir).dropDuplicates()


DISTINCT_ORDER_CHANGES_SQL = """
SELECT DISTINCT * FROM order_changes
"""


def order_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per changed order: runs that carried it, first and last run and edit, and lake presence."""
    per_order = (_changes(spark, source_dir).groupBy("order_id")
                 .agg(F.countDistinct(RUN).alias("run_count"),
                      F.min(RUN).alias("first_run"), F.max(RUN).alias("last_run"),
                      F.min("last_edited_when").alias("first_edit"),
                      F.max("last_edited_when").alias("last_edit")))
    lake_ids = table(spark, source_dir, ORDERS).select(F.col("order_id").alias("_lake_id"))
    joined = per_order.join(lake_ids, per_order["order_id"] == lake_ids["_lake_id"], "left")
    return joined.select("order_id", "run_count", "first_run", "last_run", "first_edit", "last_edit",
                         F.col("_lake_id").isNotNull().alias("in_lake"))


ORDER_VERSION_HISTORY_SQL = """
SELECT c.order_id, count(DISTINCT c.extract_run) AS run_count, min(c.extract_run) AS first_run,
       max(c.extract_run) AS last_run, min(c.last_edited_when) AS first_edit, max(c.last_edited_when) AS last_edit,
       bool_or(o.order_id IS NOT NULL) AS in_lake
FROM order_changes c LEFT JOIN order_headers o ON o.order_id = c.order_id GROUP BY c.order_id
"""


def extract_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extraction run: rows, distinct orders, repeated copies, new orders, rows without edit time."""
    changes = _changes(spark, source_dir)
    counts = (changes.groupBy(RUN)
              .agg(F.count(F.lit(1)).alias("rows_landed"),
                   F.countDistinct("order_id").alias("distinct_orders"),
                   F.count(F.when(F.col("last_edited_when").isNull(), 1)).alias("null_edit_rows")))
    distinct_rows = changes.dropDuplicates().groupBy(RUN).agg(F.count(F.lit(1)).alias("_distinct_rows"))
    lake_ids = table(spark, source_dir, ORDERS).select("order_id")
    first_seen = (changes.select("order_id", RUN).join(lake_ids, "order_id", "left_anti")
                  .groupBy("order_id").agg(F.min(RUN).alias(RUN))
                  .groupBy(RUN).agg(F.count(F.lit(1)).alias("new_orders")))
    return (counts.join(distinct_rows, RUN).join(first_seen, RUN, "left")
            .select(RUN, "rows_landed", "distinct_orders",
                    (F.col("rows_landed") - F.col("_distinct_rows")).alias("duplicate_rows"),
                    F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"),
                    "null_edit_rows"))


EXTRACT_RUN_AUDIT_SQL = """
WITH c AS (SELECT extract_run, count(*) AS rows_landed, count(DISTINCT order_id) AS distinct_orders,
                  count(*) FILTER (WHERE last_edited_when IS NULL) AS null_edit_rows
           FROM order_changes GROUP BY extract_run),
d AS (SELECT extract_run, count(*) AS n FROM (SELECT DISTINCT * FROM order_changes) GROUP BY extract_run),
f AS (SELECT extract_run, count(*) AS new_orders FROM (
        SELECT order_id, min(extract_run) AS extract_run FROM order_changes
        WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY order_id) GROUP BY extract_run)
SELECT c.extract_run, c.rows_landed, c.distinct_orders, c.rows_landed - d.n AS duplicate_rows,
       coalesce(f.new_orders, 0) AS new_orders, c.null_edit_rows
FROM c JOIN d USING (extract_run) LEFT JOIN f USING (extract_run)
"""


def current_orders(orders: DataFrame, changes: DataFrame, keys=("order_id",), batch_column: str = RUN,
                   drop_columns=LANDING_COLUMNS) -> DataFrame:
    """The orders after every landed version is applied in batch order, without marks.

    Equivalent to applying the batches one after another: each key present in the changes
    takes its row from its highest batch. Computed in one pass as a partial+final
    ``max_by`` aggregation and one upsert; a batch with two different rows for a key
    raises.
    """
    keys = list(keys)
    landed = distinct_per_key(changes, [batch_column, *keys])
    latest = latest_per_key(landed, keys, batch_column).drop(*drop_columns)
    return upsert(orders, latest, keys, check=False)


def reconstruct_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source's current orders, rebuilt from the lake copy and every landed version, saved."""
    lake = fresh_lake(spark)
    merged = current_orders(table(spark, source_dir, ORDERS), _changes(spark, source_dir))
    lake.write(SCHEMA, ORDERS, merged)
    return lake.read(SCHEMA, ORDERS)


RECONSTRUCT_CURRENT_ORDERS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (extract_run, extracted_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extract_run DESC) AS rn FROM order_changes)
  WHERE rn = 1)
SELECT * FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL SELECT * FROM latest
"""


def merge_partial_update_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order versions merged in: comment and edit time updated on a match, new orders inserted."""
    changes = _changes(spark, source_dir)
    latest = latest_per_key(distinct_per_key(changes, [RUN, "order_id"]), ["order_id"], RUN).drop(*LANDING_COLUMNS)
    merged = partial_update(table(spark, source_dir, ORDERS), latest, ["order_id"],
                            ["comments", "last_edited_when"], check=False)
    return merged.select("order_id", "customer_id", "picked_by_person_id", "comments",
                         "picking_completed_when", "last_edited_by", "last_edited_when")


MERGE_PARTIAL_UPDATE_ORDERS_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extract_run DESC) AS rn FROM order_changes)
  WHERE rn = 1)
SELECT coalesce(t.order_id, s.order_id) AS order_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.picked_by_person_id ELSE s.picked_by_person_id END AS picked_by_person_id,
       CASE WHEN s.order_id IS NOT NULL THEN s.comments ELSE t.comments END AS comments,
       CASE WHEN t.order_id IS NOT NULL THEN t.picking_completed_when ELSE s.picking_completed_when END AS picking_completed_when,
       CASE WHEN t.order_id IS NOT NULL THEN t.last_edited_by ELSE s.last_edited_by END AS last_edited_by,
       CASE WHEN s.order_id IS NOT NULL THEN s.last_edited_when ELSE t.last_edited_when END AS last_edited_when
FROM order_headers t FULL OUTER JOIN s ON t.order_id = s.order_id
"""


def adopt_lake(spark: SparkSession, source_dir: str) -> Lake:
    """A fresh lake holding the given lake copy of the orders and the given load state."""
    lake = fresh_lake(spark)
    lake.write(SCHEMA, ORDERS, table(spark, source_dir, ORDERS))
    LoadState(lake, SCHEMA).replace(table(spark, source_dir, "load_marks"))
    return lake


def replayed_lake(spark: SparkSession, source_dir: str, lookback: dt.timedelta | None = None) -> Lake:
    """The adopted lake after the landed runs are replayed by mark and keyed upsert."""
    lake = adopt_lake(spark, source_dir)
    ingest.replay_batches(lake, SCHEMA, ORDERS, _changes(spark, source_dir), RUN, ["order_id"],
                          lookback=lookback, drop_columns=["extracted_at"])
    return lake


def incremental_load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake copy of the orders after replaying the daily extracts by mark and upsert."""
    return replayed_lake(spark, source_dir).read(SCHEMA, ORDERS)


def load_marks_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load-state table after the order replay."""
    return LoadState(replayed_lake(spark, source_dir), SCHEMA).rows()


def incremental_load_with_lookback(spark: SparkSession, source_dir: str, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """The order replay with a look-back, so late-committed edits are still applied."""
    return replayed_lake(spark, source_dir, lookback).read(SCHEMA, ORDERS)


def missed_changes(changes: DataFrame, progress: DataFrame, batch_column: str = RUN,
                   edit_column: str = "last_edited_when", lookback: dt.timedelta | None = None) -> DataFrame:
    """Landed rows a mark-based replay did not apply, with the mark in effect and the reason.

    ``progress`` is the replay's log (one row per batch with the mark before it), so the
    join partner per row is one of a handful of batches.
    """
    marks = progress.select(F.col("batch_id").cast(changes.schema[batch_column].dataType).alias(batch_column),
                            F.col("mark_before").alias("mark_at_run"))
    rows = changes.select(batch_column, "order_id", edit_column).dropDuplicates()
    threshold = F.col("mark_at_run") - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS") if lookback else F.col("mark_at_run")
    joined = rows.join(marks, batch_column, "inner")
    reason = F.when(F.col(edit_column).isNull(), "null_edit_time").when(F.col(edit_column) <= threshold, "not_after_mark")
    return (joined.select(batch_column, "order_id", edit_column, "mark_at_run", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def missed_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order rows the default replay leaves out, and why; written to a quarantine table."""
    lake = replayed_lake(spark, source_dir)
    progress = ingest.applied_batches(lake, SCHEMA, ORDERS)
    lake.write(SCHEMA, "order_changes_quarantine", missed_changes(_changes(spark, source_dir), progress))
    return lake.read(SCHEMA, "order_changes_quarantine")


def extract_window(rows: DataFrame, mark, lookback: dt.timedelta, edit_column: str = "last_edited_when") -> DataFrame:
    """Rows an extraction with look-back takes: edited after ``mark - lookback``.

    ``late_commit`` marks rows at or before the mark itself: edits committed after the
    previous extraction had already passed their edit time, which a strict ``> mark``
    extraction would lose. Re-taking rows inside the window is safe because the upsert
    that consumes them is idempotent.
    """
    start = ts_literal(mark - lookback)
    return (rows.where(F.col(edit_column).isNotNull() & (F.col(edit_column) > start))
            .withColumn("window_start", start)
            .withColumn("late_commit", F.col(edit_column) <= ts_literal(mark)))


def consistent_extract_under_concurrent_edits(spark: SparkSession, source_dir: str,
                                              lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """The change set an extraction takes from the source while edits keep arriving.

    The source's current orders are the lake copy with every landed version applied; the
    extraction reads those edited after the stored mark minus the look-back, so edits that
    committed late (edit time before the mark) are still taken, and flags them.
    """
    from lakeloom.lake import lookup_marks

    source_now = current_orders(table(spark, source_dir, ORDERS), _changes(spark, source_dir))
    wanted = spark.createDataFrame([(ORDERS,)], "table_name string")
    mark = lookup_marks(wanted, table(spark, source_dir, "load_marks")).first()["mark"]
    return (extract_window(source_now, mark, lookback)
            .select("order_id", "customer_id", "last_edited_when", "window_start", "late_commit"))


CONSISTENT_EXTRACT_UNDER_CONCURRENT_EDITS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (extract_run, extracted_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extract_run DESC) AS rn FROM order_changes)
  WHERE rn = 1),
now AS (SELECT * FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM latest) UNION ALL SELECT * FROM latest),
m AS (SELECT coalesce(max(highest_update_timestamp), TIMESTAMP '1900-01-01') AS mark FROM load_marks
      WHERE lower(table_name) = 'order_headers')
SELECT order_id, customer_id, last_edited_when, m.mark - INTERVAL 3 DAY AS window_start, last_edited_when <= m.mark AS late_commit
FROM now, m WHERE last_edited_when > m.mark - INTERVAL 3 DAY
"""


FIRST_LOAD = "2016-05-20 03:00:00"  #: when the lake copy of the orders was made
OPEN_END = "9999-12-31 23:59:59.999999"


def order_version_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order with the time span in which it held; repeats of a version are left out.

    All steps work on the orders' own partitions, so the rows are shuffled once.
    """
    orders = table(spark, source_dir, ORDERS)
    first = orders.withColumns({RUN: F.lit(None).cast("int"), "valid_from": F.lit(FIRST_LOAD).cast("timestamp_ntz")})
    landed = first.unionByName(_changes(spark, source_dir).withColumnRenamed("extracted_at", "valid_from"))
    versions = landed.repartition("order_id").dropDuplicates(["order_id", RUN])
    in_order = Window.partitionBy("order_id").orderBy(F.col(RUN).asc_nulls_first())
    values = F.struct(*orders.columns)
    new = versions.withColumn("before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("before")))
    new = new.withColumns({"version": F.row_number().over(in_order), "next": F.lead("valid_from").over(in_order)})
    return new.select(
        "order_id", "version", "valid_from", F.coalesce("next", F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("next").isNull().alias("is_current"), *(c for c in orders.columns if c != "order_id"))


VERSIONS_SQL = """
WITH v AS (SELECT 0 AS run, TIMESTAMP '2016-05-20 03:00:00' AS valid_from, h AS o FROM order_headers h
  UNION ALL SELECT extract_run, extracted_at, o FROM (SELECT DISTINCT * FROM order_changes) c,
    LATERAL (SELECT o FROM (SELECT c.order_id, c.customer_id, c.salesperson_person_id, c.picked_by_person_id, c.backorder_order_id,
      c.order_date, c.expected_delivery_date, c.customer_purchase_order_number, c.is_undersupply_backordered, c.comments,
      c.delivery_instructions, c.internal_comments, c.picking_completed_when, c.last_edited_by, c.last_edited_when) o)),
p AS (SELECT *, lag(o) OVER (PARTITION BY o.order_id ORDER BY run) AS old FROM v)
"""

ORDER_VERSION_INTERVALS_SQL = VERSIONS_SQL + """,
n AS (SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS next FROM p WHERE o IS DISTINCT FROM old
      WINDOW w AS (PARTITION BY o.order_id ORDER BY run))
SELECT * EXCLUDE (order_id) FROM (
SELECT o.order_id AS id, version, valid_from, coalesce(next, TIMESTAMP '9999-12-31 23:59:59.999999') AS valid_to,
       next IS NULL AS is_current, unnest(o) FROM n)
"""


def row_differences(held: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``wanted`` that ``held`` lacks or has with other values, and the names of those columns."""
    others = sorted(c for c in wanted.columns if c != key)
    joined = wanted.join(held.select(key, F.struct(*others).alias("_held")), key, "left")
    names = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_held")[c]), F.lit(c)) for c in others)))
    missing = F.col("_held").isNull()
    found = joined.select(key, F.when(missing, "missing").otherwise("different").alias("status"),
                          F.when(missing, F.array().cast("array<string>")).otherwise(names).alias("differing_columns"))
    return found.where("status = 'missing' or size(differing_columns) > 0")


def lake_source_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that differ between the lake after its load by mark and the source, column by column."""
    source = current_orders(table(spark, source_dir, ORDERS), _changes(spark, source_dir))
    return row_differences(incremental_load_orders(spark, source_dir), source, "order_id")


def retire_old_lake_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the order changes, then delete all versions of the lake table but the newest two."""
    lake = replayed_lake(spark, source_dir)
    left = lake.delete_old_versions(SCHEMA, ORDERS, keep=2)
    parts = [lake.read_version(SCHEMA, ORDERS, path).agg(F.count(F.lit(1)).alias("row_count"), F.max("last_edited_when").alias("newest_edit"))
             .select(F.lit(age).alias("version_age"), "row_count", "newest_edit") for age, path in enumerate(reversed(left))]
    return reduce(DataFrame.unionByName, parts)


def changed_months(held: DataFrame, batch: DataFrame) -> DataFrame:
    """Per order month: how many orders of ``batch`` are new to ``held``, changed in it, or left the month."""
    # A small batch finds its orders without a shuffle of all that the lake holds.
    found = held.join(batch.select("order_id"), "order_id", "left_semi")
    joined = batch.join(found.select("order_id", F.struct(*batch.columns).alias("_held")), "order_id", "left")
    month, before = F.trunc("order_date", "month"), F.trunc(F.col("_held.order_date"), "month")
    new, changed = F.col("_held").isNull(), ~F.struct(*batch.columns).eqNullSafe(F.col("_held"))
    none = F.lit(0)
    counted = ("inserted_orders", "changed_orders", "removed_orders")

    def event(of, *numbers):
        return F.struct(of.alias("order_month"), *(n.cast("int").alias(c) for n, c in zip(numbers, counted, strict=True)))

    events = joined.select(F.inline(F.array(event(month, new, ~new & changed, none), event(before, none, none, before != month))))
    sums = events.where("order_month is not null").groupBy("order_month").agg(*(F.sum(c).alias(c) for c in counted))
    return sums.where(" + ".join(counted) + " > 0")


def upserted_copy(spark: SparkSession, source_dir: str) -> tuple[Lake, DataFrame]:
    """A lake whose copy of the orders has all landed runs, and the order months that each run changed.

    A run writes the orders that it changes; the rest of the copy stays as it is. The landed rows are
    read once and kept by run, so that a run reads only its own.
    """
    lake, orders = fresh_lake(spark), table(spark, source_dir, ORDERS)
    lake.write(SCHEMA, ORDERS, orders)
    changes, report = _changes(spark, source_dir), lake.new_version_dir(SCHEMA, "changed_order_months")
    landed = distinct_per_key(changes.select(RUN, *orders.columns), [RUN, "order_id"])
    landed = ingest.stage(lake, SCHEMA, "order_changes", landed.hint("rebalance", F.col(RUN)), partition_by=[RUN])
    for run in sorted(r[0] for r in landed.select(RUN).distinct().collect()):
        batch = landed.where(F.col(RUN) == run).select(*orders.columns)
        changed_months(lake.read(SCHEMA, ORDERS), batch).write.parquet(f"{report}/{RUN}={run}")
        lake.upsert(SCHEMA, ORDERS, batch, ["order_id"])
    columns = "order_month date, inserted_orders bigint, changed_orders bigint, removed_orders bigint"
    if not lake.has_files(report):
        return lake, spark.createDataFrame([], f"{RUN} int, {columns}")
    found = spark.read.schema(f"{columns}, {RUN} int").parquet(report)
    return lake, found.select(RUN, "order_month", "inserted_orders", "changed_orders", "removed_orders")


def upsert_changed_part_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order months that each landed run changed, as the runs are merged into the lake copy."""
    return upserted_copy(spark, source_dir)[1]


UPSERT_CHANGED_PART_OF_ORDERS_SQL = VERSIONS_SQL + """,
e AS (SELECT run, date_trunc('month', o.order_date) AS m, (old IS NULL)::INT AS i,
             (old IS NOT NULL AND o IS DISTINCT FROM old)::INT AS c, 0 AS r FROM p WHERE run > 0
  UNION ALL SELECT run, date_trunc('month', old.order_date), 0, 0, 1 FROM p
  WHERE run > 0 AND date_trunc('month', old.order_date) <> date_trunc('month', o.order_date))
SELECT run, m::DATE AS order_month, sum(i)::BIGINT, sum(c)::BIGINT, sum(r)::BIGINT FROM e GROUP BY 1, 2 HAVING sum(i + c + r) > 0
"""
