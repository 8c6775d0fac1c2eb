"""Extract and load: bootstrap, incremental upsert by high-water mark, full refresh, audit.

Per table the loader chooses its mode from the source's metadata: a table with an
edit-time column and a primary key is loaded incrementally, any other table is refreshed
in full. Metadata (table lists, keys, marks) is the only thing collected to the driver;
table data always moves executor to storage.

Order of commits per incremental batch: the lake table first, then the mark, then the
progress log. A stop between two steps only makes the next run re-apply an idempotent
upsert, never skip rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.dates import ts_literal
from lakeloom.lake import Lake, LoadState, quote_ident
from lakeloom.operators.compare import table_changes
from lakeloom.operators.merge import DuplicateKeyError, distinct_per_key
from lakeloom.session import fresh_name
from lakeloom.sources.catalog import HISTORY_MARKER, SYSTEM_SCHEMA, primary_keys, source_tables

EDIT_COLUMN = "last_edited_when"
# Lake tables that hold the loader's own bookkeeping rather than source data.
INTERNAL_TABLES = frozenset({"load_state"})



@dataclass
class TablePlan:
    table_schema: str
    table_name: str
    table_type: str
    key_columns: list[str] = field(default_factory=list)
    edit_column: str | None = None

    @property
    def mode(self) -> str:
        if self.table_type != "BASE TABLE":
            return "view"
        return "incremental" if (self.edit_column and self.key_columns) else "full"


def _find_column(columns: Iterable[str], wanted: str) -> str | None:
    for c in columns:
        if c.lower() == wanted.lower():
            return c
    return None


def plan_schema(source, schema: str, exclude: str = HISTORY_MARKER, edit_column: str = EDIT_COLUMN,
                include_views: bool = False) -> list[TablePlan]:
    """The tables of ``schema`` to load, with their keys and edit-time column (metadata only)."""
    catalog = source.catalog_tables()
    tables = source_tables(catalog, schema, exclude)
    keys = primary_keys(catalog, source.catalog_key_columns(), exclude)
    rows = (tables.join(keys, ["table_schema", "table_name"], "left")
            .orderBy("table_name").collect())
    plans = []
    for r in rows:
        if r["table_type"] != "BASE TABLE" and not include_views:
            continue
        plan = TablePlan(r["table_schema"], r["table_name"], r["table_type"], list(r["key_columns"] or []))
        if r["table_type"] == "BASE TABLE":
            plan.edit_column = _find_column(source.read(r["table_name"], r["table_schema"]).columns, edit_column)
        plans.append(plan)
    return plans


def bootstrap_schema(source, lake: Lake, schema: str, exclude: str = HISTORY_MARKER,
                     edit_column: str = EDIT_COLUMN,
                     parallel_tables: int = 4) -> DataFrame:
    """Create the lake namespace and land every discovered base table not landed yet.

    A table whose complete files exist without a catalog entry is registered rather than
    copied again, and keeps its stored mark; without one, its mark is computed from the copy. Incremental
    tables get their mark stored right away, observed while the copy is written, so the
    first incremental run does not re-read everything. Returns the load report.
    """
    lake.create_namespace(schema)
    state = LoadState(lake, schema)
    state.ensure()
    plans = plan_schema(source, schema, exclude, edit_column)
    to_copy, adopted = [], []
    for plan in plans:
        if lake.has_table(schema, plan.table_name):
            continue
        versions = lake.complete_versions(schema, plan.table_name)
        if versions:
            lake.register_version(schema, plan.table_name, versions[-1])
            adopted.append(plan)
            continue
        to_copy.append(plan)

    def copy(plan: TablePlan):
        top = [F.max(F.col(plan.edit_column)).alias("mark")] if plan.mode == "incremental" else []
        written = lake.write(schema, plan.table_name, source.read_whole(plan.table_name, plan.key_columns, plan.table_schema),
                             metrics=top)
        return plan.table_name, written.metrics.get("mark") if top else None, bool(top)

    # Tables are independent: their copy jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_tables, len(to_copy) or 1))) as pool:
        copied = list(pool.map(copy, to_copy))
    marks = {name: mark for name, mark, incremental in copied if incremental}
    if adopted:
        known = {r["name"] for r in state.rows().where("highest_update_timestamp is not null")
                 .select(F.lower("table_name").alias("name")).distinct().collect()}
        marks |= {p.table_name: lake.read(schema, p.table_name).agg(F.max(p.edit_column)).first()[0]
                  for p in adopted if p.mode == "incremental" and p.table_name.lower() not in known}
    state.advance_many(marks)
    return load_report(lake, schema, plans)


def clean_reload(source, lake: Lake, schema: str, exclude: str = HISTORY_MARKER,
                 edit_column: str = EDIT_COLUMN) -> DataFrame:
    """Drop the lake namespace with all its tables and marks, then bootstrap it from scratch.

    Stored copies are retired first: every table is copied again and gets a fresh mark, and
    a load after an interrupted reload doesn't take up a stale copy either.
    """
    lake.retire_versions(schema)
    lake.drop_namespace(schema)
    return bootstrap_schema(source, lake, schema, exclude, edit_column)


def load_report(lake: Lake, schema: str, plans: Sequence[TablePlan]) -> DataFrame:
    """Per landed table: rows in the lake, load mode and the copy's largest edit time."""
    parts = []
    for plan in plans:
        landed = lake.read(schema, plan.table_name)
        top = (F.max(F.col(plan.edit_column)) if plan.mode == "incremental"
               else F.lit(None).cast("timestamp_ntz"))
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows_loaded"), top.alias("highest_update_timestamp"))
                     .select(F.lit(plan.table_name).alias("table_name"), "rows_loaded",
                             F.lit(plan.mode).alias("load_mode"), "highest_update_timestamp"))
    if not parts:
        return lake.spark.createDataFrame(
            [], "table_name string, rows_loaded bigint, load_mode string, highest_update_timestamp timestamp_ntz")
    return reduce(DataFrame.unionByName, parts)


def bootstrap_schemas(source, lake: Lake, schemas: Sequence[str], exclude: str = HISTORY_MARKER,
                      system_schema: str = SYSTEM_SCHEMA) -> DataFrame:
    """Bootstrap several schemas, each its own lake namespace; the system schema is skipped."""
    reports = []
    for schema in schemas:
        if schema.lower() == system_schema.lower():
            continue
        report = bootstrap_schema(source, lake, schema, exclude)
        stored = source_tables(source.catalog_tables(), schema, exclude).select("table_schema", "table_name")
        reports.append(report.join(stored, "table_name").select("table_schema", "table_name", "rows_loaded"))
    return reduce(DataFrame.unionByName, reports)


def load_available(source, lake: Lake, exclude: str = HISTORY_MARKER, edit_column: str = EDIT_COLUMN,
                   parallel_tables: int = 4) -> DataFrame:
    """Land every base table of every schema but the system's; one that can't be read doesn't stop the others.

    Returns ``table_schema``, ``table_name``, ``status`` (``loaded`` or ``failed``) and ``rows_loaded``, NULL for a
    failed table. Of such a table the lake keeps neither rows nor a mark; ``load_failures`` tells the cause. The
    next run tries it again and leaves the tables that have landed as they are.
    """
    listed = primary_keys(source.catalog_tables(), source.catalog_key_columns(), exclude).collect()
    plans = [TablePlan(r["table_schema"], r["table_name"], "BASE TABLE", list(r["key_columns"])) for r in listed]
    for schema in {p.table_schema.lower(): p.table_schema for p in plans}.values():
        lake.create_namespace(schema)
        LoadState(lake, schema).ensure()

    def land(plan: TablePlan):
        """The mark to store for a table, or the error that kept it from landing."""
        schema, name = plan.table_schema, plan.table_name
        try:
            if not lake.has_table(schema, name):
                stored = lake.complete_versions(schema, name)
                if stored:
                    lake.register_version(schema, name, stored[-1])
                else:
                    lake.write(schema, name, source.read_whole(name, plan.key_columns, schema))
            held = lake.read(schema, name)
            plan.edit_column = _find_column(held.columns, edit_column)
            return held.agg(F.max(plan.edit_column)).first()[0] if plan.mode == "incremental" else None
        except Exception as error:  # whatever a source raises is this table's failure alone
            lake.delete_old_versions(schema, name, keep=1)
            _log_failure(lake, plan, error)
            return error

    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        found = list(zip(plans, pool.map(land, plans), strict=True))
    for schema in sorted({p.table_schema for p in plans}):
        state = LoadState(lake, schema)
        known = {r["name"] for r in state.rows().where("highest_update_timestamp is not null").select(F.lower("table_name").alias("name")).distinct().collect()}
        state.advance_many({p.table_name: mark for p, mark in found if p.table_schema == schema and not isinstance(mark, Exception)
                            and p.table_name.lower() not in known})
    columns = "table_schema string, table_name string, status string, rows_loaded bigint"
    failed = lake.spark.createDataFrame([(p.table_schema, p.table_name, "failed", None) for p, e in found if isinstance(e, Exception)], columns)
    loaded = [lake.read(p.table_schema, p.table_name).agg(F.count("*").alias("rows_loaded")).select(
        F.lit(p.table_schema).alias("table_schema"), F.lit(p.table_name).alias("table_name"), F.lit("loaded").alias("status"), "rows_loaded")
        for p, e in found if not isinstance(e, Exception)]
    return reduce(DataFrame.unionByName, loaded, failed)


def _log_failure(lake: Lake, plan: TablePlan, error: Exception) -> None:
    at = dt.datetime.now(dt.timezone.utc)
    record = {"table_schema": plan.table_schema, "table_name": plan.table_name, "failed_at": f"{at:%Y-%m-%d %H:%M:%S.%f}",
              "cause": f"{type(error).__name__}: {error}"}
    lake.put_text(f"{lake.root}/_failures/{at:%Y%m%dT%H%M%S%f}-{fresh_name('')}.json", json.dumps(record))


def load_failures(lake: Lake) -> DataFrame:
    """Every failure that ``load_available`` has logged: the table, the time (UTC) and the cause."""
    records = [json.loads(text) for text in lake.read_texts(f"{lake.root}/_failures")]
    rows = [(r["table_schema"], r["table_name"], r["failed_at"], r["cause"]) for r in records]
    return lake.spark.createDataFrame(rows, "table_schema string, table_name string, failed_at string, cause string").withColumn(
        "failed_at", F.col("failed_at").cast("timestamp_ntz"))


def full_refresh(source, lake: Lake, schema: str, table: str, source_schema: str | None = None,
                 key_columns: Sequence[str] = ()) -> DataFrame:
    """Bring the lake copy up to a full read of the source; source deletes propagate.

    If the key is one whole number and the source can be read several times, only rows that differ
    are written. Else the whole table is copied to a fresh version folder, so readers of the old one
    are not disturbed and a failed source read leaves the old copy in place. No mark is stored.
    """
    lake.create_namespace(schema)
    whole = source.read_whole(table, key_columns, source_schema or schema)
    held = lake.read(schema, table) if source.rereads and len(key_columns) == 1 and lake.has_table(schema, table) else None
    if held is not None and sorted(held.dtypes) == sorted(whole.dtypes) and dict(whole.dtypes)[key_columns[0]] in ("int", "bigint"):
        refresh_differences(lake, schema, table, whole, key_columns[0])
    else:
        lake.write(schema, table, whole)
    return lake.read(schema, table)


def refresh_differences(lake: Lake, schema: str, table: str, wanted: DataFrame, key: str) -> DataFrame:
    """Make the lake copy equal ``wanted`` by writing the rows that differ; returns them (see ``table_changes``)."""
    held = lake.read(schema, table)
    changes = stage(lake, schema, table, table_changes(held, wanted, key))
    gone = F.col("change") == "deleted"
    if not changes.isEmpty():
        lake.upsert(schema, table, changes.where(~gone).select(*held.columns), [key], deleted=changes.where(gone))
    return changes


@dataclass
class BatchResult:
    batch_id: int | None
    mark_before: dt.datetime | None
    mark_after: dt.datetime | None
    rows_applied: int

    @property
    def rewritten(self) -> bool:
        return self.rows_applied > 0


def stage(lake: Lake, schema: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a change set once to the lake's staging area and read it back.

    The source is then read exactly once per batch, and later steps survive the loss of
    executors without recomputing the extraction.
    """
    path = f"{lake.root}/_staging/{schema.lower()}/{table.lower()}/b{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.format("parquet").mode("errorifexists").partitionBy(*partition_by).save(path)
    reader = lake.spark.read.schema(df.schema) if partition_by else lake.spark.read  # without rows there are no partitions to tell the columns
    return reader.parquet(path)


def apply_changes(lake: Lake, schema: str, table: str, changes: DataFrame, key_columns: Sequence[str],
                  edit_column: str = EDIT_COLUMN, lookback: dt.timedelta | None = None,
                  batch_id: int | None = None, mark=None, staged: bool = True,
                  prechecked: bool = False, mark_is_newest: bool = False, follow_columns: bool = False) -> BatchResult:
    """Upsert one change batch into the lake table by high-water mark.

    Candidates are rows with a non-NULL edit time strictly after the stored mark (minus
    ``lookback``), exact copies once; two different rows for one key raise. With no
    candidate nothing is written. Otherwise the candidates are added to the table, then
    the mark advances to the table's largest edit time, then the batch is logged.

    ``staged`` writes the candidates to the staging area first, for sources that should be
    read only once (a database); landed change files are durable already. ``mark`` passes
    a mark the caller already holds. ``prechecked`` says the caller has already removed
    exact copies and verified that the batch has candidates and no conflicting rows, which
    saves that pass. ``mark_is_newest`` says that ``mark`` is the table's largest edit time, so
    that it needn't be looked up if the batch has a later one. ``follow_columns`` takes changes whose columns
    differ from the table's (see ``with_kept_columns``); otherwise they raise.
    """
    state = LoadState(lake, schema)
    if mark is None:
        mark = state.mark_of(table)
    since = mark - lookback if lookback else mark
    target = lake.read(schema, table)
    unknown = {c.lower() for c in changes.columns} - {c.lower() for c in target.columns}
    if unknown and not follow_columns:
        raise ValueError(f"changes of {table} have columns that the lake table lacks: {sorted(unknown)}")
    cand = ((changes if follow_columns else changes.select(*target.columns))
            .where(F.col(edit_column).isNotNull() & (F.col(edit_column) > ts_literal(since))))
    if not prechecked:
        cand = cand.dropDuplicates()
    if staged:
        cand = stage(lake, schema, table, cand)
    keys = list(key_columns)
    if not prechecked:
        stats = (cand.groupBy(*keys).count()
                 .agg(F.sum("count").alias("rows"),
                      F.max(F.when(_keys_present(keys), F.col("count"))).alias("most")).first())
        if stats["most"] is not None and stats["most"] > 1:
            raise DuplicateKeyError(f"batch {batch_id} of {table} holds two different rows for one key")
        if not stats["rows"]:
            result = BatchResult(batch_id, mark, mark, 0)
            if batch_id is not None:
                _log_batch(lake, schema, table, result)
            return result
    if follow_columns:
        cand = with_kept_columns(target, cand, keys)
    written = lake.upsert(schema, table, cand, keys, metrics=[F.count(F.lit(1)).alias("rows"), F.max(edit_column).alias("newest")])
    new_mark = written.metrics["newest"]
    if not (mark_is_newest and new_mark is not None and new_mark >= mark):
        new_mark = lake.read(schema, table).agg(F.max(edit_column)).first()[0]
    state.advance(table, new_mark)
    result = BatchResult(batch_id, mark, new_mark if new_mark is not None else mark, int(written.metrics["rows"]))
    if batch_id is not None:
        _log_batch(lake, schema, table, result)
    return result


def with_kept_columns(held: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``changes`` with the columns of ``held`` that they lack, holding the values that the rows with their keys have there.

    A source that dropped a column so leaves the stored values as they are. Columns that only the changes
    have stay too; ``Lake.upsert`` adds them to the table.
    """
    brought = {c.lower() for c in changes.columns}
    kept = [c for c in held.columns if c.lower() not in brought]
    if not kept:
        return changes
    # Only the changed rows are shuffled: few changes are broadcast to the table.
    values = held.select(*keys, *map(quote_ident, kept)).join(changes.select(*keys), list(keys), "left_semi")
    return changes.join(values, list(keys), "left")


def apply_extracts(lake: Lake, schema: str, table: str, extracts: Sequence[tuple[int, DataFrame]], keys: Sequence[str]) -> DataFrame:
    """Upsert numbered extracts one after another, each with the columns that the source had at its time.

    Every row of an extract counts, whatever its edit time; exact copies count once, and two different rows for a
    key raise. The number of the last extract is stored with the table, so a job that
    stopped goes on after it. Returns the table.
    """
    last = lake.note_of(schema, table)
    for number, extract in sorted(extracts, key=lambda e: e[0]):
        if last is None or number > last:
            rows = with_kept_columns(lake.read(schema, table), distinct_per_key(extract, keys), keys)
            lake.upsert(schema, table, rows, keys, note=number)
    return lake.read(schema, table)


def _keys_present(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _progress_dir(lake: Lake, schema: str, table: str) -> str:
    return f"{lake.root}/_progress/{schema.lower()}/{table.lower()}"


def _log_batch(lake: Lake, schema: str, table: str, result: BatchResult) -> None:
    """Record an applied batch as one small JSON file, written after the data and the mark.

    The log is a folder of per-batch files on the lake's storage, written by the driver
    without a Spark job; rewriting the same batch's file is harmless.
    """
    record = {
        "table_name": table,
        "batch_id": int(result.batch_id),
        "mark_before": result.mark_before.isoformat(sep=" ") if result.mark_before else None,
        "mark_after": result.mark_after.isoformat(sep=" ") if result.mark_after else None,
        "rows_applied": int(result.rows_applied),
    }
    lake.put_text(f"{_progress_dir(lake, schema, table)}/batch-{int(result.batch_id):020d}.json", json.dumps(record))


def applied_batches(lake: Lake, schema: str, table: str) -> DataFrame:
    """The progress log of ``table``: one row per applied batch with the marks around it."""
    records = [json.loads(text) for text in lake.read_texts(_progress_dir(lake, schema, table))]
    rows = [(r["table_name"], r["batch_id"], r["mark_before"], r["mark_after"], r["rows_applied"]) for r in records]
    raw = lake.spark.createDataFrame(rows, "table_name string, batch_id long, mark_before string, "
                                           "mark_after string, rows_applied long")
    return raw.select("table_name", "batch_id", F.col("mark_before").cast("timestamp_ntz").alias("mark_before"),
                      F.col("mark_after").cast("timestamp_ntz").alias("mark_after"), "rows_applied")


def replay_batches(lake: Lake, schema: str, table: str, changes: DataFrame, batch_column: str,
                   key_columns: Sequence[str], edit_column: str = EDIT_COLUMN,
                   lookback: dt.timedelta | None = None, drop_columns: Sequence[str] = ()) -> DataFrame:
    """Apply landed change batches in ascending ``batch_column`` order.

    One pass over the landed rows first gives, per batch, its largest edit time and
    whether any key holds two different rows (which raises before anything is applied).
    A batch whose largest edit time is not after the mark has no candidates and is
    logged without touching the table; the others are upserted one after another.
    Batches already in the progress log are skipped, so a restart resumes at the first
    batch not applied. Returns the progress log.
    """
    keys = list(key_columns)
    landed = changes.drop(*drop_columns).dropDuplicates()
    summary = (landed.groupBy(batch_column, *keys)
               .agg(F.count(F.lit(1)).alias("_copies"), F.max(edit_column).alias("_top"))
               .groupBy(batch_column)
               .agg(F.max(F.when(_keys_present(keys), F.col("_copies"))).alias("most"),
                    F.max("_top").alias("top"))
               .orderBy(batch_column).collect())
    clashes = [r[batch_column] for r in summary if r["most"] is not None and r["most"] > 1]
    if clashes:
        raise DuplicateKeyError(f"batches {clashes} of {table} hold two different rows for one key")
    done = {json.loads(t)["batch_id"] for t in lake.read_texts(_progress_dir(lake, schema, table))}
    mark, mark_is_newest = None, False
    for row in summary:
        batch_id = row[batch_column]
        if batch_id in done:
            continue
        if mark is None:
            mark = LoadState(lake, schema).mark_of(table)
        since = mark - lookback if lookback else mark
        if row["top"] is None or row["top"] <= since:
            _log_batch(lake, schema, table, BatchResult(batch_id, mark, mark, 0))
            continue
        batch = landed.where(F.col(batch_column) == F.lit(batch_id)).drop(batch_column)
        result = apply_changes(lake, schema, table, batch, keys, edit_column, lookback, batch_id,
                               mark=mark, staged=False, prechecked=True, mark_is_newest=mark_is_newest)
        mark, mark_is_newest = result.mark_after, True
    return applied_batches(lake, schema, table)


def incremental_load(source, lake: Lake, schema: str, plan: TablePlan,
                     lookback: dt.timedelta | None = None) -> BatchResult:
    """One incremental pass over a source table: changes after the mark, read at the source.

    Columns that the source has added or dropped since the last pass don't stop it.
    """
    mark = LoadState(lake, schema).mark_of(plan.table_name)
    since = mark - lookback if lookback else mark
    changes = source.read_changed(plan.table_name, plan.edit_column, since, plan.table_schema)
    return apply_changes(lake, schema, plan.table_name, changes, plan.key_columns, plan.edit_column, lookback, follow_columns=True)


def load_schema(source, lake: Lake, schema: str, exclude: str = HISTORY_MARKER,
                edit_column: str = EDIT_COLUMN, lookback: dt.timedelta | None = None) -> DataFrame:
    """A full scheduled run: bootstrap new tables, then per table incremental or full refresh."""
    plans = plan_schema(source, schema, exclude, edit_column)
    new = {p.table_name for p in plans
           if not lake.has_table(schema, p.table_name) and not lake.complete_versions(schema, p.table_name)}
    bootstrap_schema(source, lake, schema, exclude, edit_column)
    for plan in plans:
        if plan.table_name in new:
            continue  # copied whole just now
        if plan.mode == "incremental":
            incremental_load(source, lake, schema, plan, lookback)
        else:
            full_refresh(source, lake, schema, plan.table_name, plan.table_schema, plan.key_columns)
    return load_report(lake, schema, plans)


def load_audit(source, lake: Lake, schema: str, stored_marks: DataFrame, exclude: str = HISTORY_MARKER,
               edit_column: str = EDIT_COLUMN) -> DataFrame:
    """What a load does per catalog table of ``schema``: action, rows in the lake and marks.

    ``stored_marks`` is the state as it was before the load. Excluded history tables and
    views are listed too, with no lake figures.
    """
    spark = lake.spark
    catalog = source.catalog_tables().where(F.lower("table_schema") == schema.lower())
    plans = {p.table_name: p for p in plan_schema(source, schema, exclude, edit_column)}
    facts = []
    for name, plan in plans.items():
        if not lake.has_table(schema, name):
            continue
        landed = lake.read(schema, name)
        col = _find_column(landed.columns, edit_column)
        top = F.max(F.col(col)) if col else F.lit(None).cast("timestamp_ntz")
        facts.append(landed.agg(F.count(F.lit(1)).alias("rows_in_lake"), top.alias("lake_max_edit"))
                     .select(F.lit(name).alias("_name"), F.lit(plan.mode).alias("_mode"), "*"))
    fact_df = (reduce(DataFrame.unionByName, facts) if facts else
               spark.createDataFrame([], "_name string, _mode string, rows_in_lake bigint, lake_max_edit timestamp_ntz"))
    marks = (stored_marks.groupBy(F.lower("table_name").alias("_n"))
             .agg(F.max("highest_update_timestamp").alias("stored_mark")))
    excluded = F.lower(F.col("table_name")).contains(exclude.lower())
    action = (F.when(excluded, "excluded").when(F.col("table_type") == "VIEW", "view")
              .when(F.col("_mode") == "incremental", "incremental").otherwise("full_refresh"))
    out = (catalog.join(fact_df, catalog["table_name"] == fact_df["_name"], "left")
           .join(marks, F.lower(catalog["table_name"]) == marks["_n"], "left"))
    listed = excluded | (F.col("table_type") == "VIEW")
    return out.select(
        catalog["table_name"],
        action.alias("action"),
        F.when(listed, None).otherwise(F.col("rows_in_lake")).cast("bigint").alias("rows_in_lake"),
        F.when(listed, None).otherwise(F.col("lake_max_edit")).alias("lake_max_edit"),
        F.col("stored_mark"))
