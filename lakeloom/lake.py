"""Lake tables on shared storage, registered in the session catalog.

Every write lands in a fresh version folder ``<root>/<schema>/<table>/v<time>-<id>``. A table's
name in the catalog is a view of its current version, and one ``ALTER VIEW`` moves it on, new
columns included: the name resolves at every moment. Readers of the previous version keep reading
files that still exist, and a failed write leaves the old version in place.

``write`` stores a whole table. ``upsert`` stores only the changed rows and the keys of deleted
ones; the version then consists of the last whole copy and the changes since, which the view merges
on reading. Once there are many or large changes, ``upsert`` writes a whole copy again.

A version is complete once its layout file is written, after the data. It names all folders that the
version reads, so that after a lost catalog ``recover`` finds each table's newest complete version.

Older versions are kept (as with a time-travel table format) until ``delete_old_versions``
removes those that the same ``Lake`` object wrote.
"""

from __future__ import annotations

import datetime
import json
import re
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


LAYOUT_FILE = "_layout.json"  #: the folders a version reads and how they were written; readers of the data skip it

#: A version may add so many sets of changes to a whole copy, and their size may reach this share of it (or this
#: many bytes); the next change then writes a whole copy.
MOST_CHANGE_SETS, CHANGED_SHARE, SMALL_CHANGES = 8, 0.25, 16 << 20
DELETED = "_lake_deleted"  #: marks the keys of deleted rows among the changes


def sql_string(value) -> str:
    """A Spark SQL string literal."""
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def merged_sql(parts: list[tuple[str, T.StructType]], keys: Sequence[str]) -> str:
    """The query that reads a whole copy with the changes after it; ``parts`` are their tables and columns, oldest first.

    A row is hidden by any later change with its key. Keys match with ``=``, so rows with a NULL key
    are never hidden. A part without one of the columns has NULL there.
    """
    if len(parts) == 1:
        return f"SELECT * FROM {parts[0][0]}"
    kinds = {f.name.lower(): (f.name, f.dataType.simpleString()) for _, columns in parts for f in columns.fields if f.name != DELETED}
    selects = []
    for number, (name, columns) in enumerate(parts):
        own = {c.lower() for c in columns.names}
        values = [quote_ident(c) if key in own else f"CAST(NULL AS {kind}) AS {quote_ident(c)}" for key, (c, kind) in kinds.items()]
        selects.append(f"SELECT {number} AS _lake_part, {DELETED if number else 'false'} AS {DELETED}, {', '.join(values)} FROM {name}")
    names, match = ", ".join(map(quote_ident, keys)), " AND ".join(f"p.{quote_ident(k)} = n.{quote_ident(k)}" for k in keys)
    return (f"WITH parts AS ({' UNION ALL '.join(selects)}), "
            f"newest AS (SELECT {names}, max(_lake_part) AS _lake_part FROM parts WHERE _lake_part > 0 GROUP BY {names}) "
            f"SELECT {', '.join('p.' + quote_ident(c) for c, _ in kinds.values())} FROM parts p "
            f"LEFT ANTI JOIN newest n ON {match} AND n._lake_part > p._lake_part WHERE NOT p.{DELETED}")


@dataclass
class Written:
    """Where a write landed, and the metrics observed while writing it."""

    path: str
    metrics: dict = field(default_factory=dict)


class Lake:
    def __init__(self, spark: SparkSession, root: str, namespace_prefix: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = namespace_prefix
        self.fmt = fmt
        self._written: list[str] = []  # version folders that this object has begun to write

    # ---- names and places -------------------------------------------------------------
    def namespace(self, schema: str) -> str:
        return f"{self.prefix}{schema}".lower()

    def name(self, schema: str, table: str) -> str:
        return f"{quote_ident(self.namespace(schema))}.{quote_ident(table.lower())}"

    def table_dir(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema.lower()}/{table.lower()}"

    def new_version_dir(self, schema: str, table: str) -> str:
        return f"{self.table_dir(schema, table)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    # ---- namespaces -------------------------------------------------------------------
    def create_namespace(self, schema: str) -> None:
        for name in (self.namespace(schema), self._parts_namespace(schema)):
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(name)}")

    def drop_namespace(self, schema: str) -> None:
        """Drop the namespace and every table in it; the lake's version folders stay on storage."""
        for name in (self.namespace(schema), self._parts_namespace(schema)):
            self.spark.sql(f"DROP NAMESPACE IF EXISTS {quote_ident(name)} CASCADE")

    def _parts_namespace(self, schema: str) -> str:
        """Where the catalog keeps the version folders' own tables, which the lake's views read."""
        return f"{self.namespace(schema)}__versions"

    def _part_name(self, schema: str, table: str, folder: str) -> str:
        return f"{quote_ident(self._parts_namespace(schema))}.{quote_ident(re.sub(r'\W', '_', f'{table.lower()}__{folder}'))}"

    def has_namespace(self, schema: str) -> bool:
        return self.spark.catalog.databaseExists(self.namespace(schema))

    # ---- tables -----------------------------------------------------------------------
    def has_table(self, schema: str, table: str) -> bool:
        return self.has_namespace(schema) and self.spark.catalog.tableExists(self.name(schema, table))

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.read.table(self.name(schema, table))

    def current_version(self, schema: str, table: str) -> str | None:
        """The version folder that the table's name stands for; None if its files lie elsewhere."""
        if not self.has_table(schema, table):
            return None
        found = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(schema, table)}").collect()}
        parts = re.findall(r"__(v\d+)_(\w+)`", found.get("View Text", ""))
        return f"{self.table_dir(schema, table)}/{'-'.join(max(parts))}" if parts else None

    def write(self, schema: str, table: str, df: DataFrame, fmt: str | None = None,
              options: dict | None = None, partition_by: Iterable[str] | None = None,
              metrics: Sequence[Column] = ()) -> Written:
        """Write ``df`` as a new version of the table, then point the catalog at it.

        ``metrics`` are aggregate expressions observed during the write itself (row
        counts, largest edit time), so they cost no second pass over the data.
        """
        observation = None
        if metrics:
            observation = Observation(f"write_{uuid.uuid4().hex[:8]}")
            df = df.observe(observation, *metrics)
        path = self._write_version(schema, table, df, fmt or self.fmt, options or {}, list(partition_by or []), [], [])
        return Written(path, observation.get if observation else {})

    def _write_version(self, schema: str, table: str, df: DataFrame, fmt: str, options: dict, partition_by: list[str],
                       earlier: list[dict], keys: list[str], note=None) -> str:
        """Store ``df`` in a version folder of its own; the version also reads the ``earlier`` parts."""
        path = self.new_version_dir(schema, table)
        self._written.append(path)
        writer = df.write.format(fmt).mode("errorifexists").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        part = {"folder": path.rsplit("/", 1)[-1], "fmt": fmt, "options": options, "columns": df.schema.jsonValue(),
                "partition_by": partition_by, "bytes": self._size(path)}
        self.put_text(f"{path}/{LAYOUT_FILE}", json.dumps({"parts": [*earlier, part], "keys": keys, "note": note}))
        self.register_version(schema, table, path)
        return path

    def upsert(self, schema: str, table: str, changes: DataFrame, keys: Sequence[str], deleted: DataFrame | None = None,
               metrics: Sequence[Column] = (), note=None) -> Written:
        """Replace the rows whose key ``changes`` holds, insert its other rows, and remove the keys of ``deleted``.

        Only the changes are written, unless those since the last whole copy have become many or
        large. Columns that the table lacks are added to it, with NULL in its other rows. ``changes``
        must hold one row for each key (see ``operators.merge.distinct_per_key``), and no key that
        is also in ``deleted``. Applying the same changes again alters nothing, so a job that stopped
        at any step can simply run again; ``metrics`` are observed over the changes. ``note`` is stored
        with the version, in the same step as the changes (see ``note_of``).
        """
        keys, observation = list(keys), None
        if metrics:
            observation = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
            changes = changes.observe(observation, *metrics)
        version = self.current_version(schema, table)
        layout = self._layout(version) if version else {"parts": [], "keys": []}
        parts = layout["parts"]
        changed = sum(p["bytes"] for p in parts[1:])
        fits = 0 < len(parts) <= MOST_CHANGE_SETS and changed <= max(CHANGED_SHARE * parts[0]["bytes"], SMALL_CHANGES)
        if fits and layout["keys"] in ([], keys):
            rows = changes.withColumn(DELETED, F.lit(False))
            if deleted is not None:
                rows = rows.unionByName(deleted.select(*keys).withColumn(DELETED, F.lit(True)), allowMissingColumns=True)
            path = self._write_version(schema, table, rows, self.fmt, {}, [], parts, keys, note)
        else:
            held, gone = self.read(schema, table), changes.select(*keys)
            gone = gone if deleted is None else gone.unionByName(deleted.select(*keys))
            kept = held.join(gone, keys, "left_anti").select(*held.columns)
            first = parts[0] if parts else {"fmt": self.fmt, "options": {}, "partition_by": []}
            path = self._write_version(schema, table, kept.unionByName(changes, allowMissingColumns=True),
                                       first["fmt"], first["options"], first["partition_by"], [], [], note)
        return Written(path, observation.get if observation else {})

    def note_of(self, schema: str, table: str):
        """What the last upsert noted about the table's current version, such as the batch it applied."""
        version = self.current_version(schema, table)
        return self._layout(version).get("note") if version else None

    def register(self, schema: str, table: str, path: str, fmt: str | None = None,
                 options: dict | None = None, columns: T.StructType | None = None,
                 partition_by: Iterable[str] | None = None) -> None:
        """Give the files at ``path`` the table's catalog name, replacing any earlier entry."""
        self.create_namespace(schema)
        part = self._register_part(schema, table, path, fmt or self.fmt, options or {}, columns, list(partition_by or []))
        self._point(schema, table, merged_sql([(part, T.StructType())], []))

    def _register_part(self, schema: str, table: str, path: str, fmt: str, options: dict, columns: T.StructType | None,
                       partition_by: list[str]) -> str:
        """A catalog table for one folder; a version folder's files never change, so its table is made once."""
        name = self._part_name(schema, table, path.rsplit("/", 1)[-1])
        if not path.startswith(self.table_dir(schema, table) + "/v"):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        elif self.spark.catalog.tableExists(name):
            return name
        ddl = f" ({schema_ddl(columns)})" if columns is not None else ""
        opts = ""
        if options:
            opts = " OPTIONS (" + ", ".join(f"{quote_ident(k)} {sql_string(v)}" for k, v in options.items()) + ")"
        part_sql = f" PARTITIONED BY ({', '.join(quote_ident(p) for p in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {name}{ddl} USING {fmt}{opts}{part_sql} LOCATION {sql_string(path)}")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        return name

    def _point(self, schema: str, table: str, query: str) -> None:
        """Make the table's name stand for ``query``, in one change of the catalog if the name is in use."""
        name = self.name(schema, table)
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE VIEW {name} AS {query}")
        elif self.spark.catalog.getTable(name).tableType == "VIEW":
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:  # registered as a plain table, before names were views
            self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(f"CREATE VIEW {name} AS {query}")

    def register_version(self, schema: str, table: str, path: str, fmt: str | None = None) -> None:
        """Point the table's name at a stored version, with the formats, options and partitions it was written with."""
        if not self._exists(f"{path}/{LAYOUT_FILE}"):
            self.register(schema, table, path, fmt)
            return
        self._point(schema, table, self._version_sql(schema, table, path))

    def read_version(self, schema: str, table: str, path: str) -> DataFrame:
        """The rows of a stored version, whether or not it is the current one."""
        return self.spark.sql(self._version_sql(schema, table, path))

    def _version_sql(self, schema: str, table: str, path: str) -> str:
        self.create_namespace(schema)
        layout, parts = self._layout(path), []
        for p in layout["parts"]:
            columns, folder = T.StructType.fromJson(p["columns"]), f"{path.rsplit('/', 1)[0]}/{p['folder']}"
            parts.append((self._register_part(schema, table, folder, p["fmt"], p["options"], columns, p["partition_by"]), columns))
        return merged_sql(parts, layout["keys"])

    def _layout(self, path: str) -> dict:
        layout = json.loads(self.read_text(f"{path}/{LAYOUT_FILE}"))
        if "parts" not in layout:  # written before versions had several parts
            layout = {"parts": [{"folder": path.rsplit("/", 1)[-1], "bytes": self._size(path), **layout}], "keys": []}
        return layout

    def register_if_absent(self, schema: str, table: str, path: str, fmt: str | None = None) -> bool:
        """Register existing files under the table's name unless the name is taken."""
        if self.has_table(schema, table):
            return False
        self.register(schema, table, path, fmt)
        return True

    # ---- storage scan and recovery -----------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _children(self, path: str) -> list[tuple[str, str]]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(jpath) if st.isDirectory()]

    def _size(self, path: str) -> int:
        fs, jpath = self._fs(path)
        return int(fs.getContentSummary(jpath).getLength())

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def put_text(self, path: str, text: str) -> None:
        """Write a small text file (a log record) from the driver, replacing any old one."""
        fs, jpath = self._fs(path)
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_texts(self, folder: str) -> list[str]:
        """The contents of the small text files in ``folder``, in name order."""
        fs, jpath = self._fs(folder)
        if not fs.exists(jpath):
            return []
        files = sorted((st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(jpath) if st.isFile())
        return [self.read_text(path) for name, path in files if not name.startswith((".", "_"))]

    def read_text(self, path: str) -> str:
        fs, jpath = self._fs(path)
        stream = fs.open(jpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def retire_versions(self, schema: str) -> None:
        """From now on, versions of the schema's tables stored so far are neither adopted nor recovered."""
        self.put_text(f"{self.root}/_retired/{schema.lower()}/until.txt", f"v{time.time_ns():020d}")

    def complete_versions(self, schema: str, table: str) -> list[str]:
        """Version folders that are complete and aren't retired, oldest first."""
        retired = max(self.read_texts(f"{self.root}/_retired/{schema.lower()}"), default="")
        found = [(n, p) for n, p in self._children(self.table_dir(schema, table))
                 if n.startswith("v") and n > retired and self._exists(f"{p}/{LAYOUT_FILE}")]
        return [p for _, p in sorted(found)]

    def has_files(self, path: str) -> bool:
        return self._exists(path)

    def delete_old_versions(self, schema: str, table: str, keep: int = 2) -> list[str]:
        """Delete what only versions before the newest ``keep`` read, and what unfinished writes left.

        Only folders that this object wrote itself are deleted, so other jobs' writes are safe.
        Returns the newest ``keep`` versions, oldest first; ``read_version`` reads them.
        """
        newest = self.complete_versions(schema, table)[-max(keep, 1):]
        used = {p["folder"] for path in newest for p in self._layout(path)["parts"]}
        for path in [p for p in self._written if p.startswith(self.table_dir(schema, table) + "/")]:
            folder = path.rsplit("/", 1)[-1]
            if folder not in used:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._part_name(schema, table, folder)}")
                fs, jpath = self._fs(path)
                fs.delete(jpath, True)
                self._written.remove(path)
        return newest

    def stored_tables(self) -> list[tuple[str, str]]:
        """(schema, table) folders found under the lake root."""
        out = []
        for schema, spath in self._children(self.root):
            if schema.startswith("_"):
                continue
            for table, _ in self._children(spath):
                out.append((schema, table))
        return sorted(out)

    def recover(self, fmt: str | None = None) -> list[tuple[str, str, str]]:
        """Register the newest complete version of every stored table; returns what it registered."""
        done = []
        for schema, table in self.stored_tables():
            versions = self.complete_versions(schema, table)
            if versions:
                self.register_version(schema, table, versions[-1], fmt)
                done.append((schema, table, versions[-1]))
        return done

    def query(self, sql: str, tables: dict[str, str], conditions: dict[str, str] | None = None) -> DataFrame:
        """Run a query text over ``tables`` (name: schema), each cut to the rows that meet its condition text.

        The names are known only in a session of their own, so the caller's views stay as they are.
        """
        session = self.spark.newSession()
        for name, schema in tables.items():
            rows = session.table(self.name(schema, name))
            rows.where((conditions or {}).get(name, "true")).createOrReplaceTempView(name)
        return session.sql(sql)

    # ---- views ------------------------------------------------------------------------
    def session_view(self, view: str, schema: str, table: str) -> DataFrame:
        """A temporary view over the saved table (not over a DataFrame that would recompute)."""
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {quote_ident(view)} AS SELECT * FROM {self.name(schema, table)}")
        return self.spark.table(quote_ident(view))

    def catalog_view(self, view: str, schema: str, table: str) -> DataFrame:
        """A catalog view over the saved table; its name must differ from the table's."""
        if view.lower() == table.lower():
            raise ValueError("a view cannot share its table's name")
        name = self.name(schema, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {self.name(schema, table)}")
        return self.spark.table(name)

    def refresh_copy(self, copy: str, schema: str, table: str) -> DataFrame:
        """A stored copy of the table as of now; it changes only when refreshed again."""
        self.write(schema, copy, self.read(schema, table))
        return self.read(schema, copy)


# Declared columns of the load-state table.
LOAD_STATE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("last_loaded", T.TimestampNTZType()),
    T.StructField("highest_update_timestamp", T.TimestampNTZType()),
])

# Mark used for a table that has none yet: load everything.
DEFAULT_MARK = "1900-01-01 00:00:00"

LOAD_STATE_TABLE = "load_state"


def lookup_marks(tables: DataFrame, state_rows: DataFrame, name_column: str = "table_name") -> DataFrame:
    """Each table's mark: the latest non-NULL stored mark whose name matches ignoring case.

    Tables without one get ``DEFAULT_MARK``. The state is reduced to one row per name
    before it meets the table list, so it may be of any size.
    """
    stored = (state_rows.groupBy(F.lower("table_name").alias("_n"))
              .agg(F.max("highest_update_timestamp").alias("_m")))
    return (tables.join(stored, F.lower(tables[name_column]) == stored["_n"], "left")
            .select(tables[name_column].alias("table_name"),
                    F.coalesce(F.col("_m"), F.lit(DEFAULT_MARK).cast("timestamp_ntz")).alias("mark")))


class LoadState:
    """Per-schema table of high-water marks: (table_name, last_loaded, highest_update_timestamp)."""

    def __init__(self, lake: Lake, schema: str, table: str = LOAD_STATE_TABLE):
        self.lake = lake
        self.schema = schema
        self.table = table

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def exists(self) -> bool:
        return self.lake.has_table(self.schema, self.table)

    def ensure(self) -> DataFrame:
        """Create the table empty with the declared columns if absent; keep an existing one.

        Marks stored before the catalog lost the table are taken up again.
        """
        if self.exists():
            return self.rows()
        stored = self.lake.complete_versions(self.schema, self.table)
        if stored:
            self.lake.register_version(self.schema, self.table, stored[-1])
        else:
            empty = self.spark.createDataFrame([], LOAD_STATE_SCHEMA)
            self.lake.write(self.schema, self.table, empty)
        return self.rows()

    def rows(self) -> DataFrame:
        return self.lake.read(self.schema, self.table)

    def replace(self, rows: DataFrame) -> None:
        self.lake.write(self.schema, self.table, rows.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_STATE_SCHEMA.fields]))

    def marks(self, tables: DataFrame, name_column: str = "table_name") -> DataFrame:
        """Each table's mark: the latest non-NULL stored mark whose name matches ignoring case.

        Tables without one get ``DEFAULT_MARK``. The lookup is a grouped aggregate joined to
        the table list, so the state table may be of any size.
        """
        self.ensure()
        return lookup_marks(tables, self.rows(), name_column)

    def mark_of(self, table_name: str):
        """The mark of one table as a Python value (one aggregate row of metadata)."""
        self.ensure()
        row = (self.rows().where(F.lower("table_name") == table_name.lower())
               .agg(F.max("highest_update_timestamp").alias("m")).first())
        if row is None or row["m"] is None:
            return datetime.datetime.fromisoformat(DEFAULT_MARK)
        return row["m"]

    def advance(self, table_name: str, mark) -> None:
        """Store ``mark`` for the row named exactly ``table_name``; insert the row if absent."""
        self.advance_many({table_name: mark})

    def advance_many(self, marks: dict) -> None:
        """Store several marks in one rewrite of the state table.

        Rows are matched on the exact name; both timestamps of a matched row move. Other
        rows, including names that differ only in case, are untouched. A ``None`` mark
        (an empty table) leaves its row as it is.
        """
        marks = {t: m for t, m in marks.items() if m is not None}
        if not marks:
            return
        update = (self.spark.createDataFrame([(t, str(m)) for t, m in marks.items()], "table_name string, m string")
                  .select("table_name", F.localtimestamp().alias("last_loaded"),
                          F.col("m").cast("timestamp_ntz").alias("highest_update_timestamp")))
        # A matched row takes both new timestamps, so it is replaced whole: a filter and a
        # union, no join.
        name = F.col("table_name")
        kept = self.rows().where(name.isNull() | ~name.isin(list(marks)))
        merged = kept.unionByName(update)
        self.replace(merged)
