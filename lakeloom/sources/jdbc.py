"""A relational source read over JDBC.

Connection secrets travel only in ``properties`` (never in the URL or in logs). Identifiers
are quoted, and the high-water mark is compared by a Column predicate that Spark pushes to
the database, so values are bound rather than pasted into SQL text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeloom.functions.dates import ts_literal
from lakeloom.sources.slices import sql_slice_predicates

# Row-limit clause of common dialects, applied to a bare SELECT.
LIMIT_CLAUSES = {
    "fetch_first": "SELECT * FROM {table} FETCH FIRST {n} ROWS ONLY",
    "top": "SELECT TOP {n} * FROM {table}",
    "limit": "SELECT * FROM {table} LIMIT {n}",
}

# The first key of each of {n} slices with equally many rows.
SLICE_STARTS = {
    "ntile": "SELECT MIN(k) AS k FROM (SELECT {key} AS k, NTILE({n}) OVER (ORDER BY {key}) AS s FROM {table} WHERE {key} IS NOT NULL) q GROUP BY s",
    # For databases that number rows but don't divide them.
    "row_number": "SELECT k FROM (SELECT k, ROW_NUMBER() OVER () AS r FROM (SELECT {key} AS k FROM {table} WHERE {key} IS NOT NULL ORDER BY {key}) p) q "
                  "WHERE MOD((r - 1) * {n}, (SELECT COUNT({key}) FROM {table})) < {n}",
}

# Standard information_schema queries for the table list and key columns.
CATALOG_TABLES_SQL = (
    "SELECT table_catalog, table_schema, table_name, table_type FROM information_schema.tables"
)
CATALOG_KEY_COLUMNS_SQL = (
    "SELECT c.constraint_name, c.constraint_type, k.table_schema, k.table_name, "
    "k.column_name, k.ordinal_position "
    "FROM information_schema.table_constraints c "
    "JOIN information_schema.key_column_usage k "
    "ON k.constraint_name = c.constraint_name AND k.constraint_schema = c.constraint_schema"
)


class JdbcSource:
    rereads = False  #: each reading asks the database for all rows again

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 limit_style: str = "fetch_first", quote: str = '"',
                 catalog_tables_sql: str = CATALOG_TABLES_SQL,
                 catalog_key_columns_sql: str = CATALOG_KEY_COLUMNS_SQL,
                 fetch_size: int = 10000, slice_rows: int = 500_000, slice_style: str = "ntile"):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.limit_style = limit_style
        self.quote = quote
        self.catalog_tables_sql = catalog_tables_sql
        self.catalog_key_columns_sql = catalog_key_columns_sql
        self.fetch_size = fetch_size
        self.slice_rows = slice_rows
        self.slice_style = slice_style

    def _ident(self, name: str) -> str:
        q = self.quote
        return q + name.replace(q, q + q) + q

    def qualified(self, table: str, schema: str | None = None) -> str:
        return f"{self._ident(schema)}.{self._ident(table)}" if schema else self._ident(table)

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("fetchsize", self.fetch_size)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """The whole remote table; its schema is resolved now, so a bad source raises here."""
        return self._reader().option("dbtable", self.qualified(table, schema)).load()

    def read_whole(self, table: str, key_columns: Sequence[str] = (), schema: str | None = None) -> DataFrame:
        """The whole remote table, for a copy: about ``slice_rows`` rows a task where its key is one number."""
        whole = self.read(table, schema)
        if len(key_columns) != 1 or not isinstance(whole.schema[key_columns[0]].dataType, NumericType):
            return whole
        rows = self.query(f"SELECT COUNT(*) AS n FROM {self.qualified(table, schema)}").first()[0]
        slices = -(-int(rows) // self.slice_rows)
        return self.read_slices(table, key_columns[0], slices, schema) if slices > 1 else whole

    def query(self, sql: str) -> DataFrame:
        """The result of a query evaluated by the database."""
        return self._reader().option("query", sql).load()

    def read_changed(self, table: str, column: str, mark, schema: str | None = None) -> DataFrame:
        """Rows edited strictly after ``mark``; the filter is pushed down to the database."""
        return self.read(table, schema).where(F.col(column) > ts_literal(mark))

    def preview(self, table: str, n: int, schema: str | None = None) -> DataFrame:
        """The first ``n`` rows, limited by the database itself."""
        sql = LIMIT_CLAUSES[self.limit_style].format(table=self.qualified(table, schema), n=int(n))
        return self.query(sql)

    def read_slices(self, table: str, column: str, num_slices: int, schema: str | None = None) -> DataFrame:
        """Parallel read: one partition per key range, NULL keys in the first.

        The database divides its sorted keys, so slices hold about as many rows each, whatever the
        gaps; every row lands in exactly one, since the outer slices are open-ended.
        """
        col_sql = self._ident(column)
        starts = self.query(SLICE_STARTS[self.slice_style].format(key=col_sql, table=self.qualified(table, schema), n=int(num_slices)))
        bounds = sorted({r[0] for r in starts.collect()})[1:]  # one key for each slice
        preds = sql_slice_predicates(col_sql, bounds)
        props = dict(self.properties)
        props["fetchsize"] = str(self.fetch_size)
        return self.spark.read.jdbc(self.url, self.qualified(table, schema), predicates=preds, properties=props)

    def catalog_tables(self) -> DataFrame:
        return self.query(self.catalog_tables_sql)

    def catalog_key_columns(self) -> DataFrame:
        return self.query(self.catalog_key_columns_sql)
