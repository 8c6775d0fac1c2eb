"""A source system exported as one Parquet file (or folder) per table.

The folder also holds the source's catalog: ``catalog_tables`` (schema, name and type of
every table) and ``catalog_key_columns`` (key constraints and their columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import ts_literal


SLICE_BYTES, FEWEST_SLICES = 64 << 20, 8

# Inferred schemas of single-file tables, keyed by path, format, size and modification time.
_SCHEMAS: dict = {}


def stream_files(spark: SparkSession, folder: str, table_file: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a table's Parquet files: those in the folder ``table_file``, or those in ``folder`` that it names or matches."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table_file}")
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    if "*" not in table_file and own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(own).isDirectory():
        folder = own.toString()
    else:
        options["pathGlobFilter"] = table_file
    schema = spark.read.options(**options).parquet(folder).schema
    return spark.readStream.schema(schema).options(**options).parquet(folder)


class FolderSource:
    rereads = True  #: a table can be read several times at little cost

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 catalog_table: str = "catalog_tables", key_table: str = "catalog_key_columns", schemas: Sequence[str] | None = None):
        """``schemas`` are those whose tables the folder holds, in any case; by default it holds every table asked for."""
        self.spark = spark
        self.schemas = None if schemas is None else {name.lower() for name in schemas}
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.catalog_table = catalog_table
        self.key_table = key_table

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.fmt}"

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """The whole table. Files are named by table alone, so a ``schema`` that the folder doesn't hold raises.

        The file schema is inferred once per file version (path, size and modification
        time) and reused, which saves the inference job on every later read.
        """
        if schema is not None and self.schemas is not None and schema.lower() not in self.schemas:
            raise LookupError(f"{self.folder} holds no tables of schema {schema}")
        path = self.path(table)
        stamp = self._stamp(path)
        known = _SCHEMAS.get(stamp) if stamp else None
        if known is not None:
            return self.spark.read.format(self.fmt).schema(known).load(path)
        df = self.spark.read.format(self.fmt).load(path)
        if stamp:
            _SCHEMAS[stamp] = df.schema
        return df

    def read_whole(self, table: str, key_columns: Sequence[str] = (), schema: str | None = None) -> DataFrame:
        """The whole table, for a copy. Spark splits files by itself, so the key isn't needed."""
        return self.read(table, schema)

    def _stamp(self, path: str):
        try:
            jvm = self.spark.sparkContext._jvm
            jpath = jvm.org.apache.hadoop.fs.Path(path)
            fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            st = fs.getFileStatus(jpath)
            if st.isDirectory():
                return None
            return (path, self.fmt, int(st.getLen()), int(st.getModificationTime()))
        except Exception:
            return None

    def read_changed(self, table: str, column: str, mark, schema: str | None = None) -> DataFrame:
        """Rows edited strictly after ``mark``; the comparison is pushed into the file scan."""
        return self.read(table, schema).where(F.col(column) > ts_literal(mark))

    def preview(self, table: str, n: int, schema: str | None = None) -> DataFrame:
        """The first ``n`` rows; resolving the file's schema fails fast on a missing table."""
        return self.read(table, schema).limit(n)

    def read_slices(self, table: str, column: str, num_slices: int | None = None, schema: str | None = None) -> DataFrame:
        """The table as ``num_slices`` partitions, each one range of the key (NULL keys first).

        By default there is a slice for every ``SLICE_BYTES`` of the table's files, and at least ``FEWEST_SLICES``.
        Files are read once, split across tasks as usual, then range-partitioned on the key:
        Spark samples the key for even boundaries whatever its gaps, so each row lands in
        exactly one slice and no slice scans the files again.
        """
        rows = self.read(table, schema)
        if num_slices is None:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
            size = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
            num_slices = max(FEWEST_SLICES, -(-size // SLICE_BYTES))
        return rows.repartitionByRange(num_slices, F.col(column).asc_nulls_first())

    def catalog_tables(self) -> DataFrame:
        return self.read(self.catalog_table)

    def catalog_key_columns(self) -> DataFrame:
        return self.read(self.key_table)
