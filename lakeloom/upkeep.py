"""Keep stored counts current from the changes of the table they count, instead of counting it again.

A changed row takes its old values' share off one group and adds its new values' share to another.
The counts and the table each note the last batch they have, together with its changes. So a job
that stopped between the two, or anywhere else, runs again without counting a change twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.ingest import stage
from lakeloom.lake import Lake

GROUP_ID = "group_id"  #: text that names a group, NULLs in its columns included


class MaintainedCounts:
    """The number of rows of a lake table by ``groups``, in a lake table of their own.

    ``groups`` gives each group column's value for a row. Rows that don't meet ``counted`` count
    nowhere. Groups without rows have no row here. ``last_changed`` is the last batch that changed the
    group's count, NULL if none did.
    """

    def __init__(self, lake: Lake, schema: str, table: str, keys: Sequence[str], counts: str, groups: dict[str, Column],
                 counted: Column | None = None):
        self.lake, self.schema, self.table, self.keys, self.counts = lake, schema, table, list(keys), counts
        self.groups, self.counted = groups, F.lit(True) if counted is None else counted

    def _shares(self, rows: DataFrame, sign: int) -> DataFrame:
        return rows.where(self.counted).select(*(c.alias(n) for n, c in self.groups.items()), F.lit(sign).alias("share"))

    def _named(self, groups: DataFrame) -> DataFrame:
        return groups.withColumn(GROUP_ID, F.to_json(F.struct(*self.groups)))

    def start(self) -> None:
        """Count the whole table, once."""
        counts = self._shares(self.lake.read(self.schema, self.table), 1).groupBy(*self.groups).agg(F.count("*").alias("row_count"))
        self.lake.write(self.schema, self.counts, self._named(counts).withColumn("last_changed", F.lit(None).cast("int")))

    def changes(self, batch: DataFrame) -> DataFrame:
        """By how much ``batch`` (one row for each key) changes the count of each group, where it does."""
        replaced = self.lake.read(self.schema, self.table).join(batch.select(*self.keys), self.keys, "left_semi")
        shares = self._shares(batch, 1).unionByName(self._shares(replaced, -1))
        return self._named(shares.groupBy(*self.groups).agg(F.sum("share").alias("change")).where("change != 0"))

    def apply(self, batch: DataFrame, number: int) -> None:
        """Bring the counts and the table up to ``batch``; batches come in rising order of ``number``."""
        if (self.lake.note_of(self.schema, self.counts) or 0) < number:
            before = self.lake.read(self.schema, self.counts).select(GROUP_ID, "row_count")
            now = stage(self.lake, self.schema, self.counts, self.changes(batch).join(before, GROUP_ID, "left").select(
                *self.groups, (F.coalesce("row_count", F.lit(0)) + F.col("change")).alias("row_count"), GROUP_ID,
                F.lit(number).alias("last_changed")))
            self.lake.upsert(self.schema, self.counts, now.where("row_count > 0"), [GROUP_ID],
                             deleted=now.where("row_count = 0"), note=number)
        if (self.lake.note_of(self.schema, self.table) or 0) < number:
            self.lake.upsert(self.schema, self.table, batch, self.keys, note=number)

    def rows(self) -> DataFrame:
        return self.lake.read(self.schema, self.counts).drop(GROUP_ID)
