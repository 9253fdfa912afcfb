"""Tables that grow together in cycles, so that a crash between two of them leaves no gap and no repeat.

A cycle writes its new rows to a folder of its own in each table and then one commit.  Rows without a commit don't
count: the next cycle takes the same number and writes over them.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketflow.sources.sinks import table_exists
from marketflow.streaming.tables import last_batch, read_batch, read_before, write_batch

COMMITS = "commits"


class CycleStore:
    """The tables under one folder, as of their last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        cycle = last_batch(spark, f"{root}/{COMMITS}")
        while cycle >= 0 and not table_exists(spark, f"{root}/{COMMITS}/batch={cycle}"):
            cycle -= 1
        self.cycle = cycle + 1   # the cycle now being written

    def stored(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed rows."""
        return read_before(self.spark, f"{self.root}/{table}", schema, self.cycle)

    def with_new(self, table: str, schema: T.StructType) -> DataFrame:
        """Committed rows and those of this cycle."""
        return read_before(self.spark, f"{self.root}/{table}", schema, self.cycle + 1)

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this cycle's rows of a table and read them back."""
        write_batch(rows, f"{self.root}/{table}", self.cycle)
        return read_batch(self.spark, f"{self.root}/{table}", rows.schema, self.cycle)

    def latest(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of the last committed cycle alone, for tables that each cycle writes whole."""
        return read_batch(self.spark, f"{self.root}/{table}", schema, self.cycle - 1)

    def last_commit(self, schema: T.StructType) -> DataFrame:
        return self.latest(COMMITS, schema)

    def commit(self, report: DataFrame) -> DataFrame:
        """Make this cycle's rows count; ``report`` is kept with the commit and returned."""
        out = self.add(COMMITS, report)
        self.cycle += 1
        return out
