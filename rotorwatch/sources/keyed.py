"""Merge-on-read tables with one row per key, for streaming upserts without a rewrite per batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rotorwatch.sources.tables import Batch, Transform, Table

MAX_WRITES = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that combines rows with the same key using the `merge` aggregation.

    Upserts append rows, and readers apply `merge`. The writer compacts the table once it exceeds
    `max_writes` writes. For tables with unbounded growth, set `max_writes` to None and rely on the
    compaction job instead.
    """

    table: Table
    merge: Transform
    max_writes: int | None = MAX_WRITES

    def create(self, schema: StructType) -> KeyedTable:
        """Create an empty table if it does not exist."""
        self.table.create(schema)
        return self

    def version(self) -> int:
        return self.table.head().version

    def read(self, version: int | None = None) -> DataFrame:
        """Return one row per key as of `version` (default: latest)."""
        version = self.table.at(version).version
        df = self.table.read(version=version)
        is_merged = len(self.table.folders(version=version)) <= 1
        return df if is_merged else self.merge(df).select(df.columns)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, **properties: int
    ) -> None:
        """Upsert `df` in one atomic commit. It must have at most one row per key."""
        self.table.append(df, batch, **properties)
        if self.max_writes and len(self.table.folders()) > self.max_writes:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with one row per key."""
        self.update(lambda df: df)

    def update(self, transform: Transform, batch: Batch | None = None) -> None:
        """Apply `transform` to the merged rows and overwrite the table with the result."""
        version = self.version()
        self.table.update(
            lambda _: transform(self.read(version)), batch=batch, version=version
        )
