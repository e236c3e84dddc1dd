"""Storage layout for a fleet's tables, models and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.cluster import run_in_parallel, new_scratch_dir
from rotorwatch.sources.tables import Table

DEFAULT_NAMESPACE = "energy_data"


@dataclass(frozen=True)
class Warehouse:
    """A namespace of tables under `root`, created when its first table is written.

    `options` are passed to Spark's Parquet reader and writer, for example `compression`.
    """

    spark: SparkSession
    root: str
    namespace: str = DEFAULT_NAMESPACE
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the stream's checkpoint location."""
        return self.location(f"checkpoints/{stream_name}")

    def queue(self, stream_name: str) -> str:
        """Return the location of the stream's queue of ordered input batches."""
        return self.location(f"queues/{stream_name}")

    def table(
        self, name: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, self.location(name), partition_by, sort_by, self.options
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite the named table with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> tuple[DataFrame, ...]:
        """Publish several tables in parallel, each in a separate commit."""
        return run_in_parallel(
            self.spark, *[partial(self.publish, *item) for item in tables.items()]
        )
