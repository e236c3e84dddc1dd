"""File-based streaming source: read from and publish to a directory of message files.

The streaming jobs accept any streaming DataFrame, so a broker source can replace an inbox.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rotorwatch.cluster import new_scratch_dir, compute_task_count
from rotorwatch.functions.text import parse_integer, parse_time
from rotorwatch.functions.times import to_utc_ntz
from rotorwatch.operators.events import decode_json
from rotorwatch.schema import MESSAGES
from rotorwatch.sources.storage import Storage

# By default, a micro-batch reads all pending files, up to this many bytes per cluster core.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# Lower and upper bounds on rows per task, used to choose the write parallelism when publishing.
LEAST_TASK_ROWS = 25_000
MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Inbox:
    """A Parquet or JSON file source. `location` is a directory or a single file."""

    spark: SparkSession
    location: str
    file_format: str = "parquet"
    rows_per_file: int = MAX_ROWS_PER_TASK

    @classmethod
    def scratch(cls, spark: SparkSession) -> Inbox:
        """Create an empty inbox in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, "inbox"))

    def stream(
        self, schema: StructType = MESSAGES, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream whole files, oldest first, for jobs that do not depend on row order.

        Without `files_per_batch`, the batch size scales with the cluster's core count. For ordered
        batches sized by event count, see `streaming.batching`.
        """
        if files_per_batch:
            return self.arrivals(schema, maxFilesPerTrigger=files_per_batch)
        num_cores = self.spark.sparkContext.defaultParallelism
        return self.arrivals(
            schema, maxBytesPerTrigger=BATCH_BYTES_PER_CORE * num_cores
        )

    def arrivals(self, schema: StructType = MESSAGES, **rate_limits: int) -> DataFrame:
        """Stream files as they arrive, capping each micro-batch with Spark's `rate_limits`."""
        storage = Storage(self.spark, self.location)
        if not storage.exists(self.location):
            raise FileNotFoundError(f"no stream source at {self.location}")
        path = self.location
        if storage.is_file(path):
            # The file source only accepts directories and globs, so use a glob for just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._load(self.spark.readStream.options(**rate_limits), path, schema)

    def backlog(self, schema: StructType = MESSAGES) -> DataFrame:
        """Read all rows published so far as a batch DataFrame."""
        return self._load(self.spark.read, self.location, schema)

    def publish(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Publish `df` to the inbox atomically.

        With `order`, rows are range-partitioned and sorted, and a stream reads the files in order.
        """
        if order:
            tasks = compute_task_count(
                self.spark, df.count(), LEAST_TASK_ROWS, MAX_ROWS_PER_TASK
            )
            df = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        self.publish_in_turn(df, uuid4().hex, self.rows_per_file)

    def publish_in_turn(self, df: DataFrame, name: str, rows_per_file: int = 0) -> None:
        """Publish one file per partition, in partition order. No-op if `name` is already published.

        If `rows_per_file` is set, larger partitions are split into multiple files.
        """
        storage = Storage(self.spark, self.location)
        target_dir = f"{self.location}/delivery-{name}"
        if storage.exists(target_dir):
            return
        staging_dir = f"{self.location}/_delivery-{uuid4().hex}"
        # Messages are read only once, so dictionary encoding costs more than it saves.
        writer = df.write.option("parquet.enable.dictionary", False)
        writer.save(staging_dir, self.file_format, maxRecordsPerFile=rows_per_file)
        # The file source orders files by modification time, but tasks finish in arbitrary order.
        for file in sorted(storage.names(staging_dir), key=_part_file_sort_key):
            time.sleep(0.001)
            storage.set_modified(f"{staging_dir}/{file}", int(time.time() * 1000))
        storage.move(staging_dir, target_dir)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        modified_at = to_utc_ntz("_metadata.file_modification_time").alias("_written")
        if self.file_format == "json" and schema == MESSAGES:
            lines = (
                reader.text(path)
                .select("value", modified_at)
                .filter("trim(value) != ''")
            )
            df = decode_json(lines, "value").withColumn(
                "message_id", parse_integer("message_id")
            )
            df = df.withColumn("received_at", parse_time("received_at"))
        else:
            df = reader.load(path, self.file_format, schema).select("*", modified_at)
        if "received_at" in schema.names:
            # Fall back to the file modification time for messages with no arrival time.
            df = df.withColumn("received_at", coalesce("received_at", "_written"))
        return df.select(schema.names)


def _part_file_sort_key(name: str) -> tuple[int, int]:
    """Parse the task ID and file counter from a name like `part-00003-<job>-c012.snappy.parquet`."""
    parts = name.partition(".")[0].split("-")
    return int(parts[1]), int(parts[-1].removeprefix("c"))
