"""Rebatch a file stream into ordered micro-batches with a fixed number of events.

Spark's file source reads whole files by modification time, so batch contents depend on the
producer's file layout. Here a relay stream reads all pending files, sorts their rows globally and
writes them to a queue with a fixed number of files per batch. The downstream job then reads that
many files from the queue per trigger. The same code path handles any number of input files.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from rotorwatch.cluster import cached, compute_task_count
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder
from rotorwatch.schema import MESSAGES
from rotorwatch.sources.inbox import LEAST_TASK_ROWS, MAX_ROWS_PER_TASK, Inbox
from rotorwatch.sources.storage import Storage
from rotorwatch.sources.tables import Batch
from rotorwatch.streaming.runner import Schedule, Stream

# Messages without an ID are ordered by arrival time, then by event time.
MESSAGE_ORDER = ("message_id", "received_at", "event_time")

_RANK, _FILE, _TIE = "_rank", "_file", "_tie"


class OrderedBatches:
    """Expose an inbox as the stream `rows`, sorted by `order` in micro-batches of `batch_size`.

    Only the last batch from each set of pending files can be smaller. The queue and the relay's
    checkpoint are stored under `location`, so a restart neither duplicates nor skips rows, and
    rows already queued stay in the same batches. With `follow`, the relay runs until `stop`.
    """

    def __init__(
        self,
        inbox: Inbox,
        location: str,
        batch_size: int,
        schema: StructType = MESSAGES,
        order: Sequence[str] = MESSAGE_ORDER,
        follow: bool = False,
    ) -> None:
        if batch_size < 1:
            raise ValueError(f"a batch holds at least one event, not {batch_size}")
        self._batch_events = batch_size
        self._order = order
        # Ranking scans the input four times. Cache it unless it is Parquet, the only format
        # that can read individual columns without parsing whole rows.
        self._held = nullcontext if inbox.file_format == "parquet" else cached
        self._queue = Inbox(inbox.spark, f"{location}/queue")
        self._files_per_batch = self._fixed_layout()
        schedule = Schedule(follow=follow)
        self._relay = Stream(
            inbox.arrivals(schema), self._enqueue, f"{location}/relay", schedule
        )
        if not follow:
            self._relay.finish()
        queue_schema = StructType([*schema, StructField(_RANK, LongType())])
        queued_df = self._queue.stream(queue_schema, self._files_per_batch)
        self.rows = queued_df.filter(f"{_RANK} IS NOT NULL").drop(_RANK)

    def check(self) -> None:
        """Raise the relay stream's exception if it has failed."""
        self._relay.wait(timedelta(0))

    def stop(self) -> None:
        """Stop reading files from the inbox."""
        self._relay.stop()

    def _fixed_layout(self) -> int:
        """Return the number of files per batch, which is fixed on the queue's first run."""
        spark = self._queue.spark
        layout_path = f"{self._queue.location}/_layout.json"
        storage = Storage(spark, layout_path)
        if not storage.exists(layout_path):
            num_tasks = compute_task_count(
                spark, self._batch_events, LEAST_TASK_ROWS, MAX_ROWS_PER_TASK
            )
            num_files = min(num_tasks, -(-self._batch_events // LEAST_TASK_ROWS))
            storage.publish_json(layout_path, {"files_per_batch": num_files})
        return storage.read_json(layout_path)["files_per_batch"]

    def _enqueue(self, pending_df: DataFrame, relay_batch: Batch) -> None:
        with self._held(pending_df) as df:
            self._write_batches(df, relay_batch)

    def _write_batches(self, pending_df: DataFrame, relay_batch: Batch) -> None:
        # Break ties with a row hash so that ranks are deterministic across task retries.
        hashed_df = pending_df.withColumn(_TIE, xxhash64(*pending_df.columns))
        order = SlicedOrder.of(hashed_df, [], [*self._order, _TIE])
        batch_size = self._batch_events
        files_per_batch = self._files_per_batch
        num_files = -(-order.rows // batch_size) * files_per_batch
        if not num_files:
            return
        ranked_df = order.running(
            hashed_df, **{_RANK: RunningAggregate.rank()}
        ).withColumn(_FILE, expr(f"int({_RANK} * {files_per_batch} DIV {batch_size})"))
        # Pad each file with a null-rank row so that a partial batch still has the full file count.
        padding_df = pending_df.sparkSession.range(num_files).selectExpr(
            f"int(id) AS {_FILE}"
        )
        partitioned_df = ranked_df.unionByName(padding_df, True).repartitionById(
            num_files, _FILE
        )
        self._queue.publish_in_turn(
            partitioned_df.sortWithinPartitions(_RANK).drop(_FILE, _TIE),
            f"{relay_batch.number:010d}-{relay_batch.stream}",
        )
