"""Start, await and stop micro-batch streaming queries."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rotorwatch.sources.storage import Storage
from rotorwatch.sources.tables import Batch

log = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=5)

# Writes one micro-batch and optionally returns counters, such as the number of rows persisted.
BatchWriter = Callable[[DataFrame, Batch], Mapping[str, int] | None]


@dataclass(frozen=True)
class Schedule:
    """Trigger settings and stop conditions for a stream.

    By default, the stream stops after processing the input available at startup. With `follow`,
    it checks for new input every `poll`. In both modes it stops after `max_batches` (0: no limit).
    """

    follow: bool = False
    poll: timedelta = timedelta(milliseconds=500)
    max_batches: int = 0

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for `DataStreamWriter.trigger`."""
        if self.follow:
            return {
                "processingTime": f"{self.poll // timedelta(milliseconds=1)} milliseconds"
            }
        return {"availableNow": True}


class Stream:
    """A running streaming query. `totals` holds this run's batch count and writer counters."""

    def __init__(
        self,
        rows: DataFrame,
        write_batch: BatchWriter,
        checkpoint: str,
        schedule: Schedule = Schedule(),
        output_mode: str = "append",
    ) -> None:
        self.totals: Counter[str] = Counter(batches=0)
        self._write = write_batch
        self._schedule = schedule
        self._spark = rows.sparkSession
        self._checkpoint = checkpoint
        # The query ID is stored in the checkpoint. Batch IDs reset with a new checkpoint, so
        # tables need the query ID to avoid mistaking the new batches for replays.
        self._id: Future[str] = Future()
        self._query = (
            rows.writeStream.foreachBatch(self._on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**schedule.trigger())
            .start()
        )
        self._id.set_result(self._query.id)

    def wait(self, timeout: timedelta) -> bool:
        """Return whether the stream terminated within `timeout`.

        Raises if the stream failed before reaching its batch limit.
        """
        try:
            return self._query.awaitTermination(max(timeout.total_seconds(), 0.001))
        except StreamingQueryException:
            if self._is_at_limit():
                return True
            raise

    def finish(
        self,
        refresh: Callable[[], object] = lambda: None,
        every: timedelta = REFRESH_INTERVAL,
    ) -> Counter[str]:
        """Wait for the stream to terminate and return the totals.

        `refresh` is called at a fixed interval while waiting, and once more after termination.
        If it raises, the stream is stopped.
        """
        try:
            next_refresh = time.monotonic() + every.total_seconds()
            while not self.wait(timedelta(seconds=next_refresh - time.monotonic())):
                next_refresh = time.monotonic() + every.total_seconds()
                refresh()
        finally:
            self.stop()
        refresh()
        log.info("the stream ended with %s", dict(self.totals))
        return self.totals

    def stop(self) -> None:
        """Stop immediately. Any in-flight batch is aborted and replayed on the next run."""
        self._query.stop()

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self._is_at_limit():
            # This batch started before the stop took effect. Fail it without writing anything,
            # so that the next run processes it.
            raise InterruptedError("the stream has reached its batch limit")
        self.totals.update(
            self._write(rows, Batch(self._id.result(), batch_id)), batches=1
        )
        if self._is_at_limit():
            Thread(
                target=self._stop_once_recorded, args=[batch_id], daemon=True
            ).start()

    def _is_at_limit(self) -> bool:
        return 0 < self._schedule.max_batches <= self.totals["batches"]

    def _stop_once_recorded(self, batch_id: int) -> None:
        commit_path = f"{self._checkpoint}/commits/{batch_id}"
        storage = Storage(self._spark, commit_path)
        while self._query.isActive and not storage.exists(commit_path):
            time.sleep(0.01)
        self.stop()
