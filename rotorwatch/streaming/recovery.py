"""Exercise ingest recovery with a graceful stop and a simulated crash."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rotorwatch.operators.kpis import compute_lake_growth
from rotorwatch.sources.lake import Lake
from rotorwatch.sources.tables import Batch
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.ingest import Push, start_ingest
from rotorwatch.streaming.runner import Schedule

log = logging.getLogger(__name__)


class RehearsedCrash(RuntimeError):
    """Failure injected by the crash recovery simulation."""


def simulate_crash_recovery(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Ingest a multi-batch stream into an existing lake with two restarts; return the lake growth.

    The first run stops after one batch. The second crashes between the lake append and the
    checkpoint commit. The third drains the stream. If the storage guarantees hold, the lake
    contents match those of a single uninterrupted run.

    Raises `ValueError` if the stream ends before the crash, unless it had at most one message.
    """
    lake = Lake(warehouse)
    before_df = lake.read()
    first_totals = start_ingest(
        warehouse, messages, Schedule(max_batches=1), push=Push.OFF
    ).finish()
    try:
        start_ingest(warehouse, messages, push=Push.OFF, after_append=_crash).finish()
    except StreamingQueryException as error:
        if RehearsedCrash.__name__ not in str(error):
            raise
        log.info("the ingest crashed as rehearsed; restarting it")
    else:
        if first_totals["persisted"] + first_totals["quarantined"] > 1:
            raise ValueError(
                "the stream was a single batch, so no crash could be rehearsed"
            )
    start_ingest(warehouse, messages, push=Push.OFF).finish()
    return compute_lake_growth(before_df, lake.read())


def _crash(batch: Batch) -> None:
    raise RehearsedCrash(
        f"batch {batch.number} is appended, but its progress is not recorded"
    )
