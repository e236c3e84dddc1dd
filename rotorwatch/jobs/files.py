"""File ingestion jobs: load labelled CSV lines and publish readings to the stream."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from rotorwatch.cluster import cached, run_in_parallel, materialize
from rotorwatch.functions.times import utc_now
from rotorwatch.operators import csv_lines, replay
from rotorwatch.operators.events import encode_events
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LABELLED_TABLE = "labelled_readings"
BAD_LINE_TABLE = "csv_line_quarantine"
REJECTED_FILE_TABLE = "csv_rejected_files"


def load_csv_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load CSV files into one typed table and return it, quarantining invalid files and lines."""
    labelled_table = warehouse.table(LABELLED_TABLE)
    with (
        cached(csv_lines.describe_files(lines)) as files,
        cached(csv_lines.parse_lines(lines, files)) as parsed,
    ):
        loaded_count = labelled_table.replace(
            parsed.filter("reason IS NULL").drop("reason", "line_text")
        )
        invalid_lines = parsed.dropna(subset="reason").select(
            "file_id", "line_no", "line_text", "reason"
        )
        rejected_files = (
            csv_lines.check_files(files).filter("NOT accepted").drop("accepted")
        )
        quarantine_counts = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.table(BAD_LINE_TABLE).replace(invalid_lines),
            lambda: warehouse.table(REJECTED_FILE_TABLE).replace(rejected_files),
        )
    log.info(
        "%d lines loaded, %d lines quarantined, %d files rejected",
        loaded_count,
        *quarantine_counts,
    )
    return labelled_table.read()


def republish(readings: DataFrame, inbox: Inbox) -> None:
    """Republish stored readings to the stream as flat text events, preserving their event times."""
    inbox.publish(encode_events(readings))


def replay_readings(
    readings: DataFrame,
    inbox: Inbox,
    turbines: DataFrame | None = None,
    events: int | None = None,
    start: datetime | None = None,
    rate: float = replay.EVENTS_PER_SECOND,
) -> None:
    """Replay untimestamped readings to the stream, interleaving turbines and dropping the label.

    If `events` is set, the input is truncated or repeated to produce that many events. Timestamps
    are assigned at `rate` events per second from `start`, which defaults to the current time.
    """
    ordered = replay.interleave_turbines(readings, turbines)
    if events is not None:
        interleaved = materialize(
            ordered.drop("row_id").withColumnRenamed("position", "row_id")
        )
        ordered = replay.cycle_readings(interleaved, events)
    messages = replay.to_messages(ordered, start or utc_now(), rate)
    inbox.publish(materialize(messages), order=["message_id"])
