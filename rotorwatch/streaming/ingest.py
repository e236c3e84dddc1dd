"""Ingest the sensor stream into the lake, the quarantine table and the online table."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rotorwatch.cluster import cached, run_in_parallel
from rotorwatch.operators.arrivals import BATCH_EVENTS
from rotorwatch.operators.events import (
    filter_malformed,
    parse_events,
    filter_well_formed,
)
from rotorwatch.operators.latest import get_last_batch_features
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.lake import DEFAULT_BUCKETS, Lake
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.quarantine import quarantine_table
from rotorwatch.sources.tables import Batch
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.batching import OrderedBatches
from rotorwatch.streaming.runner import Schedule, Stream

log = logging.getLogger(__name__)


class MalformedEventError(ValueError):
    """Raised in strict mode when an event cannot be parsed into the expected types."""


class Push(Enum):
    """How to update the online table: by latest event time, by latest arrival, or not at all."""

    BY_EVENT_TIME = "event-time"
    BY_ARRIVAL = "arrival"
    OFF = "off"


def start_ingest(
    warehouse: Warehouse,
    messages: DataFrame,
    schedule: Schedule = Schedule(),
    strict: bool = False,
    push: Push = Push.BY_EVENT_TIME,
    after_append: Callable[[Batch], None] = lambda batch: None,
    buckets: int = DEFAULT_BUCKETS,
) -> Stream:
    """Append each well-formed event to the lake exactly once and push the latest features.

    Malformed events are quarantined; with `strict`, they fail the batch before anything is
    written. The lake is the source of truth, so a failed push is counted and logged but never
    stops ingestion. `after_append` is called after the lake append and before the checkpoint
    commit. If the lake does not exist, it is created with `buckets` buckets.

    The stream's totals count `batches`, `persisted`, `quarantined` and `failed_pushes`.
    """
    lake = Lake(warehouse).create(buckets=buckets)
    quarantine = quarantine_table(warehouse)
    online_store = OnlineStore(warehouse)

    def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        with cached(parse_events(batch_df)) as events_df:
            valid_df = filter_well_formed(events_df)
            malformed_df = filter_malformed(events_df)
            if strict and (bad_row := malformed_df.first()):
                raise MalformedEventError(
                    f"message {bad_row.message_id}: bad {bad_row.bad_fields}"
                )
            persisted = lake.append(valid_df, batch)
            after_append(batch)
            quarantined, pushed = run_in_parallel(
                warehouse.spark,
                lambda: quarantine.append(malformed_df, batch),
                lambda: _try_push(online_store, valid_df, batch, push),
            )
        log.info(
            "batch %d: %d persisted, %d quarantined",
            batch.number,
            persisted,
            quarantined,
        )
        return {
            "persisted": persisted,
            "quarantined": quarantined,
            "failed_pushes": not pushed,
        }

    return Stream(messages, write_batch, warehouse.checkpoint("ingest"), schedule)


def ingest_json_inbox(
    warehouse: Warehouse,
    inbox_dir: str,
    batch_size: int = BATCH_EVENTS,
    max_batches: int = 0,
) -> Counter[str]:
    """Ingest pending JSON events from `inbox_dir`, oldest first, in batches of `batch_size`.

    Later runs resume from the checkpoint. Returns the totals from `start_ingest`.
    """
    inbox = Inbox(warehouse.spark, inbox_dir, "json")
    batches = OrderedBatches(inbox, warehouse.queue("ingest"), batch_size)
    return start_ingest(
        warehouse, batches.rows, Schedule(max_batches=max_batches)
    ).finish()


def start_online_features(
    warehouse: Warehouse, messages: DataFrame, schedule: Schedule = Schedule()
) -> Stream:
    """Upsert features into the online table by event time, without writing to the lake."""
    online_store = OnlineStore(warehouse).create()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        online_store.merge_events(filter_well_formed(parse_events(batch_df)), batch)

    return Stream(
        messages, write_batch, warehouse.checkpoint("online_features"), schedule
    )


def start_quarantine(
    warehouse: Warehouse, messages: DataFrame, schedule: Schedule = Schedule()
) -> Stream:
    """Quarantine malformed events without ingesting the rest, e.g. to validate a new source."""
    quarantine = quarantine_table(warehouse)

    def write_batch(batch_df: DataFrame, batch: Batch) -> dict[str, int]:
        return {
            "quarantined": quarantine.append(
                filter_malformed(parse_events(batch_df)), batch
            )
        }

    return Stream(messages, write_batch, warehouse.checkpoint("quarantine"), schedule)


def _try_push(
    online_store: OnlineStore, events_df: DataFrame, batch: Batch, push: Push
) -> bool:
    try:
        if push is Push.BY_EVENT_TIME:
            online_store.create().merge_events(events_df, batch)
        elif push is Push.BY_ARRIVAL:
            numbered_df = events_df.withColumn("batch_no", expr(f"{batch.number + 1}L"))
            online_store.create().overwrite(get_last_batch_features(numbered_df), batch)
    except Exception:
        log.warning(
            "batch %d: feature push failed; ingest goes on", batch.number, exc_info=True
        )
        return False
    return True
