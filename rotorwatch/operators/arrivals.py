"""Arrival-order stream processing: batching, late events and deduplication of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from rotorwatch.functions.times import micros_between
from rotorwatch.operators.events import parse_events, filter_well_formed
from rotorwatch.operators.joins import fits_broadcast
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder, number_rows
from rotorwatch.schema import READING_COLUMNS

BATCH_EVENTS = 50


def assign_event_batches(
    messages: DataFrame, batch_size: int = BATCH_EVENTS
) -> DataFrame:
    """Return the well-formed events, each with the 1-based `batch_no` of its message."""
    # Rank before parsing so that the pass counting rows per slice reads only the ids.
    ranked = number_rows(messages, "rank", [], ["message_id"])
    batched = ranked.withColumn("batch_no", _batch_no(batch_size)).drop("rank")
    return filter_well_formed(parse_events(batched))


def compute_batch_totals(
    messages: DataFrame, batch_size: int = BATCH_EVENTS
) -> DataFrame:
    """Count events read and rows persisted per batch of consecutive messages, with a running total."""
    order = SlicedOrder.of(messages, [], ["message_id"])
    validity_flags = order.staged(
        parse_events(messages).select("message_id", "well_formed")
    )
    running_total = RunningAggregate("sum", expr("int(well_formed)"))
    return (
        order.running(
            validity_flags, rank=RunningAggregate.rank(), persisted_so_far=running_total
        )
        .withColumn("batch_no", _batch_no(batch_size))
        .groupBy("batch_no")
        .agg(
            expr("min(message_id) AS first_message_id"),
            expr("max(message_id) AS last_message_id"),
            expr("count(*) AS events"),
            expr("count_if(well_formed) AS persisted"),
            expr("max(persisted_so_far) AS total_persisted"),
        )
    )


def summarize_late_events(messages: DataFrame) -> DataFrame:
    """Count out-of-order events per turbine, with the maximum event-time lag and arrival delay."""
    approx_keys = messages.withColumn(
        "turbine_id", expr("try_cast(turbine_id AS bigint)")
    )
    order = SlicedOrder.of(approx_keys, ["turbine_id"], ["message_id"])
    events = filter_well_formed(parse_events(messages))
    event_times = order.staged(
        events.select("turbine_id", "message_id", "event_time", "received_at")
    )
    with_max_time = order.running(
        event_times, newest=RunningAggregate("max", col("event_time"))
    )
    lags = with_max_time.withColumns(
        {
            "behind": micros_between("event_time", "newest"),
            "delay": micros_between("event_time", "received_at"),
        }
    )
    return lags.groupBy("turbine_id").agg(
        expr("count(*) AS events"),
        expr("count_if(behind > 0) AS out_of_order"),
        expr("max(behind) AS max_behind_us"),
        expr("max(delay) AS max_delay_us"),
        expr("max_by(behind > 0, message_id) AS last_is_stale"),
    )


def find_new_readings(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct readings in `events` but not `stored`, each with its lowest `message_id`.

    Readings are compared on all ten columns with null-safe equality. Grouping the union of both
    sides deduplicates before the shuffle, which an anti-join would not. When the event keys are
    small enough to broadcast, stored rows that cannot match are dropped before the shuffle.
    """
    join_keys = events.select("turbine_id", "event_time")
    if fits_broadcast(join_keys):
        stored = stored.join(broadcast(join_keys), join_keys.columns, "left_semi")
    combined = events.selectExpr(
        *READING_COLUMNS, "message_id", "false AS is_stored"
    ).union(stored.selectExpr(*READING_COLUMNS, "NULL", "true"))
    return (
        combined.groupBy(*READING_COLUMNS)
        .agg(expr("min(message_id) AS message_id"), expr("max(is_stored) AS is_stored"))
        .filter("NOT is_stored")
        .select("message_id", *READING_COLUMNS)
    )


def _batch_no(batch_size: int) -> Column:
    """Derive the batch number from `rank`, since message ids have gaps."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one event, not {batch_size}")
    return expr(f"rank DIV {batch_size} + 1")
