"""Order a file of readings for replay as a stream."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rotorwatch.cluster import materialize
from rotorwatch.functions.times import timestamp_literal, interval_literal
from rotorwatch.operators.events import encode_events
from rotorwatch.operators.features import clean_sensors
from rotorwatch.operators.fleet import filter_by_turbines
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder, number_rows
from rotorwatch.operators.reshape import filter_non_null
from rotorwatch.schema import SENSORS, require_columns

REPLAY_COLUMNS = ("row_id", "turbine_id", *SENSORS)
EVENTS_PER_SECOND = 50
# Up to this many cycles, rows are repeated with explode; above it, by joining to a position range.
INLINE_CYCLES = 16


def interleave_turbines(
    readings: DataFrame, turbines: DataFrame | None = None
) -> DataFrame:
    """Interleave readings round-robin across the given turbines (all by default).

    Turbines with more rows continue after the others are exhausted. `turn` is the per-turbine
    row number in file order, and `position` is the global row number by turn and then turbine.
    The label column is always dropped.
    """
    filtered = filter_non_null(_select_replay_columns(readings), "turbine_id")
    file_order = SlicedOrder.of(readings, ["turbine_id"], ["row_id"])
    if turbines is not None:
        filtered = filter_by_turbines(filtered, turbines)
    ranked = materialize(file_order.running(filtered, turn=RunningAggregate.rank()))
    ordered = number_rows(ranked, "position", [], ["turn", "turbine_id"])
    return ordered.select("position", "turn", *REPLAY_COLUMNS)


def cycle_readings(readings: DataFrame, events: int) -> DataFrame:
    """Cycle through the readings in `row_id` order to produce `events` rows."""
    if events < 0:
        raise ValueError(f"cannot replay {events} events")
    cycle_length = max(readings.count(), 1)
    numbered = number_rows(_select_replay_columns(readings), "index", [], ["row_id"])
    if events <= cycle_length * INLINE_CYCLES:
        positions = expr(f"explode(sequence(index, {events - 1}L, {cycle_length}L))")
        replayed = numbered.filter(f"index < {events}").withColumn(
            "position", positions
        )
    else:
        position_range = readings.sparkSession.range(events).toDF("position")
        replayed = position_range.withColumn(
            "index", col("position") % cycle_length
        ).join(numbered, "index")
    return replayed.selectExpr(
        "position", f"int(position DIV {cycle_length}) AS cycle", *REPLAY_COLUMNS
    )


def to_messages(
    ordered: DataFrame, start: datetime, rate: float = EVENTS_PER_SECOND
) -> DataFrame:
    """Encode rows as stream messages, timestamped by `position` at `rate` events/s from `start`."""
    sent_at = timestamp_literal(start) + col("position") / rate * interval_literal(
        timedelta(seconds=1)
    )
    metadata = {
        "message_id": col("position"),
        "received_at": sent_at,
        "event_time": sent_at,
    }
    return encode_events(ordered.withColumns(metadata), "message_id", "received_at")


def _select_replay_columns(readings: DataFrame) -> DataFrame:
    require_columns(readings.columns, REPLAY_COLUMNS, "the file to replay")
    return clean_sensors(readings.select(*REPLAY_COLUMNS))
