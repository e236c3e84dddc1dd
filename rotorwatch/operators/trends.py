"""Per-turbine time series metrics: rolling aggregates, telemetry gaps and energy yield."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from rotorwatch.functions.numbers import in_range, round_half_up
from rotorwatch.functions.times import interval_literal, micros_between, period_start
from rotorwatch.operators.features import clean_sensors
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder
from rotorwatch.operators.reshape import filter_non_null
from rotorwatch.schema import BEARING, OIL, POWER, VIBRATION

TREND_WINDOW = timedelta(hours=24)
GAP_LIMIT = timedelta(hours=12)

# Partial aggregates for the rolling window: name -> (merge function, per-timestamp expression).
_PARTIAL_AGGREGATES = {
    "readings": ("sum", "count(*)"),
    "vibration_sum": ("sum", f"sum({VIBRATION})"),
    "vibration_count": ("sum", f"count({VIBRATION})"),
    "imbalance_sum": ("sum", f"sum({OIL} - {BEARING})"),
    "imbalance_count": ("sum", f"count({OIL} - {BEARING})"),
    "oil_peak": ("max", f"max({OIL})"),
}


def compute_health_trend(
    readings: DataFrame, window: timedelta = TREND_WINDOW
) -> DataFrame:
    """Compute rolling vibration, thermal imbalance and peak oil temperature at each event time.

    Spark recomputes a sliding frame for every row, which is quadratic for a turbine that reports
    often. Instead, time is split into window-sized blocks, so every window is a suffix of one
    block plus a prefix of the next. Each timestamp emits an entry event and, one block later, an
    exit event. A row's window then combines two running aggregates within its block: one over
    the entry events up to and including that row, and one over the exit events after it.
    """
    cleaned = clean_sensors(filter_non_null(readings, "turbine_id", "event_time"))
    partial_aggs = cleaned.groupBy("turbine_id", "event_time").agg(
        *[
            expr(f"{agg_expr} AS {name}")
            for name, (_, agg_expr) in _PARTIAL_AGGREGATES.items()
        ]
    )
    order = SlicedOrder.of(
        _window_boundary_events(cleaned, window),
        ["turbine_id", "block"],
        ["at", "enters"],
    )
    running_aggs, window_aggs = {}, {}
    for name, (merge_func, _) in _PARTIAL_AGGREGATES.items():
        entry_agg = RunningAggregate(
            merge_func, expr(f"IF(enters, {name}, NULL)"), "through"
        )
        exit_agg = RunningAggregate(
            merge_func, expr(f"IF(enters, NULL, {name})"), "after"
        )
        running_aggs |= {f"entered_{name}": entry_agg, f"staying_{name}": exit_agg}
        window_aggs[name] = entry_agg.combine(
            expr(f"entered_{name}"), expr(f"staying_{name}")
        )
    windows = (
        order.running(_window_boundary_events(partial_aggs, window), **running_aggs)
        .filter("enters")
        .withColumns(window_aggs)
    )
    return windows.select(
        "turbine_id",
        expr("at AS event_time"),
        "readings",
        round_half_up("try_divide(vibration_sum, vibration_count)").alias(
            "avg_vibration_mmps"
        ),
        round_half_up("try_divide(imbalance_sum, imbalance_count)").alias(
            "avg_thermal_imbalance"
        ),
        round_half_up("oil_peak").alias("max_oil_temp_c"),
    )


def find_gaps(readings: DataFrame, gap_limit: timedelta = GAP_LIMIT) -> DataFrame:
    """Find gaps longer than `gap_limit` between consecutive readings of a turbine.

    No such gap fits inside a period of length `gap_limit`, so each period is pre-aggregated to its
    min and max event time. This leaves one row per turbine and period at any reporting frequency.
    """
    periods = (
        filter_non_null(readings, "turbine_id", "event_time")
        .groupBy("turbine_id", period_start("event_time", gap_limit))
        .agg(expr("min(event_time) AS gap_end"), expr("max(event_time) AS last_time"))
    )
    turbine_window = Window.partitionBy("turbine_id").orderBy("gap_end")
    return (
        periods.withColumn("gap_start", lag("last_time").over(turbine_window))
        .select("turbine_id", "gap_start", "gap_end")
        .withColumn("gap_us", micros_between("gap_start", "gap_end"))
        .filter(col("gap_us") > gap_limit // timedelta(microseconds=1))
    )


def compute_energy_yield(
    readings: DataFrame, gap_limit: timedelta = GAP_LIMIT
) -> DataFrame:
    """Compute observed time, producing time and energy in kWh per turbine and UTC date.

    Each in-range power reading is forward-filled until the turbine's next one. Intervals longer
    than `gap_limit` are excluded. If readings share a timestamp, the maximum power is used.
    """
    valid_readings = filter_non_null(readings, "turbine_id", "event_time").filter(
        in_range(POWER)
    )
    deduplicated = valid_readings.groupBy("turbine_id", "event_time").agg(
        F.max(POWER).alias("power")
    )
    previous = RunningAggregate("max", struct("event_time", "power"), "before")
    intervals = SlicedOrder.of(valid_readings, ["turbine_id"], ["event_time"]).running(
        deduplicated, held=previous
    )
    valid_intervals = intervals.filter(
        expr("event_time - held.event_time") <= interval_literal(gap_limit)
    )
    dates = expr("explode(sequence(date(held.event_time), date(event_time)))")
    duration_us = micros_between(
        "greatest(held.event_time, to_timestamp_ntz(yield_date))",
        "least(event_time, to_timestamp_ntz(yield_date + 1))",
    )
    daily_intervals = valid_intervals.withColumn("yield_date", dates).withColumn(
        "held_us", duration_us
    )
    return (
        daily_intervals.filter("held_us > 0")
        .groupBy("turbine_id", "yield_date")
        .agg(
            expr("sum(held_us) AS observed_us"),
            expr("sum(IF(held.power > 0, held_us, 0)) AS producing_us"),
            expr("sum(held.power * held_us) / 3600e6 AS energy_kwh"),
        )
    )


def _window_boundary_events(df: DataFrame, window: timedelta) -> DataFrame:
    """Explode each row into window entry and exit events, with timestamp `at` and flag `enters`."""
    event_time = col("event_time")
    return (
        df.withColumn("enters", expr("explode(array(true, false))"))
        .withColumn(
            "at",
            when(col("enters"), event_time).otherwise(
                event_time + interval_literal(window)
            ),
        )
        .withColumn("block", period_start("at", window))
    )
