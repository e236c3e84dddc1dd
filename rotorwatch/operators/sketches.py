"""Approximate summaries of a very large lake, computed in one scan that shuffles only sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rotorwatch.functions.times import EVENT_DATE
from rotorwatch.operators.features import clean_sensors
from rotorwatch.operators.reshape import filter_non_null, explode_rows
from rotorwatch.schema import SENSORS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a reported percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# A single task merges each day's sketches. Capping the scan tasks bounds how many it must merge.
MAX_SCAN_TASKS = 16_384


def estimate_daily_overview(readings: DataFrame) -> DataFrame:
    """Compute the row count, time range and approximate distinct turbines and readings.

    Returns one row per day and an `all` row for the whole table.
    """
    reading_hash = "IF(isnull(turbine_id) OR isnull(event_time), NULL, xxhash64(turbine_id, event_time))"
    daily_sketches = (
        readings.coalesce(MAX_SCAN_TASKS)
        .groupBy(expr(f"{EVENT_DATE} AS day"))
        .agg(
            expr("count(*) AS total_rows"),
            expr("min(event_time) AS first_event"),
            expr("max(event_time) AS last_event"),
            expr(f"hll_sketch_agg(turbine_id, {REGISTER_BITS}) AS turbines"),
            expr(f"hll_sketch_agg({reading_hash}, {REGISTER_BITS}) AS readings"),
        )
    )
    # Rows with a null day count only towards `all`. This one ensures `all` exists for empty input.
    placeholder = readings.sparkSession.sql("SELECT 0L AS total_rows")
    periods = daily_sketches.unionByName(
        placeholder, allowMissingColumns=True
    ).withColumn("period", expr("explode(array(string(day), 'all'))"))
    return (
        periods.filter("period IS NOT NULL")
        .groupBy("period")
        .agg(
            expr("sum(total_rows) AS total_rows"),
            expr("min(first_event) AS first_event"),
            expr("max(last_event) AS last_event"),
            expr(
                "hll_sketch_estimate(hll_union_agg(turbines, true)) AS approx_turbines"
            ),
            expr(
                "hll_sketch_estimate(hll_union_agg(readings, true)) AS approx_readings"
            ),
        )
    )


def estimate_daily_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate fleet-wide percentiles per sensor and day. Each estimate is an observed value."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)

    def build_summary_row(sensor: str) -> dict[str, str]:
        return {
            "sensor": f"'{sensor}'",
            "value_count": f"count({sensor})",
            "estimates": f"percentile_approx({sensor}, array({fractions}), {RANK_ACCURACY})",
        }

    cleaned = clean_sensors(filter_non_null(readings, "event_time")).coalesce(
        MAX_SCAN_TASKS
    )
    daily_summaries = cleaned.groupBy(expr(f"{EVENT_DATE} AS event_date")).agg(
        explode_rows(map(build_summary_row, SENSORS))
    )
    percentile_rows = explode_rows(
        {"percentile": percentile, "approx_value": f"estimates[{index}]"}
        for index, percentile in enumerate(percentiles)
    )
    return (
        daily_summaries.filter("value_count > 0")
        .select("*", percentile_rows)
        .select("event_date", "sensor", "percentile", "value_count", "approx_value")
    )
