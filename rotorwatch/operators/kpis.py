"""Operating and health KPIs per turbine.

Averages and maxima ignore missing values but include out-of-range ones, so that a faulty sensor
is visible in the KPIs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr, isnotnull

from rotorwatch.functions.numbers import in_range, round_half_up
from rotorwatch.functions.times import EVENT_DATE, period_start
from rotorwatch.operators.features import clean_sensors
from rotorwatch.operators.reshape import filter_non_null
from rotorwatch.schema import (
    BEARING,
    OIL,
    POWER,
    READING_COLUMNS,
    ROTOR,
    VIBRATION,
    WIND,
)

_EXACT_AGGREGATES = {
    "readings": "count(*)",
    "first_event": "min(event_time)",
    "last_event": "max(event_time)",
}
_ROUNDED_AGGREGATES = {
    "avg_rotor_rpm": f"avg({ROTOR})",
    "avg_wind_mps": f"avg({WIND})",
    "avg_power_kw": f"avg({POWER})",
    "max_power_kw": f"max({POWER})",
    "avg_oil_temp_c": f"avg({OIL})",
    "max_oil_temp_c": f"max({OIL})",
    "avg_bearing_temp_c": f"avg({BEARING})",
    "avg_vibration_mmps": f"avg({VIBRATION})",
    "max_vibration_mmps": f"max({VIBRATION})",
}

OPERATING_KPIS = (
    "readings",
    "avg_rotor_rpm",
    "avg_wind_mps",
    "avg_power_kw",
    "max_power_kw",
)
HEALTH_KPIS = (
    "avg_oil_temp_c",
    "max_oil_temp_c",
    "avg_bearing_temp_c",
    "avg_vibration_mmps",
    "max_vibration_mmps",
)
DAILY_KPIS = (
    "readings",
    "avg_power_kw",
    "max_power_kw",
    "avg_oil_temp_c",
    "max_vibration_mmps",
)
RUNNING_KPIS = (
    "readings",
    "last_event",
    *OPERATING_KPIS[1:],
    "avg_oil_temp_c",
    "max_vibration_mmps",
)

_HOURLY_MEANS = {
    "avg_oil_temp_c": OIL,
    "avg_bearing_temp_c": BEARING,
    "avg_vibration_mmps": VIBRATION,
}
HOURLY_KPIS = ("readings", "late_readings", *_HOURLY_MEANS, "max_vibration_mmps")


def kpi(name: str) -> Column:
    """Return the aggregate expression for the named KPI."""
    return (
        expr(_EXACT_AGGREGATES[name])
        if name in _EXACT_AGGREGATES
        else round_half_up(_ROUNDED_AGGREGATES[name])
    ).alias(name)


def compute_turbine_kpis(readings: DataFrame, *kpi_names: str) -> DataFrame:
    """Compute the named KPIs per turbine, batch or streaming. Null IDs form their own group."""
    return clean_sensors(readings).groupBy("turbine_id").agg(*map(kpi, kpi_names))


def compute_kpi_rollup(readings: DataFrame) -> DataFrame:
    """Compute all KPIs at `turbine` and `lake` scope.

    Null turbine IDs form their own group. The `lake` row is always present.
    """
    # A zero-count placeholder row keeps the lake total in the result when the input is empty.
    placeholder = readings.sparkSession.sql("SELECT 0L AS counted")
    padded = (
        clean_sensors(readings)
        .withColumn("counted", expr("1L"))
        .unionByName(placeholder, True)
    )
    kpi_names = ("first_event", "last_event", *OPERATING_KPIS[1:], *HEALTH_KPIS)
    rollup = padded.rollup("turbine_id").agg(
        expr("IF(grouping(turbine_id) = 1, 'lake', 'turbine') AS scope"),
        expr("sum(counted) AS readings"),
        *map(kpi, kpi_names),
    )
    return rollup.filter("scope = 'lake' OR readings > 0")


def in_turbine_order(df: DataFrame) -> DataFrame:
    """Sort by turbine ID for reporting, with nulls last."""
    return df.orderBy(asc_nulls_last("turbine_id"))


def summarize_kpis(turbine_kpis: DataFrame) -> DataFrame:
    """Summarize per-turbine KPIs in one row: reading count, turbine count and time range."""
    return turbine_kpis.selectExpr(
        "coalesce(sum(readings), 0) AS total_rows",
        "count(turbine_id) AS turbines",
        "min(first_event) AS first_event",
        "max(last_event) AS last_event",
    )


def compute_lake_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare per-turbine row counts between two lake snapshots.

    The time range and count of power values describe the later snapshot only.
    """
    snapshots = after.selectExpr(
        "turbine_id", "event_time", POWER, "true AS is_after"
    ).union(before.selectExpr("turbine_id", "NULL", "NULL", "false"))
    return snapshots.groupBy("turbine_id").agg(
        expr("count_if(NOT is_after) AS rows_before"),
        expr("count_if(is_after) AS rows_after"),
        kpi("first_event"),
        kpi("last_event"),
        expr(f"count({POWER}) AS power_values"),
    )


def compute_daily_kpis(readings: DataFrame) -> DataFrame:
    """Deduplicate replayed readings and compute KPIs by date and turbine.

    Output rows with a null `turbine_id` hold the fleet-wide KPIs.
    """
    cleaned = clean_sensors(filter_non_null(readings, "event_time", "turbine_id"))
    deduplicated = (
        cleaned.select(*READING_COLUMNS)
        .distinct()
        .withColumn("event_date", expr(EVENT_DATE))
    )
    keys = ["event_date", "turbine_id"]
    return deduplicated.groupingSets([keys, ["event_date"]], *keys).agg(
        *map(kpi, DAILY_KPIS)
    )


def compute_hourly_increments(events: DataFrame) -> DataFrame:
    """Convert each event to a partial aggregate for its turbine and clock hour."""
    with_hour = events.withColumn(
        "hour_start", period_start("event_time", timedelta(hours=1))
    )
    return with_hour.selectExpr(
        "turbine_id",
        "hour_start",
        "1L AS readings",
        "bigint(received_at >= hour_start + INTERVAL 1 HOUR) AS late_readings",
        *[f"{sensor} AS sum_{sensor}" for sensor in _HOURLY_MEANS.values()],
        *[
            f"bigint({sensor} IS NOT NULL) AS count_{sensor}"
            for sensor in _HOURLY_MEANS.values()
        ],
        f"{VIBRATION} AS peak",
    )


def hourly_health(increments: DataFrame) -> DataFrame:
    """Merge partial aggregates and derive hourly health KPIs per turbine.

    Accepts the output of `compute_hourly_increments` or earlier results of this function.
    """
    sum_columns = [
        name for name in increments.columns if name.startswith(("sum_", "count_"))
    ]
    merged = increments.groupBy("turbine_id", "hour_start").agg(
        *[
            expr(f"sum({name}) AS {name}")
            for name in ("readings", "late_readings", *sum_columns)
        ],
        expr("max(peak) AS peak"),
    )
    means = {
        name: round_half_up(f"try_divide(sum_{sensor}, count_{sensor})")
        for name, sensor in _HOURLY_MEANS.items()
    }
    return merged.withColumns({**means, "max_vibration_mmps": round_half_up("peak")})


def power_curve_performance(readings: DataFrame) -> DataFrame:
    """Compare each turbine's mean power output with the fleet mean at the same wind speeds."""
    valid = readings.filter(isnotnull("turbine_id") & in_range(WIND) & in_range(POWER))
    binned = valid.selectExpr("turbine_id", f"floor({WIND}) AS wind_bin", POWER)
    # Both sides of the join reuse this shuffle, so the readings are scanned once.
    bin_totals = binned.groupBy("turbine_id", "wind_bin").agg(
        expr("count(*) AS n"), expr(f"sum({POWER}) AS power")
    )
    # Safe to broadcast: at most 41 rows, one per integer wind speed in the allowed range.
    fleet_curve = bin_totals.groupBy("wind_bin").agg(
        expr("sum(power) / sum(n) AS expected")
    )
    return (
        bin_totals.join(broadcast(fleet_curve), "wind_bin")
        .groupBy("turbine_id")
        .agg(
            expr("sum(n) AS readings"),
            expr("sum(power) / sum(n) AS avg_power_kw"),
            expr("sum(n * expected) / sum(n) AS expected_power_kw"),
        )
        .withColumn(
            "performance_ratio", expr("try_divide(avg_power_kw, expected_power_kw)")
        )
    )
