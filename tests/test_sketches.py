"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from rotorwatch.operators.sketches import PERCENTILES, estimate_daily_overview
from rotorwatch.plans.telemetry import approx_daily_overview, approx_sensor_quantiles
from rotorwatch.schema import SENSORS
from rotorwatch.sources.inputs import read_input
from tests.support import is_finite, records


def test_daily_overview_estimates_distinct_counts(spark, data_dir):
    keys_by_period = defaultdict(list, all=[])
    for row in records(read_input(spark, data_dir, "sensor_telemetry")):
        keys_by_period["all"].append((row["turbine_id"], row["event_time"]))
        if row["event_time"]:
            keys_by_period[row["event_time"].date().isoformat()].append(
                keys_by_period["all"][-1]
            )
    overview = records(approx_daily_overview(spark, data_dir))
    assert sorted(row["period"] for row in overview) == sorted(keys_by_period)
    for row in overview:
        keys = keys_by_period[row.pop("period")]
        event_times = [event_time for _, event_time in keys if event_time]
        distinct_turbines = {turbine_id for turbine_id, _ in keys} - {None}
        distinct_readings = {key for key in keys if None not in key}
        assert row == {
            "total_rows": len(keys),
            "first_event": min(event_times, default=None),
            "last_event": max(event_times, default=None),
            "approx_turbines": pytest.approx(len(distinct_turbines), rel=0.05),
            "approx_readings": pytest.approx(len(distinct_readings), rel=0.05),
        }


def test_distinct_count_estimates_are_accurate_at_high_cardinality(spark):
    readings_df = spark.range(1_000_000).selectExpr(
        "id % 200000 AS turbine_id",
        "TIMESTAMP_NTZ '2026-06-01' + id * INTERVAL 1 SECOND AS event_time",
    )
    overall = estimate_daily_overview(readings_df).filter("period = 'all'").first()
    assert overall.approx_turbines == pytest.approx(200_000, rel=0.05)
    assert overall.approx_readings == pytest.approx(1_000_000, rel=0.05)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in records(
        read_input(spark, data_dir, "sensor_telemetry").dropna(subset="event_time")
    ):
        for sensor in SENSORS:
            if is_finite(row[sensor]):
                groups[row["event_time"].date(), sensor].append(row[sensor])
    quantiles = sorted(approx_sensor_quantiles(spark, data_dir).collect())
    expected = [
        (*group, percentile) for group in sorted(groups) for percentile in PERCENTILES
    ]
    assert [row[:3] for row in quantiles] == expected
    for day, sensor, percentile, count, estimate in quantiles:
        values = sorted(groups[day, sensor])
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count - 1
