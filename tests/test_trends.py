"""Tests for trailing windows and gap detection at boundaries and with non-default durations."""

from datetime import timedelta

import pytest

from rotorwatch.operators.trends import find_gaps, compute_health_trend
from rotorwatch.schema import OIL, TELEMETRY, VIBRATION
from tests.awkward import TICK
from tests.support import at, column, make_df, reading

WINDOW_DURATIONS = [timedelta(minutes=7), timedelta(hours=24), timedelta(days=9)]


@pytest.mark.parametrize("window", WINDOW_DURATIONS)
def test_trailing_window_lower_bound_is_exclusive(spark, window):
    oil_temps = {
        at(): 90.0,
        at() + window - TICK: 70.0,
        at() + window: 60.0,
        at() + 2 * window: 50.0,
    }
    rows = [
        reading(1, event_time, **{OIL: oil_temp})
        for event_time, oil_temp in oil_temps.items()
    ]
    trend_df = compute_health_trend(make_df(spark, TELEMETRY, rows), window).orderBy(
        "event_time"
    )
    assert column(trend_df, "readings") == [1, 2, 2, 1]
    assert column(trend_df, "max_oil_temp_c") == [90, 90, 70, 50]


def test_outlier_does_not_affect_average_after_leaving_window(spark):
    rows = [
        reading(1, at(), **{VIBRATION: 1e30}),
        reading(1, at(1)),
        reading(1, at(24)),
    ]
    trend_df = compute_health_trend(make_df(spark, TELEMETRY, rows)).orderBy(
        "event_time"
    )
    assert column(trend_df, "avg_vibration_mmps") == [1e30, 5e29, 2.5]


@pytest.mark.parametrize("limit", WINDOW_DURATIONS)
def test_gap_is_reported_only_if_it_exceeds_limit(spark, limit):
    event_times = [at(), at() + limit, at() + 2 * limit + TICK]
    gaps_df = find_gaps(
        make_df(
            spark, TELEMETRY, [reading(1, event_time) for event_time in event_times]
        ),
        limit,
    )
    assert gaps_df.collect() == [(1, event_times[1], event_times[2], limit // TICK + 1)]
