"""Test query results against hand-calculated values, using inputs at threshold boundaries."""

import math
from datetime import date, timedelta

import pytest

from rotorwatch.operators import trends
from rotorwatch.plans.catalog import QUERIES
from rotorwatch.schema import HUMIDITY, POWER, ROTOR, TELEMETRY, VIBRATION, WIND
from tests import awkward
from tests.support import HEALTHY_READING, at, make_df, message, reading, score

HOUR_US = 3_600_000_000
# Three alert episodes: one confirmed by inspection after two hours, one false alarm, one still open.
ALERTS = [
    score(1, 1, at(0), suggested=0.249, urgent=0.1),
    score(2, 1, at(1), suggested=0.25),
    score(4, 1, at(2), urgent=2.0),
    score(3, 1, at(3), suggested=0.1, urgent=0.2, inspected_label=2),
    score(5, 1, at(4), inspected_label=1),
    score(6, 1, at(5), suggested=0.2, urgent=0.15, inspected_label=0),
    score(7, 1, at(5)),
    score(8, 2, at(0), urgent=0.5, inspected_label=9),
    score(9, None, at(0), urgent=0.5),
]


@pytest.fixture
def result(spark, tmp_path):
    """Provide a query runner that returns sorted rows with floats rounded to nine decimals."""

    def run_query(query_name, columns="*", **tables):
        result_df = QUERIES[query_name](spark, awkward.write_tables(tmp_path, tables))
        rows = result_df.selectExpr(*columns.split(", ")).collect()
        return sorted(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    return run_query


def test_alert_episodes(result):
    assert result("alert_episodes", class_scores=ALERTS) == [
        (1, 2, at(1), at(3), at(4), 2, 2, 30.0),
        (1, 6, at(5), at(5), at(5), 1, 1, 35.0),
        (2, 8, at(0), at(0), None, 1, 2, 50.0),
    ]


def test_alert_episode_outcomes(result):
    columns = "first_score_id, inspections, confirmed_at, outcome, warning_us"
    assert result("alert_episode_outcomes", columns, class_scores=ALERTS) == [
        (2, 1, at(3), "confirmed", 2 * HOUR_US),
        (6, 1, None, "false_alarm", None),
        (8, 0, None, "not_inspected", None),
    ]


def test_risk_calibration(result):
    scores = [
        score(1, suggested=0.0625, inspected_label=0),
        score(2, suggested=0.1, inspected_label=0),
        score(3, urgent=0.15, inspected_label=1),
        score(4, suggested=0.5, urgent=0.5, inspected_label=2),
        score(5, urgent=0.5, inspected_label=9),
    ]
    assert result("risk_calibration", class_scores=scores) == [
        (0, 1, 6.25, 0.0, 0.0, 0.0),
        (10, 2, 12.5, 50.0, 7.5, 0.0),
        (90, 1, 100.0, 100.0, 50.0, 100.0),
    ]


def test_decision_threshold_sweep(result):
    scores = [
        score(1, urgent=0.2, inspected_label=2),
        score(2, suggested=0.25, inspected_label=0),
        score(3, suggested=0.2, urgent=0.15, inspected_label=1),
        score(4, suggested=0.1),
    ]
    metrics = {
        row[:3]: row[3:]
        for row in result("decision_threshold_sweep", class_scores=scores)
    }
    assert len(metrics) == 125
    assert metrics[20, 25, 35] == (1, 2, 2, 0, 1)
    assert metrics[25, 25, 35] == (0, 2, 1, 1, 1)
    assert metrics[20, 30, 35] == (1, 1, 2, 0, 0)
    assert metrics[20, 25, 40] == (1, 1, 1, 1, 1)
    assert metrics[15, 35, 45] == (2, 0, 2, 0, 0)


def test_sensor_drift_report(result):
    training = [
        {"row_id": n, **HEALTHY_READING, WIND: wind}
        for n, wind in enumerate([0.0, 3.0, 40.5])
    ]
    telemetry = [reading(**{WIND: wind}) for wind in (4.0, 40.0, math.nan)]
    rows = result(
        "sensor_drift_report", train_readings=training, sensor_telemetry=telemetry
    )
    # Add-one smoothed counts out of 12: 3 vs. 1 in the first bin, 1 vs. 2 in the second and last.
    expected_psi = 2 / 12 * math.log(3) + 2 * (1 / 12 * math.log(2))
    assert (WIND, 2, 2, 1.5, 22.0, round(expected_psi, 9)) in rows
    assert (HUMIDITY, 3, 3, 50.0, 50.0, 0.0) in rows and len(rows) == 8


def test_power_curve_performance(result):
    samples = [(1, 5.0, 100.0), (2, 5.99, 300.0), (2, 6.0, 3000.0)]
    samples += [(2, 6.0, 3000.5), (3, 0.0, 0.0)]
    telemetry = [
        reading(turbine, **{WIND: wind, POWER: power})
        for turbine, wind, power in samples
    ]
    assert result("power_curve_performance", sensor_telemetry=telemetry) == [
        (1, 1, 100.0, 200.0, 0.5),
        (2, 2, 1650.0, 1600.0, 1.03125),
        (3, 1, 0.0, 0.0, None),
    ]


def test_late_event_report(result):
    events = [
        ("1", "10:00:00Z"),
        ("1", "12:00:00+02:00"),
        ("1", "09:00:00"),
        ("2", "11:00:00"),
    ]
    stream = [
        message(n, turbine, f"2026-06-01T{time}")
        for n, (turbine, time) in enumerate(events)
    ]
    assert result(
        "late_event_report", sensor_stream=[*stream, message(9, "2", "never")]
    ) == [
        (1, 3, 1, HOUR_US, 3 * HOUR_US, True),
        (2, 1, 0, 0, HOUR_US, False),
    ]


def test_riskiest_turbines(result):
    scores = [score(turbine, turbine, suggested=0.1) for turbine in range(1, 12)]
    scores += [
        score(20, 11, urgent=0.2),
        score(21, 99, urgent=0.9),
        score(22, 3, at(12)),
    ]
    monitored = [{"turbine_id": turbine} for turbine in (*range(1, 12), 11)]
    first_day = date(2026, 6, 1)
    second_day = date(2026, 6, 2)
    assert result(
        "riskiest_turbines", class_scores=scores, monitored_turbines=monitored
    ) == [
        (first_day, 1, 11, 2, 1, 15.0),
        *[(first_day, turbine + 1, turbine, 1, 0, 10.0) for turbine in range(1, 10)],
        (second_day, 1, 3, 1, 0, 0.0),
    ]


def test_fleet_risk_bands(result):
    scores = [
        score(1, 1, suggested=0.2, urgent=0.1499),
        score(2, 2, suggested=0.2, urgent=0.14996),
        score(3, 3, suggested=0.4999),
        score(4, 4, suggested=0.3, urgent=0.2),
        score(5, 4, at(-1)),
    ]
    columns = "turbine_id, score_id, gauge_pct, risk_band, decision"
    assert result("fleet_risk_bands", columns, class_scores=scores) == [
        (1, 1, 34.99, "safe", 0),
        (2, 2, 35.0, "watch", 0),
        (3, 3, 49.99, "watch", 1),
        (4, 4, 50.0, "danger", 2),
    ]


def test_fleet_summary_table(result):
    online_rows = [reading(1, **{ROTOR: 12.345, VIBRATION: 2.675})]
    online_rows += [reading(2, **{ROTOR: None}), reading(3)]
    tables = {
        "online_store": online_rows,
        "class_scores": [score(n, n, suggested=0.2, urgent=0.15) for n in (1, 2, 3)],
        "monitored_turbines": [{"turbine_id": 1}, {"turbine_id": 2}],
    }
    assert result("fleet_summary_table", **tables) == [
        (
            1,
            "Turbine 1",
            3,
            1,
            "Maintenance Suggested",
            "12.35",
            "1500.0",
            "50.0",
            "2.68",
            "35.0%",
        )
    ]


def test_daily_energy_yield(spark, result):
    samples = [
        (0, 3000.0),
        (1, 0.0),
        (2, 3000.1),
        (10, 50.0),
        (10, 100.0),
        (22, 7.0),
        (36, 5.0),
    ]
    telemetry = [reading(1, at(hours), **{POWER: power}) for hours, power in samples]
    telemetry += [
        reading(2, at(11)),
        reading(2, at(12)),
        reading(None, at(0)),
        reading(None, at(1)),
    ]
    assert result("daily_energy_yield", sensor_telemetry=telemetry) == [
        (1, date(2026, 6, 1), 12 * HOUR_US, 3 * HOUR_US, 3200.0),
        (1, date(2026, 6, 2), 10 * HOUR_US, 10 * HOUR_US, 1000.0),
        (2, date(2026, 6, 1), HOUR_US, HOUR_US, 1500.0),
    ]
    sparse_df = make_df(spark, TELEMETRY, [reading(1, at(0)), reading(1, at(48))])
    daily_yield_df = trends.compute_energy_yield(sparse_df, timedelta(days=2)).orderBy(
        "yield_date"
    )
    assert [row.observed_us // HOUR_US for row in daily_yield_df.collect()] == [
        12,
        24,
        12,
    ]
