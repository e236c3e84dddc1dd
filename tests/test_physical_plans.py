"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from rotorwatch.operators.csv_lines import describe_files, parse_lines
from rotorwatch.operators.events import (
    filter_malformed,
    parse_events,
    filter_well_formed,
)
from rotorwatch.plans.catalog import QUERIES
from rotorwatch.sources.inputs import read_input
from tests.support import get_physical_plan

# The JVM does not JIT-compile methods over this size in bytes, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000

# Number of shuffles each query requires, including the final sort for ordered reports.
EXPECTED_SHUFFLES = {
    "serving_features": 0,
    "probability_validation": 0,
    "probabilities_long": 0,
    "manual_request_validation": 0,
    "weighted_training_matrix": 0,
    "skew_decision_impact": 0,
    "latest_reading": 1,
    "fleet_risk_bands": 1,
    "sensor_quality_profile": 1,
    "classification_report": 1,
    "alert_episodes": 1,
    "late_event_report": 1,
    "turbine_operating_kpis": 2,
    "rolling_health_trend": 2,
    "point_in_time_features": 2,
    "telemetry_gaps": 2,
}
ORDERED_SCANS = (
    "alert_episodes",
    "cyclic_replay",
    "ingest_batch_totals",
    "interleave_turbine_readings",
    "late_event_report",
    "point_in_time_features",
    "rolling_health_trend",
)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_query_has_expected_shuffle_count_and_no_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ORDERED_SCANS)
def test_ordered_scan_is_partitioned_by_slice(spark, awkward_dir, as_if_huge, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert re.search(r"windowspecdefinition\([^)]*_slice#\d+, _task", plan)
    assert len(re.findall(r"Arguments: \w*partition\w*\(.*_task", plan)) == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(QUERIES["power_curve_performance"](spark, sample_dir))
    assert "LessThanOrEqual(wind_speed_mps,40.0)" in plan
    assert "humidity_pct" not in plan
    assert "IsNotNull(event_time)" in get_physical_plan(
        QUERIES["telemetry_gaps"](spark, sample_dir)
    )


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert ", 10, Partial" in get_physical_plan(
        QUERIES["riskiest_turbines"](spark, sample_dir)
    )


def test_text_is_parsed_once_and_codegen_stays_under_jit_limit(spark, sample_dir):
    events = parse_events(read_input(spark, sample_dir, "sensor_stream"))
    raw_lines = read_input(spark, sample_dir, "csv_lines")
    parsed_lines = parse_lines(raw_lines, describe_files(raw_lines))
    requests = QUERIES["manual_request_validation"](spark, sample_dir)
    assert get_physical_plan(filter_well_formed(events)).count("as double") == 8
    for df in (
        events,
        filter_well_formed(events),
        filter_malformed(events),
        parsed_lines,
        requests,
    ):
        # An adaptive (AQE) plan has no generated code until it has been executed.
        df.toArrow()
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
