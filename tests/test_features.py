"""Tests for the indicator formulas, the feature view, and the offline and online tables."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from rotorwatch.functions.indicators import SERVING, TRAINING
from rotorwatch.functions.times import utc_now
from rotorwatch.jobs.features import build_offline, materialize_online, overwrite_online
from rotorwatch.operators.feature_view import (
    TURBINE_FEATURES,
    FeatureView,
    check_freshness,
    point_in_time_join,
)
from rotorwatch.operators.features import with_features
from rotorwatch.plans.features import offline_feature_build
from rotorwatch.plans.staging import AS_OF
from rotorwatch.schema import (
    FEATURE_HISTORY,
    FEATURES,
    INDICATORS,
    LOOKUP_REQUESTS,
    OIL,
    ONLINE_READINGS,
    ROTOR,
    TELEMETRY,
    WIND,
    SchemaError,
)
from rotorwatch.sources.inputs import input_location, read_input
from rotorwatch.sources.online import OnlineStore
from tests.awkward import TICK
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    reading,
    records,
    serving_features,
)


def compute_indicators(spark, row, formulas=SERVING):
    (features,) = records(with_features(make_df(spark, TELEMETRY, [row]), formulas))
    return [features[name] for name in INDICATORS]


@pytest.fixture
def online(spark, warehouse, awkward_dir):
    return OnlineStore(warehouse).restore(
        read_input(spark, awkward_dir, "online_store")
    )


def test_computes_indicators_for_healthy_reading(spark):
    assert compute_indicators(spark, reading()) == pytest.approx(
        [5, 75, 50, 0.125, 10], rel=1e-6
    )
    training_indicators = compute_indicators(spark, reading(), TRAINING)
    assert training_indicators == pytest.approx(
        [5, 1500 / 20.001, 135, 2.5 / 20.001, 35]
    )


def test_zero_rotor_speed_gives_finite_ratios(spark):
    assert all(map(math.isfinite, compute_indicators(spark, reading(**{ROTOR: 0.0}))))


def test_missing_value_or_zero_divisor_nulls_only_dependent_indicators(spark):
    row = reading(**{ROTOR: -0.00001, OIL: math.nan})
    assert compute_indicators(spark, row) == [None, None, None, None, 10]


def test_feature_view_declares_model_features():
    assert len(TURBINE_FEATURES.fields) == 13
    assert TURBINE_FEATURES.refs == [f"turbine_features:{name}" for name in FEATURES]
    assert (TURBINE_FEATURES.key, TURBINE_FEATURES.validity.days) == ("turbine_id", 730)


def test_feature_view_reports_schema_mismatches(spark):
    offline_df = make_df(spark, FEATURE_HISTORY, [])
    online_df = make_df(spark, ONLINE_READINGS, [])
    TURBINE_FEATURES.check(offline_df, online_df)
    with pytest.raises(SchemaError, match=f"turbine_id is int.*{WIND} is missing"):
        TURBINE_FEATURES.check(
            offline_df, online_df.drop(WIND).withColumn("turbine_id", lit(1))
        )
    with pytest.raises(SchemaError, match="heat_humidity_index"):
        FeatureView(fields=FEATURES[:-1]).check(offline_df, online_df)


def test_point_in_time_join_matches_from_event_time_through_730_day_ttl(spark):
    versions = [
        reading(created_time=at(hours), **{WIND: float(hours)}) for hours in (1, 9)
    ]
    request_times = (
        at(microseconds=-1),
        at(),
        at(days=730),
        at(days=730, microseconds=1),
    )
    requests = [
        {"request_id": n, "turbine_id": 1, "requested_at": ts}
        for n, ts in enumerate(request_times)
    ]
    history = make_df(spark, FEATURE_HISTORY, versions)
    joined = point_in_time_join(make_df(spark, LOOKUP_REQUESTS, requests), history)
    assert column(joined.orderBy("request_id"), WIND) == [None, 9, 9, None]


def test_offline_build_assigns_hourly_timestamps_per_turbine(
    spark, data_dir, as_if_huge
):
    start_time = utc_now()
    actual = records(offline_feature_build(spark, data_dir))
    row_counts, expected = Counter(), {}
    for row in records(read_input(spark, data_dir, "test_readings").orderBy("row_id")):
        if (turbine := row["turbine_id"]) is not None:
            event_time = datetime(2024, 1, 1) + timedelta(hours=row_counts[turbine])
            expected[turbine, event_time] = serving_features(row)
            row_counts[turbine] += 1
    created_times = {row.pop("created_time") for row in actual}
    assert len(created_times) <= 1 and all(
        start_time <= ts <= utc_now() for ts in created_times
    )
    assert len(actual) == len(expected)
    assert {
        (row.pop("turbine_id"), row.pop("event_time")): row for row in actual
    } == expected


def test_offline_rebuild_changes_only_created_time(warehouse, awkward_dir):
    source = input_location(awkward_dir, "test_readings")
    first = build_offline(warehouse, source)
    second = build_offline(warehouse, source)
    assert_same_rows(
        second.features.drop("created_time"), first.features.drop("created_time")
    )
    assert second.features.columns == [
        "turbine_id",
        "event_time",
        "created_time",
        *FEATURES,
    ]
    assert second.total_rows == second.features.count()
    assert second.turbines == len(set(column(second.features, "turbine_id")))
    assert second.first_event == datetime(2024, 1, 1) and second.size_bytes > 0


def test_materialization_is_idempotent(spark, warehouse, online, awkward_dir):
    history = read_input(spark, awkward_dir, "feature_history")
    first, second = (materialize_online(warehouse, history, AS_OF) for _ in range(2))
    assert set(column(first, "source")) == {"offline", "online"}
    assert set(column(second, "source")) == {"online"}
    assert_same_rows(second.drop("source"), first.drop("source"))


def test_overwrite_sets_event_time_to_write_time_and_is_repeatable(
    spark, warehouse, online, awkward_dir
):
    messages = read_input(spark, awkward_dir, "sensor_stream")
    start_time = utc_now()
    assert_same_rows(
        overwrite_online(warehouse, messages), overwrite_online(warehouse, messages)
    )
    for row in records(online.rows.read()):
        assert (start_time <= row["event_time"] <= utc_now()) == (
            row["batch_no"] is not None
        )


def test_materialization_upserts_only_newer_rows_within_ttl(spark, warehouse):
    ttl_cutoff = AS_OF - timedelta(days=730)
    event_times = {
        1: ttl_cutoff - TICK,
        2: ttl_cutoff,
        3: AS_OF,
        4: AS_OF + TICK,
        5: AS_OF,
        6: AS_OF,
    }
    history = [
        reading(turbine, ts, created_time=at()) for turbine, ts in event_times.items()
    ]
    online_rows = [reading(5, AS_OF), reading(6, AS_OF - TICK)]
    OnlineStore(warehouse).restore(make_df(spark, ONLINE_READINGS, online_rows))
    result = materialize_online(
        warehouse, make_df(spark, FEATURE_HISTORY, history), AS_OF
    )
    sources = dict(result.select("turbine_id", "source").collect())
    assert sources == {2: "offline", 3: "offline", 5: "online", 6: "offline"}


def test_expire_deletes_only_rows_past_retention(spark, warehouse):
    ages = {1: timedelta(days=30) + TICK, 2: timedelta(days=30), 3: timedelta(days=-1)}
    online_rows = [reading(turbine, AS_OF - age) for turbine, age in ages.items()]
    store = OnlineStore(warehouse).restore(make_df(spark, ONLINE_READINGS, online_rows))
    expected = store.read().filter("turbine_id != 1")
    assert column(store.expire(AS_OF).filter("expired"), "turbine_id") == [1]
    assert_same_rows(store.read(), expected)
    assert not any(column(store.expire(AS_OF), "expired"))
    assert column(
        store.expire(AS_OF, timedelta(days=2)).filter("expired"), "turbine_id"
    ) == [2]


def test_online_row_is_stale_only_if_newer_reading_exists(spark):
    online_df = make_df(
        spark, ONLINE_READINGS, [reading(turbine) for turbine in (1, 2, 3)]
    )
    later = at() + TICK
    rows = [
        reading(1),
        reading(2),
        reading(2, later),
        reading(2, later),
        reading(3, None),
    ]
    report = check_freshness(
        online_df, make_df(spark, TELEMETRY, [*rows, reading(4), reading(None)])
    )
    assert sorted(report.select("turbine_id", "state", "unpushed_rows").collect()) == [
        (1, "current", 0),
        (2, "stale", 2),
        (3, "no_readings", 0),
        (4, "missing_online", 1),
    ]
