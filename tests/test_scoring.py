"""Tests for row selection, model input features and the decision cascade in the scoring jobs."""

from statistics import mean

import pytest
from pyspark.sql.types import DoubleType

from rotorwatch.functions.indicators import TRAINING
from rotorwatch.jobs import scoring
from rotorwatch.jobs.scoring import Scorer
from rotorwatch.model.recipes import Forest
from rotorwatch.model.registry import MissingModelError, ModelRegistry
from rotorwatch.model.training import fit
from rotorwatch.operators.events import parse_events, filter_well_formed
from rotorwatch.operators.requests import get_accepted_readings, validate_requests
from rotorwatch.plans import scoring as plans
from rotorwatch.plans.staging import read_online_features, replay_input
from rotorwatch.schema import FEATURES, ROTOR, SENSOR_RANGES, VIBRATION, struct_of
from rotorwatch.sources.inputs import read_input
from rotorwatch.sources.online import OnlineStore
from rotorwatch.streaming.ingest import start_online_features
from rotorwatch.streaming.runner import Schedule
from rotorwatch.streaming.scoring import FleetStatus, start_what_if_answers
from tests.support import (
    assert_valid_probabilities,
    assert_same_rows,
    reference_decision,
    column,
    make_df,
    is_finite,
    records,
    serving_features,
    run_reference_query,
)


@pytest.fixture(scope="module")
def model(spark, filled_dir):
    return fit(read_input(spark, filled_dir, "train_readings"), Forest())


@pytest.fixture
def scorer(warehouse, model):
    ModelRegistry(warehouse).save(model)
    return Scorer(warehouse)


@pytest.fixture
def assert_scored(spark, model):
    """Return a helper that asserts rows match the given features, their scores and decisions."""

    def check(rows, features):
        features_df = make_df(
            spark, struct_of(**dict.fromkeys(FEATURES, DoubleType())), features
        )
        expected_rows = records(model.score(features_df))
        assert expected_rows
        assert_valid_probabilities(expected_rows)
        for row, expected in zip(rows, expected_rows, strict=True):
            expected |= reference_decision(expected)
            common_cols = row.keys() & expected.keys()
            assert {name: row[name] for name in common_cols} == {
                name: expected[name] for name in common_cols
            }

    return check


@pytest.fixture(scope="module")
def served(spark, filled_dir):
    """Return features by turbine ID for the turbines that the online store can serve."""
    online_rows = records(read_input(spark, filled_dir, "online_store"))
    return {
        row["turbine_id"]: serving_features(row)
        for row in online_rows
        if is_finite(row[ROTOR])
    }


@pytest.fixture(scope="module")
def monitored(spark, filled_dir):
    return read_input(spark, filled_dir, "monitored_turbines")


def test_each_request_gets_one_diagnosis(spark, filled_dir, served, assert_scored):
    requests_df = read_input(spark, filled_dir, "lookup_requests").select(
        "request_id", "turbine_id"
    )
    diagnoses_df = plans.diagnose_turbine_requests(spark, filled_dir)
    assert_same_rows(diagnoses_df.select(requests_df.columns), requests_df.distinct())
    matched_rows = records(diagnoses_df.filter("found"))
    assert_scored(matched_rows, [served[row["turbine_id"]] for row in matched_rows])
    unmatched_rows = diagnoses_df.filter("found IS NOT TRUE").collect()
    assert unmatched_rows and not any(
        row.turbine_id in served for row in unmatched_rows
    )
    assert {(row.found, *set(row[3:])) for row in unmatched_rows} == {(False, None)}


@pytest.mark.parametrize(
    "query", [plans.score_manual_requests, plans.stream_manual_requests]
)
def test_each_valid_what_if_request_is_scored(spark, filled_dir, assert_scored, query):
    valid_df = get_accepted_readings(
        validate_requests(read_input(spark, filled_dir, "predict_requests"))
    )
    predictions, requests = (
        records(df.orderBy("request_id")) for df in (query(spark, filled_dir), valid_df)
    )
    assert [row["request_id"] for row in predictions] == [
        row["request_id"] for row in requests
    ]
    assert_scored(predictions, map(serving_features, requests))


def test_what_if_results_match_in_batch_and_streaming(spark, filled_dir, scorer):
    requests_df = read_input(spark, filled_dir, "predict_requests")
    table_names = (scoring.WHAT_IF_TABLE, scoring.WHAT_IF_REJECT_TABLE)
    stream_df = replay_input(spark, filled_dir, "predict_requests", ["request_id"])
    start_what_if_answers(scorer, stream_df, Schedule(max_batches=1)).finish()
    start_what_if_answers(scorer, stream_df).finish()
    stream_results = [
        scorer.warehouse.table(name).read().orderBy("request_id")
        for name in table_names
    ]
    assert sum(scorer.answer_what_if(requests_df).values()) == requests_df.count()
    predictions, rejects = (
        records(scorer.warehouse.table(name).read().orderBy("request_id"))
        for name in table_names
    )
    assert [predictions, rejects] == list(map(records, stream_results))
    assert all(row["bad_fields"] or row["outcome"] == "bad_body" for row in rejects)
    for row in predictions:
        assert (
            row["turbine_id"] is None
            and row["status"]
            and row["icon"]
            and row["rule_text"]
        )
        assert row["probabilities"]["urgent"] == pytest.approx(
            row["prob_urgent"], abs=5.1e-5
        )
        assert tuple(row["features_used"]) == FEATURES


def test_status_board_shows_monitored_turbines(
    spark, filled_dir, served, monitored, assert_scored
):
    board_rows = records(
        plans.fleet_status_board(spark, filled_dir).orderBy("turbine_id")
    )
    expected_ids = sorted(served.keys() & column(monitored, "turbine_id"))
    assert [row["turbine_id"] for row in board_rows] == expected_ids
    assert_scored(board_rows, [served[turbine_id] for turbine_id in expected_ids])
    for row in board_rows:
        band_index = (row["risk_pct"] >= 35) + (row["risk_pct"] >= 50)
        assert row["risk_band"] == ("safe", "watch", "danger")[band_index]


def test_publish_board_overwrites_previous_board_and_records_skipped_turbines(
    spark, filled_dir, scorer, served, monitored
):
    online_df = read_online_features(spark, filled_dir)
    monitored_ids = set(column(monitored, "turbine_id"))
    scorer.publish_board(online_df, online_df)
    board_df = scorer.publish_board(online_df, monitored)
    skipped_df = scorer.warehouse.table(scoring.NOT_FOUND_TABLE).read()
    assert sorted(column(board_df, "turbine_id")) == sorted(
        monitored_ids & served.keys()
    )
    assert sorted(column(skipped_df, "turbine_id")) == sorted(
        monitored_ids - served.keys()
    )
    assert all(row["status"] and row["rule_text"] for row in records(board_df))


def test_sensor_sweep_scores_every_vibration_level(
    spark, filled_dir, served, assert_scored
):
    def other_sensors_in_range(row):
        return all(
            name == VIBRATION or (is_finite(row[name]) and low <= row[name] <= high)
            for name, (low, high) in SENSOR_RANGES.items()
        )

    scenarios = {
        (turbine_id, level): serving_features(row | {VIBRATION: float(level)})
        for turbine_id, row in sorted(served.items())
        if other_sensors_in_range(row)
        for level in range(21)
    }
    sweep_rows = records(plans.what_if_sensor_sweep(spark, filled_dir).orderBy(1, 2))
    assert [
        (row["turbine_id"], row["vibration_setting"]) for row in sweep_rows
    ] == list(scenarios)
    assert_scored(sweep_rows, scenarios.values())


def test_higher_vibration_increases_risk(spark, sample_dir):
    history = records(
        plans.lake_backfill_scoring(spark, sample_dir).dropna(subset=VIBRATION)
    )
    high_vibration_prob_normal = mean(
        row["prob_normal"] for row in history if row[VIBRATION] > 3.5
    )
    assert (
        high_vibration_prob_normal
        < 0.5
        < mean(row["prob_normal"] for row in history if row[VIBRATION] <= 3.5)
    )
    sweep_df = plans.what_if_sensor_sweep(spark, sample_dir)
    risk_by_level = dict(
        sweep_df.groupBy("vibration_setting").avg("risk_pct").collect()
    )
    assert risk_by_level[5] > risk_by_level[1]


def test_fleet_status_tracks_stream_across_restart(
    spark, filled_dir, scorer, assert_scored
):
    final_df = plans.stream_fleet_scoring(spark, filled_dir)
    expected_features = run_reference_query(filled_dir, "stream_online_features")
    assert_same_rows(
        final_df.select(expected_features.column_names),
        expected_features.filter(expected_features[ROTOR].is_valid()),
    )
    scored_rows = records(final_df)
    assert_scored(scored_rows, scored_rows)
    messages_df = replay_input(spark, filled_dir, "sensor_stream", ["message_id"])
    for schedule in (Schedule(max_batches=1), Schedule()):
        status = FleetStatus(scorer)
        stream = start_online_features(scorer.warehouse, messages_df, schedule)
        stream.finish(status.refresh)
    assert_same_rows(status.table.read().drop("risk_pct"), final_df)


def test_refresh_history_keeps_every_snapshot_from_before_to_after_ingest(
    spark, filled_dir, scorer, monitored
):
    history_df = plans.fleet_refresh_history(spark, filled_dir)
    metadata_cols = ["refresh_no", "refreshed_at", "online_version"]
    refresh_numbers, timestamps, versions = zip(
        *sorted(history_df.select(metadata_cols).distinct().collect())
    )
    assert refresh_numbers == tuple(range(1, len(refresh_numbers) + 1))
    assert list(timestamps) == sorted(timestamps) and list(versions) == sorted(versions)
    online_store = OnlineStore(scorer.warehouse).restore(
        read_input(spark, filled_dir, "online_store")
    )
    before_df = scorer.board(online_store.read(), monitored)
    online_store.merge_events(
        filter_well_formed(parse_events(read_input(spark, filled_dir, "sensor_stream")))
    )
    after_df = scorer.board(online_store.read(), monitored)
    assert_same_rows(
        history_df.filter("refresh_no = 1").drop(*metadata_cols), before_df
    )
    assert_same_rows(
        history_df.filter(f"refresh_no = {refresh_numbers[-1]}").drop(*metadata_cols),
        after_df,
    )


def test_scorer_requires_model_and_warns_of_training_serving_skew(
    spark, warehouse, awkward_dir, caplog
):
    with pytest.raises(MissingModelError):
        Scorer(warehouse)
    train_df = read_input(spark, awkward_dir, "train_readings")
    ModelRegistry(warehouse).save(fit(train_df, Forest(trees=1, depth=1), TRAINING))
    Scorer(warehouse)
    assert "skewed" in caplog.text
