"""Tests for training and serving a boosted model and comparing it with the deployed model."""

from statistics import mean

from rotorwatch.jobs.comparison import CANDIDATE_MODEL, compare_retrained
from rotorwatch.model.recipes import BoostedTrees, Forest
from rotorwatch.model.registry import ModelRegistry
from rotorwatch.model.training import fit
from rotorwatch.plans import scoring, training
from rotorwatch.schema import CLASS_SCORES, FEATURES, ROTOR, TELEMETRY, VIBRATION
from rotorwatch.sources.inputs import read_input
from tests.support import (
    assert_valid_probabilities,
    at,
    reference_decision,
    column,
    make_df,
    is_finite,
    reading,
    records,
    score,
    serving_features,
)

BOOSTED_TREES = BoostedTrees(rounds=10, depth=3, learning_rate=0.3)


def test_saved_model_serves_turbine_and_manual_routes(spark, sample_dir):
    predictions = records(
        scoring.train_and_serve_model(spark, sample_dir, BOOSTED_TREES)
    )
    online_rows = records(read_input(spark, sample_dir, "online_store"))
    valid_df = scoring.manual_request_validation(spark, sample_dir).filter(
        "outcome = 'valid'"
    )
    assert sorted((row["route"], row["subject_id"]) for row in predictions) == sorted(
        [("turbine", row["turbine_id"]) for row in online_rows if is_finite(row[ROTOR])]
        + [("manual", request_id) for request_id in column(valid_df, "request_id")]
    )
    assert_valid_probabilities(predictions)
    for row in predictions:
        assert {name: row[name] for name in FEATURES} == serving_features(row)
        assert row["decision"] == reference_decision(row)["decision"]
    high_vibration_prob_normal, low_vibration_prob_normal = (
        mean(
            row["prob_normal"]
            for row in predictions
            if ((row[VIBRATION] or 0) > 3.5) == is_high
        )
        for is_high in (True, False)
    )
    assert high_vibration_prob_normal < low_vibration_prob_normal


def test_candidate_model_is_evaluated_on_reading_as_of_each_score(
    spark, warehouse, sample_dir
):
    train_df = read_input(spark, sample_dir, "train_readings")
    ModelRegistry(warehouse).save(fit(train_df, Forest(trees=1, depth=1)))
    readings = [
        reading(1, at(-5)),
        reading(1, at(0), **{ROTOR: float("nan")}),
        reading(1, at(0), **{ROTOR: 7.0, VIBRATION: 12.0}),
        reading(1, at(1)),
        reading(2, at(days=-730)),
        reading(None, at(0)),
    ]
    scores = [
        score(1, 1, at(0), inspected_label=2),
        score(2, 2, at(0), urgent=0.2, inspected_label=0),
        score(3, 2, at(microseconds=1), inspected_label=1),
        score(4, None, at(0), inspected_label=1),
        score(5, 1, at(0), inspected_label=9),
        score(6, 1, at(0), urgent=1.5, inspected_label=1),
    ]
    inputs = (
        train_df,
        make_df(spark, CLASS_SCORES, scores),
        make_df(spark, TELEMETRY, readings),
    )
    result = compare_retrained(warehouse, *inputs, BOOSTED_TREES)
    decisions_df = result.decisions.orderBy("score_id")
    assert decisions_df.select(
        "score_id", "event_time", ROTOR, "deployed_decision"
    ).collect() == [
        (1, at(0), 7.0, 0),
        (2, at(days=-730), 20.0, 2),
    ]
    fault_decision, healthy_decision = (
        reference_decision(row)["decision"] for row in records(decisions_df)
    )
    assert (
        column(decisions_df, "retrained_decision") == [fault_decision, healthy_decision]
        and fault_decision > 0
    )
    expected_outcomes = [
        ("deployed", 0, 1, 1),
        ("retrained", 1, 0, int(healthy_decision > 0)),
    ]
    assert (sorted(result.outcomes.collect()), result.without_reading) == (
        expected_outcomes,
        2,
    )
    assert isinstance(ModelRegistry(warehouse).load().recipe, Forest)
    assert ModelRegistry(warehouse, CANDIDATE_MODEL).load().recipe == BOOSTED_TREES


def test_retrained_model_gives_inspected_faults_lower_normal_probability(
    spark, sample_dir
):
    rows = records(
        training.retrained_model_comparison(spark, sample_dir, BOOSTED_TREES)
    )
    assert_valid_probabilities(rows)
    fault_prob_normal, healthy_prob_normal = (
        mean(
            row["prob_normal"]
            for row in rows
            if (row["inspected_label"] > 0) == is_fault
        )
        for is_fault in (True, False)
    )
    assert fault_prob_normal < healthy_prob_normal
