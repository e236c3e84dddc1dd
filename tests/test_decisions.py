"""Test the decision cascade and validation of its input scores."""

import math

import pytest

from rotorwatch.functions.cascade import Thresholds
from rotorwatch.jobs.scoring import SCORE_QUARANTINE_TABLE, record_decisions
from rotorwatch.operators.decisions import (
    InvalidScoreError,
    check_scores,
    build_decision_records,
)
from rotorwatch.plans.decisions import decision_cascade
from rotorwatch.schema import CLASS_SCORES, LABEL_NAMES, PROBABILITIES
from rotorwatch.sources.inputs import read_input
from tests.support import (
    reference_decision,
    column,
    make_df,
    round_half_up,
    is_finite,
    records,
)


def scores(spark, *cases):
    rows = [
        {"score_id": n, **dict(zip(PROBABILITIES, case))}
        for n, case in enumerate(cases)
    ]
    return make_df(spark, CLASS_SCORES, rows)


@pytest.mark.parametrize(
    "probabilities, rule_id, decision, risk_pct, wording",
    [
        ((0.90, 0.06, 0.04), 4, 0, 10.0, "below its threshold"),
        ((0.75, 0.04, 0.21), 1, 2, 25.0, "21.0% reaches its threshold of 20%"),
        ((0.70, 0.26, 0.04), 2, 1, 30.0, "26.0% reaches its threshold of 25%"),
        ((0.6026, 0.2156, 0.1818), 3, 1, 39.74, "39.7% reaches its threshold of 35%"),
        ((0.50, 0.28, 0.22), 1, 2, 50.0, "Urgent"),
        ((0.80, 0.00, 0.20), 1, 2, 20.0, "Urgent"),
        ((0.75, 0.25, 0.00), 2, 1, 25.0, "Maintenance"),
        ((0.65, 0.20, 0.15), 3, 1, 35.0, "Cumulated"),
        ((0.650001, 0.2, 0.149999), 4, 0, 35.0, "below its threshold"),
    ],
)
def test_first_matching_rule_determines_decision(
    spark, probabilities, rule_id, decision, risk_pct, wording
):
    (row,) = records(build_decision_records(scores(spark, probabilities)))
    assert (row["rule_id"], row["decision"], row["risk_pct"]) == (
        rule_id,
        decision,
        risk_pct,
    )
    assert wording in row["rule_text"]


def test_thresholds_are_configurable(spark):
    assert Thresholds() == Thresholds(urgent=0.20, suggested=0.25, cumulated=0.35)
    (row,) = records(
        build_decision_records(
            scores(spark, (0.9, 0.06, 0.04)), Thresholds(urgent=1e-5)
        )
    )
    assert row["decision"] == 2 and "0.001%" in row["rule_text"]
    with pytest.raises(ValueError, match="between 0 and 1"):
        Thresholds(urgent=20)


def test_invalid_scores_are_quarantined_with_reason(spark, warehouse):
    scores_df = scores(
        spark, (0.9, 0.1, 0.0), (-0.1, 0.6, 0.5), (0.8, 0.8, 0.8), (0.5, math.nan, None)
    )
    assert column(record_decisions(warehouse, scores_df), "score_id") == [0]
    quarantined = warehouse.table(SCORE_QUARANTINE_TABLE).read().orderBy("score_id")
    assert quarantined.select("outcome", "bad_column").collect() == [
        ("range", "prob_normal"),
        ("sum", None),
        ("range", "prob_suggested"),
    ]


def test_strict_check_raises_on_invalid_score(spark):
    assert check_scores(scores(spark, (0.9, 0.1, 0.0)), strict=True).count() == 1
    with pytest.raises(InvalidScoreError, match="sum"):
        check_scores(scores(spark, (0.9, 0.1, 0.0), (0.8, 0.8, 0.8)), strict=True)


def test_decision_cascade_matches_reference(spark, data_dir):
    expected = []
    for row in records(read_input(spark, data_dir, "class_scores").orderBy("score_id")):
        normal, suggested, urgent = values = [row[name] for name in PROBABILITIES]
        in_range = all(is_finite(value) and 0 <= value <= 1 for value in values)
        if in_range and abs(normal + suggested + urgent - 1) <= 0.05:
            expected_row = reference_decision(row)
            expected_row["status"] = LABEL_NAMES[expected_row["decision"]]
            expected_row["icon"] = "\U0001f7e2\U0001f7e1\U0001f534"[
                expected_row["decision"]
            ]
            expected_row |= {
                name: round_half_up(row[name], 4) for name in PROBABILITIES
            }
            expected.append(
                expected_row | {name: row[name] for name in ("score_id", "turbine_id")}
            )
    actual = records(decision_cascade(spark, data_dir).orderBy("score_id"))
    assert all(row.pop("rule_text") for row in actual)
    assert actual == expected
