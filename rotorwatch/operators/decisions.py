"""Validate class probabilities, apply the decision rules and aggregate the results."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from rotorwatch.functions import cascade
from rotorwatch.functions.cascade import RISK_EXPR, Thresholds
from rotorwatch.operators.reshape import explode_rows
from rotorwatch.schema import PROBABILITIES

INVALID_RULE = 0
# Default candidate values for a threshold sweep, in percent.
URGENT_PCTS = (10, 15, 20, 25, 30)
SUGGESTED_PCTS = (15, 20, 25, 30, 35)
CUMULATED_PCTS = (25, 30, 35, 40, 45)


class InvalidScoreError(ValueError):
    """Raised when strict validation finds a score with invalid probabilities."""


def check_scores(scores: DataFrame, strict: bool = False) -> DataFrame:
    """Add each score's `outcome` (valid, range or sum), first `bad_column` and `total`.

    With `strict`, raise `InvalidScoreError` if any score is invalid.
    """
    checked = scores.withColumn("bad_column", cascade.first_out_of_range()).withColumns(
        {
            "outcome": when(cascade.is_valid_score(), "valid")
            .when(isnull("bad_column"), "sum")
            .otherwise("range"),
            "total": expr(
                f"IF(bad_column IS NULL, {cascade.TOTAL_PROBABILITY_EXPR}, NULL)"
            ),
        }
    )
    if strict and (invalid_row := checked.filter("outcome != 'valid'").first()):
        raise InvalidScoreError(f"invalid probabilities: {invalid_row.asDict()}")
    return checked


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores whose probabilities each lie in [0, 1] and sum to approximately 1."""
    return scores.filter(cascade.is_valid_score())


def decide(scores: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add `rule_id`, `decision` and `risk_pct`; they are null for a row without probabilities."""
    return scores.withColumn("rule_id", cascade.rule_id(thresholds)).withColumns(
        {"decision": cascade.decision("rule_id"), "risk_pct": cascade.risk_pct()}
    )


def describe_decisions(
    decisions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the `status`, `icon` and `rule_text` that explain a decision to a maintenance crew."""
    return decisions.withColumns(
        {
            "status": cascade.label_name("decision"),
            "icon": cascade.icon("decision"),
            "rule_text": cascade.rule_text("rule_id", thresholds),
        }
    )


def build_decision_records(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each valid score's decision, explanation and probabilities rounded to four decimals."""
    return describe_decisions(
        decide(filter_valid_scores(scores), thresholds), thresholds
    ).selectExpr(
        "score_id",
        "turbine_id",
        "rule_id",
        "decision",
        "status",
        "icon",
        "risk_pct",
        *[f"round({name}, 4) AS {name}" for name in PROBABILITIES],
        "rule_text",
    )


def probabilities_long(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Unpivot valid scores to one row per class, with its probability and threshold in percent."""
    threshold_pcts = (
        "NULL",
        round(thresholds.suggested * 100),
        round(thresholds.urgent * 100),
    )
    class_specs = zip(cascade.CLASS_NAMES, PROBABILITIES, threshold_pcts)
    class_rows = explode_rows(
        {
            "class_label": label,
            "class_name": f"'{name}'",
            "p": column,
            "threshold_pct": threshold,
        }
        for label, (name, column, threshold) in enumerate(class_specs)
    )
    return (
        filter_valid_scores(scores)
        .select("score_id", "turbine_id", class_rows)
        .select(
            "score_id",
            "class_label",
            "turbine_id",
            "class_name",
            cascade.displayed_pct("p").alias("probability_pct"),
            "threshold_pct",
        )
    )


def count_daily_rule_hits(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Count hits and distinct turbines per day and rule; rule 0 marks invalid scores."""
    rule = when(cascade.is_valid_score(), cascade.rule_id(thresholds)).otherwise(
        INVALID_RULE
    )
    rule_ids = (INVALID_RULE, *cascade.RULE_DECISIONS)
    turbine_days = (
        scores.select(
            expr("date(scored_at) AS score_date"), "turbine_id", rule.alias("rule")
        )
        .groupBy("score_date", "turbine_id")
        .agg(
            expr("count(*) AS total"),
            *[
                expr(f"count_if(rule = {rule_id}) AS fired_{rule_id}")
                for rule_id in rule_ids
            ],
        )
    )
    return turbine_days.groupBy("score_date").agg(
        explode_rows(
            {
                "rule_id": rule_id,
                "scores": f"sum(fired_{rule_id})",
                "turbines": f"count_if(fired_{rule_id} > 0 AND turbine_id IS NOT NULL)",
                "share_pct": f"100D * sum(fired_{rule_id}) / sum(total)",
            }
            for rule_id in rule_ids
        )
    )


def sweep_thresholds(
    scores: DataFrame,
    urgent_pcts: Sequence[int] = URGENT_PCTS,
    suggested_pcts: Sequence[int] = SUGGESTED_PCTS,
    cumulated_pcts: Sequence[int] = CUMULATED_PCTS,
) -> DataFrame:
    """Count alerts, caught and missed faults and false alarms for each threshold combination.

    Only the highest candidate threshold that each probability reaches matters, so scores are
    pre-aggregated into a few hundred buckets and the combinations are evaluated on those.
    """

    def build_bucket_expr(probability: str, candidates: Sequence[int]) -> str:
        descending = sorted(candidates, reverse=True)
        cases = (f"WHEN {probability} >= {pct / 100}D THEN {pct}" for pct in descending)
        return f"CASE {' '.join(cases)} ELSE -1 END"

    buckets = (
        filter_valid_scores(scores)
        .groupBy(
            expr(f"{build_bucket_expr('prob_urgent', urgent_pcts)} AS urgent"),
            expr(f"{build_bucket_expr('prob_suggested', suggested_pcts)} AS suggested"),
            expr(f"{build_bucket_expr(RISK_EXPR, cumulated_pcts)} AS cumulated"),
            expr(
                "IF(inspected_label IN (0, 1, 2), inspected_label > 0, NULL) AS is_fault"
            ),
        )
        .agg(expr("count(*) AS scores"))
    )
    # An empty bucket keeps every combination in the result when there are no scores.
    buckets = buckets.unionByName(scores.sparkSession.sql("SELECT 0L AS scores"), True)
    grid_columns = ("urgent_pct", "suggested_pct", "cumulated_pct")
    grid = product(urgent_pcts, suggested_pcts, cumulated_pcts)
    exploded = buckets.select(
        "*", explode_rows(dict(zip(grid_columns, pcts)) for pcts in grid)
    )
    is_urgent = "urgent >= urgent_pct"
    is_alert = (
        f"({is_urgent} OR suggested >= suggested_pct OR cumulated >= cumulated_pct)"
    )
    metric_conditions = {
        "urgent_alerts": is_urgent,
        "suggested_alerts": f"{is_alert} AND NOT {is_urgent}",
        "caught": f"{is_alert} AND is_fault",
        "missed": f"NOT {is_alert} AND is_fault",
        "false_alarms": f"{is_alert} AND NOT is_fault",
    }
    return exploded.groupBy(*grid_columns).agg(
        *[
            expr(f"sum(IF({condition}, scores, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        ]
    )
