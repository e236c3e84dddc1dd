"""Alert episodes and decision changes, derived from each turbine's decision history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from rotorwatch.functions.cascade import RISK_EXPR, Thresholds
from rotorwatch.functions.times import micros_between
from rotorwatch.operators.decisions import decide, filter_valid_scores
from rotorwatch.operators.latest import greatest_row
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder
from rotorwatch.operators.reshape import filter_non_null

# A turbine's current decision is its last row when ordered by these columns.
DECISION_STATE_COLUMNS = ("scored_at", "score_id", "decision")


def get_turbine_decisions(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return decisions for the valid scores with a non-null `turbine_id`."""
    return decide(
        filter_valid_scores(filter_non_null(scores, "turbine_id")), thresholds
    )


def find_alert_episodes(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the start, end and severity of each run of consecutive alerts per turbine."""
    return _aggregate_episodes(
        scores,
        thresholds,
        "max(scored_at) FILTER (WHERE decision > 0) AS last_alert_at",
        "max(scored_at) FILTER (WHERE decision = 0) AS cleared_at",
        "count_if(decision > 0) AS scores",
        "max(decision) AS worst_decision",
        "max(risk) FILTER (WHERE decision > 0) AS peak_risk_pct",
    )


def compute_episode_outcomes(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each episode's inspection outcome and, for confirmed faults, the warning lead time."""
    episodes = _aggregate_episodes(
        scores,
        thresholds,
        "count_if(decision > 0 AND inspected_label IN (0, 1, 2)) AS inspections",
        "min(scored_at) FILTER (WHERE decision > 0 AND inspected_label IN (1, 2)) AS confirmed_at",
    )
    outcome = (
        when(isnotnull("confirmed_at"), "confirmed")
        .when(col("inspections") > 0, "false_alarm")
        .otherwise("not_inspected")
    )
    lead_time_us = micros_between("started_at", "confirmed_at")
    return episodes.withColumns({"outcome": outcome, "warning_us": lead_time_us})


def decision_changes(decisions: DataFrame, current_state: DataFrame) -> DataFrame:
    """Return the new decisions that change a turbine's state when applied in `score_id` order.

    A late-arriving decision, scored earlier than one already seen, is ignored.
    """
    incoming = decisions.selectExpr(
        "turbine_id", *DECISION_STATE_COLUMNS, "true AS is_new"
    )
    combined = incoming.union(
        current_state.selectExpr("turbine_id", *DECISION_STATE_COLUMNS, "false")
    )
    with_previous = SlicedOrder.of(
        incoming, ["turbine_id"], ["is_new", "score_id"]
    ).running(
        combined,
        previous=RunningAggregate("max", struct(*DECISION_STATE_COLUMNS), "before"),
    )
    is_change = "scored_at >= previous.scored_at AND decision != previous.decision"
    return with_previous.filter(
        f"is_new AND (previous IS NULL OR ({is_change}))"
    ).selectExpr(
        "score_id",
        "turbine_id",
        "scored_at",
        "previous.decision AS previous_decision",
        "decision",
    )


def standing_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each turbine."""
    return greatest_row(decisions, DECISION_STATE_COLUMNS)


def _aggregate_episodes(
    scores: DataFrame, thresholds: Thresholds, *agg_exprs: str
) -> DataFrame:
    """Aggregate each episode's alerts together with the healthy score that clears it.

    These rows share the same count of preceding healthy scores, so that count serves as the
    episode key (gaps and islands).
    """
    decisions = get_turbine_decisions(scores, thresholds).withColumn(
        "risk", expr(f"{RISK_EXPR} * 100")
    )
    with_episodes = SlicedOrder.of(
        scores, ["turbine_id"], ["scored_at", "score_id"]
    ).running(
        decisions,
        episode=RunningAggregate("sum", expr("int(decision = 0)"), "before"),
        previous=RunningAggregate("max", struct(*DECISION_STATE_COLUMNS), "before"),
    )
    return (
        with_episodes.withColumn(
            "follows_alert", expr("(previous.decision > 0) IS TRUE")
        )
        .filter("decision > 0 OR follows_alert")
        .groupBy("turbine_id", "episode")
        .agg(
            expr("max(score_id) FILTER (WHERE NOT follows_alert) AS first_score_id"),
            expr("min(scored_at) AS started_at"),
            *map(expr, agg_exprs),
        )
        .drop("episode")
    )
