"""Compare a retrained model with the deployed model before promotion."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rotorwatch.functions.cascade import Thresholds
from rotorwatch.functions.indicators import SERVING
from rotorwatch.model.recipes import BoostedTrees, Recipe
from rotorwatch.model.registry import ModelRegistry
from rotorwatch.model.training import fit
from rotorwatch.operators.decisions import decide, filter_valid_scores
from rotorwatch.operators.feature_view import point_in_time_join
from rotorwatch.operators.features import clean_sensors, with_features
from rotorwatch.operators.reshape import explode_rows
from rotorwatch.schema import CLASSES, PROBABILITIES, SENSORS
from rotorwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CANDIDATE_MODEL = "candidate_model"
DECISION_TABLE = "model_comparison"
OUTCOME_TABLE = "model_comparison_outcomes"


@dataclass(frozen=True)
class Comparison:
    """Both models' `decisions` and `outcomes`, and the count of unmatched inspected scores."""

    decisions: DataFrame
    outcomes: DataFrame
    without_reading: int


def compare_retrained(
    warehouse: Warehouse,
    labelled_readings: DataFrame,
    scores: DataFrame,
    readings: DataFrame,
    recipe: Recipe = BoostedTrees(),
    formulas: str = SERVING,
    thresholds: Thresholds = Thresholds(),
) -> Comparison:
    """Train a candidate model and backtest it against the valid, inspected scores.

    Each score is joined to the turbine's latest reading as of the scoring time. The candidate is
    trained only on the labelled readings and is saved without replacing the deployed model.
    """
    registry = ModelRegistry(warehouse, CANDIDATE_MODEL)
    registry.save(fit(labelled_readings, recipe, formulas))

    inspected = filter_valid_scores(scores).filter(
        col("inspected_label").isin(*CLASSES)
    )
    requests_df = decide(inspected, thresholds).selectExpr(
        "score_id AS request_id",
        "turbine_id",
        "scored_at AS requested_at",
        "inspected_label",
        "decision AS deployed_decision",
    )
    history = clean_sensors(readings).withColumn("created_time", col("event_time"))
    joined = point_in_time_join(
        requests_df, history, keep=["inspected_label", "deployed_decision"]
    )
    features = with_features(joined.filter("feature_time IS NOT NULL"), formulas)
    decisions_df = decide(registry.load().score(features), thresholds).selectExpr(
        "request_id AS score_id",
        "turbine_id",
        "inspected_label",
        "feature_time AS event_time",
        *SENSORS,
        *PROBABILITIES,
        "deployed_decision",
        "decision AS retrained_decision",
    )
    table = warehouse.table(DECISION_TABLE)
    unmatched_count = inspected.count() - table.replace(decisions_df)
    log.info("%d inspected scores had no reading", unmatched_count)
    outcomes = warehouse.publish(OUTCOME_TABLE, _aggregate_outcomes(table.read()))
    return Comparison(table.read(), outcomes, unmatched_count)


def _aggregate_outcomes(decisions: DataFrame) -> DataFrame:
    return decisions.agg(
        explode_rows(
            {
                "model": f"'{model}'",
                "caught": f"count_if({model}_decision > 0 AND inspected_label > 0)",
                "missed": f"count_if({model}_decision = 0 AND inspected_label > 0)",
                "false_alarms": f"count_if({model}_decision > 0 AND inspected_label = 0)",
            }
            for model in ("deployed", "retrained")
        )
    )
