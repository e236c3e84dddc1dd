"""Score turbines, what-if requests and historical lake readings with the saved model."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from rotorwatch.cluster import cached, run_in_parallel, repartition_for_parallelism
from rotorwatch.functions.cascade import Thresholds
from rotorwatch.functions.indicators import SERVING
from rotorwatch.model.registry import ModelRegistry
from rotorwatch.operators import decisions, fleet, requests
from rotorwatch.operators.feature_view import point_in_time_join
from rotorwatch.operators.features import sweep_sensor, with_features
from rotorwatch.operators.joins import lookup_join
from rotorwatch.schema import PROBABILITIES, READING_COLUMNS, ROTOR
from rotorwatch.sources.lake import Lake
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.tables import Batch
from rotorwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIAGNOSIS_TABLE = "turbine_diagnoses"
WHAT_IF_TABLE = "what_if_responses"
WHAT_IF_REJECT_TABLE = "what_if_rejects"
BOARD_TABLE = "fleet_board"
NOT_FOUND_TABLE = "fleet_not_found"
SCORED_HISTORY_TABLE = "scored_history"
DECISION_TABLE = "decisions"
SCORE_QUARANTINE_TABLE = "score_quarantine"

SCORE = (*PROBABILITIES, "rule_id", "decision", "risk_pct")


class Scorer:
    """Applies a warehouse's current model and the decision cascade."""

    def __init__(
        self, warehouse: Warehouse, thresholds: Thresholds = Thresholds()
    ) -> None:
        self.warehouse = warehouse
        self.thresholds = thresholds
        self.model = ModelRegistry(warehouse).load()
        if self.model.formulas != SERVING:
            log.warning(
                "the model did not learn on the serving formulas; its scores are skewed"
            )

    def decide(self, features: DataFrame) -> DataFrame:
        """Add probability, rule, decision and risk columns to batch or streaming features."""
        return decisions.decide(self.model.score(features), self.thresholds)

    def diagnose(self, requests_df: DataFrame, online: DataFrame) -> DataFrame:
        """Publish one response per distinct request, with `found` false for unknown turbines.

        Each turbine is scored once, even if it appears in multiple requests.
        """
        scored = self.model.score(fleet.get_monitored_features(online, requests_df))
        distinct_requests = requests_df.select("request_id", "turbine_id").distinct()
        joined = lookup_join(
            distinct_requests, scored, "turbine_id", "left", at_most=online
        )
        responses = requests.build_responses(joined, self.thresholds)
        return self.warehouse.publish(DIAGNOSIS_TABLE, responses)

    def diagnose_past(self, requests_df: DataFrame, history: DataFrame) -> DataFrame:
        """Return one response per distinct request, using features as of the request time."""
        scored = self.model.score(point_in_time_join(requests_df, history))
        masked_probabilities = {
            name: when(isnotnull(ROTOR), col(name)) for name in PROBABILITIES
        }
        return requests.build_responses(
            scored.withColumns(masked_probabilities), self.thresholds
        )

    def answer_what_if(
        self, requests_df: DataFrame, batch: Batch | None = None
    ) -> dict[str, int]:
        """Write responses to valid what-if requests, and rejects with their validation errors.

        Appends to both tables when given a streaming `batch`; otherwise overwrites them.
        """

        def write(table_name: str, df: DataFrame) -> int:
            table = self.warehouse.table(table_name)
            return table.append(df, batch) if batch else table.replace(df)

        with cached(requests.validate_requests(requests_df)) as validated:
            scored = self.model.score(
                with_features(requests.get_accepted_readings(validated))
            )
            return {
                "answered": write(
                    WHAT_IF_TABLE, requests.build_responses(scored, self.thresholds)
                ),
                "rejected": write(WHAT_IF_REJECT_TABLE, requests.rejected(validated)),
            }

    def board(self, online: DataFrame, monitored: DataFrame) -> DataFrame:
        """Return the decision and risk band for each monitored turbine with servable features."""
        decisions_df = self.decide(fleet.get_monitored_features(online, monitored))
        return fleet.build_status_board(decisions_df, self.thresholds)

    def publish_board(self, online: DataFrame, monitored: DataFrame) -> DataFrame:
        """Overwrite the fleet status board and the table of turbines that were not found."""
        missing_turbines = fleet.find_missing_turbines(online, monitored)
        board, missing_count = run_in_parallel(
            self.warehouse.spark,
            lambda: self.warehouse.publish(BOARD_TABLE, self.board(online, monitored)),
            lambda: self.warehouse.table(NOT_FOUND_TABLE).replace(missing_turbines),
        )
        if missing_count:
            log.warning(
                "%d monitored turbines were not found; see %s",
                missing_count,
                NOT_FOUND_TABLE,
            )
        return board

    def backfill(self, readings: DataFrame) -> DataFrame:
        """Overwrite the scored history with a decision for every reading that has a rotor speed."""
        features = with_features(repartition_for_parallelism(readings)).filter(
            f"{ROTOR} IS NOT NULL"
        )
        history = self.decide(features).select(*READING_COLUMNS, *SCORE)
        return self.warehouse.publish(SCORED_HISTORY_TABLE, history)

    def sweep(
        self, readings: DataFrame, sensor: str, settings: Sequence[float]
    ) -> DataFrame:
        """Return the decision for each reading at each `setting` of the given sensor."""
        return self.decide(with_features(sweep_sensor(readings, sensor, settings)))


def record_decisions(
    warehouse: Warehouse, scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Publish decisions for externally computed probabilities and quarantine invalid scores."""
    decisions_df, _ = warehouse.publish_all(
        {
            DECISION_TABLE: decisions.build_decision_records(scores, thresholds),
            SCORE_QUARANTINE_TABLE: decisions.check_scores(scores).filter(
                "outcome != 'valid'"
            ),
        }
    )
    return decisions_df


def check_health(warehouse: Warehouse) -> dict[str, str]:
    """Return the status (`ok` or an error message) of the model, the online table and the lake."""
    probes = {
        "model": ModelRegistry(warehouse).load,
        "online": OnlineStore(warehouse).read,
        "lake": Lake(warehouse).read,
    }
    statuses = {}
    for component, probe in probes.items():
        try:
            probe()
            statuses[component] = "ok"
        except Exception as error:
            statuses[component] = f"error: {error}"
    return statuses
