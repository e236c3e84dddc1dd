"""Queries that derive decisions from stored probabilities and evaluate them against inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs.scoring import record_decisions
from rotorwatch.operators import alerts, decisions, fleet, metrics
from rotorwatch.plans.staging import read_online_features
from rotorwatch.sources.inputs import read_input
from rotorwatch.sources.warehouse import Warehouse


def probability_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each score's probabilities and report any errors, or fail on them if `strict`."""
    validated = decisions.check_scores(_read_scores(spark, data_dir), strict)
    return validated.select("score_id", "outcome", "bad_column", "total")


def decision_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maintenance decision and matching rule for each valid score."""
    return record_decisions(Warehouse.scratch(spark), _read_scores(spark, data_dir))


def daily_decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct turbines per rule and day."""
    return decisions.count_daily_rule_hits(_read_scores(spark, data_dir))


def probabilities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each score to one row per class, with its percentage and alert threshold."""
    return decisions.probabilities_long(_read_scores(spark, data_dir))


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts, detected faults and false alarms for 125 settings of the three thresholds."""
    return decisions.sweep_thresholds(_read_scores(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each turbine's consecutive alerts into episodes, so crews get one ticket per fault."""
    return alerts.find_alert_episodes(_read_scores(spark, data_dir))


def alert_episode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection outcome and warning lead time for each alert episode."""
    return alerts.compute_episode_outcomes(_read_scores(spark, data_dir))


def fleet_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each turbine's latest score to a risk band: safe, watch or danger."""
    return fleet.compute_risk_gauges(_read_scores(spark, data_dir))


def fleet_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one line per monitored turbine with its key readings and latest decision."""
    latest_decisions = fleet.get_latest_decisions(_read_scores(spark, data_dir))
    return fleet.format_summary_lines(
        _read_monitored_features(spark, data_dir).join(latest_decisions, "turbine_id")
    )


def turbine_detail_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each monitored turbine's sensor values and indicators to long format."""
    return fleet.unpivot_features(_read_monitored_features(spark, data_dir))


def riskiest_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten monitored turbines by mean risk to prioritize maintenance."""
    monitored = read_input(spark, data_dir, "monitored_turbines")
    return fleet.rank_riskiest_turbines(_read_scores(spark, data_dir), monitored)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate inspection labels against the deployed model's argmax predictions."""
    return metrics.confusion_matrix(_read_inspection_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's precision, recall, F1 and accuracy against inspection labels."""
    return metrics.classification_report(_read_inspection_outcomes(spark, data_dir))


def cascade_versus_likeliest_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule cascade with argmax predictions on detected faults and false alarms."""
    return metrics.compare_cascade_to_argmax(_read_inspection_outcomes(spark, data_dir))


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with observed fault rates to check threshold calibration."""
    return metrics.risk_calibration(_read_inspection_outcomes(spark, data_dir))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "class_scores")


def _read_inspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outcomes(_read_scores(spark, data_dir), "inspected_label")


def _read_monitored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    monitored = read_input(spark, data_dir, "monitored_turbines")
    return fleet.get_monitored_features(
        read_online_features(spark, data_dir), monitored
    )
