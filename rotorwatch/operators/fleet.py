"""Build the tables for the fleet views: gauges, summary, detail and priority list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import concat, desc, expr, lit, row_number

from rotorwatch.functions import cascade
from rotorwatch.functions.cascade import RISK_EXPR, Thresholds
from rotorwatch.functions.numbers import format_fixed_point, round_half_up
from rotorwatch.operators.decisions import (
    decide,
    describe_decisions,
    filter_valid_scores,
)
from rotorwatch.operators.feature_view import filter_servable
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.latest import greatest_row
from rotorwatch.operators.reshape import filter_non_null, explode_rows
from rotorwatch.schema import FEATURES, POWER, PROBABILITIES, ROTOR, SENSORS, VIBRATION

KEY_READINGS = (ROTOR, POWER, "thermal_stress", VIBRATION)
PRIORITY_TOP_N = 10


def filter_by_turbines(df: DataFrame, turbines: DataFrame) -> DataFrame:
    """Keep the rows of the listed turbines, using a semi join that handles key skew."""
    return lookup_join(
        df, _distinct_ids(turbines), "turbine_id", "left_semi", at_most=turbines
    )


def get_monitored_features(online: DataFrame, monitored: DataFrame) -> DataFrame:
    """Return the servable online features of the monitored turbines."""
    return _filter_by_turbines_unsalted(filter_servable(online), monitored)


def find_missing_turbines(online: DataFrame, monitored: DataFrame) -> DataFrame:
    """Return the monitored turbines that have no servable row in the online table."""
    return _distinct_ids(monitored).join(
        filter_servable(online), "turbine_id", "left_anti"
    )


def get_latest_decisions(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the decision for each turbine's latest valid score."""
    valid_scores = filter_valid_scores(filter_non_null(scores, "turbine_id"))
    latest = greatest_row(
        valid_scores, ["scored_at", "score_id", "prob_suggested", "prob_urgent"]
    )
    return decide(latest, thresholds)


def compute_risk_gauges(
    scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each turbine's risk gauge value and band.

    The gauge sums the probabilities as displayed, while the decision uses them unrounded, so the
    two may disagree at a boundary.
    """
    gauge_pct = cascade.displayed_pct("prob_suggested", "prob_urgent")
    return (
        get_latest_decisions(scores, thresholds)
        .withColumn("gauge_pct", gauge_pct)
        .select(
            "turbine_id",
            "score_id",
            "gauge_pct",
            cascade.risk_band("gauge_pct").alias("risk_band"),
            "decision",
            cascade.colour("decision").alias("colour"),
        )
    )


def build_status_board(
    decisions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per turbine with its key readings, decision, explanation and risk band."""
    return describe_decisions(decisions, thresholds).select(
        "turbine_id",
        *KEY_READINGS,
        *PROBABILITIES,
        "rule_id",
        "decision",
        "risk_pct",
        cascade.risk_band("risk_pct").alias("risk_band"),
        "status",
        "icon",
        "rule_text",
    )


def format_summary_lines(decisions: DataFrame) -> DataFrame:
    """Format each turbine's key readings and decision as a summary row for display."""
    return decisions.withColumn("risk", round_half_up(f"{RISK_EXPR} * 100")).select(
        "turbine_id",
        expr("concat('Turbine ', turbine_id) AS turbine_name"),
        "rule_id",
        "decision",
        cascade.label_name("decision").alias("status"),
        format_fixed_point(ROTOR, 2).alias("rotor_text"),
        format_fixed_point(POWER, 1).alias("power_text"),
        format_fixed_point("thermal_stress", 1).alias("thermal_stress_text"),
        format_fixed_point(VIBRATION, 2).alias("vibration_text"),
        concat(format_fixed_point("risk", 1), lit("%")).alias("risk_text"),
    )


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot each turbine's 13 features to long format; nulls are flagged and filled with 0."""
    return features.select(
        "turbine_id",
        explode_rows(
            {
                "position": position,
                "feature": f"'{name}'",
                "kind": "'sensor'" if name in SENSORS else "'indicator'",
                "feature_value": f"coalesce({name}, 0D)",
                "is_missing": f"isnull({name})",
            }
            for position, name in enumerate(FEATURES, 1)
        ),
    )


def rank_riskiest_turbines(
    scores: DataFrame,
    monitored: DataFrame,
    top_n: int = PRIORITY_TOP_N,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each day's `top_n` monitored turbines by mean risk.

    Spark keeps only each task's local top N rows before the window shuffle, so no task receives
    all rows for a day.
    """
    daily_risk = (
        filter_valid_scores(scores)
        .groupBy(expr("date(scored_at) AS score_date"), "turbine_id")
        .agg(
            expr("count(*) AS scores"),
            expr(f"count_if(prob_urgent >= {thresholds.urgent}D) AS urgent_scores"),
            round_half_up(f"avg({RISK_EXPR} * 100)").alias("avg_risk_pct"),
        )
    )
    risk_window = Window.partitionBy("score_date").orderBy(
        desc("avg_risk_pct"), "turbine_id"
    )
    return (
        _filter_by_turbines_unsalted(daily_risk, monitored)
        .withColumn("risk_rank", row_number().over(risk_window))
        .filter(f"risk_rank <= {top_n}")
        .select(
            "score_date",
            "risk_rank",
            "turbine_id",
            "scores",
            "urgent_scores",
            "avg_risk_pct",
        )
    )


def _filter_by_turbines_unsalted(df: DataFrame, turbines: DataFrame) -> DataFrame:
    """Filter like `filter_by_turbines`, for a table with no skew on `turbine_id`."""
    return df.join(_distinct_ids(turbines), "turbine_id", "left_semi")


def _distinct_ids(turbines: DataFrame) -> DataFrame:
    return turbines.select("turbine_id").distinct()
