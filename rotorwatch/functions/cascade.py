"""Decision cascade that maps three class probabilities to a maintenance decision.

Faults are rare, so the most likely class is almost always "normal". The cascade instead raises
an alert when a fault probability reaches its threshold. Rules are evaluated in order:

1. the urgent probability reaches its threshold: immediate maintenance;
2. the suggested probability reaches its threshold: maintenance suggested;
3. their sum reaches the `cumulated` threshold: maintenance suggested;
4. otherwise the turbine is healthy.

Probabilities are read from the columns `prob_normal`, `prob_suggested` and `prob_urgent`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rotorwatch.functions.numbers import mapped
from rotorwatch.schema import LABEL_NAMES, PROBABILITIES, UNKNOWN_LABEL_NAME

RULE_DECISIONS = {1: 2, 2: 1, 3: 1, 4: 0}
SUM_TOLERANCE = 0.05

# Display attributes for each decision, with a fallback colour for unknown values.
ICONS = {0: "🟢", 1: "🟡", 2: "🔴"}
COLOURS = {0: "#4ade80", 1: "#facc15", 2: "#f87171"}
UNKNOWN_COLOUR = "#94a3b8"
CLASS_NAMES = ("normal", "maintenance_suggested", "urgent")

# Inclusive lower bounds of the watch and danger risk bands, in percent.
WATCH_FROM_PCT = 35
DANGER_FROM_PCT = 50

RISK_EXPR = "(prob_suggested + prob_urgent)"
TOTAL_PROBABILITY_EXPR = "(prob_normal + prob_suggested + prob_urgent)"


@dataclass(frozen=True)
class Thresholds:
    """Probability thresholds that trigger rules 1, 2 and 3."""

    urgent: float = 0.20
    suggested: float = 0.25
    cumulated: float = 0.35

    def __post_init__(self) -> None:
        if not all(
            0 <= value <= 1 for value in (self.urgent, self.suggested, self.cumulated)
        ):
            raise ValueError(f"thresholds are probabilities between 0 and 1: {self}")


def first_out_of_range() -> Column:
    """Return the name of the first probability that is null, NaN or outside [0, 1], else null."""
    cases = " ".join(
        f"WHEN ({p} BETWEEN 0 AND 1) IS NOT TRUE THEN '{p}'" for p in PROBABILITIES
    )
    return expr(f"CASE {cases} END")


def is_valid_score() -> Column:
    """Check that all probabilities are in [0, 1] and sum to 1 within `SUM_TOLERANCE`."""
    range_check = " AND ".join(f"{p} >= 0 AND {p} <= 1" for p in PROBABILITIES)
    return expr(
        f"{range_check} AND abs({TOTAL_PROBABILITY_EXPR} - 1) <= {SUM_TOLERANCE}D"
    )


def rule_id(thresholds: Thresholds = Thresholds()) -> Column:
    """Return the id of the first rule that matches the unrounded probabilities."""
    return expr(f"""
        CASE WHEN prob_urgent >= {thresholds.urgent}D THEN 1
             WHEN prob_suggested >= {thresholds.suggested}D THEN 2
             WHEN {RISK_EXPR} >= {thresholds.cumulated}D THEN 3
             WHEN {RISK_EXPR} IS NOT NULL THEN 4 END
        """)


def decision(rule: str) -> Column:
    """Map a rule id to its decision class."""
    return mapped(rule, RULE_DECISIONS)


def likeliest_class() -> Column:
    """Return the class with the highest probability (argmax); ties go to the lower class."""
    return expr("""
        CASE WHEN prob_normal >= prob_suggested AND prob_normal >= prob_urgent THEN 0
             WHEN prob_suggested >= prob_urgent THEN 1
             WHEN prob_urgent IS NOT NULL THEN 2 END
        """)


def risk_pct() -> Column:
    """Return the combined fault probability as a percentage, rounded to two decimals."""
    return expr(f"round({RISK_EXPR} * 100, 2)")


def displayed_pct(*probabilities: str) -> Column:
    """Round probabilities to display precision (four decimals) and sum them exactly, in percent."""
    rounded_sum = " + ".join(
        f"cast({probability} AS decimal(5, 4))" for probability in probabilities
    )
    return expr(f"double(({rounded_sum}) * 100)")


def risk_band(percent: str) -> Column:
    """Bucket a risk percentage into `safe`, `watch` or `danger`."""
    return expr(f"""
        CASE WHEN {percent} >= {DANGER_FROM_PCT} THEN 'danger'
             WHEN {percent} >= {WATCH_FROM_PCT} THEN 'watch'
             WHEN {percent} IS NOT NULL THEN 'safe' END
        """)


def label_name(label: str) -> Column:
    """Map a label or decision to its display name."""
    return mapped(label, LABEL_NAMES, UNKNOWN_LABEL_NAME)


def icon(label: str) -> Column:
    """Map a decision to its status icon."""
    return mapped(label, ICONS)


def colour(label: str) -> Column:
    """Map a decision to its display colour."""
    return mapped(label, COLOURS, UNKNOWN_COLOUR)


def rule_text(rule: str, thresholds: Thresholds = Thresholds()) -> Column:
    """Return a message explaining why the rule fired, with the probability and threshold."""

    def build_message_sql(subject: str, probability: str, threshold: float) -> str:
        template = f"{subject} at %.1f%% reaches its threshold of {threshold * 100:g}%%"
        return f"format_string('{template}', {probability} * 100)"

    return expr(f"""
        CASE {rule}
        WHEN 1 THEN {build_message_sql("Urgent fault probability", "prob_urgent", thresholds.urgent)}
        WHEN 2 THEN {build_message_sql("Maintenance probability", "prob_suggested", thresholds.suggested)}
        WHEN 3 THEN {build_message_sql("Cumulated fault risk", RISK_EXPR, thresholds.cumulated)}
        WHEN 4 THEN 'Every fault probability is below its threshold' END
        """)
