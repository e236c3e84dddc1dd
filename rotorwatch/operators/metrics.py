"""Label distributions and metrics that evaluate predictions against inspection results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rotorwatch.functions import cascade
from rotorwatch.functions.cascade import RISK_EXPR, Thresholds
from rotorwatch.operators.decisions import decide, filter_valid_scores
from rotorwatch.operators.reshape import explode_rows
from rotorwatch.schema import CLASSES, LABEL, LABEL_NAMES


def label_distribution(**datasets: DataFrame) -> DataFrame:
    """Compute the row count and percentage of each label per named dataset.

    Null labels count only towards the denominator.
    """
    label_dfs = [
        df.select(lit(name).alias("dataset"), LABEL) for name, df in datasets.items()
    ]
    total_rows = F.sum("count").over(Window.partitionBy("dataset"))
    return (
        reduce(DataFrame.union, label_dfs)
        .groupBy("dataset", LABEL)
        .count()
        .select(
            "dataset",
            LABEL,
            cascade.label_name(LABEL).alias("label_name"),
            expr("count AS label_rows"),
            (expr("100D * count") / total_rows).alias("share_pct"),
        )
        .dropna(subset=LABEL)
        .orderBy("dataset", LABEL)
    )


def outcomes(scores: DataFrame, label_col: str) -> DataFrame:
    """Keep valid scores with a known label, adding `true_label` and the argmax as `predicted`."""
    labeled = filter_valid_scores(scores).filter(col(label_col).isin(*CLASSES))
    return labeled.withColumns(
        {"true_label": col(label_col), "predicted": cascade.likeliest_class()}
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows by `true_label` and `predicted`. Always returns three rows, one per label."""
    return predictions.select(
        explode_rows(
            {
                "true_label": label,
                "label_name": f"'{LABEL_NAMES[label]}'",
                **{
                    f"predicted_{predicted}": f"count_if(true_label = {label} AND predicted = {predicted})"
                    for predicted in CLASSES
                },
            }
            for label in CLASSES
        )
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy."""

    def build_class_row(label: int) -> dict[str, str]:
        support = f"count_if(true_label = {label})"
        predicted_count = f"count_if(predicted = {label})"
        true_positives = f"count_if(true_label = {label} AND predicted = {label})"
        return {
            "line": f"'{label}'",
            "support": support,
            "precision_score": _safe_ratio(true_positives, predicted_count),
            "recall_score": _safe_ratio(true_positives, support),
            "f1_score": _safe_ratio(
                f"2 * {true_positives}", f"{predicted_count} + {support}"
            ),
        }

    class_rows = [build_class_row(label) for label in CLASSES]

    def build_average_row(name: str, weights: Sequence[str]) -> dict[str, str]:
        def weighted_average(metric: str) -> str:
            terms = (
                f"{row[metric]} * {weight}" for row, weight in zip(class_rows, weights)
            )
            return _safe_ratio(" + ".join(terms), " + ".join(weights))

        averages = {
            metric: weighted_average(metric)
            for metric in ("precision_score", "recall_score", "f1_score")
        }
        return {"line": f"'{name}'", "support": "count(*)", **averages}

    report_rows = [
        *class_rows,
        build_average_row("macro", ["1"] * len(class_rows)),
        build_average_row("weighted", [row["support"] for row in class_rows]),
    ]
    accuracy = _safe_ratio("count_if(true_label = predicted)", "count(*)")
    return predictions.select(
        explode_rows({**row, "accuracy": accuracy} for row in report_rows)
    )


def compare_cascade_to_argmax(
    predictions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare detected faults and false alarms between the cascade and argmax predictions."""

    def build_method_row(method: str, prediction_col: str) -> dict[str, str]:
        true_positives = f"count_if({prediction_col} > 0 AND true_label > 0)"
        return {
            "method": f"'{method}'",
            "scores": "count(*)",
            "caught": true_positives,
            "missed": f"count_if({prediction_col} = 0 AND true_label > 0)",
            "false_alarms": f"count_if({prediction_col} > 0 AND true_label = 0)",
            "urgent_missed": f"count_if({prediction_col} < 2 AND true_label = 2)",
            "alert_precision": _safe_ratio(
                true_positives, f"count_if({prediction_col} > 0)"
            ),
            "fault_recall": _safe_ratio(true_positives, "count_if(true_label > 0)"),
        }

    report_rows = [
        build_method_row("cascade", "decision"),
        build_method_row("likeliest", "predicted"),
    ]
    return decide(predictions, thresholds).select(explode_rows(report_rows))


def risk_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed fault rates in each non-empty 10%-wide risk bin."""
    risk_bin = expr(f"int(least(floor({RISK_EXPR} * 10), 9)) * 10 AS risk_from_pct")
    return predictions.groupBy(risk_bin).agg(
        expr("count(*) AS scores"),
        expr(f"avg({RISK_EXPR}) * 100 AS predicted_fault_pct"),
        expr("avg(int(true_label > 0)) * 100 AS found_fault_pct"),
        expr("avg(prob_urgent) * 100 AS predicted_urgent_pct"),
        expr("avg(int(true_label = 2)) * 100 AS found_urgent_pct"),
    )


def _safe_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
