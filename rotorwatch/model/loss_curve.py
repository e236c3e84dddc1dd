"""Loss curves for boosted models, evaluating every early-stopping cutoff in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, posexplode, row_number

from rotorwatch.cluster import repartition_for_parallelism
from rotorwatch.functions.cascade import likeliest_class
from rotorwatch.model.balance import WEIGHT, build_training_matrix
from rotorwatch.model.maintenance import MaintenanceModel
from rotorwatch.model.recipes import BoostedTrees
from rotorwatch.schema import LABEL, PROBABILITIES, SENSORS

ROUNDS_PER_POINT = 10
# Every row is scored by every tree, so even small inputs are worth repartitioning.
REPARTITION_MIN_BYTES = 128 * 1024
# Clip probabilities so the log loss of a confident misclassification stays finite.
MIN_PROBABILITY = 1e-15


def compute_loss_curve(
    model: MaintenanceModel,
    train_df: DataFrame,
    test_df: DataFrame,
    step: int = ROUNDS_PER_POINT,
) -> DataFrame:
    """Compute weighted training loss, test loss and test accuracy every `step` rounds."""
    combined_df = train_df.selectExpr(*SENSORS, LABEL, "true AS is_train").union(
        test_df.selectExpr(*SENSORS, LABEL, "false")
    )
    examples = build_training_matrix(
        repartition_for_parallelism(combined_df, REPARTITION_MIN_BYTES),
        model.formulas,
        model.balance,
    )
    true_class_prob = f"array({', '.join(PROBABILITIES)})[{LABEL}]"
    losses_df = staged_probabilities(model, examples, step).withColumns(
        {
            "loss": expr(f"-ln(greatest({true_class_prob}, {MIN_PROBABILITY}D))"),
            "is_right": likeliest_class() == col(LABEL),
        }
    )
    train_filter = "FILTER (WHERE is_train)"
    test_filter = "FILTER (WHERE NOT is_train)"
    curve_df = losses_df.groupBy("round_no").agg(
        expr(f"count(*) {train_filter} AS train_rows"),
        expr(f"count(*) {test_filter} AS test_rows"),
        expr(
            f"sum({WEIGHT} * loss) {train_filter} / sum({WEIGHT}) {train_filter} AS train_loss"
        ),
        expr(f"avg(loss) {test_filter} AS test_loss"),
        expr(f"avg(int(is_right)) {test_filter} AS test_accuracy"),
    )
    # `curve_df` has one row per cutoff, all with the same `test_rows` value.
    loss_window = Window.partitionBy("test_rows").orderBy("test_loss", "round_no")
    return curve_df.withColumn("is_best", row_number().over(loss_window) == 1).orderBy(
        "round_no"
    )


def staged_probabilities(
    model: MaintenanceModel, df: DataFrame, step: int
) -> DataFrame:
    """Return one row per input row and `round_no`, with the class probabilities at that round."""
    if not isinstance(model.recipe, BoostedTrees):
        raise ValueError("only a boosted model has rounds")
    cutoffs = [*range(step, model.recipe.rounds, step), model.recipe.rounds]
    scored_df, classifier_probs = df, []
    for i, staged_probs in enumerate(model.staged_answers(df.sparkSession, cutoffs)):
        scored_df = scored_df.withColumn(f"_yes_{i}", staged_probs)
        classifier_probs.append(expr(f"array(1 - _yes_{i}[_point], _yes_{i}[_point])"))
    probabilities = model.recipe.class_probabilities(classifier_probs)
    return scored_df.select(
        "*", posexplode(lit(cutoffs)).alias("_point", "round_no")
    ).select(
        *df.columns,
        "round_no",
        *[value.alias(name) for name, value in zip(PROBABILITIES, probabilities)],
    )
