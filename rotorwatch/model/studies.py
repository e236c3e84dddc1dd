"""Model experiments: class weighting, cross-validation by turbine and training-serving skew."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from rotorwatch.functions.cascade import Thresholds
from rotorwatch.functions.indicators import SERVING, TRAINING
from rotorwatch.model.balance import ClassBalance, labelled
from rotorwatch.model.maintenance import MaintenanceModel
from rotorwatch.model.recipes import BoostedTrees, Recipe
from rotorwatch.model.training import fit_models, prepare_examples
from rotorwatch.operators.decisions import decide
from rotorwatch.operators.features import with_features
from rotorwatch.operators.metrics import confusion_matrix, outcomes
from rotorwatch.operators.reshape import filter_non_null
from rotorwatch.schema import CLASSES, LABEL, PROBABILITIES, SENSORS

FOLDS = 3

_PREDICTED = [f"predicted_{label}" for label in CLASSES]


def compare_class_weighting(
    train_df: DataFrame,
    test_df: DataFrame,
    recipe: Recipe = BoostedTrees(),
    formulas: str = TRAINING,
) -> DataFrame:
    """Compare per-class test predictions and recall with and without balanced class weights."""
    balance = ClassBalance.of(train_df)
    examples = prepare_examples(train_df, formulas, balance.total)

    def evaluate(model: MaintenanceModel) -> DataFrame:
        true_positives = f"array({', '.join(_PREDICTED)})[true_label]"
        return _confusion_matrix(model, test_df).select(
            lit("balanced" if model.balance.balanced else "none").alias("weighting"),
            "true_label",
            model.balance.weight("true_label").alias("class_weight"),
            "support",
            *_PREDICTED,
            expr(
                f"coalesce(try_divide({true_positives}, support), 0D) AS recall_score"
            ),
        )

    subsets = [
        (lit(True), replace(balance, balanced=is_balanced))
        for is_balanced in (True, False)
    ]
    return _union(map(evaluate, fit_models(examples, recipe, formulas, subsets)))


def cross_validate_by_turbine(
    readings: DataFrame,
    n_folds: int = FOLDS,
    recipe: Recipe = BoostedTrees(),
    formulas: str = TRAINING,
) -> DataFrame:
    """Evaluate each fold of turbines with a model trained only on the other folds."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    labelled_df = labelled(filter_non_null(readings, "turbine_id"))
    labelled_df = labelled_df.withColumn(
        "fold", expr(f"int(pmod(turbine_id, {n_folds}))")
    )
    counts = labelled_df.groupBy("fold", LABEL).count().collect()
    examples = prepare_examples(
        labelled_df, formulas, sum(count for *_, count in counts), "fold"
    )

    def compute_train_balance(test_fold: int) -> ClassBalance:
        train_counts = Counter()
        for fold, label, count in sorted(counts):
            if fold != test_fold:
                train_counts[label] += count
        return ClassBalance(dict(train_counts))

    def evaluate(test_fold: int, model: MaintenanceModel) -> DataFrame:
        return _confusion_matrix(
            model, labelled_df.filter(f"fold = {test_fold}")
        ).selectExpr(
            f"{test_fold} AS fold",
            "true_label",
            f"{model.balance.total}L AS train_rows",
            "support",
            *_PREDICTED,
        )

    subsets = [
        (col("fold") != fold, compute_train_balance(fold)) for fold in range(n_folds)
    ]
    return _union(
        map(evaluate, range(n_folds), fit_models(examples, recipe, formulas, subsets))
    )


def measure_formula_skew_impact(
    model: MaintenanceModel, readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare each row's decision under the training and serving indicator formulas.

    Both variants are scored side by side in one row, so comparing them needs no shuffle.
    """
    input_cols = ["row_id", LABEL, *SENSORS]
    df = readings.select(input_cols)
    for variant in (TRAINING, SERVING):
        struct_fields = f"'{variant}' AS variant, thermal_stress, {', '.join(PROBABILITIES)}, decision"
        decisions_df = decide(model.score(with_features(df, variant)), thresholds)
        df = decisions_df.selectExpr(
            *df.columns, f"struct({struct_fields}) AS {variant}"
        )
    return df.selectExpr(
        "row_id",
        LABEL,
        f"{TRAINING}.decision != {SERVING}.decision AS changed",
        f"inline(array({TRAINING}, {SERVING}))",
    ).select(
        "row_id",
        "variant",
        LABEL,
        "thermal_stress",
        *PROBABILITIES,
        "decision",
        "changed",
    )


def _confusion_matrix(model: MaintenanceModel, readings: DataFrame) -> DataFrame:
    scored_df = model.score(with_features(labelled(readings), model.formulas))
    matrix_df = confusion_matrix(outcomes(scored_df, LABEL))
    return matrix_df.withColumn("support", expr(" + ".join(_PREDICTED)))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
