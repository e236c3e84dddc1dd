"""Train maintenance models on labelled readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rotorwatch.cluster import (
    checkpoint_preserving_order,
    run_in_parallel,
    compute_task_count,
)
from rotorwatch.functions.indicators import SERVING
from rotorwatch.functions.numbers import mapped
from rotorwatch.model.balance import WEIGHT, ClassBalance, labelled
from rotorwatch.model.boosting import fit_boosted_trees
from rotorwatch.model.maintenance import VECTOR, MaintenanceModel, feature_array
from rotorwatch.model.recipes import BoostedTrees, Forest, LabelMapping, Recipe
from rotorwatch.operators.features import with_features
from rotorwatch.schema import FEATURES, LABEL, SENSORS

# Tree training makes many short passes. Below the minimum, scheduling overhead dominates a task;
# above the maximum, its cached rows put pressure on executor memory.
LEAST_TASK_ROWS = 15_000
MAX_ROWS_PER_TASK = 1_000_000

_VALUES = "_values"


def fit(
    readings: DataFrame,
    recipe: Recipe = BoostedTrees(),
    formulas: str = SERVING,
    balance: ClassBalance | None = None,
) -> MaintenanceModel:
    """Train on all rows labelled 0, 1 or 2, including rows with missing sensor values.

    Balanced class weights are computed from the data unless `balance` is provided.
    """
    balance = balance or ClassBalance.of(readings)
    return fit_model(
        prepare_examples(readings, formulas, balance.total), recipe, formulas, balance
    )


def prepare_examples(
    readings: DataFrame, formulas: str, n_rows: int, *extra_cols: str
) -> DataFrame:
    """Checkpoint feature arrays and labels for reuse. `n_rows` is the number of labelled rows."""
    # Sampling is seeded by row position. A deterministic order keeps training reproducible and
    # resilient to executor loss.
    columns = [*SENSORS, LABEL, *extra_cols]
    n_tasks = compute_task_count(
        readings.sparkSession, n_rows, LEAST_TASK_ROWS, MAX_ROWS_PER_TASK
    )
    sorted_df = (
        labelled(readings.select(columns))
        .repartition(n_tasks)
        .sortWithinPartitions(columns)
    )
    features = feature_array(FEATURES).alias(_VALUES)
    return checkpoint_preserving_order(
        with_features(sorted_df, formulas).select(features, LABEL, *extra_cols)
    )


def fit_model(
    examples: DataFrame, recipe: Recipe, formulas: str, balance: ClassBalance
) -> MaintenanceModel:
    """Fit a model on the output of `prepare_examples`, or on a filtered subset of it."""
    (model,) = fit_models(examples, recipe, formulas, [(lit(True), balance)])
    return model


def fit_models(
    examples: DataFrame,
    recipe: Recipe,
    formulas: str,
    subsets: Sequence[tuple[Column, ClassBalance]],
) -> list[MaintenanceModel]:
    """Fit one model per subset of the prepared examples, given as (condition, class balance).

    Boosted models share their passes over the examples.
    """
    if not all(balance.rows for _, balance in subsets):
        raise ValueError("there is no row labelled 0, 1 or 2 to learn from")
    classifier_specs = [
        (label_mapping, condition, balance.weight())
        for condition, balance in subsets
        for label_mapping in recipe.questions(balance.rows)
    ]
    if isinstance(recipe, BoostedTrees):
        targets = [
            when(condition, weight * (2 * mapped(LABEL, label_mapping) - 1))
            for label_mapping, condition, weight in classifier_specs
        ]
        fitted = fit_boosted_trees(examples, col(_VALUES), targets, recipe)
    else:
        fit_jobs = [
            partial(
                _fit_classifier,
                label_mapping,
                recipe,
                examples.filter(condition).withColumn(WEIGHT, weight),
            )
            for label_mapping, condition, weight in classifier_specs
        ]
        fitted = run_in_parallel(examples.sparkSession, *fit_jobs)
    classifiers = (
        classifier.setFeaturesCol(VECTOR).setRawPredictionCol("").setPredictionCol("")
        for classifier in fitted
    )
    classifiers_per_model = len(classifier_specs) // len(subsets)
    return [
        MaintenanceModel(
            recipe, tuple(islice(classifiers, classifiers_per_model)), formulas, balance
        )
        for _, balance in subsets
    ]


def _fit_classifier(
    question: LabelMapping, recipe: Forest, examples: DataFrame
) -> Model:
    # Declare the number of classes so that a class with no training rows is still included.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": len(set(question.values()))}
    }
    target = (
        mapped(LABEL, question).cast("double").alias("label", metadata=label_metadata)
    )
    estimator = recipe.estimator().setParams(featuresCol=VECTOR, weightCol=WEIGHT)
    vector = array_to_vector(col(_VALUES)).alias(VECTOR)
    return estimator.fit(examples.select(vector, WEIGHT, target).dropna(subset="label"))
