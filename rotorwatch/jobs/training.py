"""Train the maintenance model, evaluate it on a held-out test set and save it for scoring."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rotorwatch.cluster import repartition_for_parallelism
from rotorwatch.functions.cascade import likeliest_class
from rotorwatch.functions.indicators import SERVING
from rotorwatch.model.recipes import BoostedTrees, Recipe
from rotorwatch.model.registry import ModelRegistry
from rotorwatch.model.training import fit
from rotorwatch.operators import metrics
from rotorwatch.operators.features import with_features
from rotorwatch.schema import LABEL, LABELLED_READINGS, PROBABILITIES
from rotorwatch.sources.inputs import read_files
from rotorwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """The metrics of a training run. Its DataFrames are also saved as `model_*` tables."""

    train_rows: int
    test_rows: int
    model_bytes: int
    accuracy: float
    predictions: DataFrame
    label_distribution: DataFrame
    confusion_matrix: DataFrame
    classification_report: DataFrame
    importances: DataFrame


def train(
    warehouse: Warehouse,
    train_source: str,
    test_source: str,
    recipe: Recipe = BoostedTrees(),
    formulas: str = SERVING,
) -> TrainingRun:
    """Train on one labelled CSV or Parquet source, save the model and evaluate it on another.

    Evaluation reloads the saved model, so the metrics describe the artifact used for scoring.
    """
    spark = warehouse.spark
    train_set = read_files(
        spark, train_source, LABELLED_READINGS, optional=["turbine_id"]
    )
    test_set = read_files(
        spark, test_source, LABELLED_READINGS, optional=["turbine_id"]
    )
    train_rows = train_set.count()
    test_rows = test_set.count()
    log.info("training on %d rows, evaluating on %d", train_rows, test_rows)

    registry = ModelRegistry(warehouse)
    model_bytes = registry.save(fit(train_set, recipe, formulas))
    log.info("saved the model to %s (%d bytes)", registry.location, model_bytes)
    model = registry.load()

    scored = model.score(with_features(repartition_for_parallelism(test_set), formulas))
    predictions = warehouse.publish(
        "model_predictions",
        scored.select(
            "row_id", LABEL, *PROBABILITIES, likeliest_class().alias("predicted_class")
        ),
    )
    outcomes = metrics.outcomes(predictions, LABEL)
    labels, confusion, report, importances = warehouse.publish_all(
        {
            "model_label_distribution": metrics.label_distribution(
                train=train_set, test=test_set
            ),
            "model_confusion_matrix": metrics.confusion_matrix(outcomes),
            "model_classification_report": metrics.classification_report(outcomes),
            "model_importances": model.importances(spark),
        }
    )
    accuracy = report.first().accuracy
    log.info("held-out accuracy: %.2f%%", accuracy * 100)
    run_metrics = (train_rows, test_rows, model_bytes, accuracy)
    return TrainingRun(
        *run_metrics, predictions, labels, confusion, report, importances
    )
