"""Queries that train and evaluate the maintenance model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.functions.indicators import TRAINING
from rotorwatch.jobs.comparison import compare_retrained
from rotorwatch.jobs.training import train
from rotorwatch.model import studies
from rotorwatch.model.balance import WEIGHT, build_training_matrix
from rotorwatch.model.loss_curve import compute_loss_curve
from rotorwatch.model.recipes import BoostedTrees, Forest, Recipe
from rotorwatch.model.training import fit
from rotorwatch.operators import metrics
from rotorwatch.schema import FEATURES, LABEL
from rotorwatch.sources.inputs import input_location, read_input
from rotorwatch.sources.warehouse import Warehouse


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the training and test sets."""
    return metrics.label_distribution(
        train=_read_train_set(spark, data_dir), test=_read_test_set(spark, data_dir)
    )


def weighted_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: 13 features using the training formulas, label and class weight."""
    matrix = build_training_matrix(_read_train_set(spark, data_dir), TRAINING)
    return matrix.select("row_id", *FEATURES, LABEL, WEIGHT)


def train_maintenance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted tree model and return its test set predictions."""
    sources = [
        input_location(data_dir, name) for name in ("train_readings", "test_readings")
    ]
    return train(
        Warehouse.scratch(spark), *sources, BoostedTrees(), TRAINING
    ).predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 13 features by importance in the boosted tree model."""
    return fit(_read_train_set(spark, data_dir), BoostedTrees(), TRAINING).importances(
        spark
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss every ten boosting rounds to show where it plateaus."""
    readings = _read_train_set(spark, data_dir)
    return compute_loss_curve(
        fit(readings, BoostedTrees(), TRAINING),
        readings,
        _read_test_set(spark, data_dir),
    )


def class_weighting_effect(
    spark: SparkSession, data_dir: str, recipe: Recipe = BoostedTrees()
) -> DataFrame:
    """Measure the effect of balanced class weights on fault detection."""
    return studies.compare_class_weighting(
        _read_train_set(spark, data_dir), _read_test_set(spark, data_dir), recipe
    )


def skew_decision_impact(
    spark: SparkSession, data_dir: str, recipe: Recipe = Forest()
) -> DataFrame:
    """Measure how training-serving skew in the feature formulas changes decisions."""
    model = fit(_read_train_set(spark, data_dir), recipe, TRAINING)
    return studies.measure_formula_skew_impact(model, _read_test_set(spark, data_dir))


def cross_validate_by_turbine(
    spark: SparkSession, data_dir: str, recipe: Recipe = BoostedTrees()
) -> DataFrame:
    """Run grouped cross-validation to measure how well the model generalizes to unseen turbines."""
    return studies.cross_validate_by_turbine(
        _read_train_set(spark, data_dir), recipe=recipe
    )


def retrained_model_comparison(
    spark: SparkSession, data_dir: str, recipe: Recipe = BoostedTrees()
) -> DataFrame:
    """Compare deployed and retrained model decisions on each inspected score's source reading."""
    table_names = ("train_readings", "class_scores", "sensor_telemetry")
    inputs = [read_input(spark, data_dir, name) for name in table_names]
    return compare_retrained(
        Warehouse.scratch(spark), *inputs, recipe, TRAINING
    ).decisions


def _read_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "train_readings")


def _read_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "test_readings")
