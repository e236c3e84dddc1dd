"""Test that boosting matches MLlib and takes one data pass per round. Readings are synthetic."""

import random
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rotorwatch.jobs.training import train
from rotorwatch.model import boosting, trees
from rotorwatch.model.recipes import BoostedTrees
from rotorwatch.model.training import fit
from rotorwatch.model.trees import staged_answers
from rotorwatch.operators.features import with_features
from rotorwatch.plans import scoring
from rotorwatch.plans import training as plans
from rotorwatch.sources.inputs import input_location, read_input
from tests.support import settings

UNSAMPLED_TREES = BoostedTrees(row_sampling=1, feature_sampling=1)
DEEP_TREES = BoostedTrees(rounds=20)


def count_spark_jobs(spark, action):
    """Run the action and return the number of Spark jobs it triggers."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def assert_shares_passes(spark, action):
    """Assert the job count is between one ensemble's round count and its total tree levels."""
    assert (
        DEEP_TREES.rounds
        < count_spark_jobs(spark, action)
        < DEEP_TREES.rounds * DEEP_TREES.depth
    )


def predict_probabilities(classifier, examples):
    return [row.probability[1] for row in classifier.transform(examples).collect()]


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(1), []
    for _ in range(3000):
        values = [float(rng.randrange(8)) for _ in range(4)]
        is_positive = values[0] + values[1] * values[2] / 7 + rng.gauss(0, 3) > 7
        rows.append((values, float(is_positive), 2.5 if is_positive else -0.75))
    df = spark.createDataFrame(
        rows, "values array<double>, label double, target double"
    )
    mllib_columns = {
        "features": array_to_vector(col("values")),
        "weight": F.abs("target"),
    }
    return df.coalesce(2).withColumns(mllib_columns).checkpoint()


@pytest.mark.parametrize(
    "rounds, depth", [(2, 4), (boosting.TREES_PER_CHECKPOINT + 3, 1)]
)
def test_trees_without_shared_passes_match_mllib(examples, rounds, depth):
    recipe = replace(UNSAMPLED_TREES, rounds=rounds, depth=depth)
    (actual,) = boosting.fit_boosted_trees(
        examples, col("values"), [col("target")], recipe
    )
    expected = GBTClassifier(maxIter=rounds, maxDepth=depth, weightCol="weight").fit(
        examples
    )
    assert predict_probabilities(actual, examples) == pytest.approx(
        predict_probabilities(expected, examples), abs=1e-5
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances), abs=1e-5
    )


def test_trees_with_shared_passes_match_mllib_training_error(examples):
    def weighted_squared_error(classifier):
        pairs = zip(predict_probabilities(classifier, examples), examples.collect())
        return sum(
            row.weight * (probability - row.label) ** 2 for probability, row in pairs
        )

    recipe = replace(UNSAMPLED_TREES, rounds=20, depth=3)
    (actual,) = boosting.fit_boosted_trees(
        examples, col("values"), [col("target")], recipe
    )
    expected = GBTClassifier(maxIter=20, maxDepth=3, weightCol="weight").fit(examples)
    assert [tree.depth for tree in actual.trees] == [3] * 20
    assert weighted_squared_error(actual) == pytest.approx(
        weighted_squared_error(expected), rel=0.01
    )


def test_class_weighting_variants_share_passes(spark, awkward_dir):
    assert_shares_passes(
        spark, lambda: plans.class_weighting_effect(spark, awkward_dir, DEEP_TREES)
    )


def test_cross_validation_folds_share_passes(spark, awkward_dir):
    assert_shares_passes(
        spark, lambda: plans.cross_validate_by_turbine(spark, awkward_dir, DEEP_TREES)
    )


def test_rows_with_null_target_are_ignored(examples):
    values = col("values")
    target = col("target")
    recipe = replace(UNSAMPLED_TREES, rounds=3, depth=2)
    has_target = values[0] % 3 != 1
    _, masked_model = boosting.fit_boosted_trees(
        examples, values, [-target, when(has_target, target)], recipe
    )
    (filtered_model,) = boosting.fit_boosted_trees(
        examples.filter(has_target), values, [target], recipe
    )
    assert predict_probabilities(masked_model, examples) == predict_probabilities(
        filtered_model, examples
    )


def test_candidate_model_trains_in_one_pass_per_round(spark, awkward_dir):
    assert_shares_passes(
        spark, lambda: plans.retrained_model_comparison(spark, awkward_dir, DEEP_TREES)
    )


def test_staged_predictions_match_mllib_with_fewer_rounds(spark, examples):
    one_round_model, full_model = (
        GBTClassifier(maxIter=rounds, maxDepth=6).fit(examples) for rounds in (1, 3)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        staged = examples.select(
            staged_answers(spark, full_model, col("values"), [1, 3])
        ).collect()
    for stage, classifier in enumerate((one_round_model, full_model)):
        assert [row[0][stage] for row in staged] == pytest.approx(
            predict_probabilities(classifier, examples)
        )


def test_feature_importances_take_one_pass_per_round(spark, awkward_dir):
    readings = read_input(spark, awkward_dir, "train_readings")
    assert_shares_passes(
        spark, lambda: fit(readings, DEEP_TREES).importances(spark).collect()
    )


def test_served_model_trains_in_one_pass_per_round(spark, awkward_dir):
    assert_shares_passes(
        spark, lambda: scoring.train_and_serve_model(spark, awkward_dir, DEEP_TREES)
    )


def test_training_job_takes_one_pass_per_round(spark, warehouse, awkward_dir):
    sources = [
        input_location(awkward_dir, name)
        for name in ("train_readings", "test_readings")
    ]
    assert_shares_passes(spark, lambda: train(warehouse, *sources, DEEP_TREES))


def test_many_partitions_use_one_task_per_core_without_changing_model(
    spark, examples, monkeypatch
):
    def spy_combined(results, combine):
        task_counts.append(results.getNumPartitions())
        return original_combined(results, combine)

    def fit_models():
        targets = [col("target"), when(col("values")[0] > 2, -col("target"))]
        return boosting.fit_boosted_trees(
            repartitioned, col("values"), targets, BoostedTrees(rounds=6, depth=2)
        )

    cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_combined = boosting._combined
    repartitioned = examples.repartition(2 * cores + 1).checkpoint()
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 50)
    monkeypatch.setattr(boosting, "_combined", spy_combined)
    rebalanced_models = fit_models()
    assert task_counts[1:] == [cores] * 8
    monkeypatch.setattr(boosting, "_dealt", lambda blocks: blocks)
    for actual, expected in zip(rebalanced_models, fit_models(), strict=True):
        assert predict_probabilities(actual, examples) == pytest.approx(
            predict_probabilities(expected, examples), abs=1e-6
        )


def test_boosted_scoring_avoids_vector_conversion(spark, awkward_dir, capsys):
    readings = read_input(spark, awkward_dir, "train_readings")
    fit(readings, BoostedTrees(rounds=1, depth=1)).score(
        with_features(readings)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 2 and "UDF(" not in plan


@pytest.mark.parametrize("depth", [1, 6, 9])
@pytest.mark.parametrize("rows", [0, 1, 203])
def test_vectorized_prediction_matches_per_row_traversal(depth, rows):
    def make_random_tree():
        features = rng.integers(1, 4, 2**depth)
        split_bins = rng.integers(0, 5, 2**depth)
        gains = rng.choice([0.0, 0.5], 2**depth, p=[0.2, 0.8])
        return trees.Tree(features, split_bins, gains, rng.normal(size=2**depth))

    def predict_row(tree, row):
        node = 1
        while node < len(tree.values):
            feature = tree.features[node]
            goes_left = (
                not tree.gains[node]
                or row[feature] <= thresholds[feature][tree.cuts[node]]
            )
            node = 2 * node + (not goes_left)
        return tree.values[node - len(tree.values)]

    rng = np.random.default_rng(depth)
    thresholds = [np.arange(float(count)) for count in (0, 5, 7, 6)]
    columns = rng.choice([-1e30, 0, 0.5, 1, 2, 3.5, 4, 9, np.inf, np.nan], (4, rows))
    forest = [make_random_tree() for _ in range(5)]
    bins = trees.bin_features(columns, thresholds)
    expected = [[predict_row(tree, row) for row in columns.T] for tree in forest]
    assert [
        list(predictions)
        for predictions in trees.predict_per_tree(forest, columns, thresholds)
    ] == expected
    assert [list(trees.predicted(tree, bins)) for tree in forest] == expected
