"""Tests for maintenance model training, evaluation on held-out data, and persistence."""

import math
from collections import Counter
from dataclasses import replace
from threading import Event

import pytest
from pyspark.sql.functions import col

from rotorwatch.cluster import run_in_parallel
from rotorwatch.functions.indicators import TRAINING
from rotorwatch.jobs.training import train
from rotorwatch.model.balance import build_training_matrix
from rotorwatch.model.loss_curve import compute_loss_curve
from rotorwatch.model.recipes import BoostedTrees, Forest
from rotorwatch.model.registry import MissingModelError, ModelRegistry
from rotorwatch.model.training import fit
from rotorwatch.operators.features import with_features
from rotorwatch.plans import training as plans
from rotorwatch.schema import (
    AMBIENT,
    BEARING,
    CLASSES,
    FEATURES,
    HUMIDITY,
    LABEL,
    OIL,
    PROBABILITIES,
    VIBRATION,
    SchemaError,
)
from rotorwatch.sources.inputs import read_input
from tests.support import (
    assert_valid_probabilities,
    assert_same_rows,
    reference_decision,
    is_finite,
    records,
)

SMALL_ENSEMBLE = BoostedTrees(rounds=5, depth=3)
MEDIUM_ENSEMBLE = BoostedTrees(rounds=15, depth=4, learning_rate=0.3)


def assert_detects_faults(counts):
    """Assert minimum accuracy and macro recall, given held-out counts by (label, prediction)."""
    support = [
        sum(counts[label, predicted] for predicted in CLASSES) for label in CLASSES
    ]
    assert sum(counts[label, label] for label in CLASSES) / sum(support) >= 0.8
    assert sum(counts[label, label] / support[label] for label in CLASSES) / 3 >= 0.6


def aggregate_confusion_counts(confusion_rows):
    counts = Counter()
    for row in confusion_rows:
        cells = {
            (row["true_label"], predicted): row[f"predicted_{predicted}"]
            for predicted in CLASSES
        }
        assert sum(cells.values()) == row["support"]
        counts.update(cells)
    return counts


def likeliest(row):
    probabilities = [row[name] for name in PROBABILITIES]
    return probabilities.index(max(probabilities))


@pytest.fixture(scope="module")
def odd_rows(spark, awkward_dir):
    return read_input(spark, awkward_dir, "train_readings")


@pytest.fixture(scope="module")
def full_runs(spark, awkward_dir):
    """Run three queries that train for all 300 boosting rounds, in parallel to save time."""
    queries = (
        plans.train_maintenance_model,
        plans.feature_importance,
        plans.boosting_loss_curve,
    )
    tasks = [
        lambda query=query: records(query(spark, awkward_dir)) for query in queries
    ]
    return dict(zip(queries, run_in_parallel(spark, *tasks)))


def test_full_model_detects_faults_in_test_set(spark, awkward_dir, full_runs):
    predictions = full_runs[plans.train_maintenance_model]
    test_df = read_input(spark, awkward_dir, "test_readings").select("row_id", LABEL)
    assert sorted((row["row_id"], row[LABEL]) for row in predictions) == sorted(
        test_df.collect()
    )
    assert_valid_probabilities(predictions)
    assert all(row["predicted_class"] == likeliest(row) for row in predictions)
    assert_detects_faults(
        Counter((row[LABEL], row["predicted_class"]) for row in predictions)
    )


def test_feature_importance_ranks_vibration_or_temperature_first(full_runs):
    ranking = full_runs[plans.feature_importance]
    ranked_features = [row["feature"] for row in ranking]
    importances = [row["importance_pct"] for row in ranking]
    assert sorted(ranked_features) == sorted(FEATURES)
    assert [row["importance_rank"] for row in ranking] == list(range(1, 14))
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(100)
    assert [row["bar"] for row in ranking] == [
        "#" * int(pct / 2) for pct in importances
    ]
    assert ranked_features[0].startswith(("vibration", "thermal", OIL, BEARING))
    assert ranked_features.index(VIBRATION) < ranked_features.index(HUMIDITY)


def test_loss_curve_decreases_and_ends_at_full_model_loss(full_runs):
    curve = full_runs[plans.boosting_loss_curve]
    assert [row["round_no"] for row in curve] == list(range(10, 301, 10))
    assert curve[-1]["train_loss"] < min(curve[0]["train_loss"], math.log(3))
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda r: r["test_loss"])
    ]
    labelled_rows = [
        row for row in full_runs[plans.train_maintenance_model] if row[LABEL] in CLASSES
    ]
    loss = sum(
        -math.log(row[PROBABILITIES[row[LABEL]]]) for row in labelled_rows
    ) / len(labelled_rows)
    assert (curve[-1]["test_rows"], curve[-1]["test_loss"]) == (
        len(labelled_rows),
        pytest.approx(loss),
    )


def test_loss_curve_matches_models_trained_for_fewer_rounds(
    spark, odd_rows, awkward_dir
):
    test_df = read_input(spark, awkward_dir, "test_readings")
    curve = records(
        compute_loss_curve(fit(odd_rows, SMALL_ENSEMBLE), odd_rows, test_df, step=2)
    )
    assert [point["round_no"] for point in curve] == [2, 4, 5]
    for point in curve:
        model = fit(odd_rows, replace(SMALL_ENSEMBLE, rounds=point["round_no"]))
        train_scores, test_scores = (
            records(model.score(build_training_matrix(df, model.formulas)))
            for df in (odd_rows, test_df)
        )
        losses = [
            -row["class_weight"] * math.log(row[PROBABILITIES[row[LABEL]]])
            for row in train_scores
        ]
        assert point["train_loss"] == pytest.approx(sum(losses) / len(train_scores))
        correct_count = sum(likeliest(row) == row[LABEL] for row in test_scores)
        assert point["test_accuracy"] == pytest.approx(correct_count / len(test_scores))


@pytest.mark.parametrize("recipe", [SMALL_ENSEMBLE, Forest()])
def test_reloaded_model_produces_same_scores(warehouse, odd_rows, recipe):
    model = fit(odd_rows, recipe, TRAINING)
    assert ModelRegistry(warehouse).save(model) > 0
    loaded = ModelRegistry(warehouse).load()
    assert replace(loaded, classifiers=()) == replace(model, classifiers=())
    features = with_features(odd_rows, TRAINING)
    reordered = loaded.score(features.select(features.columns[::-1]))
    assert_same_rows(
        reordered.select(*features.columns, *PROBABILITIES), model.score(features)
    )
    with pytest.raises(SchemaError, match="thermal_stress"):
        loaded.score(features.drop("thermal_stress"))


def test_cache_eviction_during_training_does_not_change_model(spark, odd_rows):
    def evict_cached_blocks():
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        while not fit_done.wait(0.05):
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                block_manager_master.removeRdd(rdd_id, False)

    def fit_and_signal():
        try:
            return fit(odd_rows, SMALL_ENSEMBLE)
        finally:
            fit_done.set()

    fit_done = Event()
    features = with_features(odd_rows)
    model, _ = run_in_parallel(spark, fit_and_signal, evict_cached_blocks)
    assert_same_rows(
        model.score(features), fit(odd_rows, SMALL_ENSEMBLE).score(features)
    )


def test_registry_loads_latest_model_or_raises_when_empty(warehouse, odd_rows):
    with pytest.raises(MissingModelError, match="run the training job"):
        ModelRegistry(warehouse).load()
    for num_trees in (1, 2):
        ModelRegistry(warehouse).save(fit(odd_rows, Forest(trees=num_trees, depth=1)))
    assert ModelRegistry(warehouse).load().recipe.trees == 2


@pytest.mark.parametrize("recipe", [SMALL_ENSEMBLE, Forest()])
@pytest.mark.parametrize("labels", [{0}, {0, 1}, {0, 2}, {2}])
def test_class_absent_from_training_data_is_never_predicted(odd_rows, recipe, labels):
    model = fit(odd_rows.where(col(LABEL).isin(labels)), recipe)
    scored = records(model.score(with_features(odd_rows)))
    assert_valid_probabilities(scored)
    assert set(map(likeliest, scored)) == labels


def test_fit_raises_without_valid_labels(odd_rows):
    with pytest.raises(ValueError, match="no row labelled"):
        fit(odd_rows.where(f"{LABEL} = 9"))


def test_training_from_csv_reports_run_metrics(spark, warehouse, odd_rows, tmp_path):
    source = str(tmp_path / "labelled.csv")
    pandas_df = odd_rows.drop("row_id", "turbine_id").toPandas()
    pandas_df.rename(columns=str.title).to_csv(source, index=False)
    run = train(warehouse, source, source, SMALL_ENSEMBLE)
    assert (
        run.train_rows == run.test_rows == run.predictions.count() == odd_rows.count()
    )
    labelled_rows = [row for row in records(run.predictions) if row[LABEL] in CLASSES]
    assert run.accuracy == sum(
        row[LABEL] == row["predicted_class"] for row in labelled_rows
    ) / len(labelled_rows)
    tables = (run.confusion_matrix, run.classification_report, run.importances)
    assert [table.count() for table in (*tables, run.label_distribution)] == [
        3,
        5,
        13,
        10,
    ]
    with pytest.raises(FileNotFoundError, match="absent"):
        train(warehouse, source, str(tmp_path / "absent.csv"))


def test_weighted_and_unweighted_models_detect_faults(spark, filled_dir):
    results = records(plans.class_weighting_effect(spark, filled_dir, MEDIUM_ENSEMBLE))
    balanced = [row for row in results if row["weighting"] == "balanced"]
    unweighted = [row for row in results if row["weighting"] == "none"]
    weights = plans.weighted_training_matrix(spark, filled_dir).select(
        LABEL, "class_weight"
    )
    assert {row["true_label"]: row["class_weight"] for row in balanced} == dict(
        weights.collect()
    )
    assert [row["class_weight"] for row in unweighted] == [1, 1, 1]
    assert_detects_faults(aggregate_confusion_counts(balanced))
    assert_detects_faults(aggregate_confusion_counts(unweighted))
    for row in results:
        assert (
            row["recall_score"]
            == row[f"predicted_{row['true_label']}"] / row["support"]
        )


def test_balanced_class_weights_improve_macro_recall(spark, sample_dir):
    results = plans.class_weighting_effect(spark, sample_dir, MEDIUM_ENSEMBLE)
    recall = dict(results.groupBy("weighting").avg("recall_score").collect())
    assert recall["balanced"] > recall["none"]


def test_model_generalizes_to_unseen_turbines(spark, filled_dir):
    folds = records(plans.cross_validate_by_turbine(spark, filled_dir, MEDIUM_ENSEMBLE))
    assert_detects_faults(aggregate_confusion_counts(folds))


def test_cross_validation_assigns_each_turbine_to_one_fold(
    spark, odd_rows, awkward_dir
):
    valid_rows = records(
        odd_rows.where(f"turbine_id IS NOT NULL AND {LABEL} IN (0, 1, 2)")
    )
    support = Counter((row["turbine_id"] % 3, row[LABEL]) for row in valid_rows)
    train_counts = [
        sum(row["turbine_id"] % 3 != fold for row in valid_rows) for fold in range(3)
    ]
    folds = plans.cross_validate_by_turbine(spark, awkward_dir, MEDIUM_ENSEMBLE)
    assert sorted(row[:4] for row in folds.collect()) == [
        (fold, label, train_counts[fold], support[fold, label])
        for fold in range(3)
        for label in CLASSES
    ]


def test_training_serving_skew_changes_some_decisions(spark, filled_dir):
    impact = records(
        plans.skew_decision_impact(spark, filled_dir).orderBy("row_id", "variant")
    )
    test_rows = records(
        read_input(spark, filled_dir, "test_readings").orderBy("row_id")
    )
    assert_valid_probabilities(impact)
    assert all(row["decision"] == reference_decision(row)["decision"] for row in impact)
    assert {row["changed"] for row in impact} == {True, False}
    for input_row, serving, training in zip(
        test_rows, impact[::2], impact[1::2], strict=True
    ):
        changed = serving["decision"] != training["decision"]
        assert serving["changed"] == training["changed"] == changed
        assert serving[LABEL] == training[LABEL] == input_row[LABEL]
        if all(is_finite(input_row[name]) for name in (OIL, BEARING, AMBIENT)):
            assert serving["thermal_stress"] == input_row[OIL] - input_row[AMBIENT]
            assert training["thermal_stress"] == input_row[OIL] + input_row[BEARING]
