"""Scoring and feature importances for a trained maintenance model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from rotorwatch.cluster import run_in_parallel
from rotorwatch.model.balance import ClassBalance
from rotorwatch.model.recipes import BoostedTrees, Recipe
from rotorwatch.model.trees import staged_answers
from rotorwatch.operators.reshape import create_literal_df, with_columns_evaluated_once
from rotorwatch.schema import FEATURES, PROBABILITIES, require_columns

VECTOR = "_features"
# MLlib trees don't support missing values. This sentinel is below any real measurement, so a
# tree can split off rows with missing values when that helps.
MISSING_SENTINEL = -1e30


def feature_array(features: tuple[str, ...]) -> Column:
    """Assemble the named columns, in order, into the input array for boosted trees."""
    values = (
        f"IF(abs({name}) < double('inf'), {name}, {MISSING_SENTINEL}D)"
        for name in features
    )
    return expr(f"array({', '.join(values)})")


def feature_vector(features: tuple[str, ...]) -> Column:
    """Assemble the named columns, in order, into an MLlib feature vector."""
    return array_to_vector(feature_array(features))


@dataclass(frozen=True)
class MaintenanceModel:
    """Fitted classifiers, with the feature order and indicator formulas used in training."""

    recipe: Recipe
    classifiers: tuple[Model, ...]
    formulas: str
    balance: ClassBalance
    features: tuple[str, ...] = FEATURES

    def score(self, df: DataFrame) -> DataFrame:
        """Add the three class probability columns. Input feature columns may be in any order."""
        require_columns(df.columns, self.features, "the input of the model")
        scored_df, classifier_probs = self._answers(df)
        probabilities = self.recipe.class_probabilities(
            [col(name) for name in classifier_probs]
        )
        probability_cols = [
            value.alias(name) for name, value in zip(PROBABILITIES, probabilities)
        ]
        return with_columns_evaluated_once(scored_df, classifier_probs).select(
            *df.columns, *probability_cols
        )

    def staged_answers(
        self, spark: SparkSession, cutoffs: list[int]
    ) -> tuple[Column, ...]:
        """Return each boosted classifier's positive-class probabilities at the cutoff rounds."""
        features = feature_array(self.features)
        predict_staged = partial(
            staged_answers, spark, features=features, cutoffs=cutoffs
        )
        return run_in_parallel(
            spark,
            *[partial(predict_staged, classifier) for classifier in self.classifiers],
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by split gain, with a percentage and a text bar for each.

        Each classifier contributes in proportion to the total weight of its training rows.
        """
        label_mappings = self.recipe.questions(self.balance.rows)
        gains = sum(
            classifier.featureImportances.toArray() * self.balance.share(label_mapping)
            for classifier, label_mapping in zip(self.classifiers, label_mappings)
        )
        ranked = sorted(zip(self.features, gains), key=lambda pair: -pair[1])
        records = (
            {
                "feature": f"'{feature}'",
                "importance": f"{gain}D",
                "importance_pct": f"{100 * gain / (gains.sum() or 1)}D",
                "importance_rank": rank,
            }
            for rank, (feature, gain) in enumerate(ranked, 1)
        )
        bar = expr("repeat('#', int(importance_pct / 2))")
        return create_literal_df(spark, records).withColumn("bar", bar)

    def _answers(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` with temporary columns, and each classifier's probabilities based on them."""
        classifier_probs = {}
        if isinstance(self.recipe, BoostedTrees):
            staged_probs = self.staged_answers(df.sparkSession, [self.recipe.rounds])
            for i, positive_probs in enumerate(staged_probs):
                output_col = f"_output_{i}"
                df = df.withColumn(output_col, positive_probs[0])
                classifier_probs[f"_answer_{i}"] = array(
                    1 - col(output_col), output_col
                )
            return df, classifier_probs
        scored_df = df.withColumn(VECTOR, feature_vector(self.features))
        for i, classifier in enumerate(self.classifiers):
            output_col = f"_output_{i}"
            scored_df = classifier.transform(scored_df).withColumnRenamed(
                "probability", output_col
            )
            classifier_probs[f"_answer_{i}"] = vector_to_array(col(output_col))
        return scored_df, classifier_probs
