"""Tree ensemble types and hyperparameters for the maintenance model."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column

# Maps each label that a classifier trains on to its target class.
LabelMapping = dict[int, int]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. The most accurate option, costing one pass over the data per round.

    Each ensemble is a binary classifier, so two are chained: one detects faults, and the other,
    trained only on faults, predicts whether a fault is urgent. Their losses sum to the three-class
    log loss, and together they read fewer than half the rows that three one-vs-rest ensembles
    would.
    """

    rounds: int = 300
    depth: int = 6
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    bins: int = 32
    seed: int = 42

    name: ClassVar = "boosted"
    fitted_type: ClassVar = GBTClassificationModel

    def __post_init__(self) -> None:
        if min(self.rounds, self.depth) < 1 or self.bins < 2:
            raise ValueError(
                "boosting needs at least one round, one level and two bins"
            )
        rates = (self.learning_rate, self.row_sampling, self.feature_sampling)
        if not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                "the rates of learning and sampling lie above 0 and up to 1"
            )

    def questions(self, labels: Collection[int]) -> list[LabelMapping]:
        """Return each classifier's label mapping, given the labels present in the data."""
        is_fault = {0: 0, 1: 1, 2: 1}
        is_urgent = {1: 0, 2: 1}
        # With no fault examples, train the urgency classifier on healthy rows as negatives.
        return [
            is_fault,
            is_urgent if is_urgent.keys() & labels else {0: 0, **is_urgent},
        ]

    def class_probabilities(self, classifier_probs: Sequence[Column]) -> list[Column]:
        """Combine the classifiers' probability arrays into the three class probabilities."""
        fault_probs, urgent_probs = classifier_probs
        return [
            fault_probs[0],
            fault_probs[1] * urgent_probs[0],
            fault_probs[1] * urgent_probs[1],
        ]


@dataclass(frozen=True)
class Forest:
    """A random forest. All trees are trained together, so it needs only one pass per level."""

    trees: int = 20
    depth: int = 8
    min_leaf_rows: int = 3
    bins: int = 32
    seed: int = 42

    name: ClassVar = "forest"
    fitted_type: ClassVar = RandomForestClassificationModel

    def questions(self, labels: Collection[int]) -> list[LabelMapping]:
        """Return the identity label mapping for a single three-class classifier."""
        return [{0: 0, 1: 1, 2: 2}]

    def estimator(self) -> RandomForestClassifier:
        """Build the MLlib estimator for one classifier."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )

    def class_probabilities(self, classifier_probs: Sequence[Column]) -> list[Column]:
        """Extract the three class probabilities from the classifier's probability array."""
        (class_probs,) = classifier_probs
        return [class_probs[0], class_probs[1], class_probs[2]]


Recipe = BoostedTrees | Forest
RECIPES = {recipe.name: recipe for recipe in (BoostedTrees, Forest)}
