"""Prepare labelled training data, with class weights to compensate for rare fault classes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rotorwatch.functions.numbers import mapped
from rotorwatch.operators.features import with_features
from rotorwatch.schema import CLASSES, LABEL

WEIGHT = "class_weight"


def labelled(readings: DataFrame) -> DataFrame:
    """Return the rows whose label is one of the three classes."""
    return readings.filter(col(LABEL).isin(*CLASSES))


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per observed class, and whether to apply balanced class weights."""

    rows: dict[int, int]
    balanced: bool = True

    @classmethod
    def of(cls, readings: DataFrame) -> ClassBalance:
        """Count the labelled rows in each class."""
        return cls(dict(sorted(labelled(readings).groupBy(LABEL).count().collect())))

    @property
    def total(self) -> int:
        return sum(self.rows.values())

    @property
    def weights(self) -> dict[int, float]:
        """The per-row weight of each class. Summed over all rows, weights equal the row count."""
        return {
            label: self.total / (len(self.rows) * row_count) if self.balanced else 1.0
            for label, row_count in self.rows.items()
        }

    def weight(self, label: str = LABEL) -> Column:
        """Map a label column to class weights. Balanced weights are null for unseen classes."""
        return mapped(label, self.weights).cast("double") if self.balanced else lit(1.0)

    def share(self, labels: Collection[int]) -> float:
        """Return the given classes' fraction of the total weight."""
        totals = (
            self.rows[label] * self.weights[label]
            for label in labels
            if label in self.rows
        )
        return sum(totals) / self.total


def build_training_matrix(
    readings: DataFrame, formulas: str, balance: ClassBalance | None = None
) -> DataFrame:
    """Return labelled rows with their 13 features and `class_weight`; nulls are not imputed."""
    balance = balance or ClassBalance.of(readings)
    return with_features(labelled(readings), formulas).withColumn(
        WEIGHT, balance.weight()
    )
