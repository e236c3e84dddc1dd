"""Versioned storage for maintenance models. Scoring never reads a partially written version."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from uuid import uuid4

from rotorwatch.cluster import run_in_parallel
from rotorwatch.model.balance import ClassBalance
from rotorwatch.model.maintenance import MaintenanceModel
from rotorwatch.model.recipes import RECIPES
from rotorwatch.sources.storage import Storage, Versions
from rotorwatch.sources.warehouse import Warehouse

MODEL_NAME = "maintenance_model"


class MissingModelError(FileNotFoundError):
    """No model has been trained and saved yet."""


class ModelRegistry:
    """Stores models in a warehouse as MLlib classifiers plus JSON metadata for each version."""

    def __init__(self, warehouse: Warehouse, name: str = MODEL_NAME) -> None:
        self.location = warehouse.location(name)
        self._spark = warehouse.spark
        self._storage = Storage(warehouse.spark, self.location)
        self._versions = Versions(self._storage, f"{self.location}/versions")

    def save(self, model: MaintenanceModel) -> int:
        """Save `model` as the latest version, keeping older ones, and return its size in bytes."""
        model_dir = f"trees-{uuid4().hex}"
        classifier_paths = [f"{model_dir}/{i}" for i in range(len(model.classifiers))]
        writes = [
            partial(classifier.save, f"{self.location}/{path}")
            for classifier, path in zip(model.classifiers, classifier_paths)
        ]
        run_in_parallel(self._spark, *writes)
        metadata = {
            "recipe": model.recipe.name,
            "settings": asdict(model.recipe),
            "classifiers": classifier_paths,
            "features": model.features,
            "formulas": model.formulas,
            "class_rows": list(model.balance.rows.items()),
            "balanced": model.balance.balanced,
        }
        self._versions.publish(self._versions.newest() + 1, metadata)
        return self._storage.size(f"{self.location}/{model_dir}")

    def load(self) -> MaintenanceModel:
        """Load the latest model version."""
        version = self._versions.newest()
        if version < 0:
            raise MissingModelError(
                f"no model at {self.location}; run the training job first"
            )
        metadata = self._versions.read(version)
        recipe = RECIPES[metadata["recipe"]](**metadata["settings"])
        reads = [
            partial(recipe.fitted_type.load, f"{self.location}/{path}")
            for path in metadata["classifiers"]
        ]
        return MaintenanceModel(
            recipe,
            run_in_parallel(self._spark, *reads),
            metadata["formulas"],
            ClassBalance(dict(metadata["class_rows"]), metadata["balanced"]),
            tuple(metadata["features"]),
        )
