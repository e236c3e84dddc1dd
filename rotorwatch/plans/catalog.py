"""Registry of predefined queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.plans import (
    decisions,
    features,
    files,
    lake,
    scoring,
    streams,
    telemetry,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        streams,
        lake,
        files,
        telemetry,
        features,
        decisions,
        training,
        scoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
