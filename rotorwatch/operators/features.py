"""Derive the model's 13 features from raw sensor readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from rotorwatch.cluster import REPARTITION_MIN_BYTES, repartition_for_parallelism
from rotorwatch.functions.indicators import (
    FORMULAS,
    SERVING,
    TRAINING,
    build_indicator_columns,
)
from rotorwatch.functions.numbers import finite_or_null, in_range
from rotorwatch.operators.reshape import explode_rows
from rotorwatch.schema import INDICATORS, SENSORS, require_columns

# Differences up to this size are rounding error rather than training-serving skew.
SKEW_TOLERANCE = 1e-9


def clean_sensors(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite sensor values with null, the canonical missing value."""
    require_columns(readings.columns, SENSORS, "the readings")
    return readings.withColumns({sensor: finite_or_null(sensor) for sensor in SENSORS})


def with_features(readings: DataFrame, formula_set: str = SERVING) -> DataFrame:
    """Clean the sensor values and append the five indicator columns."""
    return clean_sensors(readings).withColumns(build_indicator_columns(formula_set))


def measure_formula_skew(readings: DataFrame) -> DataFrame:
    """Measure training-serving skew per indicator by applying both formulas to the same rows."""
    indicator_pairs = clean_sensors(readings).selectExpr(
        *[
            f"{FORMULAS[kind][name]} AS {kind}_{name}"
            for kind in FORMULAS
            for name in INDICATORS
        ]
    )

    def build_skew_metrics(name: str) -> dict[str, str]:
        training = f"{TRAINING}_{name}"
        serving = f"{SERVING}_{name}"
        abs_diff = f"abs({training} - {serving})"
        return {
            "feature": f"'{name}'",
            "compared_rows": f"count({abs_diff})",
            "one_sided_rows": f"count_if(isnull({training}) != isnull({serving}))",
            "differing_rows": f"count_if({abs_diff} > {SKEW_TOLERANCE})",
            "mean_abs_diff": f"avg({abs_diff})",
            "max_abs_diff": f"max({abs_diff})",
        }

    return indicator_pairs.select(explode_rows(map(build_skew_metrics, INDICATORS)))


def sweep_sensor(
    readings: DataFrame, sensor: str, settings: Sequence[float]
) -> DataFrame:
    """Build a what-if scenario per sensor `setting` for readings whose other sensors are in range."""
    if sensor not in SENSORS:
        raise ValueError(f"{sensor!r} is not a sensor")
    others_in_range = reduce(
        and_, [in_range(other) for other in SENSORS if other != sensor]
    )
    baselines = repartition_for_parallelism(
        readings.filter(others_in_range), REPARTITION_MIN_BYTES // len(settings)
    )
    scenarios = baselines.withColumn("setting", explode(lit(list(settings))))
    return scenarios.withColumn(sensor, expr("double(setting)"))
