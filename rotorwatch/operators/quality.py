"""Data quality checks for readings: range validation, profiling and drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from rotorwatch.operators.features import clean_sensors
from rotorwatch.operators.reshape import filter_non_null, explode_rows
from rotorwatch.schema import SENSOR_RANGES, SENSORS

DRIFT_BINS = 10


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and total and non-null counts."""
    return df.select(
        explode_rows(
            {
                "position": position,
                "column_name": f"'{name}'",
                "data_type": f"'{dtype}'",
                "total_rows": "count(*)",
                "filled_rows": f"count({name})",
            }
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        )
    )


def split_by_range(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into those with all eight sensors in range and rejects with `violations`."""
    cleaned = clean_sensors(readings)
    all_in_range = " AND ".join(map(_in_range, SENSORS))
    checks = ", ".join(
        f"""struct(
            '{sensor}' AS sensor,
            CASE WHEN {sensor} IS NULL THEN 'missing'
                 WHEN {sensor} < {low} THEN 'below'
                 WHEN {sensor} > {high} THEN 'above' END AS reason,
            {sensor} AS sensor_value)"""
        for sensor, (low, high) in SENSOR_RANGES.items()
    )
    violations = expr(f"filter(array({checks}), each -> each.reason IS NOT NULL)")
    rejects = cleaned.filter(f"({all_in_range}) IS NOT TRUE").withColumn(
        "violations", violations
    )
    return readings.filter(all_in_range), rejects


def list_violations(rejects: DataFrame) -> DataFrame:
    """Explode rejected readings into one row per sensor violation."""
    return rejects.select("event_time", "turbine_id", inline("violations"))


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Count missing, out-of-range and valid values per turbine and sensor."""

    def build_profile_row(sensor: str) -> dict[str, str]:
        low, high = SENSOR_RANGES[sensor]
        return {
            "sensor": f"'{sensor}'",
            "readings": "count(*)",
            "missing": f"count(*) - count({sensor})",
            "below": f"count_if({sensor} < {low})",
            "above": f"count_if({sensor} > {high})",
            "valid": f"count({sensor}) - count_if({sensor} < {low}) - count_if({sensor} > {high})",
            "last_valid_time": f"max(IF({_in_range(sensor)}, event_time, NULL))",
        }

    by_turbine = clean_sensors(filter_non_null(readings, "turbine_id")).groupBy(
        "turbine_id"
    )
    return by_turbine.agg(explode_rows(map(build_profile_row, SENSORS)))


def measure_sensor_drift(training: DataFrame, lake: DataFrame) -> DataFrame:
    """Compute each sensor's population stability index (PSI) between lake and training data.

    In-range values are grouped into ten equal-width bins. Add-one smoothing keeps the index
    finite when a bin is empty.
    """
    empty_bins = training.sparkSession.range(
        0, len(SENSORS) * DRIFT_BINS, numPartitions=1
    ).selectExpr(f"int(id DIV {DRIFT_BINS}) AS sensor_no", f"id % {DRIFT_BINS} AS bin")
    datasets = {"train": training, "lake": lake}
    histograms = empty_bins
    for dataset, readings in datasets.items():
        histograms = histograms.unionByName(
            _histogram(readings, dataset), allowMissingColumns=True
        )
    total_columns = [
        f"{dataset}_{stat}" for dataset in datasets for stat in ("count", "sum")
    ]
    bin_totals = histograms.groupBy("sensor_no", "bin").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in total_columns]
    )
    sensor_window = Window.partitionBy("sensor_no")
    proportions = bin_totals.withColumns(
        {
            dataset: (col(f"{dataset}_count") + 1)
            / (F.sum(f"{dataset}_count").over(sensor_window) + DRIFT_BINS)
            for dataset in datasets
        }
    )
    report = proportions.groupBy("sensor_no").agg(
        *[expr(f"sum({dataset}_count) AS {dataset}_values") for dataset in datasets],
        *[
            expr(
                f"try_divide(sum({dataset}_sum), sum({dataset}_count)) AS {dataset}_mean"
            )
            for dataset in datasets
        ],
        expr("sum((lake - train) * ln(lake / train)) AS stability_index"),
    )
    sensor = lit(list(SENSORS))[col("sensor_no")]
    return report.select(sensor.alias("sensor"), "*").drop("sensor_no")


def _histogram(readings: DataFrame, prefix: str) -> DataFrame:
    def build_bin_row(sensor_index: int, sensor: str) -> dict[str, object]:
        low, high = SENSOR_RANGES[sensor]
        scaled = f"{DRIFT_BINS} * ({sensor} - ({low})) / {high - low}"
        bin_expr = (
            f"IF({_in_range(sensor)}, least(floor({scaled}), {DRIFT_BINS - 1}), NULL)"
        )
        return {"sensor_no": sensor_index, "bin": bin_expr, "value": sensor}

    binned = readings.select(
        explode_rows(build_bin_row(*item) for item in enumerate(SENSORS))
    )
    return (
        binned.filter("bin IS NOT NULL")
        .groupBy("sensor_no", "bin")
        .agg(expr(f"count(*) AS {prefix}_count"), expr(f"sum(value) AS {prefix}_sum"))
    )


def _in_range(sensor: str) -> str:
    low, high = SENSOR_RANGES[sensor]
    return f"({sensor} >= {low} AND {sensor} <= {high})"
