"""Queries for turbine KPIs, trends and sensor data quality over the lake's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs.lake import validate_ranges, update_daily_kpis
from rotorwatch.operators import kpis, latest, quality, sketches, trends
from rotorwatch.sources.inputs import read_input
from rotorwatch.sources.warehouse import Warehouse


def turbine_operating_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's reading count, mean rotor speed, wind and power, and peak power."""
    return kpis.in_turbine_order(
        kpis.compute_turbine_kpis(_readings(spark, data_dir), *kpis.OPERATING_KPIS)
    )


def turbine_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute oil temperature, bearing temperature and vibration KPIs per turbine."""
    return kpis.in_turbine_order(
        kpis.compute_turbine_kpis(_readings(spark, data_dir), *kpis.HEALTH_KPIS)
    )


def daily_turbine_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI summary table by date and turbine, with a fleet total for each date."""
    return update_daily_kpis(Warehouse.scratch(spark), _readings(spark, data_dir))


def daily_energy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy yield, observed time and producing time per turbine."""
    return trends.compute_energy_yield(_readings(spark, data_dir))


def power_curve_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turbine and fleet output at the same wind speed to find underperforming turbines."""
    return kpis.power_curve_performance(_readings(spark, data_dir))


def rolling_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour health metrics per turbine reading to show developing faults."""
    return trends.compute_health_trend(_readings(spark, data_dir))


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 12 hours in each turbine's telemetry."""
    return trends.find_gaps(_readings(spark, data_dir))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of each turbine's latest reading."""
    return latest.latest_reading(_readings(spark, data_dir))


def sensor_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into valid and rejected rows, and list each missing or out-of-range value."""
    _, rejects = validate_ranges(Warehouse.scratch(spark), _readings(spark, data_dir))
    return quality.list_violations(rejects)


def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and out-of-range values per turbine and sensor to find faulty sensors."""
    return quality.profile_sensors(_readings(spark, data_dir))


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's drift from the training set to help decide when to retrain."""
    train_readings = read_input(spark, data_dir, "train_readings")
    return quality.measure_sensor_drift(train_readings, _readings(spark, data_dir))


def approx_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct turbines and readings, per day and overall."""
    return sketches.estimate_daily_overview(_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's daily percentiles to show its normal range without outliers."""
    return sketches.estimate_daily_quantiles(_readings(spark, data_dir))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sensor_telemetry")
