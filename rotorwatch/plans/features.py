"""Queries that compute, store and retrieve the 13 turbine features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs import features as jobs
from rotorwatch.operators import feature_view, features
from rotorwatch.plans.staging import (
    AS_OF,
    read_online_features,
    create_warehouse_with_online_table,
)
from rotorwatch.sources.inputs import input_location, read_input
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.warehouse import Warehouse


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five serving indicators to each lake reading."""
    return features.with_features(read_input(spark, data_dir, "sensor_telemetry"))


def feature_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each indicator's training-serving skew on the training set."""
    return features.measure_formula_skew(read_input(spark, data_dir, "train_readings"))


def feature_view_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of each feature view field in the offline and online tables."""
    offline = read_input(spark, data_dir, "feature_history", as_stored=True)
    online = read_input(spark, data_dir, "online_store", as_stored=True)
    return feature_view.check_feature_coverage(offline, online)


def offline_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline feature table from the test set, with hourly timestamps per turbine."""
    source = input_location(data_dir, "test_readings")
    return jobs.build_offline(Warehouse.scratch(spark), source).features


def offline_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the offline source's row count and time range, per turbine and overall."""
    return feature_view.summarize_offline_features(
        read_input(spark, data_dir, "feature_history")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its features as of the request time to avoid data leakage."""
    requests = read_input(spark, data_dir, "lookup_requests")
    return feature_view.point_in_time_join(
        requests, read_input(spark, data_dir, "feature_history")
    )


def latest_non_null_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the online table from each turbine's latest non-null feature values in the lake."""
    readings = read_input(spark, data_dir, "sensor_telemetry")
    return jobs.rebuild_online(Warehouse.scratch(spark), readings)


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested feature in the online table."""
    requests = read_input(spark, data_dir, "lookup_requests")
    return feature_view.lookup_online_features(
        requests, read_online_features(spark, data_dir)
    )


def online_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream's batches in arrival order and return the online table."""
    messages = read_input(spark, data_dir, "sensor_stream")
    return jobs.overwrite_online(
        create_warehouse_with_online_table(spark, data_dir), messages
    )


def materialize_online_features(
    spark: SparkSession, data_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Materialize each turbine's latest valid offline features and return the online table."""
    history = read_input(spark, data_dir, "feature_history")
    return jobs.materialize_online(
        create_warehouse_with_online_table(spark, data_dir), history, at
    )


def online_key_expiry(
    spark: SparkSession, data_dir: str, at: datetime = AS_OF
) -> DataFrame:
    """Return each online key's expiry time and delete expired keys from the table."""
    keys = OnlineStore(create_warehouse_with_online_table(spark, data_dir)).expire(at)
    return keys.withColumnRenamed("written_at", "event_time")


def online_store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each turbine's online row is missing or stale relative to the lake."""
    online = read_input(spark, data_dir, "online_store")
    return feature_view.check_freshness(
        online, read_input(spark, data_dir, "sensor_telemetry")
    )
