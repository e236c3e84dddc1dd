"""Queries that ingest event and score streams into tables and report ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.cluster import run_in_parallel
from rotorwatch.operators import arrivals, kpis
from rotorwatch.plans.staging import replay_input, create_warehouse_with_lake
from rotorwatch.schema import READING_COLUMNS
from rotorwatch.sources.inputs import read_input, stream_input
from rotorwatch.sources.lake import Lake
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.quarantine import quarantine_table
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming import ingest, notifications, summaries
from rotorwatch.streaming.recovery import simulate_crash_recovery


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire sensor stream into an empty lake and return the lake table."""
    warehouse = Warehouse.scratch(spark)
    ingest.start_ingest(warehouse, _read_message_stream(spark, data_dir)).finish()
    return Lake(warehouse).read()


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's latest non-null feature values, updated from the stream."""
    warehouse = Warehouse.scratch(spark)
    ingest.start_online_features(
        warehouse, _read_message_stream(spark, data_dir)
    ).finish()
    return OnlineStore(warehouse).read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that fail to parse and return them with their invalid fields."""
    warehouse = Warehouse.scratch(spark)
    ingest.start_quarantine(warehouse, _read_message_stream(spark, data_dir)).finish()
    return quarantine_table(warehouse).read().drop(*READING_COLUMNS)


def ingest_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lake growth per turbine after ingestion recovers from one stop and one crash."""
    warehouse, messages = run_in_parallel(
        spark,
        lambda: create_warehouse_with_lake(spark, data_dir),
        lambda: replay_input(spark, data_dir, "sensor_stream", ["message_id"]),
    )
    return simulate_crash_recovery(warehouse, messages)


def stream_turbine_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's operating and health KPIs incrementally from the stream."""
    warehouse = Warehouse.scratch(spark)
    summaries.start_turbine_kpis(
        warehouse, _read_message_stream(spark, data_dir)
    ).finish()
    return summaries.turbine_kpi_table(warehouse).read()


def stream_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate thermal and vibration metrics per turbine and hour, including late events."""
    warehouse = Warehouse.scratch(spark)
    summaries.start_hourly_health(
        warehouse, _read_message_stream(spark, data_dir)
    ).finish()
    hourly_health = summaries.hourly_health_table(warehouse).read()
    return hourly_health.select("turbine_id", "hour_start", *kpis.HOURLY_KPIS)


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered readings in the sensor stream."""
    warehouse = Warehouse.scratch(spark)
    summaries.start_distinct_readings(
        warehouse, _read_message_stream(spark, data_dir)
    ).finish()
    return summaries.distinct_reading_table(warehouse).read().select(*READING_COLUMNS)


def stream_decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification whenever a turbine's decision changes in the score stream."""
    warehouse = Warehouse.scratch(spark)
    scores = replay_input(spark, data_dir, "class_scores", notifications.SCORE_ORDER)
    notifications.start_decision_changes(warehouse, scores).finish()
    return notifications.notification_table(warehouse).read()


def ingest_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events read and rows persisted per 50 consecutive messages, with a running total."""
    return arrivals.compute_batch_totals(read_input(spark, data_dir, "sensor_stream"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of out-of-order events per turbine."""
    return arrivals.summarize_late_events(read_input(spark, data_dir, "sensor_stream"))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "sensor_stream")
