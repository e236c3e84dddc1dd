"""Queries that load incoming CSV files and replay stored readings as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs.files import load_csv_lines, replay_readings, republish
from rotorwatch.operators import csv_lines, replay
from rotorwatch.plans.staging import AS_OF
from rotorwatch.schema import READING_COLUMNS
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.inputs import read_input
from rotorwatch.sources.lake import Lake
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.ingest import Push, start_ingest


def labelled_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV lines into typed rows using each file's header."""
    return load_csv_lines(
        Warehouse.scratch(spark), read_input(spark, data_dir, "csv_lines")
    )


def csv_required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file for the required columns and report any that are missing."""
    return csv_lines.check_files(
        csv_lines.describe_files(read_input(spark, data_dir, "csv_lines"))
    )


def encode_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize lake readings as text events and publish them to an inbox for ingestion."""
    inbox = Inbox.scratch(spark)
    republish(read_input(spark, data_dir, "sensor_telemetry"), inbox)
    return inbox.backlog().select(*READING_COLUMNS)


def interleave_turbine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set without labels, in round-robin order across monitored turbines."""
    readings = read_input(spark, data_dir, "test_readings", as_stored=True)
    return replay.interleave_turbines(
        readings, read_input(spark, data_dir, "monitored_turbines")
    )


def cyclic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test set for two and a half cycles."""
    readings = read_input(spark, data_dir, "test_readings")
    return replay.cycle_readings(readings, events=readings.count() * 5 // 2)


def replay_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and ingest the monitored turbines' test rows, then return the lake table.

    This backfills a file without timestamps through the same ingestion path as live events.
    """
    warehouse = Warehouse.scratch(spark)
    inbox = Inbox.scratch(spark)
    monitored = read_input(spark, data_dir, "monitored_turbines")
    replay_readings(
        read_input(spark, data_dir, "test_readings"), inbox, monitored, start=AS_OF
    )
    start_ingest(warehouse, inbox.stream(), push=Push.OFF).finish()
    return Lake(warehouse).read()
