"""Queries that create, verify, read and maintain the lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs.lake import merge_backlog, verify
from rotorwatch.operators.quality import profile_columns
from rotorwatch.plans.staging import create_warehouse_with_lake
from rotorwatch.sources.inputs import read_input, stream_input
from rotorwatch.sources.lake import Lake, estimate_bucket_count
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.ingest import Push, start_ingest


def lake_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lake table, run the initial load and profile column completeness."""
    warehouse = Warehouse.scratch(spark)
    history = read_input(spark, data_dir, "sensor_telemetry")
    Lake(warehouse).create(
        recreate=True, buckets=estimate_bucket_count(history)
    ).append(history)
    return profile_columns(Lake(warehouse).create().read())


def lake_verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's volume and time range, reconciled against its data files."""
    return verify(create_warehouse_with_lake(spark, data_dir)).summary


def lake_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full verification report after loading and ingesting, compacting after each."""
    warehouse = create_warehouse_with_lake(spark, data_dir)
    Lake(warehouse).compact()
    start_ingest(
        warehouse, stream_input(spark, data_dir, "sensor_stream"), push=Push.OFF
    ).finish()
    Lake(warehouse).compact()
    return verify(warehouse).report


def lake_snapshot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history, ingest the stream and report the lake's commits and current snapshot."""
    warehouse = create_warehouse_with_lake(spark, data_dir)
    start_ingest(
        warehouse, stream_input(spark, data_dir, "sensor_stream"), push=Push.OFF
    ).finish()
    return Lake(warehouse).status()


def monitored_turbine_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of the monitored turbines from the lake."""
    lake = Lake(create_warehouse_with_lake(spark, data_dir))
    return lake.read_turbines(read_input(spark, data_dir, "monitored_turbines"))


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake by date and turbine, returning deduplicated rows with occurrence counts."""
    return Lake(create_warehouse_with_lake(spark, data_dir)).compact()


def stream_backlog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream backlog into the lake and return the newly inserted readings."""
    backlog = read_input(spark, data_dir, "sensor_stream")
    return merge_backlog(create_warehouse_with_lake(spark, data_dir), backlog).readings
