"""Query setup helpers that stage input tables where the jobs expect them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.cluster import new_scratch_dir
from rotorwatch.functions.indicators import SERVING
from rotorwatch.jobs.scoring import Scorer
from rotorwatch.model.recipes import Recipe
from rotorwatch.model.registry import ModelRegistry
from rotorwatch.model.training import fit
from rotorwatch.operators.features import with_features
from rotorwatch.schema import INPUT_TABLES
from rotorwatch.sources.inbox import Inbox
from rotorwatch.sources.inputs import input_location, read_input
from rotorwatch.sources.lake import Lake, estimate_bucket_count
from rotorwatch.sources.online import OnlineStore
from rotorwatch.sources.warehouse import Warehouse
from rotorwatch.streaming.batching import OrderedBatches

# Fixed UTC timestamp used as the current time, so query results are reproducible.
AS_OF = datetime(2026, 6, 1)
# Target number of micro-batches per replay; more are used if they would exceed MAX_BATCH_EVENTS.
REPLAY_BATCHES = 3
MAX_BATCH_EVENTS = 100_000_000


def replay_input(
    spark: SparkSession, data_dir: str, table_name: str, order_by: Sequence[str]
) -> DataFrame:
    """Replay an input table as consecutive `order_by` ranges, regardless of its file layout."""
    target_batch_size = -(
        -read_input(spark, data_dir, table_name).count() // REPLAY_BATCHES
    )
    inbox = Inbox(spark, input_location(data_dir, table_name))
    queue_dir = new_scratch_dir(spark, "queue")
    batch_size = min(max(target_batch_size, 1), MAX_BATCH_EVENTS)
    return OrderedBatches(
        inbox, queue_dir, batch_size, INPUT_TABLES[table_name], order_by
    ).rows


def create_warehouse_with_lake(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load the telemetry from `data_dir` into its lake."""
    warehouse = Warehouse.scratch(spark)
    history = read_input(spark, data_dir, "sensor_telemetry")
    Lake(warehouse).create(buckets=estimate_bucket_count(history)).append(history)
    return warehouse


def create_warehouse_with_online_table(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and restore its online table from the export in `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    OnlineStore(warehouse).restore(read_input(spark, data_dir, "online_store"))
    return warehouse


def read_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the online table export and add the indicators, returning all 13 features."""
    return with_features(read_input(spark, data_dir, "online_store"))


def train_scorer(
    warehouse: Warehouse, data_dir: str, recipe: Recipe, formulas: str = SERVING
) -> Scorer:
    """Fit a model on the training set, save it to the warehouse and load it for scoring."""
    readings = read_input(warehouse.spark, data_dir, "train_readings")
    ModelRegistry(warehouse).save(fit(readings, recipe, formulas))
    return Scorer(warehouse)
