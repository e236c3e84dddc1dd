"""Cluster utilities for checkpointing, caching and parallelism."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Inputs with at least this many bytes per core have enough row groups to saturate the cluster.
REPARTITION_MAX_BYTES = 8 * 1024 * 1024
REPARTITION_MIN_BYTES = 512 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, set up on first use.

    Only a local session may fall back on a temporary folder; a cluster has to name one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="rotorwatch-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, to avoid recomputing an expensive result."""
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, "stage")
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def checkpoint_preserving_order(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def compute_task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the task count closest to one per core within the rows-per-task bounds (minimum 2)."""
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(target_tasks, math.ceil(row_count / max_rows), 2)


def repartition_for_parallelism(
    df: DataFrame, min_bytes: int = REPARTITION_MIN_BYTES
) -> DataFrame:
    """Repartition a medium-sized input across all cores before expensive per-row processing.

    Row groups are not splittable, so reading only a few files would leave most cores idle. Inputs
    under `min_bytes` are not worth the shuffle. Large inputs and inputs with at least one file
    per core already have enough parallelism.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = (
        min_bytes <= estimate_size_bytes(df) < num_cores * REPARTITION_MAX_BYTES
    )
    return (
        df.repartition(num_cores)
        if is_medium_sized and len(df.inputFiles()) < num_cores
        else df
    )


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    if len(actions) == 1:
        return (actions[0](),)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)
