"""Distributed connected components for graphs with 64-bit integer node IDs.

Iterations alternate the two steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Large-star uses a salted join to redirect each edge to its root's smallest root.
Small-star merges each node's edges together with any other edges batched in the same task, so
most graphs converge in a few iterations. Each iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from rotorwatch.cluster import materialize
from rotorwatch.llm.batches import Columns, map_batches
from rotorwatch.operators.joins import salted_join

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges_df: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    `edges_df` has the same two columns; edges may be duplicated or point in either direction.
    Self-loops and null endpoints are ignored. A task holds about `links_at_once` edges in memory.
    """
    directed_df = edges_df.filter("node != root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    forest_df = _small_star(directed_df, links_at_once)
    while not _has_converged(forest_df):
        forest_df = _small_star(_large_star(forest_df), links_at_once)
    return forest_df


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx, dst_idx = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(src_idx):
        np.minimum.at(roots, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src_idx] != roots[dst_idx]
        src_idx = roots[src_idx[is_unmerged]]
        dst_idx = roots[dst_idx[is_unmerged]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Rebatch integer rows sorted by key (the first column) without splitting a key across batches.

    Each yielded array has shape (n_columns, n_rows).
    """
    pending, row_count = [], 0
    for batch in batches:
        pending.append(np.stack([column.to_numpy() for column in batch.columns]))
        row_count += len(batch)
        if row_count >= batch_size:
            columns = np.hstack(pending)
            splits = np.unique(
                np.searchsorted(columns[0], columns[0, batch_size::batch_size])
            )
            *complete_batches, remainder = np.hsplit(columns, splits[splits > 0])
            yield from complete_batches
            pending = [remainder]
            row_count = remainder.shape[1]
    if row_count:
        yield np.hstack(pending)


def _small_star(edges_df: DataFrame, links_at_once: int) -> DataFrame:
    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            compute_star_edges(*columns)
            for columns in rebatch_by_key(batches, links_at_once)
        )

    partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
    return materialize(map_batches(partitioned_df, merge_edges, EDGE_SCHEMA))


def _large_star(forest_df: DataFrame) -> DataFrame:
    parents_df = forest_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    joined_df = salted_join(forest_df, parents_df, "root", "left")
    return joined_df.select("node", coalesce("above", "root").alias("root"))


def _has_converged(forest_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = forest_df.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    is_unconverged = expr("count(*) > 1 AND any(has_root)").alias("unsettled")
    return (
        endpoints_df.groupBy("member").agg(is_unconverged).filter("unsettled").count()
        == 0
    )
