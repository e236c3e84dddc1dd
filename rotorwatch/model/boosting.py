"""Gradient boosting with one Spark aggregation per round, training multiple ensembles at once.

Executors cache the binned examples at one byte per feature. Each pass builds histograms of weights
and residuals by node, feature and bin, and only these fixed-size histograms reach the driver.

A tree needs one pass per level, so consecutive trees are pipelined, each one level behind the
previous one. A tree's final splits and leaves fit the residuals of all earlier trees; a split n
levels higher is chosen before the last n of those trees are complete. Loss, gain and leaf values
match MLlib's `GBTClassifier`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat, lit

from rotorwatch.cluster import run_in_parallel, get_checkpoint_dir
from rotorwatch.model.recipes import BoostedTrees
from rotorwatch.model.trees import (
    Tree,
    as_classifier,
    bin_features,
    predicted,
    route_to_nodes,
    create_empty_tree,
)

# Row blocks and histograms are sized to fit in the CPU cache.
BLOCK_ROWS = 65_536
MAX_HISTOGRAM_CELLS = 16_384
# Quantiles per feature in the summaries used to compute bin thresholds.
SUMMARY_POINTS = 1024
# Completed trees are added to the cached margins in batches. The checkpoint interval, which
# truncates the cache's lineage, is a multiple of that batch size.
TREES_PER_CACHE = 4
TREES_PER_CHECKPOINT = 15 * TREES_PER_CACHE
# Blocks are already bytes. A serialized cache would compress them and decompress on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Maximum number of input partitions' worth of blocks that one task processes in a pass.
PARTITIONS_PER_TASK = 4
# Above this many tasks, results are pre-aggregated on the executors.
MAX_DIRECT_RESULTS = 64

# Ensemble index, block seed, and the bins, signed weights and margins of the block's rows.
Block = tuple[int, tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]
# Evenly spaced quantiles of each feature, and the total weight of the summarised rows.
QuantileSummary = tuple[np.ndarray, float]
# Index of an in-progress tree, width of the level to split, and the tree's sampled features.
Level = tuple[int, int, np.ndarray]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_boosted_trees(
    examples: DataFrame,
    features: Column,
    targets: Sequence[Column],
    recipe: BoostedTrees,
) -> tuple[GBTClassificationModel, ...]:
    """Fit one binary classifier per target on the `features` array column.

    A target is a signed row weight: positive for class 1 and negative for class 0. Rows with a
    null target are ignored by that classifier. `examples` must have deterministic contents,
    partitioning and row order.
    """
    spark = examples.sparkSession
    get_checkpoint_dir(spark)
    batches = _to_matrix_batches(examples, features, targets)
    summaries = _combined(
        batches.mapPartitions(_summarize_batches), lambda *pair: _merge_summaries(pair)
    )
    thresholds = [
        _compute_bin_thresholds(summaries[i][0], recipe.bins)
        for i in range(len(targets))
    ]
    blocks = batches.mapPartitionsWithIndex(
        partial(_build_blocks, thresholds, recipe.seed % 2**64)
    )
    params = {
        "maxIter": recipe.rounds,
        "maxDepth": recipe.depth,
        "maxBins": recipe.bins,
        "stepSize": float(recipe.learning_rate),
        "subsamplingRate": float(recipe.row_sampling),
        "featureSubsetStrategy": str(float(recipe.feature_sampling)),
        "seed": recipe.seed,
    }
    fitted = zip(
        _grow_ensembles(_dealt(blocks), len(targets), len(thresholds[0]), recipe),
        thresholds,
    )
    return run_in_parallel(
        spark, *[partial(as_classifier, spark, *args, **params) for args in fitted]
    )


def _dealt(blocks: RDD) -> RDD:
    """Rebalance blocks across the cores, in a deterministic order grouped by ensemble.

    On every pass, each task has startup overhead and returns full histograms regardless of its
    row count, and cores without a task in the final wave sit idle.
    """
    n_partitions = blocks.getNumPartitions()
    n_cores = blocks.context.defaultParallelism
    if n_partitions <= n_cores:
        return blocks

    def partition_func(key: tuple[int, tuple[int, ...]]) -> int:
        ensemble, (_, partition_id, block_id) = key
        return (ensemble + block_id) * n_partitions + partition_id

    n_tasks = n_cores * math.ceil(n_partitions / (n_cores * PARTITIONS_PER_TASK))
    return (
        blocks.keyBy(itemgetter(0, 1))
        .repartitionAndSortWithinPartitions(n_tasks, partition_func)
        .values()
    )


def _grow_ensembles(
    blocks: RDD, n_ensembles: int, features: int, recipe: BoostedTrees
) -> list[list[Tree]]:
    ensembles = [
        [create_empty_tree(recipe.depth) for _ in range(recipe.rounds)]
        for _ in range(n_ensembles)
    ]
    caches, n_cached = [blocks.persist(CACHE_LEVEL)], 0
    try:
        for levels in _plan_passes(recipe, features):
            n_completed = levels[0][0]
            new_trees = [trees[n_cached:n_completed] for trees in ensembles]
            if n_completed - n_cached == TREES_PER_CACHE:
                updated_rdd = caches[-1].map(partial(_update_margins, new_trees))
                caches.append(updated_rdd.persist(CACHE_LEVEL))
                if n_completed % TREES_PER_CHECKPOINT == 0:
                    updated_rdd.checkpoint()
                n_cached, new_trees = n_completed, [[]] * n_ensembles
            active_trees = [
                [trees[tree_id] for tree_id, *_ in levels] for trees in ensembles
            ]
            compute_histograms = partial(
                _compute_level_histograms,
                active_trees,
                levels,
                recipe.bins,
                recipe.row_sampling,
            )
            current_rdd = caches[-1].map(partial(_update_margins, new_trees))
            histograms = _combined(
                current_rdd.mapPartitions(compute_histograms),
                partial(np.add, dtype=complex),
            )
            for (ensemble, level_idx), histogram in histograms.items():
                tree_id, _, sampled_features = levels[level_idx]
                step = recipe.learning_rate
                if not tree_id:
                    # The first tree fits the labels (half the residuals) without shrinkage.
                    histogram, step = histogram.real + 0.5j * histogram.imag, 1.0
                _split_level(
                    ensembles[ensemble][tree_id], histogram, sampled_features, step
                )
            if len(caches) > 1:
                caches.pop(0).unpersist()
    finally:
        for cache in caches:
            cache.unpersist()
    return ensembles


def _plan_passes(recipe: BoostedTrees, features: int) -> list[list[Level]]:
    """Return the levels to split per pass. The first tree's step is too large to pipeline it."""
    rng = np.random.default_rng(recipe.seed % 2**64)
    passes = {}
    for tree_id in range(recipe.rounds):
        sampled_features = rng.permutation(features)[
            : math.ceil(features * recipe.feature_sampling)
        ]
        first_pass = recipe.depth + tree_id - 1 if tree_id else 0
        for level in range(recipe.depth):
            passes.setdefault(first_pass + level, []).append(
                (tree_id, 2**level, np.sort(sampled_features))
            )
    return list(passes.values())


def _update_margins(new_trees: list[list[Tree]], block: Block) -> Block:
    ensemble, seed, bins, weights, margins = block
    for tree in new_trees[ensemble]:
        margins = margins + predicted(tree, bins).astype(np.float32)
    return ensemble, seed, bins, weights, margins


def _compute_level_histograms(
    active_trees: list[list[Tree]],
    levels: list[Level],
    n_bins: int,
    rate: float,
    blocks: Iterable[Block],
) -> Iterator[dict[tuple[int, int], np.ndarray]]:
    """Build a (feature, node, bin) histogram of the sampled rows for each ensemble and level.

    Weights are the real parts and weighted residuals the imaginary parts, so one scan sums both.
    Each scan builds a joint histogram for a group of levels, which is then rolled up per level.
    """
    # Reserve an extra node for out-of-bag rows.
    node_counts = [width + 1 for _, width, _ in levels]
    level_groups = _group_levels(node_counts, n_bins)
    histograms = {}
    for ensemble, ensemble_blocks in groupby(blocks, itemgetter(0)):
        joint_histograms = {}
        for _, seed, bins, weights, margins in ensemble_blocks:
            row_stats = np.abs(weights).astype(complex)
            cell_indices = np.empty(len(weights), np.intp)
            row_stats.imag = 2 * weights * (1 - np.tanh(np.sign(weights) * margins))
            for group in level_groups:
                shape = [*(node_counts[level_idx] for level_idx in group), n_bins]
                offsets = np.zeros(len(weights), np.min_scalar_type(math.prod(shape)))
                for level_idx, factor in zip(group, shape[1:]):
                    tree_id, width, _ = levels[level_idx]
                    oob_nodes = _out_of_bag_mask(
                        [*seed, tree_id], len(offsets), rate
                    ) * offsets.dtype.type(width)
                    offsets += np.maximum(
                        route_to_nodes(active_trees[ensemble][level_idx], bins, width),
                        oob_nodes,
                    )
                    offsets *= factor
                if group not in joint_histograms:
                    joint_histograms[group] = np.zeros([len(bins), *shape], complex)
                for column, histogram in zip(bins, joint_histograms[group]):
                    np.add.at(
                        histogram.reshape(-1),
                        np.add(offsets, column, out=cell_indices),
                        row_stats,
                    )
        for group, histogram in joint_histograms.items():
            for level_idx in group:
                histogram = histogram.reshape(
                    len(histogram), node_counts[level_idx], -1, n_bins
                )
                sampled_features = levels[level_idx][2]
                histograms[ensemble, level_idx] = histogram.sum(axis=2)[
                    sampled_features, :-1
                ].astype(np.complex64)
                histogram = histogram.sum(axis=1)
    yield histograms


def _group_levels(node_counts: list[int], n_bins: int) -> list[tuple[int, ...]]:
    """Bin-pack level indices into groups whose joint histograms stay small."""
    groups = []
    for level_idx in sorted(range(len(node_counts)), key=lambda i: -node_counts[i]):
        for group in groups:
            if (
                n_bins * math.prod(node_counts[i] for i in (*group, level_idx))
                <= MAX_HISTOGRAM_CELLS
            ):
                group.append(level_idx)
                break
        else:
            groups.append([level_idx])
    return list(map(tuple, groups))


def _out_of_bag_mask(seed: list[int], rows: int, rate: float) -> np.ndarray:
    draws = np.random.PCG64(seed).random_raw(rows // 4 + 1).view(np.uint16)
    return draws[:rows] > math.ceil(rate * 2**16) - 1


def _split_level(
    tree: Tree, histogram: np.ndarray, sampled_features: np.ndarray, step: float
) -> None:
    """Assign each node in a level the split that minimises squared error."""

    def mean_residual(stats: np.ndarray) -> np.ndarray:
        return stats.imag / np.maximum(stats.real, sys.float_info.min)

    _, width, n_bins = histogram.shape
    by_node = histogram.astype(complex).transpose(1, 0, 2)
    left = by_node.cumsum(axis=2)
    left, right = left.reshape(width, -1), (left[..., -1:] - left).reshape(width, -1)
    left_fraction = left.real / np.maximum(left.real + right.real, sys.float_info.min)
    gains = (
        left_fraction * right.real * (mean_residual(left) - mean_residual(right)) ** 2
    )
    best = gains.argmax(axis=1)
    left, right, gains = (
        candidates[np.arange(width), best] for candidates in (left, right, gains)
    )
    tolerance = 1e-12 * (left + right).imag * mean_residual(left + right)
    is_split = gains > tolerance
    level = slice(width, 2 * width)
    tree.features[level], tree.cuts[level] = (
        sampled_features[best // n_bins],
        best % n_bins,
    )
    tree.gains[level] = gains * is_split
    if 2 * width == len(tree.values):
        tree.values[::2] = step * mean_residual(np.where(is_split, left, left + right))
        tree.values[1::2] = step * mean_residual(right)


def _to_matrix_batches(
    examples: DataFrame, features: Column, targets: Sequence[Column]
) -> RDD:
    """Convert examples to (targets, features) matrix pairs with one column per example."""

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            payload = batch.column(0).flatten().to_numpy().tobytes()
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "data": [payload]})

    n_targets = len(targets)
    weights = array(*[coalesce(target.cast("double"), lit(0.0)) for target in targets])
    values_df = examples.select(concat(weights, features).alias("values"))
    serialized_df = values_df.mapInArrow(serialize_batches, "rows long, data binary")
    return serialized_df.rdd.map(
        lambda r: np.split(np.frombuffer(r.data).reshape(r.rows, -1).T, [n_targets])
    )


def _build_blocks(
    thresholds: list[list[np.ndarray]],
    seed: int,
    partition_id: int,
    batches: Iterable[list[np.ndarray]],
) -> Iterator[Block]:
    chunks = {}
    for ensemble, columns, weights in _split_by_ensemble(batches):
        chunk = bin_features(columns, thresholds[ensemble]), weights.astype(np.float32)
        chunks.setdefault(ensemble, []).append(chunk)
    for ensemble in sorted(chunks):
        bins, weights = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks.pop(ensemble))
        )
        # Shuffle the rows: consecutive updates to the same bin would stall on each other.
        order = np.random.default_rng([seed, partition_id]).permutation(len(weights))
        for block_idx, row_indices in enumerate(
            np.array_split(order, math.ceil(len(order) / BLOCK_ROWS))
        ):
            margins = np.zeros(len(row_indices), np.float32)
            yield ensemble, (seed, partition_id, block_idx + 1), bins.take(
                row_indices, 1
            ), weights[row_indices], margins


def _split_by_ensemble(
    batches: Iterable[list[np.ndarray]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for targets, columns in batches:
        for ensemble, weights in enumerate(targets):
            if weights.any():
                yield ensemble, columns.compress(weights != 0, 1), weights[weights != 0]


def _summarize_batches(
    batches: Iterable[list[np.ndarray]],
) -> Iterator[dict[int, QuantileSummary]]:
    by_ensemble = {}
    for ensemble, columns, weights in _split_by_ensemble(batches):
        by_ensemble.setdefault(ensemble, []).append(
            _build_quantile_summary(columns, np.abs(weights))
        )
    yield {
        ensemble: _merge_summaries(summaries)
        for ensemble, summaries in by_ensemble.items()
    }


def _build_quantile_summary(
    columns: np.ndarray, weights: np.ndarray
) -> QuantileSummary:
    ranks = (np.arange(SUMMARY_POINTS) + 0.5) / SUMMARY_POINTS * weights.sum()
    quantiles = [
        values[order[np.searchsorted(weights[order].cumsum(), ranks)]]
        for values, order in zip(columns, columns.argsort())
    ]
    return np.array(quantiles), weights.sum()


def _merge_summaries(summaries: Sequence[QuantileSummary]) -> QuantileSummary:
    quantiles, weights = zip(*summaries)
    return _build_quantile_summary(
        np.hstack(quantiles), np.repeat(weights, SUMMARY_POINTS) / SUMMARY_POINTS
    )


def _compute_bin_thresholds(
    feature_quantiles: np.ndarray, n_bins: int
) -> list[np.ndarray]:
    """Return equal-weight bin thresholds. Low-cardinality features get one bin per value."""

    def compute_thresholds(quantiles: np.ndarray) -> np.ndarray:
        values = np.unique(quantiles)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) <= n_bins:
            return midpoints
        edge_indices = np.searchsorted(
            values, quantiles[np.arange(1, n_bins) * len(quantiles) // n_bins]
        )
        return np.unique(midpoints.take(edge_indices, mode="clip"))

    return [compute_thresholds(quantiles) for quantiles in feature_quantiles]


def _combined(results: RDD, combine: Callable[[Any, Any], Any]) -> dict:
    """Merge the per-task dictionaries, applying `combine` to values with the same key."""

    def merge(left: dict, right: dict) -> dict:
        return (
            left
            | right
            | {key: combine(left[key], right[key]) for key in left.keys() & right}
        )

    if results.getNumPartitions() > MAX_DIRECT_RESULTS:
        return results.treeReduce(merge)
    return results.reduce(merge)
