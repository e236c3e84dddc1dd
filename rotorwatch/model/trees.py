"""Regression trees over binned features, with conversion to and from MLlib classifiers."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rotorwatch.cluster import new_scratch_dir

# Scoring several Arrow batches together amortises the per-tree overhead.
BATCHES_PER_BLOCK = 6

# Trees and thresholds of each classifier in use. MLlib only exposes them by saving the model.
_TREE_CACHE = WeakKeyDictionary()
_SAVED_TREES_SCHEMA = "treeID int, metadata string, weights double"
_SAVED_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree(NamedTuple):
    """A binary tree in level order. The root is node 1, and node n has children 2n and 2n + 1.

    A row goes right if its bin for the node's feature is above the cut. A node with zero gain
    does not split and routes all rows to the left. `values` holds the leaf predictions.
    """

    features: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    values: np.ndarray


def create_empty_tree(depth: int) -> Tree:
    """Allocate a zero-filled tree with `depth` levels of splits."""
    return Tree(*(np.zeros(2**depth, dtype) for dtype in (int, int, float, float)))


def bin_features(columns: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Map each feature value to its bin index: the number of thresholds below it."""
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    return np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, columns)], dtype
    )


def route_to_nodes(tree: Tree, bins: np.ndarray, width: int) -> np.ndarray:
    """Return each row's node index within the level that has `width` nodes.

    Vectorised byte comparisons at every node are faster than per-row node lookups.
    """
    index_type = np.min_scalar_type(width - 1).type
    features = tree.features.tolist()
    cuts = tree.cuts.tolist()
    gains = tree.gains.tolist()

    def traverse(node: int) -> np.ndarray:
        if node >= width:
            return np.full(bins.shape[1], index_type(node - width))
        if not gains[node]:
            return traverse(2 * node)
        goes_right = (bins[features[node]] > cuts[node]).view(np.uint8)
        if 2 * node >= width:
            return np.add(goes_right, index_type(2 * node - width), dtype=index_type)
        right = traverse(2 * node + 1)
        right *= goes_right
        return np.maximum(traverse(2 * node), right, out=right)

    return traverse(1)


def predicted(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    return tree.values.take(route_to_nodes(tree, bins, len(tree.values)))


def predict_per_tree(
    trees: Sequence[Tree], columns: np.ndarray, thresholds: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions, like `predicted` but for unbinned features.

    The trees share a small set of thresholds, so each row is compared with each threshold once.
    Rows are then routed through the trees as bitsets.
    """
    n_rows = columns.shape[1]
    empty_mask = np.packbits(np.zeros((1, n_rows), bool), axis=1)
    pairs = zip(np.ascontiguousarray(columns), thresholds)
    split_masks = [
        ~np.packbits(values <= bounds[:, None], axis=1) for values, bounds in pairs
    ]
    split_masks = np.vstack([empty_mask, *split_masks])
    feature_offsets = np.cumsum([1, *map(len, thresholds)])
    for tree in trees:
        split_indices = np.where(
            tree.gains, feature_offsets[tree.features] + tree.cuts, 0
        )
        node_masks = ~empty_mask
        leaf_indices = np.zeros(n_rows, np.min_scalar_type(len(tree.values) - 1))
        while (width := len(node_masks)) < len(tree.values):
            right_masks = node_masks & split_masks[split_indices[width : 2 * width]]
            leaf_indices += leaf_indices + np.unpackbits(
                np.bitwise_or.reduce(right_masks), count=n_rows
            )
            node_masks = np.hstack([node_masks ^ right_masks, right_masks]).reshape(
                2 * width, empty_mask.size
            )
        yield tree.values.take(leaf_indices)


def as_classifier(
    spark: SparkSession,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    **params: object,
) -> GBTClassificationModel:
    """Convert an additive tree ensemble to a model that MLlib can score with, explain and save.

    MLlib only accepts prebuilt trees in its saved format, so they are staged in shared storage.
    """

    def build_metadata(class_name: str, **extra: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uuid4().hex,
            "timestamp": 0,
        }
        settings = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps({**header, "sparkVersion": version, **settings, **extra})

    def create_df(records: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(
            sc.parallelize(records, 1), schema, verifySchema=False
        )

    sc = spark.sparkContext
    version = spark.version
    model_dir = new_scratch_dir(spark, "trees")
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    params = {"impurity": "variance", **params}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", paramMap=params, **sizes
    )
    tree_metadata = [
        (tree_id, build_metadata("regression.DecisionTreeRegressionModel"), 1.0)
        for tree_id in range(len(trees))
    ]
    nodes = [
        (n, node)
        for n, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    create_df([(model_metadata,)], "value string").write.text(f"{model_dir}/metadata")
    create_df(tree_metadata, _SAVED_TREES_SCHEMA).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    create_df(nodes, _SAVED_NODES_SCHEMA).write.parquet(f"{model_dir}/data")
    classifier = GBTClassificationModel.load(model_dir)
    _TREE_CACHE[classifier] = trees, thresholds
    return classifier


def staged_answers(
    spark: SparkSession,
    classifier: GBTClassificationModel,
    features: Column,
    cutoffs: list[int],
) -> Column:
    """Return the positive-class probability of a `features` array at each cutoff tree count."""
    if classifier not in _TREE_CACHE:
        _TREE_CACHE[classifier] = _read_trees(spark, classifier)
    trees, thresholds = _TREE_CACHE[classifier]

    @arrow_udf("array<double>")
    def predict_staged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        while block := list(islice(batches, BATCHES_PER_BLOCK)):
            values = pa.concat_arrays(block).flatten().to_numpy()
            columns = values.reshape(-1, len(thresholds)).T
            cumulative_margins = accumulate(
                predict_per_tree(trees, columns, thresholds)
            )
            margins = np.stack(
                [
                    margin
                    for n, margin in enumerate(cumulative_margins, 1)
                    if n in cutoffs
                ],
                axis=1,
            )
            offsets = np.arange(len(margins) + 1) * len(cutoffs)
            yield pa.ListArray.from_arrays(
                offsets, 1 / (1 + np.exp(-2 * margins.ravel()))
            )

    return predict_staged(features)


def _read_trees(
    spark: SparkSession, classifier: GBTClassificationModel
) -> tuple[list[Tree], list[np.ndarray]]:
    """Extract the weighted trees and per-feature split thresholds from an MLlib model."""
    model_dir = new_scratch_dir(spark, "trees")
    classifier.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID",
        *[
            f"nodeData.{name}"
            for name in ("id", "prediction", "leftChild", "rightChild")
        ],
        "nodeData.split.featureIndex",
        "get(nodeData.split.leftCategoriesOrThreshold, 0)",
    )
    nodes = {
        (tree_id, node_id): fields for tree_id, node_id, *fields in nodes_df.collect()
    }
    thresholds = [
        np.unique([node[-1] for node in nodes.values() if node[-2] == feature])
        for feature in range(classifier.numFeatures)
    ]

    def rebuild_tree(tree_id: int, weight: float) -> Tree:
        tree, stack = create_empty_tree(depth), [(1, 0)]
        while stack:
            node, node_id = stack.pop()
            value, left, right, feature, threshold = nodes[tree_id, node_id]
            if left < 0:
                leftmost_leaf = node << (depth + 1 - node.bit_length())
                tree.values[leftmost_leaf - 2**depth] = weight * value
            else:
                tree.features[node], tree.gains[node] = feature, 1
                tree.cuts[node] = thresholds[feature].searchsorted(threshold)
                stack += [(2 * node, left), (2 * node + 1, right)]
        return tree

    depth = classifier.getMaxDepth()
    return [
        rebuild_tree(*pair) for pair in enumerate(classifier.treeWeights)
    ], thresholds


def _serialize_nodes(
    tree: Tree, thresholds: Sequence[np.ndarray], node: int = 1, node_id: int = 0
) -> list[tuple]:
    """Serialize a subtree in preorder. Each node has a row count of 1, as its gain is a total."""
    width = len(tree.values)
    statistics = (0.0, [1.0, 0.0, 0.0], 1)
    if node >= width:
        return [
            (
                node_id,
                float(tree.values[node - width]),
                *statistics,
                -1.0,
                -1,
                -1,
                (-1, [], -1),
            )
        ]
    if not tree.gains[node]:
        return _serialize_nodes(tree, thresholds, 2 * node, node_id)
    left = _serialize_nodes(tree, thresholds, 2 * node, node_id + 1)
    right = _serialize_nodes(tree, thresholds, 2 * node + 1, node_id + 1 + len(left))
    feature = int(tree.features[node])
    split = (feature, [float(thresholds[feature][tree.cuts[node]])], -1)
    record = (
        node_id,
        0.0,
        *statistics,
        float(tree.gains[node]),
        left[0][0],
        right[0][0],
        split,
    )
    return [record, *left, *right]
