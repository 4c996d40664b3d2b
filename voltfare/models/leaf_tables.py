"""Score tree ensembles using lookup tables of the leaves reachable at each feature bin.

Each tree's leaves are encoded left to right in a bitmask. A split that sends a row right clears
the bits of its left subtree, and the row's exit leaf is the lowest bit still set (QuickScorer;
Lucchese et al., 2015). This avoids tree traversal.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from voltfare.models.bundles import FeatureBundle, bundle_features
from voltfare.runtime import new_scratch_path, ship_library

MAX_LEAVES = 64

# Bin combinations per table and rows per lookup batch. Both are sized to fit in the CPU cache.
TABLE_ROWS = 256
ROW_BATCH_SIZE = 128


class LeafTables(NamedTuple):
    """Lookup tables for scoring a tree ensemble.

    ``in_reach`` holds a bitmask of reachable leaves per bundle, bin and tree. ``values`` holds the
    weighted prediction per tree and leaf.
    """

    bundles: list[FeatureBundle]
    in_reach: list[np.ndarray]
    values: np.ndarray

    def look_up(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return the prediction for each row, given one array of bin indices per feature.

        Sorting is much cheaper than scoring, so rows with identical bins are deduplicated first.
        """
        bundled_bins = np.array([bundle.combine(bins) for bundle in self.bundles])
        order = np.lexsort(bundled_bins)
        sorted_bins = bundled_bins.take(order, axis=1)
        is_first = np.ones(len(order), bool)
        is_first[1:] = (sorted_bins[:, 1:] != sorted_bins[:, :-1]).any(axis=0)
        predictions = np.empty(len(order))
        predictions[order] = self._sum_leaves(sorted_bins[:, is_first]).take(
            is_first.cumsum() - 1
        )
        return predictions

    def _sum_leaves(self, bundled_bins: np.ndarray) -> np.ndarray:
        tree_offsets = np.arange(len(self.values)) * MAX_LEAVES - 1
        predictions = np.empty(bundled_bins.shape[1])
        for start in range(0, len(predictions), ROW_BATCH_SIZE):
            batch = slice(start, start + ROW_BATCH_SIZE)
            masks = self.in_reach[0].take(bundled_bins[0][batch], axis=0)
            for table, bins in zip(self.in_reach[1:], bundled_bins[1:], strict=True):
                masks &= table.take(bins[batch], axis=0)
            masks ^= masks - 1
            leaf_indices = tree_offsets + np.bitwise_count(masks)
            predictions[batch] = self.values.take(leaf_indices, mode="clip").sum(axis=1)
        return predictions

    def prediction(self, spark: SparkSession, bin_cols: Sequence[str]) -> Column:
        """Return a column that applies :meth:`look_up` to ``bin_cols`` through an Arrow UDF."""
        ship_library(spark)

        @F.arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(self.look_up([column.to_numpy() for column in columns]))

        return predict(*(F.col(name).cast("int") for name in bin_cols))


def build_leaf_tables(
    spark: SparkSession, model: GBTRegressionModel, widths: Sequence[int]
) -> LeafTables | None:
    """Build tables for features with ``widths`` bins; return None if a tree has too many leaves."""
    path = new_scratch_path(spark)
    weights = model.treeWeights
    trees = defaultdict(dict)
    model.save(path)
    for row in spark.read.parquet(f"{path}/data").toArrow().to_pylist():
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
    if (num_leaves := max(map(len, trees.values())) // 2 + 1) > MAX_LEAVES:
        return None

    full_mask = (1 << num_leaves) - 1
    dtype = np.min_scalar_type(full_mask)
    leaf_masks = [np.full((width, len(trees)), full_mask, dtype) for width in widths]
    values = np.zeros((len(trees), MAX_LEAVES))

    def encode_subtree(tree_id: int, node_id: int, first_leaf: int) -> int:
        """Encode a subtree whose leaves start at ``first_leaf``; return the next leaf index."""
        node = trees[tree_id][node_id]
        if node["leftChild"] < 0:
            values[tree_id, first_leaf] = weights[tree_id] * node["prediction"]
            return first_leaf + 1
        next_leaf = encode_subtree(tree_id, node["leftChild"], first_leaf)
        split = node["split"]
        right_bins = slice(floor(split["leftCategoriesOrThreshold"][0]) + 1, None)
        left_mask = (1 << next_leaf) - (1 << first_leaf)
        leaf_masks[split["featureIndex"]][right_bins, tree_id] &= full_mask - left_mask
        return encode_subtree(tree_id, node["rightChild"], next_leaf)

    def cross_masks(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer[:, None] & inner).reshape(-1, len(trees))

    for tree_id in trees:
        encode_subtree(tree_id, 0, 0)
    bundles = bundle_features(widths, TABLE_ROWS)
    tables = [
        reduce(cross_masks, leaf_masks[start : start + len(sizes)])
        for start, sizes in bundles
    ]
    return LeafTables(bundles, tables, values)
