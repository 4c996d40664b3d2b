"""Histogram-based gradient boosting for large tables, aggregated by Spark over blocks of rows.

MLlib keeps several objects per row and visits all of them at each depth of each tree. Here rows are
deduplicated and stored with their counts in blocks of NumPy arrays. One Spark pass per depth sums
weights and residuals per feature bin, only for the lower-weight child of each split; its sibling is
derived by histogram subtraction. Histograms cover all drawn rows and the split search is exhaustive.
"""

import gc
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from math import ceil, log, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from voltfare.config import BoostingConfig
from voltfare.functions.numeric import TOLERANCE
from voltfare.models.bundles import bundle_features
from voltfare.runtime import get_shared_folder, ship_library

ROOT = 1

# Number of trees between residual checkpoints, which bounds recomputation after executor loss.
CHECKPOINT_TREES = 30

# Target number of distinct rows per task. Below this, task startup costs more than the aggregation.
PASS_ROWS = 600_000

# Fan-in of the tree reduction that merges per-task histograms.
SUMS_TOGETHER = 64

# Histogram cells per feature bundle in one pass, across all nodes (1 MiB).
BUNDLE_SUMS = 1 << 16


class Split(NamedTuple):
    """A split that sends rows left if their bin for ``feature`` is at most ``level``."""

    feature: int
    level: int


class Tree(NamedTuple):
    """A tree where node ``n`` has children ``2n`` and ``2n + 1``. Parents are listed first."""

    weight: float
    splits: dict[int, Split]
    values: dict[int, float]


class Block(NamedTuple):
    """Deduplicated rows with their total (``copies``) and per-tree sampled (``drawn``) counts."""

    number: int
    levels: Sequence[np.ndarray]
    residual: np.ndarray
    weight: np.ndarray
    copies: np.ndarray
    drawn: np.ndarray


class SparseHistograms(NamedTuple):
    """Histograms encoded for transfer. Only ``filled`` bins are stored, as deep nodes have few."""

    filled: np.ndarray
    weight: np.ndarray
    residual: np.ndarray


def fit_boosted_trees(
    binned_df: DataFrame, parts: int, widths: Sequence[int], boosting: BoostingConfig
) -> list[Tree]:
    """Fit each tree to the squared-error gradient of the preceding ensemble.

    Args:
        binned_df: ``label``, ``weight`` and then one column of bin indices per feature.
        parts: The number of blocks. Rows are hash-partitioned by value into blocks, each with its
            own random stream.
        widths: The number of bins per feature.
        boosting: The ensemble hyperparameters.
    """
    get_shared_folder(binned_df.sparkSession)
    blocks = _blocks(binned_df, parts)
    trees = []
    cached_rdds = deque()
    try:
        for tree_index in range(boosting.trees):
            last_tree = trees[-1] if trees else None
            blocks = blocks.map(
                partial(
                    _prepare_block_for_tree,
                    last=last_tree,
                    number=tree_index,
                    boosting=boosting,
                )
            )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_index and tree_index % CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            trees.append(_grow_tree(blocks, widths, tree_index, boosting))
            if len(cached_rdds) > 1:
                cached_rdds.popleft().unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _blocks(binned_df: DataFrame, parts: int) -> RDD:
    """Build the block RDD, balanced across cores so that each pass runs in one wave of tasks.

    Small inputs use fewer partitions, leaving the remaining cores free for concurrent fits.
    """
    spark = binned_df.sparkSession
    columns = binned_df.columns
    ship_library(spark)
    typed_df = binned_df.withColumns(
        {name: F.col(name).cast("int") for name in columns[2:]}
    )
    # Aggregate before repartitioning: grouping by floats reshuffles and would undo the partitioning.
    deduped_df = (
        typed_df.groupBy(*columns).count().repartition(parts, F.xxhash64(*columns))
    )
    sorted_df = deduped_df.sortWithinPartitions(F.xxhash64(*columns), *columns)
    numbered_df = sorted_df.withColumn("number", F.spark_partition_id())
    packed_df = numbered_df.mapInArrow(
        _pack_block, "number int, columns array<binary>, types array<string>"
    )
    num_cores = spark.sparkContext.defaultParallelism
    blocks = packed_df.repartitionById(num_cores, "number").rdd.map(_unpack_block)
    num_tasks = min(
        ceil(blocks.map(lambda block: len(block.copies)).sum() / PASS_ROWS), parts
    )
    if num_tasks >= num_cores:
        return blocks
    return blocks.keyBy(lambda block: block.number).partitionBy(num_tasks, int).values()


def _downcast(values: np.ndarray) -> np.ndarray:
    """Losslessly cast to the smallest unsigned integer dtype, or return ``values`` unchanged."""
    with np.errstate(invalid="ignore"):
        candidates = (
            values.astype(dtype) for dtype in (np.uint8, np.uint16, np.uint32)
        )
        return next(
            (array for array in candidates if np.array_equal(array, values)), values
        )


def _pack_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        *columns, block_ids = (
            _downcast(c.to_numpy()) for c in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            {
                "number": pa.array([int(block_ids[0])], pa.int32()),
                "columns": [[column.tobytes() for column in columns]],
                "types": [[column.dtype.str for column in columns]],
            }
        )


def _unpack_block(row: Row) -> Block:
    label, weight, *bins, counts = map(np.frombuffer, row.columns, row.types)
    return Block(row.number, bins, label.astype(float), weight, counts, counts)


def _node_bitmasks(
    block: Block, splits: Mapping[int, Split], counts: np.ndarray
) -> dict[int, np.ndarray]:
    """Return a bitmask per node of the rows that reach it and have positive ``counts``."""
    masks = {ROOT: np.packbits(counts > 0)}
    for node, (feature, threshold) in splits.items():
        right = masks[node] & np.packbits(block.levels[feature] > threshold)
        masks[2 * node], masks[2 * node + 1] = masks[node] ^ right, right
    return masks


def _node_indices(members: np.ndarray, rows: int) -> np.ndarray:
    """Return the index of the ``members`` bitmask containing each row, computed bit by bit."""
    mask_ids = np.arange(len(members))
    indices = np.zeros(rows, np.min_scalar_type(mask_ids[-1]))
    for bit in reversed(range((len(members) - 1).bit_length())):
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(members[mask_ids >> bit & 1 > 0]), count=rows
        )
    return indices


def _prepare_block_for_tree(
    block: Block, last: Tree | None, number: int, boosting: BoostingConfig
) -> Block:
    """Subtract the ``last`` tree's predictions from the residuals and resample the rows."""
    residual = block.residual
    if last is not None:
        leaves = [node for node in last.values if node not in last.splits]
        masks = _node_bitmasks(block, last.splits, block.copies)
        leaf_indices = _node_indices(
            np.array([masks[leaf] for leaf in leaves]), len(residual)
        )
        leaf_values = last.weight * np.array([last.values[leaf] for leaf in leaves])
        residual = residual - leaf_values.take(leaf_indices, mode="clip")
    rng = _make_rng(boosting.seed, number, block.number + 1)
    return block._replace(
        residual=residual, drawn=_sample_copies(block.copies, boosting.row_share, rng)
    )


def _sample_copies(
    counts: np.ndarray, share: float, rng: np.random.Generator
) -> np.ndarray:
    """Draw a binomial sample count per row, using a cheaper Bernoulli draw for unique rows."""
    sampled = (rng.random(len(counts)) < share).astype(counts.dtype)
    duplicate_indices = np.flatnonzero(counts > 1)
    sampled[duplicate_indices] = rng.binomial(counts.take(duplicate_indices), share)
    return sampled


def _make_rng(seed: int, tree: int, stream: int = 0) -> np.random.Generator:
    return np.random.default_rng([tree, stream, seed % 2**64])


@cache
def _freeze_gc() -> None:
    """Exclude imported modules from the garbage collection that runs after every task."""
    gc.collect()
    gc.freeze()


def _inside(
    block: Block, splits: Mapping[int, Split], wanted: list[int]
) -> tuple[np.ndarray, Sequence[np.ndarray], np.ndarray]:
    """Return node indices, feature bins and weight/residual stats for rows in ``wanted`` nodes."""
    columns, num_rows = [block.drawn, block.weight, block.residual, *block.levels], len(
        block.drawn
    )
    masks = _node_bitmasks(block, splits, block.drawn)
    wanted_masks = np.array([masks[node] for node in wanted])
    node_indices = _node_indices(wanted_masks, num_rows)
    # The root holds most rows, so summing zeros for the unsampled ones is cheaper than filtering.
    if wanted != [ROOT]:
        rows = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(wanted_masks), count=num_rows).view(bool)
        )
        # All indices are in range, and clipping is twice as fast as bounds checking.
        node_indices, *columns = (
            column.take(rows, mode="clip") for column in (node_indices, *columns)
        )
    sample_counts, weight, residual, *bins = columns
    # Pack weight and weighted residual into a complex number to accumulate both in one operation.
    stats = np.empty(len(node_indices), complex)
    weights = np.multiply(sample_counts, weight, dtype=float)
    stats.real, stats.imag = weights, weights * residual
    return node_indices, bins, stats


def _build_histograms(
    blocks: Iterable[Block],
    splits: Mapping[int, Split],
    wanted: list[int],
    widths: Sequence[int],
) -> Iterator[np.ndarray]:
    """Sum the sampled weight and weighted residual per ``wanted`` node, feature and bin."""
    _freeze_gc()
    bundles = bundle_features(widths, BUNDLE_SUMS // len(wanted))
    bundle_totals = [np.zeros(len(wanted) * bundle.size, complex) for bundle in bundles]
    for block in blocks:
        node_indices, bins, stats = _inside(block, splits, wanted)
        for bundle, totals in zip(bundles, bundle_totals, strict=True):
            cell_indices = (
                node_indices.astype(np.min_scalar_type(len(totals))) * bundle.size
            )
            cell_indices += bundle.combine(bins)
            np.add.at(totals, cell_indices.astype(np.intp), stats)
    feature_histograms = []
    for bundle, totals in zip(bundles, bundle_totals, strict=True):
        for width in bundle.widths:
            grid = totals.reshape(len(wanted), width, -1)
            feature_histograms.append(grid.sum(axis=2))
            totals = grid.sum(axis=1)
    histograms = np.hstack(feature_histograms)
    yield np.stack([histograms.real, histograms.imag], axis=1)


def _to_sparse(histograms: np.ndarray) -> SparseHistograms:
    weight = histograms[:, 0]
    residual = histograms[:, 1]
    nonzero = (weight != 0) | (residual != 0)
    return SparseHistograms(nonzero, _downcast(weight[nonzero]), residual[nonzero])


def _to_dense(histograms: SparseHistograms | np.ndarray) -> np.ndarray:
    if isinstance(histograms, np.ndarray):
        return histograms
    dense = np.zeros((2, histograms.filled.size))
    indices = np.flatnonzero(histograms.filled)
    dense[0][indices], dense[1][indices] = histograms.weight, histograms.residual
    return dense.reshape(2, *histograms.filled.shape).swapaxes(0, 1)


def _merge_histograms(
    first: SparseHistograms | np.ndarray, second: SparseHistograms | np.ndarray
) -> np.ndarray:
    return _to_dense(first) + _to_dense(second)


def _find_best_split(
    histogram: np.ndarray, widths: Sequence[int], features: np.ndarray
) -> tuple[Split, np.ndarray, np.ndarray] | None:
    """Return the highest-gain split on ``features`` with each side's sums, or None if no gain.

    Ties within floating-point tolerance go to the first candidate, so the result does not depend
    on summation order.
    """
    padded = np.zeros((2, len(widths), max(widths)))
    padded[:, np.arange(max(widths)) < np.array(widths)[:, None]] = histogram
    left = padded[:, features].cumsum(axis=2)
    right = left[:, :, -1:] - left
    is_valid = np.minimum(left[0], right[0]) > left[0, 0, -1] * TOLERANCE**1.5
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[1] / left[0] - right[1] / right[0]
        gains = np.where(is_valid, left[0] * right[0] * mean_diff**2, 0)
    if not (best_gain := gains.max()) > 0:
        return None
    index, threshold = divmod(
        int(np.argmax(gains >= best_gain * (1 - TOLERANCE))), max(widths)
    )
    return (
        Split(int(features[index]), threshold),
        left[:, index, threshold],
        right[:, index, threshold],
    )


def _grow_tree(
    blocks: RDD, widths: Sequence[int], number: int, boosting: BoostingConfig
) -> Tree:
    """Grow one tree depth-wise. The first tree fits the label; later ones, twice the residual."""
    tree = Tree(boosting.learning_rate if number else 1.0, {}, {})
    scale = 2 if number else 1
    rng = _make_rng(boosting.seed, number)
    max_features = ceil(boosting.feature_share * len(widths))
    reduce_depth = max(ceil(log(blocks.getNumPartitions(), SUMS_TOGETHER)), 1)

    def aggregate_histograms(nodes: list[int]) -> dict[int, np.ndarray]:
        build = partial(
            _build_histograms, splits=tree.splits, wanted=nodes, widths=widths
        )
        total = (
            blocks.mapPartitions(build)
            .map(_to_sparse)
            .treeReduce(_merge_histograms, reduce_depth)
        )
        return dict(zip(nodes, _to_dense(total), strict=True))

    histograms = aggregate_histograms([ROOT])
    weight, residual = histograms[ROOT][:, : widths[0]].sum(axis=1)
    tree.values[ROOT] = float(scale * residual / weight) if weight else 0.0
    for depth in range(1, boosting.depth + 1):
        smaller_children = []
        for node, histogram in sorted(histograms.items()):
            features = np.sort(rng.permutation(len(widths))[:max_features])
            if best_split := _find_best_split(histogram, widths, features):
                tree.splits[node], left, right = best_split
                for child, (weight, residual) in enumerate(
                    (left, right), start=2 * node
                ):
                    tree.values[child] = float(scale * residual / weight)
                smaller_children.append(2 * node + int(right[0] < left[0]))
        if depth == boosting.depth or not smaller_children:
            break
        computed = aggregate_histograms(smaller_children)
        histograms = computed | {
            n ^ 1: histograms[n // 2] - hist for n, hist in computed.items()
        }
    return tree
