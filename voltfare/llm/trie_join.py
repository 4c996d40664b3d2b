"""Hamming-distance similarity join of 64-bit fingerprints, using a binary trie self-join.

The trie is traversed in node pairs. Once two prefixes differ in more bits than the distance limit,
the pair and all its descendant pairs are pruned. Spark traverses the top levels until every subtrie
is of bounded size, regardless of skew in the fingerprints. Each remaining pair of subtries is then
traversed to its leaves within a task.

Near the root, the full limit would prune almost nothing. By the pigeonhole principle, however, two
fingerprints within ``d`` bits differ in at most ``d // 2`` bits of their upper halves, or else in
fewer than ``d - d // 2`` bits of their lower halves. Two tries are therefore built, one with each
half first, and the tighter limit applies to their first 32 levels. Together they find every match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.components import EDGES_SCHEMA, UnionFind
from voltfare.llm.rows import broadcast_if_small
from voltfare.llm.workers import prepare_workers
from voltfare.runtime import materialize

SUBTRIE_KEYS = 32_768
_LEVELS_PER_ROUND = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie_keys: int = SUBTRIE_KEYS
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as all matching pairs.

    Each task reduces its pairs to one edge per fingerprint, so a dense cluster of near-duplicates
    is never written out pair by pair. ``fingerprints`` must hold distinct bigint ``fingerprint``
    values and is scanned several times.
    """
    prepare_workers(fingerprints.sparkSession)
    max_upper_distance = max_distance // 2
    keys = fingerprints.selectExpr(
        f"""stack(2, false, {max_upper_distance}, fingerprint,
                     true, {max_distance - max_upper_distance - 1},
                     shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32))
            AS (swapped, head_budget, key)"""
    )
    keys, pairs = _traverse_top_levels(keys, max_distance, max_subtrie_keys)
    subtries = keys.groupBy("node").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    for side in "ab":
        pairs = pairs.join(subtries.toDF(side, f"{side}_keys").hint("merge"), side)

    def traverse_subtries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for swapped, max_head_distance, *sides in zip(*batch.columns):
                runs = (
                    side.values.to_numpy().view(np.uint64)
                    for side in sides
                    if side.is_valid
                )
                trie = Trie(*runs)
                original_keys = (
                    (trie.keys << 32) | (trie.keys >> 32)
                    if swapped.as_py()
                    else trie.keys
                )
                union_find = UnionFind(original_keys.view(np.int64))
                for left, right in trie.close_pairs(
                    max_distance, max_head_distance.as_py()
                ):
                    union_find.join(left, right)
                yield union_find.stars()

    b_keys_expr = "if(a = b, NULL, b_keys) AS b_keys"
    subtrie_pairs = pairs.selectExpr(
        "a.swapped", "a.head_budget", "a_keys", b_keys_expr
    )
    return subtrie_pairs.mapInArrow(traverse_subtries, EDGES_SCHEMA)


class Trie:
    """Path-compressed binary tries over one or two sorted runs of distinct uint64 keys.

    Nodes are numbered in level order, roots first. A node covers the keys, starting at index
    ``first``, that match its ``prefix`` under the bitmask ``fixed``. Its children are ``child`` and
    ``child + 1``. A leaf has every bit of ``fixed`` set.
    """

    def __init__(self, *runs: np.ndarray) -> None:
        runs = sorted(runs, key=lambda run: run[0])
        self.keys = np.concatenate(runs)
        self.roots = len(runs)
        ends = np.cumsum([len(run) for run in runs])
        starts = ends - [len(run) for run in runs]
        levels = []
        num_nodes = 0
        while len(starts):
            suffix_mask = self.keys[starts] ^ self.keys[ends - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask > 0
            num_nodes = num_nodes + len(starts)
            levels.append(
                (starts, ~suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            starts = starts[is_internal]
            ends = ends[is_internal]
            splits = np.searchsorted(
                self.keys, self.keys[starts] | (suffix_mask[is_internal] >> 1), "right"
            )
            starts = np.stack([starts, splits], axis=1).ravel()
            ends = np.stack([splits, ends], axis=1).ravel()
        self.first, self.fixed, self.child = map(np.concatenate, zip(*levels))
        self.prefix = self.keys[self.first]

    def close_pairs(
        self, max_distance: int, max_head_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``keys`` of the pairs that differ in at most ``max_distance`` bits.

        At most ``max_head_distance`` of those bits may be in the upper half. With one run, pairs
        are found within it; with two, across them. The traversal is depth-first over batches of
        node pairs, so memory use does not grow with the number of pairs.
        """
        left_nodes = self.child[~self.fixed > 0] if self.roots == 1 else np.array([0])
        stack = [(left_nodes, left_nodes + 1)]
        while stack:
            a, b = stack.pop()
            mask_a, mask_b = self.fixed[a], self.fixed[b]
            common_mask = mask_a & mask_b
            diff_bits = (self.prefix[a] ^ self.prefix[b]) & common_mask
            is_candidate = np.bitwise_count(diff_bits) <= max_distance
            is_candidate &= np.bitwise_count(diff_bits >> 32) <= max_head_distance
            is_leaf_pair = ~common_mask == 0
            if len(matches := np.flatnonzero(is_candidate & is_leaf_pair)):
                yield self.first[a[matches]], self.first[b[matches]]
            to_expand = np.flatnonzero(is_candidate & ~is_leaf_pair)
            for start in range(0, len(to_expand), _PAIR_BATCH_SIZE):
                batch = to_expand[start : start + _PAIR_BATCH_SIZE]
                batch_a, batch_b = a[batch], b[batch]
                shallower = np.where(mask_a[batch] <= mask_b[batch], batch_a, batch_b)
                children = self.child[shallower]
                deeper = batch_a + batch_b - shallower
                stack.append(
                    (np.concatenate([children, children + 1]), np.tile(deeper, 2))
                )


def _node_struct(depth: int) -> Column:
    mask = F.lit(-(1 << 64 - depth) if depth else 0).cast("bigint")
    prefix = F.col("key").bitwiseAND(mask)
    return F.struct("swapped", "head_budget", *alias_columns(fixed=mask, prefix=prefix))


def _traverse_top_levels(
    keys: DataFrame, max_distance: int, max_subtrie_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys tagged with their subtrie ``node``, and candidate node pairs ``(a, b)``."""
    diff_bits = "((a.prefix ^ b.prefix) & a.fixed & b.fixed)"
    is_candidate = f"""a.prefix <= b.prefix AND bit_count({diff_bits}) <= {max_distance}
                AND bit_count(shiftrightunsigned({diff_bits}, 32)) <= a.head_budget"""
    depth, pairs = _LEVELS_PER_ROUND, None
    keys = keys.withColumn("node", _node_struct(depth))
    while True:
        frontier_keys = keys.filter(F.col("node") == _node_struct(depth))
        parent = _node_struct(depth - _LEVELS_PER_ROUND).alias("parent")
        nodes = materialize(frontier_keys.groupBy(parent, "node").count())
        if pairs is None:
            pairs = nodes.selectExpr("parent AS a", "parent AS b").distinct()
        for side in "ab":
            pairs = pairs.join(
                nodes.selectExpr(f"parent AS {side}", "node"), side, "left"
            )
            pairs = pairs.withColumn(side, F.coalesce("node", side)).drop("node")
        pairs = pairs.filter(is_candidate)

        oversized = nodes.filter(F.col("count") > max_subtrie_keys).selectExpr(
            "node", "true AS large"
        )
        if not (num_oversized := oversized.count()):
            return keys, pairs
        depth = depth + _LEVELS_PER_ROUND
        pairs = materialize(pairs)
        keys = keys.join(broadcast_if_small(oversized, num_oversized), "node", "left")
        keys = keys.withColumn(
            "node", F.coalesce(F.when(F.col("large"), _node_struct(depth)), "node")
        )
        keys = keys.drop("large")
