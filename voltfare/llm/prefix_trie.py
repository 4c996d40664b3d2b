"""Prefix trie over conversations, to find shared prefixes and the savings from reusing them.

A node is a distinct sequence of leading turns, identified by a 16-byte digest. Texts are read once
and never shuffled. The trie is not partitioned by subtree, because most conversations may start
with the same system prompt. Instead, every metric is decomposed into additive contributions:

* A *visit* is emitted for each node on a conversation's path. It adds one to the node's
  conversation count and adds the turn's length to its savings.
* A *claim* is emitted once per node, for the smallest conversation id. It counts the node as a
  child and possibly as a leaf, and subtracts the one copy of the turn that must still be processed.

Paths are hash-partitioned into shards of bounded size. Each shard maps its nodes to slots with a
minimal perfect hash, scatters visits and claims into flat arrays, and rolls each depth up into its
parents' slots. Summing these partial aggregates by digest produces the final trie.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.arrays import iter_equal_runs
from voltfare.llm.perfect_hash import PerfectHash
from voltfare.llm.workers import prepare_workers
from voltfare.operators.ordering import add_running_sums
from voltfare.operators.skew import skew_left_join
from voltfare.sources.folder import materialize_to_scratch

# Per-node metrics, and metrics that are summed over the node's subtree.
NODE_COUNT_COLUMNS = ("n_convs", "n_ends", "n_children")
SUBTREE_COUNT_COLUMNS = ("n_leaves", "saved_chars")
_COUNT_COLUMNS = (*NODE_COUNT_COLUMNS, *SUBTREE_COUNT_COLUMNS)
_SHARD_SCHEMA = "node binary, parent binary, depth long, conv_id long, " + ", ".join(
    f"{name} long" for name in _COUNT_COLUMNS
)

# A prefix hash consists of sums of 32-bit (depth, turn) hashes, so it can be computed in blocks.
_LANE_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")
_BEFORE_ALL = np.iinfo(np.int64).min
_AFTER_ALL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TrieLayout:
    """Partitioning settings. They do not affect the resulting trie.

    Attributes:
        shard_visits: The average number of visits per shard, at about 300 bytes each.
        stretch: The number of consecutive turns per depth bucket. Longer conversations are split
            across buckets.
    """

    shard_visits: int = 250_000
    stretch: int = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    Attributes:
        nodes: ``node`` and ``parent`` (digests; the root's parent is null), ``depth``, ``conv_id``
            (the smallest id with this prefix), ``parent_conv_id``, ``n_convs`` (conversations with
            this prefix), ``n_ends`` (conversations that end here), ``n_children``, ``n_leaves``
            (leaves in the subtree, including the node itself) and ``saved_chars``: the code points
            saved by processing each node of the subtree once instead of once per conversation.
        ends: Each ``conv_id`` with the ``node`` at which it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    layout: TrieLayout = TrieLayout(),
) -> PrefixTrie:
    """Build a prefix trie, merging conversations whose leading turns match on role and full text.

    A null role or text is treated as empty. Every row is a turn, including duplicates. Null turn
    numbers sort first, and ties are broken deterministically by content. Rows with a null
    ``conv_id`` form one conversation, and a node's ``conv_id`` is null only if no other
    conversation shares the node. Other columns are ignored. The root has no text and contains all
    conversations, so an input without conversations produces no nodes.

    Args:
        turns: ``conv_id`` and ``turn``, both integers, ``role`` and ``text``.
        conversations: Additional ``conv_id`` values. A conversation without turns ends at the root.
        layout: Shard sizing.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    visits = materialize_to_scratch(
        _build_node_visits(_number_turns(turns, conversations, layout), layout)
    )
    num_shards = max(
        ceil(visits.count() / layout.shard_visits),
        spark.sparkContext.defaultParallelism,
    )

    entries = _build_node_entries(visits).unionByName(
        _descendant_bucket_totals(visits, layout), allowMissingColumns=True
    )
    shard_id = F.pmod(
        F.xxhash64("conv_id", _depth_bucket(layout)), F.lit(num_shards)
    ).cast("int")
    sharded = entries.withColumn("shard", shard_id).repartitionById(num_shards, "shard")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            yield aggregate_shard_nodes(
                pa.concat_batches(shard_batches), layout.stretch
            )

    partials = sharded.mapInArrow(aggregate_partition, _SHARD_SCHEMA).groupBy(
        "node", "parent", "depth"
    )
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    nodes = materialize_to_scratch(
        partials.agg(F.min("conv_id").alias("conv_id"), *sums)
    )
    return PrefixTrie(
        _with_parent_ids(nodes), visits.filter("is_end").select("conv_id", "node")
    )


def aggregate_shard_nodes(entries: pa.RecordBatch, bucket_size: int) -> pa.RecordBatch:
    """Compute partial aggregates for every node referenced by one shard's entries.

    The rollup stops at the first depth of each bucket, because the bucket above receives those
    totals through a separate entry.
    """
    node_index = PerfectHash(entries["node"].unique())
    slots = node_index.slots(entries["node"])
    num_nodes = len(node_index)

    def scatter_reduce(
        name: str, reducer: np.ufunc = np.add, identity: int = 0
    ) -> np.ndarray:
        values = np.full(num_nodes, identity)
        reducer.at(
            values, slots, entries[name].cast(pa.int64()).fill_null(identity).to_numpy()
        )
        return values

    counts = {name: scatter_reduce(name) for name in _COUNT_COLUMNS}
    visit_rows = np.flatnonzero(entries["n_convs"].is_valid())
    row_by_slot = np.zeros(num_nodes, np.int64)
    row_by_slot[slots[visit_rows]] = visit_rows
    parents = entries["parent"].take(row_by_slot)
    depths = entries["depth"].to_numpy()[row_by_slot]

    child_slots = np.flatnonzero(depths % bucket_size)
    child_slots = child_slots[np.argsort(-(depths[child_slots] % bucket_size))]
    parent_slots = node_index.slots(parents.take(child_slots))
    np.add.at(counts["n_children"], parent_slots, scatter_reduce("claims")[child_slots])
    for _, level in iter_equal_runs(depths[child_slots] % bucket_size):
        for name in SUBTREE_COUNT_COLUMNS:
            np.add.at(
                counts[name], parent_slots[level], counts[name][child_slots[level]]
            )

    non_null_counts = np.bincount(slots, entries["conv_id"].is_valid(), num_nodes)
    min_conv_ids = pa.array(
        scatter_reduce("conv_id", np.minimum, _AFTER_ALL), mask=non_null_counts == 0
    )
    return pa.record_batch(
        {
            "node": node_index.keys,
            "parent": parents,
            "depth": depths,
            "conv_id": min_conv_ids,
            **counts,
        }
    )


def _depth_bucket(layout: TrieLayout) -> Column:
    return F.expr(f"depth DIV {layout.stretch}")


def _number_turns(
    turns: DataFrame, conversations: DataFrame | None, layout: TrieLayout
) -> DataFrame:
    """Compute each turn's ``depth``, ``chars`` and ``content`` digest, plus a depth-0 root row."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    conv_id = F.col("conv_id").cast("bigint")
    turn_columns = alias_columns(
        turn=F.col("turn").cast("bigint"),
        content=F.unhex(F.md5(F.concat(F.md5(role), text))),
        chars=F.length(text),
    )
    hashed_turns = materialize_to_scratch(turns.select(conv_id, *turn_columns))
    ids = hashed_turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id))

    ordering_columns = {
        "conversation": F.struct("conv_id"),
        "block": F.coalesce(F.expr(f"turn DIV {layout.stretch}"), F.lit(_BEFORE_ALL)),
        "rows": F.lit(1),
    }
    rows = hashed_turns.unionByName(
        ids.distinct(), allowMissingColumns=True
    ).withColumns(ordering_columns)
    return add_running_sums(
        rows, ["conversation"], "block", ["turn", "content"], ["rows"]
    ).selectExpr(
        "conversation",
        "rows_before AS depth",
        "rows_before = rows_total - 1 AS is_end",
        "coalesce(chars, 0) AS chars",
        "content",
    )


def _build_node_visits(numbered_turns: DataFrame, layout: TrieLayout) -> DataFrame:
    """Return one row per conversation and node on its path, with the node and parent digests."""
    hashes = {
        lane: F.shiftright(F.xxhash64(F.lit(lane), "depth", "content"), 32)
        for lane in _LANE_COLUMNS
    }
    hashed = materialize_to_scratch(numbered_turns).withColumns(
        {**hashes, "stretch": _depth_bucket(layout)}
    )
    prefix_sums = add_running_sums(
        hashed, ["conversation"], "stretch", ["depth"], _LANE_COLUMNS
    )

    def digest(sums: Iterator[Column]) -> Column:
        return F.unhex(
            F.md5(F.concat_ws(",", *(lane_sum.cast("string") for lane_sum in sums)))
        )

    digests = alias_columns(
        node=digest(F.col(f"{lane}_before") + F.col(lane) for lane in _LANE_COLUMNS),
        parent=F.when(
            F.col("depth") > 0,
            digest(F.col(f"{lane}_before") for lane in _LANE_COLUMNS),
        ),
    )
    return prefix_sums.select(
        "conversation.conv_id", "depth", "chars", "is_end", *digests
    )


def _build_node_entries(visits: DataFrame) -> DataFrame:
    """Return one entry per visit and per claim, with its contribution to the node's metrics."""
    visit_entries = visits.selectExpr(
        "conv_id",
        "depth",
        "node",
        "parent",
        "1 AS n_convs",
        "int(is_end) AS n_ends",
        "chars AS saved_chars",
    )
    claim_aggs = alias_columns(
        conv_id=F.min("conv_id"),
        claims=F.lit(1),
        n_leaves=F.every("is_end").cast("int"),
        saved_chars=-F.max("chars"),
    )
    claim_entries = visits.groupBy("node", "depth").agg(*claim_aggs)
    return visit_entries.unionByName(claim_entries, allowMissingColumns=True)


def _descendant_bucket_totals(visits: DataFrame, layout: TrieLayout) -> DataFrame:
    """For the last node of each bucket, sum its conversation's entries in all deeper buckets."""
    deep_entries = _build_node_entries(visits.filter(F.col("depth") >= layout.stretch))
    is_bucket_start = F.col("depth") % layout.stretch == 0
    bucket_aggs = alias_columns(
        depth=F.min("depth") - 1,
        node=F.max(F.when(is_bucket_start, F.col("parent"))),
        n_children=F.sum(F.when(is_bucket_start, F.col("claims"))),
        **{name: F.sum(name) for name in SUBTREE_COUNT_COLUMNS},
    )
    buckets = deep_entries.groupBy(
        "conv_id", _depth_bucket(layout).alias("stretch")
    ).agg(*bucket_aggs)
    deepest_first = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    running_totals = {
        name: F.sum(name).over(deepest_first) for name in SUBTREE_COUNT_COLUMNS
    }
    return buckets.withColumns(running_totals).drop("stretch")


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. It can differ from ``conv_id`` only if the parent is shared."""
    shared_nodes = nodes.filter("n_convs > 1 AND n_children > 0")
    parents = shared_nodes.selectExpr(
        "node AS parent", "conv_id AS shared_id", "n_children AS siblings"
    )
    return skew_left_join(nodes, parents, ["parent"], "siblings").selectExpr(
        "node",
        "parent",
        "depth",
        "conv_id",
        "if(depth > 0, coalesce(shared_id, conv_id), NULL) AS parent_conv_id",
        *_COUNT_COLUMNS,
    )
