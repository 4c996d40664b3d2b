"""Exact top-k inner product search, using a pivot table to prune blocks and then vectors.

Candidates are assigned to the *cell* of their nearest pivot, sorted by distance to that pivot, and
split into blocks of bounded size. The range of distances to each pivot within a cell or block gives
an upper bound on the scores of all its vectors, extending the per-vector bound in
:mod:`voltfare.llm.pivots`.

Each query first searches the most promising block in its own cell to get an initial k-th best
score. It is then routed only to blocks whose upper bound reaches that score, and each block is
replicated only as often as its query load requires. Pruning is effective on clustered vectors and
weak on vectors spread evenly over many dimensions; the result is exact either way.
"""

from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from voltfare.functions.columns import alias_columns
from voltfare.llm.arrays import parent_indices
from voltfare.llm.pivots import (
    ROUNDING_TOLERANCE,
    Block,
    select_farthest_first_pivots,
    pivot_distances,
)
from voltfare.llm.rows import broadcast_if_small
from voltfare.llm.workers import prepare_workers
from voltfare.models.validation import sample
from voltfare.operators.ordering import number_rows
from voltfare.operators.skew import skew_left_join
from voltfare.runtime import materialize


@dataclass(frozen=True)
class PivotSearchConfig:
    """Pivot and partitioning settings. They do not affect the search results.

    Attributes:
        pivots: The number of pivots.
        pivot_sample: The number of candidates sampled for pivot selection.
        query_block, candidate_block: The maximum rows per task from each side, on average.
    """

    pivots: int = 32
    pivot_sample: int = 2_000
    query_block: int = 16_384
    candidate_block: int = 16_384


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_row: bool = True,
    layout: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Ties are broken by ascending id, with nulls last. Neither queries nor candidates are
    deduplicated, even if rows are identical or share an id. Rows whose vector is null or contains a
    null or non-finite component are dropped. Shorter vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.

    Args:
        queries, candidates: ``vec_id`` and ``embedding``. If both hold integers, scores are exact
            integers, and 64-bit overflow raises an error.
        k: The number of results per query.
        skip_own_row: Whether to exclude one candidate with the same id and vector as the query.
        layout: Pivot settings and block sizes.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    prepare_workers(candidates.sparkSession)
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    index = PivotIndex(_select_valid_vectors(candidates, element_type), layout)
    matches = index.search(
        _select_valid_vectors(queries, element_type), k + skip_own_row
    )

    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id")
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k + 1}"
    )
    if skip_own_row:
        rank = F.col("rank")
        self_rank = F.min(F.when(F.col("is_own"), rank)).over(
            Window.partitionBy("query")
        )
        without_self = ranked.withColumn("own_rank", self_rank).filter(
            "NOT rank <=> own_rank"
        )
        ranked = without_self.withColumn(
            "rank", F.expr("if(rank > own_rank, rank - 1, rank)")
        )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < inf).eqNullSafe(True)


class PivotIndex:
    """An index of candidates (``vec_id``, ``vector``), stored in blocks with pivot distances."""

    def __init__(self, candidates: DataFrame, layout: PivotSearchConfig) -> None:
        sampled = sample(candidates, ["vec_id"], layout.pivot_sample, seed=0).toArrow()
        self._pivots = select_farthest_first_pivots(
            _matrix(sampled["vector"]).astype(float), layout.pivots
        )
        self._layout, self._cells = layout, len(self._pivots)

        num_tasks = 2 * candidates.sparkSession.sparkContext.defaultParallelism
        block_size = min(layout.candidate_block, candidates.count() // num_tasks + 1)
        with_distances = self._measured(candidates)
        numbered = number_rows(
            with_distances, "place", [F.array_min("to_pivots")], by=["cell"]
        )
        block_id = F.expr(f"(place - 1) DIV {block_size} * {self._cells} + cell")
        self._rows = numbered.withColumn("block", block_id)
        row_ranges = self._rows.selectExpr(
            "*", "to_pivots low", "to_pivots high", "square top"
        )
        self.blocks = materialize(self._ranges(row_ranges, "cell", "block"))
        self._block_count = self.blocks.count()

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return a scored superset of each query row's top ``k``, keyed by a ``query`` id."""
        numbered = self._measured(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
        queries = materialize(numbered).withColumn("floor", F.lit(-inf))
        num_groups = max(ceil(queries.count() / self._layout.query_block), 1)
        priority = F.struct(-self._least_distance(), self._cap(), "block")
        own_cell_blocks = self._with_blocks(queries, num_groups).groupBy("query")
        initial_routes = materialize(
            own_cell_blocks.agg(F.max_by("block", priority).alias("block"))
        )
        initial_matches = materialize(self.search_blocks(queries, initial_routes, k))

        match_stats = initial_matches.groupBy("query").agg(
            *alias_columns(found=F.count("*"), kth=F.min("score"))
        )
        min_score = F.when(F.col("found") == k, F.col("kth").cast("double")).otherwise(
            -inf
        )
        queries = materialize(
            queries.join(match_stats, "query", "left").withColumn("floor", min_score)
        )
        query_cells = queries.withColumn(
            "cell", F.explode(F.lit(list(range(self._cells))))
        )
        cells = query_cells.join(F.broadcast(self._ranges(self.blocks, "cell")), "cell")
        can_reach_top_k = self._cap() >= F.col("floor")
        blocks = self._with_blocks(cells.filter(can_reach_top_k), num_groups).filter(
            can_reach_top_k
        )
        remaining_routes = blocks.select("query", "block").join(
            initial_routes, ["query", "block"], "anti"
        )
        return initial_matches.union(
            self.search_blocks(queries, materialize(remaining_routes), k)
        )

    def search_blocks(self, queries: DataFrame, routes: DataFrame, k: int) -> DataFrame:
        """Run a top-k search for each (``query``, ``block``) pair in ``routes``."""
        num_parts = F.ceil(F.count("*") / self._layout.query_block)
        block_loads = materialize(
            routes.groupBy("block").agg(
                *alias_columns(asked=F.count("*"), parts=num_parts)
            )
        )
        (num_tiles,) = block_loads.agg(F.sum("parts")).first()
        common_columns = ["block", "part", "vec_id", "vector", "to_pivots"]
        routed_queries = skew_left_join(routes, block_loads, ["block"], "asked").join(
            queries, "query"
        )
        routed_queries = routed_queries.withColumn(
            "part", F.pmod(F.xxhash64("query"), "parts")
        )
        candidates = self._rows.join(
            broadcast_if_small(block_loads, self._block_count), "block"
        )
        candidates = candidates.withColumn(
            "part", F.explode(F.expr("sequence(0, parts - 1)"))
        )
        combined = routed_queries.select(*common_columns, "query", "floor").unionByName(
            candidates.select(*common_columns), True
        )

        score_type = queries.schema["vector"].dataType.elementType.simpleString()
        schema = f"query long, query_id long, vec_id long, score {score_type}, is_own boolean"
        tiles = combined.repartition(num_tiles or 1, "block", "part").groupBy(
            "block", "part"
        )
        return tiles.applyInArrow(lambda tile: _search_tile(tile, k), schema)

    def _measured(self, df: DataFrame) -> DataFrame:
        pivots = self._pivots

        @F.arrow_udf("array<float>")
        def pivot_distances_udf(vectors: pa.Array) -> pa.Array:
            table = pivot_distances(_matrix(vectors, pivots.shape[1]), pivots)
            return pa.ListArray.from_arrays(
                np.arange(len(table) + 1) * len(pivots), table.ravel()
            )

        return df.withColumn("to_pivots", pivot_distances_udf("vector")).selectExpr(
            "*",
            "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS square",
            "int(array_position(to_pivots, array_min(to_pivots))) - 1 AS cell",
        )

    def _ranges(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate pivot distance ranges (``low``, ``high``) and max squared norm (``top``)."""
        range_exprs = (
            f"array({', '.join(f'{agg}({name}[{i}])' for i in range(self._cells))}) AS {name}"
            for agg, name in (("min", "low"), ("max", "high"))
        )
        return df.groupBy(*keys).agg(
            *map(F.expr, range_exprs), F.max("top").alias("top")
        )

    def _with_blocks(self, queries: DataFrame, num_groups: int) -> DataFrame:
        """Join queries to the ranges of their ``cell``'s blocks, salted into ``num_groups``."""
        ranges = self.blocks.withColumn(
            "group", F.explode(F.expr(f"sequence(0, {num_groups - 1})"))
        )
        salted_queries = queries.selectExpr(
            "query",
            "cell",
            "to_pivots",
            "square",
            "floor",
            f"pmod(hash(query), {num_groups}) AS group",
        )
        estimated_size = self._block_count * num_groups * self._cells
        return salted_queries.join(
            broadcast_if_small(ranges, estimated_size), ["cell", "group"]
        )

    def _least_distance(self) -> Column:
        """Return a lower bound on a query's distance to any vector in a cell or block."""
        pivot_ids = range(self._cells)
        gaps = (
            f"to_pivots[{i}] - high[{i}], low[{i}] - to_pivots[{i}]" for i in pivot_ids
        )
        tolerance = (
            f"{ROUNDING_TOLERANCE}D * greatest(array_max(to_pivots), array_max(high))"
        )
        return F.expr(
            f"greatest(nanvl(greatest({', '.join(gaps)}) - {tolerance}, 0D), 0D)"
        )

    def _cap(self) -> Column:
        """Return an upper bound on a query's score against any vector in a cell or block."""
        squared_norms = (F.col("square") + F.col("top")) * (1 + ROUNDING_TOLERANCE)
        return (squared_norms - self._least_distance() ** 2) / 2


def _select_valid_vectors(df: DataFrame, number: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{number}>").alias("vector")
    valid_df = df.filter(is_finite_vector(F.col("embedding")))
    return valid_df.select(F.col("vec_id").cast("bigint"), vector)


def _matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    is_query = tile["query"].is_valid().to_numpy()
    vectors = _matrix(tile["vector"])
    pivot_table = _matrix(tile["to_pivots"])
    queries, block = (
        Block(vectors[mask], pivot_table[mask]) for mask in (is_query, ~is_query)
    )
    if (
        vectors.dtype.kind == "i"
        and queries.squares.max() * block.squares.max() >= 2.0**126
    ):
        raise OverflowError("inner products of these vectors may not fit in 64 bits")

    indices, scores, _ = zip(
        *block.search(queries, k, tile["floor"].drop_null().to_numpy())
    )
    query_rows = np.flatnonzero(is_query)[parent_indices(list(map(len, indices)))]
    match_rows = np.flatnonzero(~is_query)[np.concatenate(indices)]
    id_codes = pc.rank(tile["vec_id"], tiebreaker="dense").to_numpy()
    is_self = id_codes[query_rows] == id_codes[match_rows]
    is_self[is_self] = (
        vectors[query_rows[is_self]] == vectors[match_rows[is_self]]
    ).all(axis=1)
    return pa.table(
        {
            "query": tile["query"].take(query_rows),
            "query_id": tile["vec_id"].take(query_rows),
            "vec_id": tile["vec_id"].take(match_rows),
            "score": np.concatenate(scores),
            "is_own": is_self,
        }
    )
