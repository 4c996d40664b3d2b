from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, run_sql, sample_dir
from voltfare.llm import jobs, jobs_sql, pivots, rows, search

INTEGER_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<long>"
DOUBLE_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def collect_matches(result):
    return Counter(tuple(row.values()) for row in collect_rows(result))


def test_top_k_matches_brute_force_with_small_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (900, 3)).tolist())
    )
    queries = vectors[::10]
    config = search.PivotSearchConfig(pivots=6, query_block=20, candidate_block=200)
    input_dfs = (
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, records)
        for records in (queries, vectors)
    )
    expected = brute_force.top_k_matches(queries, vectors, 7)
    assert collect_matches(search.top_k(*input_dfs, 7, layout=config)) == expected


def test_top_k_includes_duplicate_rows_and_duplicate_or_null_ids(spark):
    rng = np.random.default_rng(2)
    ids = rng.choice([None, *range(30)], 150).tolist()
    vectors = list(zip(ids, rng.integers(-9, 10, (150, 4)).tolist()))
    vectors += vectors[:40] + vectors[:1] * 100
    vectors_df = make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors)
    assert collect_matches(
        search.top_k(vectors_df, vectors_df, 5)
    ) == brute_force.top_k_matches(vectors, vectors, 5)


def test_pivots_prune_most_clustered_vectors_with_full_recall():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(50, 32)).repeat(80, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    distances = pivots.pivot_distances(
        vectors, pivots.select_farthest_first_pivots(vectors, 32)
    )
    block = pivots.Block(vectors, distances)
    queries = pivots.Block(vectors[::40], distances[::40])
    results = list(block.search(queries, 5, np.full(100, -np.inf)))
    expected = np.argsort(-queries.vectors @ vectors.T)[:, :5]
    assert [indices.tolist() for indices, _, _ in results] == expected.tolist()
    assert np.mean([num_scored for _, _, num_scored in results]) < 0.1 * len(vectors)


def test_query_routing_skips_most_blocks_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(0, 100, (20, 24)).repeat(150, axis=0) + rng.normal(
        0, 5, (3000, 24)
    )
    vectors = list(enumerate(points.astype(int).tolist()))
    routed_fractions = []
    original_search_blocks = search.PivotIndex.search_blocks

    def spy_search_blocks(index, queries, routes, k):
        routed_fractions.append(
            routes.count() / (queries.count() * index.blocks.count())
        )
        return original_search_blocks(index, queries, routes, k)

    monkeypatch.setattr(search.PivotIndex, "search_blocks", spy_search_blocks)
    input_dfs = (
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, records)
        for records in (vectors[::50], vectors)
    )
    result_df = search.top_k(
        *input_dfs, 5, layout=search.PivotSearchConfig(candidate_block=50)
    )
    assert collect_matches(result_df) == brute_force.top_k_matches(
        vectors[::50], vectors, 5
    )
    assert sum(routed_fractions) < 0.15


def test_top_k_handles_ragged_null_and_non_finite_vectors(spark):
    records = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [3.0]),
        (3, []),
        (4, [1.0, -2.0, 9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (None, [1.5, 1.5]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, DOUBLE_EMBEDDINGS_SCHEMA, records)
    )
    result_df = search.top_k(
        vectors_df.filter("vec_id = 1 OR vec_id > 4"), vectors_df, 9
    )
    expected_ranking = [
        (1, 1, 2, 3.0),
        (1, 2, None, 3.0),
        (1, 3, 1, 2.0),
        (1, 4, 3, 0.0),
        (1, 5, 4, -1.0),
    ]
    assert collect_matches(result_df) == Counter(2 * expected_ranking)


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])]
    vectors_df = make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, vectors)
    assert collect_matches(
        search.top_k(vectors_df, vectors_df, 1)
    ) == brute_force.top_k_matches(vectors, vectors, 1)


@pytest.mark.parametrize("sizes", [(0, 1), (1, 0)])
def test_empty_queries_or_candidates_return_no_rows(spark, sizes):
    input_dfs = (
        make_df(spark, INTEGER_EMBEDDINGS_SCHEMA, [(1, [1])] * size) for size in sizes
    )
    assert search.top_k(*input_dfs, 3, skip_own_row=False).isEmpty()


def test_sample_data_search_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    expected = run_sql(jobs_sql.NEAREST_EMBEDDINGS, data_dir)
    assert_same_rows(jobs.nearest_embeddings(spark, data_dir), expected)
