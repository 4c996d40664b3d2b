import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, sample_dir
from voltfare.llm import components, jobs, simhash, trie_join


def make_clustered_fingerprints(count):
    """Generate chains of fingerprints a few bits apart, starting from all-zero, all-one and random values."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aBÉ \n\t ", max_size=30), min_size=1, max_size=6))
def test_fingerprints_match_bitwise_majority_of_shingle_hashes(texts):
    actual = (
        simhash.compute_fingerprints(pa.array(texts), simhash.SimHashConfig())
        .to_numpy()
        .view(np.uint64)
    )
    assert actual.tolist() == list(map(brute_force.fingerprint, texts))


@pytest.mark.parametrize(("budget", "head_budget"), [(0, 0), (4, 2), (4, 1), (9, 9)])
def test_trie_yields_each_pair_within_hamming_distance_once(budget, head_budget):
    keys = make_clustered_fingerprints(500)
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(keys.tolist()), 2)
        if (a ^ b).bit_count() <= budget and ((a ^ b) >> 32).bit_count() <= head_budget
    ]

    def find_pairs(*sorted_runs):
        chunks = trie_join.Trie(*sorted_runs).close_pairs(budget, head_budget)
        return sorted(
            tuple(sorted(pair)) for left, right in chunks for pair in zip(left, right)
        )

    assert find_pairs(keys) == expected
    assert find_pairs(keys[200:], keys[:200]) == [
        (i, j) for i, j in expected if i < 200 <= j
    ]


@pytest.mark.parametrize("distance", [3, 4])
def test_small_skewed_subtries_preserve_connectivity(spark, distance):
    keys = make_clustered_fingerprints(600).view(np.int64).tolist()
    edges_df = trie_join.find_spanning_edges(
        make_df(spark, "fingerprint long", zip(keys)), distance, 40
    )
    groups = brute_force.connected_components(keys, edges_df.collect())
    assert groups == brute_force.near_duplicate_clusters(
        dict(zip(keys, keys)), distance
    )


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(4).sample(range(-500, 500), 300)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], leaf) for leaf in nodes[101:280]),
        (7, 7),
    ]
    roots_df = components.smallest_reachable(
        make_df(spark, components.EDGES_SCHEMA, edges), task_links=40
    )
    expected = brute_force.connected_components([*nodes, 7], edges)
    assert sorted(roots_df.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_groups_edge_case_rows_and_retains_one_per_group(spark):
    long_text = generate_text(1, 30_000)
    other_text = generate_text(2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        long_text,
        other_text,
        other_text,
        generate_text(3),
        generate_text(3),
    ]
    ids = [*range(9), 21, 20, None, 30, 30, None, None]
    input_df = with_conflicting_columns(make_documents(spark, texts, ids))
    groups_df = simhash.near_duplicate_groups(input_df)
    assert collect_column(groups_df, "component_id", "doc_id", "component_id") == [
        *(0, 0, 0, 3, 4, 5, 6, 7, 8),
        *(20, 20, 30, 30, 20, None, None),
    ]
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.schema == input_df.schema
    assert collect_column(deduped_df, "doc_id", "doc_id") == [
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        20,
        30,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_sample_data_groups_match_brute_force(spark):
    documents = sample_rows("documents", "sf0.01")
    fingerprints = {
        row["doc_id"]: brute_force.fingerprint(row["text"]) for row in documents
    }
    groups = brute_force.near_duplicate_clusters(fingerprints, 4)
    assert len(set(groups.values())) < len(set(fingerprints.values())) < len(documents)
    rows = (
        jobs.near_duplicates(spark, sample_dir("sf0.01"))
        .drop("component_size")
        .collect()
    )
    assert sorted(rows) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in sorted(groups)
    ]
