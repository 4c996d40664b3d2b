import zlib
from collections import Counter, defaultdict

import numpy as np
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
from tests.support import assert_same_rows, collect_rows, sample_dir
from voltfare.llm import bin_packing, jobs, packing
from voltfare.llm.bin_packing import BinGroup

TOKENIZER_PATH = packing.SequenceConfig.tokenizer_path
hypothesis_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def expand_bins(plan):
    return [
        list(Counter(dict(contents)).elements())
        for count, contents in plan
        for _ in range(count)
    ]


def validate_and_count_sequences(rows, capacity):
    """Assert that sequence IDs and offsets are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def expected_pieces(ids, texts, length):
    return Counter(
        (
            doc_id,
            start // length,
            start,
            np.array([*tokens, 1][start:][:length], "<u4").tobytes(),
        )
        for doc_id, tokens in zip(ids, brute_force.token_ids(TOKENIZER_PATH, texts))
        for start in range(0, len(tokens) + 1, length)
    )


@hypothesis_settings
@given(st.lists(st.integers(3, 24), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining = bin_packing.reduce_dominated(Counter(lengths), 24)
    bins = expand_bins(fixed)
    remaining = list(Counter(remaining).elements())
    assert sorted(sum(bins, remaining)) == sorted(lengths) and all(
        sum(items) <= 24 for items in bins
    )
    assert len(bins) + brute_force.min_bin_count(
        remaining, 24
    ) == brute_force.min_bin_count(lengths, 24)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    histogram = {99: 7, 70: 2, 30: 2, 52: 3, 26: 3, 20: 8}
    fixed, remaining = bin_packing.reduce_dominated(histogram, 100)
    triple = ((52, 1), (26, 1), (20, 1))
    assert fixed == [
        BinGroup(7, ((99, 1),)),
        BinGroup(2, ((70, 1), (30, 1))),
        BinGroup(3, triple),
    ]
    assert remaining == {20: 5}


@hypothesis_settings
@given(st.lists(st.integers(1, 20), max_size=60))
def test_grouped_best_fit_matches_per_item_best_fit(lengths):
    bins = expand_bins(bin_packing.best_fit_decreasing(Counter(lengths), 20))
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert sorted(map(sum, bins)) == brute_force.best_fit_loads(lengths, 20)


def test_plan_stays_compact_for_a_trillion_pieces():
    histogram = {length: 10**11 // length for length in range(1, 4097)}
    plan = bin_packing.plan_bins(histogram, 4096)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(plan) <= 3 * 4096
        and sum(group.count for group in plan) < 1.0001 * total_tokens / 4096
    )


def test_chunks_and_packs_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1), generate_text(1)]
    ids = [*range(10), None, 11, 11]
    input_df = with_conflicting_columns(make_documents(spark, texts, ids))
    pieces_df = packing.tokenize_and_chunk(input_df, packing.SequenceConfig(length=64))
    rows = collect_rows(packing.pack(with_conflicting_columns(pieces_df), 64))
    actual = Counter(
        (row["doc_id"], row["piece"], row["start"], row["token_ids"]) for row in rows
    )
    assert actual == expected_pieces(ids, texts, 64)
    best_fit = brute_force.best_fit_loads([row["length"] for row in rows], 64)
    assert validate_and_count_sequences(rows, 64) <= len(best_fit)


def test_packing_is_independent_of_partitioning(spark, scattered):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 5, 1 + id * id % 47) AS length"
    )
    packed = packing.pack(pieces_df, 50).toArrow()
    validate_and_count_sequences(packed.to_pylist(), 50)
    assert_same_rows(packing.pack(pieces_df.repartition(3), 50), packed)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(make_df(spark, "length long", [(4,), (length,)]), 10)


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack(packing.tokenize_and_chunk(make_documents(spark, []))).isEmpty()


def test_sample_data_packs_with_minimal_padding(spark):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in sample_rows("documents", "sf0.01"))
    )
    rows = collect_rows(jobs.pack_sequences(spark, sample_dir("sf0.01")))
    actual = [
        (r["doc_id"], r["piece"], r["start"], 4 * r["length"], r["ids_crc32"])
        for r in rows
    ]
    pieces = expected_pieces(ids, texts, 4096)
    expected = [
        (*key, len(token_bytes), zlib.crc32(token_bytes))
        for *key, token_bytes in pieces
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        < 1.01 * sum(row["length"] for row in rows) / 4096
    )
