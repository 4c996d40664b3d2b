"""Tests for histogram-based boosting, with thresholds lowered to force the large-table path."""

import pickle
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_column, settings
from voltfare.config import BoostingConfig
from voltfare.models import boosting, levels, tree_growth
from voltfare.plans import modelling
from voltfare.plans.network import Network
from voltfare.sources.folder import Folder

FEATURES = ["a", "b", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    """Weighted training rows with many duplicates; the features only partly explain ``y``."""
    columns = [
        "id",
        "id % 20 AS a",
        "id DIV 20 % 7 AS b",
        "1D AS constant",
        "id % 3 + 0.5D AS w",
    ]
    return spark.range(2800).selectExpr(
        *columns, "sin(a) * sqrt(b + 2) + a / 7 + id % 3 AS y"
    )


def test_sampling_is_independent_of_input_order_and_parallelism(rows, monkeypatch):
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    config = BoostingConfig(trees=3, depth=3, feature_share=0.5, task_rows=500)

    def fit_predict(train_df, boosting_config):
        model = boosting.fit(train_df, FEATURES, "y", boosting_config)
        return collect_column(model.predict(rows), "prediction", "id")

    baseline = fit_predict(rows, config)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    assert fit_predict(
        rows.orderBy(F.hash("id")).repartition(5), config
    ) == pytest.approx(baseline)
    assert fit_predict(rows, replace(config, seed=1)) != pytest.approx(baseline)


def test_duplicate_rows_are_sampled_independently():
    counts = np.full(50, 10_000)
    block = tree_growth.Block(0, [], np.zeros(50), np.ones(50), counts, counts)
    sampled = tree_growth._prepare_block_for_tree(
        block, None, 0, BoostingConfig()
    ).drawn
    assert (
        sampled == pytest.approx(np.full(50, 8000), abs=200) and len(set(sampled)) > 10
    )


def test_blocks_are_independent_of_shuffle_partition_count(
    spark, rows, scattered, monkeypatch
):
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    config = BoostingConfig(trees=2, depth=2, task_rows=500)
    first_model = boosting.fit(rows, FEATURES, "y", config)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        second_model = boosting.fit(rows, FEATURES, "y", config)
    assert_same_rows(first_model.predict(rows), second_model.predict(rows))


def test_binomial_sampling_is_used_only_for_duplicate_rows():
    counts = np.tile([1, 5], 20_000)
    rng = Mock(wraps=np.random.default_rng(0))
    sampled = tree_growth._sample_copies(counts, 0.8, rng)
    assert list(rng.binomial.call_args.args[0]) == [5] * 20_000
    for count in (1, 5):
        assert sampled[counts == count].mean() == pytest.approx(0.8 * count, rel=0.02)
        assert sampled[counts == count].var() == pytest.approx(0.16 * count, rel=0.05)


def test_gc_is_frozen_once_per_worker(monkeypatch):
    monkeypatch.setattr(tree_growth, "gc", mock_gc := Mock())
    tree_growth._freeze_gc.cache_clear()
    for _ in range(3):
        list(tree_growth._build_histograms([], {}, [tree_growth.ROOT], [2]))
    assert mock_gc.freeze.call_count == 1


@pytest.mark.parametrize("most", [1, 512, 1 << 20])
def test_bundled_histograms_match_per_feature_histograms(monkeypatch, most):
    monkeypatch.setattr(tree_growth, "BUNDLE_SUMS", most)
    rng = np.random.default_rng(1)
    bin_counts = [2, 128, 300, 7, 2]
    columns = [
        tree_growth._downcast(rng.integers(num_bins, size=5000))
        for num_bins in bin_counts
    ]
    residual = rng.normal(size=5000)
    weight = rng.random(5000)
    sampled = rng.integers(3, size=5000)
    block = tree_growth.Block(0, columns, residual, weight, sampled, sampled)
    (histograms,) = tree_growth._build_histograms(
        [block], {1: tree_growth.Split(3, 2)}, [3, 2], bin_counts
    )
    for histogram, in_node in zip(
        histograms, (columns[3] > 2, columns[3] <= 2), strict=True
    ):
        for actual, values in zip(
            histogram, (sampled * weight, sampled * weight * residual), strict=True
        ):
            expected = [
                np.bincount(c, values * in_node, n) for c, n in zip(columns, bin_counts)
            ]
            assert actual == pytest.approx(np.hstack(expected))


def test_revenue_model_reads_training_data_from_columnar_files(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(boosting, "fit", fit_spy := Mock(wraps=boosting.fit))
    modelling.train_revenue_model(
        spark, odd_dir, trees=BoostingConfig(trees=1, depth=1)
    )
    assert fit_spy.call_args.args[0].inputFiles()


def test_hourly_revenue_reads_predictions_from_columnar_files(spark, odd_dir):
    sessions_df = Network(spark, odd_dir).session_table()
    config = BoostingConfig(trees=1, depth=1)
    scored_df, _, hourly_df = modelling.fit_and_save_revenue_model(
        sessions_df, Folder(spark), config
    )
    assert (
        scored_df.inputFiles()
        and sum(collect_column(hourly_df, "sessions")) == scored_df.count()
    )


@pytest.mark.parametrize("unit", [1, 0.3, 1000])
def test_sparse_histograms_are_compact_and_lossless(unit):
    rng, shape = np.random.default_rng(2), (16, 600)
    weight = unit * rng.integers(1, 500, shape) * (rng.random(shape) < 0.3)
    histograms = np.stack([weight, weight * rng.normal(size=shape)], axis=1)
    sparse = tree_growth._to_sparse(histograms)
    assert len(pickle.dumps(sparse)) < 0.4 * histograms.nbytes
    assert np.array_equal(
        tree_growth._merge_histograms(
            tree_growth._merge_histograms(sparse, sparse), sparse
        ),
        3 * histograms,
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_bitmask_leaf_assignment_matches_tree_traversal(depth):
    rng = np.random.default_rng(3)
    leaves = range(2**depth, 2 ** (depth + 1))
    columns = list(rng.integers(2, size=(9, 1001), dtype=np.uint8))
    ones = np.ones(1001)
    splits = {
        n: tree_growth.Split(n.bit_length() - 1, 0) for n in range(1, leaves.start)
    }
    bitmasks = tree_growth._node_bitmasks(
        tree_growth.Block(0, columns, *[ones] * 4), splits, ones
    )
    leaf_indices = tree_growth._node_indices(
        np.array([bitmasks[leaf] for leaf in leaves]), 1001
    )
    expected = np.ones(1001, int)
    for column in columns[:depth]:
        expected = 2 * expected + column
    assert [leaves[index] for index in leaf_indices] == list(expected)


@pytest.mark.parametrize(("pass_rows", "tasks"), [(1000, 1), (100, 2), (10, 3)])
def test_task_count_scales_with_rows_up_to_default_parallelism(
    rows, monkeypatch, pass_rows, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(tree_growth, "PASS_ROWS", pass_rows)
    binned_df = rows.selectExpr("double(a) AS label", "1 AS weight", "a", "b")
    partitions = tree_growth._blocks(binned_df, 6).glom().collect()
    assert [len(blocks) for blocks in partitions] == [6 // tasks] * tasks
    assert (
        sum(int(block.copies.sum()) for blocks in partitions for block in blocks)
        == 2800
    )


def test_model_is_independent_of_aggregation_task_count(rows, monkeypatch):
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    config = BoostingConfig(trees=2, depth=3, task_rows=500)
    single_task_model = boosting.fit(rows, FEATURES, "y", config, weight="w")
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    monkeypatch.setattr(tree_growth, "PASS_ROWS", 1)
    monkeypatch.setattr(tree_growth, "SUMS_TOGETHER", 2)
    multi_task_model = boosting.fit(rows, FEATURES, "y", config, weight="w")
    assert_same_rows(multi_task_model.predict(rows), single_task_model.predict(rows))
