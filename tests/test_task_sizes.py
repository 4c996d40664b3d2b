"""Test that row-expanding steps scale partitions with row count and avoid shuffling their output."""

import re
from datetime import date

import pytest

from tests.odd_network import START, session, make_time_slot
from tests.support import (
    collect_column,
    largest_partition_share,
    physical_plan,
    count_shuffled_rows,
    write_tables,
)
from voltfare import runtime
from voltfare.config import GREEDY_BANDIT
from voltfare.operators import gaps, rolling
from voltfare.plans import backtests, congestion, modelling, outages, reports
from voltfare.plans.network import Network
from voltfare.sources.schemas import MEASURES
from voltfare.streaming import readings

DISTRICTS, SLOTS = 40, 300
PANEL_ROWS = DISTRICTS * SLOTS
NUM_TASKS = 20


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write one sheet of neighbouring districts with distinct readings; district 1 is congested."""
    grid_ids = range(1, DISTRICTS + 1)
    slots = range(1, SLOTS + 1)
    sheet_defaults = {"sheet_id": 1, "received_at": START}
    rows = [
        sheet_defaults
        | {"timestamp_idx": n, "cells": [d + n / SLOTS for d in grid_ids]}
        for n in slots
    ]
    district_defaults = {
        "la": 22.0,
        "area": 1.0,
        "cbd": 0,
        "dynamic_pricing": 0,
        "fast_count": 0,
    }
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        **{f"{measure}_matrix": rows for measure in MEASURES},
        matrix_headers=[{"grid_id": d, "sheet_id": 1, "cell_no": d} for d in grid_ids],
        time_slots=[make_time_slot(n) for n in slots],
        districts=[
            district_defaults | {"grid_id": d, "charger_count": d**3, "lon": d / 1e4}
            for d in grid_ids
        ],
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", PANEL_ROWS // NUM_TASKS)


def test_outage_detection_partitions_scale_with_panel_size(
    spark, wide_dir, small_tasks
):
    assert outages.list_outages(spark, wide_dir).rdd.getNumPartitions() == NUM_TASKS


def test_gap_fill_partitions_scale_with_panel_size(spark, wide_dir, small_tasks):
    network = Network(spark, wide_dir)
    headers_df = network.table("matrix_headers")
    time_slots_df = network.table("time_slots")
    filled_df = gaps.fill_gaps(
        network.matrices(["occupancy"]), headers_df, time_slots_df
    )
    assert filled_df.rdd.getNumPartitions() == NUM_TASKS


def test_drift_monitor_shuffles_daily_aggregates_instead_of_raw_values(spark, wide_dir):
    def run_monitor():
        assert modelling.monitor_demand_drift(
            spark, wide_dir, baseline_days=1
        ).collect()

    assert 0 < count_shuffled_rows(spark, run_monitor) < PANEL_ROWS / 2


def test_panel_sort_partitions_scale_with_row_count(spark, wide_dir, small_tasks):
    panel_df = runtime.materialize(Network(spark, wide_dir).panel_table())
    assert panel_df.rdd.getNumPartitions() == NUM_TASKS
    assert collect_column(panel_df, "grid_id") == collect_column(
        panel_df, "grid_id", "grid_id"
    )


def test_nearby_spare_capacity_shuffles_panel_once(spark, wide_dir):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: reports.nearby_spare_capacity(spark, wide_dir).collect()
    )
    assert 0 < shuffled_rows < 1.5 * PANEL_ROWS


def test_decisions_are_not_shuffled_once_per_scenario(spark):
    signal_df = spark.range(20_000).selectExpr(
        "1 AS episode",
        "id AS grid_id",
        *(
            f"1 AS {name}"
            for name in ("hour", "is_cbd", "has_dynamic_pricing", "total_chargers")
        ),
        *(f"0.5D AS {name}" for name in ("mean_predicted_util", "total_volume")),
        *(f"0D AS {name}" for name in ("congestion_prob", "discount_prob")),
    )
    scenarios = [backtests.Scenario(GREEDY_BANDIT, -n / 10) for n in range(6)]
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: backtests.run_backtest(signal_df, scenarios)
        )
        < 3 * 20_000
    )


def test_charger_shortfalls_shuffles_panel_once(spark, wide_dir):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: congestion.charger_shortfalls(spark, wide_dir).collect()
    )
    assert 0 < shuffled_rows < 1.5 * PANEL_ROWS


def test_repricing_partitions_scale_with_decision_count(spark, wide_dir, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 100)
    comparison_df = runtime.materialize(outages.reprice_filled_gaps(spark, wide_dir))
    assert comparison_df.rdd.getNumPartitions() >= comparison_df.count() / 100 > 10


def test_gap_fill_spreads_single_day_of_wide_sheet_across_partitions(
    spark, wide_dir, small_tasks
):
    network = Network(spark, wide_dir)
    headers_df = network.table("matrix_headers")
    time_slots_df = network.table("time_slots")
    filled_df = gaps.fill_gaps(
        network.matrices(["occupancy"]), headers_df, time_slots_df
    )
    assert largest_partition_share(runtime.materialize(filled_df)) < 0.3


def test_wide_rows_are_aligned_and_numbered_in_one_shuffle(spark, wide_dir):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: Network(spark, wide_dir).panel_table().toArrow()
    )
    assert 0 < shuffled_rows - PANEL_ROWS - len(MEASURES) * SLOTS < SLOTS / 2


def test_row_level_session_features_are_computed_after_last_shuffle(
    spark, odd_dir, scattered
):
    post_shuffle_plan, _, pre_shuffle_plan = physical_plan(
        Network(spark, odd_dir).session_table()
    ).partition("Exchange")
    assert (
        "session_duration_hr" in post_shuffle_plan
        and "session_duration_hr" not in pre_shuffle_plan
    )


def test_wide_row_alignment_partitions_scale_with_cell_count(
    spark, wide_dir, monkeypatch
):
    num_cells = PANEL_ROWS * len(MEASURES)
    network = Network(spark, wide_dir)
    monkeypatch.setattr(
        runtime, "TASK_ROWS", num_cells // rolling.CELLS_PER_ROW // NUM_TASKS
    )
    lookup_tables = network.table("time_slots"), network.table("matrix_headers")
    assert (
        rolling.align_by_day(network.matrices(), *lookup_tables).rdd.getNumPartitions()
        == NUM_TASKS
    )
