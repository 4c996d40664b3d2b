"""Test scalability properties of query plans that results on small data would not reveal."""

import re
from types import SimpleNamespace

import pytest

from tests.odd_network import START, session, make_time_slot
from tests.support import (
    assert_same_rows,
    collect_column,
    largest_partition_share,
    physical_plan,
    write_tables,
)
from voltfare import runtime
from voltfare.operators import district_reports, matrices, ordering, skew
from voltfare.plans import pricing, reports
from voltfare.plans.network import Network


@pytest.mark.parametrize("job", [reports.idle_cost_by_site, pricing.rule_tariffs])
def test_plans_avoid_cross_joins_and_python_udfs(spark, odd_dir, scattered, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", physical_plan(job(spark, odd_dir))
    )


def test_session_report_prunes_columns_and_parses_each_timestamp_once(spark, odd_dir):
    plan = physical_plan(reports.sessions_by_hour(spark, odd_dir))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(columns.split(",")) == 4
    assert plan.count("RLIKE") == 3


def test_sort_spreads_duplicate_keys_across_partitions(spark, scattered):
    df = spark.range(0, 40_000, 1, 16).selectExpr("if(id % 2 = 0, 7, id) AS time")
    assert (
        largest_partition_share(
            runtime.materialize(ordering.sort_chronologically(df, ["time"]))
        )
        < 0.25
    )


@pytest.mark.parametrize("salted_keys", [1, skew.SALTED_KEYS])
def test_skew_join_spreads_hot_and_null_keys_across_partitions(
    spark, scattered, monkeypatch, salted_keys
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(skew, "SALTED_KEYS", salted_keys)
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 50 END AS key"
    df = spark.range(0, 30_000, 1, 32).selectExpr(key_expr)
    counts_df = df.groupBy("key").count()
    joined_df = runtime.materialize(
        skew.skew_left_join(df, counts_df, ["key"], "count")
    )
    assert_same_rows(joined_df, df.join(counts_df, "key", "left"))
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("build", [Network.demand_panel, Network.panel_table])
def test_rolling_mean_spreads_single_district_across_partitions(
    spark, tmp_path, scattered, build
):
    rows = [
        {"sheet_id": 1, "timestamp_idx": n, "cells": [float(n)], "received_at": START}
        for n in range(60_000)
    ]
    data_dir = write_tables(
        tmp_path,
        occupancy_matrix=rows,
        price_matrix=[],
        duration_matrix=[],
        volume_matrix=rows,
        matrix_headers=[{"grid_id": 1, "sheet_id": 1, "cell_no": 1}],
        time_slots=[make_time_slot(0)],
        districts=[],
    )
    panel_df = runtime.materialize(build(Network(spark, data_dir)))
    assert largest_partition_share(panel_df) < 0.3
    means = collect_column(panel_df, "rolling_3h_volume", "timestamp_idx")
    assert means == [n - min(n, 35) / 2 for n in range(60_000)]


@pytest.mark.parametrize("limit", [0, runtime.BROADCAST_BYTES])
def test_rolling_volume_does_not_shuffle_unpivoted_rows(
    spark, odd_dir, scattered, monkeypatch, limit
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    panel_df = Network(spark, odd_dir).demand_panel()
    sorted_df = Network(spark, odd_dir).panel_table()
    post_unpivot_plan = re.match(r"(?s).*?Join", physical_plan(panel_df)).group()
    assert "Window" in post_unpivot_plan and "Exchange" not in post_unpivot_plan
    columns = ["grid_id", "timestamp_idx", "rolling_3h_volume"]
    assert_same_rows(panel_df.select(*columns), sorted_df.select(*columns))


def test_unpivot_spreads_single_sheet_across_partitions(spark, scattered, monkeypatch):
    sheets_df = spark.range(60_000).selectExpr(
        "1L AS sheet_id", "id AS timestamp_idx", "array(1D, 2D) AS volume"
    )
    headers_df = spark.range(1, 3).selectExpr(
        "1L AS sheet_id", "id AS grid_id", "int(id) AS cell_no"
    )
    expected_df = matrices.unpivot_sheets(sheets_df, headers_df)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    actual_df = runtime.materialize(matrices.unpivot_sheets(sheets_df, headers_df))
    assert_same_rows(actual_df, expected_df)
    assert largest_partition_share(actual_df) < 0.3


def test_congestion_spells_are_merged_across_day_boundaries(spark):
    panel_df = spark.range(1000).selectExpr(
        "1L AS grid_id",
        "TIMESTAMP_NTZ '2025-03-08 00:02:00' + id * INTERVAL 5 MINUTES AS timestamp",
        "int(id NOT IN (3, 10, 800, 863)) AS is_congested",
        *(
            f"1D AS {name}"
            for name in ("queue_length_proxy", "charger_util_rate", "price")
        ),
    )
    spells_df = district_reports.congestion_spells(panel_df)
    assert collect_column(spells_df, "slots", "spell_start") == [3, 6, 789, 62, 136]


def test_job_requires_only_tables_it_reads(spark, tmp_path):
    data_dir = write_tables(tmp_path, charging_sessions=[session()])
    assert collect_column(reports.sessions_by_hour(spark, data_dir), "sessions") == [1]


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(configured_spark).startswith(
        "hdfs:///shared/voltfare-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_cluster_session({}))
