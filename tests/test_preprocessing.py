from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.odd_network import START, session, make_time_slot
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
    write_tables,
)
from voltfare.config import Assumptions
from voltfare.operators import matrices, rolling, sessions
from voltfare.plans import reports, reports_sql
from voltfare.plans.network import Network
from voltfare.runtime import create_small_df
from voltfare.sources import schemas


def validate_session_rows(spark, rows):
    return sessions.validate_sessions(
        create_small_df(spark, rows, schemas.RAW_SESSIONS)
    )


def read_in_file_order(out_dir, table):
    """Read a Parquet table into pandas, preserving part-file and row order."""
    part_files = sorted(Path(out_dir, f"{table}.parquet").glob("part-*"))
    return pd.concat(
        (pq.read_table(path).to_pandas() for path in part_files), ignore_index=True
    )


def test_verdict_reports_first_failed_validation_rule(spark):
    cases = [
        (session(stay=24, kwh_delivered=100.0), "ok"),
        (session(charging=2, stay=2, kwh_delivered=-1.0), "ok"),
        (session(kwh_delivered=float("nan"), connection_time="junk"), "missing_value"),
        (session(disconnect_time="junk", done_charging_time=None), "bad_time"),
        (session(done_charging_time=None), "bad_idle"),
        (session(charging=3, stay=2), "bad_idle"),
        (session(charging=-2, stay=-1), "negative_charging"),
        (session(charging=0, stay=0), "zero_length"),
        (session(stay=24.001, kwh_delivered=101.0), "over_24_hours"),
        (session(kwh_delivered=100.001), "over_100_kwh"),
    ]
    rows, verdicts = zip(*cases)
    assert collect_column(validate_session_rows(spark, rows), "verdict") == list(
        verdicts
    )


def test_station_counts_exclude_invalid_sessions_and_null_stations(spark):
    def session_at(hour, minute, **overrides):
        return session(datetime(2025, 3, 4, hour, minute), **overrides)

    rows = [
        session_at(10, 0),
        session_at(10, 59),
        session_at(11, 0),
        session_at(11, 5, stay=30),
        session_at(12, 0, station_id=None),
    ]
    sessions_df = sessions.session_table(
        sessions.get_accepted_sessions(validate_session_rows(spark, rows))
    )
    counts = [
        (row["queue_length_proxy"], row["is_congested"], row["daily_sessions"])
        for row in collect_rows(sessions_df, "connection_time")
    ]
    assert counts == [(2, 1, 3), (2, 1, 3), (1, 0, 3), (None, 0, None)]


def test_features_of_short_zero_energy_session(spark):
    valid_df = sessions.get_accepted_sessions(
        validate_session_rows(spark, [session(charging=0, stay=0.1, kwh_delivered=0.0)])
    )
    (row,) = collect_rows(sessions.session_table(valid_df, Assumptions(base_tariff=20)))
    assert (row["revenue_per_kwh"], row["energy_cost_per_kwh"]) == (None, 20)
    assert row["price_sensitivity"] == 5
    assert row["idle_opportunity_cost"] == pytest.approx(0.1 * 9 / 5.92 * 20)


def test_panel_rows_come_from_occupancy_and_thresholds_are_exclusive(spark, tmp_path):
    def make_matrix(cells_by_slot):
        return [
            {
                "sheet_id": 1,
                "timestamp_idx": slot_idx,
                "cells": [cell],
                "received_at": START,
            }
            for slot_idx, cell in cells_by_slot.items()
        ]

    data_dir = write_tables(
        tmp_path,
        occupancy_matrix=make_matrix({1: 3.0, 2: 8.0, 3: 11.0, 4: None}),
        price_matrix=make_matrix({1: 1.2, 9: 1.0}),
        duration_matrix=make_matrix({1: 2.0}),
        volume_matrix=make_matrix({1: 30.0, 3: 10.0}),
        matrix_headers=[{"grid_id": 7, "sheet_id": 1, "cell_no": 1}],
        time_slots=[make_time_slot(slot_idx) for slot_idx in (1, 2, 3)],
        districts=[{"grid_id": 7, "charger_count": 10, "area": 0.0}],
    )
    rows = collect_rows(Network(spark, data_dir).panel_table(), "timestamp_idx")
    assert [row["pricing_zone"] for row in rows] == [
        "standard",
        "standard",
        "surge",
        "discount",
    ]
    assert [row["rolling_3h_volume"] for row in rows] == [30, 30, 20, 20]
    assert [row["queue_length_proxy"] for row in rows] == [2, 0, 0, 0]
    assert [row["actual_vs_baseline"] for row in rows] == [
        pytest.approx(1260),
        None,
        None,
        None,
    ]
    assert (rows[3]["timestamp"], rows[3]["hour"], rows[3]["is_weekend"]) == (
        None,
        None,
        0,
    )


@pytest.mark.parametrize("block_rows", [36, 50, 8192])
def test_rolling_volume_is_independent_of_block_size(
    spark, odd_dir, scattered, block_rows
):
    network = Network(spark, odd_dir)
    wide_df = matrices.align_measures(network.matrices(["occupancy", "volume"]))
    sheets_df = matrices.attach_time(wide_df, network.table("time_slots"))
    headers_df = network.table("matrix_headers")
    result_df = rolling.unpivot_with_rolling_volume(
        sheets_df, network.slots(), headers_df, 36, block_rows
    )

    result_pdf = (
        result_df.toArrow()
        .to_pandas()
        .sort_values(["grid_id", "timestamp", "timestamp_idx"])
    )
    expected = result_pdf.groupby("grid_id")["volume"].rolling(36, min_periods=1).mean()
    assert len(result_pdf) == matrices.unpivot_sheets(sheets_df, headers_df).count()
    assert list(result_pdf["rolling_3h_volume"]) == pytest.approx(
        list(expected), nan_ok=True
    )


def test_published_reports_match_reports_from_raw_tables(spark, odd_dir, out_dir):
    manifest_df = reports.publish_reports(spark, odd_dir, out_dir)
    assert_same_rows(reports.publish_reports(spark, out_dir, out_dir), manifest_df)
    assert manifest_df.count() == 20
    for row in collect_rows(manifest_df):
        expected = run_sql(getattr(reports_sql, row["report"].upper()), odd_dir)
        assert_same_rows(run_sql(f"FROM {row['report']}", out_dir), expected)
        assert row["report_rows"] == expected.num_rows
        assert row["source_rows"] == len(read_in_file_order(out_dir, row["dataset"]))
