"""Tests for outage detection, seasonal gap filling and its backtest, using synthetic readings."""

from datetime import timedelta
from math import cos, nan, pi

import pytest

from tests.odd_network import START, make_time_slot
from tests.support import assert_same_rows, collect_rows, write_tables
from tests.test_gaps import (
    HEADERS,
    filled,
    make_matrix_rows,
    write_single_district_tables,
)
from voltfare.operators import gap_reports
from voltfare.plans import outages
from voltfare.plans.network import Network

SLOTS_PER_DAY = 288


def daily_cycle_occupancy(number):
    """Return a slot's occupancy on a daily cycle from one charger at midnight to nine at noon."""
    return 5 - 4 * cos(2 * pi * number / SLOTS_PER_DAY)


@pytest.mark.parametrize("block_slots", [1, 4, 500])
def test_consecutive_missing_readings_form_one_outage(
    spark, tmp_path, scattered, block_slots
):
    cells = {n: [float(n), 1.0] for n in (3, 4, 15, 17)} | {
        9: [nan, 1.0],
        16: [-1.0, 1.0],
    }
    times = {n: START + timedelta(minutes=5 * n) for n in range(1, 21)}
    data_dir = write_tables(
        tmp_path,
        volume_matrix=make_matrix_rows(cells),
        matrix_headers=[HEADERS[0], HEADERS[2]],
        time_slots=[
            *(make_time_slot(*item) for item in times.items()),
            make_time_slot(30) | {"month": 13},
        ],
    )
    network = Network(spark, data_dir)
    tables = map(network.table, ["matrix_headers", "time_slots"])
    outages_df = gap_reports.find_outages(
        network.matrices(["volume"]), *tables, block_slots
    ).drop("measure")
    assert [
        tuple(row.values()) for row in collect_rows(outages_df, "grid_id", "first_slot")
    ] == [
        (1, 1, times[1], times[3], 2, None, 3.0, "late_start"),
        (1, 5, times[5], times[15], 10, 4.0, 15.0, "interruption"),
        (1, 16, times[16], times[17], 1, 15.0, 17.0, "interruption"),
        (1, 18, times[18], None, 3, 17.0, None, "ongoing"),
        (3, 1, times[1], None, 20, None, None, "never_reported"),
    ]


def test_seasonal_fill_recovers_peak_missed_by_linear_interpolation(
    spark, tmp_path, out_dir, scattered
):
    missing_slots = range(2 * SLOTS_PER_DAY + 10, 3 * SLOTS_PER_DAY - 10)
    occupancy = {
        n: daily_cycle_occupancy(n)
        for n in range(1, 4 * SLOTS_PER_DAY + 1)
        if n not in missing_slots
    }
    data_dir = write_single_district_tables(
        tmp_path, occupancy, slots=4 * SLOTS_PER_DAY
    )
    seasonal_df = outages.fill_panel_gaps(spark, data_dir, out_dir, seasonal=True)
    for row in collect_rows(seasonal_df):
        slot_idx = row["timestamp_idx"]
        assert row["occupancy"] == pytest.approx(
            daily_cycle_occupancy(slot_idx), abs=0.1 * (slot_idx in missing_slots)
        )
        assert row["occupancy_filled"] == (slot_idx in missing_slots)
        assert row["price"] == daily_cycle_occupancy(
            missing_slots[0] - 1 if slot_idx in missing_slots else slot_idx
        )

    linear_df = filled(spark, data_dir, ["occupancy"]).filter("occupancy_filled = 1")
    assert max(row["occupancy"] for row in collect_rows(linear_df)) < 1.2
    small_blocks_df = filled(
        spark, data_dir, ["occupancy"], block_slots=7, seasonal=True
    )
    assert_same_rows(small_blocks_df, seasonal_df.select(*small_blocks_df.columns))


def test_seasonal_fill_falls_back_to_linear_for_unobserved_hours(spark, tmp_path):
    data_dir = write_single_district_tables(tmp_path, {1: 1.0, 60: 60.0}, slots=60)
    filled_df = filled(spark, data_dir, ["occupancy"], seasonal=True)
    gap_rows = collect_rows(
        filled_df.filter("timestamp_idx BETWEEN 14 AND 47"), "timestamp_idx"
    )
    assert [row["occupancy"] for row in gap_rows] == pytest.approx(list(range(14, 48)))


def test_backtest_ranks_seasonal_fill_first_only_for_long_gaps(spark, tmp_path):
    data_dir = write_single_district_tables(
        tmp_path,
        {n: daily_cycle_occupancy(n) for n in range(10 * SLOTS_PER_DAY)},
        slots=10 * SLOTS_PER_DAY,
    )
    rows = collect_rows(
        outages.backtest_gap_filling(spark, data_dir, gap_slots=[1, 200, 200])
    )
    metrics = {(row["gap_slots"], row["method"]): row for row in rows}
    assert len(rows) == len(metrics) == 8
    assert metrics[1, "linear"]["mae_rank"] == metrics[200, "seasonal"]["mae_rank"] == 1
    assert metrics[200, "seasonal"]["mae"] < 0.01 < 0.1 < metrics[200, "linear"]["mae"]
    assert metrics[1, "idle"]["false_discount_share"] == pytest.approx(2 / 3, abs=0.01)
    assert metrics[1, "idle"]["readings"] == pytest.approx(
        10 * SLOTS_PER_DAY / 5, abs=1
    )


def test_backtest_rejects_zero_length_gaps(spark, odd_dir):
    with pytest.raises(ValueError, match="at least one slot"):
        outages.backtest_gap_filling(spark, odd_dir, gap_slots=[0])
