"""Gap filling must match a sequential reference implementation over each district's history."""

import random
import re
from datetime import timedelta
from math import inf, isfinite, nan

import pyarrow as pa
import pytest

from tests.odd_network import START, make_time_slot
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    physical_plan,
    collect_rows,
    write_tables,
)
from voltfare.config import GREEDY_BANDIT, Assumptions
from voltfare.operators import gaps
from voltfare.plans import outages, pricing
from voltfare.plans.network import Network
from voltfare.runtime import materialize
from voltfare.sources.schemas import MEASURES

HEADERS = [
    {"grid_id": 1, "sheet_id": 1, "cell_no": 1},
    {"grid_id": 2, "sheet_id": 1, "cell_no": 2},
    {"grid_id": 3, "sheet_id": 2, "cell_no": 1},
]


def make_matrix_rows(cells_by_slot):
    return [
        {"sheet_id": 1, "timestamp_idx": slot_idx, "cells": cells, "received_at": START}
        for slot_idx, cells in cells_by_slot.items()
    ]


def filled(spark, data_dir, measures=MEASURES, **options):
    network = Network(spark, data_dir)
    tables = map(network.table, ["matrix_headers", "time_slots"])
    return gaps.fill_gaps(network.matrices(measures), *tables, **options)


def reference_gap_fill(readings, forward_fill):
    """Yield ``(value, filled_flag)`` for each ``(time, value)`` reading, given in time order."""
    valid_readings = [
        (n, t, v) for n, (t, v) in enumerate(readings) if v is not None and 0 <= v < inf
    ]
    for idx, (time, value) in enumerate(readings):
        prev_valid = [(t, v) for n, t, v in valid_readings if n < idx][-1:]
        next_valid = [(t, v) for n, t, v in valid_readings if n > idx][:1]
        if value is not None and isfinite(value) and value >= 0:
            yield value, 0
        elif prev_valid and forward_fill:
            yield prev_valid[0][1], 1
        elif prev_valid and next_valid:
            (t0, v0), (t1, v1) = *prev_valid, *next_valid
            yield v0 if t0 == t1 else v0 + (v1 - v0) * ((time - t0) / (t1 - t0)), 1
        else:
            yield None, 0


@pytest.mark.parametrize("block_slots", [1, 7, 500])
def test_gap_fill_across_blocks_matches_reference(
    spark, tmp_path, scattered, block_slots
):
    rng = random.Random(4)
    times = {
        n: START + timedelta(minutes=rng.randrange(0, 3000, 20)) for n in range(200)
    }
    sorted_slots = sorted(times, key=lambda slot_idx: (times[slot_idx], slot_idx))
    outage_slots = {*sorted_slots[:9], *sorted_slots[60:110], *sorted_slots[-12:]}

    def random_cell():
        return rng.choice(
            [rng.uniform(0, 9), rng.uniform(0, 9), 0.0, None, nan, inf, -1.0]
        )

    cells_by_measure = {
        name: {
            n: [random_cell(), random_cell()]
            for n in range(210)
            if n not in outage_slots and rng.random() < 0.8
        }
        for name in MEASURES
    }
    data_dir = write_tables(
        tmp_path,
        **{
            f"{measure}_matrix": make_matrix_rows(rows)
            for measure, rows in cells_by_measure.items()
        },
        matrix_headers=HEADERS,
        time_slots=[
            *(make_time_slot(n, time) for n, time in times.items()),
            make_time_slot(205) | {"month": 13},
        ],
    )

    expected = []
    for grid_id in (1, 2, 3):
        rows = [
            {"grid_id": grid_id, "timestamp_idx": n, "timestamp": times[n]}
            for n in sorted_slots
        ]
        for measure, cells in cells_by_measure.items():
            readings = [
                (times[n], [*cells.get(n, [None] * 2), None][grid_id - 1])
                for n in sorted_slots
            ]
            for row, (value, filled_flag) in zip(
                rows, reference_gap_fill(readings, measure == "price")
            ):
                row |= {measure: value, f"{measure}_filled": filled_flag}
        expected += rows
    result = filled(spark, data_dir, block_slots=block_slots)
    assert_same_rows(result, pa.Table.from_pylist(expected).select(result.columns))


def test_long_outage_is_interpolated_without_skew_or_panel_shuffle(
    spark, tmp_path, scattered
):
    data_dir = write_tables(
        tmp_path,
        volume_matrix=make_matrix_rows({0: [0.0], 20_000: [20_000.0]}),
        matrix_headers=HEADERS[:1],
        time_slots=[make_time_slot(slot_idx) for slot_idx in range(20_001)],
    )
    filled_df = filled(spark, data_dir, ["volume"])
    plan_above_unpivot = re.match(
        r"(?s).*?SortMergeJoin", physical_plan(filled_df)
    ).group()
    assert "Window" in plan_above_unpivot and "Exchange" not in plan_above_unpivot
    filled_df = materialize(filled_df)
    assert largest_partition_share(filled_df) < 0.3
    assert filled_df.filter("abs(volume - timestamp_idx) < 1e-6").count() == 20_001


def write_single_district_tables(folder, occupancy, slots):
    readings = make_matrix_rows(
        {slot_idx: [value] for slot_idx, value in occupancy.items()}
    )
    return write_tables(
        folder,
        **{f"{measure}_matrix": readings for measure in MEASURES},
        matrix_headers=HEADERS[:1],
        time_slots=[make_time_slot(slot_idx) for slot_idx in range(1, slots + 1)],
        districts=[{"grid_id": 1, "charger_count": 10}],
    )


@pytest.mark.parametrize(("longest", "bridged"), [(None, 1), (0.25, 1), (0.2, None)])
def test_gap_is_interpolated_only_within_max_duration(
    spark, tmp_path, out_dir, longest, bridged
):
    data_dir = write_single_district_tables(
        tmp_path, {1: 9.0, 2: None, 4: 12.0, 5: -1.0}, slots=5
    )
    rows = collect_rows(
        outages.fill_panel_gaps(spark, data_dir, out_dir, longest), "timestamp_idx"
    )
    expected = [0.9, bridged, bridged, 1, None]
    assert [row["charger_util_rate"] for row in rows] == expected
    assert [row["pricing_zone"] for row in rows] == [
        "surge" if x else "unknown" for x in expected
    ]


def test_outage_does_not_trigger_downstream_discount_after_gap_fill(
    spark, tmp_path, out_dir
):
    occupancy = dict(
        enumerate([9.0] * 12 + [None] * 12 + [9.0] * 12 + [None] * 12, start=1)
    )
    data_dir = write_single_district_tables(tmp_path, occupancy, slots=48)
    assumptions = Assumptions(episodes=1)
    hourly_rows = collect_rows(
        outages.reprice_filled_gaps(spark, data_dir, out_dir, assume=assumptions),
        "hour",
    )
    assert [
        (row["filled_share"], row["plain_pricing_action"], row["pricing_action"])
        for row in hourly_rows
    ] == [
        (0, "surge", "surge"),
        (None, "discount", None),
        (0, "surge", "surge"),
        (1, "discount", "surge"),
    ]
    tariffs_df = pricing.recommend_tariffs(
        spark, data_dir, out_dir, GREEDY_BANDIT, assumptions, signal_dir=out_dir
    )
    assert [row["bandit_tariff_kwh"] for row in collect_rows(tariffs_df)] == [24] * 3
