"""Test that congestion spells open, extend, merge and close despite late data and restarts."""

from datetime import timedelta

import pytest

from tests.odd_network import START, make_time_slot
from tests.support import assert_same_rows, run_sql, stopping_at, write_tables
from voltfare.plans.network import Network
from voltfare.plans.preprocess_sql import SLOT_TIMES
from voltfare.runtime import create_small_df
from voltfare.sources import schemas
from voltfare.sources.folder import Folder
from voltfare.streaming import alerts, streams_sql

SLOT_DURATION = timedelta(minutes=5)


def test_spell_merges_late_readings_and_closes_after_inactivity(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path,
        matrix_headers=[
            {"grid_id": 2**60 + n, "sheet_id": n, "cell_no": 1} for n in (1, 2)
        ],
        districts=[{"grid_id": 2**60 + n, "charger_count": 10} for n in (1, 2)],
        time_slots=[make_time_slot(slot_idx) for slot_idx in range(1, 600)],
    )
    network = Network(spark, data_dir)
    out = Folder(spark, out_dir)

    def process_batch(arrival_hours, *readings):
        received_at = START + timedelta(hours=arrival_hours)
        rows = (
            {
                "sheet_id": sheet_id,
                "timestamp_idx": slot_idx,
                "cells": [occupancy],
                "received_at": received_at,
            }
            for sheet_id, slot_idx, occupancy in readings
        )
        out.append("occupancy_matrix", create_small_df(spark, rows, schemas.MATRIX))
        stream = out.read_stream("occupancy_matrix")
        alerts.start_congestion_alerts(stream, network, out).awaitTermination()

    def read_spells(table):
        rows = run_sql(f"FROM {table} ORDER BY spell_start", out_dir).to_pylist()
        return [
            ((row["spell_start"] - START) // SLOT_DURATION + 1, row["slots"])
            for row in rows
        ]

    process_batch(
        2,
        (1, 1, 9.0),
        (1, 2, 9.0),
        (1, 4, 10.0),
        (1, 5, 8.0),
        (1, 12, 9.0),
        (1, 9999, 9.0),
    )
    assert (read_spells("congestion_alerts"), read_spells("closed_spells")) == (
        [(1, 2), (4, 1), (12, 1)],
        [],
    )

    process_batch(20, (1, 3, 10.0), (1, 3, 10.0), (1, 1, 9.0), (1, 2, 9.0))
    assert (read_spells("congestion_alerts"), read_spells("closed_spells")) == (
        [(1, 4), (12, 1)],
        [],
    )

    # Only the other district reports. The second spell ended exactly 24 hours ago, and stays open.
    process_batch(25, (2, 300, 1.0), (2, 12, 9.0))
    assert (read_spells("congestion_alerts"), read_spells("closed_spells")) == (
        [(12, 1)],
        [(1, 4)],
    )

    process_batch(25, (1, 13, 9.0))
    process_batch(0.95, (1, 11, 9.0))
    assert (read_spells("congestion_alerts"), read_spells("closed_spells")) == (
        [(12, 2)],
        [(1, 4)],
    )

    (closed,) = run_sql("FROM closed_spells", out_dir).to_pylist()
    assert (closed["grid_id"], closed["mean_util"]) == (2**60 + 1, pytest.approx(0.95))
    assert closed["alerted_at"] == START + timedelta(hours=2)
    rejected = run_sql(
        "SELECT timestamp_idx, reason, cells FROM refused_readings", out_dir
    )
    assert sorted(tuple(row.values()) for row in rejected.to_pylist()) == [
        (11, "overtaken", [9.0]),
        (12, "too_late", [9.0]),
        (9999, "no_time", [9.0]),
    ]


@pytest.mark.parametrize(
    "stop", [(Folder, "write_partition", 10), (Folder, "write", 8)]
)
def test_restart_does_not_lose_or_duplicate_rows(spark, odd_dir, out_dir, stop):
    with stopping_at(*stop):
        alerts.stream_congestion_alerts(spark, odd_dir, out_dir, deliveries=4)
    result = alerts.stream_congestion_alerts(spark, odd_dir, out_dir, deliveries=4)
    assert_same_rows(result, run_sql(streams_sql.STREAM_CONGESTION_ALERTS, odd_dir))

    max_received_sql = "(SELECT max(received_at) FROM occupancy_matrix)"
    open_filter = f"WHERE spell_end + INTERVAL 24 HOURS >= {max_received_sql}"
    expected = run_sql(
        f"FROM ({streams_sql.STREAM_CONGESTION_ALERTS}) {open_filter}", odd_dir
    )
    assert_same_rows(run_sql("FROM congestion_alerts", out_dir), expected)
    expected_rejected_sql = f"""
        SELECT sheet_id, timestamp_idx, if(timestamp IS NULL, 'no_time', 'too_late') AS reason
        FROM occupancy_matrix LEFT JOIN ({SLOT_TIMES}) USING (timestamp_idx)
        WHERE timestamp IS NULL OR received_at > timestamp + INTERVAL 24 HOURS"""
    rejected = run_sql(
        "SELECT sheet_id, timestamp_idx, reason FROM refused_readings", out_dir
    )
    assert_same_rows(rejected, run_sql(expected_rejected_sql, odd_dir))
