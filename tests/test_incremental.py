"""Incremental loads must produce the same tables however batches are split, replayed or interrupted."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameReader

from tests.odd_network import START, make_time_slot
from tests.support import (
    assert_same_rows,
    collect_column,
    list_data_files,
    run_sql,
    stopping_at,
    write_tables,
)
from voltfare.operators import rolling
from voltfare.plans import incremental_sql
from voltfare.plans.network import Network
from voltfare.plans.stores import PanelStore
from voltfare.runtime import create_small_df
from voltfare.sources import files, schemas
from voltfare.sources.folder import Folder, PartitionLayoutError
from voltfare.sources.partitioned import PartitionedTable, partition_by_day

EVENTS_SCHEMA = schemas.struct(
    key=schemas.STRING, time=schemas.TIME, version=schemas.INT
)


@pytest.fixture
def open_table(spark, out_dir):
    return lambda: PartitionedTable(
        Folder(spark, out_dir), "events", EVENTS_SCHEMA, partition_by_day("time")
    )


def make_events(spark, *rows):
    records = (
        {"key": k, "time": datetime(2025, 1, day), "version": v} for k, day, v in rows
    )
    return create_small_df(spark, records, EVENTS_SCHEMA)


def together(stored: DataFrame, new: DataFrame):
    return stored.unionByName(new)


def test_recovers_partition_lost_during_overwrite(spark, out_dir, open_table):
    open_table().merge(make_events(spark, ("a", 1, 1)), together)
    with stopping_at(PartitionedTable, "replace"):
        open_table().merge(make_events(spark, ("b", 1, 1)), together)
    Folder(spark, out_dir).write_partition(
        "events", make_events(spark), "day", "2025-01-01"
    )
    assert collect_column(open_table().read(), "key", "key") == ["a", "b"]


@pytest.mark.parametrize(("step", "call"), [("touch", 1), ("touch", 2), ("rename", 1)])
def test_interrupted_batch_is_merged_exactly_once(spark, open_table, step, call):
    def merge_batch(key, batch_id):
        open_table().merge(make_events(spark, (key, 1, 1)), together, batch_id=batch_id)

    merge_batch("a", 0)
    with stopping_at(files, step, call):
        merge_batch("b", 1)
    merge_batch("b", 1)
    merge_batch("b", 1)
    assert collect_column(open_table().read(), "key", "key") == ["a", "b"]


def test_out_of_order_loads_match_full_refresh(spark, odd_dir, out_dir):
    network = Network(spark, odd_dir)
    store = PanelStore(Folder(spark, out_dir), network)

    def load(condition):
        store.load(
            {
                measure: df.filter(condition)
                for measure, df in network.matrices().items()
            }
        )

    load("timestamp_idx > 20")
    with stopping_at(PartitionedTable, "replace"):
        load("timestamp_idx <= 22")
    load("timestamp_idx <= 22")
    assert_same_rows(store.read(), run_sql(incremental_sql.REFRESH_PANEL, odd_dir))


def test_late_row_rewrites_only_affected_partitions(spark, odd_dir, out_dir):
    network = Network(spark, odd_dir)
    store = PanelStore(Folder(spark, out_dir), network, sheets_together=1)
    matrices = network.matrices()
    late_filter = "sheet_id = 1 AND timestamp_idx = 5"
    store.load(
        {measure: df.filter(f"NOT ({late_filter})") for measure, df in matrices.items()}
    )
    files_before = list_data_files(out_dir, "panel")
    store.load({measure: df.filter(late_filter) for measure, df in matrices.items()})
    files_after = list_data_files(out_dir, "panel")

    assert {file.parent.name for file in files_before ^ files_after} == {
        "sheets_by_1=1"
    }
    assert (
        len(
            {file.parent.name for file in files_before & files_after}
            - {"sheets_by_1=1"}
        )
        > 0
    )
    assert any(
        file.parent.name == "sheets_by_1=1" for file in files_before & files_after
    )
    assert len(files_after) == len({file.parent for file in files_after})
    assert_same_rows(store.read(), run_sql(incremental_sql.REFRESH_PANEL, odd_dir))
    with pytest.raises(PartitionLayoutError):
        PanelStore(Folder(spark, out_dir), network, sheets_together=2)


def test_late_row_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    sheets, num_days, slots_per_day = range(5), 24, 48
    slot_duration = timedelta(days=1) / slots_per_day
    time_slots = [
        make_time_slot(n, datetime(2025, 1, 1) + n * slot_duration)
        for n in range(num_days * slots_per_day)
    ]
    rows = [
        {
            "sheet_id": sheet,
            "timestamp_idx": n,
            "cells": [float(n % 7)],
            "received_at": START,
        }
        for sheet in sheets
        for n in range(num_days * slots_per_day)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        **{f"{measure}_matrix": rows for measure in schemas.MEASURES},
        matrix_headers=[
            {"grid_id": sheet, "sheet_id": sheet, "cell_no": 1} for sheet in sheets
        ],
        time_slots=time_slots,
        districts=[],
    )
    network = Network(spark, data_dir)
    out_folder = Folder(spark, str(tmp_path / "out"))
    matrices = network.matrices()
    late_filter = f"sheet_id = 3 AND timestamp_idx = {10 * slots_per_day}"
    PanelStore(out_folder, network, 1).load(
        {m: df.filter(f"NOT ({late_filter})") for m, df in matrices.items()}
    )

    read_paths = []
    read_parquet = DataFrameReader.parquet
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda *args: read_paths.extend(args[1:]) or read_parquet(*args),
        )
        PanelStore(out_folder, network, 1).load(
            {m: df.filter(late_filter) for m, df in matrices.items()}
        )
    nearby_partitions = (
        f"matrix_rows.parquet/day=2025-01-{day}/sheets_by_1=3" for day in (10, 11, 12)
    )
    expected = {
        *nearby_partitions,
        "sheet_days.parquet/sheets_by_1=3",
        "sheet_days_staged.parquet",
    }
    assert {path.removeprefix(f"{out_folder.root}/") for path in read_paths} == expected
    refreshed_df = PanelStore(out_folder, network, 1).read()
    assert_same_rows(refreshed_df, run_sql(incremental_sql.REFRESH_PANEL, data_dir))


def test_affected_days_cover_rolling_window(spark):
    def january_dates(*days):
        return {date(2025, 1, day) for day in days}

    rows_per_day = {1: 50, 2: 50, 3: 10, 4: 50, 5: 30, 7: 4, 8: 1, 9: 50}
    rows = (
        {"sheet_id": 1, "timestamp": datetime(2025, 1, day) + timedelta(minutes=n)}
        for day, count in rows_per_day.items()
        for n in range(count)
    )
    slots_df = create_small_df(spark, rows, "sheet_id bigint, timestamp timestamp_ntz")
    daily_counts = rolling.daily_slot_counts(slots_df)
    assert rolling.find_affected_days(daily_counts, january_dates(4), 36) == (
        january_dates(4, 5, 7, 8),
        january_dates(2, 3, 4, 5, 7, 8),
    )
