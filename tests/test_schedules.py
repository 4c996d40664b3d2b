"""Test point-in-time tariff lookups against a brute-force reference implementation."""

import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.odd_network import START
from tests.support import (
    assert_same_rows,
    largest_partition_share,
    physical_plan,
    collect_rows,
)
from voltfare.functions.calendar import EPOCH, from_micros, to_micros
from voltfare.operators import schedules, validity
from voltfare.runtime import materialize, create_small_df
from voltfare.sources import schemas

NOTICE_PERIOD = timedelta(days=2)
SHEETS_SCHEMA = (
    "sheet_id long, timestamp_idx long, timestamp timestamp_ntz, volume array<double>"
)


def reference_effective_tariff(entries, plan, grid_id, time):
    versions = [
        (entry["submitted_at"] + NOTICE_PERIOD, entry["tariff_kwh"])
        for entry in entries
        if (entry["plan_name"], entry["grid_id"], entry["hour"])
        == (plan, grid_id, time.hour)
    ]
    if (
        valid_from := max(
            (start for start, _ in versions if start <= time), default=None
        )
    ) is None:
        return {"tariff_kwh": 15.0, "valid_from": None, "valid_to": None}
    return {
        "tariff_kwh": min(tariff for start, tariff in versions if start == valid_from),
        "valid_from": valid_from,
        "valid_to": min((start for start, _ in versions if start > time), default=None),
    }


@pytest.mark.parametrize("bucket", [timedelta(minutes=50), validity.WEEK])
def test_replay_handles_ties_late_entries_and_mid_hour_changes(
    spark, scattered, bucket
):
    rng = random.Random(5)
    times = [
        START + timedelta(days=day, minutes=10 * n)
        for day in range(16)
        for n in range(18)
    ]
    offsets = [timedelta(0), timedelta(0), timedelta.resolution, -timedelta(days=400)]
    entries = [
        {
            "plan_name": rng.choice(["a", "A"]),
            "grid_id": rng.choice([1, 2, 99]),
            "hour": rng.choice([22, 23, 5]),
            "tariff_kwh": float(rng.randrange(30)),
            "submitted_at": rng.choice(times[40:200:5])
            + rng.choice(offsets[: n % 5 or 3]),
        }
        for n in range(200)
    ]
    entries += [*entries[:20], entries[0] | {"plan_name": "elsewhere", "grid_id": 99}]
    times += [datetime(1, 1, 1, 22), datetime(9999, 1, 1, 23)]
    sheet_rows = (
        {"sheet_id": 7, "timestamp_idx": n, "timestamp": time, "volume": [2.0, None]}
        for n, time in enumerate([*times, None])
    )
    header_rows = ({"grid_id": n, "sheet_id": 7, "cell_no": n} for n in (1, 2))
    headers_df = create_small_df(spark, header_rows, schemas.TABLES["matrix_headers"])
    plans_df = create_small_df(spark, entries, schemas.TABLES["tariff_plans"])
    intervals_df = schedules.build_schedule(plans_df, headers_df, NOTICE_PERIOD, 15)
    result_df = schedules.replay_schedule(
        intervals_df,
        create_small_df(spark, sheet_rows, SHEETS_SCHEMA),
        headers_df,
        bucket=bucket,
    )
    assert not re.search("Cartesian|NestedLoop", physical_plan(result_df))

    expected = [
        {"plan_name": plan, "grid_id": grid_id, "timestamp_idx": n, "timestamp": time}
        | reference_effective_tariff(entries, plan, grid_id, time)
        for plan in ("a", "A", "elsewhere")
        for grid_id in (1, 2)
        for n, time in enumerate(times)
    ]
    for row in expected:
        row["revenue"] = row["tariff_kwh"] * 9 * 2 if row["grid_id"] == 1 else None
        row["volume"] = 2.0 if row["grid_id"] == 1 else None
    assert_same_rows(result_df, pa.Table.from_pylist(expected))


def test_key_with_many_versions_is_spread_across_partitions(spark, scattered):
    def make_time_series(step_minutes, column):
        time_expr = f"TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL {step_minutes} MINUTES AS {column}"
        return spark.range(600_000 // step_minutes).selectExpr(
            "1 AS key", f"id AS {column}_no", time_expr
        )

    intervals_df = materialize(
        validity.add_valid_to(make_time_series(20, "valid_from"), ["key"])
    )
    joined_df = materialize(
        validity.point_in_time_join(
            make_time_series(10, "time"), intervals_df, ["key"], "time"
        )
    )
    assert (
        joined_df.count()
        == joined_df.filter("valid_from_no = time_no DIV 2").count()
        == 60_000
    )
    assert (
        max(largest_partition_share(intervals_df), largest_partition_share(joined_df))
        < 0.3
    )


def test_timestamps_round_trip_through_microseconds_in_any_time_zone(spark):
    times = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    df = create_small_df(
        spark, ({"time": t} for t in [*times, datetime.max]), "time timestamp_ntz"
    )
    micros_df = df.withColumn("micros", to_micros("time"))
    for row in collect_rows(
        micros_df.withColumn("again", from_micros(F.col("micros")))
    ):
        assert (
            row["time"] == row["again"] == EPOCH + row["micros"] * timedelta.resolution
        )
