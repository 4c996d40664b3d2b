"""Test that station counts use one shuffle, unless a station-day is too large for one task."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan
from voltfare.functions import calendar
from voltfare.operators import sessions
from voltfare.plans.network import Network


def test_session_table_shuffles_once_and_parses_each_timestamp_once(
    spark, odd_dir, scattered
):
    plan = physical_plan(Network(spark, odd_dir).session_table())
    assert (plan.count(" Exchange "), plan.count("RLIKE")) == (
        1,
        3,
    ) and "Join" not in plan


@pytest.mark.parametrize("crowded", ["'hub'", "NULL"])
def test_skewed_station_day_falls_back_to_join_with_same_counts(
    spark, monkeypatch, crowded
):
    df = spark.range(3000).selectExpr(
        "id % 1000 AS session_id",
        f"if(id % 5 < 2, {crowded}, string(nullif(id % 41, 0))) AS station_id",
        "TIMESTAMP_NTZ '2025-03-08 00:00:00' + nullif(id % 49, 48) * INTERVAL 1 HOUR AS hour_slot",
    )
    windowed_df = sessions.add_station_counts(df)
    monkeypatch.setattr(sessions, "TASK_ROWS", 500)
    joined_df = sessions.add_station_counts(df)
    assert "Join" in physical_plan(joined_df) and "Join" not in physical_plan(
        windowed_df
    )
    assert_same_rows(windowed_df, joined_df)


def test_day_key_normalizes_case_and_zero_padding(spark):
    raw_timestamps = [
        "Tue, 04 Mar 2025 09:08:07 GMT",
        "mon, 4 MAR 2025 23:59:59 gmt",
        "Fri, 14 Mar 2025 09:08:07 GMT",
        "",
    ]
    df = spark.range(1).select(F.explode(F.lit(raw_timestamps)).alias("text"))
    day_keys = [
        day_key for (day_key,) in df.select(calendar.export_day_key("text")).collect()
    ]
    assert day_keys == ["4 mar 2025", "4 mar 2025", "14 mar 2025", ""]
