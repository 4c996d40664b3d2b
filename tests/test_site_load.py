from datetime import datetime

import pytest

from tests.support import collect_rows
from voltfare.operators.site_load import hourly_load
from voltfare.runtime import create_small_df
from voltfare.sources import schemas

COLUMNS = (
    "site_id",
    "connection_time",
    "done_charging_time",
    "disconnect_time",
    "kwh_delivered",
)


def at(clock):
    """Return the given time on the day DST skips 02:00 to 03:00 in the Spark session time zone."""
    return datetime.fromisoformat(f"2025-03-09T{clock}")


def collect_site_load(spark, *sessions):
    rows = [
        dict(zip(COLUMNS, (site, *map(at, times), kwh)))
        for site, *times, kwh in sessions
    ]
    load_df = hourly_load(
        create_small_df(spark, rows, schemas.subset(schemas.SESSIONS, *COLUMNS))
    )
    return [
        tuple(row.values()) for row in collect_rows(load_df, "site_id", "hour_slot")
    ]


def test_session_is_prorated_across_hours_with_exclusive_end(spark):
    assert collect_site_load(spark, ("a", "01:30", "02:45", "04:00", 10.0)) == [
        ("a", at("01:00"), 1, 0.5, 0.5, pytest.approx(4.0), 1),
        ("a", at("02:00"), 0, 1.0, 0.75, pytest.approx(6.0), 1),
        ("a", at("03:00"), 0, 1.0, 0.0, 0.0, 1),
    ]


def test_energy_with_zero_charging_time_is_assigned_to_arrival_hour(spark):
    assert collect_site_load(spark, ("a", "08:45", "08:45", "09:15", -2.0)) == [
        ("a", at("08:00"), 1, 0.25, 0.0, -2.0, 1),
        ("a", at("09:00"), 0, 0.25, 0.0, 0.0, 1),
    ]


def test_peak_concurrency_counts_earlier_arrivals_and_duplicates_but_not_back_to_back_sessions(
    spark, scattered
):
    early_session = ("a", "07:30", "07:30", "08:30", 0.0)
    next_session = ("a", "08:30", "08:30", "08:45", 0.0)
    other_site_sessions = [(site, *next_session[1:]) for site in ("a ", None)]
    load = collect_site_load(
        spark, early_session, early_session, next_session, *other_site_sessions
    )
    assert [
        (site, slot.hour, arrivals, peak) for site, slot, arrivals, *_, peak in load
    ] == [
        ("a", 7, 2, 2),
        ("a", 8, 1, 2),
        ("a ", 8, 1, 1),
    ]
