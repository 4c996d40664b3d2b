from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np
import pytest

from tests.support import collect_rows
from voltfare.models import drift
from voltfare.operators import billing
from voltfare.runtime import create_small_df

SESSIONS_SCHEMA = "connection_time timestamp_ntz, done_charging_time timestamp_ntz, kwh_delivered double"


@pytest.mark.parametrize(
    ("start", "minutes", "tariff"),
    [
        (datetime(2025, 3, 8, 5, 59, 59), 0, 15),
        (datetime(2025, 3, 8, 23, 30), 120, (33 + 2 * 10 + 11) / 4),
        (datetime(2025, 3, 9, 1, 0), 180, 12),
        (datetime(2025, 3, 8, 7, 13), 24 * 60, 21.5),
    ],
)
def test_billing_prorates_hourly_tariffs_by_charging_time(
    spark, start, minutes, tariff
):
    times = {
        "connection_time": start,
        "done_charging_time": start + timedelta(minutes=minutes),
    }
    sessions_df = create_small_df(
        spark, [times | {"kwh_delivered": -2.0}], SESSIONS_SCHEMA
    )
    (row,) = collect_rows(
        billing.bill(sessions_df, [10.0 + hour for hour in range(24)])
    )
    assert row["effective_tariff_kwh"] == pytest.approx(tariff)
    assert (row["flat_revenue"], row["dynamic_revenue"]) == pytest.approx(
        (-30, -2 * tariff)
    )


def test_drift_distance_matches_kolmogorov_smirnov_statistic(spark, scattered):
    rng = np.random.default_rng(8)
    start_date = date(2025, 1, 1)
    samples = {(1, day): rng.normal(day / 10, 1, 50).round(1) for day in range(12)}
    samples |= {
        (2, 0): [1, 2, 2],
        (2, 2): [2, 1, 2 + 1e-12],
        (2, 3): [0, inf, nan],
        (2, 4): [nan],
    }
    samples |= {(3, 5): [4]}
    rows = (
        {
            "grid_id": grid_id,
            "date": start_date + timedelta(days=day),
            "x": float(value),
        }
        for (grid_id, day), values in samples.items()
        for value in values
    )
    panel_df = create_small_df(spark, rows, "grid_id long, date date, x double")
    result = drift.daily_drift(panel_df, ["x"], date(2025, 1, 2), block_days=3)
    actual = {
        (row.grid_id, (row.date - start_date).days): row.distance
        for row in result.collect()
    }

    def ks_statistic(a, b):
        return max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in [*a, *b])

    baseline = np.append(samples[1, 0], samples[1, 1])
    expected = {
        (1, day): ks_statistic(samples[1, day], baseline) for day in range(2, 12)
    }
    assert actual == pytest.approx(expected | {(2, 2): 0, (2, 3): 1, (3, 5): None})
