from collections import defaultdict
from datetime import datetime, timedelta
from math import exp, inf, log
from statistics import fmean

import numpy as np
import pytest

from tests.support import collect_rows, run_sql, sample_dir
from voltfare.models import elasticity, fixed_effects
from voltfare.plans import modelling, preprocess_sql
from voltfare.runtime import create_small_df

PANEL_SCHEMA = (
    "grid_id bigint, cbd int, timestamp timestamp_ntz, date date, hour int, "
    "price double, occupancy double, volume double"
)
SEGMENT_CBD_FLAGS = {"all": (0, 1), "cbd": (1,), "suburb": (0,)}


def make_reading(district, hour, price, occupancy, volume=None):
    time = datetime(2025, 3, 24) + timedelta(hours=hour)
    district_fields = {"grid_id": district, "cbd": district % 2}
    time_fields = {"timestamp": time, "date": time.date(), "hour": time.hour}
    return (
        district_fields
        | time_fields
        | {"price": price, "occupancy": occupancy, "volume": volume}
    )


def make_synthetic_panel(slope, noise):
    """Build an unbalanced panel of districts with overlapping hours and elasticity ``slope``."""
    rng, rows = np.random.default_rng(7), []
    time_effects = rng.normal(size=40)
    for district in range(24):
        for hour in range(district, district + 12):
            price = exp(0.3 * time_effects[hour] + 0.2 * rng.normal())
            log_demand = 0.1 * district + time_effects[hour] + slope * log(price)
            demands = np.exp(log_demand + noise * rng.normal(size=2)) * (
                rng.random(2) < 0.85
            )
            rows.append(make_reading(district, hour, price, *demands))
    return rows


def dummies(keys):
    levels = {key: n for n, key in enumerate(dict.fromkeys(keys))}
    return np.eye(len(levels))[[levels[key] for key in keys]]


def fit_dense_regression(rows, measure, segment):
    """Fit a dummy-variable regression; return sample size, slope and clustered standard error."""
    hourly_readings = defaultdict(list)
    for row in rows:
        time = row["timestamp"]
        price = row["price"]
        value = row[measure]
        if None in (time, price, value) or row["cbd"] not in SEGMENT_CBD_FLAGS[segment]:
            continue
        if 0 < price < inf and 0 <= value < inf:
            hourly_readings[
                row["grid_id"], (row["cbd"], time.date(), time.hour)
            ].append((price, value))
    means = {
        key: list(map(fmean, zip(*readings)))
        for key, readings in hourly_readings.items()
    }
    means = {key: pair for key, pair in means.items() if pair[1] > 0}
    if not means:
        return 0, None, None
    districts, periods = map(dummies, zip(*means))
    design = np.hstack([districts, periods])
    log_means = np.log(list(means.values()))
    x, y = (log_means - design @ np.linalg.lstsq(design, log_means, rcond=1e-10)[0]).T
    if np.mean(x * x) < 1e-10:
        return len(x), None, None
    slope = x @ y / (x @ x)
    std_error = np.linalg.norm((x * (y - slope * x)) @ districts) / (x @ x)
    return len(x), slope, std_error if std_error >= 1e-6 else None


def assert_matches_dense_fit(fits, rows):
    assert len({(fit["measure"], fit["segment"]) for fit in fits}) == len(fits) == 6
    for fit in fits:
        count, slope, std_error = fit_dense_regression(
            rows, fit["measure"], fit["segment"]
        )
        rejected = std_error and int(abs(slope + 0.3) > 1.96 * std_error)
        assert list(fit.values())[2:] == pytest.approx(
            [count, slope, std_error, rejected], abs=1e-9
        )


def collect_estimates(spark, rows):
    return collect_rows(
        elasticity.estimate_elasticity(create_small_df(spark, rows, PANEL_SCHEMA), -0.3)
    )


def test_unbalanced_panel_with_invalid_rows_matches_dense_regression(spark):
    dirty_rows = [
        make_reading(3, 5, price, 2.0, 2.0) for price in (None, 0.0, -1.0, inf)
    ]
    dirty_rows += [
        make_reading(4, 6, 9.0, value, 1.0) for value in (None, -1.0, inf, 0.0)
    ]
    dirty_rows += [make_reading(50, 5, 2.0, 2.0) | {"cbd": flag} for flag in (None, 2)]
    isolated_rows = [make_reading(60, 90, 2.0, 1.0), make_reading(60, 91, 1.0, 3.0)]
    rows = make_synthetic_panel(slope=-1.2, noise=0.05) + dirty_rows + isolated_rows
    assert_matches_dense_fit(collect_estimates(spark, rows), rows)


def test_noiseless_panel_recovers_elasticity_with_null_standard_error(spark):
    rows = [
        row for row in make_synthetic_panel(slope=-0.7, noise=0.0) if row["grid_id"] < 6
    ]
    for fit in collect_estimates(spark, rows):
        assert list(fit.values())[3:] == [pytest.approx(-0.7), None, None]


@pytest.mark.parametrize("districts", [0, 4])
def test_prices_collinear_with_fixed_effects_give_no_estimate(spark, districts):
    rows = [
        make_reading(
            2 * district, hour, (1.0 + district) * (1.0 + hour), 1.0 + district * hour
        )
        for district in range(districts)
        for hour in range(district, 6)
    ]
    fits = collect_estimates(spark, rows)
    assert {fit["elasticity"] for fit in fits} == {None}
    assert_matches_dense_fit(fits, rows)


def test_rejects_too_many_periods(spark, monkeypatch):
    monkeypatch.setattr(fixed_effects, "MAX_PERIODS", 1)
    with pytest.raises(ValueError, match="periods"):
        collect_estimates(spark, [make_reading(1, hour, 1.0, 1.0) for hour in range(2)])


def test_job_matches_dense_regression(spark, odd_dir):
    for data_dir in (odd_dir, sample_dir("sf0.01")):
        rows = run_sql(preprocess_sql.ALIGN_PANEL, data_dir).to_pylist()
        fits = collect_rows(modelling.estimate_price_elasticity(spark, data_dir))
        assert_matches_dense_fit(fits, rows)
