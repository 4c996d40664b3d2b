"""Test that conformal intervals use each group's own error quantile and cover held-out rows."""

from datetime import date, timedelta
from fractions import Fraction
from math import ceil

import numpy as np
import pytest

from tests.support import collect_column, collect_rows
from voltfare.models import calibration, conformal
from voltfare.plans import modelling
from voltfare.runtime import create_small_df
from voltfare.sources.folder import Folder

FORECASTS_SCHEMA = "grid_id long, date date, split string, predicted_util double, charger_util_rate double"


def make_forecasts_with_errors(errors, **columns):
    return [
        columns | {"predicted_util": 0.5, "charger_util_rate": 0.5 + e} for e in errors
    ]


@pytest.mark.parametrize("coverage", [0.9, 2 / 3])
def test_half_width_matches_per_group_order_statistic(spark, scattered, coverage):
    rng = np.random.default_rng(1)
    errors_by_group = [
        rng.uniform(-0.5, 0.5, size).round(3) for size in (1, 8, 9, 19, 200, 5000)
    ]
    rows = [
        row
        for n, errors in enumerate(errors_by_group)
        for row in make_forecasts_with_errors(errors, grid_id=n)
    ]
    rows += [
        *make_forecasts_with_errors([0.1] * 20),
        {"grid_id": 1, "predicted_util": 0.5},
    ]
    counts_df = conformal.error_counts(
        create_small_df(spark, rows, FORECASTS_SCHEMA), ["grid_id"]
    )
    widths = collect_rows(
        conformal.compute_half_widths(counts_df, ["grid_id"], coverage), "grid_id"
    )
    for row, errors in zip(widths, errors_by_group, strict=True):
        rank = ceil(Fraction(str(coverage)) * (len(errors) + 1))
        assert row["calibration_rows"] == len(errors)
        assert row["half_width"] == [*sorted(abs(errors)), None][rank - 1]


def test_district_interval_covers_noisy_district_when_shared_width_does_not(
    spark, odd_dir, out_dir
):
    rng = np.random.default_rng(2)
    rows = make_forecasts_with_errors([0.0], grid_id=9, split="test")
    for grid_id, noise in enumerate([0.1] + [0.01] * 5):
        for split in ("calibration", "test"):
            rows += make_forecasts_with_errors(
                rng.normal(0, noise, 2000), grid_id=grid_id, split=split
            )
    out = Folder(spark, out_dir)
    out.write("congestion_forecast", create_small_df(spark, rows, FORECASTS_SCHEMA))
    out.write(
        "congestion_calibration",
        calibration.Calibration(half_width=0.05).as_table(spark),
    )

    report_df = modelling.calibrate_district_intervals(
        spark, odd_dir, out_dir, forecast_dir=out_dir
    )
    noisy, *stable, uncalibrated = collect_rows(report_df, "grid_id")
    assert [row["coverage"] for row in (noisy, *stable)] == pytest.approx(
        [0.9] * 6, abs=0.03
    )
    assert noisy["shared_coverage"] < 0.5
    assert max(row["half_width"] for row in stable) < 0.02
    assert (uncalibrated["calibration_rows"], uncalibrated["half_width"]) == (0, 0.05)
    intervals_df = spark.read.parquet(out.path("district_intervals")).filter(
        "grid_id = 9"
    )
    assert tuple(intervals_df.select("util_low", "util_high").first()) == (0.45, 0.55)


def test_trailing_half_width_adapts_and_excludes_current_day(spark):
    daily_errors = [0.01, 0.01, 0.2, 0.01, 0.01, 0.01]
    days = [date(2025, 3, 8) + timedelta(days=n) for n in range(len(daily_errors))]
    rows = [
        row
        for d, e in zip(days, daily_errors)
        for row in make_forecasts_with_errors([e] * 10, grid_id=1, date=d)
    ]
    counts_df = conformal.error_counts(
        create_small_df(spark, rows, FORECASTS_SCHEMA), ["grid_id", "date"]
    )
    widths_df = conformal.compute_trailing_half_widths(counts_df, ["grid_id"], days=2)
    coverage_df = conformal.empirical_coverage(
        counts_df, widths_df, ["grid_id", "date"]
    )
    assert collect_column(coverage_df, "half_width", "date") == [
        0.01,
        0.01,
        0.2,
        0.2,
        0.01,
    ]
    assert collect_column(coverage_df, "coverage", "date") == [1, 0, 1, 1, 1]
