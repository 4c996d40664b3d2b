from math import ceil

import numpy as np
import pytest

from tests import odd_network
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    sample_dir,
    write_tables,
)
from voltfare.config import BoostingConfig
from voltfare.models import calibration
from voltfare.plans import modelling, preprocess_sql
from voltfare.runtime import create_small_df

SMALL_BOOSTING = BoostingConfig(trees=3, depth=3)


def make_observations(spark, predicted, observed):
    rows = (
        {"predicted_util": p, "charger_util_rate": u, "is_congested": int(u > 0.8)}
        for p, u in zip(predicted, observed)
    )
    schema = "predicted_util double, charger_util_rate double, is_congested int"
    return create_small_df(spark, rows, schema)


def reference_isotonic_fit(x, y):
    """Return the distinct x values and their isotonic regression fit, using the max-min formula."""
    levels, index = np.unique(x, return_inverse=True)
    sums, counts = (
        np.append(0, np.cumsum(np.bincount(index, weights))) for weights in (y, None)
    )

    def fit_level(i):
        ends = np.s_[i + 1 :]
        starts = np.s_[: i + 1, None]
        means = (sums[ends] - sums[starts]) / (counts[ends] - counts[starts])
        return means.min(axis=1).max()

    return levels, [fit_level(i) for i in range(len(levels))]


def test_isotonic_curve_and_half_width_match_reference(spark, scattered):
    rng = np.random.default_rng(1)
    predicted = rng.uniform(0.2, 0.9, 3000).round(2)
    observed = (predicted + rng.normal(0, 0.15, 3000)).clip(0, 1)
    fitted = calibration.calibrate(make_observations(spark, predicted, observed))
    assert fitted.half_width == np.sort(abs(observed - predicted))[ceil(0.9 * 3001) - 1]

    inputs = np.linspace(0, 1, 777)
    rows = (
        fitted.apply(make_observations(spark, inputs, inputs))
        .toArrow()
        .sort_by("predicted_util")
    )
    expected_probs = np.interp(
        inputs.round(4), *reference_isotonic_fit(predicted, observed > 0.8)
    )
    assert rows["congestion_prob"].to_numpy() == pytest.approx(
        expected_probs, abs=1e-12
    )
    assert rows["util_low"].to_numpy() == pytest.approx(
        (inputs - fitted.half_width).clip(0, 1)
    )
    assert rows["util_high"].to_numpy() == pytest.approx(
        (inputs + fitted.half_width).clip(0, 1)
    )


@pytest.mark.parametrize(
    ("size", "half_width"), [(1, 1), (8, 1), (9, 0.09), (19, 0.18), (29, 0.27)]
)
def test_small_sample_gives_conservative_interval(spark, size, half_width):
    df = make_observations(spark, [0.0] * size, [n / 100 for n in range(1, size + 1)])
    assert calibration.calibrate(df).half_width == half_width


def test_forecast_covers_test_split_and_beats_both_baselines(spark, out_dir):
    data_dir = sample_dir("sf0.01")
    result = modelling.calibrate_congestion_forecast(spark, data_dir, out_dir)
    expected_sql = f"""
        SELECT grid_id, timestamp_idx,
            if(date > max(date) OVER () - 3, 'test', 'calibration') AS split, charger_util_rate
        FROM ({preprocess_sql.PREPARE_PANEL})
        WHERE timestamp IS NOT NULL AND charger_count IS NOT NULL
        QUALIFY date > max(date) OVER () - 6"""
    assert_same_rows(
        result.select(*result.columns[:4]), run_sql(expected_sql, data_dir)
    )

    pdf = result.toPandas()
    test_pdf = pdf[pdf.split == "test"]
    calibration_pdf = pdf[pdf.split == "calibration"]
    util = test_pdf.charger_util_rate
    (scores,) = run_sql("FROM congestion_forecast_scores", out_dir).to_pylist()
    assert scores["brier"] == pytest.approx(
        ((test_pdf.congestion_prob - (util > 0.8)) ** 2).mean()
    )
    base_rate = (calibration_pdf.charger_util_rate > 0.8).mean()
    assert scores["brier_constant"] == pytest.approx(
        ((base_rate - (util > 0.8)) ** 2).mean()
    )
    assert scores["brier"] < min(scores["brier_constant"], scores["brier_flag"])
    is_covered = util.between(test_pdf.util_low, test_pdf.util_high)
    assert scores["coverage"] == pytest.approx(is_covered.mean())
    assert scores["coverage"] > 0.8
    assert ((test_pdf.predicted_util - util) ** 2).mean() < 0.3 * util.var()
    bin_total = run_sql(
        "SELECT sum(test_rows)::BIGINT FROM congestion_forecast_reliability", out_dir
    )
    assert bin_total[0][0].as_py() == len(test_pdf)
    predicted_positive = test_pdf.congestion_prob > 0.3
    assert scores["precision"] == pytest.approx((util[predicted_positive] > 0.8).mean())
    assert scores["recall"] == pytest.approx(predicted_positive[util > 0.8].mean())
    assert scores["recall"] > scores["recall_flag"]

    saved_df = spark.read.parquet(f"{out_dir}/congestion_calibration.parquet")
    reloaded = calibration.Calibration.from_table(saved_df)
    assert_same_rows(reloaded.apply(result.select(*result.columns[:5])), result)


def test_holdout_measurements_do_not_leak_into_forecast(spark, tmp_path):
    tables = odd_network.make_input_tables()
    test_slots = range(1400, 2000)
    tables["time_slots"] = [
        odd_network.make_time_slot(slot_idx) for slot_idx in range(-1000, 2000)
    ]
    tables["occupancy_matrix"] = [
        {"sheet_id": 1, "timestamp_idx": n, "cells": [n % 288 / 26] * 3}
        for n in range(-1000, 2000)
    ]

    def run_forecast(subdir):
        data_dir = write_tables(tmp_path / subdir, **tables)
        result = modelling.calibrate_congestion_forecast(
            spark, data_dir, trees=SMALL_BOOSTING
        )
        return result.drop("charger_util_rate").toArrow()

    before = run_forecast("before")
    for row in tables["occupancy_matrix"]:
        if row["timestamp_idx"] in test_slots:
            row["cells"] = [99.0] * 3
    assert before.num_rows > 0
    assert_same_rows(run_forecast("after"), before)


@pytest.mark.parametrize("days", [[], [0, 1, 2, 3, 4], [0, 1, 8]])
def test_returns_no_rows_without_training_or_calibration_days(spark, tmp_path, days):
    slots = [288 * day for day in days]
    tables = odd_network.make_input_tables() | {
        "time_slots": [odd_network.make_time_slot(slot_idx) for slot_idx in slots],
        "occupancy_matrix": [
            {"sheet_id": 1, "timestamp_idx": n, "cells": [1.0]} for n in slots
        ],
    }
    data_dir = write_tables(tmp_path, **tables)
    assert (
        collect_rows(
            modelling.calibrate_congestion_forecast(
                spark, data_dir, trees=SMALL_BOOSTING
            )
        )
        == []
    )
