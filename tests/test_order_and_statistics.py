"""Test the operators that avoid a global sort against NumPy and plain Python references."""

import random
from datetime import datetime, timedelta
from math import ceil, floor, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, collect_rows, run_sql
from voltfare.operators import episodes, ordering, profiles, statistics
from voltfare.plans import preprocess_sql, profiling, reports
from voltfare.runtime import create_small_df


def make_numeric_df(spark, values):
    return create_small_df(
        spark, ({"x": value} for value in values), "x double"
    ).repartition(5)


def assert_within_rank_error(actual, values, quantile, rank_error):
    sorted_values, size = sorted(values), len(values)
    min_rank = max(floor((quantile - rank_error) * size - 1), 1)
    max_rank = min(ceil((quantile + rank_error) * size + 1), size)
    assert sorted_values[min_rank - 1] <= actual <= sorted_values[max_rank - 1]


def test_row_numbers_span_partitions_and_restart_per_group(spark, scattered):
    rng = random.Random(0)
    rows = [
        {"label": rng.choice("aaab"), "x": rng.randrange(40), "id": n}
        for n in range(2000)
    ]
    df = create_small_df(spark, rows, "label string, x int, id int")
    numbered_df = ordering.number_rows(df, "rank", [F.desc("x"), "id"], by=["label"])
    for label in "ab":
        expected = sorted(
            (-row["x"], row["id"]) for row in rows if row["label"] == label
        )
        actual = collect_rows(numbered_df.where(F.col("label") == label), "rank")
        assert [(row["rank"], (-row["x"], row["id"])) for row in actual] == [
            *enumerate(expected, 1)
        ]


def test_sort_with_limit_puts_nulls_last(spark):
    preview_df = ordering.sort_chronologically(
        make_numeric_df(spark, [None, 3.0, 1.0, 2.0]), ["x"], limit=2
    )
    assert collect_column(preview_df, "x") == [1, 2]


@pytest.mark.parametrize("single_task_rows", [0, ordering.SINGLE_TASK_ROWS])
@pytest.mark.parametrize(("size", "moments"), [(14, 5), (32, 40), (1000, 3), (1000, 0)])
def test_episodes_are_equal_slices_of_sorted_rows(
    spark, scattered, monkeypatch, size, moments, single_task_rows
):
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", single_task_rows)
    rng = random.Random(size)
    timestamps = [
        None,
        *(datetime(2025, 3, 9, 2) + timedelta(minutes=5 * n) for n in range(moments)),
    ]
    rows = [
        {
            "timestamp": rng.choice(timestamps),
            "grid_id": rng.randrange(-9, 9),
            "timestamp_idx": n,
        }
        for n in range(size)
    ]
    schema = "timestamp timestamp_ntz, grid_id bigint, timestamp_idx bigint"
    result_df = episodes.assign_episodes(create_small_df(spark, rows, schema), 15)

    rows.sort(
        key=lambda r: (r["timestamp"] or datetime.max, r["grid_id"], r["timestamp_idx"])
    )
    episode_size = size // 15
    expected = {
        row["timestamp_idx"]: n // episode_size + 1
        for n, row in enumerate(rows[: 15 * episode_size])
    }
    actual = [
        (row["timestamp_idx"], row["episode"])
        for row in collect_rows(result_df, "timestamp_idx")
    ]
    assert actual == sorted(expected.items())


def test_exact_statistics_handle_skew_and_large_offset(spark, scattered):
    values = np.concatenate(
        [np.random.default_rng(0).normal(1e9, 1, 3001), np.full(1500, 1e9 - 1)]
    )
    (row,) = collect_rows(
        profiles.numeric_profile(make_numeric_df(spark, [*values, None, nan]))
    )
    assert row["value_count"] == len(values)
    assert row["std"] == pytest.approx(values.std(ddof=1), rel=1e-6)
    actual = [row[name] for name in ("min_value", "p25", "p50", "p75", "max_value")]
    assert actual == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), abs=1e-6, rel=0
    )


def test_profile_includes_empty_and_single_value_columns(spark):
    df = create_small_df(
        spark, [{"none": nan, "one": 4.0}, {}], "none double, one double"
    )
    empty, single = collect_rows(profiles.numeric_profile(df), "column_name")
    assert (empty["value_count"], empty["mean"], empty["p50"]) == (0, None, None)
    assert (single["value_count"], single["std"], single["p25"], single["p75"]) == (
        1,
        None,
        4,
        4,
    )


def test_histogram_bins_are_half_open_except_last(spark):
    distribution = statistics.Distribution(
        make_numeric_df(spark, [-5.0, 0.3 - 1e-12, 0.3, 0.29, 1.0, 7.0]), "x"
    )
    counts = collect_column(
        distribution.histogram(10, "n", limits=(0.0, 1.0)), "n", "bin"
    )
    assert counts == [1, 0, 1, 2, 0, 0, 0, 0, 0, 2]
    assert (distribution.mean, distribution.median()) == pytest.approx((3.89 / 6, 0.3))


def test_histogram_centres_constant_column_in_unit_range(spark):
    bins = collect_rows(
        statistics.Distribution(make_numeric_df(spark, [2.0] * 3), "x").histogram(
            4, "n"
        ),
        "bin",
    )
    assert [(b["left_edge"], b["n"]) for b in bins] == [
        (1.5, 0),
        (1.75, 0),
        (2, 3),
        (2.25, 0),
    ]


def test_daily_profile_is_exact_except_for_bounded_quartile_error(spark, odd_dir):
    panel_pdf = run_sql(preprocess_sql.PREPARE_PANEL, odd_dir).to_pandas()
    rows = collect_rows(profiling.approx_panel_profile(spark, odd_dir))
    assert len(rows) == 5 * panel_pdf["date"].nunique()
    for row in rows:
        values = panel_pdf.loc[
            panel_pdf["date"] == row["date"], row["column_name"]
        ].dropna()
        expected = [
            len(values),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        ]
        stat_names = ["value_count", "mean", "std", "min_value", "max_value"]
        assert [row[name] for name in stat_names] == pytest.approx(expected)
        for name, quantile in statistics.QUARTILES.items():
            assert_within_rank_error(row[name], values, quantile, 0.001)


def test_district_whiskers_are_exact_given_approximate_quartiles(spark, odd_dir):
    period_expr = (
        "if(hour < 7, 'peak', if(hour < 10 OR hour > 18, 'shoulder', 'off_peak'))"
    )
    panel = run_sql(
        f"SELECT *, {period_expr} AS period FROM ({preprocess_sql.PREPARE_PANEL})",
        odd_dir,
    )
    groups = dict(
        iter(panel.to_pandas().groupby(["grid_id", "period"])["charger_util_rate"])
    )
    rows = collect_rows(reports.approx_district_volatility(spark, odd_dir))
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row["grid_id"], row["period"]]
        for name, quantile in statistics.BOX_QUARTILES.items():
            assert_within_rank_error(row[name], values, quantile, 0.01)
        iqr_margin = 1.5 * (row["q3"] - row["q1"]) + 1e-9
        inliers = values[values.between(row["q1"] - iqr_margin, row["q3"] + iqr_margin)]
        assert (row["slots"], row["outliers"]) == (
            len(values),
            len(values) - len(inliers),
        )
        assert (row["whisker_low"], row["whisker_high"]) == (
            inliers.min(),
            inliers.max(),
        )
