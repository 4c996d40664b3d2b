"""Test that date-range statistics computed from stored summaries match the raw values."""

from datetime import timedelta
from math import ceil, floor

import numpy as np
import pytest

from tests import odd_network
from tests.support import (
    list_data_files,
    collect_rows,
    run_sql,
    sample_dir,
    stopping_at,
    write_tables,
)
from voltfare.operators import summaries
from voltfare.operators.statistics import QUARTILES
from voltfare.plans import preprocess_sql, profiling
from voltfare.plans.network import Network
from voltfare.plans.stores import SummaryStore
from voltfare.runtime import materialize
from voltfare.sources.folder import Folder
from voltfare.sources.partitioned import PartitionedTable

RANK_ERROR = 0.005
EXACT_STATISTICS = ("mean", "std", "min_value", "max_value")


def assert_summary_matches(row, values):
    values = np.sort(values[~np.isnan(values)])
    size = len(values)
    assert row["value_count"] == size
    if not size:
        assert {row[name] for name in (*EXACT_STATISTICS, *QUARTILES)} == {None}
        return
    expected = values.mean(), values.std(ddof=size > 1), values[0], values[-1]
    assert [row[name] or 0 for name in EXACT_STATISTICS] == pytest.approx(
        expected, rel=1e-7, abs=1e-12
    )
    assert (row["std"] is None) == (size == 1)
    for name, quantile in QUARTILES.items():
        rank_bounds = floor((quantile - RANK_ERROR) * size - 1), ceil(
            (quantile + RANK_ERROR) * size + 1
        )
        low, high = values[np.clip(rank_bounds, 1, size) - 1]
        assert low - 1e-9 <= row[name] <= high + 1e-9


def assert_panel_summaries_match(result_df, data_dir, range_days=(3, 7, 30)):
    panel_sql = f"FROM ({preprocess_sql.PREPARE_PANEL}) WHERE date IS NOT NULL"
    panel_pdf = run_sql(panel_sql, data_dir).to_pandas()
    rows = collect_rows(result_df)
    assert sorted(
        (row["end_date"], row["range_days"], row["column_name"]) for row in rows
    ) == [
        (day, days, name)
        for day in sorted(set(panel_pdf.date))
        for days in range_days
        for name in sorted(profiling.PANEL_MEASURES)
    ]
    panel_by_date = dict(iter(panel_pdf.groupby("date")))
    for row in rows:
        days = (
            row["end_date"] - timedelta(days=offset)
            for offset in range(row["range_days"])
        )
        values = [
            panel_by_date[day][row["column_name"]]
            for day in days
            if day in panel_by_date
        ]
        assert_summary_matches(row, np.concatenate(values))


def test_merging_many_small_summaries_preserves_accuracy(spark, scattered):
    df = spark.range(0, 600_000, 1, 12).selectExpr(
        "id DIV 20000 AS day",
        "double(id) AS rising",
        "1e9 + pmod(hash(id), 1000) / 100D AS offset",
        "if(id % 3 = 0, 0, exp(pmod(hash(id), 9973) / 500)) AS skewed",
        "if(id = 5, 1D, double('nan')) AS lone",
        "double(NULL) AS empty",
    )
    columns = df.columns[1:]
    daily_df = materialize(summaries.build_summaries(df, columns, ["day"]))
    assert (
        max(len(row["sketch"]) for row in collect_rows(summaries.merge(daily_df, [])))
        < 60_000
    )
    values_pdf = df.toPandas()
    stats_rows = collect_rows(summaries.describe_summaries(daily_df, []))
    assert len(stats_rows) == len(columns)
    for row in stats_rows:
        assert_summary_matches(row, values_pdf[row["column_name"]].to_numpy(float))


def test_sample_profile_matches_raw_values_and_rerun_is_idempotent(spark, out_dir):
    data_dir = sample_dir("sf0.01")
    assert_panel_summaries_match(
        profiling.profile_date_ranges(spark, data_dir, out_dir), data_dir
    )
    files_before = list_data_files(out_dir, "daily_summaries")
    rerun_df = profiling.profile_date_ranges(
        spark, data_dir, out_dir, deliveries=1, range_days=[1]
    )
    assert list_data_files(out_dir, "daily_summaries") == files_before
    assert all("part=summaries" in path for path in rerun_df.inputFiles())
    assert_panel_summaries_match(rerun_df, data_dir, [1])


def test_late_overlapping_and_interrupted_loads_are_counted_once(
    spark, odd_dir, out_dir
):
    network = Network(spark, odd_dir)
    sheets_df = network.timed_sheets("price", "duration", "volume")

    def load_batch(condition):
        store = SummaryStore(Folder(spark, out_dir))
        store.load(
            sheets_df.where(condition),
            network.district_headers(),
            profiling.PANEL_MEASURES,
        )
        return store.read()

    load_batch("timestamp_idx > 300 AND timestamp_idx % 5 > 0")
    with stopping_at(PartitionedTable, "replace"):
        load_batch("timestamp_idx > 200")
    daily_df = load_batch("timestamp_idx < 400")
    ranges_df = daily_df.selectExpr("date AS end_date", "2 AS range_days")
    assert_panel_summaries_match(
        summaries.describe_ranges(daily_df, ranges_df), odd_dir, [2]
    )


def test_empty_input_returns_no_ranges(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **{name: [] for name in odd_network.make_input_tables()}
    )
    assert profiling.profile_date_ranges(spark, data_dir, deliveries=1).isEmpty()
    assert profiling.compare_date_ranges(spark, data_dir).isEmpty()


def assert_drift_metrics_match(row, recent, earlier):
    samples = [np.sort(values[~np.isnan(values)]) for values in (recent, earlier)]
    assert [row["recent_count"], row["earlier_count"]] == list(map(len, samples))
    means = [values.mean() for values in samples]
    assert [row["recent_mean"], row["earlier_mean"]] == pytest.approx(means, abs=1e-9)
    if any(values[0] < values[-1] for values in samples):
        pooled_std = np.sqrt(
            sum(len(v) * v.var() for v in samples) / (sum(map(len, samples)) - 2)
        )
        assert row["effect_size"] == pytest.approx(
            (means[0] - means[1]) / pooled_std, abs=1e-7
        )
    else:
        assert row["effect_size"] is None
    ecdfs = [
        np.searchsorted(v, np.concatenate(samples), "right") / len(v) for v in samples
    ]
    assert row["ks_distance"] == pytest.approx(
        np.abs(ecdfs[0] - ecdfs[1]).max(), abs=RANK_ERROR
    )


def test_sketches_detect_drift_in_mean_and_distribution_shape(spark, scattered):
    base_exprs = [
        "id % 20 AS day",
        "id % 20 < 6 AS is_recent",
        "pmod(hash(id), 9973) / 9973D AS even",
    ]
    column_exprs = {
        "shifted": "even + if(is_recent, -0.1D, 0D)",
        "widened": "(even - 0.5) * if(is_recent, 3, 1)",
        "tied": "double(even < if(is_recent, 0.3, 0.1))",
        "constant": "0.1D",
        "apart": "double(is_recent)",
        "new": "if(is_recent, even, double('nan'))",
    }
    df = spark.range(0, 200_000, 1, 6).selectExpr(*base_exprs)
    df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    daily_df = summaries.build_summaries(
        df, ["even", *column_exprs], ["day", "is_recent"]
    )
    drift_rows = collect_rows(summaries.compare_summaries(daily_df, []))
    values_pdf = df.toArrow().to_pandas()
    assert {row["column_name"] for row in drift_rows} == {"even", *column_exprs} - {
        "new"
    }
    for row in drift_rows:
        values = values_pdf[row["column_name"]].to_numpy()
        assert_drift_metrics_match(
            row, values[values_pdf.is_recent], values[~values_pdf.is_recent]
        )


def test_compares_ranges_from_stored_summaries_without_raw_readings(
    spark, tmp_path, out_dir
):
    data_dir = sample_dir("sf0.001")
    profiling.profile_date_ranges(spark, data_dir, out_dir, deliveries=1)
    rows = collect_rows(
        profiling.compare_date_ranges(spark, str(tmp_path), out_dir, range_days=[1, 3])
    )
    panel_sql = f"FROM ({preprocess_sql.PREPARE_PANEL}) WHERE date IS NOT NULL"
    panel_pdf = run_sql(panel_sql, data_dir).to_pandas()
    assert len(rows) == (len(set(panel_pdf.date)) - 7) * 2 * len(
        profiling.PANEL_MEASURES
    )
    dates = np.array(panel_pdf.date, "datetime64[D]")
    for row in rows:
        age_days = (np.datetime64(row["end_date"]) - dates).astype(int)
        values = panel_pdf[row["column_name"]].to_numpy(float)
        samples = (
            values[(age_days >= lag) & (age_days < lag + row["range_days"])]
            for lag in (0, 7)
        )
        assert_drift_metrics_match(row, *samples)
