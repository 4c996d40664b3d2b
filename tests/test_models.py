"""Models are evaluated on holdout rows. Tests of the surrounding jobs use small ensembles."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests import odd_network
from tests.support import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
    sample_dir,
    settings,
    write_tables,
)
from voltfare.config import Assumptions, BoostingConfig
from voltfare.models import boosting, forecast, validation
from voltfare.models.levels import fit_bucketizer
from voltfare.models.validation import regression_metrics, sample
from voltfare.operators.demand import aggregate_district_hours
from voltfare.plans import backtests, modelling, preprocess_sql, pricing_sql

SMALL_BOOSTING = BoostingConfig(trees=8, depth=5, learning_rate=0.25)
KEY_COLUMNS = ["grid_id", "timestamp_idx"]


def r_squared(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


@pytest.fixture(scope="module")
def synthetic(spark):
    """Return data where ``y`` depends strongly on ``a``, weakly on ``b`` and not on ``constant``."""
    columns = ["id", "id % 20 AS a", "id DIV 20 % 7 AS b", "1.0D AS constant"]
    return (
        spark.range(2800)
        .selectExpr(*columns)
        .withColumn("y", F.expr("double(3 * a + b)"))
    )


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train the full-size demand model on the sample; return ``(data_dir, out_dir, predictions)``."""
    data_dir = sample_dir("sf0.001")
    out_dir = str(tmp_path_factory.mktemp("model"))
    predictions = (
        modelling.train_demand_model(spark, data_dir, out_dir).toArrow().to_pandas()
    )
    return data_dir, out_dir, predictions.set_index(KEY_COLUMNS).sort_index()


@pytest.fixture
def no_fitting(trained, monkeypatch):
    monkeypatch.setattr(
        boosting, "fit", lambda *_: pytest.fail("the saved model must be reused")
    )


def test_boosting_outperforms_single_tree(synthetic):
    def holdout_rmse(num_trees):
        config = BoostingConfig(num_trees, depth=3, learning_rate=0.25)
        model = boosting.fit(synthetic.where("id % 3 > 0"), ["a", "b"], "y", config)
        assert model.trees.getNumTrees == num_trees
        holdout_df = model.predict(synthetic.where("id % 3 = 0"))
        return regression_metrics(holdout_df, "y", "prediction").first()["rmse"]

    assert holdout_rmse(14) < 0.6 * holdout_rmse(1)


def test_each_tree_fits_residual_of_previous_trees(synthetic):
    config = BoostingConfig(trees=6, depth=2, row_share=1.0, feature_share=1.0)
    model = boosting.fit(synthetic, ["a", "b"], "y", config).trees
    points = [(a, b) for a in range(20) for b in range(7)]
    residual = np.array([3.0 * a + b for a, b in points])
    for tree_idx, (tree, weight) in enumerate(
        zip(model.trees, model.treeWeights, strict=True)
    ):
        outputs = np.array([tree.predict(Vectors.dense(point)) for point in points])
        # After the first tree, the target is the gradient of the squared error: twice the residual.
        target = 2 * residual if tree_idx else residual
        for leaf_value in set(outputs):
            assert target[outputs == leaf_value].mean() == pytest.approx(leaf_value)
        residual = residual - weight * outputs


def test_model_is_independent_of_row_order_and_parallelism(
    spark, synthetic, monkeypatch
):
    config = replace(SMALL_BOOSTING, task_rows=1000)
    baseline_model = boosting.fit(synthetic, ["a", "b"], "y", config)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        shuffled_df = synthetic.orderBy(F.hash("id")).repartition(5)
        shuffled_model = boosting.fit(shuffled_df, ["a", "b"], "y", config)
    assert_same_rows(
        baseline_model.predict(synthetic), shuffled_model.predict(synthetic)
    )


def test_model_learns_rare_binary_feature(spark):
    df = spark.range(200_000).selectExpr(
        "int(id < 2) AS flag", "if(id < 2, 100D, 4D) AS y"
    )
    model = boosting.fit(
        df, ["flag"], "y", BoostingConfig(trees=2, depth=1, row_share=1.0)
    )
    assert collect_column(model.predict(df.distinct()), "prediction", "flag") == [
        4,
        100,
    ]


def test_frequent_value_gets_one_bin_and_other_values_share_remaining_bins(
    spark, scattered
):
    df = spark.range(10_000).selectExpr("greatest(id - 4999, 0) AS x")
    (splits,) = fit_bucketizer(df, 10_000, ["x"], 10).getSplitsArray()
    bin_sizes, _ = np.histogram(collect_column(df, "x"), splits)
    assert list(bin_sizes) == [5000, 200, *[600] * 8]


def test_model_is_reused_only_for_same_training_data(
    spark, trained, no_fitting, odd_dir
):
    data_dir, _, predictions = trained
    scored_df = modelling.score_demand(spark, data_dir)
    assert collect_column(scored_df, "predicted_util", *KEY_COLUMNS) == list(
        predictions["prediction"].clip(0, 1)
    )
    with pytest.raises(pytest.fail.Exception, match="must be reused"):
        modelling.score_demand(spark, odd_dir)


def test_hours_are_weighted_by_slot_count(spark):
    hourly_df = spark.range(2).selectExpr(
        *(
            f"1 AS {name}"
            for name in (*forecast.FEATURES, "cbd", "dynamic_pricing", "volume")
        ),
        "id AS queue_length_proxy",
        "double(id) AS observed_util",
        "if(id = 0, 12, 4) AS slots",
    )
    examples_df = hourly_df.withColumn("period", F.explode(F.lit([1, 2])))
    predictions_df = forecast.predict_period(
        examples_df, 2, BoostingConfig(trees=2, row_share=1.0)
    )
    assert collect_column(predictions_df, "predicted_util") == [0.25, 0.25]

    observed_df = hourly_df.withColumnRenamed("observed_util", "predicted_util")
    (signal,) = collect_rows(
        aggregate_district_hours(observed_df, ["hour"], slots=F.col("slots"))
    )
    assert (signal["mean_predicted_util"], signal["discount_prob"]) == (0.25, 0.75)
    assert (signal["slots"], signal["queue_total"]) == (16, 4)


def test_demand_signal_aggregates_stored_predictions(spark, trained, no_fitting):
    data_dir, out_dir, _ = trained
    signal_df = modelling.predict_demand_signal(spark, data_dir, out_dir)
    aggregate_sql = """SELECT episode, grid_id, hour, avg(predicted_util) AS mean_predicted_util,
        avg(is_discount_zone) AS discount_prob FROM episode_predictions GROUP BY ALL"""
    expected = run_sql(aggregate_sql, out_dir)
    assert_same_rows(signal_df.select(*expected.column_names), expected)
    observed = run_sql(pricing_sql.DEMAND_SIGNAL, data_dir).to_pandas()
    joined = observed.merge(signal_df.toPandas(), on=["episode", "grid_id", "hour"])
    assert (
        r_squared(joined["mean_predicted_util_x"], joined["mean_predicted_util_y"])
        > 0.9
    )
    assert (
        run_sql("FROM decision_log", out_dir)["action"].to_pylist()
        == ["predict_demand"] * 15
    )


def test_shap_values_sum_to_holdout_predictions(spark, trained, no_fitting):
    data_dir, out_dir, predictions = trained
    shap_values = modelling.feature_attribution(spark, data_dir, out_dir).toPandas()
    shap_sums = shap_values.groupby(KEY_COLUMNS)["shap_value"].sum()
    assert (
        len(shap_values)
        == 11 * len(shap_sums)
        == 11 * min(500, predictions["is_holdout"].sum())
    )
    assert predictions.loc[shap_sums.index, "is_holdout"].all()
    (base_value,) = shap_values["base_value"].unique()
    assert list(shap_sums + base_value) == pytest.approx(
        list(predictions.loc[shap_sums.index, "prediction"])
    )
    importance = run_sql("FROM feature_importance", out_dir).to_pandas()
    assert len(importance) == 11 and importance["mean_abs_shap"].is_monotonic_decreasing


def test_revenue_model_beats_mean_baseline_and_tracks_hourly_actuals(spark, out_dir):
    predictions = modelling.train_revenue_model(
        spark, sample_dir("sf0.01"), out_dir
    ).toPandas()
    holdout = predictions[predictions["is_holdout"] == 1]
    r2 = r_squared(holdout["revenue_per_session"], holdout["predicted_revenue"])
    assert r2 > 0.3 and predictions["r2"][0] == pytest.approx(r2, abs=5.1e-5)

    hourly = run_sql("FROM revenue_by_hour", out_dir).to_pandas()
    hourly_means = predictions.groupby(predictions["connection_time"].dt.hour)[
        "predicted_revenue"
    ].mean()
    assert list(hourly["mean_predicted_revenue"]) == pytest.approx(list(hourly_means))
    assert list(hourly_means) == pytest.approx(
        list(hourly["mean_actual_revenue"]), rel=0.15
    )


def test_duplicates_are_numbered_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(validation, "COPIES_TOGETHER", 4)
    numbered_df = validation.number_duplicates(
        spark.range(11).selectExpr("if(id = 0, 1, NULL) AS x")
    )
    assert collect_column(numbered_df, "copy_no", "x", "copy_no") == [1, *range(1, 11)]
    assert "Sort" not in numbered_df._jdf.queryExecution().executedPlan().toString()


def test_forecast_is_accurate_on_last_three_days(spark, out_dir):
    predictions = modelling.forecast_demand_forward(
        spark, sample_dir("sf0.01"), out_dir
    ).toPandas()
    assert (
        predictions["timestamp"].dt.date.nunique() == 3
        and predictions["predicted_util"].between(0, 1).all()
    )
    r2 = r_squared(predictions["charger_util_rate"], predictions["predicted_util"])
    (stored_metrics,) = run_sql("FROM demand_forecast_scores", out_dir).to_pylist()
    assert r2 > 0.8 and stored_metrics["r2"] == pytest.approx(r2, abs=5.1e-5)


@pytest.fixture
def other_ending(tmp_path):
    """Write the ``odd_network`` tables with different readings in the final hours."""
    tables = odd_network.make_input_tables()
    for row in tables["occupancy_matrix"] + tables["volume_matrix"]:
        if row["timestamp_idx"] > odd_network.NUM_SLOTS - 60:
            row["cells"] = [9.0] * 5
    return write_tables(tmp_path / "other", **tables)


def test_forecast_has_no_leakage_from_test_period(spark, odd_dir, other_ending):
    baseline_df, perturbed_df = (
        modelling.forecast_demand_forward(spark, d) for d in (odd_dir, other_ending)
    )
    assert_same_rows(
        baseline_df.drop("charger_util_rate"), perturbed_df.drop("charger_util_rate")
    )
    panel = run_sql(preprocess_sql.PREPARE_PANEL, odd_dir).to_pandas()
    dates = panel.dropna(subset=["date", "charger_count"])["date"]
    assert (
        baseline_df.dropna().count() == (dates > dates.max() - timedelta(days=3)).sum()
    )


def test_walk_forward_pricing_has_no_lookahead_bias(spark, odd_dir, other_ending):
    baseline, perturbed = (
        collect_rows(
            backtests.walk_forward_pricing(spark, d, assume=Assumptions(episodes=3))
        )
        for d in (odd_dir, other_ending)
    )
    assert [row["episode"] for row in baseline] == [2, 3]
    assert baseline[0] == perturbed[0]
    assert baseline[1]["forecast_rmse"] != perturbed[1]["forecast_rmse"]
    for price_only_metric in ("charger_util_change", "customer_response_rate"):
        assert baseline[1][price_only_metric] == perturbed[1][price_only_metric]
