"""Jobs that fit, apply and explain the demand and revenue models."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare import __version__
from voltfare.config import (
    DEFAULT_ASSUMPTIONS,
    DEMAND_BOOSTING,
    FORECAST_BOOSTING,
    REVENUE_BOOSTING,
    Assumptions,
    BoostingConfig,
)
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import stable_round
from voltfare.models import (
    attribution,
    calibration,
    conformal,
    drift,
    elasticity,
    forecast,
    revenue,
)
from voltfare.models import demand as demand_model
from voltfare.models.boosting import Regressor
from voltfare.models.validation import regression_metrics, sample
from voltfare.operators import audit_log, demand, episodes
from voltfare.operators.ordering import sort_report
from voltfare.operators.panel import PANEL_KEY
from voltfare.plans.network import Network
from voltfare.plans.pricing_run import append_to_log
from voltfare.plans.stage_inputs import PREDICTED_HOURS
from voltfare.runtime import (
    checksum,
    fingerprint,
    materialize,
    run_concurrently,
    get_shared_folder,
)
from voltfare.sources import model_store, schemas
from voltfare.sources.folder import Folder, require_columns, materialize_to_scratch

DEMAND_MODEL = "demand_model"
REVENUE_MODEL = "revenue_model"
FIT_COLUMNS = (*PANEL_KEY, demand_model.TARGET, "is_holdout", "prediction")

# Number of days at the end of the panel held out to test forecasts.
TEST_DAYS = 3

# Lengths of the calibration window, which precedes the test period, and of the drift baseline
# window at the start of the panel.
CALIBRATION_DAYS = 3
BASELINE_DAYS = 7


def model_panel(network: Network, *extra_columns: str) -> DataFrame:
    """Materialize the demand model's columns to a scratch table, as fitting rereads them."""
    panel = network.demand_panel()
    columns = demand_model.columns_for(extra_columns)
    if (set(columns) - set(panel.columns)) & set(schemas.PANEL.names):
        panel = network.panel_table()
    require_columns(panel, columns, "the panel")
    return Folder(network.spark).write("model_panel", panel.select(*columns))


def _save_demand_model(
    model: Regressor, holdout_df: DataFrame, out: Folder
) -> DataFrame:
    """Write metrics for the scored ``holdout_df``, then save the model and return the metrics."""
    metrics = regression_metrics(holdout_df, demand_model.TARGET, "prediction")
    stored_metrics = out.write("demand_model_scores", metrics)
    model_store.save(out, DEMAND_MODEL, model)
    return stored_metrics


def _fit_demand_model(
    panel: DataFrame, trees: BoostingConfig, reuse: bool
) -> Regressor:
    """Fit the model and cache it in the shared folder, or load a cached one if ``reuse`` is set.

    Fitting is deterministic, so the cache key covers the data, config and software versions.
    """
    cache = Folder(panel.sparkSession, get_shared_folder(panel.sparkSession))
    data_checksum = checksum(demand_model.examples(panel, trees))
    cache_key = f"{DEMAND_MODEL}-{fingerprint(trees, data_checksum, __version__, panel.sparkSession.version)}"
    if reuse and (cached_name := model_store.find(cache, cache_key)):
        return model_store.load(cache, cached_name)
    model = demand_model.fit(panel, trees)
    model_store.save(cache, f"{cache_key}-{uuid.uuid4().hex}", model)
    return model


def load_or_fit_demand_model(
    panel: DataFrame, out: Folder, trees: BoostingConfig
) -> Regressor:
    """Load the demand model from ``out``, first fitting it on ``panel`` if none is saved."""
    if not model_store.is_saved(out, DEMAND_MODEL):
        model = _fit_demand_model(panel, trees, reuse=True)
        holdout_df = demand_model.examples(panel, trees).filter("is_holdout = 1")
        _save_demand_model(model, model.predict(holdout_df), out)
    return model_store.load(out, DEMAND_MODEL)


def explain_demand_model(
    model: Regressor,
    panel: DataFrame,
    out: Folder,
    seed: int,
    background_rows: int = attribution.BACKGROUND_ROWS,
) -> DataFrame:
    """Store ``shapley_values`` and ``feature_importance``, and return them joined."""
    fit_config = replace(DEMAND_BOOSTING, seed=seed, features=tuple(model.features))
    examples = demand_model.examples(panel, fit_config)
    holdout_df = examples.filter("is_holdout = 1")
    train_df = examples.filter("is_holdout = 0")
    sample_df = materialize(
        sample(holdout_df, PANEL_KEY, attribution.EXPLAINED_ROWS, seed)
    )
    shapley_df = attribution.shapley_values(
        model, sample_df, train_df, PANEL_KEY, seed, background_rows
    )
    stored_df = out.write("shapley_values", shapley_df)
    importance = out.write("feature_importance", attribution.importance(stored_df))
    return stored_df.join(importance, "feature").select(
        *stored_df.columns, *importance.columns[1:]
    )


class RevenueFit(NamedTuple):
    """Revenue model outputs: scored sessions, holdout metrics and hourly mean predictions."""

    scored: DataFrame
    scores: DataFrame
    hourly: DataFrame


def fit_and_save_revenue_model(
    sessions: DataFrame, out: Folder, trees: BoostingConfig
) -> RevenueFit:
    """Fit and save a revenue model, and write ``revenue_model_scores`` and ``revenue_by_hour``."""
    examples = materialize_to_scratch(
        revenue.examples(sessions, trees.seed, trees.features)
    )
    model = revenue.fit(examples, trees)
    scored_df = materialize_to_scratch(model.predict(examples, "predicted_revenue"))
    holdout_df = scored_df.filter("is_holdout = 1")
    metrics = regression_metrics(
        holdout_df, revenue.TARGET, "predicted_revenue", decimals=2
    )
    stored_metrics, hourly_df, _ = run_concurrently(
        out.spark,
        partial(out.write, "revenue_model_scores", metrics),
        partial(out.write, "revenue_by_hour", revenue.by_hour(scored_df)),
        partial(model_store.save, out, REVENUE_MODEL, model),
    )
    return RevenueFit(scored_df, stored_metrics, hourly_df)


def _add_score_columns(
    rows: DataFrame, metrics: DataFrame, names: Sequence[str]
) -> DataFrame:
    metrics_row = metrics.first()
    return rows.withColumns(
        {name: F.lit(metrics_row[name]).cast("double") for name in names}
    )


def train_demand_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = DEMAND_BOOSTING,
) -> DataFrame:
    """Fit and save the charger utilization model, evaluating it on a 20% holdout of the panel.

    Writes every valid row with its unclipped prediction to ``demand_model_fit`` and returns
    those rows with the holdout metrics.
    """
    out = Folder(spark, out_dir)
    panel = model_panel(Network(spark, data_dir), *trees.features)
    model = _fit_demand_model(panel, trees, reuse=False)
    predictions = model.predict(demand_model.examples(panel, trees))
    fit_df = out.write("demand_model_fit", predictions.select(*FIT_COLUMNS))
    metrics = _save_demand_model(model, fit_df.filter("is_holdout = 1"), out)
    return _add_score_columns(fit_df, metrics, ["rmse", "mae", "r2"])


def _fit_feature_set(
    panel: DataFrame, levels: Bucketizer, out: Folder, name: str, trees: BoostingConfig
) -> DataFrame:
    """Fit and save a model for one feature set and return the reloaded model's predictions."""
    prefix = f"feature_set_{name}"
    model_store.save(out, prefix, demand_model.fit(panel, trees, levels))
    model = model_store.load(out, prefix)
    predictions = model.predict(demand_model.examples(panel, trees))
    name_col = F.lit(name).alias("feature_set")
    fit_df = out.write(f"{prefix}_fit", predictions.select(name_col, *FIT_COLUMNS))
    metrics = regression_metrics(
        fit_df.filter("is_holdout = 1"), demand_model.TARGET, "prediction"
    )
    summary = metrics.select(name_col, F.lit(model.features).alias("features"), "*")
    return _add_score_columns(
        fit_df, out.write(f"{prefix}_scores", summary), ["rmse", "mae", "r2"]
    )


def compare_demand_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_sets: Mapping[str, Sequence[str]] = demand_model.FEATURE_SETS,
    trees: BoostingConfig = DEMAND_BOOSTING,
) -> DataFrame:
    """Run a feature ablation by fitting one demand model per feature set.

    By default, compares all features with those available before the slot. Every model uses the
    same holdout and the same rows: those with no missing value in any feature set. Each model is
    saved as ``feature_set_<name>``, along with ``feature_set_<name>_fit`` and ``..._scores``.
    Returns each feature set's rows with their unclipped predictions and holdout metrics.
    """
    if not feature_sets:
        raise ValueError("there must be at least one feature set")
    for name, features in feature_sets.items():
        if not (name.isidentifier() and features):
            raise ValueError(f"feature set {name!r} needs features and a one-word name")
    all_features = [
        feature for features in feature_sets.values() for feature in features
    ]
    out = Folder(spark, out_dir)
    panel = model_panel(Network(spark, data_dir), *all_features).dropna(
        subset=sorted(set(all_features))
    )
    levels = demand_model.shared_levels(
        panel, replace(trees, features=tuple(dict.fromkeys(all_features)))
    )
    fit = partial(_fit_feature_set, panel, levels, out)
    fit_tasks = (
        partial(fit, name, replace(trees, features=tuple(features)))
        for name, features in feature_sets.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *fit_tasks))


def score_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = DEMAND_BOOSTING,
) -> DataFrame:
    """Predict utilization for every valid panel row and overwrite ``scored_panel``.

    Uses the demand model saved in ``out_dir``, fitting one only if none exists.
    """
    out = Folder(spark, out_dir)
    panel = model_panel(Network(spark, data_dir), *trees.features)
    model = load_or_fit_demand_model(panel, out, trees)
    scored_df = demand_model.score(panel, model)
    return out.write("scored_panel", scored_df.select(*demand_model.PREDICTION_COLUMNS))


def predict_demand_signal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = DEMAND_BOOSTING,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Run the demand stage: aggregate predictions by episode, district and hour of day.

    Reuses a saved model, overwrites ``episode_predictions`` and logs ``predict_demand``. Downstream
    stages use this signal for pricing when ``out_dir`` is passed as their ``signal_dir``.
    """
    network = Network(spark, data_dir, assume)
    out = Folder(spark, out_dir)
    panel = model_panel(network, *trees.features)
    model = load_or_fit_demand_model(panel, out, trees)
    episode_df = episodes.label_episodes(panel, network.episode_ends())
    scored_df = out.write(
        "episode_predictions", demand_model.score(episode_df, model, assume)
    )
    combined_df = scored_df.unionByName(
        model.unscorable(episode_df), allowMissingColumns=True
    )
    hourly_df = out.write(
        PREDICTED_HOURS, demand.aggregate_district_hours(combined_df, assume=assume)
    )
    entries = audit_log.entries(
        demand.summarize_signal(demand.build_pricing_signal(hourly_df)),
        ["predict_demand"],
    )
    append_to_log(
        out, entries, "predict_demand_signal", network.version(), model.trees.uid
    )
    return demand.build_pricing_signal(hourly_df)


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = DEMAND_BOOSTING,
    background_rows: int = attribution.BACKGROUND_ROWS,
) -> DataFrame:
    """Explain the demand model with Shapley values for a sample of 500 holdout rows."""
    out = Folder(spark, out_dir)
    panel = model_panel(Network(spark, data_dir), *trees.features)
    model = load_or_fit_demand_model(panel, out, trees)
    return explain_demand_model(model, panel, out, trees.seed, background_rows)


def train_revenue_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = REVENUE_BOOSTING,
) -> DataFrame:
    """Fit and save the session revenue model, evaluating it on a 20% holdout of the sessions.

    Returns every session that has a station, with its prediction and the holdout metrics.
    """
    sessions = Network(spark, data_dir).session_table()
    scored_df, metrics, _ = fit_and_save_revenue_model(
        sessions, Folder(spark, out_dir), trees
    )
    columns = [
        "session_id",
        "connection_time",
        revenue.TARGET,
        "is_holdout",
        "predicted_revenue",
    ]
    return _add_score_columns(scored_df.select(*columns), metrics, ["rmse", "r2"])


def revenue_by_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = REVENUE_BOOSTING,
) -> DataFrame:
    """Fit the revenue model and write its mean prediction per hour for use by the tariff rule."""
    sessions = Network(spark, data_dir).session_table()
    return fit_and_save_revenue_model(sessions, Folder(spark, out_dir), trees).hourly


def _add_test_period(panel: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Add ``period``: 0 for the last ``days`` days, decreasing by one for each earlier day.

    Rows without a timestamp or charger count are dropped.
    """
    valid_df = panel.dropna(subset=["timestamp", "charger_count"])
    (max_date,) = valid_df.agg(F.max("date")).first()
    day_offset = F.datediff("date", F.lit(max_date)) + (days - 1)
    return valid_df.withColumn("period", F.least(day_offset, F.lit(0)))


def baseline_demand_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a naive baseline: each district's mean utilization by hour.

    The mean is computed over the earlier days and evaluated on the last three.
    """
    panel = _add_test_period(Network(spark, data_dir).utilization())
    grouped_history = panel.filter("period < 0").groupBy("grid_id", "hour")
    baseline_df = grouped_history.agg(F.avg("charger_util_rate").alias("usual_util"))
    test_df = panel.filter("period = 0").join(baseline_df, ["grid_id", "hour"])
    return regression_metrics(
        test_df, "charger_util_rate", "usual_util", by=["grid_id"]
    )


def forecast_demand_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: BoostingConfig = FORECAST_BOOSTING,
) -> DataFrame:
    """Forecast the last three days from earlier data only, with no leakage from the test period.

    Overwrites ``demand_forecast`` and ``demand_forecast_scores``.
    """
    out = Folder(spark, out_dir)
    panel = _add_test_period(Network(spark, data_dir).utilization())
    hourly_df = forecast.predict_period(
        materialize(forecast.build_hourly_examples(panel)), 0, trees
    )
    predictions = hourly_df.select(*forecast.HOUR_KEY, "predicted_util")
    test_df = panel.filter("period = 0").join(predictions, list(forecast.HOUR_KEY))
    columns = [*PANEL_KEY, "timestamp", "charger_util_rate", "predicted_util"]
    stored_df = out.write("demand_forecast", test_df.select(*columns))
    out.write("demand_forecast_scores", regression_metrics(stored_df, *columns[-2:]))
    return stored_df


def calibrate_congestion_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    coverage: float = calibration.COVERAGE,
    trees: BoostingConfig = FORECAST_BOOSTING,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Calibrate and evaluate congestion probabilities and prediction intervals for the forecast.

    The last three days are the ``test`` split and the three before them the ``calibration`` split.
    The forecast is trained only on days before both splits. The result is empty if the training or
    calibration period has no rows. Overwrites ``congestion_forecast`` and
    ``congestion_calibration``, and writes test metrics to ``congestion_forecast_scores``,
    ``..._districts`` and ``..._reliability``.
    """
    out = Folder(spark, out_dir)
    panel = Network(spark, data_dir, assume).utilization()
    period_df = _add_test_period(panel, CALIBRATION_DAYS + TEST_DAYS)
    examples = materialize(forecast.build_hourly_examples(period_df))
    (max_date,) = examples.agg(F.max("date")).first()
    is_test = F.datediff(F.lit(max_date), "date") < TEST_DAYS
    hourly_df = forecast.predict_period(examples, 0, trees).select(
        *forecast.HOUR_KEY,
        F.when(is_test, "test").otherwise("calibration").alias("split"),
        stable_round("predicted_util", calibration.FORECAST_DECIMALS).alias(
            "predicted_util"
        ),
    )
    columns = [
        *PANEL_KEY,
        "split",
        "charger_util_rate",
        "predicted_util",
        "is_congested",
    ]
    holdout_df = period_df.filter("period = 0").join(hourly_df, list(forecast.HOUR_KEY))
    forecasts = materialize_to_scratch(holdout_df.select(*columns))

    calibrator = calibration.calibrate(
        forecasts.filter("split = 'calibration'"), coverage
    )
    stored_df = out.write("congestion_forecast", calibrator.apply(forecasts))
    test_df = stored_df.filter("split = 'test'")
    reports = {
        "congestion_forecast_scores": calibrator.scores(test_df, assume.surge_above),
        "congestion_forecast_districts": calibrator.scores(
            test_df, assume.surge_above, ["grid_id"]
        ),
        "congestion_forecast_reliability": calibration.reliability_table(test_df),
        "congestion_calibration": calibrator.as_table(spark),
    }
    run_concurrently(
        spark, *(partial(out.write, *report) for report in reports.items())
    )
    return stored_df.drop("is_congested")


def calibrate_district_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_dir: str | None = None,
    coverage: float = calibration.COVERAGE,
    trees: BoostingConfig = FORECAST_BOOSTING,
) -> DataFrame:
    """Calibrate a conformal interval per district and compare it with the shared interval.

    ``forecast_dir`` is the output folder of :func:`calibrate_congestion_forecast`; if omitted, that
    job is run first. Districts with too few calibration rows fall back to the shared half-width.
    Overwrites ``district_half_widths`` and ``district_intervals``, and returns the test coverage
    of both intervals for each district.
    """
    out = Folder(spark, out_dir)
    if forecast_dir is None:
        calibrate_congestion_forecast(spark, data_dir, out.root, coverage, trees)
    source = Folder(spark, forecast_dir or out.root)
    keys = ["grid_id"]
    forecasts = spark.read.parquet(source.path("congestion_forecast"))
    shared_calibration = calibration.Calibration.from_table(
        spark.read.parquet(source.path("congestion_calibration"))
    )
    errors = conformal.error_counts(forecasts.filter("split = 'calibration'"), keys)
    half_widths = out.write(
        "district_half_widths", conformal.compute_half_widths(errors, keys, coverage)
    )
    test_df = forecasts.filter("split = 'test'").drop("split")
    intervals = conformal.add_intervals(
        test_df, half_widths, keys, shared_calibration.half_width
    )
    agg_exprs = alias_columns(
        test_rows=F.count("*"),
        coverage=F.avg(conformal.is_covered(F.col("half_width"))),
        shared_half_width=F.lit(shared_calibration.half_width),
        shared_coverage=F.avg(conformal.is_covered(shared_calibration.half_width)),
    )
    return (
        out.write("district_intervals", intervals)
        .groupBy(*half_widths.columns)
        .agg(*agg_exprs)
    )


def recalibrate_intervals_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = CALIBRATION_DAYS,
    coverage: float = calibration.COVERAGE,
) -> DataFrame:
    """Recalibrate each district's interval daily from recent errors and return its coverage.

    No model is fitted: the forecast is the district's mean for that hour on earlier days of the
    same type (weekday or weekend). Each day's half-width uses the preceding ``days`` days,
    excluding the day itself. Overwrites ``daily_half_widths``, which also covers upcoming days.
    """
    panel = (
        Network(spark, data_dir)
        .utilization()
        .dropna(subset=["timestamp", "charger_count"])
    )
    examples = forecast.build_hourly_examples(
        panel.withColumn("period", F.unix_date("date"))
    )
    prediction = stable_round(
        "past_like_day_util", calibration.FORECAST_DECIMALS
    ).alias("predicted_util")
    with_history = examples.filter(F.col("past_util") != forecast.MISSING_VALUE)
    util_counts = panel.groupBy(*forecast.HOUR_KEY, "charger_util_rate").count()
    forecasts = util_counts.join(
        with_history.select(*forecast.HOUR_KEY, prediction), list(forecast.HOUR_KEY)
    )

    errors = materialize(
        conformal.error_counts(forecasts, ["grid_id", "date"], F.col("count"))
    )
    half_widths = conformal.compute_trailing_half_widths(
        errors, ["grid_id"], days, coverage
    )
    stored_df = Folder(spark, out_dir).write("daily_half_widths", half_widths)
    return conformal.empirical_coverage(errors, stored_df, ["grid_id", "date"])


def monitor_demand_drift(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("charger_util_rate", "rolling_3h_volume"),
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Measure each district's daily demand drift against the network's first ``baseline_days``.

    The saved demand model is never retrained automatically. A growing ``distance`` indicates that
    it needs retraining.
    """
    network = Network(spark, data_dir)
    required = ["timestamp", "charger_count"]
    baseline_end_expr = F.date_add(F.min("date"), baseline_days - 1)
    (baseline_end,) = (
        network.aligned().dropna(subset=required).agg(baseline_end_expr).first()
    )
    return drift.daily_drift(
        network.demand_panel().dropna(subset=required),
        columns,
        baseline_end or date.max,
    )


def estimate_price_elasticity(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Estimate the price elasticity of occupancy and volume to validate the assumed elasticity.

    Returns an estimate and its standard error for business districts, suburbs and both combined.
    """
    panel = Network(spark, data_dir, assume).aligned("price", "volume")
    return sort_report(
        elasticity.estimate_elasticity(panel, assume.elasticity), *elasticity.FIT_KEY
    )
