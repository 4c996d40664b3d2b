"""Jobs that backtest the bandit pricing policy on historical data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltfare.config import (
    DEFAULT_ASSUMPTIONS,
    EXPLORING_BANDIT,
    FORECAST_BOOSTING,
    GREEDY_BANDIT,
    Assumptions,
    BanditConfig,
    BoostingConfig,
)
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import percent_gain, stable_round
from voltfare.models import forecast
from voltfare.models.validation import regression_metrics
from voltfare.operators import demand, doubly_robust, evaluation, off_policy, tariffs
from voltfare.operators.demand import DECISION_KEY
from voltfare.operators.learning import BacktestResult, Scenario, run_backtest
from voltfare.operators.ordering import sort_report
from voltfare.operators.policy import CELL_SCHEMA, PRIOR_POLICY
from voltfare.plans.network import Network
from voltfare.runtime import materialize, run_concurrently, create_small_df
from voltfare.sources.folder import Folder
from voltfare.sources.schemas import HEADLINE_METRICS

# Columns logged for each decision of an exploration run.
LOGGED_COLUMNS = (
    *DECISION_KEY,
    "predicted_util",
    "util_bin",
    "total_volume",
    "explored",
    "bandit_tariff_kwh",
    "q_before",
    "reward",
)


def _run_hindsight_backtest(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[Scenario],
    assume: Assumptions,
) -> BacktestResult:
    return run_backtest(
        Network(spark, data_dir, assume).hindsight_signal(), scenarios, assume=assume
    )


def _default_policy_tariffs() -> dict[str, Column]:
    """Return the tariff expressions of the flat, rule-based and initial bandit policies."""
    return {
        "flat": F.col("base_tariff_kwh"),
        "rule": F.col("rule_tariff_kwh"),
        "bandit": tariffs.greedy_tariff(PRIOR_POLICY),
    }


def _build_log_with_reward_estimates(
    spark: SparkSession, data_dir: str, bandit: BanditConfig, assume: Assumptions
) -> DataFrame:
    """Return an exploration run's decision log with propensities and reward model estimates."""
    result = _run_hindsight_backtest(
        spark, data_dir, [Scenario(bandit, assume.elasticity)], assume
    )
    extra_cols = ["propensity", "base_tariff_kwh", "rule_tariff_kwh", "discount_prob"]
    log_df = off_policy.add_propensity(result.decisions_with_q()).select(
        *LOGGED_COLUMNS, *extra_cols
    )
    return doubly_robust.add_reward_model(materialize(log_df))


def backtest_greedy(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Backtest the policy without exploration, and return its Q-table after each episode."""
    result = _run_hindsight_backtest(
        spark, data_dir, [Scenario(GREEDY_BANDIT, assume.elasticity)], assume
    )
    q_value = stable_round("q").alias("q")
    return result.q_tables().select(
        "episode", "util_bin", "tariff", "chosen", q_value, "n"
    )


def backtest_exploring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bandit: BanditConfig = EXPLORING_BANDIT,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Backtest the policy with exploration, and return every decision with its reward.

    The learned policy is written to ``final_policy``.
    """
    result = _run_hindsight_backtest(
        spark, data_dir, [Scenario(bandit, assume.elasticity)], assume
    )
    final_policy = result.steps[-1].after if result.steps else PRIOR_POLICY
    q_table_df = create_small_df(spark, final_policy.cells(), CELL_SCHEMA)
    Folder(spark, out_dir).write(
        "final_policy", sort_report(q_table_df, "util_bin", "tariff")
    )
    return result.decisions_with_q().select(*LOGGED_COLUMNS)


def evaluate_policies_offline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bandit: BanditConfig = EXPLORING_BANDIT,
    bootstrap: off_policy.BootstrapConfig = off_policy.BootstrapConfig(),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Run off-policy evaluation using only the decision log of an exploration run.

    The target policies are the ``flat`` tariff, the fixed ``rule`` and the initial ``bandit``.
    Overwrites ``policy_estimates`` with their mean reward, revenue gain and confidence intervals.
    Returns a row per logged decision and policy, with the importance weight and policy estimates.
    """
    result = _run_hindsight_backtest(
        spark, data_dir, [Scenario(bandit, assume.elasticity)], assume
    )
    target_tariffs = _default_policy_tariffs()
    weighted_df = off_policy.add_importance_weights(
        off_policy.add_propensity(result.decisions_with_q()), target_tariffs
    )
    weight_cols = ["target_tariff_kwh", "propensity", "weight"]
    weighted_df = materialize(
        weighted_df.select("policy", *LOGGED_COLUMNS, *weight_cols)
    )
    estimates_df = off_policy.estimate_policy_value(
        weighted_df, bootstrap=bootstrap, assume=assume
    )
    stored_df = Folder(spark, out_dir).write(
        "policy_estimates", sort_report(estimates_df, "policy")
    )
    return weighted_df.join(
        F.broadcast(stored_df.select("policy", *off_policy.ESTIMATE_COLUMNS)), "policy"
    )


def compare_reward_estimators(
    spark: SparkSession,
    data_dir: str,
    bandit: BanditConfig = EXPLORING_BANDIT,
    bootstrap: off_policy.BootstrapConfig = off_policy.BootstrapConfig(),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare importance-weighted, direct and doubly robust reward estimates for three policies.

    Estimates come from an exploration log and are reported alongside the reward projected from the
    assumed elasticity. In a backtest that projection is the ground truth, so it shows which
    estimator is reliable before one is used on a production log.
    """
    log_df = _build_log_with_reward_estimates(spark, data_dir, bandit, assume)
    weighted_df = off_policy.add_importance_weights(log_df, _default_policy_tariffs())
    estimates_df = doubly_robust.compare_estimators(weighted_df, bootstrap, assume)
    return sort_report(estimates_df, "policy", "estimator")


def improve_policy_offline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bandit: BanditConfig = EXPLORING_BANDIT,
    bootstrap: off_policy.BootstrapConfig = off_policy.BootstrapConfig(),
    least_tries: int = doubly_robust.MIN_SAMPLES,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Propose a new tariff for a utilization bin only if an exploration log shows a significant gain.

    Q-values reflect only their last few dozen rewards. This job uses the full log, with confidence
    intervals, to compare against the initial policy. Overwrites ``policy_proposal``.
    """
    log_df = _build_log_with_reward_estimates(spark, data_dir, bandit, assume)
    improvements_df = doubly_robust.evaluate_policy_improvements(
        log_df, PRIOR_POLICY, bootstrap, least_tries
    )
    proposal_df = sort_report(improvements_df, "util_bin", "tariff")
    return Folder(spark, out_dir).write("policy_proposal", proposal_df)


def backtest_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    elasticities: Sequence[float] = (-0.2, -0.3, -0.4),
    learning_rates: Sequence[float] = (0.01, 0.1, 0.5),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Measure the greedy backtest's sensitivity to the assumed elasticity and the learning rate."""
    scenarios = [
        Scenario(replace(GREEDY_BANDIT, learning_rate=rate), elasticity)
        for elasticity, rate in product(elasticities, learning_rates)
    ]
    agg_exprs = alias_columns(
        mean_tariff=stable_round(F.avg("bandit_tariff_kwh"), 2),
        mean_reward=stable_round(F.avg("reward"), 4),
        revenue_gain_pct=evaluation.revenue_figures(assume)["revenue_gain_pct"],
        charger_util_change=evaluation.utilization_figures()["charger_util_change"],
    )
    decisions_df = _run_hindsight_backtest(
        spark, data_dir, scenarios, assume
    ).decisions()
    return decisions_df.groupBy("elasticity", "learning_rate", "episode").agg(
        *agg_exprs
    )


def exploration_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[float] = (0.0, 0.05, 0.15, 0.3, 0.5),
    seeds: int = 10,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Rank exploration rates by revenue gain, and measure the variation across seeds.

    Returns one row per rate, with statistics of the runs' revenue gain over all episodes and their
    mean reward, tariff and explored fraction. A rate of 0 is deterministic, so it runs only once.
    """
    scenarios = [
        Scenario(
            replace(EXPLORING_BANDIT, exploration_rate=rate, seed=seed),
            assume.elasticity,
        )
        for rate in rates
        for seed in range(seeds if rate else 1)
    ]
    decisions_df = _run_hindsight_backtest(
        spark, data_dir, scenarios, assume
    ).decisions()
    mean_cols = {
        "mean_reward": "reward",
        "mean_tariff": "bandit_tariff_kwh",
        "explored_share": "explored",
    }
    runs_df = decisions_df.groupBy("exploration_rate", "seed").agg(
        percent_gain(F.sum("bandit_total_revenue"), F.sum("base_total_revenue")).alias(
            "gain"
        ),
        *(F.avg(column).alias(name) for name, column in mean_cols.items()),
    )
    agg_exprs = alias_columns(
        runs=F.count("*"),
        mean_gain_pct=stable_round(F.avg("gain"), 3),
        std_gain_pct=stable_round(F.coalesce(F.stddev_samp("gain"), F.lit(0.0)), 3),
        min_gain_pct=stable_round(F.min("gain"), 3),
        max_gain_pct=stable_round(F.max("gain"), 3),
        **{name: stable_round(F.avg(name), 4) for name in mean_cols},
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("mean_gain_pct"), "exploration_rate")
    )
    rate_stats_df = runs_df.groupBy("exploration_rate").agg(*agg_exprs)
    return sort_report(rate_stats_df.withColumn("gain_rank", rank), "exploration_rate")


def walk_forward_pricing(
    spark: SparkSession,
    data_dir: str,
    bandit: BanditConfig = EXPLORING_BANDIT,
    trees: BoostingConfig = FORECAST_BOOSTING,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Backtest without look-ahead bias, pricing each episode with a forecast fit on earlier ones.

    The first episode is used only for training. Each later episode gets a row with the headline
    metrics and the forecast error on hourly utilization. The refits are independent of each other
    and of the policy, so they run concurrently.
    """
    panel_df = Network(spark, data_dir, assume).utilization("volume", episodic=True)
    sums = {"volume": F.sum("volume"), "queue_total": F.sum("queue_length_proxy")}
    period_df = panel_df.withColumnRenamed("episode", "period")
    examples_df = materialize(forecast.build_hourly_examples(period_df, **sums))
    hourly_df = examples_df.withColumn("episode", F.col("period"))

    episodes = range(assume.episodes, 0, -1)
    refit_tasks = (
        partial(forecast.predict_period, hourly_df, episode, trees)
        for episode in episodes
    )
    predictions_df = materialize(
        reduce(DataFrame.unionByName, run_concurrently(spark, *refit_tasks))
    )
    demand_df = predictions_df.withColumn(
        "queue_length_proxy", F.col("queue_total") / F.col("slots")
    )
    signal_df = demand.build_pricing_signal(
        demand.aggregate_district_hours(demand_df, assume=assume, slots=F.col("slots"))
    )

    result = run_backtest(
        signal_df, [Scenario(bandit, assume.elasticity)], assume=assume
    )
    metrics_df = evaluation.episode_metrics(
        result.decisions(), demand.mean_queue(hourly_df), assume
    )
    errors_df = regression_metrics(
        predictions_df, forecast.TARGET, "predicted_util", ["episode"]
    )
    report_df = metrics_df.join(errors_df, "episode").selectExpr(
        "episode",
        "decisions",
        "rmse AS forecast_rmse",
        "r2 AS forecast_r2",
        *HEADLINE_METRICS,
    )
    return sort_report(report_df, "episode")
