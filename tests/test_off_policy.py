from math import exp, factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import row_by_row
from tests.support import assert_same_rows, collect_rows, run_sql
from voltfare.config import ALLOWED_TARIFFS, BanditConfig
from voltfare.functions.draws import poisson_count, uniform
from voltfare.operators import learning, off_policy, tariffs
from voltfare.operators.policy import PRIOR_POLICY
from voltfare.plans import backtests, pricing, pricing_sql
from voltfare.runtime import create_small_df

WEIGHTED_SCHEMA = (
    "policy string, grid_id long, weight double, reward double, "
    "total_volume double, bandit_tariff_kwh double"
)


def make_weighted_df(spark, rows):
    names = [column.split()[0] for column in WEIGHTED_SCHEMA.split(", ")]
    return create_small_df(
        spark, (dict(zip(names, row)) for row in rows), WEIGHTED_SCHEMA
    )


def test_counts_are_poisson_distributed(spark):
    draws_df = spark.range(400_000).select(uniform(1, "test", "id").alias("draw"))
    counts = dict(draws_df.groupBy(poisson_count(F.col("draw"))).count().collect())
    for count in range(6):
        assert counts[count] / 400_000 == pytest.approx(
            exp(-1) / factorial(count), abs=0.003
        )


def test_confidence_intervals_cover_true_value_of_target_policy(spark):
    signal_df = spark.range(9600).selectExpr(
        "int(id % 4) + 1 AS episode",
        "id DIV 48 AS grid_id",
        "int(id DIV 4 % 12) AS hour",
        "(pmod(hash(id DIV 48), 70) + pmod(hash(id), 30)) / 100 AS mean_predicted_util",
        "double(1 + pmod(hash(id, 1), 9)) AS total_volume",
        "0D AS congestion_prob",
        "0D AS discount_prob",
    )
    rule_df = tariffs.recommend(signal_df).withColumn(
        "bandit_tariff_kwh", F.col("rule_tariff_kwh")
    )
    gain = 100 * (F.sum("bandit_total_revenue") / F.sum("base_total_revenue") - 1)
    true_values = (
        tariffs.add_outcome(tariffs.add_revenue(rule_df))
        .agg(F.avg("reward"), gain)
        .first()
    )

    scenarios = [learning.Scenario(BanditConfig(seed=seed), -0.3) for seed in range(20)]
    log_df = off_policy.add_propensity(
        learning.run_backtest(signal_df, scenarios).decisions()
    )
    weighted_df = off_policy.add_importance_weights(
        log_df, {"rule": F.col("rule_tariff_kwh")}
    )
    runs = collect_rows(
        off_policy.estimate_policy_value(
            weighted_df, ["scenario"], off_policy.BootstrapConfig(500)
        )
    )
    for metric, true_value, max_width in zip(
        ("reward", "gain"), true_values, (0.15, 6)
    ):
        assert (
            sum(
                run[f"{metric}_low"] <= true_value <= run[f"{metric}_high"]
                for run in runs
            )
            >= 18
        )
        assert (
            max(run[f"{metric}_high"] - run[f"{metric}_low"] for run in runs)
            < max_width
        )
        mean = np.mean([run[f"{metric}_estimate"] for run in runs])
        assert mean == pytest.approx(true_value, abs=max_width / 10)


def test_bounds_are_percentiles_of_district_level_bootstrap(spark, scattered):
    rng = np.random.default_rng(2)
    weights = rng.exponential(size=25)
    rewards = rng.uniform(-1, 1, 25)
    rows = [("p", n, weights[n] / 40, rewards[n], 1.0, 15.0) for n in range(25)] * 40
    (actual,) = collect_rows(
        off_policy.estimate_policy_value(make_weighted_df(spark, rows))
    )
    resample_counts = rng.poisson(size=(200_000, 25))
    resampled = resample_counts @ (weights * rewards) / (resample_counts @ weights)
    assert 0.01 < np.mean(resampled < actual["reward_low"]) < 0.04
    assert 0.96 < np.mean(resampled < actual["reward_high"]) < 0.99
    effective_sample_size = 40 * weights.sum() ** 2 / (weights @ weights)
    assert actual["effective_decisions"] == pytest.approx(effective_sample_size)


def test_dominant_policy_wins_despite_overlapping_intervals(spark):
    rewards = np.random.default_rng(3).uniform(-0.9, 0.9, 20)
    lifts = {"better": 0.01, "worse": 0.0}
    rows = [
        (p, n, 1.0, rewards[n] + lifts[p], 1.0, 15.0) for p in lifts for n in range(20)
    ]
    better, worse = collect_rows(
        off_policy.estimate_policy_value(make_weighted_df(spark, rows)), "policy"
    )
    assert better["reward_low"] < worse["reward_estimate"]
    assert (better["reward_wins"], worse["reward_wins"]) == (1, 0)


def test_episode_gains_lie_within_confidence_intervals(spark, odd_dir):
    rows = collect_rows(pricing.episode_gain_intervals(spark, odd_dir), "episode")
    summary_sql = f"FROM ({pricing_sql.TARIFF_SUMMARY}) ORDER BY episode"
    for row, summary in zip(
        rows, run_sql(summary_sql, odd_dir).to_pylist(), strict=True
    ):
        assert row["decisions"] == summary["decisions"]
        assert row["gain_estimate"] == pytest.approx(summary["overall_gain_pct"])
        assert row["gain_low"] < row["gain_estimate"] < row["gain_high"]


def test_estimates_are_null_when_total_weight_is_zero(spark):
    rows = [("never", 1, 0.0, 1.0, 5.0, 12.0), ("unsold", 1, 2.0, 0.5, 3.0, 12.0)]
    rows += [("unsold", 2, 2.0, 0.5, -3.0, 12.0)]
    zero_weight, zero_volume = collect_rows(
        off_policy.estimate_policy_value(make_weighted_df(spark, rows)), "policy"
    )
    assert [zero_weight[name] for name in off_policy.ESTIMATE_COLUMNS] == [None] * 6
    assert [zero_volume[name] for name in off_policy.ESTIMATE_COLUMNS] == [0.5] * 3 + [
        None
    ] * 3
    assert off_policy.estimate_policy_value(make_weighted_df(spark, [])).isEmpty()


def test_offline_evaluation_weights_exploration_log_by_inverse_propensity(
    spark, odd_dir, out_dir
):
    result_df = backtests.evaluate_policies_offline(spark, odd_dir, out_dir)
    log_df = backtests.backtest_exploring(spark, odd_dir)
    assert_same_rows(result_df.where("policy = 'rule'").select(*log_df.columns), log_df)
    targets_sql = f"""
        SELECT unnest(['flat', 'rule', 'bandit']) AS policy, episode, grid_id, hour,
            unnest([15, rule_tariff_kwh, bandit_tariff_kwh]) AS target_tariff_kwh
        FROM ({pricing_sql.TARIFF_DECISIONS})"""
    expected = run_sql(targets_sql, odd_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)

    episodes = list(row_by_row.simulate_episodes(collect_rows(log_df)))
    start_policies = [PRIOR_POLICY, *(episode.after for episode in episodes)]
    greedy_tariffs = {
        episode.number: policy.best_tariffs()
        for episode, policy in zip(episodes, start_policies)
    }
    result_pdf = result_df.toPandas()
    for row in result_pdf.itertuples():
        is_greedy = row.bandit_tariff_kwh == greedy_tariffs[row.episode][row.util_bin]
        propensity = 0.15 / len(ALLOWED_TARIFFS[row.util_bin]) + 0.85 * is_greedy
        matches_target = row.bandit_tariff_kwh == row.target_tariff_kwh
        assert (row.propensity, row.weight) == pytest.approx(
            (propensity, matches_target / propensity)
        )

    stored_estimates = run_sql(
        "FROM policy_estimates ORDER BY policy", out_dir
    ).to_pylist()
    for estimates, (_, policy_pdf) in zip(
        stored_estimates, result_pdf.groupby("policy"), strict=True
    ):
        mean_tariff = np.average(
            policy_pdf.bandit_tariff_kwh,
            weights=policy_pdf.weight * policy_pdf.total_volume,
        )
        assert estimates["gain_estimate"] == pytest.approx(
            100 * (9 * mean_tariff / 134.14 - 1)
        )
        mean_reward = np.average(policy_pdf.reward, weights=policy_pdf.weight)
        assert estimates["reward_estimate"] == pytest.approx(mean_reward)
        assert all(
            set(policy_pdf[name]) == {estimates[name]}
            for name in off_policy.ESTIMATE_COLUMNS
        )
