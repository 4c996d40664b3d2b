import random
from statistics import fmean

import pytest

from tests import row_by_row
from tests.support import collect_rows, run_sql
from voltfare.config import BanditConfig
from voltfare.operators import learning
from voltfare.operators.demand import DECISION_KEY
from voltfare.operators.policy import PRIOR_POLICY, Policy
from voltfare.plans import backtests, pricing_sql
from voltfare.runtime import create_small_df


@pytest.fixture(scope="module")
def classified(odd_dir):
    return run_sql(pricing_sql.TARIFF_DECISIONS, odd_dir).to_pylist()


def train_policy(spark, rewards, learning_rate=0.1, tariff=8):
    rows = (
        {
            "plan": "p",
            "step": step,
            "util_bin": "medium",
            "tariff": tariff,
            "reward": reward,
        }
        for step, reward in enumerate(rewards)
    )
    schema = "plan string, step int, util_bin string, tariff int, reward double"
    df = create_small_df(spark, rows, schema).repartition(3)
    return Policy.from_cells(
        collect_rows(learning.learn_from_priors(df, ["plan"], ["step"], learning_rate))
    )


def assert_replayable(decisions, **settings):
    """Assert that a row-by-row replay reproduces ``decisions`` and return its final policy."""
    episodes = list(row_by_row.simulate_episodes(decisions, **settings))
    replayed = [row for episode in episodes for row in episode.decisions]
    for actual_col, reference_col in [
        ("bandit_tariff_kwh", "tariff"),
        ("q_before",) * 2,
        ("reward",) * 2,
    ]:
        expected = [row[reference_col] for row in replayed]
        assert [row[actual_col] for row in decisions] == pytest.approx(
            expected, abs=1e-11
        )
    return episodes[-1].after


def test_q_value_depends_on_reward_order(spark):
    assert train_policy(spark, [1.0, 0.0]).q["medium", 8] == pytest.approx(0.09)
    assert train_policy(spark, [0.0, 1.0]).q["medium", 8] == pytest.approx(0.1)


def test_q_value_converges_geometrically_to_constant_reward(spark):
    assert train_policy(spark, [-1.0] * 44).q["medium", 8] == pytest.approx(
        -1 + 0.9**44, abs=1e-12
    )


def test_tariff_outside_action_space_leaves_policy_unchanged(spark):
    assert train_policy(spark, [1.0], tariff=9) == PRIOR_POLICY


@pytest.mark.parametrize("rate", [0.0, 0.0001, 1.0])
def test_long_reward_sequence_matches_sequential_updates(spark, scattered, rate):
    rng = random.Random(0)
    rewards = [rng.uniform(-1, 1) for _ in range(20_000)]
    q = 0.0
    for reward in rewards:
        q += rate * (reward - q)
    policy = train_policy(spark, rewards, rate)
    assert (policy.q["medium", 8], policy.n["medium", 8]) == (
        pytest.approx(q, abs=1e-12),
        20_000,
    )


def test_scenarios_across_partitions_match_reference(spark, scattered):
    rng = random.Random(3)
    rows = [
        {"episode": episode, "grid_id": grid_id, "hour": hour}
        | {
            "mean_predicted_util": rng.random(),
            "total_volume": rng.choice([0.0, 1.0, 5.5]),
        }
        for episode in (1, 2, 5)
        for grid_id in range(-10, 15)
        for hour in range(24)
    ]
    schema = (
        "episode int, grid_id bigint, hour int, mean_predicted_util double, total_volume double, "
        "congestion_prob double, discount_prob double"
    )
    scenarios = [
        learning.Scenario(BanditConfig(0.4, 0.02, seed=1), -0.3),
        learning.Scenario(BanditConfig(1.0, 0.5, seed=2), -0.9),
        learning.Scenario(BanditConfig(0.0, 0.1, seed=3), -0.1),
    ]
    backtest = learning.run_backtest(
        create_small_df(spark, rows, schema).repartition(4), scenarios
    )
    decisions = collect_rows(backtest.decisions_with_q(), *DECISION_KEY)
    final_policies = {step.scenario: step.after for step in backtest.steps}
    for scenario_id, (bandit, elasticity) in enumerate(scenarios):
        scenario_decisions = [
            row for row in decisions if row["scenario"] == scenario_id
        ]
        assert len(scenario_decisions) == len(rows)
        expected = assert_replayable(
            scenario_decisions, rate=bandit.learning_rate, elasticity=elasticity
        )
        assert (final_policies[scenario_id].q, final_policies[scenario_id].n) == (
            pytest.approx(expected.q),
            expected.n,
        )


def test_greedy_backtest(spark, odd_dir, classified):
    results = collect_rows(backtests.backtest_greedy(spark, odd_dir))
    episodes = {
        episode.number: episode for episode in row_by_row.simulate_episodes(classified)
    }
    assert len(results) == 35 * len(episodes)
    for row in results:
        episode, state_action = episodes[row["episode"]], (
            row["util_bin"],
            row["tariff"],
        )
        assert row["q"] == pytest.approx(episode.after.q[state_action], abs=1e-9)
        assert (row["n"], row["chosen"]) == (
            episode.after.n[state_action],
            state_action in episode.best.items(),
        )


def test_epsilon_greedy_backtest(spark, odd_dir, out_dir, classified):
    decisions = collect_rows(
        backtests.backtest_exploring(spark, odd_dir, out_dir), *DECISION_KEY
    )
    assert len(decisions) == len(classified)
    assert fmean(row["explored"] for row in decisions) == pytest.approx(0.15, abs=0.06)
    expected = assert_replayable(decisions)
    stored_policy = Policy.from_cells(run_sql("FROM final_policy", out_dir).to_pylist())
    assert (stored_policy.q, stored_policy.n) == (pytest.approx(expected.q), expected.n)


def test_parameter_sweep(spark, odd_dir, classified):
    results = collect_rows(
        backtests.backtest_parameter_sweep(spark, odd_dir), "episode"
    )
    for elasticity in (-0.2, -0.3, -0.4):
        for rate in (0.01, 0.1, 0.5):
            rows = [
                r
                for r in results
                if (r["elasticity"], r["learning_rate"]) == (elasticity, rate)
            ]
            episodes = row_by_row.simulate_episodes(
                classified, rate=rate, elasticity=elasticity
            )
            for row, episode in zip(rows, episodes, strict=True):
                row_by_row.assert_headline_metrics(
                    row, episode.headline(elasticity=elasticity)
                )
                rewards, tariffs = (
                    [d[k] for d in episode.decisions] for k in ("reward", "tariff")
                )
                assert row["mean_reward"] == pytest.approx(fmean(rewards), abs=5.1e-5)
                assert row["mean_tariff"] == pytest.approx(fmean(tariffs), abs=5.1e-3)


def test_exploration_sweep(spark, odd_dir, classified):
    sweep_df = backtests.exploration_rate_sweep(
        spark, odd_dir, rates=[0.0, 0.5], seeds=4
    )
    greedy, exploring = collect_rows(sweep_df, "exploration_rate")
    decisions = [
        row
        for episode in row_by_row.simulate_episodes(classified)
        for row in episode.decisions
    ]
    weighted_tariff = fmean(
        [d["tariff"] for d in decisions], [d["total_volume"] for d in decisions]
    )
    assert greedy["mean_gain_pct"] == pytest.approx(
        100 * (9 * weighted_tariff / 134.14 - 1), abs=5.1e-4
    )
    assert (greedy["runs"], greedy["std_gain_pct"], exploring["runs"]) == (1, 0, 4)
    assert (
        exploring["min_gain_pct"]
        < exploring["mean_gain_pct"]
        < exploring["max_gain_pct"]
    )
    assert exploring["explored_share"] == pytest.approx(0.5, abs=0.05)
    assert (greedy["gain_rank"] == 1) == (
        greedy["mean_gain_pct"] >= exploring["mean_gain_pct"]
    )
