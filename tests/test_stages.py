"""Test how the demand, pricing and monitoring stages exchange outputs and share a decision log."""

from dataclasses import replace

import pytest

from tests.support import assert_same_rows, run_sql, sample_dir
from voltfare.config import EXPLORING_BANDIT, Assumptions, BoostingConfig
from voltfare.plans import pricing, pricing_sql

SMALL_BOOSTING = BoostingConfig(trees=4, depth=4)
SHORT_RUN_ASSUMPTIONS = Assumptions(episodes=2)


def test_decision_log_appends_new_runs_and_is_idempotent_on_retry(
    spark, odd_dir, out_dir
):
    def count_log_rows():
        return run_sql("FROM decision_log", out_dir).num_rows

    pricing.recommend_tariffs(spark, odd_dir, out_dir)
    num_episodes = count_log_rows()
    log_df = pricing.decision_log(spark, odd_dir, out_dir).drop("logged_at")
    assert_same_rows(log_df, run_sql(pricing_sql.LOG_ENTRIES, odd_dir))
    pricing.recommend_tariffs(spark, odd_dir, out_dir)
    assert count_log_rows() == 4 * num_episodes
    pricing.recommend_tariffs(
        spark, odd_dir, out_dir, replace(EXPLORING_BANDIT, seed=7)
    )
    assert count_log_rows() == 5 * num_episodes
    pricing.recommend_tariffs(spark, sample_dir("sf0.001"), out_dir)
    assert count_log_rows() == 5 * num_episodes + 15


def test_missing_policy_raises_file_not_found(spark, odd_dir, out_dir):
    with pytest.raises(FileNotFoundError):
        pricing.evaluate_episodes(spark, odd_dir, policy_dir=out_dir)
