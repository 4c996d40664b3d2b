"""Test doubly robust rewards against a reference loop and on synthetic logs with known values."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, run_sql, sample_dir
from voltfare.config import ALLOWED_TARIFFS
from voltfare.operators import doubly_robust
from voltfare.operators.off_policy import BootstrapConfig
from voltfare.operators.policy import PRIOR_POLICY
from voltfare.plans import backtests, pricing_sql
from voltfare.runtime import create_small_df

LOG_SCHEMA = (
    "grid_id long, util_bin string, predicted_util double, bandit_tariff_kwh double, "
    "propensity double, reward double, total_volume double"
)


def decisions(util_bin, util_range, count, reward_fn, explores=0.3):
    """Yield epsilon-greedy decisions from the prior policy with noisy, tariff-dependent rewards."""
    rng = random.Random(count)
    allowed = ALLOWED_TARIFFS[util_bin]
    greedy_tariff = PRIOR_POLICY.best_tariffs()[util_bin]
    for i in range(count):
        tariff = rng.choice(allowed) if rng.random() < explores else greedy_tariff
        yield {
            "grid_id": i % 60,
            "util_bin": util_bin,
            "predicted_util": rng.uniform(*util_range),
            "bandit_tariff_kwh": float(tariff),
            "propensity": explores / len(allowed)
            + (1 - explores) * (tariff == greedy_tariff),
            "reward": reward_fn(tariff) + rng.gauss(0, 0.05),
            "total_volume": 1.0,
        }


def test_reward_is_out_of_fold_prediction_plus_weighted_residual(spark, scattered):
    log_df = create_small_df(
        spark,
        decisions("medium", (0.4, 0.6), 60, lambda tariff: tariff / 24),
        LOG_SCHEMA,
    )
    modelled_df = doubly_robust.add_reward_model(log_df)
    reward_cols = {
        str(t): doubly_robust.doubly_robust_reward(F.lit(t)) for t in (8, 15, 24, 99)
    }
    rows = collect_rows(modelled_df.withColumns(reward_cols))
    assert len(rows) == 60
    for row in rows:
        for tariff in map(int, reward_cols):
            same_tariff = (x for x in rows if x["bandit_tariff_kwh"] == tariff)
            out_of_fold = [x for x in same_tariff if x["fold"] != row["fold"]]
            bucket = int(20 * row["predicted_util"])
            same_bucket = [
                x for x in out_of_fold if int(20 * x["predicted_util"]) == bucket
            ]
            expected = fmean([x["reward"] for x in same_bucket or out_of_fold] or [0])
            if row["bandit_tariff_kwh"] == tariff:
                expected += (row["reward"] - expected) / row["propensity"]
            assert row[str(tariff)] == pytest.approx(expected)


def test_replaces_tariff_only_when_improvement_is_significant(spark):
    rows = [
        *decisions("medium", (0.4, 0.6), 3000, lambda tariff: -abs(tariff - 21) / 20),
        *decisions("high", (0.6, 0.8), 3001, lambda tariff: -abs(tariff - 18) / 20),
        *decisions("low", (0.2, 0.4), 100, lambda tariff: -tariff / 20),
        *decisions("very_low", (0, 0.2), 500, lambda tariff: -0.9, explores=0),
    ]
    log_df = doubly_robust.add_reward_model(create_small_df(spark, rows, LOG_SCHEMA))
    candidates = collect_rows(
        doubly_robust.evaluate_policy_improvements(
            log_df, PRIOR_POLICY, BootstrapConfig(300)
        )
    )
    chosen = {row["util_bin"]: row for row in candidates if row["chosen"]}
    tariffs = {util_bin: row["tariff"] for util_bin, row in chosen.items()}
    assert tariffs == {"medium": 21, "high": 18, "low": 12, "very_low": 12}
    assert (
        0.27
        < chosen["medium"]["advantage_low"]
        < chosen["medium"]["advantage_high"]
        < 0.33
    )
    assert sum(row["tries"] for row in candidates) == len(rows)


def test_doubly_robust_is_accurate_and_beats_weighted_estimator_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_rows(backtests.compare_reward_estimators(spark, data_dir))
    estimates = {(row["policy"], row["estimator"]): row for row in rows}
    expected = run_sql(
        f"SELECT avg(reward) FROM ({pricing_sql.DECISION_REWARDS})", data_dir
    )
    assert estimates["bandit", "projected"]["reward_estimate"] == pytest.approx(
        expected[0][0].as_py()
    )

    def abs_error(policy, estimator):
        estimate, truth = (
            estimates[policy, x]["reward_estimate"] for x in (estimator, "projected")
        )
        return abs(estimate - truth)

    policies = ("flat", "rule", "bandit")
    assert max(abs_error(policy, "doubly_robust") for policy in policies) < 0.01
    assert (
        sum(
            abs_error(policy, "doubly_robust") - abs_error(policy, "weighted")
            for policy in policies
        )
        < 0
    )


def test_empty_log_returns_no_improvements(spark):
    log_df = doubly_robust.add_reward_model(create_small_df(spark, [], LOG_SCHEMA))
    assert doubly_robust.evaluate_policy_improvements(log_df, PRIOR_POLICY).isEmpty()
