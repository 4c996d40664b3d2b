"""Doubly robust evaluation of rarely logged tariffs, and safe policy improvement.

Importance weighting only uses the decisions that match the target policy. The doubly robust
estimator (Dudik, Langford and Li, 2011) predicts the reward of every decision and reweights only
the residuals. It is unbiased even with a poor reward model, and a better model lowers its variance.

The reward model is the mean logged reward of the same tariff at a similar utilization, cross-fitted
on other districts to avoid target leakage. The numbers of folds, levels and allowed tariffs bound
the lookup table at about a thousand rows, so it is broadcast and the log is never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import clip, to_indicator
from voltfare.operators import off_policy, tariffs
from voltfare.operators.off_policy import BootstrapConfig
from voltfare.operators.policy import Policy, allowed_tariffs
from voltfare.runtime import materialize

FOLDS = 5
UTIL_LEVELS = 20

# A tariff with fewer logged samples than this in a bin is neither adopted nor replaced in that bin.
MIN_SAMPLES = 30

# Grouping keys for the reward lookup, in fallback order from finest to coarsest.
_REWARD_GROUP_KEYS = {
    "level_rewards": ["fold", "util_bin", "level"],
    "bin_rewards": ["fold", "util_bin"],
}


def add_reward_model(log_df: DataFrame) -> DataFrame:
    """Add the columns :func:`expected_reward` needs. The log is read twice, so persist it first."""
    enriched_df = log_df.withColumns(
        {
            "fold": F.pmod(F.hash("grid_id"), FOLDS),
            "level": F.floor(clip(F.col("predicted_util"), 0, 1) * UTIL_LEVELS),
        }
    )
    tariff = F.col("bandit_tariff_kwh")
    allowed_df = enriched_df.filter(F.array_contains(allowed_tariffs(), tariff))
    fold_stats_df = allowed_df.groupBy("fold", "util_bin", "level", tariff).agg(
        *alias_columns(rewards=F.sum("reward"), tries=F.count("reward"))
    )
    other_folds = F.explode(F.array_remove(F.lit(list(range(FOLDS))), F.col("fold")))
    out_of_fold_df = materialize(fold_stats_df.withColumn("fold", other_folds))
    for name, keys in _REWARD_GROUP_KEYS.items():
        mean = F.try_divide(F.sum("rewards"), F.sum("tries")).alias("mean")
        mean_by_tariff = F.map_from_entries(
            F.collect_list(F.struct(tariff, "mean"))
        ).alias(name)
        lookup_df = (
            out_of_fold_df.groupBy(*keys, tariff)
            .agg(mean)
            .groupBy(*keys)
            .agg(mean_by_tariff)
        )
        enriched_df = enriched_df.join(F.broadcast(lookup_df), keys, "left")
    return enriched_df


def expected_reward(tariff: Column) -> Column:
    """Return the out-of-fold mean reward of ``tariff`` in similar decisions, or 0 without samples."""
    lookups = (
        F.try_element_at(name, tariff.cast("double")) for name in _REWARD_GROUP_KEYS
    )
    return F.coalesce(*lookups, F.lit(0.0))


def doubly_robust_reward(tariff: Column) -> Column:
    """Return :func:`expected_reward`, plus its importance-weighted residual where ``tariff`` was logged."""
    expected = expected_reward(tariff)
    correction = (F.col("reward") - expected) / F.col("propensity")
    return expected + F.when(
        tariff == F.col("bandit_tariff_kwh"), correction
    ).otherwise(0.0)


def compare_estimators(
    weighted_df: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate each policy's mean reward and confidence interval with four estimators.

    ``weighted`` uses importance weighting, ``modelled`` uses only the reward model (the direct
    method), and ``doubly_robust`` combines both. ``projected`` ignores the logged rewards and
    derives them from the assumed elasticity. The reward model is not refitted in the bootstrap, so
    the ``modelled`` interval omits that estimator's main source of error.

    Args:
        weighted_df: A log with :func:`add_reward_model` and
            :func:`~.off_policy.add_importance_weights` applied.
        bootstrap: Bootstrap settings for the confidence intervals.
        assumptions: Business assumptions.
    """
    target_tariff = F.col("target_tariff_kwh")
    unit_weight = F.lit(1.0)
    rewards = {
        "weighted": F.col("reward"),
        "modelled": expected_reward(target_tariff),
        "doubly_robust": doubly_robust_reward(target_tariff),
    }
    counterfactual_df = weighted_df.withColumns(rewards).withColumn(
        "bandit_tariff_kwh", target_tariff
    )
    projected_df = tariffs.add_outcome(
        tariffs.add_revenue(counterfactual_df, assumptions), assumptions
    )
    weights = {name: unit_weight for name in (*rewards, "projected")} | {
        "weighted": F.col("weight")
    }
    estimator_structs = (
        F.struct(
            *alias_columns(estimator=F.lit(name), weight=weight, reward=F.col(name))
        )
        for name, weight in weights.items()
    )
    long_df = projected_df.withColumnRenamed("reward", "projected").select(
        "policy",
        "grid_id",
        "total_volume",
        "bandit_tariff_kwh",
        F.inline(F.array(*estimator_structs)),
    )
    keys = ["policy", "estimator"]
    estimates_df = off_policy.estimate_policy_value(
        long_df, keys, bootstrap, assumptions
    )
    return estimates_df.select(
        *keys, "decisions", "reward_estimate", "reward_low", "reward_high"
    )


def evaluate_policy_improvements(
    log_df: DataFrame,
    current_policy: Policy,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Estimate each allowed tariff's ``advantage`` in mean reward over ``current_policy``, per bin.

    A tariff is significantly better if the lower confidence bound of its advantage is above zero,
    and both it and the current tariff have at least ``min_samples`` in the bin. The one with the
    highest lower bound is ``chosen``; if none qualifies, the current tariff is kept. Intervals are
    not corrected for multiple comparisons; raise the confidence level to allow for up to six per bin.

    Args:
        log_df: Decisions with their ``propensity``, and :func:`add_reward_model` applied.
        current_policy: The policy to improve on.
        bootstrap: Bootstrap settings for the confidence intervals.
        min_samples: Minimum number of logged samples needed to adopt or replace a tariff.
    """
    keys = ["util_bin", "tariff"]
    tariff = F.col("tariff")
    current_tariff = tariffs.greedy_tariff(current_policy)
    candidates_df = log_df.withColumn("tariff", F.explode(allowed_tariffs()))
    sample_counts_df = candidates_df.groupBy(*keys).agg(
        F.expr("count_if(tariff = bandit_tariff_kwh) AS tries")
    )
    advantage_cols = {
        "weight": F.lit(1.0),
        "reward": doubly_robust_reward(tariff) - doubly_robust_reward(current_tariff),
    }
    estimates_df = off_policy.estimate_policy_value(
        candidates_df.withColumns(advantage_cols), keys, bootstrap
    )
    advantages_df = estimates_df.join(sample_counts_df, keys).select(
        *keys,
        to_indicator(tariff == current_tariff).alias("is_current"),
        "decisions",
        "tries",
        F.col("reward_estimate").alias("advantage"),
        *(
            F.col(f"reward_{bound}").alias(f"advantage_{bound}")
            for bound in ("low", "high")
        ),
    )

    bin_window = Window.partitionBy("util_bin")
    lower_bound = F.col("advantage_low")
    current_samples = F.max(F.col("is_current") * F.col("tries")).over(bin_window)
    significant_gain = F.when(
        (F.least("tries", current_samples) >= min_samples) & (lower_bound > 0),
        lower_bound,
    )
    rank = F.row_number().over(
        bin_window.orderBy(F.desc("proven"), F.desc("is_current"), "tariff")
    )
    return (
        advantages_df.withColumn("proven", significant_gain)
        .withColumn("chosen", to_indicator(rank == 1))
        .drop("proven")
    )
