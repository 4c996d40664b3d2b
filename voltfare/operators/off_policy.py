"""Off-policy evaluation of tariff policies from the log of an exploring policy.

Logged decisions that match the target policy's tariff are weighted by their inverse propensity.
Self-normalizing by the sum of the weights keeps the estimate within the range of observed
outcomes (Swaminathan and Joachims, 2015).

Decisions within a district are correlated, so confidence intervals resample whole districts. A
Poisson bootstrap does this without knowing the district count: each district gets a Poisson(1)
weight. The log is first aggregated to four sums per district, and each task then computes partial
sums for every replicate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.columns import alias_columns
from voltfare.functions.draws import poisson_count, uniform
from voltfare.functions.numeric import to_indicator
from voltfare.operators.policy import allowed_tariffs
from voltfare.runtime import materialize

DRAWS_PER_TASK = 2_000_000
ESTIMATE_COLUMNS = tuple(
    f"{metric}_{suffix}"
    for metric in ("reward", "gain")
    for suffix in ("estimate", "low", "high")
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrap confidence intervals.

    Attributes:
        replicates: Number of resamples; 2,000 estimate a 2.5% tail to within about 0.35
            percentage points.
        confidence: Confidence level, the fraction of replicates that an interval covers.
        seed: Random seed for each district's weight in each replicate.
    """

    replicates: int = 2000
    confidence: float = 0.95
    seed: int = 42

    def __post_init__(self) -> None:
        if self.replicates < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "a bootstrap needs replicates and a confidence between 0 and 1"
            )


def add_propensity(log: DataFrame) -> DataFrame:
    """Add the logged tariff's ``propensity``, from ``exploration_rate`` and ``best_tariff``."""
    rate = F.col("exploration_rate")
    greedy_prob = F.when(
        F.col("bandit_tariff_kwh") == F.col("best_tariff"), 1 - rate
    ).otherwise(0.0)
    return log.withColumn("propensity", rate / F.size(allowed_tariffs()) + greedy_prob)


def add_importance_weights(log: DataFrame, targets: Mapping[str, Column]) -> DataFrame:
    """Replicate each decision per ``policy``, adding its ``target_tariff_kwh`` and ``weight``.

    Args:
        log: Decisions with their ``propensity``.
        targets: The tariff each named policy would have set. A policy can be evaluated only where
            the logging policy had a nonzero probability of choosing the same tariff.
    """
    target_structs = (
        F.struct(
            *alias_columns(policy=F.lit(name), target_tariff_kwh=tariff.cast("double"))
        )
        for name, tariff in targets.items()
    )
    is_match = F.col("target_tariff_kwh") == F.col("bandit_tariff_kwh")
    expanded = log.select("*", F.inline(F.array(*target_structs)))
    return expanded.withColumn(
        "weight", F.when(is_match, 1 / F.col("propensity")).otherwise(0.0)
    )


def estimate_policy_value(
    weighted_log: DataFrame,
    by: Sequence[str] = ("policy",),
    bootstrap: BootstrapConfig = BootstrapConfig(),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Estimate mean reward and percent revenue gain per policy (:data:`ESTIMATE_COLUMNS`).

    A metric and its bounds are null unless its weights have a positive sum; replicates without a
    positive sum are ignored. ``matches`` counts the decisions that agree with the policy, and
    ``effective_decisions`` is their effective sample size. If that is small, the interval is
    unreliable. All policies share the same bootstrap replicates, and ``reward_wins`` and
    ``gain_wins`` are the fractions of replicates in which no other policy does better. This
    paired comparison can distinguish two policies even if their intervals overlap.
    """
    weight = F.col("weight")
    weighted_volume = F.col("weight") * F.col("total_volume")
    metric_terms = {
        "weights": weight,
        "rewards": weight * F.col("reward"),
        "volumes": weighted_volume,
        "charges": weighted_volume * F.col("bandit_tariff_kwh"),
    }
    support_terms = {
        "decisions": F.lit(1),
        "matches": (weight > 0).cast("int"),
        "squares": weight**2,
    }
    sums = {name: F.sum(term) for name, term in (metric_terms | support_terms).items()}
    district_sums = materialize(
        weighted_log.groupBy(*by, "grid_id").agg(*alias_columns(**sums))
    )

    observed_aggs = alias_columns(
        decisions=F.sum("decisions"),
        matches=F.sum("matches"),
        effective_decisions=F.try_divide(F.sum("weights") ** 2, F.sum("squares")),
        **_metric_aggregates(F.lit(1), assume),
    )
    tail_prob = (1 - bootstrap.confidence) / 2
    replicates = _bootstrap_replicates(district_sums, by, bootstrap, assume)
    interval_aggs = {}
    output_cols = {}
    for metric in ("reward", "gain"):
        wins_col = f"{metric}_wins"
        best_value = F.max(metric).over(Window.partitionBy("replicate"))
        replicates = replicates.withColumn(
            wins_col, to_indicator(F.col(metric) == best_value)
        )
        metric_aggs = {
            f"{metric}_low": F.percentile(metric, tail_prob),
            f"{metric}_high": F.percentile(metric, 1 - tail_prob),
            wins_col: F.avg(wins_col),
        }
        interval_aggs |= metric_aggs
        output_cols[f"{metric}_estimate"] = F.col(metric)
        output_cols |= {
            name: F.when(F.isnotnull(metric), F.col(name)) for name in metric_aggs
        }

    intervals = replicates.groupBy(*by).agg(*alias_columns(**interval_aggs))
    joined = district_sums.groupBy(*by).agg(*observed_aggs).join(intervals, list(by))
    return joined.select(
        *by,
        "decisions",
        "matches",
        "effective_decisions",
        *alias_columns(**output_cols),
    )


def _metric_aggregates(sample_weight: Column, assume: Assumptions) -> dict[str, Column]:
    """Build reward and gain aggregates over district sums, each weighted by ``sample_weight``."""

    def weighted_mean(total_col: str, weight_col: str) -> Column:
        denominator = F.sum(sample_weight * F.col(weight_col))
        return F.when(
            denominator > 0, F.sum(sample_weight * F.col(total_col)) / denominator
        )

    revenue = assume.session_kwh * weighted_mean("charges", "volumes")
    gain = 100 * (revenue / assume.session_revenue - 1)
    return {"reward": weighted_mean("rewards", "weights"), "gain": gain}


def _bootstrap_replicates(
    district_sums: DataFrame,
    by: Sequence[str],
    bootstrap: BootstrapConfig,
    assume: Assumptions,
) -> DataFrame:
    """Compute each policy's metrics in each bootstrap replicate."""
    num_partitions = max(
        ceil(district_sums.count() * bootstrap.replicates / DRAWS_PER_TASK), 1
    )
    replicate_ids = F.explode(F.expr(f"sequence(1, {bootstrap.replicates})"))
    resampled = (
        district_sums.repartition(num_partitions, "grid_id")
        .withColumn("replicate", replicate_ids)
        .withColumn(
            "draw", uniform(bootstrap.seed, "bootstrap", "grid_id", "replicate")
        )
        .withColumn("times", poisson_count(F.col("draw")))
    )
    return resampled.groupBy(*by, "replicate").agg(
        *alias_columns(**_metric_aggregates(F.col("times"), assume))
    )
