"""Derive tariffs from the demand signal, and compute their revenue and demand response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import (
    DEFAULT_ASSUMPTIONS,
    GREEDY_BANDIT,
    Assumptions,
    BanditConfig,
)
from voltfare.functions.columns import alias_columns
from voltfare.functions.draws import uniform
from voltfare.functions.numeric import (
    clip,
    to_indicator,
    percent_change,
    percent_gain,
    stable_round,
    classify_price_zone,
)
from voltfare.operators.demand import DECISION_KEY
from voltfare.operators.policy import PRIOR_POLICY, Policy, allowed_tariffs, util_bin
from voltfare.sources.schemas import ZONES

# Rule-based tariffs per kWh. The strong tiers also require high (surge) or low (discount) revenue.
STRONG_SURGE, MILD_SURGE = 21.0, 18.0
STRONG_DISCOUNT, MILD_DISCOUNT = 8.0, 12.0

# An hour is low-revenue if its sessions earn less than this fraction of a typical session.
WEAK_HOUR_SHARE = 0.8

# Pairs of revenue score and the percent gain it must exceed; any lower gain scores -1.
REVENUE_SCORES = ((1.0, 10), (0.5, 0), (0.0, -10), (-0.5, -25))

# Reward weights (revenue, utilization) for underused and congested districts.
UNDERUSED_WEIGHTS = (0.2, 0.8)
CONGESTED_WEIGHTS = (0.4, 0.6)

# Utilization score per unit of utilization change in the desired direction, before clipping to 1.
UTIL_SCORE_SCALE = 10

DECISION_COLUMNS = (
    *DECISION_KEY,
    "predicted_util",
    "util_bin",
    "pricing_action",
    "bandit_tariff_kwh",
    "rule_tariff_kwh",
    "base_tariff_kwh",
    "predicted_revenue_this_hour",
    "total_volume",
    "is_cbd",
    "total_chargers",
    "congestion_prob",
    "discount_prob",
)
REVENUE_COLUMNS = (
    "bandit_rev_per_session",
    "bandit_total_revenue",
    "rule_rev_per_session",
    "rule_total_revenue",
    "base_total_revenue",
    "bandit_revenue_gain_pct",
    "rule_revenue_gain_pct",
    "off_peak_sessions",
    "in_discount_zone",
)
RECOMMENDATION_COLUMNS = (*DECISION_COLUMNS, *REVENUE_COLUMNS, "explored")


def classify(signal: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS) -> DataFrame:
    """Add ``util_bin`` and ``pricing_action``, then round the signal to four decimals."""
    util = F.col("deciding_util")
    return signal.withColumn(
        "deciding_util", stable_round("mean_predicted_util")
    ).withColumns(
        {
            "util_bin": util_bin(util),
            "pricing_action": classify_price_zone(
                util, assume.discount_below, assume.surge_above
            ),
            "predicted_util": stable_round(util, 4),
            "congestion_prob": stable_round("congestion_prob", 4),
            "discount_prob": stable_round("discount_prob", 4),
            "base_tariff_kwh": F.lit(float(assume.base_tariff)),
        }
    )


def rule_tariff(
    hourly_revenue: Column, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> Column:
    """Return the rule-based tariff for a row's ``pricing_action`` and hourly revenue."""
    action = F.col("pricing_action")
    revenue = stable_round(hourly_revenue)
    is_high_revenue = revenue > assume.session_revenue
    is_low_revenue = revenue < stable_round(
        F.lit(WEAK_HOUR_SHARE * assume.session_revenue)
    )
    return (
        F.when(
            action == "surge",
            F.when(is_high_revenue, STRONG_SURGE).otherwise(MILD_SURGE),
        )
        .when(
            action == "discount",
            F.when(is_low_revenue, STRONG_DISCOUNT).otherwise(MILD_DISCOUNT),
        )
        .otherwise(float(assume.base_tariff))
    )


def add_rule_tariff(
    classified: DataFrame,
    hourly: DataFrame | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Add ``rule_tariff_kwh`` and the session revenue used to derive it.

    Args:
        classified: Output of :func:`classify`.
        hourly: ``hour`` of day and ``hourly_revenue``, which is averaged per hour. Missing hours
            default to the typical session revenue, so if omitted only the mild tiers apply.
        assume: Business assumptions.
    """
    revenue = F.lit(float(assume.session_revenue))
    if hourly is not None:
        by_hour = hourly.filter(F.col("hour").between(0, 23)).groupBy("hour")
        lookup_df = by_hour.agg(F.avg("hourly_revenue").alias("hourly_revenue"))
        classified = classified.join(F.broadcast(lookup_df), "hour", "left")
        revenue = F.coalesce("hourly_revenue", revenue)
    return classified.withColumns(
        {
            "hourly_revenue": revenue,
            "predicted_revenue_this_hour": stable_round(revenue, 2),
            "rule_tariff_kwh": rule_tariff(revenue, assume),
        }
    )


def add_exploration(
    classified: DataFrame, rate: Column | float, seed: Column | int
) -> DataFrame:
    """Add ``explored`` and, on those rows, a uniformly sampled allowed ``tried_tariff``."""
    candidates = allowed_tariffs()
    should_explore = uniform(seed, "explore", *DECISION_KEY) < rate
    sampled_tariff = F.get(
        candidates,
        (uniform(seed, "tariff", *DECISION_KEY) * F.size(candidates)).cast("int"),
    )
    return classified.withColumns(
        {
            "explored": to_indicator(should_explore),
            "tried_tariff": F.when(should_explore, sampled_tariff),
        }
    )


def greedy_tariff(policy: Policy) -> Column:
    """Return the best tariff under ``policy`` for a row's ``util_bin``."""
    tariff_by_bin = F.create_map(
        *(F.lit(x) for entry in policy.best_tariffs().items() for x in entry)
    )
    return tariff_by_bin[F.col("util_bin")]


def add_bandit_tariff(explored: DataFrame, best_tariff: Column) -> DataFrame:
    """Add ``bandit_tariff_kwh``: the sampled tariff on exploration rows, else ``best_tariff``."""
    tariff = F.coalesce("tried_tariff", best_tariff).cast("double")
    return explored.withColumn("bandit_tariff_kwh", tariff)


def add_revenue(
    decisions: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add the revenue under the bandit and rule-based tariffs, holding volume constant."""
    volume = F.col("total_volume")
    base_revenue = assume.session_revenue * volume
    columns = {
        "base_total_revenue": base_revenue,
        "off_peak_sessions": volume * F.col("discount_prob"),
        "in_discount_zone": to_indicator(
            F.col("predicted_util") < assume.discount_below
        ),
    }
    for policy_name in ("bandit", "rule"):
        session_revenue = F.col(f"{policy_name}_tariff_kwh") * assume.session_kwh
        revenue = session_revenue * volume
        columns[f"{policy_name}_rev_per_session"] = session_revenue
        columns[f"{policy_name}_total_revenue"] = revenue
        columns[f"{policy_name}_revenue_gain_pct"] = stable_round(
            percent_change(revenue, base_revenue), 3
        )
    return decisions.withColumns(columns)


def recommend(
    signal: DataFrame,
    policy: Policy = PRIOR_POLICY,
    bandit_config: BanditConfig = GREEDY_BANDIT,
    hourly: DataFrame | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Price every signal row with the fixed rule and with ``policy``, without updating it."""
    return (
        signal.transform(classify, assume)
        .transform(add_rule_tariff, hourly, assume)
        .transform(add_exploration, bandit_config.exploration_rate, bandit_config.seed)
        .transform(add_bandit_tariff, greedy_tariff(policy))
        .transform(add_revenue, assume)
    )


def demand_factor(price_change_pct: Column, elasticity: Column | float) -> Column:
    """Return the demand multiplier for a percent change in price."""
    return 1 + elasticity * price_change_pct / 100


def demand_adjusted_tariff(
    tariff: Column | float, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> Column | float:
    """Return the elasticity-adjusted revenue of ``tariff`` per kWh of flat-tariff demand."""
    change_pct = 100 * (tariff - assume.base_tariff) / assume.base_tariff
    return tariff * demand_factor(change_pct, assume.elasticity)


def add_price_response(decisions: DataFrame, elasticity: Column | float) -> DataFrame:
    """Add the percent change from the flat to the bandit tariff and the resulting utilization."""
    change_pct = percent_change("bandit_tariff_kwh", "base_tariff_kwh")
    simulated_util = F.col("predicted_util") * demand_factor(
        F.col("price_change_pct"), elasticity
    )
    price_change_df = decisions.withColumn("price_change_pct", change_pct)
    return price_change_df.withColumn(
        "simulated_util_after", clip(simulated_util, 0, 1)
    )


def add_reward(
    responses: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add ``revenue_score`` and ``reward``, both in ``[-1, 1]``.

    In a balanced district the reward depends only on revenue. Otherwise it is weighted toward
    raising utilization in an underused district and lowering it in a congested one.
    """
    gain = F.col("bandit_revenue_gain_pct")
    util = F.col("predicted_util")
    score_tiers = (
        F.when(gain > threshold, score) for score, threshold in REVENUE_SCORES
    )
    scored_df = responses.withColumn(
        "revenue_score", F.coalesce(*score_tiers, F.lit(-1.0))
    )
    revenue_score = F.col("revenue_score")
    util_gain_score = clip(
        UTIL_SCORE_SCALE * (F.col("simulated_util_after") - util), -1, 1
    )

    def weighted_reward(weights: tuple[float, float], util_score: Column) -> Column:
        return weights[0] * revenue_score + weights[1] * util_score

    reward = (
        F.when(
            util < assume.discount_below,
            weighted_reward(UNDERUSED_WEIGHTS, util_gain_score),
        )
        .when(
            util > assume.surge_above,
            weighted_reward(CONGESTED_WEIGHTS, -util_gain_score),
        )
        .otherwise(revenue_score)
    )
    return scored_df.withColumn("reward", reward)


def add_outcome(
    decisions: DataFrame,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    elasticity: Column | None = None,
) -> DataFrame:
    """Add the price response and the reward; ``elasticity`` overrides the assumed value per row."""
    elasticity = F.lit(assume.elasticity) if elasticity is None else elasticity
    return add_reward(add_price_response(decisions, elasticity), assume)


def summarize_decisions(decisions: DataFrame) -> DataFrame:
    """Aggregate recommendation counts, mean tariffs and overall revenue gain per episode."""
    recommendation = F.col("pricing_recommendation")
    bandit_revenue = F.sum("bandit_total_revenue")
    base_revenue = F.sum("base_total_revenue")
    agg_exprs = alias_columns(
        decisions=F.count("*"),
        **{f"{zone}_recommended": F.count_if(recommendation == zone) for zone in ZONES},
        mean_bandit_tariff=F.avg("bandit_tariff_kwh"),
        mean_rule_tariff=F.avg("rule_tariff_kwh"),
        total_bandit_revenue=bandit_revenue,
        total_base_revenue=base_revenue,
        overall_gain_pct=percent_gain(bandit_revenue, base_revenue),
    )
    return decisions.groupBy("episode").agg(*agg_exprs)
