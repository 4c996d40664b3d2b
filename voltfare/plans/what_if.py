"""Jobs that evaluate proposed tariff plans against observed demand."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, GREEDY_BANDIT, Assumptions
from voltfare.functions.numeric import stable_round
from voltfare.operators import (
    demand,
    evaluation,
    learning,
    schedules,
    tariffs,
    versions,
)
from voltfare.operators.ordering import number_rows
from voltfare.operators.schedules import NOTICE_DAYS
from voltfare.plans.network import Network
from voltfare.runtime import materialize
from voltfare.sources.schemas import HEADLINE_METRICS

DISTRICT_HOUR = ("grid_id", "hour")


def _aggregate_hourly_demand(network: Network) -> DataFrame:
    """Aggregate observed demand by district and hour of day over the whole panel."""
    observed_df = demand.use_observed_utilization(network.utilization("volume"))
    return demand.aggregate_district_hours(observed_df, DISTRICT_HOUR, network.assume)


def _compute_plan_outcomes(network: Network, hours: DataFrame) -> DataFrame:
    """Compute the outcome of each current plan entry, using its tariff as the bandit tariff."""
    assume = network.assume
    entries = versions.valid_plan_entries(network.table("tariff_plans"))
    classified_df = tariffs.classify(demand.build_pricing_signal(hours), assume)
    return (
        versions.current_plan_entries(entries)
        .join(
            tariffs.add_rule_tariff(classified_df, assume=assume), list(DISTRICT_HOUR)
        )
        .withColumn("bandit_tariff_kwh", F.col("tariff_kwh"))
        .transform(tariffs.add_revenue, assume)
        .transform(tariffs.add_outcome, assume)
    )


def plan_price_response(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Project utilization and revenue gain for every planned tariff that has demand data."""
    network = Network(spark, data_dir, assume)
    return _compute_plan_outcomes(network, _aggregate_hourly_demand(network)).select(
        *versions.PLAN_KEY,
        "predicted_util",
        "util_bin",
        "pricing_action",
        "total_volume",
        "tariff_kwh",
        "price_change_pct",
        "simulated_util_after",
        F.col("bandit_revenue_gain_pct").alias("revenue_gain_pct"),
    )


def plan_scorecard(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Score the plans on the six headline metrics and rank them by revenue gain."""
    network = Network(spark, data_dir, assume)
    hours = materialize(_aggregate_hourly_demand(network))
    mean_queue = F.lit(demand.mean_queue(hours, by=()).first()["mean_queue"])
    metrics_df = evaluation.measure(
        _compute_plan_outcomes(network, hours), ["plan_name"], assume
    )
    scores_df = evaluation.add_waiting(metrics_df, mean_queue, assume)
    scorecard_df = scores_df.select("plan_name", "decisions", *HEADLINE_METRICS)
    ranked_df = number_rows(
        scorecard_df, "plan_rank", [F.desc("revenue_gain_pct"), "plan_name"]
    )
    return ranked_df.withColumn("plan_rank", F.col("plan_rank").cast("int"))


def update_q(
    spark: SparkSession,
    data_dir: str,
    learning_rate: float = GREEDY_BANDIT.learning_rate,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Learn a Q-table for each plan, treating its tariffs as the bandit's actions.

    Rewards are applied in district and hour order. Tariffs are rounded down to integers, and
    those outside the bandit's action space are ignored.
    """
    network = Network(spark, data_dir, assume)
    outcomes = _compute_plan_outcomes(network, _aggregate_hourly_demand(network))
    rewards = outcomes.withColumn("tariff", F.floor("tariff_kwh").try_cast("int"))
    q_table = learning.learn_from_priors(
        rewards, ["plan_name"], DISTRICT_HOUR, learning_rate
    )
    return q_table.withColumn("q", stable_round("q"))


def _replay_plans(network: Network, notice_days: float, *measures: str) -> DataFrame:
    entries = versions.valid_plan_entries(network.table("tariff_plans"))
    headers = network.table("matrix_headers")
    notice_period = timedelta(days=notice_days)
    intervals = schedules.build_schedule(
        entries, headers, notice_period, network.assume.base_tariff
    )
    sheets = network.timed_sheets("volume", *measures)
    return schedules.replay_schedule(intervals, sheets, headers, network.assume)


def replay_tariff_plans(
    spark: SparkSession,
    data_dir: str,
    notice_days: float = NOTICE_DAYS,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Replay each plan's history to get the effective tariff and revenue per district and slot.

    An entry is valid from ``notice_days`` after submission until the next entry takes effect. The
    flat tariff applies wherever a plan has no effective entry.
    """
    return _replay_plans(Network(spark, data_dir, assume), notice_days).drop("volume")


def replayed_plan_scorecard(
    spark: SparkSession,
    data_dir: str,
    notice_days: float = NOTICE_DAYS,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Report each plan's daily network coverage and revenue gain or loss."""
    replayed_df = _replay_plans(Network(spark, data_dir, assume), notice_days)
    return schedules.daily_scorecard(replayed_df, assume)


def compare_plans_to_charges(
    spark: SparkSession,
    data_dir: str,
    notice_days: float = NOTICE_DAYS,
    tolerance: float = 0.5,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare each plan's effective tariff with the price each district actually charged.

    Many districts already vary their prices, so a gain over the flat tariff may not be a gain for
    them. This shows the impact of adopting a plan there. ``tolerance`` is a price per kWh.
    """
    replayed_df = _replay_plans(Network(spark, data_dir, assume), notice_days, "price")
    return schedules.compare_with_charged_prices(replayed_df, tolerance, assume)
