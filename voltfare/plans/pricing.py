"""Jobs that backtest pricing with the initial policy.

They use observed utilization in place of predictions, which isolates the effect of the tariffs
from demand model error and policy learning.
Jobs that accept ``signal_dir`` or ``policy_dir`` can use a stored signal or learned policy instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.config import (
    DEFAULT_ASSUMPTIONS,
    EXPLORING_BANDIT,
    Assumptions,
    BanditConfig,
)
from voltfare.operators import (
    audit_log,
    billing,
    demand,
    district_caps,
    evaluation,
    off_policy,
    price_cap,
    tariffs,
)
from voltfare.operators.demand import DECISION_KEY
from voltfare.operators.ordering import sort_report
from voltfare.plans.network import Network
from voltfare.plans.pricing_run import STORED_METRICS, append_to_log
from voltfare.plans.stage_inputs import StageInputs, stage_inputs
from voltfare.runtime import materialize, run_concurrently
from voltfare.sources import schemas
from voltfare.sources.folder import Folder


def _build_tariff_decisions(
    spark: SparkSession, data_dir: str, assume: Assumptions
) -> DataFrame:
    return tariffs.recommend(
        Network(spark, data_dir, assume).hindsight_signal(), assume=assume
    )


def _compute_episode_metrics(inputs: StageInputs, assume: Assumptions) -> DataFrame:
    hourly_df = materialize(inputs.hours)
    decisions_df = tariffs.recommend(
        demand.build_pricing_signal(hourly_df), inputs.policy, assume=assume
    )
    outcomes_df = tariffs.add_outcome(decisions_df, assume)
    return evaluation.episode_metrics(outcomes_df, demand.mean_queue(hourly_df), assume)


def assign_episodes(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Split the panel chronologically into consecutive episodes with equal row counts."""
    panel_df = Network(spark, data_dir, assume).aligned(districts=False, episodic=True)
    return panel_df.select("grid_id", "timestamp_idx", "timestamp", "episode")


def demand_signal(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Aggregate observed utilization into a demand signal by episode, district and hour of day."""
    return Network(spark, data_dir, assume).hindsight_signal()


def rule_tariffs(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute rule-based tariffs from both hourly session revenue and the default revenue."""
    network = Network(spark, data_dir, assume)
    hourly_revenue_df = network.clean_sessions().selectExpr(
        "hour", "revenue_per_session AS hourly_revenue"
    )
    classified_df = tariffs.classify(network.hindsight_signal(), assume)
    default_tariff = tariffs.rule_tariff(F.lit(assume.session_revenue), assume)
    return tariffs.add_rule_tariff(classified_df, hourly_revenue_df, assume).select(
        *DECISION_KEY,
        "hourly_revenue",
        "pricing_action",
        "rule_tariff_kwh",
        default_tariff.alias("default_tariff_kwh"),
    )


def tariff_decisions(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Price each district-hour with the initial policy and the tariff rule, without exploration."""
    return _build_tariff_decisions(spark, data_dir, assume).select(
        *tariffs.DECISION_COLUMNS
    )


def tariff_revenue(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute each decision's revenue under the bandit, rule-based and flat tariffs."""
    decisions_df = _build_tariff_decisions(spark, data_dir, assume)
    return decisions_df.select(*tariffs.DECISION_COLUMNS, *tariffs.REVENUE_COLUMNS)


def tariff_summary(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Summarize each episode's recommendations, mean tariffs and overall revenue gain."""
    return tariffs.summarize_decisions(_build_tariff_decisions(spark, data_dir, assume))


def decision_rewards(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Simulate the utilization response to each tariff and compute the decision's reward."""
    return tariffs.add_outcome(
        _build_tariff_decisions(spark, data_dir, assume), assume
    ).select(
        *DECISION_KEY,
        "util_bin",
        "pricing_action",
        "predicted_util",
        "bandit_tariff_kwh",
        "total_volume",
        "bandit_revenue_gain_pct",
        "price_change_pct",
        "simulated_util_after",
        "revenue_score",
        "reward",
    )


def zone_breakdown(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Report per episode whether utilization fell in surge zones and rose in discount zones."""
    outcomes_df = tariffs.add_outcome(
        _build_tariff_decisions(spark, data_dir, assume), assume
    )
    return evaluation.zone_breakdown(outcomes_df)


def policy_comparison(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compare revenue under flat, rule-based and bandit tariffs, with and without demand response."""
    return evaluation.compare_policies(
        _build_tariff_decisions(spark, data_dir, assume), assume
    )


def optimize_capped_tariffs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cap: float = DEFAULT_ASSUMPTIONS.base_tariff,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    signal_dir: str | None = None,
) -> DataFrame:
    """Jointly optimize each episode's tariffs for revenue, keeping their mean within ``cap``.

    Overwrites ``capped_tariffs`` and ``capped_episodes``, unless the cap is infeasible.
    Each returned row includes its episode's mean tariff, revenue and revenue upper bound.
    """
    classified_df = _load_classified_signal(spark, data_dir, assume, signal_dir)
    output_folder = Folder(spark, out_dir)
    solution = price_cap.optimize(classified_df, cap, assume)
    tariffs_df, episodes_df = run_concurrently(
        spark,
        partial(output_folder.write, "capped_tariffs", solution.decisions),
        partial(output_folder.write, "capped_episodes", solution.episodes),
    )
    return tariffs_df.join(F.broadcast(episodes_df.drop("shadow_price")), "episode")


def price_cap_frontier(
    spark: SparkSession,
    data_dir: str,
    caps: Sequence[float] = tuple(half_units / 2 for half_units in range(16, 49)),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    signal_dir: str | None = None,
) -> DataFrame:
    """Report each episode's revenue bound under each cap and the marginal gain from relaxing it."""
    frontier_df = price_cap.revenue_frontier(
        _load_classified_signal(spark, data_dir, assume, signal_dir), caps, assume
    )
    return sort_report(frontier_df, "episode", "cap")


def optimize_district_tariffs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cap: float = DEFAULT_ASSUMPTIONS.base_tariff,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    signal_dir: str | None = None,
) -> DataFrame:
    """Optimize tariffs for revenue, keeping each district's mean tariff within ``cap``.

    Overwrites ``district_capped_tariffs``. Districts where the cap is infeasible are flagged.
    """
    tariffs_df = district_caps.optimize(
        _load_classified_signal(spark, data_dir, assume, signal_dir), cap, assume
    )
    return Folder(spark, out_dir).write("district_capped_tariffs", tariffs_df)


def _load_classified_signal(
    spark: SparkSession, data_dir: str, assume: Assumptions, signal_dir: str | None
) -> DataFrame:
    hourly_df = stage_inputs(Network(spark, data_dir, assume), signal_dir).hours
    classified_df = tariffs.classify(demand.build_pricing_signal(hourly_df), assume)
    return classified_df.select(*DECISION_KEY, "util_bin", "total_volume")


def bill_sessions(
    spark: SparkSession, data_dir: str, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Bill each valid session at the dynamic tariffs for the energy actually delivered.

    Sessions have no district key, so they use the network-wide mean tariff for each hour of day.
    """
    hourly_tariffs_df = billing.network_tariffs(
        _build_tariff_decisions(spark, data_dir, assume), assume
    )
    columns = [
        "session_id",
        "site_id",
        "connection_time",
        "kwh_delivered",
        "done_charging_time",
    ]
    sessions_df = Network(spark, data_dir, assume).clean_sessions().select(*columns)
    return billing.bill(sessions_df, hourly_tariffs_df, assume).drop(
        "done_charging_time"
    )


def recommend_tariffs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bandit: BanditConfig = EXPLORING_BANDIT,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    signal_dir: str | None = None,
    policy_dir: str | None = None,
) -> DataFrame:
    """Pricing stage: select a bandit tariff with exploration and a rule tariff per district-hour.

    Overwrites ``hindsight_recommendations`` and logs ``set_tariffs`` for each episode. Uses the
    predicted signal in ``signal_dir`` and the learned policy in ``policy_dir``, if provided.
    """
    output_folder = Folder(spark, out_dir)
    hourly_df, policy, version = stage_inputs(
        Network(spark, data_dir, assume), signal_dir, policy_dir
    )
    decisions_df = tariffs.recommend(
        demand.build_pricing_signal(hourly_df), policy, bandit, assume=assume
    )
    recommendations_df = decisions_df.select(
        *tariffs.RECOMMENDATION_COLUMNS, "pricing_recommendation"
    )
    stored_df = output_folder.write("hindsight_recommendations", recommendations_df)
    log_entries_df = audit_log.entries(
        tariffs.summarize_decisions(stored_df), ["set_tariffs"]
    )
    append_to_log(output_folder, log_entries_df, "recommend_tariffs", version, bandit)
    return stored_df.drop("pricing_recommendation")


def evaluate_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    signal_dir: str | None = None,
    policy_dir: str | None = None,
) -> DataFrame:
    """Monitoring stage: evaluate each episode's tariffs on revenue, utilization and wait time.

    Overwrites ``hindsight_metrics`` and logs ``evaluate_episode`` for each episode. Uses the
    learned policy in ``policy_dir`` and the predicted signal in ``signal_dir``, if provided.
    """
    output_folder = Folder(spark, out_dir)
    inputs = stage_inputs(Network(spark, data_dir, assume), signal_dir, policy_dir)
    stored_df = output_folder.write(
        "hindsight_metrics",
        _compute_episode_metrics(inputs, assume).select(*STORED_METRICS.names),
    )
    log_entries_df = audit_log.entries(stored_df, ["evaluate_episode"])
    append_to_log(output_folder, log_entries_df, "evaluate_episodes", inputs.version)
    return stored_df.select(*schemas.METRICS.names)


def episode_gain_intervals(
    spark: SparkSession,
    data_dir: str,
    bootstrap: off_policy.BootstrapConfig = off_policy.BootstrapConfig(),
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    signal_dir: str | None = None,
    policy_dir: str | None = None,
) -> DataFrame:
    """Bootstrap confidence intervals for each episode's revenue gain and mean reward.

    The gain is the unrounded value from ``evaluate_episodes``. Districts are the resampling unit,
    so the interval shows how sensitive the gain is to which districts are in the network.
    """
    hourly_df, policy, _ = stage_inputs(
        Network(spark, data_dir, assume), signal_dir, policy_dir
    )
    decisions_df = tariffs.recommend(
        demand.build_pricing_signal(hourly_df), policy, assume=assume
    )
    outcomes_df = tariffs.add_outcome(decisions_df, assume).withColumn(
        "weight", F.lit(1.0)
    )
    estimates_df = off_policy.estimate_policy_value(
        outcomes_df, ["episode"], bootstrap, assume
    )
    return estimates_df.select("episode", "decisions", *off_policy.ESTIMATE_COLUMNS)


def decision_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Append per-episode audit log entries for the demand, pricing and monitoring stages.

    Returns only this run's rows; the stored log identifies runs by ``job`` and ``run_id``.
    """
    inputs = stage_inputs(Network(spark, data_dir, assume))
    log_entries_df = audit_log.entries(_compute_episode_metrics(inputs, assume))
    return append_to_log(
        Folder(spark, out_dir), log_entries_df, "decision_log", inputs.version
    )
