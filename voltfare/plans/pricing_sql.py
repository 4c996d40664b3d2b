"""DuckDB SQL for the results of :mod:`voltfare.plans.pricing`, excluding wall-clock timestamps."""

from voltfare.plans.preprocess_sql import PREPARE_PANEL, PREPARE_SESSIONS
from voltfare.plans.rounding_sql import round_half_even
from voltfare.sources import schemas


def _gain_pct_sql(new: str, baseline: str) -> str:
    return f"if({baseline} > 0, 100 * ({new} - {baseline}) / {baseline}, 0)"


def row_gain_sql(tariff: str) -> str:
    """Return a SQL expression for the percentage revenue gain of one decision at ``tariff``."""
    return f"if(total_volume = 0, 0, {round_half_even(f'100 * (9 * {tariff} - 134.14) / 134.14', 3)})"


def classify_signal_sql(signal_sql: str) -> str:
    """Return a query that adds the utilization bin and pricing action to ``signal_sql``."""
    return f"""
    SELECT *, round(mean_predicted_util, 9) AS m, {round_half_even("m", 4)} AS predicted_util,
        CASE WHEN m < 0.2 THEN 'very_low' WHEN m < 0.4 THEN 'low' WHEN m < 0.6 THEN 'medium'
            WHEN m < 0.8 THEN 'high' ELSE 'very_high' END AS util_bin,
        CASE WHEN m > 0.8 THEN 'surge' WHEN m < 0.3 THEN 'discount' ELSE 'standard' END
            AS pricing_action
    FROM ({signal_sql})"""


def rewards_sql(decisions: str) -> str:
    """Return a query that adds the simulated price response and reward to ``decisions``."""
    return f"""
    SELECT *, 100 * (bandit_tariff_kwh - 15) / 15 AS price_change_pct,
        least(greatest(predicted_util * (1 - 0.3 * price_change_pct / 100), 0), 1)
            AS simulated_util_after,
        CASE WHEN bandit_revenue_gain_pct > 10 THEN 1e0 WHEN bandit_revenue_gain_pct > 0 THEN 0.5
            WHEN bandit_revenue_gain_pct > -10 THEN 0 WHEN bandit_revenue_gain_pct > -25 THEN -0.5
            ELSE -1 END AS revenue_score,
        least(greatest(10 * (simulated_util_after - predicted_util), -1), 1) AS rise,
        CASE WHEN predicted_util < 0.3 THEN 0.2 * revenue_score + 0.8 * rise
            WHEN predicted_util > 0.8 THEN 0.4 * revenue_score - 0.6 * rise
            ELSE revenue_score END AS reward
    FROM ({decisions})"""


def metrics_sql(rewards: str, key: str, queue_sql: str) -> str:
    """Return a query that aggregates ``rewards`` by ``key``, excluding the per-zone metrics."""
    metric_specs = {
        "revenue_gain_pct": (_gain_pct_sql("dynamic", "flat"), 3),
        "total_dynamic_revenue": ("dynamic", 2),
        "total_baseline_revenue": ("flat", 2),
        "charger_util_before": ("u", 4),
        "charger_util_after": ("a", 4),
        "charger_util_change": ("a - u", 4),
        "offpeak_sessions_before": ("quiet", 1),
        "offpeak_sessions_after": ("lifted", 1),
        "offpeak_uplift_pct": (_gain_pct_sql("lifted", "quiet"), 3),
        "queue_before": ("queue", 4),
        "queue_after": ("queue * ratio", 4),
        "wait_reduction_minutes": ("5 * queue * (1 - ratio)", 2),
        "avg_price_change_pct": ("p", 3),
        "customer_response_rate": ("-0.3 * p", 3),
        "pricing_efficiency_score": ("per_kwh", 4),
        "efficiency_improvement": ("per_kwh - 15", 4),
    }
    return f"""
    SELECT {key}, decisions, -0.3e0 AS elasticity_assumption, 15e0 AS baseline_efficiency,
        {", ".join(f"{round_half_even(*spec)} AS {name}" for name, spec in metric_specs.items())}
    FROM (
        SELECT *, ({queue_sql}) AS queue
        FROM (
            SELECT {key}, count(*) AS decisions, sum(total_volume) AS v,
                sum(bandit_tariff_kwh * 9 * total_volume) AS dynamic, 134.14 * v AS flat,
                avg(predicted_util) AS u, avg(simulated_util_after) AS a,
                avg(price_change_pct) AS p,
                sum(if(pricing_action = 'discount', total_volume, 0)) AS quiet,
                sum(if(pricing_action = 'discount', total_volume, 0)
                    * (1 + 0.3 * abs(price_change_pct) / 100)) AS lifted,
                if(u > 0, a / u, 1) AS ratio, if(v > 0, dynamic / (9 * v), 0) AS per_kwh
            FROM ({rewards}) GROUP BY {key}) sums)"""


_EPISODE_PANEL = f"""
SELECT *,
    (row_number() OVER (ORDER BY timestamp NULLS LAST, grid_id, timestamp_idx) - 1)
        // nullif(count(*) OVER () // 15, 0) + 1 AS episode
FROM ({PREPARE_PANEL})
QUALIFY episode <= 15
"""

ASSIGN_EPISODES = (
    f"SELECT grid_id, timestamp_idx, timestamp, episode FROM ({_EPISODE_PANEL})"
)

DEMAND_SIGNAL = f"""
SELECT episode, grid_id, hour, avg(charger_util_rate) AS mean_predicted_util,
    max(charger_util_rate) AS max_predicted_util, avg(is_congested) AS congestion_prob,
    avg(is_underutilized) AS discount_prob, coalesce(sum(volume), 0) AS total_volume,
    cbd AS is_cbd, dynamic_pricing AS has_dynamic_pricing, charger_count AS total_chargers,
    CASE WHEN discount_prob > 0.6 THEN 'discount' WHEN congestion_prob > 0.3 THEN 'surge'
        ELSE 'standard' END AS pricing_recommendation
FROM ({_EPISODE_PANEL})
WHERE hour IS NOT NULL AND charger_count IS NOT NULL
GROUP BY episode, grid_id, hour, cbd, dynamic_pricing, charger_count
"""

_DEFAULT_RULE = (
    "CASE pricing_action WHEN 'surge' THEN 18e0 WHEN 'discount' THEN 12 ELSE 15 END"
)

RULE_TARIFFS = f"""
SELECT episode, grid_id, hour, coalesce(revenue, 134.14) AS hourly_revenue, pricing_action,
    CASE WHEN pricing_action = 'surge' AND round(hourly_revenue, 9) > 134.14 THEN 21
        WHEN pricing_action = 'discount' AND round(hourly_revenue, 9) < 107.312 THEN 8
        ELSE {_DEFAULT_RULE} END AS rule_tariff_kwh,
    {_DEFAULT_RULE} AS default_tariff_kwh
FROM ({classify_signal_sql(DEMAND_SIGNAL)})
LEFT JOIN (SELECT hour, avg(revenue_per_session) AS revenue FROM ({PREPARE_SESSIONS}) GROUP BY 1)
    USING (hour)
"""

PRIOR_TARIFF = """
CASE util_bin WHEN 'medium' THEN 15e0 WHEN 'high' THEN 18 WHEN 'very_high' THEN 24 ELSE 12 END"""

TARIFF_DECISIONS = f"""
SELECT episode, grid_id, hour, predicted_util, util_bin, pricing_action,
    {PRIOR_TARIFF} AS bandit_tariff_kwh,
    {_DEFAULT_RULE} AS rule_tariff_kwh, 15e0 AS base_tariff_kwh,
    134.14e0 AS predicted_revenue_this_hour, total_volume, is_cbd, total_chargers,
    {round_half_even("congestion_prob", 4)} AS congestion_prob,
    {round_half_even("discount_prob", 4)} AS discount_prob
FROM ({classify_signal_sql(DEMAND_SIGNAL)})
"""

TARIFF_REVENUE = f"""
SELECT *, bandit_tariff_kwh * 9 AS bandit_rev_per_session,
    bandit_rev_per_session * total_volume AS bandit_total_revenue,
    rule_tariff_kwh * 9 AS rule_rev_per_session,
    rule_rev_per_session * total_volume AS rule_total_revenue,
    134.14 * total_volume AS base_total_revenue,
    {row_gain_sql("bandit_tariff_kwh")} AS bandit_revenue_gain_pct,
    {row_gain_sql("rule_tariff_kwh")} AS rule_revenue_gain_pct,
    total_volume * discount_prob AS off_peak_sessions,
    (predicted_util < 0.3)::INT AS in_discount_zone
FROM ({TARIFF_DECISIONS})
"""

TARIFF_SUMMARY = f"""
SELECT episode, count(*) AS decisions,
    count(*) FILTER (pricing_recommendation = 'surge') AS surge_recommended,
    count(*) FILTER (pricing_recommendation = 'discount') AS discount_recommended,
    count(*) FILTER (pricing_recommendation = 'standard') AS standard_recommended,
    avg(bandit_tariff_kwh) AS mean_bandit_tariff, avg(rule_tariff_kwh) AS mean_rule_tariff,
    sum(bandit_total_revenue) AS total_bandit_revenue,
    sum(base_total_revenue) AS total_base_revenue,
    {_gain_pct_sql("total_bandit_revenue", "total_base_revenue")} AS overall_gain_pct
FROM ({TARIFF_REVENUE}) JOIN ({DEMAND_SIGNAL}) USING (episode, grid_id, hour)
GROUP BY episode
"""

DECISION_REWARDS = f"""
SELECT episode, grid_id, hour, util_bin, pricing_action, predicted_util, bandit_tariff_kwh,
    total_volume, bandit_revenue_gain_pct, price_change_pct, simulated_util_after,
    revenue_score, reward
FROM ({rewards_sql(TARIFF_REVENUE)})
"""

ZONE_BREAKDOWN = f"""
WITH rewards AS ({DECISION_REWARDS}),
means AS (
    SELECT episode, pricing_action, count(grid_id) AS zones_count, avg(predicted_util) AS u,
        avg(simulated_util_after) AS a, avg(bandit_tariff_kwh) AS tariff,
        avg(bandit_revenue_gain_pct) AS gain
    FROM (SELECT DISTINCT episode, unnest({list(schemas.ZONES)}) AS pricing_action FROM rewards)
    LEFT JOIN rewards USING (episode, pricing_action)
    GROUP BY ALL)
SELECT episode, pricing_action, zones_count, {round_half_even("u", 4)} AS util_before,
    {round_half_even("a", 4)} AS util_after, {round_half_even("util_after - util_before", 4)} AS util_change,
    {round_half_even("tariff", 2)} AS mean_tariff, {round_half_even("gain", 3)} AS revenue_gain_pct
FROM means
"""

_ZONE_COLUMNS = ", ".join(
    f"max({name}) FILTER (pricing_action = '{zone}') AS {zone}_{name}"
    for zone in schemas.ZONES
    for name in schemas.ZONE_METRICS.names
)
_EPISODE_QUEUE = f"""
SELECT mean
FROM (SELECT episode, avg(queue_length_proxy) AS mean FROM ({_EPISODE_PANEL}) GROUP BY 1)
WHERE episode = sums.episode
"""
EPISODE_METRICS = f"""
SELECT {", ".join(name for name in schemas.METRICS.names if name != "evaluated_at")}
FROM ({metrics_sql(DECISION_REWARDS, "episode", _EPISODE_QUEUE)})
JOIN (SELECT episode, {_ZONE_COLUMNS} FROM ({ZONE_BREAKDOWN}) GROUP BY episode) USING (episode)
"""

LOG_ENTRIES = f"""
SELECT episode, 'predict_demand' AS action, 'grids=' || count(*) AS input_summary,
    printf('mean_util=%.3f', {round_half_even("avg(mean_predicted_util)", 3)}) AS output_summary,
    NULL::DOUBLE AS reward
FROM ({DEMAND_SIGNAL}) GROUP BY episode
UNION ALL
SELECT episode, 'set_tariffs', 'grids=' || decisions,
    printf('revenue_gain=%.2f%%', {round_half_even("overall_gain_pct", 2)}), overall_gain_pct
FROM ({TARIFF_SUMMARY})
UNION ALL
SELECT episode, 'evaluate_episode', printf('episode=%d, decisions=%d', episode, decisions),
    printf('rev_gain=%+.2f%%, util_change=%+.4f, offpeak_uplift=%+.2f%%',
        {round_half_even("revenue_gain_pct", 2)}, charger_util_change,
        {round_half_even("offpeak_uplift_pct", 2)}),
    revenue_gain_pct
FROM ({metrics_sql(DECISION_REWARDS, "episode", "0")})
"""

POLICY_COMPARISON = f"""
SELECT episode, policy, mean_tariff, fixed_revenue, responsive_revenue,
    {round_half_even(_gain_pct_sql("fixed_revenue", "flat"), 3)} AS fixed_gain_pct,
    {round_half_even(_gain_pct_sql("responsive_revenue", "flat"), 3)} AS responsive_gain_pct
FROM (
    SELECT episode, policy, avg(t) AS mean_tariff, sum(t * 9 * v) AS fixed_revenue,
        sum(t * 9 * v * (1 - 0.3 * (t - 15) / 15)) AS responsive_revenue, 134.14 * sum(v) AS flat
    FROM (
        SELECT episode, total_volume AS v, unnest(['flat', 'rule', 'bandit']) AS policy,
            unnest([15, rule_tariff_kwh, bandit_tariff_kwh]) AS t
        FROM ({TARIFF_DECISIONS}))
    GROUP BY episode, policy)
"""

_TARIFF_STEPS = f"""
WITH options AS (
    SELECT episode, grid_id, hour, total_volume,
        unnest(CASE WHEN util_bin LIKE '%low' THEN [8, 10, 12, 15]
            WHEN util_bin LIKE '%high' THEN [15, 18, 21, 24]
            ELSE [8, 10, 12, 15, 18, 21, 24] END) AS t
    FROM ({TARIFF_DECISIONS})),
steps AS (
    SELECT episode, t, t * 9 * total_volume * (1 - 0.3 * (t - 15) / 15) AS revenue,
        t - lag(t) OVER menu AS units, revenue - lag(revenue) OVER menu AS gain
    FROM options WINDOW menu AS (PARTITION BY episode, grid_id, hour ORDER BY t))"""

# Upper bound on episode revenue under the price cap (LP relaxation with fractional tariff steps).
RELAXED_CAPPED_REVENUE = f"""
{_TARIFF_STEPS},
lowest AS (
    SELECT episode, sum(revenue) AS base, sum(15 - t) AS room
    FROM steps WHERE units IS NULL GROUP BY episode),
raises AS (
    SELECT episode, gain, units,
        sum(units) OVER (PARTITION BY episode ORDER BY gain / units DESC ROWS UNBOUNDED PRECEDING)
            - units AS spent
    FROM steps WHERE gain > 0)
SELECT episode,
    base + coalesce(sum(gain * least(1, (room - spent) / units)) FILTER (spent < room), 0)
        AS revenue_bound
FROM lowest LEFT JOIN raises USING (episode) GROUP BY episode, base
"""

PRICE_CAP_FRONTIER = f"""
{_TARIFF_STEPS},
budgets AS (
    SELECT episode, cap, base, floor(cap * decisions) - spent AS room
    FROM (
        SELECT episode, unnest(range(16, 49)) / 2 AS cap, sum(revenue) AS base, sum(t) AS spent,
            count(*) AS decisions
        FROM steps WHERE units IS NULL GROUP BY episode)),
raises AS (
    SELECT episode, gain, units,
        sum(units) OVER (PARTITION BY episode ORDER BY gain / units DESC ROWS UNBOUNDED PRECEDING)
            - units AS spent
    FROM steps WHERE gain > 0)
SELECT episode, cap,
    if(room < 0, NULL, coalesce(base, 0)
        + coalesce(sum(gain * least(1, (room - spent) / units)) FILTER (spent < room), 0))
        AS revenue_bound,
    if(room < 0, NULL, coalesce(max(gain / units) FILTER (spent + units > room), 0)) AS shadow_price
FROM budgets LEFT JOIN raises USING (episode) GROUP BY episode, cap, base, room
"""

BILL_SESSIONS = f"""
WITH hourly AS (
    SELECT hour, sum(bandit_tariff_kwh * total_volume) / sum(total_volume) AS tariff
    FROM ({TARIFF_DECISIONS}) GROUP BY hour HAVING sum(total_volume) > 0),
sessions AS (
    SELECT session_id, site_id, connection_time, kwh_delivered, done_charging_time AS done
    FROM ({PREPARE_SESSIONS})),
hours AS (
    SELECT *,
        unnest(generate_series(date_trunc('hour', connection_time), done, INTERVAL 1 HOUR)) AS start
    FROM (SELECT DISTINCT connection_time, done FROM sessions)),
parts AS (
    SELECT connection_time, done, coalesce(tariff, 15) AS t,
        if(done = connection_time, 1, date_diff('second', greatest(start, connection_time),
            least(start + INTERVAL 1 HOUR, done))) AS weight
    FROM hours LEFT JOIN hourly ON hourly.hour = hour(start)),
spans AS (
    SELECT connection_time, done, sum(t * weight) / sum(weight) AS effective_tariff_kwh,
        sum(t * (1 - 0.3 * (t - 15) / 15) * weight) / sum(weight) AS responsive
    FROM parts GROUP BY ALL)
SELECT session_id, site_id, connection_time, kwh_delivered, effective_tariff_kwh,
    15 * kwh_delivered AS flat_revenue, effective_tariff_kwh * kwh_delivered AS dynamic_revenue,
    responsive * kwh_delivered AS responsive_revenue
FROM sessions JOIN spans USING (connection_time, done)
"""
