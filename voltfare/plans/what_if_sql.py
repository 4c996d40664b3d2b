"""DuckDB SQL equivalents of the jobs in :mod:`voltfare.plans.what_if`."""

from voltfare.plans.exchange_sql import PRIOR_CELLS
from voltfare.plans.incremental_sql import UPSERT_TARIFF_PLANS
from voltfare.plans.preprocess_sql import ALIGN_PANEL, PREPARE_PANEL
from voltfare.plans.pricing_sql import (
    classify_signal_sql,
    metrics_sql,
    rewards_sql,
    row_gain_sql,
)
from voltfare.sources.schemas import HEADLINE_METRICS

_TYPICAL_HOURS = f"""
SELECT grid_id, hour, avg(charger_util_rate) AS mean_predicted_util,
    coalesce(sum(volume), 0) AS total_volume
FROM ({PREPARE_PANEL}) WHERE charger_count IS NOT NULL GROUP BY grid_id, hour
"""

_PLAN_DECISIONS = f"""
SELECT *, tariff_kwh AS bandit_tariff_kwh, {row_gain_sql("tariff_kwh")} AS bandit_revenue_gain_pct
FROM ({UPSERT_TARIFF_PLANS}) JOIN ({classify_signal_sql(_TYPICAL_HOURS)}) USING (grid_id, hour)
"""
_PLAN_REWARDS = rewards_sql(_PLAN_DECISIONS)

PLAN_PRICE_RESPONSE = f"""
SELECT plan_name, grid_id, hour, predicted_util, util_bin, pricing_action, total_volume,
    tariff_kwh, price_change_pct, simulated_util_after, bandit_revenue_gain_pct AS revenue_gain_pct
FROM ({_PLAN_REWARDS})
"""

_PANEL_QUEUE = f"SELECT avg(queue_length_proxy) FROM ({PREPARE_PANEL})"
PLAN_SCORECARD = f"""
SELECT plan_name, decisions, {", ".join(HEADLINE_METRICS)},
    row_number() OVER (ORDER BY revenue_gain_pct DESC, plan_name) AS plan_rank
FROM ({metrics_sql(_PLAN_REWARDS, "plan_name", _PANEL_QUEUE)})
"""

UPDATE_Q = f"""
WITH rewards AS ({_PLAN_REWARDS}),
ordered AS (
    SELECT plan_name, util_bin, floor(tariff_kwh) AS tariff,
        list(reward ORDER BY grid_id, hour) AS in_order
    FROM rewards GROUP BY ALL),
cells AS (SELECT * FROM (SELECT DISTINCT plan_name FROM rewards), ({PRIOR_CELLS}))
SELECT plan_name, util_bin, cells.tariff,
    round(list_reduce(list_prepend(prior, in_order), lambda q, r: q + 0.1 * (r - q)), 9) AS q,
    coalesce(len(in_order), 0) AS n
FROM cells LEFT JOIN ordered USING (plan_name, util_bin, tariff)
"""

REPLAY_TARIFF_PLANS = f"""
WITH entries AS (
    SELECT plan_name, grid_id, hour, submitted_at + INTERVAL 14 DAYS AS valid_from,
        min(tariff_kwh) AS planned
    FROM tariff_plans
    WHERE hour BETWEEN 0 AND 23 AND tariff_kwh >= 0 AND NOT isnan(tariff_kwh) GROUP BY ALL),
intervals AS (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY plan_name, grid_id, hour ORDER BY valid_from)
            AS valid_to
    FROM entries),
slots AS (
    SELECT plan_name, grid_id, timestamp_idx, timestamp, hour(timestamp) AS hour, volume
    FROM (SELECT DISTINCT plan_name FROM entries) JOIN ({ALIGN_PANEL}) ON timestamp IS NOT NULL)
SELECT s.plan_name, s.grid_id, timestamp_idx, timestamp, coalesce(planned, 15) AS tariff_kwh,
    valid_from, valid_to, tariff_kwh * 9 * volume AS revenue
FROM slots s ASOF LEFT JOIN intervals i
    ON s.plan_name = i.plan_name AND s.grid_id = i.grid_id AND s.hour = i.hour
    AND timestamp >= valid_from
"""

REPLAYED_PLAN_SCORECARD = f"""
SELECT plan_name, timestamp::DATE AS date, count(*) AS slots,
    count(valid_from) / slots AS planned_share, avg(tariff_kwh) AS mean_tariff,
    coalesce(sum(15 * 9 * volume), 0) AS flat_revenue,
    if(flat_revenue > 0, 100 * (sum(revenue) / flat_revenue - 1), 0) AS fixed_gain_pct,
    if(flat_revenue > 0,
        100 * (sum(revenue * (1 - 0.3 * (tariff_kwh - 15) / 15)) / flat_revenue - 1), 0)
        AS responsive_gain_pct
FROM ({REPLAY_TARIFF_PLANS}) JOIN ({ALIGN_PANEL}) USING (grid_id, timestamp_idx, timestamp)
GROUP BY plan_name, date
"""

COMPARE_PLANS_TO_CHARGES = f"""
SELECT plan_name, grid_id, count(*) AS slots, count(valid_from) / slots AS planned_share,
    avg((excess > 0.5)::INT) AS above_plan_share, avg((excess < -0.5)::INT) AS below_plan_share,
    avg(abs(excess)) AS mean_difference,
    coalesce(sum(15 * price * 9 * volume), 0) AS charged_revenue,
    coalesce(sum(revenue), 0) AS planned_revenue,
    if(charged_revenue > 0, 100 * (planned_revenue / charged_revenue - 1), 0) AS gain_pct
FROM (
    SELECT *, round(15 * price - tariff_kwh, 9) AS excess
    FROM ({REPLAY_TARIFF_PLANS}) JOIN ({ALIGN_PANEL}) USING (grid_id, timestamp_idx, timestamp)
    WHERE isfinite(price) AND price >= 0)
GROUP BY plan_name, grid_id
"""
