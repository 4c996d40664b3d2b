"""DuckDB SQL for the final tables of :mod:`voltfare.plans.incremental`."""

from voltfare.plans.preprocess_sql import (
    PREPARE_PANEL,
    PREPARE_SESSIONS,
    SESSION_VERDICTS,
)
from voltfare.plans.pricing_sql import TARIFF_DECISIONS

REFRESH_SESSIONS = PREPARE_SESSIONS
REFRESH_PANEL = PREPARE_PANEL

UPSERT_SESSIONS = f"""
SELECT DISTINCT ON (session_id) session_id, station_id, connection_time, disconnect_time,
    done_charging_time, kwh_delivered, received_at
FROM ({SESSION_VERDICTS})
WHERE verdict = 'ok' AND session_id IS NOT NULL
ORDER BY received_at DESC, kwh_delivered DESC, disconnect_time DESC, done_charging_time DESC,
    connection_time DESC, station_id DESC NULLS LAST
"""

UPSERT_TARIFF_PLANS = """
SELECT DISTINCT ON (plan_name, grid_id, hour) plan_name, grid_id, hour, tariff_kwh, submitted_at
FROM tariff_plans
WHERE hour BETWEEN 0 AND 23 AND tariff_kwh >= 0 AND NOT isnan(tariff_kwh)
ORDER BY submitted_at DESC, tariff_kwh
"""

PUBLISH_CURRENT_TARIFFS = f"""
SELECT DISTINCT ON (grid_id, hour) grid_id, hour, episode, predicted_util, pricing_action,
    bandit_tariff_kwh, rule_tariff_kwh
FROM ({TARIFF_DECISIONS})
ORDER BY episode DESC
"""

REFRESH_TARIFF_SCHEDULE = """
SELECT plan_name, grid_id, hour, min(tariff_kwh) AS tariff_kwh,
    submitted_at + INTERVAL 14 DAYS AS valid_from,
    lead(submitted_at) OVER (PARTITION BY plan_name, grid_id, hour ORDER BY submitted_at)
        + INTERVAL 14 DAYS AS valid_to
FROM tariff_plans WHERE hour BETWEEN 0 AND 23 AND tariff_kwh >= 0 AND NOT isnan(tariff_kwh)
GROUP BY plan_name, grid_id, hour, submitted_at
"""
