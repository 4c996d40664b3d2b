"""DuckDB SQL for the results of :mod:`voltfare.plans.exchange`."""

from voltfare.config import PRIOR_Q, TARIFFS
from voltfare.plans.preprocess_sql import PREPARE_SESSIONS
from voltfare.sources import schemas


def _json_number_sql(json_expr: str, path: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN json_extract({json_expr}, {path})::DOUBLE END"""


def _valid_json_or_null(json_expr: str) -> str:
    return f"(CASE WHEN json_valid({json_expr}) THEN {json_expr} END)"


READ_SESSION_EXPORTS = f"""
SELECT export_id, item_no,
    item ->> 'sessionID' AS session_id, item ->> 'stationID' AS station_id,
    item ->> 'siteID' AS site_id, item ->> 'spaceID' AS space_id,
    item ->> 'connectionTime' AS connection_time, item ->> 'disconnectTime' AS disconnect_time,
    item ->> 'doneChargingTime' AS done_charging_time,
    {_json_number_sql("item", "'$.kWhDelivered'")} AS kwh_delivered,
    item ->> 'userID' AS user_id,
    coalesce(json_array_length(item, '$.userInputs'), 0)::INT AS input_count,
    {_json_number_sql("item", "'$.userInputs[0].WhPerMile'")} AS wh_per_mile,
    {_json_number_sql("item", "'$.userInputs[0].kWhRequested'")} AS kwh_requested,
    {_json_number_sql("item", "'$.userInputs[0].milesRequested'")} AS miles_requested,
    {_json_number_sql("item", "'$.userInputs[0].minutesAvailable'")} AS minutes_available,
    item ->> '$.userInputs[0].requestedDeparture' AS requested_departure
FROM (
    SELECT export_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT export_id, json_extract({_valid_json_or_null("body")}, '$._items[*]') AS items
        FROM session_exports))
"""

READ_MATRIX_FILES = r"""
WITH lines AS (
    SELECT file_id, measure, line_no, [trim(f, E' \t\r') FOR f IN split(line, ',')] AS fields
    FROM (
        SELECT file_id, measure, unnest(split(content, chr(10))) AS line,
            generate_subscripts(split(content, chr(10)), 1) AS line_no
        FROM matrix_files)),
headers AS (
    SELECT file_id, unnest(fields[2:]) AS id, generate_subscripts(fields[2:], 1) AS column_no
    FROM lines
    WHERE line_no = 1 AND list_bool_and([regexp_full_match(f, '[+-]?\d+') FOR f IN fields[2:]]))
SELECT file_id, line_no, column_no, measure, fields[1]::BIGINT AS timestamp_idx,
    id::BIGINT AS grid_id,
    CASE WHEN isfinite(try_cast(fields[column_no + 1] AS DOUBLE))
        THEN fields[column_no + 1]::DOUBLE END AS value
FROM lines JOIN headers USING (file_id)
WHERE line_no > 1 AND regexp_full_match(fields[1], '[+-]?\d+')
"""

_SESSION_TEXT = [
    field.name for field in schemas.SESSIONS if field.dataType == schemas.STRING
]
SESSION_CSV_HANDOFF = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _SESSION_TEXT)})
FROM ({PREPARE_SESSIONS})
"""

PRIOR_CELLS = " UNION ALL ".join(
    f"SELECT '{util_bin}' AS util_bin, unnest({list(TARIFFS)}) AS tariff, "
    f"unnest({list(q_values)})::DOUBLE AS prior"
    for util_bin, q_values in PRIOR_Q.items()
)

RESTORE_POLICY_STATE = f"""
SELECT run_id, util_bin, tariff, coalesce(saved_q, prior) AS q, coalesce(saved_n, 0) AS n,
    (saved_q IS NOT NULL)::INT AS restored,
    coalesce((state ->> 'episode_count')::INT, 0) AS episode_count
FROM (
    SELECT *, util_bin || '."' || tariff || '"' AS cell,
        json_extract_string(state, '$.memory.q_values.' || cell)::DOUBLE AS saved_q,
        json_extract_string(state, '$.memory.action_counts.' || cell)::BIGINT AS saved_n
    FROM (SELECT run_id, {_valid_json_or_null("pricing_state")} AS state FROM saved_runs), ({PRIOR_CELLS}))
"""

GREEDY_POLICY = f"""
SELECT run_id, util_bin, tariff AS best_tariff, q, n
FROM ({RESTORE_POLICY_STATE})
WHERE NOT (util_bin LIKE '%low' AND tariff > 15 OR util_bin LIKE '%high' AND tariff < 15)
QUALIFY row_number() OVER (PARTITION BY run_id, util_bin ORDER BY round(q, 9) DESC, tariff) = 1
"""

SAVED_MODEL_SCORES = f"""
WITH states AS (
    SELECT run_id, {_valid_json_or_null("demand_state")} AS demand, {_valid_json_or_null("pricing_state")} AS pricing,
        {_valid_json_or_null("monitor_state")} AS monitor
    FROM saved_runs),
hours AS (
    SELECT run_id, hour::INT AS hour,
        json_extract_string(pricing, '$.memory.revenue_by_hour."' || hour || '"')::DOUBLE AS revenue
    FROM (SELECT *, unnest(json_keys(pricing, '$.memory.revenue_by_hour')) AS hour FROM states)),
best AS (
    SELECT run_id, count(*) AS hours, first(hour ORDER BY revenue DESC, hour) AS best_hour,
        max(revenue) AS best_hour_revenue
    FROM hours WHERE revenue IS NOT NULL GROUP BY run_id)
SELECT run_id, 3 - list_count([demand, pricing, monitor]) AS unreadable_states,
    (demand ->> '$.memory.last_metrics.RMSE')::DOUBLE AS demand_rmse,
    (demand ->> '$.memory.last_metrics.MAE')::DOUBLE AS demand_mae,
    (demand ->> '$.memory.last_metrics.R2')::DOUBLE AS demand_r2,
    (pricing ->> '$.memory.revenue_model_metrics.RMSE')::DOUBLE AS revenue_rmse,
    (pricing ->> '$.memory.revenue_model_metrics.R2')::DOUBLE AS revenue_r2,
    coalesce(hours, 0) AS revenue_hours, best_hour, best_hour_revenue
FROM states LEFT JOIN best USING (run_id)
"""

SAVED_EPISODE_HISTORY = f"""
SELECT run_id, record_no, (record ->> 'episode')::INT AS episode,
    try_cast(record ->> 'timestamp' AS TIMESTAMP) AS evaluated_at,
    {", ".join(f"(record ->> '{name}')::DOUBLE AS {name}" for name in schemas.HEADLINE_METRICS)}
FROM (
    SELECT run_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (
        SELECT run_id,
            json_extract({_valid_json_or_null("monitor_state")}, '$.memory.episode_history[*]') AS records
        FROM saved_runs))
"""
