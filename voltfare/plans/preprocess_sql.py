"""DuckDB SQL equivalents of the jobs in :mod:`voltfare.plans.preprocess`."""

from voltfare.sources import schemas


def _parse_timestamp_sql(text: str) -> str:
    pattern = r"(mon|tue|wed|thu|fri|sat|sun), \d\d? [a-z]{3} \d{4} [0-2]\d:[0-5]\d:[0-5]\d gmt"
    return f"""CASE WHEN regexp_full_match(lower({text}), '{pattern}')
        THEN try_strptime(lower({text})[6:], '%d %b %Y %H:%M:%S gmt') END"""


def _nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


_TIME_OF_DAY = """CASE WHEN hour <= 5 THEN 'night' WHEN hour <= 11 THEN 'morning'
    WHEN hour <= 16 THEN 'afternoon' WHEN hour <= 21 THEN 'evening'
    WHEN hour <= 23 THEN 'late_night' END"""

SESSION_VERDICTS = f"""
SELECT * EXCLUDE (incomplete),
    CASE WHEN incomplete OR kwh_delivered IS NULL THEN 'missing_value'
        WHEN connection_time IS NULL OR disconnect_time IS NULL THEN 'bad_time'
        WHEN done_charging_time IS NULL OR done_charging_time > disconnect_time THEN 'bad_idle'
        WHEN done_charging_time < connection_time THEN 'negative_charging'
        WHEN disconnect_time = connection_time THEN 'zero_length'
        WHEN disconnect_time > connection_time + INTERVAL 24 HOURS THEN 'over_24_hours'
        WHEN kwh_delivered > 100 THEN 'over_100_kwh'
        ELSE 'ok' END AS verdict,
    date_diff('second', connection_time, disconnect_time) / 3600 AS session_duration_hr,
    date_diff('second', connection_time, done_charging_time) / 3600 AS charging_duration_hr,
    session_duration_hr - charging_duration_hr AS idle_time_hr
FROM (
    SELECT * REPLACE (
        {_parse_timestamp_sql("connection_time")} AS connection_time,
        {_parse_timestamp_sql("disconnect_time")} AS disconnect_time,
        {_parse_timestamp_sql("done_charging_time")} AS done_charging_time,
        {_nan_to_null("kwh_delivered")} AS kwh_delivered,
        {_nan_to_null("wh_per_mile")} AS wh_per_mile,
        {_nan_to_null("kwh_requested")} AS kwh_requested,
        {_nan_to_null("miles_requested")} AS miles_requested,
        {_nan_to_null("minutes_available")} AS minutes_available),
        s.connection_time IS NULL OR s.disconnect_time IS NULL AS incomplete
    FROM charging_sessions s)
"""

VALIDATE_SESSIONS = f"""
SELECT session_id, station_id, connection_time, disconnect_time, done_charging_time,
    kwh_delivered, verdict
FROM ({SESSION_VERDICTS})
"""

PREPARE_SESSIONS = f"""
SELECT {", ".join(schemas.SESSIONS.names)}
FROM (
    SELECT *,
        charging_duration_hr / session_duration_hr AS charger_util_rate,
        15e0 AS energy_cost_per_kwh,
        15 * kwh_delivered AS revenue_per_session,
        revenue_per_session / nullif(kwh_delivered, 0) AS revenue_per_kwh,
        idle_time_hr * (9 / 5.92) * 15 AS idle_opportunity_cost,
        least(1 / session_duration_hr, 5) AS price_sensitivity,
        date_trunc('hour', connection_time) AS hour_slot,
        connection_time::DATE AS date,
        hour(connection_time) AS hour,
        month(connection_time) AS month,
        isodow(connection_time) - 1 AS day_of_week,
        (day_of_week >= 5)::INT AS is_weekend,
        (hour BETWEEN 13 AND 17)::INT AS is_peak_hour,
        {_TIME_OF_DAY} AS time_of_day,
        nullif(count(station_id) OVER (PARTITION BY station_id, hour_slot), 0)
            AS queue_length_proxy,
        nullif(count(station_id) OVER (PARTITION BY station_id, date), 0) AS daily_sessions,
        daily_sessions / 24 AS occupancy_density,
        if(queue_length_proxy > 1, 1, 0) AS is_congested,
        (user_id IS NOT NULL)::INT AS user_info_available,
        (kwh_requested IS NOT NULL)::INT AS user_inputs_available
    FROM ({SESSION_VERDICTS})
    WHERE verdict = 'ok')
"""

SLOT_TIMES = """
SELECT timestamp_idx,
    try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', year, month, day, nullif(hour, 24), minute,
        nullif(second, 60)) AS TIMESTAMP) AS timestamp
FROM time_slots
"""

ALIGN_PANEL = f"""
SELECT timestamp_idx, timestamp, grid_id,
    {_nan_to_null("o.cells[cell_no]")} AS occupancy,
    {_nan_to_null("p.cells[cell_no]")} AS price,
    {_nan_to_null("d.cells[cell_no]")} AS duration,
    {_nan_to_null("v.cells[cell_no]")} AS volume,
    charger_count, fast_count, slow_count,
    {_nan_to_null("area")} AS area, {_nan_to_null("lon")} AS lon, {_nan_to_null("la")} AS la,
    cbd, dynamic_pricing
FROM occupancy_matrix o
LEFT JOIN price_matrix p USING (sheet_id, timestamp_idx)
LEFT JOIN duration_matrix d USING (sheet_id, timestamp_idx)
LEFT JOIN volume_matrix v USING (sheet_id, timestamp_idx)
LEFT JOIN ({SLOT_TIMES}) USING (timestamp_idx)
JOIN matrix_headers USING (sheet_id)
LEFT JOIN districts USING (grid_id)
"""

PREPARE_PANEL = f"""
SELECT {", ".join(schemas.PANEL.names)}
FROM (
    SELECT *,
        hour(timestamp) AS hour,
        minute(timestamp) AS minute,
        isodow(timestamp) - 1 AS day_of_week,
        day(timestamp) AS day_of_month,
        month(timestamp) AS month,
        timestamp::DATE AS date,
        if(day_of_week >= 5, 1, 0) AS is_weekend,
        {_TIME_OF_DAY} AS time_of_day,
        if(hour BETWEEN 18 AND 21, 1, 0) AS is_peak_hr,
        least(greatest(coalesce(occupancy / nullif(charger_count, 0), 0), 0), 1)
            AS charger_util_rate,
        duration * 7 AS est_kwh_per_session,
        15 * price AS actual_price,
        est_kwh_per_session * actual_price AS revenue_per_session,
        actual_price AS energy_cost_per_kwh,
        coalesce(volume / nullif(charger_count, 0), 0) AS demand_supply_ratio,
        greatest(demand_supply_ratio - 1, 0) AS queue_length_proxy,
        coalesce(occupancy / nullif(area, 0), 0) AS occupancy_density,
        (charger_util_rate > 0.8)::INT AS is_congested,
        (charger_util_rate < 0.3)::INT AS is_underutilized,
        CASE WHEN is_congested = 1 THEN 'surge' WHEN is_underutilized = 1 THEN 'discount'
            ELSE 'standard' END AS pricing_zone,
        avg(volume) OVER (PARTITION BY grid_id ORDER BY timestamp NULLS LAST, timestamp_idx
            ROWS 35 PRECEDING) AS rolling_3h_volume,
        revenue_per_session * volume AS actual_total_revenue,
        est_kwh_per_session * 15 * volume AS baseline_total_revenue,
        actual_total_revenue - baseline_total_revenue AS actual_vs_baseline
    FROM ({ALIGN_PANEL}))
"""


def _null_audit_sql(dataset: str, table: str, columns: list[str]) -> str:
    null_count_exprs = ", ".join(f"count(*) - count({name})" for name in columns)
    return f"""
    SELECT '{dataset}' AS dataset, unnest({columns}) AS column_name,
        unnest(range(1, {len(columns) + 1})) AS column_no, row_count, unnest(nulls) AS null_count
    FROM (SELECT count(*) AS row_count, [{null_count_exprs}] AS nulls FROM ({table}))"""


PREPROCESS_ALL = f"""
{_null_audit_sql("sessions", PREPARE_SESSIONS, schemas.SESSIONS.names)}
UNION ALL
{_null_audit_sql("panel", PREPARE_PANEL, schemas.PANEL.names)}
"""
