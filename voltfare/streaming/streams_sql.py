"""DuckDB reference queries for the output of each streaming job once all rows have arrived."""

from voltfare.plans.preprocess_sql import (
    ALIGN_PANEL,
    PREPARE_PANEL,
    PREPARE_SESSIONS,
    SESSION_VERDICTS,
    SLOT_TIMES,
)

STREAM_SESSION_INGEST = f"""
SELECT received_at::DATE AS arrival_date, verdict, count(*) AS row_count,
    coalesce(sum(kwh_delivered), 0) AS total_kwh,
    count(*) FILTER (received_at > disconnect_time + INTERVAL 48 HOURS) AS late_rows
FROM ({SESSION_VERDICTS}) GROUP BY ALL
"""

STREAM_STATION_QUEUE = f"""
SELECT DISTINCT station_id, hour_slot, queue_length_proxy, is_congested
FROM ({PREPARE_SESSIONS}) WHERE station_id IS NOT NULL
"""

STREAM_PANEL_ALIGNMENT = f"""
SELECT timestamp_idx, timestamp, grid_id, occupancy, price, duration, volume FROM ({ALIGN_PANEL})
"""

STREAM_ROLLING_VOLUME = f"""
SELECT grid_id, timestamp_idx, timestamp,
    if(isnan(cells[cell_no]), NULL, cells[cell_no]) AS volume,
    avg(volume) OVER (PARTITION BY grid_id ORDER BY timestamp, timestamp_idx ROWS 35 PRECEDING)
        AS rolling_3h_volume
FROM (
    SELECT * FROM volume_matrix JOIN ({SLOT_TIMES}) USING (timestamp_idx)
    WHERE timestamp IS NOT NULL
    WINDOW later_rows AS (PARTITION BY sheet_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND UNBOUNDED FOLLOWING)
    QUALIFY received_at <= coalesce(min(received_at) OVER later_rows, received_at))
JOIN matrix_headers USING (sheet_id)
"""

STREAM_DISTRICT_UTILIZATION = f"""
SELECT grid_id, date_trunc('hour', timestamp) AS hour_slot, count(*) AS slots,
    avg(charger_util_rate) AS mean_util, max(charger_util_rate) AS max_util,
    avg(is_congested) AS congested_share, avg(is_underutilized) AS underused_share,
    CASE WHEN underused_share > 0.6 THEN 'discount' WHEN congested_share > 0.3 THEN 'surge'
        ELSE 'standard' END AS pricing_recommendation
FROM ({PREPARE_PANEL}) WHERE timestamp IS NOT NULL GROUP BY grid_id, hour_slot
"""

STREAM_CONGESTION_ALERTS = f"""
SELECT grid_id, min(timestamp) AS spell_start, max(timestamp) + INTERVAL 5 MINUTES AS spell_end,
    count(*) AS slots, avg(charger_util_rate) AS mean_util, min(received_at) AS alerted_at
FROM (
    SELECT *,
        epoch(timestamp) - 300 * row_number() OVER (PARTITION BY grid_id ORDER BY timestamp)
            AS spell
    FROM ({PREPARE_PANEL})
    JOIN matrix_headers USING (grid_id) JOIN occupancy_matrix USING (sheet_id, timestamp_idx)
    WHERE is_congested = 1 AND received_at <= timestamp + INTERVAL 24 HOURS)
GROUP BY grid_id, spell
"""
