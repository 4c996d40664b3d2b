"""DuckDB SQL for the results of :mod:`voltfare.plans.congestion`."""

from voltfare.plans.preprocess_sql import PREPARE_PANEL
from voltfare.plans.reports_sql import CONGESTION_SPELLS


def _incidents_sql(hold_minutes: list[int], calm_minutes: list[int]) -> str:
    return f"""
    WITH ruled AS (
        SELECT *, unnest({calm_minutes}) AS calm_minutes
        FROM (
            SELECT *, unnest({hold_minutes}) AS hold_minutes
            FROM (
                SELECT *, lag(spell_end) OVER (PARTITION BY grid_id ORDER BY spell_start) AS ended
                FROM ({CONGESTION_SPELLS})))),
    numbered AS (
        SELECT *, sum(if(spell_start <= ended + to_minutes(calm_minutes), 0, 1)) OVER (
            PARTITION BY hold_minutes, calm_minutes, grid_id ORDER BY spell_start) AS incident
        FROM ruled)
    SELECT hold_minutes, calm_minutes, grid_id, min(spell_start) AS incident_start,
        max(spell_end) AS incident_end, count(*) AS spells, sum(slots)::BIGINT AS slots,
        sum(numbered.slots * mean_util) / sum(numbered.slots) AS mean_util,
        min(spell_start) FILTER (5 * numbered.slots >= hold_minutes) + to_minutes(hold_minutes)
            AS paged_at,
        if(paged_at IS NULL, NULL, incident_end + to_minutes(calm_minutes)) AS cleared_at
    FROM numbered GROUP BY hold_minutes, calm_minutes, grid_id, incident"""


CONGESTION_INCIDENTS = f"""
SELECT * EXCLUDE (hold_minutes, calm_minutes) FROM ({_incidents_sql([15], [30])})
"""

BACKTEST_PAGING_RULES = f"""
SELECT hold_minutes, calm_minutes, sum(spells)::BIGINT AS spells, count(*) AS incidents,
    count(paged_at) AS pages, sum(if(paged_at IS NULL, 0, slots)) / sum(slots) AS caught_share,
    avg(epoch(paged_at - incident_start)) / 60 AS mean_minutes_to_page,
    sum(epoch(cleared_at - paged_at)) / 3600 AS paged_hours
FROM ({_incidents_sql([0, 15, 30, 60], [0, 30, 120])}) GROUP BY hold_minutes, calm_minutes
"""

SHARE_SPARE_CAPACITY = f"""
WITH placed AS (
    SELECT *, lon BETWEEN -180 AND 180 AND la BETWEEN -90 AND 90 AS has_position,
        radians(if(has_position, lon, NULL)) AS east, radians(if(has_position, la, NULL)) AS north,
        (charger_util_rate - 0.8e0) * charger_count AS overflow
    FROM ({PREPARE_PANEL}) WHERE charger_count > 0 AND occupancy >= 0),
pairs AS (
    SELECT a.grid_id, timestamp_idx, -b.overflow AS room,
        a.overflow / sum(a.overflow) OVER (PARTITION BY b.grid_id, timestamp_idx) AS share
    FROM placed a JOIN placed b USING (timestamp_idx)
    WHERE a.has_position AND b.has_position AND a.is_congested = 1 AND b.is_congested = 0
        AND round(2 * 6371 * asin(least(1, sqrt(sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))), 6) <= 5),
found AS (
    SELECT grid_id, timestamp_idx, sum(room) AS reached, sum(room * share) AS granted
    FROM pairs GROUP BY ALL)
SELECT grid_id, timestamp_idx, timestamp, overflow, coalesce(reached, 0) AS room_in_reach,
    coalesce(granted, 0) AS room_share, least(overflow, room_share) AS movable,
    overflow - movable AS stranded
FROM placed LEFT JOIN found USING (grid_id, timestamp_idx) WHERE is_congested = 1
"""

CHARGER_SHORTFALLS = f"""
SELECT grid_id, count(*) AS congested_slots,
    count(*) FILTER (round(stranded, 9) > 0) AS stranded_slots,
    sum(overflow) / 12 AS overflow_car_hours, sum(stranded) / 12 AS stranded_car_hours,
    ceil(round(max(overflow) / 0.8e0, 9)) AS chargers_alone,
    ceil(round(max(stranded) / 0.8e0, 9)) AS chargers_with_sharing
FROM ({SHARE_SPARE_CAPACITY}) GROUP BY grid_id
"""
