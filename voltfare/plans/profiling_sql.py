"""DuckDB SQL for the results of :mod:`voltfare.plans.profiling`."""

from pyspark.sql.types import StructField

from voltfare.plans.preprocess_sql import (
    ALIGN_PANEL,
    PREPARE_PANEL,
    PREPARE_SESSIONS,
    SESSION_VERDICTS,
)
from voltfare.sources import schemas


def _describe_sql(table: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean,
            stddev_samp({name}) AS std, min({name}) AS min_value,
            quantile_cont({name}, 0.25) AS p25, quantile_cont({name}, 0.5) AS p50,
            quantile_cont({name}, 0.75) AS p75, max({name}) AS max_value
        FROM {table}"""
        for name in columns.split()
    )


def _null_profile_sql(table: str, field: StructField) -> str:
    name = field.name
    data_type = field.dataType.simpleString().removesuffix("_ntz")
    value_expr = f"if(isnan({name}), NULL, {name})" if data_type == "double" else name
    return f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) - count({value_expr}) AS null_count, (count({value_expr}) = 0)::INT AS is_empty
    FROM {table}"""


SESSION_NULL_PROFILE = " UNION ALL ".join(
    _null_profile_sql("charging_sessions", field) for field in schemas.RAW_SESSIONS
)
PANEL_NULL_PROFILE = f"WITH panel AS ({ALIGN_PANEL}) " + " UNION ALL ".join(
    _null_profile_sql("panel", field) for field in schemas.ALIGNED_PANEL
)

_RAW_NUMBERS = (
    "kwh_delivered wh_per_mile kwh_requested miles_requested minutes_available"
)
_PARSED_NUMBERS = "kwh_delivered session_duration_hr charging_duration_hr idle_time_hr"
SESSION_NUMERIC_PROFILE = f"""
WITH raw AS ({SESSION_VERDICTS}),
parsed AS (SELECT * FROM raw WHERE verdict NOT IN ('missing_value', 'bad_time')),
clean AS ({PREPARE_SESSIONS})
SELECT 'raw' AS stage, * FROM ({_describe_sql("raw", _RAW_NUMBERS)})
UNION ALL SELECT 'parsed', * FROM ({_describe_sql("parsed", _PARSED_NUMBERS)})
UNION ALL SELECT 'clean', * FROM ({_describe_sql("clean", "charger_util_rate")})
"""

_PANEL_NUMBERS = "charger_util_rate revenue_per_session energy_cost_per_kwh queue_length_proxy occupancy_density"
PANEL_NUMERIC_PROFILE = (
    f"WITH panel AS ({PREPARE_PANEL}) {_describe_sql('panel', _PANEL_NUMBERS)}"
)

SESSION_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS value_rank
FROM (
    SELECT unnest(['payment_required', 'timezone', 'cluster_id']) AS column_name,
        unnest([payment_required, timezone, cluster_id]) AS value
    FROM charging_sessions
    UNION ALL SELECT 'is_congested', is_congested::VARCHAR FROM ({PREPARE_SESSIONS}))
WHERE value IS NOT NULL
GROUP BY column_name, value
"""

CLEANING_FUNNEL = f"""
SELECT step, rule, count(verdict) AS rows_dropped,
    (SELECT count(*) FROM charging_sessions) - (sum(count(verdict)) OVER (ORDER BY step))::BIGINT
        AS rows_left
FROM (
    SELECT unnest(range(8)) AS step, unnest(['raw', 'missing_value', 'bad_time', 'bad_idle',
        'negative_charging', 'zero_length', 'over_24_hours', 'over_100_kwh']) AS rule)
LEFT JOIN ({SESSION_VERDICTS}) ON verdict = rule
GROUP BY step, rule
"""

CALIBRATE_BASELINES = f"""
SELECT if(grouping(site_id) = 1, 'network', 'site') AS scope, site_id, count(*) AS sessions,
    avg(kwh_delivered) AS mean_kwh, 15 * mean_kwh AS baseline_revenue,
    avg(session_duration_hr) AS mean_session_hr, mean_kwh / mean_session_hr AS kwh_per_hour
FROM ({PREPARE_SESSIONS})
GROUP BY ROLLUP (site_id)
HAVING count(*) > 0
"""

PANEL_COVERAGE = f"""
SELECT grid_id, (grid_id IN (SELECT grid_id FROM districts))::INT AS is_listed,
    count(timestamp_idx) AS slots, slots - count(timestamp) AS untimed_slots,
    (SELECT count(*) FROM time_slots) - count(year) AS missing_slots,
    slots - count(occupancy) AS null_occupancy, slots - count(price) AS null_price,
    slots - count(duration) AS null_duration, slots - count(volume) AS null_volume,
    count(*) FILTER (occupancy > charger_count) AS over_capacity,
    slots - count(occupancy) FILTER (charger_count <> 0) AS forced_discount
FROM matrix_headers
LEFT JOIN ({ALIGN_PANEL}) USING (grid_id)
LEFT JOIN time_slots USING (timestamp_idx)
GROUP BY grid_id
"""
