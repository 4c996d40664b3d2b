"""DuckDB SQL for the results of :mod:`voltfare.plans.modelling` that need no fitted model."""

from voltfare.plans.preprocess_sql import PREPARE_PANEL
from voltfare.plans.rounding_sql import round_half_even

BASELINE_DEMAND_ERROR = f"""
WITH known AS (
    SELECT grid_id, hour, charger_util_rate AS util, date >= max(date) OVER () - 2 AS is_test
    FROM ({PREPARE_PANEL}) WHERE timestamp IS NOT NULL AND charger_count IS NOT NULL),
usual AS (SELECT grid_id, hour, avg(util) AS usual FROM known WHERE NOT is_test GROUP BY ALL),
errors AS (
    SELECT grid_id, count(*) AS test_rows, avg((util - usual.usual) ** 2) AS mse,
        avg(abs(util - usual.usual)) AS mean_error,
        CASE WHEN min(util) < max(util) THEN var_pop(util) END AS spread
    FROM known JOIN usual USING (grid_id, hour) WHERE is_test GROUP BY grid_id)
SELECT grid_id, test_rows, {round_half_even("sqrt(mse)", 4)} AS rmse,
    {round_half_even("mean_error", 4)} AS mae, {round_half_even("1 - mse / spread", 4)} AS r2
FROM errors
"""

MONITOR_DEMAND_DRIFT = f"""
WITH known AS (
    SELECT grid_id, date, date <= min(date) OVER () + 6 AS in_baseline,
        charger_util_rate, rolling_3h_volume
    FROM ({PREPARE_PANEL}) WHERE timestamp IS NOT NULL AND charger_count IS NOT NULL),
stacked AS (
    SELECT *, round(value, 9) AS x
    FROM known UNPIVOT (value FOR column_name IN (charger_util_rate, rolling_3h_volume))
    WHERE isfinite(value)),
days AS (SELECT DISTINCT grid_id, date AS day, column_name FROM stacked WHERE NOT in_baseline),
shares AS (
    SELECT grid_id, day, column_name, in_baseline, value,
        sum((NOT in_baseline)::INT) OVER at_most / sum((NOT in_baseline)::INT) OVER pair
        - sum(in_baseline::INT) OVER at_most / nullif(sum(in_baseline::INT) OVER pair, 0) AS gap
    FROM days JOIN stacked USING (grid_id, column_name) WHERE in_baseline OR date = day
    WINDOW pair AS (PARTITION BY grid_id, day, column_name),
        at_most AS (PARTITION BY grid_id, day, column_name ORDER BY x))
SELECT grid_id, day AS date, column_name,
    count(*) FILTER (NOT in_baseline) AS day_values,
    avg(value) FILTER (NOT in_baseline) AS day_mean,
    count(*) FILTER (in_baseline) AS baseline_values,
    avg(value) FILTER (in_baseline) AS baseline_mean, max(abs(gap)) AS distance
FROM shares GROUP BY ALL
"""


def _prior_days_avg_sql(keys: str) -> str:
    frame = (
        "ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
    )
    return f"avg(charger_util_rate) OVER (PARTITION BY {keys} {frame})"


RECALIBRATE_INTERVALS_DAILY = f"""
WITH forecasts AS (
    SELECT grid_id, date, charger_util_rate,
        coalesce({_prior_days_avg_sql("grid_id, hour, is_weekend")},
            {_prior_days_avg_sql("grid_id, hour")}, {_prior_days_avg_sql("grid_id")}) AS usual
    FROM ({PREPARE_PANEL}) WHERE timestamp IS NOT NULL AND charger_count IS NOT NULL),
errors AS (
    SELECT grid_id, date, round(abs(charger_util_rate - {round_half_even("usual", 4)}), 9) AS error
    FROM forecasts WHERE usual IS NOT NULL),
widths AS (
    SELECT grid_id, served AS date, count(*) AS calibration_rows,
        coalesce(list_sort(list(error))[ceil(0.9 * (count(*) + 1))::BIGINT], 1) AS half_width
    FROM (SELECT grid_id, date + unnest([1, 2, 3]) AS served, error FROM errors) GROUP BY ALL)
SELECT grid_id, date, calibration_rows, half_width, count(*) AS test_rows,
    avg((error <= half_width)::INT) AS coverage
FROM errors JOIN widths USING (grid_id, date) GROUP BY ALL
"""
