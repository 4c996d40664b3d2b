"""DuckDB SQL equivalents of the jobs in :mod:`voltfare.plans.outages`."""

from voltfare.plans.preprocess_sql import SLOT_TIMES
from voltfare.plans.pricing_sql import (
    ASSIGN_EPISODES,
    PRIOR_TARIFF,
    TARIFF_DECISIONS,
    classify_signal_sql,
)
from voltfare.sources import schemas


def _filled(measure: str) -> str:
    """Build SQL that gap-fills one measure per district and timestamped slot, using full history."""
    interpolation_expr = "if(t1 = t0, v0, v0 + (v1 - v0) * (t - t0) / (t1 - t0))"
    return f"""
    SELECT grid_id, timestamp_idx, timestamp,
        coalesce(v, {"v0" if measure == "price" else interpolation_expr}) AS {measure},
        (v IS NULL AND {measure} IS NOT NULL)::INT AS {measure}_filled
    FROM (
        SELECT grid_id, timestamp_idx, timestamp, epoch(timestamp) AS t,
            if(isfinite(cells[cell_no]) AND cells[cell_no] >= 0, cells[cell_no], NULL) AS v,
            lag(v IGNORE NULLS) OVER history AS v0, lead(v IGNORE NULLS) OVER history AS v1,
            lag(if(v IS NULL, NULL, t) IGNORE NULLS) OVER history AS t0,
            lead(if(v IS NULL, NULL, t) IGNORE NULLS) OVER history AS t1
        FROM matrix_headers JOIN ({SLOT_TIMES}) ON timestamp IS NOT NULL
        LEFT JOIN {measure}_matrix USING (sheet_id, timestamp_idx)
        WINDOW history AS (PARTITION BY grid_id ORDER BY timestamp, timestamp_idx))"""


FILL_PANEL_GAPS = f"""
SELECT grid_id, timestamp_idx, timestamp, {", ".join(schemas.MEASURES)},
    {", ".join(f"{measure}_filled" for measure in schemas.MEASURES)},
    if(occupancy IS NOT NULL AND charger_count > 0, least(occupancy / charger_count, 1), NULL)
        AS charger_util_rate,
    CASE WHEN charger_util_rate IS NULL THEN 'unknown'
        WHEN round(charger_util_rate, 9) > 0.8 THEN 'surge'
        WHEN round(charger_util_rate, 9) < 0.3 THEN 'discount' ELSE 'standard' END AS pricing_zone
FROM {" NATURAL JOIN ".join(f"({_filled(measure)})" for measure in schemas.MEASURES)}
LEFT JOIN districts USING (grid_id)
"""

_FILLED_SIGNAL = f"""
WITH ends AS (
    SELECT episode, max((coalesce(timestamp, 'infinity'), grid_id, timestamp_idx)) AS last_row
    FROM ({ASSIGN_EPISODES}) GROUP BY episode),
labelled AS (
    SELECT grid_id, timestamp_idx, hour(timestamp) AS hour, charger_util_rate, occupancy_filled,
        min(episode) AS episode
    FROM ({FILL_PANEL_GAPS}) JOIN ends ON (timestamp, grid_id, timestamp_idx) <= last_row
    WHERE charger_util_rate IS NOT NULL GROUP BY ALL)
SELECT episode, grid_id, hour, avg(occupancy_filled) AS filled_share,
    avg(charger_util_rate) AS mean_predicted_util
FROM labelled GROUP BY ALL
"""

REPRICE_FILLED_GAPS = f"""
WITH plain AS ({TARIFF_DECISIONS}),
filled AS (SELECT *, {PRIOR_TARIFF} AS bandit_tariff_kwh FROM ({classify_signal_sql(_FILLED_SIGNAL)}))
SELECT episode, grid_id, hour, filled_share,
    filled.predicted_util, filled.pricing_action, filled.bandit_tariff_kwh,
    plain.predicted_util AS plain_predicted_util, plain.pricing_action AS plain_pricing_action,
    plain.bandit_tariff_kwh AS plain_bandit_tariff_kwh
FROM filled FULL JOIN plain USING (episode, grid_id, hour)
"""


def _known(measure: str) -> str:
    """Build SQL for each district and timestamped slot's row number and reading ``v``, if valid."""
    return f"""
    SELECT grid_id, '{measure}' AS measure, timestamp_idx, timestamp,
        row_number() OVER (PARTITION BY grid_id ORDER BY timestamp, timestamp_idx) AS place,
        if(isfinite(cells[cell_no]) AND cells[cell_no] >= 0, cells[cell_no], NULL) AS v
    FROM matrix_headers JOIN ({SLOT_TIMES}) ON timestamp IS NOT NULL
    LEFT JOIN {measure}_matrix USING (sheet_id, timestamp_idx)"""


LIST_OUTAGES = f"""
WITH readings AS (
    SELECT *, count(v) OVER history AS readings_before,
        lag(v IGNORE NULLS) OVER history AS v0, lead(v IGNORE NULLS) OVER history AS v1,
        lead(if(v IS NULL, NULL, timestamp) IGNORE NULLS) OVER history AS resumed
    FROM ({" UNION ALL ".join(map(_known, schemas.MEASURES))})
    WINDOW history AS (PARTITION BY grid_id, measure ORDER BY place))
SELECT grid_id, measure, arg_min(timestamp_idx, place) AS first_slot,
    min(timestamp) AS outage_start, max(resumed) AS outage_end, count(*) AS slots,
    max(v0) AS value_before, max(v1) AS value_after,
    if(value_after IS NULL, if(value_before IS NULL, 'never_reported', 'ongoing'),
        if(value_before IS NULL, 'late_start', 'interruption')) AS kind
FROM readings WHERE v IS NULL GROUP BY grid_id, measure, readings_before
"""

BACKTEST_GAP_FILLING = f"""
WITH trials AS (
    SELECT *, epoch(timestamp) AS t, hour(timestamp) AS hour, minute(timestamp) - 30 AS past_middle,
        4 * gap_slots + 1 AS period,
        (place + 7919 * ((grid_id % period + period) % period)) % period < gap_slots AS hidden,
        if(hidden, NULL, v) AS shown
    FROM (SELECT *, unnest([1, 12, 72, 288]) AS gap_slots FROM ({_known("occupancy")}))),
hours AS (SELECT grid_id, gap_slots, hour, avg(shown) AS mean FROM trials GROUP BY ALL),
expected AS (
    SELECT r.*, own.mean + coalesce(nearer.mean - own.mean, 0) * abs(past_middle) / 60 AS usual,
        if(shown IS NULL, NULL, struct_pack(v, t, u := usual)) AS told
    FROM trials r JOIN hours own USING (grid_id, gap_slots, hour)
    LEFT JOIN hours nearer ON r.grid_id = nearer.grid_id AND r.gap_slots = nearer.gap_slots
        AND nearer.hour = (r.hour + if(past_middle < 0, 23, 1)) % 24),
flanked AS (
    SELECT *, lag(told IGNORE NULLS) OVER history AS a, lead(told IGNORE NULLS) OVER history AS b
    FROM expected WINDOW history AS (PARTITION BY grid_id, gap_slots ORDER BY place)),
bridged AS (
    SELECT *, if(a.t = b.t, 0, (t - a.t) / (b.t - a.t)) AS share,
        a.v + (b.v - a.v) * share AS line,
        usual + (a.v - a.u) * (1 - share) + (b.v - b.u) * share AS curve
    FROM flanked JOIN districts USING (grid_id)
    WHERE hidden AND v IS NOT NULL AND a.v IS NOT NULL AND b.v IS NOT NULL AND charger_count > 0),
guesses AS (
    SELECT gap_slots, least(v / charger_count, 1) AS util,
        unnest(['idle', 'last', 'linear', 'seasonal']) AS method,
        least(unnest([0, a.v, line, greatest(coalesce(curve, line), 0)]) / charger_count, 1)
            AS guess
    FROM bridged),
zoned AS (
    SELECT *, [(round(x, 9) >= 0.3)::INT + (round(x, 9) > 0.8)::INT FOR x IN [guess, util]] AS zones
    FROM guesses)
SELECT gap_slots, method, count(*) AS readings, avg(abs(guess - util)) AS mae,
    sqrt(avg((guess - util) ** 2)) AS rmse, avg(guess - util) AS bias,
    avg((zones[1] <> zones[2])::INT) AS wrong_zone_share,
    avg((zones[1] = 0 AND zones[2] > 0)::INT) AS false_discount_share,
    rank() OVER (PARTITION BY gap_slots ORDER BY round(mae, 9)) AS mae_rank
FROM zoned GROUP BY gap_slots, method
"""
