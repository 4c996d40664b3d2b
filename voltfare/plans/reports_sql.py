"""DuckDB SQL for the results of :mod:`voltfare.plans.reports`."""

from voltfare.plans.preprocess_sql import PREPARE_PANEL, PREPARE_SESSIONS
from voltfare.plans.rounding_sql import round_half_even

_SESSIONS = f"({PREPARE_SESSIONS})"
_PANEL = f"({PREPARE_PANEL})"
_TIMED = f"(SELECT * FROM {_PANEL} WHERE timestamp IS NOT NULL)"
_DAY_ORDER = "list_position(['night', 'morning', 'afternoon', 'evening', 'late_night'], time_of_day)"
_DAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _histogram_sql(
    table: str, column: str, clip_expr: str, num_bins: int, count_alias: str, extra: str
) -> str:
    """Return a histogram query over ``clip_expr``, an expression of ``x`` (the ``column`` value).

    ``extra`` lists additional select expressions, which may use the unclipped statistics.
    """
    return f"""
    WITH points AS (SELECT {column} AS x, {clip_expr} AS c FROM {table} WHERE x IS NOT NULL),
    stats AS (
        SELECT if(min(c) = max(c), 0.5, 0) AS margin, min(c) - margin AS low,
            (max(c) + margin - low) / {num_bins} AS width, avg(x) AS mean, median(x) AS middle,
            sum(x) AS total
        FROM points HAVING count(*) > 0),
    counts AS (
        SELECT least(floor((c - low + 1e-9) / width), {num_bins - 1})::INT AS bin, count(*) AS n
        FROM points, stats GROUP BY ALL)
    SELECT bin, low + bin * width AS left_edge, low + (bin + 1) * width AS right_edge,
        coalesce(n, 0) AS {count_alias}, {extra}
    FROM (SELECT *, unnest(range({num_bins})) AS bin FROM stats) LEFT JOIN counts USING (bin)"""


def _session_histogram_sql(column: str, limit: int, num_bins: int, extra: str) -> str:
    return _histogram_sql(
        _SESSIONS,
        column,
        f"least(greatest(x, 0), {limit})",
        num_bins,
        "sessions",
        extra,
    )


def _zoned_histogram_sql(column: str, num_bins: int, low: float, high: float) -> str:
    zone_expr = f"""CASE WHEN round(left_edge, 9) < {low} THEN 'discount'
        WHEN round(left_edge, 9) > {high} THEN 'surge' ELSE 'standard' END AS zone"""
    return _histogram_sql(_PANEL, column, "x", num_bins, "slots", zone_expr)


def _weekday_pivot_sql(suffix_by_column: dict[str, str]) -> str:
    pivot_exprs = ", ".join(
        f"avg({column}) FILTER (day_of_week = {day_index}) AS {day}{suffix}"
        for day_index, day in enumerate(_DAYS)
        for column, suffix in suffix_by_column.items()
    )
    return f"SELECT hour, {pivot_exprs} FROM {_TIMED} GROUP BY hour"


SESSIONS_BY_HOUR = f"""
SELECT hour, count(*) AS sessions,
    CASE WHEN hour BETWEEN 14 AND 17 THEN 'surge' WHEN hour BETWEEN 4 AND 13 THEN 'discount'
        ELSE 'standard' END AS hour_class
FROM {_SESSIONS} GROUP BY hour
"""

SESSIONS_BY_WEEKDAY = f"""
SELECT day_of_week, dayname(date) AS day_name,
    if(day_of_week >= 5, 'weekend', 'weekday') AS day_type, count(*) AS sessions
FROM {_SESSIONS} GROUP BY ALL
"""

ENERGY_DISTRIBUTION = _session_histogram_sql(
    "kwh_delivered", 60, 50, "mean AS mean_kwh, middle AS median_kwh"
)
IDLE_DISTRIBUTION = _session_histogram_sql(
    "idle_time_hr",
    12,
    50,
    "mean AS mean_idle_hr, total * 9 / 5.92 * 15 AS total_opportunity_cost",
)
REVENUE_DISTRIBUTION = _session_histogram_sql(
    "revenue_per_session", 800, 50, "mean AS mean_revenue, middle AS median_revenue"
)
SENSITIVITY_DISTRIBUTION = _session_histogram_sql(
    "price_sensitivity", 4, 40, "mean AS mean_sensitivity"
)
UTILIZATION_DISTRIBUTION = _zoned_histogram_sql("charger_util_rate", 50, 0.3, 0.8)
PRICE_DISTRIBUTION = _zoned_histogram_sql("price", 60, 0.8, 1.1)

CHARGING_VS_IDLE = f"""
SELECT time_of_day, {_DAY_ORDER} AS day_order, avg(charging_duration_hr) AS avg_charging_hr,
    avg(idle_time_hr) AS avg_idle_hr, 100 * avg_idle_hr / avg(session_duration_hr) AS idle_pct
FROM {_SESSIONS} GROUP BY time_of_day
"""

EFFICIENCY_BY_HOUR = f"""
SELECT hour, coalesce(sum(revenue_per_kwh), 0) AS total_revenue_per_kwh,
    avg(revenue_per_kwh) AS mean_revenue_per_kwh
FROM {_SESSIONS} GROUP BY hour
"""

SENSITIVITY_BY_TIME_OF_DAY = f"""
SELECT time_of_day, {_DAY_ORDER} AS day_order, avg(price_sensitivity) AS mean_sensitivity
FROM {_SESSIONS} GROUP BY time_of_day
"""

STATION_CONGESTION = f"""
SELECT station_id, count(*) AS sessions, sum(is_congested)::BIGINT AS congested_sessions,
    avg(is_congested) AS congested_share, max(queue_length_proxy) AS max_queue,
    first(hour_slot ORDER BY queue_length_proxy DESC, hour_slot) AS busiest_slot,
    count(*) / count(DISTINCT date) / 24 AS mean_daily_density,
    row_number() OVER (ORDER BY sum(is_congested) DESC, station_id) AS congestion_rank
FROM {_SESSIONS} WHERE station_id IS NOT NULL GROUP BY station_id
"""

IDLE_COST_BY_SITE = f"""
SELECT site_id, date_trunc('month', date)::DATE AS month_start, count(*) AS sessions,
    sum(revenue_per_session) AS revenue, sum(idle_time_hr) AS idle_hours,
    sum(idle_opportunity_cost) AS idle_cost,
    sum(idle_opportunity_cost * is_congested) AS congested_idle_cost,
    CASE WHEN revenue > 0 THEN 100 * idle_cost / revenue END AS idle_cost_pct
FROM {_SESSIONS} WHERE site_id IS NOT NULL GROUP BY site_id, month_start
"""

SITE_HOURLY_LOAD = f"""
WITH hours AS (
    SELECT site_id, connection_time AS came, done_charging_time AS done, disconnect_time AS went,
        kwh_delivered, unnest(range(hour_slot, disconnect_time, INTERVAL 1 HOUR)) AS hour_slot
    FROM {_SESSIONS} WHERE site_id IS NOT NULL),
stays AS (
    SELECT *, greatest(came, hour_slot) AS since, least(went, hour_slot + INTERVAL 1 HOUR) AS till,
        greatest(date_diff('second', since, least(done, till)), 0) AS charging
    FROM hours),
present AS (
    SELECT site_id, hour_slot, count(*) AS cars
    FROM (SELECT DISTINCT site_id, hour_slot, since AS moment FROM stays)
    JOIN stays USING (site_id, hour_slot)
    WHERE since <= moment AND moment < till GROUP BY site_id, hour_slot, moment),
peaks AS (SELECT site_id, hour_slot, max(cars) AS peak_plugged FROM present GROUP BY ALL)
SELECT site_id, hour_slot, count(*) FILTER (came >= hour_slot) AS arrivals,
    sum(date_diff('second', since, till)) / 3600 AS plugged_hours,
    sum(charging) / 3600 AS charging_hours,
    sum(CASE WHEN done = came THEN if(came >= hour_slot, kwh_delivered, 0) WHEN charging = 0 THEN 0
        ELSE kwh_delivered * charging / date_diff('second', came, done) END) AS kwh,
    peak_plugged
FROM stays JOIN peaks USING (site_id, hour_slot) GROUP BY site_id, hour_slot, peak_plugged
"""

UTILIZATION_HEATMAP = _weekday_pivot_sql({"charger_util_rate": ""})
PRICING_WINDOWS = _weekday_pivot_sql(
    {"is_congested": "_congested", "is_underutilized": "_underused"}
)

CBD_VS_SUBURB = f"""
SELECT hour, avg(charger_util_rate) FILTER (cbd = 1) AS cbd_util,
    avg(charger_util_rate) FILTER (cbd = 0) AS suburb_util
FROM {_TIMED} WHERE cbd IN (0, 1) GROUP BY hour
"""

DYNAMIC_VS_STATIC = f"""
SELECT hour, avg(charger_util_rate) FILTER (dynamic_pricing = 1) AS dynamic_util,
    avg(charger_util_rate) FILTER (dynamic_pricing = 0) AS static_util,
    avg(revenue_per_session) FILTER (dynamic_pricing = 1) AS dynamic_revenue,
    avg(revenue_per_session) FILTER (dynamic_pricing = 0) AS static_revenue
FROM {_TIMED} WHERE dynamic_pricing IN (0, 1) GROUP BY hour
"""

REVENUE_GAIN_BY_HOUR = f"""
SELECT hour, coalesce(sum(actual_total_revenue), 0) AS dynamic_rev,
    coalesce(sum(baseline_total_revenue), 0) AS base_rev,
    coalesce(100 * (dynamic_rev - base_rev) / nullif(base_rev, 0), 0) AS revenue_gain_pct,
    if(round(revenue_gain_pct, 9) >= 0, 'gain', 'loss') AS outcome
FROM {_TIMED} GROUP BY hour
"""

NETWORK_TOTALS = f"""
SELECT count(*) AS slots, count(*) FILTER (pricing_zone = 'surge') AS surge_slots,
    count(*) FILTER (pricing_zone = 'discount') AS discount_slots,
    count(*) FILTER (pricing_zone = 'standard') AS standard_slots,
    coalesce(sum(actual_total_revenue), 0) AS actual_revenue,
    coalesce(sum(baseline_total_revenue), 0) AS baseline_revenue
FROM {_PANEL}
"""

UTILIZATION_BY_HOUR = (
    f"SELECT hour, avg(charger_util_rate) AS mean_util FROM {_TIMED} GROUP BY 1"
)

HOUR_TIERS = f"""
SELECT *, row_number() OVER (ORDER BY round(mean_util, 9) DESC, hour) AS util_rank,
    CASE WHEN util_rank <= count(*) OVER () // 4 THEN 'peak'
        WHEN util_rank > count(*) OVER () - count(*) OVER () // 4 THEN 'off_peak'
        ELSE 'shoulder' END AS tier
FROM ({UTILIZATION_BY_HOUR})
"""

QUEUE_BY_HOUR = f"""
SELECT *, avg(mean_queue) OVER () AS overall_mean,
    (mean_queue - overall_mean > 1e-9)::INT AS above_mean
FROM (SELECT hour, avg(queue_length_proxy) AS mean_queue FROM {_TIMED} GROUP BY hour)
"""

DEMAND_VOLATILITY = f"""
WITH points AS (
    SELECT charger_util_rate AS x,
        CASE WHEN hour <= 6 THEN 1 WHEN hour <= 9 OR hour >= 19 THEN 2 ELSE 3 END AS period_order
    FROM {_PANEL}),
boxes AS (
    SELECT period_order, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM points GROUP BY period_order)
SELECT ['peak', 'shoulder', 'off_peak'][period_order] AS period, period_order, count(*) AS slots,
    q1, median, q3,
    least(min(x) FILTER (x >= q1 - reach), q1) AS whisker_low,
    greatest(max(x) FILTER (x <= q3 + reach), q3) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN q1 - reach AND q3 + reach) AS outliers
FROM points JOIN boxes USING (period_order)
GROUP BY period_order, q1, median, q3
"""

_DISTRICT_GAIN = (
    "100 * (actual_revenue - baseline_revenue) / nullif(baseline_revenue, 0)"
)
DISTRICT_REVENUE_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY gain_pct DESC, grid_id) AS gain_rank
FROM (
    SELECT grid_id, dynamic_pricing, count(*) AS slots, avg(is_congested) AS congested_share,
        avg(is_underutilized) AS underused_share,
        coalesce(sum(actual_total_revenue), 0) AS actual_revenue,
        coalesce(sum(baseline_total_revenue) FILTER (price IS NOT NULL), 0) AS baseline_revenue,
        coalesce({round_half_even(_DISTRICT_GAIN, 3)}, 0) AS gain_pct
    FROM {_PANEL} GROUP BY grid_id, dynamic_pricing)
"""

CONGESTION_SPELLS = f"""
SELECT grid_id, min(timestamp) AS spell_start, max(timestamp) + INTERVAL 5 MINUTES AS spell_end,
    count(*) AS slots, avg(charger_util_rate) AS mean_util,
    max(queue_length_proxy) AS max_queue, avg(price) AS mean_price
FROM (
    SELECT *,
        epoch(timestamp) - 300 * row_number() OVER (PARTITION BY grid_id ORDER BY timestamp)
            AS spell
    FROM {_TIMED} WHERE is_congested = 1)
GROUP BY grid_id, spell
"""

NEARBY_SPARE_CAPACITY = f"""
WITH placed AS (
    SELECT *, lon BETWEEN -180 AND 180 AND la BETWEEN -90 AND 90 AS has_position,
        radians(if(has_position, lon, NULL)) AS east, radians(if(has_position, la, NULL)) AS north
    FROM {_PANEL}),
pairs AS (
    SELECT a.grid_id, timestamp_idx, b.grid_id AS other, b.charger_count - b.occupancy AS spare,
        2 * 6371 * asin(least(1, sqrt(sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS km
    FROM placed a JOIN placed b USING (timestamp_idx)
    WHERE a.has_position AND b.has_position AND a.is_congested = 1 AND b.is_congested = 0
        AND b.charger_count > 0 AND b.occupancy >= 0),
found AS (
    SELECT grid_id, timestamp_idx, count(*) AS districts, sum(spare) AS chargers,
        first(struct_pack(other, km, spare) ORDER BY round(km, 6), other) AS nearest
    FROM pairs WHERE round(km, 6) <= 5 GROUP BY ALL)
SELECT grid_id, timestamp_idx, timestamp,
    if(has_position, coalesce(districts, 0), NULL) AS alternatives,
    if(has_position, coalesce(chargers, 0), NULL) AS spare_chargers,
    found.nearest.other AS nearest_grid_id, found.nearest.km AS nearest_km,
    found.nearest.spare AS nearest_spare
FROM placed LEFT JOIN found USING (grid_id, timestamp_idx) WHERE is_congested = 1
"""
