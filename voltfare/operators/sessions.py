"""Validate and clean the raw session export, and derive session features."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions import calendar
from voltfare.functions.columns import optimization_barrier, alias_columns
from voltfare.functions.numeric import clip, to_indicator, nan_to_null, ratio_or_zero
from voltfare.operators.ordering import sort_chronologically
from voltfare.operators.skew import skew_left_join
from voltfare.runtime import TASK_ROWS, repartition_for_rows
from voltfare.sources import schemas

CLEAN = "ok"

# Validation rules in evaluation order; a row is rejected by the first rule it fails.
RULES = (
    "missing_value",
    "bad_time",
    "bad_idle",
    "negative_charging",
    "zero_length",
    "over_24_hours",
    "over_100_kwh",
)

NUMERIC_COLUMNS = tuple(
    f.name for f in schemas.RAW_SESSIONS if f.dataType == schemas.DOUBLE
)
PROFILED_ONLY = set(schemas.RAW_SESSIONS.names) - {
    *schemas.SESSIONS.names,
    "received_at",
}
STATION_HOUR = ("station_id", "hour_slot")
STATION_DAY_BUCKETS = 4096

# Columns that :func:`add_time_features` derives solely from a session's three timestamps.
TIME_FEATURES = (
    "session_duration_hr",
    "charging_duration_hr",
    "idle_time_hr",
    "charger_util_rate",
    "price_sensitivity",
    "hour_slot",
    "date",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_peak_hour",
    "time_of_day",
)

# First and last hour of the afternoon peak in session starts.
PEAK_HOURS = (13, 17)
MAX_SENSITIVITY = 5


def validate_sessions(
    raw: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add ``verdict`` and a ``parsed`` struct of the three timestamps, preserving raw values."""
    timestamps = F.struct(
        *(calendar.parse_export_time(t).alias(t) for t in schemas.SESSION_TIME_COLUMNS)
    )
    connect_ts, disconnect_ts, done_ts = (
        F.col(f"parsed.{name}") for name in schemas.SESSION_TIME_COLUMNS
    )
    energy_kwh = nan_to_null("kwh_delivered")
    is_time_missing = F.isnull("connection_time") | F.isnull("disconnect_time")
    failure_conditions = {
        "missing_value": is_time_missing | F.isnull(energy_kwh),
        "bad_time": F.isnull(connect_ts) | F.isnull(disconnect_ts),
        "bad_idle": F.isnull(done_ts) | (done_ts > disconnect_ts),
        "negative_charging": done_ts < connect_ts,
        "zero_length": disconnect_ts == connect_ts,
        "over_24_hours": calendar.hours_between(connect_ts, disconnect_ts)
        > assume.max_session_hours,
        "over_100_kwh": energy_kwh > assume.max_session_kwh,
    }
    verdict = F.coalesce(
        *(F.when(failure_conditions[rule], rule) for rule in RULES), F.lit(CLEAN)
    )
    return raw.withColumn("parsed", optimization_barrier(timestamps)).withColumn(
        "verdict", verdict
    )


def nullify_unused_raw_values(validated_df: DataFrame) -> DataFrame:
    """Set unused raw values to null.

    A value is unused if neither :func:`get_accepted_sessions` nor :func:`get_rejected_sessions`
    would return it.
    """
    is_rejected = F.col("verdict") != CLEAN
    rejected_only_cols = (PROFILED_ONLY | set(schemas.SESSION_TIME_COLUMNS)) & set(
        validated_df.columns
    )
    return validated_df.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in rejected_only_cols}
    )


def to_typed_sessions(validated_df: DataFrame) -> DataFrame:
    """Replace timestamp strings with their parsed values and NaN with null, keeping all rows."""
    timestamp_cols = {
        name: F.col(f"parsed.{name}") for name in schemas.SESSION_TIME_COLUMNS
    }
    numeric_cols = {name: nan_to_null(name) for name in NUMERIC_COLUMNS}
    return validated_df.withColumns(timestamp_cols | numeric_cols).drop("parsed")


def get_accepted_sessions(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass every rule, without the profiling-only columns."""
    return (
        to_typed_sessions(validated_df)
        .filter(F.col("verdict") == CLEAN)
        .drop("verdict", *PROFILED_ONLY)
    )


def get_rejected_sessions(validated_df: DataFrame) -> DataFrame:
    """Return the rows that fail a rule, with their raw values and ``verdict``."""
    return validated_df.filter(F.col("verdict") != CLEAN).drop("parsed")


def cleaning_funnel(verdicts_df: DataFrame) -> DataFrame:
    """Count the rows dropped by and remaining after each rule; step 0 is the raw export."""
    dropped_counts = F.array(
        F.lit(0), *(F.count_if(F.col("verdict") == rule) for rule in RULES)
    )
    counts_df = verdicts_df.agg(
        *alias_columns(rows=F.count("*"), dropped=dropped_counts)
    )
    steps_df = counts_df.select(
        "*", F.posexplode(F.lit(["raw", *RULES])).alias("step", "rule")
    )
    return steps_df.selectExpr(
        "step",
        "rule",
        "dropped[step] AS rows_dropped",
        "aggregate(slice(dropped, 1, step + 1), rows, (kept, gone) -> kept - gone) AS rows_left",
    )


def add_durations(sessions: DataFrame) -> DataFrame:
    """Add session, charging and idle durations in hours, and the metrics derived from them.

    ``price_sensitivity`` treats a short session as a proxy for a price-sensitive customer.
    """
    session_hours = calendar.hours_between("connection_time", "disconnect_time")
    charging_hours = calendar.hours_between("connection_time", "done_charging_time")
    return sessions.withColumns(
        {
            "session_duration_hr": session_hours,
            "charging_duration_hr": charging_hours,
            "idle_time_hr": session_hours - charging_hours,
            "charger_util_rate": F.try_divide(charging_hours, session_hours),
            "price_sensitivity": clip(
                ratio_or_zero(F.lit(1.0), session_hours), 0, MAX_SENSITIVITY
            ),
        }
    )


def idle_cost(idle_hours: Column, assume: Assumptions = DEFAULT_ASSUMPTIONS) -> Column:
    """Return the revenue a charger would have earned from a typical session in ``idle_hours``."""
    return idle_hours * (assume.session_kwh / assume.session_hours) * assume.base_tariff


def add_revenue(
    sessions: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add session revenue at the flat tariff and the opportunity cost of idle time."""
    revenue = assume.base_tariff * F.col("kwh_delivered")
    return sessions.withColumns(
        {
            "energy_cost_per_kwh": F.lit(float(assume.base_tariff)),
            "revenue_per_session": revenue,
            "revenue_per_kwh": F.try_divide(revenue, "kwh_delivered"),
            "idle_opportunity_cost": idle_cost(F.col("idle_time_hr"), assume),
        }
    )


def add_calendar(sessions: DataFrame) -> DataFrame:
    """Add calendar features derived from ``connection_time``."""
    hour = F.hour("connection_time")
    return sessions.withColumns(
        {
            "hour_slot": calendar.floor_to_hour("connection_time"),
            "date": F.to_date("connection_time"),
            "hour": hour,
            "day_of_week": F.weekday("connection_time"),
            "month": F.month("connection_time"),
            "is_weekend": calendar.is_weekend("connection_time"),
            "is_peak_hour": to_indicator(hour.between(*PEAK_HOURS)),
            "time_of_day": calendar.label_hours(hour, calendar.TIMES_OF_DAY),
        }
    )


def add_time_features(sessions: DataFrame) -> DataFrame:
    """Add or recompute the :data:`TIME_FEATURES`."""
    return add_calendar(add_durations(sessions))


def add_presence_flags(sessions: DataFrame) -> DataFrame:
    """Flag the sessions with a known customer and those with a charging request."""
    return sessions.withColumns(
        {
            "user_info_available": to_indicator(F.isnotnull("user_id")),
            "user_inputs_available": to_indicator(F.isnotnull("kwh_requested")),
        }
    )


def add_row_features(
    clean: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add all row-level session features; requires no shuffle."""
    return (
        clean.transform(add_durations)
        .transform(add_revenue, assume)
        .transform(add_calendar)
        .transform(add_presence_flags)
    )


def has_queue(session_count: Column) -> Column:
    """Return 1 if more than one session starts at a station in the same clock hour, else 0."""
    return to_indicator(session_count > 1)


def count_station_hour_sessions(sessions: DataFrame) -> DataFrame:
    """``queue_length_proxy``: the sessions that start per known station and clock hour."""
    with_station_df = sessions.filter(F.isnotnull("station_id"))
    return with_station_df.groupBy(*STATION_HOUR).agg(
        F.count("*").alias("queue_length_proxy")
    )


class StationSkewStats(NamedTuple):
    """Total session count and an upper bound on the session count of any station-day."""

    rows: int
    fullest_day: int


def estimate_station_skew(sessions: DataFrame, day: Column) -> StationSkewStats:
    """Estimate skew by counting rows per hash bucket of station and ``day``, to minimize shuffle."""
    bucket_counts_df = sessions.groupBy(
        F.pmod(F.xxhash64("station_id", day), STATION_DAY_BUCKETS)
    ).count()
    return StationSkewStats(
        *(
            stat or 0
            for stat in bucket_counts_df.agg(F.sum("count"), F.max("count")).first()
        )
    )


def _join_station_counts(sessions: DataFrame) -> DataFrame:
    """Add station counts by aggregating and joining back, which spreads hot keys across tasks.

    The window runs over hourly aggregates, so each window partition has at most 24 rows.
    """
    station_day_window = Window.partitionBy("station_id", F.to_date("hour_slot"))
    counts_df = count_station_hour_sessions(sessions).withColumn(
        "daily_sessions", F.sum("queue_length_proxy").over(station_day_window)
    )
    return skew_left_join(sessions, counts_df, STATION_HOUR, "queue_length_proxy")


def _window_station_counts(sessions: DataFrame, rows: int) -> DataFrame:
    """Add station counts using windows and a single shuffle; each station-day goes to one task."""
    partitioned_df = repartition_for_rows(
        sessions.withColumn("_day", F.to_date("hour_slot")), rows, "station_id", "_day"
    )
    has_keys = F.isnotnull("station_id") & F.isnotnull("hour_slot")

    def count_over(*partition_cols: str) -> Column:
        return F.when(
            has_keys,
            F.count("*").over(Window.partitionBy(*partition_cols, "station_id")),
        )

    non_key_cols = [name for name in sessions.columns if name not in STATION_HOUR]
    count_cols = alias_columns(
        queue_length_proxy=count_over("hour_slot", "_day"),
        daily_sessions=count_over("_day"),
    )
    return partitioned_df.select(*STATION_HOUR, *non_key_cols, *count_cols)


def add_station_counts(
    sessions: DataFrame, at_most: StationSkewStats | None = None
) -> DataFrame:
    """Add or recompute each station's hourly and daily session counts and congestion metrics.

    A window puts an entire station-day into one task, so it is used only when no station-day
    exceeds ``TASK_ROWS``; otherwise the counts are aggregated and joined back. Skew is estimated
    from the data unless the caller provides upper bounds in ``at_most``.
    """
    base_df = sessions.drop("queue_length_proxy", "daily_sessions")
    row_count, max_station_day_rows = at_most or estimate_station_skew(
        base_df, F.to_date("hour_slot")
    )
    is_skewed = max_station_day_rows > TASK_ROWS
    with_counts_df = (
        _join_station_counts(base_df)
        if is_skewed
        else _window_station_counts(base_df, row_count)
    )
    return with_counts_df.withColumns(
        {
            "is_congested": has_queue(F.col("queue_length_proxy")),
            "occupancy_density": F.col("daily_sessions") / 24,
        }
    )


def session_table(
    clean: DataFrame,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    in_order: bool = False,
    at_most: StationSkewStats | None = None,
) -> DataFrame:
    """Build the processed session table, with all 37 columns for each clean session.

    Row-level features are added last to keep them out of the shuffles for the station counts and
    the optional sort by ``connection_time`` (enabled by ``in_order``). ``at_most`` is passed to
    :func:`add_station_counts`.
    """
    with_counts_df = add_station_counts(add_calendar(clean), at_most)
    sessions_df = (
        sort_chronologically(with_counts_df, ["connection_time"])
        if in_order
        else with_counts_df
    )
    return add_row_features(sessions_df, assume).selectExpr(*schemas.SESSIONS.names)
