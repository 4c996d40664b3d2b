"""Hourly load per site: connected vehicles, charging time and energy delivered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.calendar import floor_to_hour
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import to_indicator

SITE_HOUR_KEY = ("site_id", "hour_slot")
SECONDS_PER_HOUR = 3600


def _explode_stays_by_hour(sessions: DataFrame) -> DataFrame:
    """Explode sessions to one row per clock hour, with times in seconds from that hour's start."""

    def offset_seconds(time_col: str) -> Column:
        return (F.col(time_col) - F.col("first_hour")).cast("bigint")

    offset_cols = alias_columns(
        came=offset_seconds("connection_time"),
        done=offset_seconds("done_charging_time"),
        left=offset_seconds("disconnect_time"),
    )
    offsets_df = sessions.withColumn(
        "first_hour", floor_to_hour("connection_time")
    ).select("site_id", "first_hour", "kwh_delivered", *offset_cols)
    hour_index = F.explode(F.expr(f"sequence(0L, (left - 1) DIV {SECONDS_PER_HOUR})"))
    elapsed_seconds = F.col("hour_no") * SECONDS_PER_HOUR
    return offsets_df.withColumn("hour_no", hour_index).select(
        "site_id",
        "kwh_delivered",
        F.timestamp_add("HOUR", "hour_no", "first_hour").alias("hour_slot"),
        *(
            (F.col(name) - elapsed_seconds).alias(name)
            for name in ("came", "done", "left")
        ),
    )


def _load_deltas(session_hours: DataFrame) -> DataFrame:
    """Per site, hour and second, sum the change in ``cars`` and the load of sessions starting then.

    A vehicle that connected in an earlier hour starts at second 0, so hours are independent.
    """
    connected, charged, disconnected, kwh = map(
        F.col, ("came", "done", "left", "kwh_delivered")
    )
    start = F.greatest(connected, F.lit(0))
    end = F.least(disconnected, F.lit(SECONDS_PER_HOUR))
    charging_seconds = F.greatest(F.least(charged, end) - start, F.lit(0))
    contributions = {
        "arrivals": to_indicator(connected >= 0),
        "plugged": end - start,
        "charging": charging_seconds,
        "kwh": F.when(
            charging_seconds > 0, kwh * (charging_seconds / (charged - connected))
        )
        .when(connected >= 0, kwh)
        .otherwise(0.0),
    }
    deltas = F.when(disconnected < SECONDS_PER_HOUR, F.lit([1, -1])).otherwise(
        F.lit([1])
    )
    is_start = F.col("cars") == 1
    events_df = session_hours.withColumn("cars", F.explode(deltas))
    grouped = events_df.groupBy(
        *SITE_HOUR_KEY, F.when(is_start, start).otherwise(end).alias("second")
    )
    sums = {
        name: F.sum(F.when(is_start, value)) for name, value in contributions.items()
    }
    return grouped.agg(*alias_columns(cars=F.sum("cars"), **sums))


def hourly_load(sessions: DataFrame) -> DataFrame:
    """Aggregate cleaned sessions to one row per site and clock hour with a connected vehicle.

    Sessions are half-open intervals, so a disconnect and a connect in the same second do not
    overlap. Energy is prorated over the charging time, or assigned to the arrival hour if there is
    no charging time. Sessions with a null site are dropped, and duplicates are not removed.

    Sessions are pre-aggregated per second, so each window partition of the running count for
    ``peak_plugged`` has at most 3,600 rows, however busy a site is.
    """
    deltas_df = _load_deltas(
        _explode_stays_by_hour(sessions.filter(F.isnotnull("site_id")))
    )
    running_count = F.sum("cars").over(
        Window.partitionBy(*SITE_HOUR_KEY).orderBy("second")
    )
    agg_exprs = alias_columns(
        arrivals=F.sum("arrivals"),
        plugged_hours=F.sum("plugged") / SECONDS_PER_HOUR,
        charging_hours=F.sum("charging") / SECONDS_PER_HOUR,
        kwh=F.sum("kwh"),
        peak_plugged=F.max("present"),
    )
    return (
        deltas_df.withColumn("present", running_count)
        .groupBy(*SITE_HOUR_KEY)
        .agg(*agg_exprs)
    )
