"""Charging session reports. Each expects cleaned sessions with their feature columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions import calendar
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import total
from voltfare.operators.ordering import number_rows, sort_report
from voltfare.operators.sessions import (
    has_queue,
    idle_cost,
    count_station_hour_sessions,
)
from voltfare.operators.statistics import Distribution

# Hours of day with unusually high (surge) and unusually low (discount) numbers of session starts.
HOUR_CLASSES = {"surge": range(14, 18), "discount": range(4, 14)}


def _add_captions(
    histogram: DataFrame, **summary_stats: float | Column | None
) -> DataFrame:
    constants = {
        name: F.lit(value).cast("double") for name, value in summary_stats.items()
    }
    return sort_report(histogram.withColumns(constants), "bin")


def _aggregate_by_time_of_day(sessions: DataFrame, **metrics: Column) -> DataFrame:
    day_order = calendar.category_ordinal("time_of_day", calendar.TIMES_OF_DAY)
    report = sessions.groupBy("time_of_day").agg(
        *alias_columns(day_order=day_order, **metrics)
    )
    return sort_report(report, "day_order")


def sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions per hour of day and classify each hour as surge, discount or standard."""
    hour_class = F.coalesce(
        calendar.label_hours("hour", HOUR_CLASSES), F.lit("standard")
    )
    report = sessions.groupBy("hour").agg(
        *alias_columns(sessions=F.count("*"), hour_class=hour_class)
    )
    return sort_report(report, "hour")


def sessions_by_weekday(sessions: DataFrame) -> DataFrame:
    """Count sessions per day of the week (Monday is 0)."""
    report = sessions.groupBy("day_of_week").agg(
        F.get(F.lit(list(calendar.DAY_NAMES)), "day_of_week").alias("day_name"),
        F.when(F.max("is_weekend") == 1, "weekend")
        .otherwise("weekday")
        .alias("day_type"),
        F.count("*").alias("sessions"),
    )
    return sort_report(report, "day_of_week")


def energy_distribution(sessions: DataFrame) -> DataFrame:
    """Return a histogram of kWh clipped to 60, with the unclipped mean and median."""
    energy = Distribution(sessions, "kwh_delivered")
    bins = energy.histogram(50, "sessions", limits=(0.0, 60.0))
    return _add_captions(bins, mean_kwh=energy.mean, median_kwh=energy.median())


def revenue_distribution(sessions: DataFrame) -> DataFrame:
    """Return a histogram of revenue clipped to 800, with the unclipped mean and median."""
    revenue = Distribution(sessions, "revenue_per_session")
    bins = revenue.histogram(50, "sessions", limits=(0.0, 800.0))
    return _add_captions(
        bins, mean_revenue=revenue.mean, median_revenue=revenue.median()
    )


def idle_distribution(
    sessions: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return a histogram of idle hours clipped to 12, with the unclipped mean and total cost."""
    idle = Distribution(sessions, "idle_time_hr")
    bins = idle.histogram(50, "sessions", limits=(0.0, 12.0))
    cost = idle_cost(F.lit(idle.sum), assume)
    return _add_captions(bins, mean_idle_hr=idle.mean, total_opportunity_cost=cost)


def sensitivity_distribution(sessions: DataFrame) -> DataFrame:
    """Return a histogram of price sensitivity clipped to 4, with the unclipped mean."""
    sensitivity = Distribution(sessions, "price_sensitivity")
    bins = sensitivity.histogram(40, "sessions", limits=(0.0, 4.0))
    return _add_captions(bins, mean_sensitivity=sensitivity.mean)


def charging_vs_idle(sessions: DataFrame) -> DataFrame:
    """Compute mean charging hours, mean idle hours and the idle percentage per time of day."""
    charging_hours = F.avg("charging_duration_hr")
    idle_hours = F.avg("idle_time_hr")
    session_hours = charging_hours + idle_hours
    idle_pct = F.when(session_hours > 0, 100 * idle_hours / session_hours).otherwise(
        0.0
    )
    return _aggregate_by_time_of_day(
        sessions,
        avg_charging_hr=charging_hours,
        avg_idle_hr=idle_hours,
        idle_pct=idle_pct,
    )


def sensitivity_by_time_of_day(sessions: DataFrame) -> DataFrame:
    """Compute mean price sensitivity per time of day."""
    return _aggregate_by_time_of_day(
        sessions, mean_sensitivity=F.avg("price_sensitivity")
    )


def efficiency_by_hour(sessions: DataFrame) -> DataFrame:
    """Aggregate revenue per kWh by hour of day. At a flat tariff, the sum tracks session count."""
    report = sessions.groupBy("hour").agg(
        total("revenue_per_kwh").alias("total_revenue_per_kwh"),
        F.avg("revenue_per_kwh").alias("mean_revenue_per_kwh"),
    )
    return sort_report(report, "hour")


def station_congestion(sessions: DataFrame) -> DataFrame:
    """Rank stations by congested session count, with each one's busiest hour (earliest if tied)."""
    queue_length = F.col("queue_length_proxy")
    session_count = F.sum(queue_length)
    congested_count = F.sum(queue_length * has_queue(queue_length))
    metrics = alias_columns(
        sessions=session_count,
        congested_sessions=congested_count,
        congested_share=congested_count / session_count,
        max_queue=F.max(queue_length),
        busiest_slot=F.min_by("hour_slot", F.struct(-queue_length, "hour_slot")),
        mean_daily_density=session_count
        / 24
        / F.count_distinct(F.to_date("hour_slot")),
    )
    stations = count_station_hour_sessions(sessions).groupBy("station_id").agg(*metrics)
    return number_rows(
        stations, "congestion_rank", [F.desc("congested_sessions"), "station_id"]
    )


def idle_cost_by_site(sessions: DataFrame) -> DataFrame:
    """Sum revenue and idle cost per site and month. Requires the station count columns."""
    revenue = F.sum("revenue_per_session")
    cost = F.sum("idle_opportunity_cost")
    congested_cost = F.when(F.col("is_congested") == 1, F.col("idle_opportunity_cost"))
    metrics = alias_columns(
        sessions=F.count("*"),
        revenue=revenue,
        idle_hours=F.sum("idle_time_hr"),
        idle_cost=cost,
        congested_idle_cost=total(congested_cost),
        idle_cost_pct=F.when(revenue > 0, 100 * cost / revenue),
    )
    with_site = sessions.filter(F.isnotnull("site_id"))
    return with_site.groupBy(
        "site_id", F.trunc("date", "month").alias("month_start")
    ).agg(*metrics)


def session_averages(sessions: DataFrame) -> DataFrame:
    """Compute mean session energy, revenue and duration at ``site`` and ``network`` scope."""
    mean_kwh = F.avg("kwh_delivered")
    mean_hours = F.avg("session_duration_hr")
    scope = F.when(F.grouping("site_id") == 1, "network").otherwise("site")
    metrics = {
        "sessions": F.count("*"),
        "mean_kwh": mean_kwh,
        "baseline_revenue": F.avg("revenue_per_session"),
        "mean_session_hr": mean_hours,
        "kwh_per_hour": mean_kwh / mean_hours,
    }
    rolled_up = sessions.rollup("site_id").agg(*alias_columns(scope=scope, **metrics))
    return rolled_up.select("scope", "site_id", *metrics)
