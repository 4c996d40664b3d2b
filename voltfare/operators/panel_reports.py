"""Network-wide reports on the panel. Hourly reports exclude rows with a null timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions import calendar
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import (
    TOLERANCE,
    to_indicator,
    percent_change,
    stable_round,
    total,
    classify_price_zone,
)
from voltfare.operators.ordering import sort_report
from voltfare.operators.statistics import (
    Distribution,
    box_statistics,
    value_frequencies,
)
from voltfare.sources.schemas import ZONES

# Hours of day grouped by charger utilization; cars are mostly plugged in overnight.
DEMAND_PERIODS = {
    "peak": range(0, 7),
    "shoulder": (*range(7, 10), *range(19, 24)),
    "off_peak": range(10, 19),
}

# Price multiplier thresholds: discount below the first, surge above the second.
PRICE_ZONE_EDGES = (0.8, 1.1)

# Fraction of the hours of the day assigned to each of the peak and off-peak tiers.
TIER_SHARE = 0.25


def demand_period(hour: Column | str) -> Column:
    """Map ``hour`` to its :data:`DEMAND_PERIODS` label; unknown hours default to off-peak."""
    return F.coalesce(calendar.label_hours(hour, DEMAND_PERIODS), F.lit("off_peak"))


def _aggregate_by_hour(panel: DataFrame, **aggregates: Column) -> DataFrame:
    valid_df = panel.filter(F.isnotnull("hour"))
    return sort_report(
        valid_df.groupBy("hour").agg(*alias_columns(**aggregates)), "hour"
    )


def _pivot_by_hour_and_weekday(panel: DataFrame, suffixes: dict[str, str]) -> DataFrame:
    """Average the columns in ``suffixes``, pivoted to a row per hour and columns per weekday."""
    means = panel.groupBy("hour", "day_of_week").agg(
        *(F.avg(c).alias(c) for c in suffixes)
    )
    pivot_cols = {
        f"{day}{suffix}": F.max(
            F.when(F.col("day_of_week") == day_index, F.col(column))
        )
        for day_index, day in enumerate(calendar.DAY_ABBREVIATIONS)
        for column, suffix in suffixes.items()
    }
    return _aggregate_by_hour(means, **pivot_cols)


def _mean_where(column: str, district_flag: str, value: int) -> Column:
    return F.avg(F.when(F.col(district_flag) == value, F.col(column)))


def _zoned_histogram(
    panel: DataFrame, column: str, bins: int, zone_edges: tuple[float, float]
) -> DataFrame:
    histogram = Distribution(panel, column).histogram(bins, "slots")
    return sort_report(
        histogram.withColumn(
            "zone", classify_price_zone(stable_round("left_edge"), *zone_edges)
        ),
        "bin",
    )


def utilization_heatmap(panel: DataFrame) -> DataFrame:
    """Return mean utilization by hour of day and day of the week."""
    return _pivot_by_hour_and_weekday(panel, {"charger_util_rate": ""})


def pricing_windows(panel: DataFrame) -> DataFrame:
    """Return the shares of congested and underutilized slots by hour and day of the week."""
    suffixes = {"is_congested": "_congested", "is_underutilized": "_underused"}
    return _pivot_by_hour_and_weekday(panel, suffixes)


def utilization_distribution(
    panel: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return a utilization histogram, labelling each bin with its left edge's pricing zone."""
    zone_edges = (assume.discount_below, assume.surge_above)
    return _zoned_histogram(panel, "charger_util_rate", 50, zone_edges)


def price_distribution(panel: DataFrame) -> DataFrame:
    """Return a price multiplier histogram, labelling each bin with its left edge's pricing zone."""
    return _zoned_histogram(panel, "price", 60, PRICE_ZONE_EDGES)


def cbd_vs_suburb(panel: DataFrame) -> DataFrame:
    """Return hourly mean utilization inside and outside central business districts."""
    return _aggregate_by_hour(
        panel.filter(F.col("cbd").isin(0, 1)),
        cbd_util=_mean_where("charger_util_rate", "cbd", 1),
        suburb_util=_mean_where("charger_util_rate", "cbd", 0),
    )


def dynamic_vs_static(panel: DataFrame) -> DataFrame:
    """Return hourly mean utilization and session revenue with and without dynamic pricing."""
    return _aggregate_by_hour(
        panel.filter(F.col("dynamic_pricing").isin(0, 1)),
        dynamic_util=_mean_where("charger_util_rate", "dynamic_pricing", 1),
        static_util=_mean_where("charger_util_rate", "dynamic_pricing", 0),
        dynamic_revenue=_mean_where("revenue_per_session", "dynamic_pricing", 1),
        static_revenue=_mean_where("revenue_per_session", "dynamic_pricing", 0),
    )


def revenue_gain_by_hour(panel: DataFrame) -> DataFrame:
    """Compare actual revenue with the flat-tariff baseline per hour of day.

    A slot with a null price counts toward the baseline revenue only.
    """
    actual = total("actual_total_revenue")
    baseline = total("baseline_total_revenue")
    gain = percent_change(actual, baseline)
    outcome = F.when(stable_round(gain) >= 0, "gain").otherwise("loss")
    return _aggregate_by_hour(
        panel,
        dynamic_rev=actual,
        base_rev=baseline,
        revenue_gain_pct=gain,
        outcome=outcome,
    )


def network_totals(panel: DataFrame) -> DataFrame:
    """Return one row with slot counts per pricing zone and actual and flat-tariff revenue."""
    return panel.agg(
        F.count("*").alias("slots"),
        *(
            F.count_if(F.col("pricing_zone") == zone).alias(f"{zone}_slots")
            for zone in ZONES
        ),
        total("actual_total_revenue").alias("actual_revenue"),
        total("baseline_total_revenue").alias("baseline_revenue"),
    )


def utilization_by_hour(panel: DataFrame) -> DataFrame:
    """Return mean utilization per hour of day."""
    return _aggregate_by_hour(panel, mean_util=F.avg("charger_util_rate"))


def hour_tiers(panel: DataFrame) -> DataFrame:
    """Rank hours by mean utilization: the top quartile is peak, the bottom quartile off-peak."""
    rank = F.row_number().over(Window.orderBy(stable_round("mean_util").desc(), "hour"))
    num_hours = F.count("*").over(Window.partitionBy())
    tier_size = F.floor(num_hours * TIER_SHARE)
    tier = F.when(rank <= tier_size, "peak").when(
        rank > num_hours - tier_size, "off_peak"
    )
    tier_cols = {"util_rank": rank, "tier": tier.otherwise("shoulder")}
    return sort_report(utilization_by_hour(panel).withColumns(tier_cols), "hour")


def queue_by_hour(panel: DataFrame) -> DataFrame:
    """Return mean queue length per hour, flagging hours above the mean of the hourly means."""
    overall_mean = F.avg("mean_queue").over(Window.partitionBy())
    is_above_mean = to_indicator(F.col("mean_queue") - overall_mean > TOLERANCE)
    hourly = _aggregate_by_hour(panel, mean_queue=F.avg("queue_length_proxy"))
    return hourly.withColumns(
        {"overall_mean": overall_mean, "above_mean": is_above_mean}
    )


def demand_volatility(panel: DataFrame) -> DataFrame:
    """Return exact box plot statistics of utilization for peak, shoulder and off-peak periods."""
    with_period = panel.withColumn("period", demand_period("hour"))
    box_stats = box_statistics(
        value_frequencies(with_period, "charger_util_rate", ["period"]), ["period"]
    )
    period_order = calendar.category_ordinal("period", DEMAND_PERIODS).alias(
        "period_order"
    )
    return sort_report(
        box_stats.select("period", period_order, *box_stats.columns[1:]), "period_order"
    )
