"""The five-minute panel: one row per district and time slot, with derived features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions import calendar
from voltfare.functions.numeric import (
    clip,
    to_indicator,
    ratio_or_zero,
    classify_price_zone,
)
from voltfare.operators.matrices import time_index
from voltfare.operators.rolling import unpivot_with_rolling_volume
from voltfare.sources import schemas

PANEL_KEY = ("grid_id", "timestamp_idx")

# First and last hour of the evening peak in district demand.
PEAK_HOURS = (18, 21)


def add_calendar(panel: DataFrame) -> DataFrame:
    """Add calendar features from ``timestamp``. If it is null, flags are 0 and the rest null."""
    hour = F.hour("timestamp")
    return panel.withColumns(
        {
            "hour": hour,
            "minute": F.minute("timestamp"),
            "day_of_week": F.weekday("timestamp"),
            "day_of_month": F.dayofmonth("timestamp"),
            "month": F.month("timestamp"),
            "date": F.to_date("timestamp"),
            "is_weekend": calendar.is_weekend("timestamp"),
            "time_of_day": calendar.label_hours(hour, calendar.TIMES_OF_DAY),
            "is_peak_hr": to_indicator(hour.between(*PEAK_HOURS)),
        }
    )


def attach_calendar(df: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Join ``timestamp`` and the :func:`add_calendar` features, computed once per slot."""
    calendar_df = add_calendar(time_index(time_slots))
    return df.join(calendar_df, "timestamp_idx", "left").fillna(
        0, ["is_weekend", "is_peak_hr"]
    )


def add_utilization(
    panel: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add the charger utilization rate, its pricing zone, and occupied chargers per square km.

    Missing readings and unknown districts get zero utilization, and therefore the discount zone.
    """
    util = F.col("charger_util_rate")
    clipped_util = clip(ratio_or_zero("occupancy", "charger_count"), 0, 1)
    return panel.withColumn("charger_util_rate", clipped_util).withColumns(
        {
            "occupancy_density": ratio_or_zero("occupancy", "area"),
            "is_congested": to_indicator(util > assume.surge_above),
            "is_underutilized": to_indicator(util < assume.discount_below),
            "pricing_zone": classify_price_zone(
                util, assume.discount_below, assume.surge_above
            ),
        }
    )


def add_queue(panel: DataFrame) -> DataFrame:
    """Add sessions per charger, and its excess over one as a proxy for queue length."""
    load = ratio_or_zero("volume", "charger_count")
    return panel.withColumns(
        {
            "demand_supply_ratio": load,
            "queue_length_proxy": F.greatest(load - 1, F.lit(0.0)),
        }
    )


def add_session_revenue(
    panel: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add energy per session, price per kWh and revenue per session for each slot."""
    energy = F.col("duration") * assume.charger_kw
    price = assume.base_tariff * F.col("price")
    return panel.withColumns(
        {
            "est_kwh_per_session": energy,
            "actual_price": price,
            "energy_cost_per_kwh": price,
            "revenue_per_session": energy * price,
        }
    )


def add_revenue(
    panel: DataFrame, assume: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add revenue per session, and total revenue at the actual price and the flat tariff."""
    actual = F.col("revenue_per_session") * F.col("volume")
    baseline = F.col("est_kwh_per_session") * assume.base_tariff * F.col("volume")
    return add_session_revenue(panel, assume).withColumns(
        {
            "actual_total_revenue": actual,
            "baseline_total_revenue": baseline,
            "actual_vs_baseline": actual - baseline,
        }
    )


def demand_panel(
    sheets: DataFrame,
    slots: DataFrame,
    districts: DataFrame,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    in_order: bool = False,
    sheets_together: int = 1,
) -> DataFrame:
    """Build the panel without its revenue columns.

    Args:
        sheets: Aligned wide rows with ``timestamp``; only occupancy and volume are required.
        slots: The source occupancy rows of ``sheets``, with ``timestamp``.
        districts: The matrix headers joined with the district attributes.
        assume: Business assumptions.
        in_order: Whether to sort by district and time, which shuffles the long-format rows.
        sheets_together: Number of sheet IDs to process in the same task, so that their rows are
            written together.
    """
    long_df = unpivot_with_rolling_volume(
        sheets,
        slots,
        districts,
        assume.rolling_rows,
        in_order=in_order,
        sheets_together=sheets_together,
    )
    return (
        long_df.transform(add_calendar)
        .transform(add_utilization, assume)
        .transform(add_queue)
    )


def panel_table(
    sheets: DataFrame,
    slots: DataFrame,
    districts: DataFrame,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Build the processed panel with all 39 columns, sorted by district and time."""
    panel = demand_panel(sheets, slots, districts, assume, in_order=True)
    return add_revenue(panel, assume).selectExpr(*schemas.PANEL.names)
