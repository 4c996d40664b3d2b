"""Aggregate utilization into a demand signal with one row per episode, district and hour of day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import total

DECISION_KEY = ("episode", "grid_id", "hour")

# Shares of underused and of congested slots above which a discount or a surge is recommended.
DISCOUNT_SHARE = 0.6
SURGE_SHARE = 0.3


def recommend_pricing_action(
    underused_share: Column, congested_share: Column
) -> Column:
    """Return ``discount``, ``surge`` or ``standard``; ``discount`` takes precedence."""
    return (
        F.when(underused_share > DISCOUNT_SHARE, "discount")
        .when(congested_share > SURGE_SHARE, "surge")
        .otherwise("standard")
    )


def use_observed_utilization(panel: DataFrame) -> DataFrame:
    """Use observed utilization as ``predicted_util`` where hour and charger count are non-null."""
    is_complete = F.isnotnull("hour") & F.isnotnull("charger_count")
    return panel.withColumn(
        "predicted_util", F.when(is_complete, F.col("charger_util_rate"))
    )


def aggregate_district_hours(
    panel: DataFrame,
    keys: Sequence[str] = DECISION_KEY,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
    slots: Column | int = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate the inputs of :func:`build_pricing_signal` and :func:`mean_queue` in one pass.

    Rows with a null ``predicted_util`` count toward the queue but not toward the signal.
    Each row is weighted by the number of panel ``slots`` it represents. Any ``extra_aggs`` are
    computed in the same pass.
    """
    util, slots = F.col("predicted_util"), F.lit(slots)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * slots) / F.sum(
            F.when(F.isnotnull(util), slots)
        )

    aggs = alias_columns(
        mean_predicted_util=weighted_mean(util),
        max_predicted_util=F.max(util),
        congestion_prob=weighted_mean(util > assume.surge_above),
        discount_prob=weighted_mean(util < assume.discount_below),
        total_volume=total(F.when(F.isnotnull(util), F.col("volume"))),
        is_cbd=F.max("cbd"),
        has_dynamic_pricing=F.max("dynamic_pricing"),
        total_chargers=F.max("charger_count"),
        slots=F.sum(slots),
        queue_total=F.sum(F.col("queue_length_proxy") * slots),
        **extra_aggs,
    )
    return panel.groupBy(*keys).agg(*aggs)


def build_pricing_signal(district_hours: DataFrame) -> DataFrame:
    """Keep :func:`aggregate_district_hours` rows with a prediction and add a recommendation."""
    recommendation = recommend_pricing_action(
        F.col("discount_prob"), F.col("congestion_prob")
    )
    predicted_df = district_hours.filter(F.isnotnull("mean_predicted_util")).drop(
        "slots", "queue_total"
    )
    return predicted_df.withColumn("pricing_recommendation", recommendation)


def mean_queue(
    district_hours: DataFrame, by: Sequence[str] = ("episode",)
) -> DataFrame:
    """Compute the slot-weighted ``mean_queue`` per group from :func:`aggregate_district_hours`."""
    return district_hours.groupBy(*by).agg(
        (F.sum("queue_total") / F.sum("slots")).alias("mean_queue")
    )


def mean_queue_per_episode(panel: DataFrame) -> DataFrame:
    """Compute ``mean_queue`` per episode directly from the panel rows."""
    return panel.groupBy("episode").agg(F.avg("queue_length_proxy").alias("mean_queue"))


def summarize_signal(signal_df: DataFrame) -> DataFrame:
    """Compute the number of pricing ``decisions`` and their ``mean_util`` per episode."""
    aggs = alias_columns(decisions=F.count("*"), mean_util=F.avg("mean_predicted_util"))
    return signal_df.groupBy("episode").agg(*aggs)
