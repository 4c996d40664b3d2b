"""District-level reports on the panel, with one or more rows per district."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import to_indicator, percent_change, stable_round, total
from voltfare.operators.ordering import number_rows
from voltfare.operators.panel_reports import demand_period
from voltfare.operators.statistics import approx_box_statistics
from voltfare.sources.schemas import MEASURES

SLOT_LENGTH = "INTERVAL 5 MINUTES"


def coverage_report(
    aligned_df: DataFrame,
    headers: DataFrame,
    time_slots: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Count missing and implausible readings per district in ``headers``, even those with no rows.

    ``forced_discount`` counts the slots that look idle only because the occupancy or the number
    of chargers is unknown.
    """
    charger_count = F.col("charger_count")
    slot_counts = {
        "slots": F.count("*"),
        "untimed_slots": F.count_if(F.isnull("timestamp")),
        "calendar_slots": F.count("in_calendar"),
    }
    issue_counts = {
        **{f"null_{measure}": F.count_if(F.isnull(measure)) for measure in MEASURES},
        "over_capacity": F.count_if(F.col("occupancy") > charger_count),
        "forced_discount": F.count_if(
            F.isnull(F.try_divide("occupancy", charger_count))
        ),
    }
    calendar_df = time_slots.select("timestamp_idx", F.lit(1).alias("in_calendar"))
    readings_df = aligned_df.join(calendar_df, "timestamp_idx", "left")
    coverage_df = (
        headers.select("grid_id")
        .join(
            districts.select("grid_id", F.lit(1).alias("is_listed")), "grid_id", "left"
        )
        .join(
            readings_df.groupBy("grid_id").agg(
                *alias_columns(**slot_counts, **issue_counts)
            ),
            "grid_id",
            "left",
        )
        .fillna(0)
    )
    missing_slots = (time_slots.count() - F.col("calendar_slots")).alias(
        "missing_slots"
    )
    return coverage_df.select(
        "grid_id", "is_listed", "slots", "untimed_slots", missing_slots, *issue_counts
    )


def utilization_volatility(panel: DataFrame, accuracy: int = 400) -> DataFrame:
    """Compute approximate box plot statistics of utilization per district and demand period."""
    periods_df = panel.withColumn("period", demand_period("hour"))
    return approx_box_statistics(
        periods_df, "charger_util_rate", ["grid_id", "period"], accuracy
    )


def revenue_ranking(panel: DataFrame) -> DataFrame:
    """Rank districts by their percentage revenue gain over the flat tariff.

    Only slots where both revenues are known are compared, so a missing price is not counted as a loss.
    """
    is_comparable = F.isnotnull("actual_vs_baseline")
    actual = total(F.when(is_comparable, F.col("actual_total_revenue")))
    baseline = total(F.when(is_comparable, F.col("baseline_total_revenue")))
    metrics = alias_columns(
        dynamic_pricing=F.max("dynamic_pricing"),
        slots=F.count("*"),
        congested_share=F.avg("is_congested"),
        underused_share=F.avg("is_underutilized"),
        actual_revenue=actual,
        baseline_revenue=baseline,
        gain_pct=stable_round(percent_change(actual, baseline), 3),
    )
    districts_df = panel.groupBy("grid_id").agg(*metrics)
    return number_rows(districts_df, "gain_rank", [F.desc("gain_pct"), "grid_id"])


def _merge_adjacent_intervals(intervals_df: DataFrame, *keys: str) -> DataFrame:
    """Merge intervals with the same key wherever one starts exactly as the previous one ends."""
    window = Window.partitionBy(*keys).orderBy("spell_start")
    is_adjacent = to_indicator(F.lag("spell_end").over(window) == F.col("spell_start"))
    flagged_df = intervals_df.withColumn("starts_spell", 1 - is_adjacent)
    spells_df = flagged_df.withColumn("spell", F.sum("starts_spell").over(window))
    return spells_df.groupBy(*keys, "spell").agg(
        F.min("spell_start").alias("spell_start"),
        *(F.max(name).alias(name) for name in ("spell_end", "max_queue")),
        *(
            F.sum(name).alias(name)
            for name in ("slots", "util_sum", "prices", "price_sum")
        ),
    )


def congestion_spells(panel: DataFrame) -> DataFrame:
    """Return one row per run of consecutive congested slots in a district.

    Runs are first found within each day. Only those that touch midnight, at most two per day, are
    then merged across the district's full history.
    """
    congested_df = panel.filter(
        "timestamp IS NOT NULL AND is_congested = 1"
    ).selectExpr(
        "grid_id",
        "date(timestamp) AS day",
        "timestamp AS spell_start",
        f"timestamp + {SLOT_LENGTH} AS spell_end",
        "queue_length_proxy AS max_queue",
        "1 AS slots",
        "charger_util_rate AS util_sum",
        "int(price IS NOT NULL) AS prices",
        "price AS price_sum",
    )
    is_intraday = F.expr(f"date(spell_start - {SLOT_LENGTH}) = date(spell_end)")
    runs_df = _merge_adjacent_intervals(congested_df, "grid_id", "day")
    runs_df = runs_df.withColumn("day", F.when(is_intraday, F.col("day")))
    return _merge_adjacent_intervals(runs_df, "grid_id", "day").selectExpr(
        "grid_id",
        "spell_start",
        "spell_end",
        "slots",
        "util_sum / slots AS mean_util",
        "max_queue",
        "try_divide(price_sum, prices) AS mean_price",
    )
