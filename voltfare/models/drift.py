"""Measure daily demand drift from a baseline with the exact Kolmogorov-Smirnov distance.

The distance is the maximum gap between two empirical CDFs. It occurs at or just below one of the
day's values, so only the baseline ranks of those values are needed. Values are first aggregated to
counts, and each district's baseline is sorted together with one block of its days at a time. They
are shuffled as one array per district and day, rather than as one row per value.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import is_finite, stable_round
from voltfare.runtime import repartition_for_rows
from voltfare.sources.folder import materialize_to_scratch

BLOCK_DAYS = 28

_SERIES_KEY = ["grid_id", "column_name"]


def daily_drift(
    panel: DataFrame,
    columns: Sequence[str],
    baseline_end: date,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Compare each district's days after ``baseline_end`` with its baseline up to that date.

    Only finite values are used, rounded to nine decimals for comparison. Days with no finite values
    are omitted.

    Returns:
        One row per ``grid_id``, ``date`` and ``column_name``, with ``day_values``, ``day_mean``,
        ``baseline_values``, ``baseline_mean`` and ``distance`` (0 for identical distributions, 1
        for disjoint ones). The last two are null if the district has no baseline values.
    """
    values = _values_by_block(panel, columns, baseline_end, block_days).filter(
        is_finite("value")
    )
    by_value = values.groupBy(
        *_SERIES_KEY, "block", "date", stable_round("value").alias("level")
    )
    ranked = _rank_in_baseline(
        by_value.agg(*alias_columns(n=F.count("*"), total=F.sum("value")))
    )

    day_window = Window.partitionBy(*_SERIES_KEY, "block", "date")
    cum_count = F.sum("n").over(day_window.orderBy("level"))
    day_count = F.sum("n").over(day_window)
    cdf_gap = F.greatest(
        cum_count / day_count - F.try_divide("baseline_at_most", "baseline_values"),
        F.try_divide("baseline_below", "baseline_values")
        - (cum_count - F.col("n")) / day_count,
    )
    metrics = alias_columns(
        day_values=F.sum("n"),
        day_mean=F.sum("total") / F.sum("n"),
        baseline_values=F.max("baseline_values"),
        baseline_mean=F.try_divide(F.max("baseline_total"), F.max("baseline_values")),
        distance=F.max("gap"),
    )
    by_day = ranked.withColumn("gap", cdf_gap).groupBy(
        "grid_id", "date", "column_name", "block"
    )
    return by_day.agg(*metrics).drop("block")


def _values_by_block(
    panel: DataFrame, columns: Sequence[str], baseline_end: date, block_days: int
) -> DataFrame:
    """Return one row per value, partitioned by district and block.

    Baseline values are replicated to each of the district's blocks with a null ``date``.
    """
    by_day = panel.filter(F.isnotnull("date")).groupBy("grid_id", "date")
    daily_arrays = materialize_to_scratch(
        by_day.agg(*(F.collect_list(name).alias(name) for name in columns))
    )
    series = daily_arrays.unpivot(
        ["grid_id", "date"], list(columns), "column_name", "values"
    )

    after_baseline = F.col("date") > baseline_end
    block = F.expr(f"unix_date(date) DIV {block_days}")
    monitored_days = series.filter(after_baseline).withColumn("block", block)
    blocks = (
        daily_arrays.filter(after_baseline)
        .groupBy("grid_id")
        .agg(F.collect_set(block).alias("blocks"))
    )
    baselines = series.filter(~after_baseline).join(blocks, "grid_id")
    replicated_baselines = baselines.select(
        *_SERIES_KEY, "values", F.explode("blocks").alias("block")
    )
    combined = monitored_days.unionByName(
        replicated_baselines, allowMissingColumns=True
    )
    (num_values,) = combined.agg(F.sum(F.size("values"))).first()
    repartitioned = repartition_for_rows(combined, num_values or 0, "grid_id", "block")
    return repartitioned.select(
        *_SERIES_KEY, "block", "date", F.explode("values").alias("value")
    )


def _rank_in_baseline(counts: DataFrame) -> DataFrame:
    """Return the daily value counts with cumulative and total baseline counts for each value."""

    def sum_baseline(column: str) -> Column:
        return F.sum(F.when(F.isnull("date"), F.col(column)).otherwise(0))

    block_window = Window.partitionBy(*_SERIES_KEY, "block")
    baseline_stats = {
        "baseline_below": sum_baseline("n").over(
            block_window.orderBy("level", F.isnull("date"))
        ),
        "baseline_at_most": sum_baseline("n").over(block_window.orderBy("level")),
        "baseline_values": sum_baseline("n").over(block_window),
        "baseline_total": sum_baseline("total").over(block_window),
    }
    return counts.withColumns(baseline_stats).filter(F.isnotnull("date"))
