"""Compact summaries of numeric columns that can be merged in any order and grouping.

A summary holds the exact count, mean, sum of squared deviations, min and max, and a KLL sketch of
the distribution (Karnin, Lang and Liberty, 2016). A sketch retains about three times
:data:`SKETCH_SIZE` values regardless of input size, and merging does not increase its error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import nan_to_null
from voltfare.operators.statistics import QUARTILES

# At this size, a quantile's normalized rank error is under 0.15% with 99% confidence.
SKETCH_SIZE = 2048

# Number of quantiles per sketch used to compare two sketches. Adds under 0.1% to their errors.
COMPARED_QUANTILES = 1024

SUMMARY_SCHEMA = (
    "column_name string, value_count long, mean double, squares double, "
    "min_value double, max_value double, sketch binary"
)
RANGE_KEY = ("end_date", "range_days")


def build_summaries(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Build a :data:`SUMMARY_SCHEMA` row per group and column in one pass, ignoring null and NaN."""
    summary_structs = []
    for name in columns:
        value = nan_to_null(name)
        agg_exprs = alias_columns(
            column_name=F.lit(name),
            value_count=F.count(value),
            mean=F.avg(value),
            squares=F.var_pop(value) * F.count(value),
            min_value=F.min(value),
            max_value=F.max(value),
            sketch=F.kll_sketch_agg_double(value, SKETCH_SIZE),
        )
        summary_structs.append(F.struct(*agg_exprs))
    aggregated_df = df.groupBy(*by).agg(F.array(*summary_structs).alias("summaries"))
    return aggregated_df.select(*by, F.inline("summaries"))


def merge(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries into one per group and column, as if built from their combined values.

    Squared deviations are summed around the combined mean to avoid precision loss at large offsets.
    """
    keys = [*by, "column_name"]
    count = F.col("value_count")
    window = Window.partitionBy(*keys)
    combined_mean = F.try_divide(
        F.sum(count * F.col("mean")).over(window), F.sum(count).over(window)
    )
    agg_exprs = alias_columns(
        value_count=F.sum(count),
        mean=F.max("joint_mean"),
        squares=F.sum(
            F.col("squares") + count * (F.col("mean") - F.col("joint_mean")) ** 2
        ),
        min_value=F.min("min_value"),
        max_value=F.max("max_value"),
        sketch=F.kll_merge_agg_double("sketch", SKETCH_SIZE),
    )
    return (
        summaries.withColumn("joint_mean", combined_mean).groupBy(*keys).agg(*agg_exprs)
    )


def describe_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and approximate quartiles per group and column.

    If there are no values, the count is 0 and all other statistics are null.
    """
    count = F.col("value_count")
    probabilities = F.lit(list(QUARTILES.values()))
    quartiles = F.when(
        count > 0, F.kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return merge(summaries, by).select(
        *by,
        "column_name",
        "value_count",
        "mean",
        F.sqrt(F.try_divide("squares", count - 1)).alias("std"),
        "min_value",
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        "max_value",
    )


def describe_ranges(daily_summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Apply :func:`describe_summaries` to the per-``date`` summaries in each distinct date range.

    A range is defined by ``end_date`` (inclusive) and ``range_days``. Dates without summaries are
    ignored, and a range without any summaries produces no rows.
    """
    return describe_summaries(
        _explode_range_dates(ranges).join(daily_summaries, "date"), RANGE_KEY
    )


def compare_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Measure distribution drift between the summaries flagged ``is_recent`` and the rest.

    Per group and column, the counts and means of both periods are exact, as is ``effect_size``:
    the difference in means in pooled standard deviations, or null if both periods are constant.
    ``ks_distance`` is the maximum difference between the two CDFs, from 0 to 1, with an error
    under 0.005 at 99% confidence. It also detects shape changes that do not affect the mean.
    Groups are omitted unless both periods have values.
    """
    keys = [*by, "column_name"]
    count = F.col("value_count")

    def period_value(name: str, is_recent: bool) -> Column:
        return F.any_value(F.when(F.col("is_recent") == is_recent, F.col(name)), True)

    probabilities = ", ".join(
        f"{(n + 0.5) / COMPARED_QUANTILES}D" for n in range(COMPARED_QUANTILES)
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.expr(f"array({probabilities})")
    )
    periods_df = (
        merge(summaries, [*by, "is_recent"])
        .filter(count > 0)
        .withColumn("grid", quantiles)
    )
    pooled_std = F.sqrt(F.try_divide(F.sum("squares"), F.sum(count) - 2))
    has_variance = F.bool_or(F.col("min_value") < F.col("max_value"))
    agg_exprs = alias_columns(
        recent_count=period_value("value_count", True),
        earlier_count=period_value("value_count", False),
        recent_mean=period_value("mean", True),
        earlier_mean=period_value("mean", False),
        effect_size=F.when(
            has_variance,
            F.try_divide(
                period_value("mean", True) - period_value("mean", False), pooled_std
            ),
        ),
        ks_distance=_ks_distance(
            period_value("grid", True), period_value("grid", False)
        ),
    )
    return (
        periods_df.groupBy(*keys)
        .agg(*agg_exprs)
        .filter("recent_count > 0 AND earlier_count > 0")
    )


def compare_ranges(
    daily_summaries: DataFrame, ranges: DataFrame, lag_days: int
) -> DataFrame:
    """Apply :func:`compare_summaries` to each date range and the range ``lag_days`` earlier.

    Ranges are defined as in :func:`describe_ranges`.
    """
    dates_df = _explode_range_dates(ranges).withColumn(
        "is_recent", F.explode(F.lit([True, False]))
    )
    offset_days = F.when(F.col("is_recent"), 0).otherwise(lag_days)
    return compare_summaries(
        dates_df.withColumn("date", F.date_sub("date", offset_days)).join(
            daily_summaries, "date"
        ),
        RANGE_KEY,
    )


def _explode_range_dates(ranges: DataFrame) -> DataFrame:
    dates = F.explode(F.expr("sequence(date_sub(end_date, range_days - 1), end_date)"))
    return (
        ranges.select(*RANGE_KEY)
        .filter("range_days > 0")
        .distinct()
        .withColumn("date", dates)
    )


def _ks_distance(left: Column, right: Column) -> Column:
    """Compute the Kolmogorov-Smirnov distance of two arrays of :data:`COMPARED_QUANTILES` values."""

    def tag_with_step(values: Column, step: int) -> Column:
        return F.transform(
            values,
            lambda value: F.struct(*alias_columns(value=value, step=F.lit(step))),
        )

    def update_sum_and_max(acc: Column, item: Column) -> Column:
        running_sum = acc[0] + item.step
        return F.array(running_sum, F.greatest(acc[1], running_sum))

    def one_sided_distance(sample: Column, other: Column) -> Column:
        # Negative steps sort first among equal values, so ties never inflate the distance.
        sorted_steps = F.sort_array(
            F.concat(tag_with_step(sample, 1), tag_with_step(other, -1))
        )
        return F.aggregate(sorted_steps, F.lit([0, 0]), update_sum_and_max)[1]

    max_distance = F.greatest(
        one_sided_distance(left, right), one_sided_distance(right, left)
    )
    return max_distance / COMPARED_QUANTILES
