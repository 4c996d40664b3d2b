"""Exact quantiles, box plot statistics and histograms that never load a column into one task.

Spark's ``percentile`` collects all distinct values of a group in a single buffer. Here a column
is first reduced to a frequency table, which also removes skew from a dominant value, and that
table is ranked partition by partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import TOLERANCE, clip, nan_to_null
from voltfare.operators.ordering import PART, sort_into_partitions, sum_before
from voltfare.runtime import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
BOX_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def value_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each ``value`` of ``column`` per group, excluding null and NaN."""
    values_df = df.select(*by, nan_to_null(column).alias("value"))
    return values_df.groupBy(*by, "value").count().filter(F.isnotnull("value"))


def _weighted_sum() -> Column:
    return F.sum(F.col("value") * F.col("count"))


def _add_cumulative_counts(sorted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the count of smaller values (``below``) and group size and mean to sorted frequencies."""
    group_window = Window.partitionBy(*by)
    totals_df = sorted_df.groupBy(*by, PART).agg(
        *alias_columns(rows=F.sum("count"), mass=_weighted_sum())
    )
    group_size = F.sum("rows").over(group_window)
    partition_stats = alias_columns(
        before_part=sum_before("rows", group_window.orderBy(PART)),
        value_count=group_size,
        mean=F.sum("mass").over(group_window) / group_size,
    )
    local_offset = sum_before("count", Window.partitionBy(*by, PART).orderBy("value"))
    joined_df = sorted_df.join(
        F.broadcast(totals_df.select(*by, PART, *partition_stats)), [*by, PART]
    )
    return joined_df.withColumn("below", F.col("before_part") + local_offset)


def _quantile_aggregates(probabilities: Mapping[str, float]) -> list[Column]:
    """Build linearly interpolated quantile aggregates over :func:`_add_cumulative_counts` rows."""

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower, upper = (
            F.max(F.when(F.col("below") <= rank, F.col("value")))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def order_statistic(counts: DataFrame, rank: int) -> float | None:
    """Return the ``rank``-th smallest value (1-based) of ungrouped :func:`value_frequencies`."""
    ranked_df = _add_cumulative_counts(sort_into_partitions(counts, ["value"]), ())
    return ranked_df.filter(F.col("below") < rank).agg(F.max("value")).first()[0]


def describe(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of :func:`value_frequencies`.

    The ``by`` columns must be non-null and low-cardinality. Groups may be of any size.
    """
    group_size = F.sum("count")
    sum_of_squares = F.sum(F.col("count") * F.pow(F.col("value") - F.col("mean"), 2))
    ranked_df = _add_cumulative_counts(sort_into_partitions(counts, [*by, "value"]), by)
    return ranked_df.groupBy(*by).agg(
        group_size.alias("value_count"),
        F.max("mean").alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, group_size - 1)).alias("std"),
        F.min("value").alias("min_value"),
        *_quantile_aggregates(QUARTILES),
        F.max("value").alias("max_value"),
    )


def _aggregate_whiskers(
    counts_with_quartiles: DataFrame, by: Sequence[str]
) -> DataFrame:
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + TOLERANCE
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return counts_with_quartiles.groupBy(*by).agg(
        F.sum("count").alias("slots"),
        *(F.max(name).alias(name) for name in BOX_QUARTILES),
        F.min(F.least(F.when(is_inlier, value), q1)).alias("whisker_low"),
        F.max(F.greatest(F.when(is_inlier, value), q3)).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
    )


def box_statistics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics from :func:`value_frequencies` for a few groups."""
    sorted_df = sort_into_partitions(counts, [*by, "value"])
    quartiles_df = (
        _add_cumulative_counts(sorted_df, by)
        .groupBy(*by)
        .agg(*_quantile_aggregates(BOX_QUARTILES))
    )
    return _aggregate_whiskers(sorted_df.join(F.broadcast(quartiles_df), list(by)), by)


def approx_box_statistics(
    df: DataFrame, column: str, by: Sequence[str], accuracy: int
) -> DataFrame:
    """Compute box plot statistics for any number of groups, with rank error <= ``1/accuracy``."""
    quartiles = F.percentile_approx(column, list(BOX_QUARTILES.values()), accuracy)
    quartiles_df = df.groupBy(*by).agg(
        *(quartiles[i].alias(name) for i, name in enumerate(BOX_QUARTILES))
    )
    return _aggregate_whiskers(
        value_frequencies(df, column, by).join(quartiles_df, list(by)), by
    )


class Distribution:
    """Materialized value frequencies of one column, for its histogram and summary statistics."""

    def __init__(self, df: DataFrame, column: str) -> None:
        self._counts = materialize(value_frequencies(df, column))
        self.low, self.high, self.sum, self.mean = self._counts.agg(
            F.min("value"),
            F.max("value"),
            _weighted_sum(),
            _weighted_sum() / F.sum("count"),
        ).first()

    def median(self) -> float | None:
        """Return the exact median, or None if there are no values."""
        ranked_df = _add_cumulative_counts(
            sort_into_partitions(self._counts, ["value"]), ()
        )
        return ranked_df.agg(*_quantile_aggregates({"median": 0.5})).first()["median"]

    def histogram(
        self, num_bins: int, count_col: str, limits: tuple[float, float] | None = None
    ) -> DataFrame:
        """Count values in equal-width bins from the minimum to the maximum, including empty bins.

        Bins exclude their right edge, except for the last bin. If all values are equal, the bins
        span half a unit on either side. If there are no values, the result is empty.

        Args:
            num_bins: Number of bins.
            count_col: Name of the output count column.
            limits: Range to clip values to before binning.
        """
        value, low, high = F.col("value"), self.low or 0.0, self.high or 0.0
        if limits:
            value = clip(value, *limits)
            low, high = (min(max(bound, limits[0]), limits[1]) for bound in (low, high))
        if low == high:
            low, high = low - 0.5, high + 0.5
        width = (high - low) / num_bins

        bin_index = F.least(
            F.floor((value - low + TOLERANCE) / width), F.lit(num_bins - 1)
        )
        binned_df = self._counts.select(bin_index.alias("id"), "count")
        all_bins_df = self._counts.sparkSession.range(
            0, 0 if self.low is None else num_bins, 1, 1
        )
        counts_df = binned_df.unionByName(all_bins_df.withColumn("count", F.lit(0)))
        totals_df = counts_df.groupBy("id").agg(F.sum("count").alias(count_col))
        return totals_df.select(
            F.col("id").cast("int").alias("bin"),
            (low + F.col("id") * width).alias("left_edge"),
            (low + (F.col("id") + 1) * width).alias("right_edge"),
            count_col,
        )
