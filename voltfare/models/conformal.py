"""Prediction intervals with per-group coverage, rather than only network-wide average coverage.

A single global width is too wide for a large, stable district and too narrow for a small one.
Mondrian conformal prediction (Vovk, 2012) uses an order statistic of each group's own errors.
Errors are aggregated to counts and ranked partition by partition, which scales to any number of
groups and tolerates skew where one group has most of the rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import clip, to_indicator, stable_round
from voltfare.models.calibration import COVERAGE
from voltfare.operators.ordering import PART, add_running_sums, sort_into_partitions
from voltfare.operators.skew import skew_left_join

# Half-width of an uninformative interval, which covers every possible utilization.
MAX_HALF_WIDTH = 1.0


def forecast_error() -> Column:
    """Return the absolute error of ``predicted_util``, rounded to remove floating-point noise."""
    return stable_round(F.abs(F.col("charger_util_rate") - F.col("predicted_util")))


def error_counts(
    df: DataFrame, by: Sequence[str], slots: Column | int = 1
) -> DataFrame:
    """Return the ``count`` of each ``error`` per group, weighting each row by ``slots``.

    Rows with a missing group key, forecast or observation are dropped.
    """
    errors = df.select(
        *by, *alias_columns(error=forecast_error(), count=F.lit(slots))
    ).dropna()
    return errors.groupBy(*by, "error").agg(F.sum("count").alias("count"))


def compute_half_widths(
    errors: DataFrame, by: Sequence[str], coverage: float = COVERAGE
) -> DataFrame:
    """Compute ``calibration_rows`` (n) and ``half_width`` per group from :func:`error_counts`.

    The half-width is the exact ``ceil(coverage * (n + 1))``-th smallest error, or null if n is too
    small.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    ranked = add_running_sums(
        sort_into_partitions(errors, [*by, "error"]), by, PART, ["error"], ["count"]
    )
    rank = F.ceil((F.col("count_total") + 1) * F.lit(Decimal(str(coverage))))
    contains_rank = (rank - F.col("count_before")).between(1, F.col("count"))
    half_width = F.max(F.when(contains_rank, F.col("error")))
    return ranked.groupBy(*by).agg(
        *alias_columns(calibration_rows=F.sum("count"), half_width=half_width)
    )


def compute_trailing_half_widths(
    errors: DataFrame, by: Sequence[str], days: int, coverage: float = COVERAGE
) -> DataFrame:
    """Run :func:`compute_half_widths` per group and ``date`` on the previous ``days`` days' errors.

    The intervals therefore adapt to a shift in demand within that window, without refitting.
    """
    if days < 1:
        raise ValueError("calibration needs at least one day")
    target_date = F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days)))
    return compute_half_widths(
        errors.withColumn("date", target_date), [*by, "date"], coverage
    )


def add_intervals(
    forecasts: DataFrame,
    widths: DataFrame,
    by: Sequence[str],
    fallback: float = MAX_HALF_WIDTH,
) -> DataFrame:
    """Add ``calibration_rows``, ``half_width``, ``util_low`` and ``util_high`` by group.

    Unseen groups and groups with too few calibration rows use ``fallback`` as their half-width.
    """
    joined = skew_left_join(forecasts, widths, by, "calibration_rows")
    util = F.col("predicted_util")
    half_width = F.col("half_width")
    bounds = {
        "util_low": clip(util - half_width, 0, 1),
        "util_high": clip(util + half_width, 0, 1),
    }
    return joined.fillna({"calibration_rows": 0, "half_width": fallback}).withColumns(
        bounds
    )


def is_covered(half_width: Column | float) -> Column:
    """Return 1 if the observation is within ``half_width`` of the forecast, otherwise 0."""
    return to_indicator(forecast_error() <= stable_round(F.lit(half_width)))


def empirical_coverage(
    errors: DataFrame, widths: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute interval coverage for each group in ``widths`` with held-out :func:`error_counts`."""
    joined = errors.join(widths.fillna({"half_width": MAX_HALF_WIDTH}), list(by))
    num_covered = F.sum(
        F.col("count") * to_indicator(F.col("error") <= F.col("half_width"))
    )
    metrics = alias_columns(
        test_rows=F.sum("count"), coverage=num_covered / F.sum("count")
    )
    return joined.groupBy(*widths.columns).agg(*metrics)
