"""Numeric helpers with explicit handling of nulls, division by zero and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare values at nine decimals so that distributed summation order does not affect results.
DECIMALS = 9
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither infinite nor NaN; null for null input."""
    return F.abs(value) < float("inf")


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls (unlike plain ``least``)."""
    clipped = F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
    return F.when(F.isnotnull(value), clipped)


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient, or 0 if either operand is null or the divisor is zero."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percent change from ``old`` to ``new``, or 0 if ``old`` is zero."""
    return ratio_or_zero(100 * (as_column(new) - as_column(old)), old)


def percent_gain(new: Column | str, old: Column | str) -> Column:
    """Return :func:`percent_change` if ``old`` is positive, otherwise 0."""
    return F.when(as_column(old) > 0, percent_change(new, old)).otherwise(0.0)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def stable_round(value: Column | str, decimals: int = DECIMALS) -> Column:
    """Round to nine decimals, then half-even to ``decimals``; never returns negative zero.

    The first step removes floating-point error so that near-ties round as exact ties.
    """
    scaled = F.rint(as_column(value) * 10.0**DECIMALS)
    if decimals < DECIMALS:
        scaled = F.rint(scaled / 10.0 ** (DECIMALS - decimals))
    return scaled / 10.0**decimals + 0.0


def classify_price_zone(
    value: Column, discount_below: float, surge_above: float
) -> Column:
    """Classify ``value`` as ``discount``, ``surge`` or ``standard`` (includes both thresholds)."""
    return (
        F.when(value < discount_below, "discount")
        .when(value > surge_above, "surge")
        .otherwise("standard")
    )
