"""Revenue-maximizing tariffs subject to a cap on each district's mean tariff.

A network-wide cap lets low tariffs in quiet districts offset surcharges in busy ones. A per-district
cap protects every neighbourhood, but only allows trade-offs between the hours of one day. With so
few decisions a shadow price would leave a noticeable optimality gap, so each district's
multiple-choice knapsack is solved exactly, by dynamic programming over the sum of its tariffs.
"""

from fractions import Fraction
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.config import (
    ALLOWED_TARIFFS,
    DEFAULT_ASSUMPTIONS,
    TARIFFS,
    UTIL_BINS,
    Assumptions,
)
from voltfare.functions.calendar import category_ordinal
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import is_finite
from voltfare.operators.price_cap import revenue_at
from voltfare.operators.tariffs import demand_adjusted_tariff
from voltfare.runtime import ship_library

# Districts per vectorized batch. The backtracking table for one batch takes under 10 MB.
DISTRICT_BATCH_SIZE = 1024

_TARIFF_COSTS = np.array(TARIFFS) - min(TARIFFS)
_IS_ALLOWED = np.array([np.isin(TARIFFS, ALLOWED_TARIFFS[name]) for name in UTIL_BINS])


def optimize(
    decisions: DataFrame, cap: float, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Assign the allowed tariffs that maximize total revenue per district and episode under the cap.

    A decision whose volume is zero, null or not finite gets its lowest allowed tariff, as do all
    decisions of a district that cannot meet the cap. The result is independent of row order.

    Args:
        decisions: ``util_bin`` and ``total_volume``, one row per ``episode``, ``grid_id`` and
            ``hour`` of day, so each group has at most 24 rows.
        cap: Upper bound on the unweighted mean of a district's tariffs in an episode.
        assumptions: Business assumptions.

    Returns:
        The five input columns plus ``tariff_kwh``, its demand-adjusted ``revenue``, the
        district's ``mean_tariff``, and a ``meets_cap`` flag.
    """
    ship_library(decisions.sparkSession)
    unit_revenues = np.array(
        [demand_adjusted_tariff(tariff, assumptions) for tariff in TARIFFS]
    )

    @F.pandas_udf("array<int>")
    def optimize_tariffs_udf(bins: pd.Series, volumes: pd.Series) -> pd.Series:
        batches = (
            slice(i, i + DISTRICT_BATCH_SIZE)
            for i in range(0, len(bins), DISTRICT_BATCH_SIZE)
        )
        results = (
            _optimize_daily_tariffs(
                bins.iloc[batch], volumes.iloc[batch], unit_revenues, cap
            )
            for batch in batches
        )
        return pd.Series([day for days in results for day in days], dtype=object)

    solver_inputs = alias_columns(
        bin=category_ordinal("util_bin", UTIL_BINS) - 1,
        volume=F.when(is_finite("total_volume"), F.col("total_volume")).otherwise(0.0),
    )
    hours = F.sort_array(
        F.collect_list(F.struct("hour", "util_bin", "total_volume", *solver_inputs))
    )
    daily_df = decisions.groupBy("episode", "grid_id").agg(hours.alias("hours"))
    optimized_df = daily_df.withColumn(
        "tariffs", optimize_tariffs_udf("hours.bin", "hours.volume")
    )
    mean_tariff = F.aggregate(
        "tariffs", F.lit(0), lambda acc, tariff: acc + tariff
    ) / F.size("hours")
    hourly_df = optimized_df.withColumn("mean_tariff", mean_tariff).select(
        "episode", "grid_id", "mean_tariff", F.inline(F.arrays_zip("hours", "tariffs"))
    )
    tariff = F.col("tariffs").cast("double")
    return hourly_df.select(
        "episode",
        "grid_id",
        *(f"hours.{name}" for name in ("hour", "util_bin", "total_volume")),
        *alias_columns(tariff_kwh=tariff, mean_tariff=F.col("mean_tariff")),
    ).withColumns(
        {
            "revenue": revenue_at(F.col("tariff_kwh"), assumptions),
            "meets_cap": F.col("mean_tariff") <= cap,
        }
    )


def solve_knapsacks(
    values: np.ndarray, costs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Solve a batch of multiple-choice knapsacks and return the chosen option per problem and step.

    Args:
        values: Array of shape (problems, steps, options); ``-inf`` marks a disallowed option.
        costs: Integer cost of each option. Ties in value go to the first option.
        budgets: Budget of each problem, which must admit a feasible solution.
    """
    num_problems, num_steps, _ = values.shape
    width = budgets.max() + 1
    best = np.zeros((num_problems, width))
    backpointers = np.zeros((num_steps, num_problems, width), np.int8)
    for step in range(num_steps):
        prev_best = best
        best = np.full_like(best, -np.inf)
        for option in np.flatnonzero(costs < width):
            cost = costs[option]
            candidate = prev_best[:, : width - cost] + values[:, step, option, None]
            np.copyto(
                backpointers[step, :, cost:],
                option,
                "unsafe",
                candidate > best[:, cost:],
            )
            np.maximum(best[:, cost:], candidate, out=best[:, cost:])

    choices = np.empty((num_problems, num_steps), np.int8)
    remaining = budgets.copy()
    for step in reversed(range(num_steps)):
        choices[:, step] = backpointers[step, np.arange(num_problems), remaining]
        remaining -= costs[choices[:, step]]
    return choices


def _optimize_daily_tariffs(
    bins: pd.Series, volumes: pd.Series, unit_revenues: np.ndarray, cap: float
) -> list[np.ndarray]:
    """Return optimal tariffs for a batch of district-days, padding short days with zero-revenue hours."""
    sizes = np.array([len(day) for day in bins])
    valid_mask = np.arange(sizes.max()) < sizes[:, None]
    revenue = np.outer(np.concatenate(list(volumes)), unit_revenues)
    values = np.zeros((*valid_mask.shape, len(TARIFFS)))
    values[valid_mask] = np.where(
        _IS_ALLOWED[np.concatenate(list(bins))], revenue, -np.inf
    )

    hourly_budget = min(Fraction(str(cap)), max(TARIFFS)) - min(TARIFFS)
    min_costs = _TARIFF_COSTS[np.isfinite(values).argmax(axis=2)].sum(axis=1)
    budgets = np.maximum(
        [floor(hourly_budget * int(size)) for size in sizes], min_costs
    )
    tariffs = np.array(TARIFFS, np.int32)[
        solve_knapsacks(values, _TARIFF_COSTS, budgets)
    ]
    return [day[:size] for day, size in zip(tariffs, sizes)]
