"""Remove two-way (unit and period) fixed effects from an unbalanced panel by exact least squares.

One-pass double demeaning is only correct for a balanced panel. Otherwise the period effects are
the solution of a linear system, solved here with matrix-free conjugate gradients: each iteration
needs only a matrix-vector product, which is one pass over the rows. The rows stay partitioned by
unit, so each pass shuffles only per-period sums.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltfare.runtime import materialize

# Convergence threshold for the largest absolute mean residual of any period.
TOLERANCE = 1e-12

# Period effects are collected to the driver and broadcast, a few values per period.
MAX_PERIODS = 1_000_000


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run conjugate gradients on each column of ``rhs``, preconditioned by period ``counts``."""
    effects, residual = np.zeros_like(rhs), rhs
    direction = means = residual / counts
    # Exact arithmetic needs at most one iteration per period; allow extra for rounding error.
    for _ in range(4 * len(rhs) + 20):
        active = np.abs(means).max(axis=0, initial=0.0) > TOLERANCE
        if not active.any():
            return effects
        product = matvec(direction)
        error = (residual * means).sum(axis=0)
        alpha = (
            active * error / np.where(active, (direction * product).sum(axis=0), 1.0)
        )
        effects = effects + alpha * direction
        residual = residual - alpha * product
        means = residual / counts
        beta = active * (residual * means).sum(axis=0) / np.where(active, error, 1.0)
        direction = means + beta * direction
    raise ArithmeticError("the period effects did not converge")


def residualize(
    rows: DataFrame, unit: Sequence[str], period: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Subtract the fitted unit and period fixed effects from each column in ``values``.

    Keys must be non-null, values must be finite, and each unit must have at most one row per
    period. The number of units is unbounded, but more than :data:`MAX_PERIODS` periods raises
    ``ValueError``.
    """
    panel = materialize(rows)
    unit_window = Window.partitionBy(*unit)
    if panel.select(*period).distinct().count() > MAX_PERIODS:
        raise ValueError(f"the panel has more than {MAX_PERIODS} periods")

    def demean(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.col(name) - F.avg(name).over(unit_window) for name in values}
        )

    def sum_by_period(df: DataFrame) -> pa.Table:
        sums = (F.sum(name).alias(name) for name in values)
        totals = demean(df).groupBy(*period).agg(F.count("*").alias("units"), *sums)
        return totals.toArrow().sort_by([(name, "ascending") for name in period])

    def to_matrix(table: pa.Table, names: Sequence[str] = values) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in names])

    def join_effects(df: DataFrame, effects: np.ndarray) -> DataFrame:
        columns = {f"{name}_effect": effects[:, i] for i, name in enumerate(values)}
        lookup = pa.table({name: periods[name] for name in period} | columns)
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(lookup)), list(period)
        )

    def matvec(effects: np.ndarray) -> np.ndarray:
        fitted = {name: F.col(f"{name}_effect") for name in values}
        return to_matrix(
            sum_by_period(join_effects(by_unit, effects).withColumns(fitted))
        )

    by_unit = panel.repartition(*unit).sortWithinPartitions(*unit).persist()
    try:
        periods = sum_by_period(by_unit)
        effects = _solve_conjugate_gradient(
            matvec, to_matrix(periods), to_matrix(periods, ["units"])
        )
    finally:
        by_unit.unpersist()
    if not periods.num_rows:
        return panel
    residuals = {name: F.col(name) - F.col(f"{name}_effect") for name in values}
    return demean(join_effects(panel, effects).withColumns(residuals)).select(
        *rows.columns
    )
