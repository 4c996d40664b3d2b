"""Holdout splits, random sampling and regression metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.draws import uniform
from voltfare.functions.numeric import to_indicator, stable_round

HOLDOUT_SHARE = 0.2
COPIES_TOGETHER = 10_000


def mark_holdout(
    rows: DataFrame, key: Sequence[str], seed: int, share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Add ``is_holdout``, set to 1 for a random ``share`` of the keys regardless of row order."""
    return rows.withColumn(
        "is_holdout", to_indicator(uniform(seed, "holdout", *key) < share)
    )


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 1-based index within each group of duplicate rows, without sorting.

    Duplicates are counted and then exploded in chunks, which spreads skewed groups across tasks.
    """
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    chunk_starts = F.explode(F.expr(f"sequence(1L, copies, {COPIES_TOGETHER})"))
    copy_no_expr = f"explode(sequence(first, least(copies, first + {COPIES_TOGETHER - 1}))) AS copy_no"
    return (
        counts.withColumn("first", chunk_starts)
        .hint("rebalance")
        .selectExpr(*rows.columns, copy_no_expr)
    )


def sample(rows: DataFrame, key: Sequence[str], size: int, seed: int) -> DataFrame:
    """Sample ``size`` random rows, or all if there are fewer, regardless of input order.

    A limit alone would make every task send ``size`` candidates to a single task. The rows are
    therefore prefiltered, oversampling enough that the result never falls short in practice.
    """
    fraction = (2 * size + 100) / max(rows.count(), 1)
    candidates = rows.withColumn("draw", uniform(seed, "sample", *key)).filter(
        F.col("draw") < fraction
    )
    return candidates.orderBy("draw", *key).limit(size).drop("draw")


def regression_metrics(
    rows: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
    decimals: int = 4,
) -> DataFrame:
    """Compute ``test_rows``, ``rmse``, ``mae`` and ``r2`` per group.

    ``rmse`` and ``mae`` are rounded to ``decimals`` places and ``r2`` to four. ``r2`` is null when
    the actual values are constant.
    """
    error = F.col(predicted_col) - F.col(actual_col)
    mse = F.avg(error * error)
    r2 = F.when(
        F.max(actual_col) > F.min(actual_col),
        1 - F.try_divide(mse, F.var_pop(actual_col)),
    )
    metrics = alias_columns(
        test_rows=F.count("*"),
        rmse=stable_round(F.sqrt(mse), decimals),
        mae=stable_round(F.avg(F.abs(error)), decimals),
        r2=stable_round(r2, 4),
    )
    return rows.groupBy(*by).agg(*metrics)
