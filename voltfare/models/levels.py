"""Discretize numeric features into a small number of bins (levels) for tree splits."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from math import inf, isfinite

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.operators.ordering import PART, sort_into_partitions, sum_before
from voltfare.runtime import TASK_ROWS, ship_library

# Number of Arrow batches counted at a time, which bounds task memory.
BATCHES_TOGETHER = 32


def _count_column_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_TOGETHER):
        table = pa.Table.from_batches(chunk)
        for name, column in zip(table.column_names, table.columns, strict=True):
            values, counts = column.value_counts().flatten()
            feature = pa.repeat(name, len(values))
            yield pa.record_batch({"feature": feature, "value": values, "rows": counts})


def _partial_counts(features_df: DataFrame, size: int) -> DataFrame:
    """Return partial counts in ``rows`` that sum to the exact count per ``feature`` and ``value``.

    Tables large enough to justify the Python worker overhead are counted column-wise in Arrow,
    which avoids unpivoting to one row per cell.
    """
    if size <= TASK_ROWS:
        return features_df.unpivot(
            [], features_df.columns, "feature", "value"
        ).withColumn("rows", F.lit(1))
    ship_library(features_df.sparkSession)
    return features_df.mapInArrow(
        _count_column_values, "feature string, value double, rows bigint"
    )


def fit_bucketizer(
    rows: DataFrame, size: int, features: Sequence[str], levels: int
) -> Bucketizer:
    """Fit at most ``levels`` bins per feature from exact value counts over all ``size`` rows.

    A feature with at most ``levels`` distinct values gets one bin per value, however rare. Other
    features get roughly equal-frequency bins, with counts capped so that a frequent value takes
    only one bin.
    """
    features_df = rows.select(*(F.col(name).cast("double") for name in features))
    counts = _partial_counts(features_df, size)
    mass = F.least(F.sum("rows") * levels, F.lit(size)).alias("mass")
    sorted_df = sort_into_partitions(
        counts.groupBy("feature", "value").agg(mass), ["feature", "value"]
    )

    feature_window = Window.partitionBy("feature")
    sums = sorted_df.groupBy("feature", PART).agg(
        *alias_columns(mass=F.sum("mass"), n=F.count("*"))
    )
    totals = alias_columns(
        earlier=sum_before("mass", feature_window.orderBy(PART)),
        total=F.sum("mass").over(feature_window),
        distinct=F.sum("n").over(feature_window),
    )
    joined_df = sorted_df.join(
        F.broadcast(sums.select("feature", PART, *totals)), ["feature", PART]
    )
    local_cumsum = sum_before(
        "mass", Window.partitionBy("feature", PART).orderBy("value")
    )
    quantile_bin = F.floor((F.col("earlier") + local_cumsum) / F.col("total") * levels)
    bin_key = F.when(F.col("distinct") <= levels, F.col("value")).otherwise(
        quantile_bin
    )
    bins_df = (
        joined_df.withColumn("level", bin_key)
        .groupBy("feature", "level")
        .agg(F.min("value"))
    )
    lower_bounds = sorted(bins_df.collect())

    def get_splits(name: str) -> list[float]:
        edges = [bound for feature, _, bound in lower_bounds if feature == name][1:]
        # MLlib requires at least two buckets, even for a constant feature.
        return [-inf, *(list(filter(isfinite, edges)) or [0.0]), inf]

    return _make_bucketizer(features, [get_splits(name) for name in features])


def subset_bucketizer(features: Sequence[str], chosen: Bucketizer) -> Bucketizer:
    """Return a bucketizer that reuses the splits of ``chosen`` for a subset of its features."""
    splits = dict(zip(chosen.getInputCols(), chosen.getSplitsArray(), strict=True))
    return _make_bucketizer(features, [splits[name] for name in features])


def _make_bucketizer(features: Sequence[str], splits: list[list[float]]) -> Bucketizer:
    output_cols = [f"{name}_level" for name in features]
    return Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=output_cols
    )
