"""Data-quality profiles for any table: completeness, numeric summaries and value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import to_indicator, nan_to_null
from voltfare.operators.ordering import number_rows
from voltfare.operators.statistics import QUARTILES, describe, value_frequencies
from voltfare.runtime import create_small_df


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and count of null or NaN values."""
    stack_args = []
    for position, (name, dtype) in enumerate(df.dtypes, start=1):
        value = F.col(f"`{name}`")
        non_null_count = F.count(
            nan_to_null(value) if dtype in ("double", "float") else value
        )
        stack_args += [
            F.lit(name),
            F.lit(position),
            F.lit(dtype.removesuffix("_ntz")),
            non_null_count,
        ]
    per_column = F.stack(F.lit(len(df.columns)), *stack_args)
    counts = df.agg(
        per_column.alias("column_name", "column_no", "data_type", "present"),
        F.count("*").alias("row_count"),
    )
    return counts.withColumns(
        {
            "null_count": F.col("row_count") - F.col("present"),
            "is_empty": to_indicator(F.col("present") == 0),
        }
    ).drop("present")


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "column_name", "value")


def numeric_profile(df: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per column in one scan.

    A column with no values still gets a row, with a count of 0.
    """
    by = ["column_name"]
    stats = describe(value_frequencies(_unpivot_columns(df), "value", by), by)
    records = ({"column_name": name} for name in df.columns)
    columns_df = create_small_df(df.sparkSession, records, "column_name string")
    return columns_df.join(F.broadcast(stats), by, "left").fillna({"value_count": 0})


def approx_numeric_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], accuracy: int
) -> DataFrame:
    """Compute :func:`numeric_profile` statistics per group in one pass, with approximate quartiles.

    The relative rank error of each quartile is at most ``1/accuracy``.
    """
    summaries = []
    for name in columns:
        value = nan_to_null(name)
        approx_quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), accuracy
        )
        metrics = alias_columns(
            column_name=F.lit(name),
            value_count=F.count(value),
            mean=F.avg(value),
            std=F.stddev_samp(value),
            min_value=F.min(value),
            **{quartile: approx_quartiles[i] for i, quartile in enumerate(QUARTILES)},
            max_value=F.max(value),
        )
        summaries.append(F.struct(*metrics))
    grouped = df.groupBy(*by).agg(F.array(*summaries).alias("summaries"))
    return grouped.select(*by, F.inline("summaries"))


def count_values(df: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each non-null value, cast to string, in each column of ``df``."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    values = _unpivot_columns(string_df).filter(F.isnotnull("value"))
    return values.groupBy("column_name", "value").agg(F.count("*").alias("frequency"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add ``value_rank`` to :func:`count_values` output, by descending frequency, then value."""
    ranked = number_rows(
        counts, "value_rank", [F.desc("frequency"), "value"], by=["column_name"]
    )
    return ranked.withColumn("value_rank", F.col("value_rank").cast("int"))
