"""Reshape wide matrices into the long-format panel.

A matrix row holds one time slot of one sheet, with a cell for each of the sheet's districts. The
matrices are aligned with each other and with the calendar in wide format, and only then unpivoted
to one row per district, so shuffles move far fewer rows than the panel contains.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.numeric import nan_to_null
from voltfare.operators.ordering import number_rows
from voltfare.runtime import is_broadcastable
from voltfare.sources import schemas

SHEET_SLOT_KEY = ("sheet_id", "timestamp_idx")

# Consecutive slots of a sheet (one day) shuffled to the same partition. Co-locating them allows
# partial hourly aggregation before the next shuffle without putting a whole sheet in one task.
SLOTS_PER_GROUP = 288

# Number of salt values per sheet, used when the headers are too large to broadcast.
SHEET_SALTS = 64


def add_timestamp_index(time_parts: DataFrame) -> DataFrame:
    """Add a 1-based, chronological ``timestamp_idx`` to a calendar that lacks one."""
    return number_rows(time_parts, "timestamp_idx", schemas.TIME_PARTS)


def time_index(time_slots: DataFrame) -> DataFrame:
    """Return ``timestamp_idx`` and ``timestamp`` per slot; invalid timestamps become null."""
    # Spark would read second 60 as the start of the next minute.
    timestamp = F.when(
        F.col("second") < 60, F.try_make_timestamp_ntz(*schemas.TIME_PARTS)
    )
    return time_slots.select("timestamp_idx", timestamp.alias("timestamp"))


def attach_time(df: DataFrame, time_slots: DataFrame) -> DataFrame:
    """Add ``timestamp``, which is null for slots missing from the calendar."""
    return df.join(time_index(time_slots), "timestamp_idx", "left")


def union_measures(matrices: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming matrices, tagging each row with its ``measure``."""
    tagged_dfs = (
        df.withColumn("measure", F.lit(measure)) for measure, df in matrices.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def pivot_measures(
    tagged_df: DataFrame, measures: Sequence[str] = schemas.MEASURES
) -> DataFrame:
    """Pivot to one row per occupancy row, with its other columns and a cell array per measure.

    Equivalent to left-joining each other matrix to occupancy, but needs only one shuffle stage.
    """
    bucketed = tagged_df.withColumn(
        "slot_run", F.expr(f"timestamp_idx DIV {SLOTS_PER_GROUP}")
    )
    return pivot_prepartitioned(
        bucketed.repartition("sheet_id", "slot_run"), "slot_run", measures
    )


def pivot_prepartitioned(
    tagged_df: DataFrame,
    partition_col: str,
    measures: Sequence[str] = schemas.MEASURES,
    keep: bool = False,
) -> DataFrame:
    """Pivot like :func:`pivot_measures`, without a shuffle, on already partitioned rows.

    The input must be partitioned by ``partition_col``, which must be constant within a slot.
    Downstream steps can reuse that partitioning only if ``keep`` is set to retain the column.
    """

    def first_for_measure(measure: str, column: str) -> Column:
        return F.expr(f"first(if(measure = '{measure}', {column}, NULL), true)")

    passthrough_cols = [
        name
        for name in tagged_df.columns
        if name not in (*SHEET_SLOT_KEY, "cells", partition_col)
    ]
    grouped = tagged_df.groupBy(*SHEET_SLOT_KEY, partition_col)
    sheets = grouped.agg(
        *(first_for_measure(measure, "cells").alias(measure) for measure in measures),
        *(
            first_for_measure("occupancy", name).alias(name)
            for name in passthrough_cols
        ),
    )
    aligned = sheets.filter(F.isnotnull("measure")).drop("measure")
    return aligned if keep else aligned.drop(partition_col)


def align_measures(matrices: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`pivot_measures` to separate matrices; occupancy alone needs no shuffle."""
    if len(matrices) == 1:
        return matrices["occupancy"].withColumnRenamed("cells", "occupancy")
    return pivot_measures(union_measures(matrices), list(matrices))


def attach_districts(headers: DataFrame, districts: DataFrame) -> DataFrame:
    """Left-join district attributes to the headers; they are null for unknown districts.

    Calling this before :func:`unpivot_sheets` avoids a separate join on the long panel.
    """
    double_cols = [
        field.name for field in schemas.DISTRICTS if field.dataType == schemas.DOUBLE
    ]
    attributes = districts.withColumns(
        {name: nan_to_null(name) for name in double_cols}
    )
    return headers.join(attributes, "grid_id", "left")


def extract_cell_values(df: DataFrame) -> DataFrame:
    """Replace each measure array with its element at ``cell_no``, or null if missing or NaN."""
    cell_index = F.col("cell_no") - 1
    measures = [name for name in df.columns if name in schemas.MEASURES]
    return df.withColumns(
        {measure: nan_to_null(F.get(measure, cell_index)) for measure in measures}
    )


def count_long_rows(sheets: DataFrame, headers: DataFrame) -> int:
    """Count the rows :func:`unpivot_sheets` would produce, without reading any cell values."""
    counts_per_header = (
        sheets.groupBy("sheet_id").count().join(headers.select("sheet_id"), "sheet_id")
    )
    return counts_per_header.agg(F.sum("count")).first()[0] or 0


def max_rows_per_sheet(df: DataFrame) -> int:
    """Return the largest row count of any sheet in ``df``."""
    return df.groupBy("sheet_id").count().agg(F.max("count")).first()[0] or 0


def unpivot_sheets(sheets: DataFrame, headers: DataFrame) -> DataFrame:
    """Unpivot each wide row to one row per sheet header, with that header's cell per measure.

    Missing and NaN cells become null. If the headers are too large to broadcast, the join is
    salted so that a sheet's slot groups are expanded in different tasks.
    """
    if is_broadcastable(headers):
        joined = sheets.join(F.broadcast(headers), "sheet_id")
    else:
        salt = F.pmod(
            F.hash(F.expr(f"timestamp_idx DIV {SLOTS_PER_GROUP}")), SHEET_SALTS
        )
        salted_headers = headers.withColumn(
            "salt", F.explode(F.lit(list(range(SHEET_SALTS))))
        )
        joined = sheets.withColumn("salt", salt).join(
            salted_headers, ["sheet_id", "salt"]
        )
    return extract_cell_values(joined).drop("sheet_id", "cell_no", "salt")
