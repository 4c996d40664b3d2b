"""Compute the rolling mean of each district's volume in blocks of bounded size.

A window partitioned by district would put a district's entire history in one task. Instead, each
sheet's rows are numbered in time order and split into overlapping blocks: the last rows of a block
are copied into the next as lookback rows. Each block then yields exact means independently.

Blocks are repartitioned while still in wide format, which avoids shuffling the long panel. It is
shuffled, once, only when the output must be sorted by district.
"""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltfare.functions.calendar import to_partition_date
from voltfare.operators.matrices import (
    attach_time,
    count_long_rows,
    extract_cell_values,
    pivot_prepartitioned,
    union_measures,
    unpivot_sheets,
)
from voltfare.operators.ordering import sum_before
from voltfare.runtime import repartition_for_rows, is_broadcastable, create_small_df

BLOCK_ROWS = 1024

# Number of wide-format cells that take as much space in a sort as one panel row.
CELLS_PER_ROW = 32


def _with_slot_group(df: DataFrame) -> DataFrame:
    """Add the group key ``stretch`` if missing: a day, or an index range for null timestamps.

    Groups with null timestamps sort last.
    """
    if "stretch" in df.columns:
        return df
    index_range = F.when(
        F.isnull("timestamp"), F.expr(f"timestamp_idx DIV {BLOCK_ROWS}")
    )
    key_fields = to_partition_date("timestamp").alias("day"), index_range.otherwise(
        0
    ).alias("range")
    return df.withColumn("stretch", F.struct(*key_fields))


def align_by_day(
    matrices: Mapping[str, DataFrame], time_slots: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return aligned wide rows with ``timestamp``, partitioned so numbering needs no shuffle."""
    measures = union_measures(matrices)
    equivalent_rows = count_long_rows(measures, headers) // CELLS_PER_ROW
    partitioned = repartition_for_rows(
        _with_slot_group(attach_time(measures, time_slots)),
        equivalent_rows,
        "sheet_id",
        "stretch",
    )
    return pivot_prepartitioned(partitioned, "stretch", list(matrices), keep=True)


def _number_slots(sheets: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``slot_no``, the zero-based row number per sheet, ordered by timestamp with nulls last.

    Rows are numbered within each day (or index range, for null timestamps), then offset by the
    cumulative row count of the sheet's preceding groups.
    """
    group_keys = ["sheet_id", "stretch"]
    group_sizes = _with_slot_group(slots).groupBy(*group_keys).count()
    preceding_rows = sum_before(
        "count", Window.partitionBy("sheet_id").orderBy("stretch")
    )
    offsets = group_sizes.select(*group_keys, preceding_rows.alias("shift"))

    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("timestamp", "timestamp_idx")
    )
    numbered = (
        _with_slot_group(sheets)
        .withColumn("slot_no", row_number - 1)
        .join(offsets, group_keys)
    )
    return numbered.withColumn("slot_no", F.expr("slot_no + shift")).drop(
        "shift", "stretch"
    )


def unpivot_with_rolling_volume(
    sheets: DataFrame,
    slots: DataFrame,
    headers: DataFrame,
    window_rows: int,
    block_rows: int = BLOCK_ROWS,
    in_order: bool = False,
    sheets_together: int = 1,
) -> DataFrame:
    """Unpivot ``sheets`` and add ``rolling_3h_volume``.

    The mean covers the non-null volumes in the current row and the preceding ``window_rows - 1``
    rows, regardless of time gaps between them.

    Args:
        sheets: Wide rows with ``timestamp`` and a ``volume`` array.
        slots: ``sheet_id`` and ``timestamp`` of the same rows. These are only counted, so pass
            the cheapest DataFrame that has them.
        headers: The districts in each sheet.
        window_rows: Rolling window size, in rows.
        block_rows: Number of rows per district in each block.
        in_order: Whether to sort the result by district and time.
        sheets_together: Number of sheet ids whose blocks are colocated in one partition. Applies
            only when ``headers`` can be broadcast.
    """
    block_rows = max(block_rows, window_rows)
    primary_block = F.expr(f"slot_no DIV {block_rows}")
    last_dependent_block = F.expr(f"(slot_no + {window_rows - 1}) DIV {block_rows}")
    numbered = _number_slots(sheets, slots)
    blocks = numbered.withColumn(
        "block", F.explode(F.sequence(primary_block, last_dependent_block))
    )

    long_row_count = count_long_rows(slots, headers)
    if in_order:
        # Range partitioning satisfies the window as hashing would, and keeps rows sorted for writing.
        partition_keys = ["grid_id", "block"]
        long_df = repartition_for_rows(
            unpivot_sheets(blocks, headers),
            long_row_count,
            *partition_keys,
            in_order=True,
        )
    else:
        partition_keys = ["grid_id", "block", "sheet_id", "sheet_group"]
        grouped = blocks.withColumn(
            "sheet_group", F.expr(f"sheet_id DIV {sheets_together}")
        )
        long_df = _unpivot_blocks(grouped, headers, long_row_count)
    block_window = Window.partitionBy(*partition_keys).orderBy("slot_no")
    rolling_mean = F.avg("volume").over(
        block_window.rowsBetween(1 - window_rows, Window.currentRow)
    )
    primary_rows = long_df.withColumn("rolling_3h_volume", rolling_mean).filter(
        F.col("block") == primary_block
    )
    return primary_rows.drop("sheet_id", "sheet_group", "cell_no", "block", "slot_no")


def _unpivot_blocks(
    blocks: DataFrame, headers: DataFrame, long_row_count: int
) -> DataFrame:
    """Repartition the wide blocks, then unpivot them without shuffling the long rows."""
    if is_broadcastable(headers):
        partitioned = repartition_for_rows(
            blocks, long_row_count, "sheet_group", "block"
        )
        return extract_cell_values(partitioned.join(F.broadcast(headers), "sheet_id"))
    partitioned = repartition_for_rows(blocks, long_row_count, "sheet_id", "block")
    block_headers = (
        blocks.select("sheet_id", "block").distinct().join(headers, "sheet_id")
    )
    return extract_cell_values(
        partitioned.join(block_headers.hint("merge"), ["sheet_id", "block"])
    )


def daily_slot_counts(slots: DataFrame) -> DataFrame:
    """Count slots per sheet and ``date``. Slots without a timestamp have a null ``date``."""
    return slots.groupBy("sheet_id", F.to_date("timestamp").alias("date")).count()


def find_affected_days(
    daily_counts: DataFrame,
    changed_days: Collection[Any],
    window_rows: int,
    partition_key: Column | None = None,
) -> tuple[set[Any], set[Any]]:
    """Return the days invalidated by ``changed_days`` and the days needed to recompute them.

    The window is row-based, so in a sheet with gaps it can span any number of days. The span is
    derived from the :func:`daily_slot_counts` of the full history. Days are identified by date, or
    by ``partition_key`` if given, which can also distinguish between sheets.
    """
    day = to_partition_date("date")
    counts = daily_counts.withColumns(
        {"day": day, "name": day if partition_key is None else partition_key}
    )

    def find_days_in_window(days: Collection[Any], sort_order: Column) -> set[Any]:
        records = ({"name": name} for name in days)
        days_df = create_small_df(
            daily_counts.sparkSession, records, counts.select("name").schema
        )
        flagged = counts.join(
            days_df.withColumn("is_given", F.lit(True)), "name", "left"
        )
        sheet_window = Window.partitionBy("sheet_id").orderBy(sort_order)
        with_offsets = flagged.withColumn("start", sum_before("count", sheet_window))
        end_offset = F.when(F.col("is_given"), F.col("start") + F.col("count"))
        gaps = with_offsets.withColumn(
            "rows_between", F.col("start") - F.max(end_offset).over(sheet_window)
        )
        in_window = gaps.filter(F.col("rows_between") < window_rows - 1)
        return {name for (name,) in in_window.select("name").distinct().collect()}

    stale_days = find_days_in_window(changed_days, F.asc("day"))
    return stale_days, find_days_in_window(stale_days, F.desc("day"))
