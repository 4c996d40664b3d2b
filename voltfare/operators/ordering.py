"""Scalable global sorting, row numbering and running sums.

A window over a whole table, or over one huge group, runs in a single task. Here the rows are
range-partitioned instead, so that order-dependent work is done per partition and only one
summary row per partition has to be combined.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from voltfare.runtime import materialize

PART = "_part"
PLACE = "_place"

# Maximum known group size that may be sorted in a single task.
SINGLE_TASK_ROWS = 1_000_000


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window; 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def _sort_with_tiebreaker(df: DataFrame, order: Iterable[Column | str]) -> DataFrame:
    """Sort with a tiebreaker so that heavily skewed keys are spread across tasks.

    Ties are broken by source partition ID, which is stable across task retries.
    """
    return (
        df.withColumn("_tie", F.spark_partition_id())
        .orderBy(*order, "_tie")
        .drop("_tie")
    )


def sort_into_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` into range partitions of similar size.

    Adds :data:`PART`, the partition ID, and :data:`PLACE`, a row ID that is consecutive within
    each partition. The result is materialized because the partition boundaries are sampled and
    must be the same for every downstream consumer.
    """
    position_cols = {
        PART: F.spark_partition_id(),
        PLACE: F.monotonically_increasing_id(),
    }
    return materialize(_sort_with_tiebreaker(df, order).withColumns(position_cols))


def number_rows(
    df: DataFrame,
    name: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add the bigint column ``name``, which numbers the rows from 1 in ``order``.

    Numbering restarts for each ``by`` group; those columns must be non-null and low-cardinality.
    Pass ``largest_group``, if known, to skip the distributed sort when all groups are small.
    """
    if largest_group is not None and largest_group <= SINGLE_TASK_ROWS:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn(name, row_number.cast("bigint"))

    sorted_df = sort_into_partitions(df, [*by, *order])
    partition_stats = sorted_df.groupBy(*by, PART).agg(
        F.count("*").alias("rows"), F.min(PLACE).alias("first")
    )
    rows_before = sum_before("rows", Window.partitionBy(*by).orderBy(PART))
    offsets = partition_stats.select(
        *by, PART, (rows_before + 1 - F.col("first")).alias("_shift")
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), [*by, PART])
    return with_offsets.select(
        *df.columns, (F.col(PLACE) + F.col("_shift")).alias(name)
    )


def add_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    block: str,
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``<value>_before`` (exclusive running sum) and ``<value>_total`` for each group.

    Each task processes one block of a group at a time; only block totals are combined per group.

    Args:
        rows: Input rows. They are read twice, so they should be materialized.
        by: Grouping columns; none may be null.
        block: A non-null column that is non-decreasing within a group, such as :data:`PART`.
        order: The sort order within a block.
        values: The columns to sum.
    """
    keys = [*by, block]
    group_window = Window.partitionBy(*by)
    block_totals = rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = block_totals.select(
        *keys,
        *(
            sum_before(name, group_window.orderBy(block)).alias(f"{name}_before")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    block_window = Window.partitionBy(*keys).orderBy(*order)
    running_sums = {
        f"{name}_before": F.col(f"{name}_before") + sum_before(name, block_window)
        for name in values
    }
    return rows.join(offsets.hint("merge"), keys).withColumns(running_sums)


def sort_chronologically(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Sort by ``keys`` with nulls last, returning only the first ``limit`` rows if given."""
    order = [F.asc_nulls_last(key) for key in keys]
    return (
        _sort_with_tiebreaker(df, order)
        if limit is None
        else df.orderBy(*order).limit(limit)
    )


def sort_report(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a small, fixed-size aggregate (e.g. one row per hour) for single-file output."""
    return report.coalesce(1).sortWithinPartitions(*order)
