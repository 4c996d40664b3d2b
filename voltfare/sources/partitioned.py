"""Incremental, partition-level updates to plain Parquet tables.

A merge lists, reads and rewrites only the partitions affected by the batch. Their new contents
depend on the old data, which Spark deletes on overwrite, so the result is fully staged first. If
a job fails during the overwrite, the next job to use the table completes it from the staged copy.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from voltfare.functions.calendar import to_partition_date
from voltfare.runtime import create_small_df
from voltfare.sources import files, schemas
from voltfare.sources.folder import Folder

_PENDING = "_PENDING"
_PUBLISHED = "_PUBLISHED"
_BATCH = "_BATCH."

# Spark's directory name placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSpec(NamedTuple):
    """The name, data type and value expression of a partition column."""

    name: str
    type: DataType
    value: Column


class DerivedColumns(NamedTuple):
    """Columns computed from other columns in the same row, and the function that adds them."""

    names: Collection[str] = ()
    add: Callable[[DataFrame], DataFrame] = lambda rows: rows


def partition_by_day(timestamp_col: str) -> PartitionSpec:
    """Return a spec that partitions by the date of ``timestamp_col``."""
    return PartitionSpec("day", schemas.DATE, to_partition_date(timestamp_col))


def partition_by_week(timestamp_col: str) -> PartitionSpec:
    """Return a spec that partitions by the calendar week of ``timestamp_col``."""
    return PartitionSpec(
        "week", schemas.DATE, F.trunc(to_partition_date(timestamp_col), "week")
    )


def partition_by_sheets(group_size: int, sheet_col: str = "sheet_id") -> PartitionSpec:
    """Return a spec with one partition per ``group_size`` sheet IDs, to scale with the network.

    The size is part of the column name, so a table cannot be opened with a different group size.
    """
    return PartitionSpec(
        f"sheets_by_{group_size}", schemas.LONG, F.expr(f"{sheet_col} DIV {group_size}")
    )


class PartitionedTable:
    """An incrementally updated, partitioned table that supports one writer at a time.

    A merge adds the ``derived`` columns at publish time to avoid shuffling and staging them.

    Attributes:
        partition: Expression for a row's partition key, as a string such as ``2025-03-24/7``.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: StructType,
        *by: PartitionSpec,
        derived: DerivedColumns = DerivedColumns(),
    ) -> None:
        self._derived = derived
        self._folder = folder
        self._name = name
        self._schema = schema
        self._by = by
        self._levels = [spec.name for spec in by]
        self._staging = f"{name}_staged"
        partition_values = (
            F.coalesce(spec.value.cast("string"), F.lit(_NULL_PARTITION)) for spec in by
        )
        self.partition = F.concat_ws("/", *partition_values)
        folder.require_layout(name, *self._levels)
        self._recover()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A new table is empty.

        A partition key prefix selects all subpartitions under it.
        """
        if partitions is None:
            partition_fields = (StructField(spec.name, spec.type) for spec in self._by)
            rows = self._folder.read_or_empty(
                self._name, StructType([*self._schema, *partition_fields])
            )
            return rows.drop(*self._levels)
        name_value_pairs = (
            zip(self._levels, partition.split("/")) for partition in sorted(partitions)
        )
        paths = ("/".join(map("=".join, pairs)) for pairs in name_value_pairs)
        return self._folder.read_partitions(self._name, self._schema, paths)

    def within(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``rows`` to the given ``partitions``."""
        partition_records = ({"_partition": partition} for partition in partitions)
        partitions_df = create_small_df(
            self._folder.spark, partition_records, "_partition string"
        )
        return rows.join(partitions_df, self.partition == F.col("_partition"), "semi")

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition keys of ``rows``."""
        return {value for (value,) in rows.select(self.partition).distinct().collect()}

    def append(self, rows: DataFrame, is_clustered: bool = False) -> None:
        """Append rows to their partitions."""
        output_df = self._filed(rows) if is_clustered else self._clustered(rows)
        self._folder.append(self._name, output_df, *self._levels)

    def replace(self, rows: DataFrame, is_clustered: bool = False) -> None:
        """Overwrite the partitions present in ``rows``, which must not read from this table."""
        output_df = self._filed(rows) if is_clustered else self._clustered(rows)
        self._folder.write_partitions(self._name, output_df, *self._levels)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, batch_df)``, all or nothing.

        Args:
            batch_df: The incoming rows.
            merge_fn: Returns the full new contents of the affected partitions.
            batch_id: Micro-batch ID, used to make a retry of the latest batch a no-op.
        """
        self._recover()
        if (
            batch_id is not None
            and {f"{_BATCH}{batch_id}", _PUBLISHED} <= self._markers()
        ):
            return
        if not (affected_partitions := self.partitions_of(batch_df)):
            return
        merged_df = self._clustered(merge_fn(self.read(affected_partitions), batch_df))
        self._folder.write(self._staging, merged_df.drop(*self._derived.names))
        if batch_id is not None:
            self._mark(f"{_BATCH}{batch_id}")
        self._mark(_PENDING)
        self._publish()

    def _filed(self, rows: DataFrame) -> DataFrame:
        partition_cols = (spec.value.alias(spec.name) for spec in self._by)
        return rows.select(*self._schema.names, *partition_cols)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files; Spark splits oversized partitions."""
        return self._filed(rows).hint("rebalance", *self._levels)

    def _recover(self) -> None:
        if _PENDING in self._markers():
            self._publish()

    def _publish(self) -> None:
        staged_df = self._folder.read_or_empty(self._staging, self._schema)
        self.replace(self._derived.add(staged_df), is_clustered=True)
        files.rename(
            self._folder.spark, self._marker(_PENDING), self._marker(_PUBLISHED)
        )

    def _marker(self, name: str) -> str:
        return f"{self._folder.path(self._staging)}/{name}"

    def _mark(self, name: str) -> None:
        files.touch(self._folder.spark, self._marker(name))

    def _markers(self) -> set[str]:
        return set(files.glob_names(self._folder.spark, self._marker("_*")))
