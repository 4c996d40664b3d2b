"""Stored tables that are updated incrementally, one batch at a time."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.operators import matrices, panel, rolling, sessions, summaries, versions
from voltfare.plans.network import Network
from voltfare.runtime import (
    repartition_for_rows,
    is_broadcastable,
    materialize,
    run_concurrently,
)
from voltfare.sources import schemas
from voltfare.sources.folder import Folder
from voltfare.sources.partitioned import (
    DerivedColumns,
    PartitionedTable,
    PartitionSpec,
    partition_by_day,
    partition_by_sheets,
    partition_by_week,
)

# Number of sheets that share a daily partition and are therefore rebuilt together.
SHEETS_PER_PARTITION = 16

_LOADED_EXPORTS_SCHEMA = schemas.subset(schemas.RAW_SESSIONS, "received_at")
_SHEET_DAYS_SCHEMA = schemas.struct(
    sheet_id=schemas.LONG, date=schemas.DATE, count=schemas.LONG
)


class SessionStore:
    """The processed session table, loaded incrementally from exports.

    Rows with the same ``received_at`` form one export. ``loaded_exports`` tracks completed exports.
    """

    _SCHEMA = StructType([*schemas.SESSIONS, *_LOADED_EXPORTS_SCHEMA])

    def __init__(self, out: Folder, assume: Assumptions = DEFAULT_ASSUMPTIONS) -> None:
        self._out, self._assume = out, assume
        derived = DerivedColumns(sessions.TIME_FEATURES, sessions.add_time_features)
        week_spec = partition_by_week("connection_time")
        self._table = PartitionedTable(
            out, "sessions", self._SCHEMA, week_spec, derived=derived
        )

    def load(self, raw_df: DataFrame) -> None:
        """Load new exports and recompute station counts for the affected weeks."""
        loaded_exports = self._out.read_or_empty(
            "loaded_exports", _LOADED_EXPORTS_SCHEMA
        )
        unprocessed_df = raw_df.join(loaded_exports, "received_at", "anti")
        accepted_df = sessions.get_accepted_sessions(
            sessions.validate_sessions(unprocessed_df, self._assume)
        )
        new_exports, clean_df = run_concurrently(
            self._out.spark,
            partial(materialize, unprocessed_df.select("received_at").distinct()),
            partial(materialize, accepted_df),
        )

        def merge_and_recount(stored: DataFrame, new: DataFrame) -> DataFrame:
            # A run that failed just before recording its exports has already written their rows.
            prior_df = stored.join(new_exports, "received_at", "anti")
            return sessions.add_station_counts(
                prior_df.unionByName(new, allowMissingColumns=True)
            )

        self._table.merge(
            sessions.add_row_features(clean_df, self._assume), merge_and_recount
        )
        self._out.append("loaded_exports", new_exports)

    def read(self) -> DataFrame:
        """Read the current session table."""
        return self._table.read().drop("received_at")


class MatrixStore:
    """All matrix rows received so far, partitioned by event date and sheet group.

    A measure is buffered here until its occupancy row arrives. Any partition of a downstream table
    can be rebuilt from these rows, which also repairs partial writes from an interrupted run.
    """

    _KEY = ("measure", *matrices.SHEET_SLOT_KEY)
    _LOT = "_lot"

    def __init__(
        self, out: Folder, time_slots: DataFrame, sheets_together: int
    ) -> None:
        extra_fields = schemas.struct(measure=schemas.STRING, timestamp=schemas.TIME)
        partition_specs = partition_by_day("timestamp"), partition_by_sheets(
            sheets_together
        )
        schema = StructType([*schemas.MATRIX, *extra_fields])
        self._table = PartitionedTable(out, "matrix_rows", schema, *partition_specs)
        self._time_slots, self.partition = time_slots, self._table.partition

    def add(self, measures_df: DataFrame) -> set[str]:
        """Append rows that are not yet stored and return the partitions of all input rows."""
        timestamped_df = matrices.attach_time(measures_df, self._time_slots)
        affected_partitions = self._table.partitions_of(timestamped_df)
        stored = self._table.read(affected_partitions).selectExpr(
            *self._KEY, "timestamp", "false AS is_new"
        )
        combined_df = timestamped_df.selectExpr("*", "true AS is_new").unionByName(
            stored, allowMissingColumns=True
        )
        key_cols = [self._LOT, *self._KEY]
        order_cols = ["is_new", "received_at"]
        deduplicated_df = versions.first_per_key(
            self._dealt(combined_df), key_cols, order_cols
        )
        self._table.append(deduplicated_df.filter("is_new"), is_clustered=True)
        return affected_partitions

    def slots(self, partitions: Collection[str]) -> DataFrame:
        """Read the occupancy rows of the given partitions, including ``timestamp``."""
        return self._table.read(partitions).filter(F.col("measure") == "occupancy")

    def sheets(
        self, partitions: Collection[str], unpivoted_row_count: int = 0
    ) -> DataFrame:
        """Return the aligned wide rows of the given partitions, including ``timestamp``.

        Each partition is processed by one task. The task count is sized for ``unpivoted_row_count``.
        """
        return matrices.pivot_prepartitioned(
            self._dealt(self._table.read(partitions), unpivoted_row_count), self._LOT
        )

    def _dealt(self, df: DataFrame, unpivoted_row_count: int = 0) -> DataFrame:
        """Colocate each partition in one task, but split the unbounded null-timestamp partitions."""
        salt = F.when(
            F.isnull("timestamp"), F.expr(f"timestamp_idx DIV {rolling.BLOCK_ROWS}")
        )
        keyed_df = df.withColumn(self._LOT, F.xxhash64(self.partition, salt))
        return repartition_for_rows(keyed_df, unpivoted_row_count, self._LOT)


def propagate_sheet_id(headers: DataFrame) -> DataFrame:
    """Copy ``sheet_id`` to ``from_sheet`` so unpivoted rows retain it for :func:`derived_table`."""
    return headers.withColumn("from_sheet", F.col("sheet_id"))


def derived_table(
    out: Folder, name: str, schema: StructType, sheets_together: int
) -> PartitionedTable:
    """Return a table for unpivoted rows with the same partitioning as :class:`MatrixStore`."""
    partition_specs = partition_by_day("timestamp"), partition_by_sheets(
        sheets_together, "from_sheet"
    )
    return PartitionedTable(out, name, schema, *partition_specs)


def _merge_row_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the maximum count per sheet and date. Rows are append-only, so it is the latest."""
    return (
        stored.unionByName(new)
        .groupBy("sheet_id", "date")
        .agg(F.max("count").alias("count"))
    )


class PanelStore:
    """The processed panel, updated incrementally from new and late-arriving matrix rows.

    A load lists and reads only the partitions it needs. It prunes them using ``sheet_days``,
    which stores daily row counts per sheet in one small file per sheet group.
    """

    def __init__(
        self, out: Folder, network: Network, sheets_together: int = SHEETS_PER_PARTITION
    ) -> None:
        self._districts = propagate_sheet_id(network.district_headers())
        self._assume = network.assume
        self._together = sheets_together
        self._table = derived_table(out, "panel", schemas.PANEL, sheets_together)
        self._received = MatrixStore(out, network.table("time_slots"), sheets_together)
        self._counts = PartitionedTable(
            out, "sheet_days", _SHEET_DAYS_SCHEMA, partition_by_sheets(sheets_together)
        )

    def load(self, wide_dfs: Mapping[str, DataFrame]) -> None:
        """Ingest new matrix rows and rebuild the affected panel partitions."""
        matrix_store = self._received
        window_rows = self._assume.rolling_rows
        changed_partitions = matrix_store.add(matrices.union_measures(wide_dfs))
        self._counts.merge(
            materialize(
                rolling.daily_slot_counts(matrix_store.slots(changed_partitions))
            ),
            _merge_row_counts,
        )
        counts = self._counts.read(
            {partition.rpartition("/")[2] for partition in changed_partitions}
        )
        daily_counts = counts.withColumn("timestamp", F.col("date"))
        stale_partitions, input_partitions = rolling.find_affected_days(
            daily_counts, changed_partitions, window_rows, matrix_store.partition
        )
        if stale_partitions:
            sheets = matrix_store.sheets(input_partitions)
            slots = matrix_store.slots(input_partitions)
            panel_df = panel.demand_panel(
                sheets,
                slots,
                self._districts,
                self._assume,
                sheets_together=self._together,
            )
            rebuilt_df = self._table.within(
                panel.add_revenue(panel_df, self._assume), stale_partitions
            )
            self._table.replace(
                rebuilt_df, is_clustered=is_broadcastable(self._districts)
            )

    def read(self) -> DataFrame:
        """Read the current panel."""
        return self._table.read()


class SummaryStore:
    """Daily summaries of selected panel columns, which can be merged over any date range.

    Sketches cannot detect duplicate input, so a ledger tracks the slots already counted for each
    sheet. The ledger is stored in the same table, ``daily_summaries``, so that a batch updates
    both atomically.
    """

    _SCHEMA = f"date date, {summaries.SUMMARY_SCHEMA}, sheet_id long, slots array<long>"

    def __init__(self, out: Folder) -> None:
        record_type = F.when(F.isnull("sheet_id"), "summaries").otherwise("ledger")
        partition_specs = PartitionSpec(
            "part", schemas.STRING, record_type
        ), partition_by_day("date")
        schema = StructType.fromDDL(self._SCHEMA)
        self._table = PartitionedTable(out, "daily_summaries", schema, *partition_specs)

    def load(
        self,
        sheets: DataFrame,
        headers: DataFrame,
        columns: Sequence[str],
        assume: Assumptions = DEFAULT_ASSUMPTIONS,
    ) -> None:
        """Merge finalized wide rows that are not yet counted into the summaries for their dates.

        Rows with a null ``timestamp`` are skipped. Historical panel rows are not read.
        """
        dated_df = sheets.withColumn("date", F.to_date("timestamp")).filter(
            F.isnotnull("date")
        )
        ledger = self._table.read(self._table.partitions_of(dated_df))
        counted_slots = ledger.select(
            "sheet_id", F.explode("slots").alias("timestamp_idx")
        )
        key_cols = list(matrices.SHEET_SLOT_KEY)
        new = materialize(
            dated_df.join(counted_slots, key_cols, "anti").dropDuplicates(key_cols)
        )

        panel_df = panel.add_queue(
            panel.add_utilization(matrices.unpivot_sheets(new, headers), assume)
        )
        new_summaries = summaries.build_summaries(
            panel.add_revenue(panel_df, assume), columns, ["date"]
        )
        slots = F.sort_array(F.collect_list("timestamp_idx")).alias("slots")
        ledger_entries = new.groupBy("date", "sheet_id").agg(slots)
        batch_df = materialize(
            new_summaries.unionByName(ledger_entries, allowMissingColumns=True)
        )
        self._table.merge(batch_df, self._combine)

    def read(self) -> DataFrame:
        """Read the current summaries."""
        return self._table.read(["summaries"]).drop("sheet_id", "slots")

    @staticmethod
    def _combine(stored: DataFrame, new: DataFrame) -> DataFrame:
        combined_df = stored.unionByName(new)
        merged_summaries = summaries.merge(
            combined_df.filter(F.isnull("sheet_id")), ["date"]
        )
        return merged_summaries.unionByName(
            combined_df.filter(F.isnotnull("sheet_id")), allowMissingColumns=True
        )
