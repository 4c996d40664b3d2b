"""Streaming jobs on the wide matrices."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltfare.functions.calendar import floor_to_hour
from voltfare.functions.columns import alias_columns
from voltfare.operators import demand, matrices, panel, rolling
from voltfare.operators.matrices import SHEET_SLOT_KEY
from voltfare.plans.deliveries import DELIVERIES, arrival_spans
from voltfare.plans.network import Network
from voltfare.plans.stores import (
    SHEETS_PER_PARTITION,
    MatrixStore,
    derived_table,
    propagate_sheet_id,
)
from voltfare.runtime import is_broadcastable, materialize, run_concurrently
from voltfare.sources import schemas
from voltfare.sources.folder import Folder
from voltfare.sources.partitioned import PartitionedTable, partition_by_day
from voltfare.streaming.running import BATCH_ID_COL, replay, start

ROLLING_VOLUME = schemas.subset(
    schemas.PANEL, *panel.PANEL_KEY, "timestamp", "volume", "rolling_3h_volume"
)
SHEET_TAILS = schemas.struct(
    sheet_id=schemas.LONG,
    timestamp_idx=schemas.LONG,
    timestamp=schemas.TIME,
    volume=schemas.MATRIX["cells"].dataType,
    received_at=schemas.TIME,
    batch_id=schemas.LONG,
    turn=schemas.INT,
)

# The last three columns are running sums that later batches add to.
HOURLY_UTILIZATION = schemas.struct(
    grid_id=schemas.LONG,
    hour_slot=schemas.TIME,
    slots=schemas.LONG,
    mean_util=schemas.DOUBLE,
    max_util=schemas.DOUBLE,
    congested_share=schemas.DOUBLE,
    underused_share=schemas.DOUBLE,
    pricing_recommendation=schemas.STRING,
    util_sum=schemas.DOUBLE,
    congested_slots=schemas.LONG,
    underused_slots=schemas.LONG,
)
_RUNNING_SUMS = HOURLY_UTILIZATION.names[-3:]


def _aligned_readings_table(out: Folder, sheets_together: int) -> PartitionedTable:
    return derived_table(out, "aligned_readings", schemas.READINGS, sheets_together)


def start_panel_alignment(
    matrix_streams: Mapping[str, DataFrame],
    network: Network,
    out: Folder,
    interval: str | None = None,
    sheets_together: int = SHEETS_PER_PARTITION,
) -> StreamingQuery:
    """Start a query that maintains ``aligned_readings`` from one matrix stream per measure.

    A stream-stream join would have to buffer each row until all its measures arrive, or drop
    late ones. Instead, a row is written as soon as its occupancy arrives, and its partition is
    rebuilt whenever it receives more data.
    """
    matrix_store = MatrixStore(out, network.table("time_slots"), sheets_together)
    table = _aligned_readings_table(out, sheets_together)
    headers_df = propagate_sheet_id(network.table("matrix_headers"))

    def align_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_partitions = matrix_store.add(batch_df)
        long_row_count = matrices.count_long_rows(
            matrix_store.slots(affected_partitions), headers_df
        )
        long_df = matrices.unpivot_sheets(
            matrix_store.sheets(affected_partitions, long_row_count), headers_df
        )
        table.replace(long_df, is_clustered=is_broadcastable(headers_df))

    return start(
        matrices.union_measures(matrix_streams),
        out,
        "panel_alignment",
        align_batch,
        interval,
    )


def stream_panel_alignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    sheets_together: int = SHEETS_PER_PARTITION,
) -> DataFrame:
    """Align the four matrices, as they arrive independently, to one row per district and slot."""
    network = Network(spark, data_dir)
    out = Folder(spark, out_dir)
    matrix_dfs = network.matrices()

    def start_job(**streams: DataFrame) -> StreamingQuery:
        return start_panel_alignment(
            streams, network, out, sheets_together=sheets_together
        )

    arrival_filters = arrival_spans(matrix_dfs.values(), "received_at", deliveries)
    replay(matrix_dfs, arrival_filters, out, "panel_alignment", start_job)
    return _aligned_readings_table(out, sheets_together).read()


def _drop_out_of_order_rows(rows: DataFrame) -> DataFrame:
    """Drop matrix rows that arrived after a row of the same sheet with a later timestamp.

    Each window partition has one row per upload of a sheet, so the number of time slots bounds
    its size.
    """
    upload_key = ["sheet_id", BATCH_ID_COL, "received_at"]
    uploads_df = rows.groupBy(*upload_key).agg(F.max("timestamp").alias("newest"))
    sheet_window = Window.partitionBy("sheet_id").orderBy(BATCH_ID_COL, "received_at")
    high_water_mark = F.max("newest").over(
        sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = rows.join(
        uploads_df.select(*upload_key, high_water_mark.alias("reached")), upload_key
    )
    return joined_df.filter("reached IS NULL OR timestamp >= reached").drop("reached")


def start_rolling_volume(
    volume: DataFrame, network: Network, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each district's rolling volume to ``rolling_volume``.

    The output is append-only, so a reading that arrives after a newer one from the same sheet is
    dropped. Each batch saves the latest rows of every sheet to ``sheet_tails`` for the next batch.
    Batches alternate between its two partitions, so a retry can still read the previous state.
    """
    headers_df = network.table("matrix_headers")
    window_rows = network.assume.rolling_rows
    sheets_df = volume.withColumnRenamed("cells", "volume")
    timestamped_df = matrices.attach_time(
        sheets_df, network.table("time_slots")
    ).dropna(subset="timestamp")
    latest_first_window = Window.partitionBy("sheet_id").orderBy(
        F.desc("timestamp"), F.desc("timestamp_idx")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_tails_df = out.read_or_empty("sheet_tails", SHEET_TAILS)
        previous_tails_df = stored_tails_df.filter(F.col("turn") != batch_id % 2).drop(
            "turn"
        )
        batch_with_id_df = batch_df.withColumn(
            BATCH_ID_COL, F.lit(batch_id).cast("bigint")
        )
        new_rows_df = batch_with_id_df.join(
            previous_tails_df, list(SHEET_SLOT_KEY), "anti"
        )
        in_order_df = materialize(
            _drop_out_of_order_rows(previous_tails_df.unionByName(new_rows_df))
        )

        rolling_df = rolling.unpivot_with_rolling_volume(
            in_order_df, in_order_df, headers_df, window_rows
        )
        new_values_df = rolling_df.filter(F.col(BATCH_ID_COL) == batch_id).select(
            *ROLLING_VOLUME.names
        )
        ranked_df = in_order_df.withColumn(
            "age", F.row_number().over(latest_first_window)
        )
        new_tails_df = ranked_df.filter(F.col("age") <= window_rows).drop("age")
        run_concurrently(
            out.spark,
            partial(
                out.write_partition,
                "rolling_volume",
                new_values_df,
                BATCH_ID_COL,
                batch_id,
            ),
            partial(
                out.write_partition, "sheet_tails", new_tails_df, "turn", batch_id % 2
            ),
        )

    return start(timestamped_df, out, "rolling_volume", append_batch, interval)


def stream_rolling_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each district's three-hour rolling volume on live readings, as a model feature."""
    network = Network(spark, data_dir)
    out = Folder(spark, out_dir)
    matrix_dfs = network.matrices(["volume"])
    arrival_filters = arrival_spans(matrix_dfs.values(), "received_at", deliveries)
    start_job = partial(start_rolling_volume, network=network, out=out)
    replay(matrix_dfs, arrival_filters, out, "rolling_volume", start_job)
    return out.read_or_empty("rolling_volume", ROLLING_VOLUME)


def _hourly_utilization_table(out: Folder) -> PartitionedTable:
    return PartitionedTable(
        out, "hourly_utilization", HOURLY_UTILIZATION, partition_by_day("hour_slot")
    )


def _merge_hourly_utilization(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined_df = stored.select(*new.columns).unionByName(new)
    sums = (F.sum(name).alias(name) for name in ("slots", *_RUNNING_SUMS))
    hourly_df = combined_df.groupBy("grid_id", "hour_slot").agg(
        F.max("max_util").alias("max_util"), *sums
    )
    mean_util, congested_share, underused_share = (
        F.col(name) / F.col("slots") for name in _RUNNING_SUMS
    )
    return hourly_df.withColumns(
        {
            "mean_util": mean_util,
            "congested_share": congested_share,
            "underused_share": underused_share,
            "pricing_recommendation": demand.recommend_pricing_action(
                underused_share, congested_share
            ),
        }
    )


def start_district_utilization(
    occupancy: DataFrame, network: Network, out: Folder, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates readings by district and hour into ``hourly_utilization``."""
    districts_df = network.district_headers()
    time_slots_df = network.table("time_slots")
    table = _hourly_utilization_table(out)
    aggregations = alias_columns(
        slots=F.count("*"),
        max_util=F.max("charger_util_rate"),
        util_sum=F.sum("charger_util_rate"),
        congested_slots=F.sum("is_congested"),
        underused_slots=F.sum("is_underutilized"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sheets_df = matrices.attach_time(
            matrices.align_measures({"occupancy": batch_df}), time_slots_df
        )
        with_hour_df = sheets_df.withColumn("hour_slot", floor_to_hour("timestamp"))
        long_df = matrices.unpivot_sheets(
            with_hour_df.dropna(subset="timestamp"), districts_df
        )
        by_district_hour = panel.add_utilization(long_df, network.assume).groupBy(
            "grid_id", "hour_slot"
        )
        table.merge(
            materialize(by_district_hour.agg(*aggregations)),
            _merge_hourly_utilization,
            batch_id=batch_id,
        )

    return start(occupancy, out, "district_utilization", merge_batch, interval)


def stream_district_utilization(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Track each district's hourly utilization and recommend a pricing action for each hour."""
    network = Network(spark, data_dir)
    out = Folder(spark, out_dir)
    matrix_dfs = network.matrices(["occupancy"])
    arrival_filters = arrival_spans(matrix_dfs.values(), "received_at", deliveries)
    start_job = partial(start_district_utilization, network=network, out=out)
    replay(matrix_dfs, arrival_filters, out, "district_utilization", start_job)
    return _hourly_utilization_table(out).read().drop(*_RUNNING_SUMS)
