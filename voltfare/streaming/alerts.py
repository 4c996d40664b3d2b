"""Streaming congestion alerts, using keyed state per district and event-time timeouts.

A district's state holds its open congestion intervals (``spell`` in table and column names).
Readings may arrive out of order within the allowed lateness, so a late reading can extend an
interval or merge two. The watermark is the latest ``received_at`` minus the allowed lateness. Once
it passes an interval's end, no accepted reading can change that interval, and a timeout closes it
even if the district sends no more data. The allowed lateness therefore bounds the state size.

The job maintains three tables:

* ``congestion_alerts``: open intervals, overwritten after each batch.
* ``closed_spells``: closed intervals, append-only.
* ``refused_readings``: rejected matrix rows. The ``reason`` is ``no_time``, ``too_late``, or
  ``overtaken`` for a row that was received on time but processed after the watermark had passed it.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.calendar import from_micros, to_micros
from voltfare.functions.columns import alias_columns
from voltfare.operators import matrices, panel
from voltfare.plans.deliveries import DELIVERIES, arrival_spans
from voltfare.plans.network import Network
from voltfare.runtime import run_concurrently, ship_library
from voltfare.sources import schemas
from voltfare.sources.folder import Folder
from voltfare.streaming.running import BATCH_ID_COL, replay, start

LATENESS_HOURS = 24
SLOT_MICROS = timedelta(minutes=5) // timedelta.resolution

SPELLS = schemas.struct(
    grid_id=schemas.LONG,
    spell_start=schemas.TIME,
    spell_end=schemas.TIME,
    slots=schemas.LONG,
    mean_util=schemas.DOUBLE,
    alerted_at=schemas.TIME,
)

# Fields of a congestion interval, either one reading or several merged. Times are in microseconds.
_STRETCH = {"start": "long", "slots": "long", "util_sum": "double", "alerted": "long"}
_STATE = ", ".join(f"{name} array<{data_type}>" for name, data_type in _STRETCH.items())
_TRACKED = ", ".join(
    ["grid_id long", "is_closed boolean", *map(" ".join, _STRETCH.items())]
)
_CLOCK = schemas.struct(clock=schemas.LONG)


def merge_adjacent_intervals(
    parts: Sequence[Mapping[str, Sequence]],
) -> dict[str, np.ndarray]:
    """Merge congestion intervals wherever one starts exactly as another ends.

    A reading for a slot that is already covered is a duplicate and is ignored.
    """
    starts, slots, util_sums, alert_times = (
        np.concatenate([p[n] for p in parts]) for n in _STRETCH
    )

    # Positions are in slots. The offset within a slot goes in the high bits, so timestamps that
    # are not a whole number of slots apart are never adjacent.
    positions = starts // SLOT_MICROS + (starts % SLOT_MICROS << 32)
    order = np.lexsort((alert_times, -slots, positions))
    running_max_end = np.maximum.accumulate((positions + slots)[order])
    gaps = np.append(1, positions[order][1:] - running_max_end[:-1])
    order = order[gaps >= 0]
    group_offsets = np.flatnonzero(gaps[gaps >= 0])
    return {
        "start": starts[order][group_offsets],
        "slots": np.add.reduceat(slots[order], group_offsets),
        "util_sum": np.add.reduceat(util_sums[order], group_offsets),
        "alerted": np.minimum.reduceat(alert_times[order], group_offsets),
    }


def _update_district_state(
    key: tuple[int], readings: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new readings into a district's intervals, emit them all and keep open ones in state."""
    # The watermark is 0 until the stream has processed its first batch.
    watermark_ms = state.getCurrentWatermarkMs()
    parts = [dict(zip(_STRETCH, state.get))] if state.exists else []
    if not state.hasTimedOut:
        on_time_readings = (
            pdf[pdf["start"] >= (1000 * watermark_ms or -np.inf)] for pdf in readings
        )
        parts += filter(len, on_time_readings)
    if not parts:
        return

    intervals = merge_adjacent_intervals(parts)
    timeouts_ms = np.maximum(
        (intervals["start"] + intervals["slots"] * SLOT_MICROS) // 1000, 1
    )
    is_closed = timeouts_ms < watermark_ms
    if is_closed.all():
        state.remove()
    else:
        state.update(
            tuple(values[~is_closed].tolist() for values in intervals.values())
        )
        state.setTimeoutTimestamp(int(timeouts_ms[~is_closed].min()))
    yield pd.DataFrame({"grid_id": key[0], "is_closed": is_closed, **intervals})


def _stream_spell_updates(
    validated_df: DataFrame, network: Network, lateness: timedelta
) -> DataFrame:
    """Stream the intervals of each district a batch updates, as ``spell`` and ``is_closed``."""
    sheets_df = validated_df.where(F.isnull("reason")).withColumnRenamed(
        "cells", "occupancy"
    )
    long_df = matrices.unpivot_sheets(sheets_df, network.district_headers())
    state_columns = alias_columns(
        start=to_micros("timestamp"),
        slots=F.lit(1).cast("bigint"),
        util_sum=F.col("charger_util_rate"),
        alerted=to_micros("received_at"),
    )
    congested_df = panel.add_utilization(long_df, network.assume).where(
        "is_congested = 1"
    )

    # Advance the watermark with separate heartbeat rows. If it were set on the readings, Spark
    # would silently drop those behind it.
    heartbeats_df = validated_df.select(
        F.timestamp_micros(to_micros("received_at")).alias("tick")
    )
    combined_df = congested_df.select("grid_id", *state_columns).unionByName(
        heartbeats_df, allowMissingColumns=True
    )
    watermarked_df = combined_df.withWatermark(
        "tick", f"{lateness.total_seconds()} seconds"
    )
    updates_df = (
        watermarked_df.where(F.isnull("tick"))
        .groupBy("grid_id")
        .applyInPandasWithState(
            _update_district_state,
            _TRACKED,
            _STATE,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    interval_columns = alias_columns(
        grid_id=F.col("grid_id"),
        spell_start=from_micros(F.col("start")),
        spell_end=from_micros(F.col("start") + F.col("slots") * SLOT_MICROS),
        slots=F.col("slots"),
        mean_util=F.col("util_sum") / F.col("slots"),
        alerted_at=from_micros(F.col("alerted")),
    )
    return updates_df.select(F.struct(*interval_columns).alias("spell"), "is_closed")


def _publish(batch: DataFrame, batch_id: int, out: Folder, lateness: timedelta) -> None:
    """Write a micro-batch of interval updates and matrix rows to the output tables.

    The open intervals and the stream clock (the latest ``received_at``) alternate between two
    partitions, so a retried batch can still read the previous batch's state.
    """
    current_partition = batch_id % 2
    previous_partitions = [f"turn={1 - batch_id % 2}"]
    previous_clock_df = out.read_partitions("alert_clock", _CLOCK, previous_partitions)
    (clock_micros,) = previous_clock_df.first() or [None]
    watermark = F.lit(
        clock_micros and clock_micros // 1000 * 1000 - lateness // timedelta.resolution
    )
    is_behind_watermark = (watermark > 0) & (to_micros("timestamp") < watermark)
    reason = F.coalesce("reason", F.when(is_behind_watermark, "overtaken"))
    rejected_row = F.struct(*schemas.MATRIX.names, "timestamp", reason.alias("reason"))
    event_columns = alias_columns(
        clock=to_micros("received_at"), refused=F.when(reason.isNotNull(), rejected_row)
    )
    events_df = out.write(
        "alert_batch", batch.select("spell", "is_closed", *event_columns)
    )

    updated_df = events_df.where(F.isnotnull("spell")).select("spell.*", "is_closed")
    unchanged_df = out.read_partitions("open_spells", SPELLS, previous_partitions).join(
        updated_df, "grid_id", "anti"
    )
    open_df = unchanged_df.unionByName(
        updated_df.where("NOT is_closed").drop("is_closed")
    )
    closed_df = updated_df.where("is_closed").drop("is_closed")
    rejected_df = events_df.where(F.isnotnull("refused")).select("refused.*")
    clock_df = previous_clock_df.union(events_df.select("clock")).agg(
        F.max("clock").alias("clock")
    )
    alerts_df, *_ = run_concurrently(
        out.spark,
        partial(
            out.write_partition,
            "open_spells",
            open_df.hint("rebalance"),
            "turn",
            current_partition,
        ),
        partial(
            out.write_partition, "alert_clock", clock_df, "turn", current_partition
        ),
        partial(
            out.write_partition, "closed_spells", closed_df, BATCH_ID_COL, batch_id
        ),
        partial(
            out.write_partition, "refused_readings", rejected_df, BATCH_ID_COL, batch_id
        ),
    )
    out.write("congestion_alerts", alerts_df)


def start_congestion_alerts(
    occupancy: DataFrame,
    network: Network,
    out: Folder,
    interval: str | None = None,
    lateness_hours: int = LATENESS_HOURS,
) -> StreamingQuery:
    """Start a query that maintains alerts, closed intervals and rejected rows from live occupancy.

    A row is rejected as too late if it is received more than ``lateness_hours`` after its slot.
    This threshold must not change between runs that share ``out``.
    """
    ship_library(out.spark)
    lateness = timedelta(hours=lateness_hours)
    is_late = F.col("received_at") > F.col("timestamp") + F.lit(lateness)
    is_missing_time = F.isnull("timestamp") | F.isnull("received_at")
    reason = F.when(is_missing_time, "no_time").when(is_late, "too_late")
    timestamped_df = matrices.attach_time(occupancy, network.table("time_slots"))
    validated_df = timestamped_df.withColumn("reason", reason)
    events_df = _stream_spell_updates(validated_df, network, lateness).unionByName(
        validated_df, allowMissingColumns=True
    )
    publish_batch = partial(_publish, out=out, lateness=lateness)
    return start(events_df, out, "congestion_alerts", publish_batch, interval)


def stream_congestion_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
    lateness_hours: int = LATENESS_HOURS,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Raise alerts on streaming occupancy, closing each interval once no reading can change it.

    Returns all open and closed congestion intervals, with the time each was first detected.
    """
    network = Network(spark, data_dir, assume)
    out = Folder(spark, out_dir)
    matrix_dfs = network.matrices(["occupancy"])
    arrival_filters = arrival_spans(matrix_dfs.values(), "received_at", deliveries)
    start_job = partial(
        start_congestion_alerts, network=network, out=out, lateness_hours=lateness_hours
    )
    replay(matrix_dfs, arrival_filters, out, "congestion_alerts", start_job)
    closed_df = out.read_or_empty("closed_spells", SPELLS)
    return closed_df.unionByName(out.read_or_empty("congestion_alerts", SPELLS))
