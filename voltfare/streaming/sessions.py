"""Streaming jobs on the session export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltfare.config import DEFAULT_ASSUMPTIONS, Assumptions
from voltfare.functions.calendar import floor_to_hour, parse_export_time
from voltfare.functions.columns import alias_columns
from voltfare.functions.numeric import nan_to_null, total
from voltfare.operators import sessions
from voltfare.plans.deliveries import DELIVERIES, arrival_spans
from voltfare.runtime import materialize, run_concurrently
from voltfare.sources import schemas
from voltfare.sources.folder import Folder
from voltfare.sources.partitioned import PartitionedTable, partition_by_week
from voltfare.streaming.running import BATCH_ID_COL, replay, start

# A row is late if it arrives more than this long after the session's disconnect time.
LATE_AFTER = "INTERVAL 48 HOURS"

STATION_QUEUE = schemas.subset(
    schemas.SESSIONS, *sessions.STATION_HOUR, "queue_length_proxy", "is_congested"
)


def start_session_ingest(
    raw: DataFrame,
    out: Folder,
    interval: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> StreamingQuery:
    """Validate incoming rows and append them to ``arrived_clean`` or ``arrived_rejected``.

    Each batch overwrites its own partition in both tables, so retries are idempotent.
    """

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        write_partition = partial(
            out.write_partition, column=BATCH_ID_COL, value=batch_id
        )
        run_concurrently(
            out.spark,
            partial(
                write_partition,
                "arrived_clean",
                sessions.get_accepted_sessions(validated_df),
            ),
            partial(
                write_partition,
                "arrived_rejected",
                sessions.get_rejected_sessions(validated_df),
            ),
        )

    return start(
        sessions.validate_sessions(raw, assume),
        out,
        "session_ingest",
        write_batch,
        interval,
    )


def arrivals_report(out: Folder) -> DataFrame:
    """Aggregate rows, energy and late rows by arrival date and verdict over both ingest tables."""
    common_fields = {"received_at": schemas.TIME, "kwh_delivered": schemas.DOUBLE}
    clean_schema = schemas.struct(**common_fields, disconnect_time=schemas.TIME)
    rejected_schema = schemas.struct(
        **common_fields, disconnect_time=schemas.STRING, verdict=schemas.STRING
    )
    clean_df = out.read_or_empty("arrived_clean", clean_schema).withColumn(
        "verdict", F.lit(sessions.CLEAN)
    )
    rejected_df = out.read_or_empty("arrived_rejected", rejected_schema).withColumn(
        "disconnect_time", parse_export_time("disconnect_time")
    )
    aggregations = alias_columns(
        row_count=F.count("*"),
        total_kwh=total(nan_to_null("kwh_delivered")),
        late_rows=F.count_if(F.expr(f"received_at > disconnect_time + {LATE_AFTER}")),
    )
    arrival_date = F.to_date("received_at").alias("arrival_date")
    return (
        clean_df.unionByName(rejected_df)
        .groupBy(arrival_date, "verdict")
        .agg(*aggregations)
    )


def stream_session_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Validate sessions as they arrive, write clean and rejected rows and return a daily report."""
    raw_df = Folder(spark, data_dir).read("charging_sessions")
    out = Folder(spark, out_dir)
    arrival_filters = arrival_spans([raw_df], "received_at", deliveries)
    replay(
        {"raw": raw_df},
        arrival_filters,
        out,
        "session_ingest",
        partial(start_session_ingest, out=out),
    )
    return arrivals_report(out)


def _station_queue_table(out: Folder) -> PartitionedTable:
    return PartitionedTable(
        out, "station_queue", STATION_QUEUE, partition_by_week("hour_slot")
    )


def _merge_queue_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    queue_length = F.sum("queue_length_proxy")
    by_station_hour = (
        stored.drop("is_congested").unionByName(new).groupBy(*sessions.STATION_HOUR)
    )
    return by_station_hour.agg(
        *alias_columns(
            queue_length_proxy=queue_length,
            is_congested=sessions.has_queue(queue_length),
        )
    )


def start_station_queue(
    raw: DataFrame,
    out: Folder,
    interval: str | None = None,
    assume: Assumptions = DEFAULT_ASSUMPTIONS,
) -> StreamingQuery:
    """Start a query that merges each batch's clean session counts into ``station_queue``."""
    table = _station_queue_table(out)
    clean_df = sessions.get_accepted_sessions(sessions.validate_sessions(raw, assume))
    session_starts_df = clean_df.select(
        "station_id", floor_to_hour("connection_time").alias("hour_slot")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            materialize(sessions.count_station_hour_sessions(batch_df)),
            _merge_queue_counts,
            batch_id=batch_id,
        )

    return start(session_starts_df, out, "station_queue", merge_batch, interval)


def stream_station_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Keep a running count of session starts per station and hour, including all late data."""
    required_columns = [
        "station_id",
        *schemas.SESSION_TIME_COLUMNS,
        *sessions.NUMERIC_COLUMNS,
        "received_at",
    ]
    raw_df = Folder(spark, data_dir).read("charging_sessions").select(*required_columns)
    out = Folder(spark, out_dir)
    arrival_filters = arrival_spans([raw_df], "received_at", deliveries)
    replay(
        {"raw": raw_df},
        arrival_filters,
        out,
        "station_queue",
        partial(start_station_queue, out=out),
    )
    return _station_queue_table(out).read()
