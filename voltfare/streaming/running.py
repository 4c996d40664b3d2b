"""Helpers for starting streaming queries and replaying historical data through them."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltfare.runtime import checksum, run_concurrently
from voltfare.sources import files
from voltfare.sources.folder import Folder

BATCH_ID_COL = "batch_id"


class ChangedInputError(ValueError):
    """Raised when the output folder contains a replay of different input data."""


def start(
    stream_df: DataFrame,
    out: Folder,
    name: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query checkpointed under ``<out>/progress/<name>``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes the available data and terminates, to be restarted by a scheduler. Spark may
    reprocess the last batch after a failure, so ``handle_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{out.root}/progress/{name}").start()


def replay(
    tables: Mapping[str, DataFrame],
    arrival_filters: Sequence[Column],
    out: Folder,
    name: str,
    start_job: Callable[..., StreamingQuery],
) -> None:
    """Backfill a streaming job from stored tables, one arrival-time range at a time.

    The rows matching each filter are staged in ``<out>/inbox/<name>`` as one delivery. The job
    then resumes from its checkpoint, with one stream per table as keyword arguments, and stops
    once it has caught up. Staged deliveries are not rewritten, so an interrupted replay can be
    rerun.

    Raises:
        ChangedInputError: If the staged data does not match these tables and filters.
    """
    spark = out.spark
    staging_dir = f"{out.root}/inbox/{name}"

    def is_staged(table: str, delivery_idx: int) -> bool:
        return files.exists(spark, f"{staging_dir}/{table}/{delivery_idx}/_SUCCESS")

    def stage_delivery(table: str, delivery_idx: int) -> None:
        if not is_staged(table, delivery_idx):
            delivery_df = tables[table].filter(arrival_filters[delivery_idx])
            delivery_df.write.mode("overwrite").parquet(
                f"{staging_dir}/{table}/{delivery_idx}"
            )

    def is_unchanged(table: str) -> bool:
        source_df = tables[table]
        staged_indices = [n for n in range(len(arrival_filters)) if is_staged(table, n)]
        if not staged_indices:
            return True
        staged_df = spark.read.schema(source_df.schema).parquet(
            *(f"{staging_dir}/{table}/{n}" for n in staged_indices)
        )
        expected_df = source_df.filter(
            F.array_contains(
                F.array(*(arrival_filters[n] for n in staged_indices)), True
            )
        )
        return checksum(staged_df) == checksum(expected_df)

    def read_stream(table: str) -> DataFrame:
        reader = spark.readStream.schema(tables[table].schema)
        return reader.option("recursiveFileLookup", True).parquet(
            f"{staging_dir}/{table}"
        )

    started_indices = [
        int(n)
        for table in tables
        for n in files.glob_names(spark, f"{staging_dir}/{table}/*")
    ]
    if started_indices and (
        max(started_indices) >= len(arrival_filters)
        or not all(map(is_unchanged, tables))
    ):
        raise ChangedInputError(
            f"{staging_dir} holds a replay of other input or deliveries; "
            "use a new output folder, or give new rows to the live stream"
        )
    for delivery_idx in range(max(started_indices, default=0), len(arrival_filters)):
        run_concurrently(
            spark, *(partial(stage_delivery, table, delivery_idx) for table in tables)
        )
        start_job(**{table: read_stream(table) for table in tables}).awaitTermination()
