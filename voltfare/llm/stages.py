"""Run a pipeline of corpus stages with checkpointing, so an interrupted run can resume."""

import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltfare import __version__
from voltfare.llm.jobs import read_raw_table
from voltfare.runtime import checksum, fingerprint, repartition_small_scan
from voltfare.sources import files
from voltfare.sources.folder import Folder
from voltfare.streaming.running import ChangedInputError

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_FILE_METADATA_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def run_stages(stages: Sequence[Stage], data_dir: str, results: Folder) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``data_dir``; return the final output.

    Each stage writes to a staging directory under ``attempts``, which is renamed to the stage's
    name in ``results`` once complete. Stages whose output already exists are skipped. Files left in
    ``attempts`` by an interrupted run are never read again and are not cleaned up.

    Raises:
        ChangedInputError: If a stored output was produced from different input files, a different
            library version, or different source code for its stage or an upstream one. Stages that
            have not completed can be changed freely.
    """
    spark = results.spark
    raw_df = read_raw_table(spark, data_dir, "documents")
    documents = repartition_small_scan(raw_df)
    lineage_hash = fingerprint(
        checksum(raw_df.select(*_FILE_METADATA_COLUMNS)), __version__
    )
    for name, stage in stages:
        lineage_hash = fingerprint(lineage_hash, name, _get_stage_source(stage))
        path = results.path(name)
        if not results.has(name):
            staging_path = f"{results.root}/attempts/{name}-{uuid.uuid4().hex}"
            stage(spark, documents, data_dir).write.parquet(staging_path)
            files.touch(
                spark,
                f"{staging_path}/{_success_marker_name(spark, staging_path, lineage_hash)}",
            )
            files.rename(spark, staging_path, path)
        if not files.exists(
            spark, f"{path}/{_success_marker_name(spark, path, lineage_hash)}"
        ):
            raise ChangedInputError(
                f"{path} is incomplete or came from other documents or stages; use a new folder"
            )
        documents = spark.read.parquet(path)
    return documents


def _success_marker_name(spark: SparkSession, path: str, lineage_hash: str) -> str:
    """Return the marker name, which hashes the file list since object store renames aren't atomic."""
    return f"_MADE_FROM.{fingerprint(lineage_hash, sorted(files.glob_names(spark, f'{path}/part-*')))}"


def _get_stage_source(stage: Callable) -> str | None:
    """Return the stage's source code, which includes its settings, or None if it is unavailable."""
    try:
        return inspect.getsource(stage)
    except (OSError, TypeError):
        return None
