"""Jobs that ingest files from external systems and export tables to other tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltfare.models import revenue
from voltfare.operators.policy import greedy_tariffs
from voltfare.plans.network import Network
from voltfare.runtime import run_concurrently, repartition_small_scan
from voltfare.sources import (
    csv_tables,
    matrix_files,
    saved_runs,
    schemas,
    session_exports,
)
from voltfare.sources.folder import Folder


def _read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw file contents, repartitioning it for parallel parsing.

    The contents compress well, so the bottleneck is parsing rather than I/O.
    """
    df = Folder(spark, data_dir).read(name)
    return repartition_small_scan(df, df.columns[0])


def _write_result_and_quarantine(out: Folder, **tables: DataFrame) -> DataFrame:
    """Write the result and quarantine tables concurrently and return the first stored table."""
    write_tasks = (partial(out.write, name, df) for name, df in tables.items())
    return run_concurrently(out.spark, *write_tasks)[0]


def read_session_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten nested JSON session exports into the table ``exported_sessions``.

    A missing or malformed file yields no sessions and is quarantined in ``unreadable_exports``.
    """
    exports = _read_documents(spark, data_dir, "session_exports")
    return _write_result_and_quarantine(
        Folder(spark, out_dir),
        exported_sessions=session_exports.flatten(exports),
        unreadable_exports=session_exports.unreadable(exports),
    )


def read_matrix_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and unpivot the wide logger CSV files into the long-format table ``logger_readings``.

    Files with an invalid header and lines without a slot index are quarantined in
    ``rejected_logger_input``.
    """
    files = _read_documents(spark, data_dir, "matrix_files")
    return _write_result_and_quarantine(
        Folder(spark, out_dir),
        logger_readings=matrix_files.parse_readings(files),
        rejected_logger_input=matrix_files.find_rejects(files),
    )


def session_csv_handoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the processed sessions as ``sessions.csv`` and read them back with their schema.

    The round trip is lossless, except that empty strings are read back as null.
    """
    sessions = Network(spark, data_dir).session_table()
    path = csv_tables.write_csv(sessions, Folder(spark, out_dir).root, "sessions")
    return csv_tables.read_csv(
        spark, path, schemas.SESSIONS, required=revenue.SESSION_COLUMNS
    )


def restore_policy_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the Q-values, action counts and episode counter of every saved run.

    Writes them to ``saved_policies`` and quarantines unparseable states in ``unreadable_states``.
    A missing Q-value defaults to its prior and is marked as not restored.
    """
    runs = _read_documents(spark, data_dir, "saved_runs")
    return _write_result_and_quarantine(
        Folder(spark, out_dir),
        saved_policies=saved_runs.policies(runs),
        unreadable_states=saved_runs.unreadable(runs),
    )


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed tariff with the highest Q-value per saved run and utilization bin."""
    runs = _read_documents(spark, data_dir, "saved_runs")
    return greedy_tariffs(saved_runs.policies(runs), ["run_id"])


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model metrics and the highest-revenue hour of every saved run."""
    return saved_runs.model_scores(_read_documents(spark, data_dir, "saved_runs"))


def saved_episode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics of each episode history record in every saved run."""
    history = saved_runs.history(_read_documents(spark, data_dir, "saved_runs"))
    id_columns = ["run_id", "record_no", "episode", "evaluated_at"]
    return history.select(*id_columns, *schemas.HEADLINE_METRICS)
