"""Readers that load the files delivered by operators into the raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltfare.functions.text import parse_decimal, parse_integer
from voltfare.sources import schemas
from voltfare.sources.csv_tables import READ_OPTIONS
from voltfare.sources.folder import require_columns
from voltfare.sources.saved_runs import STATES
from voltfare.sources.session_exports import REQUEST_FIELDS, SESSION_FIELDS

# Source header to column name mappings for flat session exports and district lists.
SESSION_HEADERS = {
    **SESSION_FIELDS,
    **REQUEST_FIELDS,
    "_meta": "export_meta",
    "end": "export_end",
    "min_kWh": "min_kwh",
    "site": "export_site",
    "start": "export_start",
    "_items": "export_items",
    "_id": "record_id",
    "userInputs": "user_inputs",
    "paymentRequired": "payment_required",
    "modifiedAt": "modified_at",
    "clusterID": "cluster_id",
    "userID.1": "user_id_1",
}
DISTRICT_HEADERS = {"grid": "grid_id", "count": "charger_count", "CBD": "cbd"}


def _file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(None, F.lit("UTC"), modified_at)


def _read_flat(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    options = READ_OPTIONS if file_format == "csv" else {}
    return spark.read.format(file_format).options(**options).load(path)


def _conform_to_schema(
    df: DataFrame,
    schema: StructType,
    headers: Mapping[str, str],
    required_columns: Sequence[str],
) -> DataFrame:
    """Rename ``headers`` and cast to ``schema``, filling missing optional columns with null."""
    renamed_df = df.toDF(*(headers.get(name, name) for name in df.columns))
    require_columns(renamed_df, required_columns, "the file")

    def cast_column(name: str) -> Column:
        value = F.col(name) if name in renamed_df.columns else F.lit(None)
        return value.try_cast(schema[name].dataType).alias(name)

    return renamed_df.select(*map(cast_column, schema.names))


def read_sessions(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read a flat CSV, JSON Lines or Parquet session export as the ``charging_sessions`` table.

    Columns may use either the export's names or the table's. If the ``received_at`` column is
    missing, it defaults to the file's modification time.
    """
    df = _read_flat(spark, path, file_format)
    if "received_at" not in df.columns:
        df = df.withColumn("received_at", _file_modification_time())
    required_columns = [*schemas.SESSION_TIME_COLUMNS, "kwh_delivered"]
    return _conform_to_schema(
        df, schemas.RAW_SESSIONS, SESSION_HEADERS, required_columns
    )


def read_districts(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV list of districts as the ``districts`` table."""
    df = _read_flat(spark, path, "csv")
    return _conform_to_schema(
        df, schemas.DISTRICTS, DISTRICT_HEADERS, schemas.DISTRICTS.names
    )


def read_wide_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV matrix of any size as strings: a slot column, then one per district ID."""
    return spark.read.csv(path, header=True)


def get_district_ids(wide_df: DataFrame) -> list[int]:
    """Return the district IDs in the header of a wide matrix."""
    return [int(name) for name in wide_df.columns[1:]]


def pack_cells(wide_df: DataFrame, sheet_id: int, grid_ids: Sequence[int]) -> DataFrame:
    """Convert :func:`read_wide_matrix` output to matrix rows, with cells in ``grid_ids`` order."""
    columns_by_id = {int(name): f"`{name}`" for name in wide_df.columns[1:]}
    raw_cells = F.expr(
        f"array({', '.join(columns_by_id.get(grid_id, 'NULL') for grid_id in grid_ids)})"
    )
    return wide_df.select(
        F.lit(sheet_id).cast("bigint").alias("sheet_id"),
        parse_integer(wide_df[0]).alias("timestamp_idx"),
        F.transform(raw_cells, parse_decimal).alias("cells"),
        _file_modification_time().alias("received_at"),
    ).dropna(subset=["timestamp_idx"])


def unpivot_measure(wide_df: DataFrame, measure: str) -> DataFrame:
    """Unpivot a wide matrix to ``timestamp_idx``, ``grid_id`` and ``measure``, keeping nulls."""
    grid_columns = [str(grid_id) for grid_id in get_district_ids(wide_df)]
    long_df = wide_df.toDF("timestamp_idx", *grid_columns).unpivot(
        "timestamp_idx", grid_columns, "grid_id", measure
    )
    return long_df.select(
        F.col("timestamp_idx").cast("bigint"),
        F.col("grid_id").cast("bigint"),
        parse_decimal(F.col(measure).cast("string")).alias(measure),
    )


def _read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``text``, ``path`` and ``written_at`` of each file matching ``pattern``."""
    return spark.read.text(pattern, wholetext=True).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("path"),
        _file_modification_time().alias("written_at"),
    )


def _path_segment(position_from_end: int) -> Column:
    return F.element_at(F.split("path", "/"), -position_from_end)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nested exports ``<folder>/*.json`` as the ``session_exports`` table."""
    export_id = F.xxhash64(_path_segment(1)).alias("export_id")
    return _read_whole_files(spark, f"{folder}/*.json").select(
        export_id, F.col("text").alias("body")
    )


def read_logger_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logger files ``<folder>/<measure>/*.csv`` as the ``matrix_files`` table."""
    return _read_whole_files(spark, f"{folder}/*/*.csv").select(
        F.xxhash64(_path_segment(2), _path_segment(1)).alias("file_id"),
        _path_segment(2).alias("measure"),
        F.col("text").alias("content"),
    )


def read_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state files ``<folder>/<run>/<stage>*.json`` as the ``saved_runs`` table."""

    def aggregate_state(name: str) -> Column:
        is_stage_file = _path_segment(1).startswith(name.removesuffix("_state"))
        return F.max(F.when(is_stage_file, F.col("text"))).alias(name)

    run_id = F.xxhash64(_path_segment(2)).alias("run_id")
    files_by_run = _read_whole_files(spark, f"{folder}/*/*.json").groupBy(run_id)
    return files_by_run.agg(
        F.max("written_at").alias("saved_at"), *map(aggregate_state, STATES)
    )
