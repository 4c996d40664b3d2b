"""Jobs that convert between Parquet tables and external CSV and JSON files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltfare.operators.matrices import add_timestamp_index
from voltfare.runtime import create_small_df
from voltfare.sources import csv_tables, files, raw_files, schemas
from voltfare.sources.folder import Folder

# The wide CSV matrices in a folder all cover a single region.
SHEET_ID = 1


def _read_calendar(spark: SparkSession, path: str) -> DataFrame:
    schema = schemas.TABLES["time_slots"]
    slots = csv_tables.read_csv(spark, path, schema, required=schemas.TIME_PARTS)
    if slots.filter("timestamp_idx IS NULL").isEmpty():
        return slots
    return add_timestamp_index(slots.drop("timestamp_idx")).select(*schema.names)


def _read_matrix_tables(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the header table and the four matrices, using the occupancy file's district IDs."""
    matrices = {
        m: raw_files.read_wide_matrix(spark, f"{folder}/{m}.csv")
        for m in schemas.MEASURES
    }
    grid_ids = raw_files.get_district_ids(matrices["occupancy"])
    headers = (
        {"grid_id": grid_id, "sheet_id": SHEET_ID, "cell_no": cell_no}
        for cell_no, grid_id in enumerate(grid_ids, start=1)
    )
    yield "matrix_headers", create_small_df(
        spark, headers, schemas.TABLES["matrix_headers"]
    )
    for measure, matrix in matrices.items():
        yield f"{measure}_matrix", raw_files.pack_cells(matrix, SHEET_ID, grid_ids)


def _tables(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame]]:
    file_names = files.glob_names(spark, f"{folder}/*")
    readers = {
        "districts.csv": ("districts", raw_files.read_districts),
        "time_slots.csv": ("time_slots", _read_calendar),
        "exports": ("session_exports", raw_files.read_export_folder),
        "loggers": ("matrix_files", raw_files.read_logger_folder),
        "runs": ("saved_runs", raw_files.read_run_folder),
    }
    for file_name, (table_name, reader) in readers.items():
        if file_name in file_names:
            yield table_name, reader(spark, f"{folder}/{file_name}")
    if "occupancy.csv" in file_names:
        yield from _read_matrix_tables(spark, folder)

    formats = [
        fmt for fmt in ("csv", "json", "parquet") if f"sessions.{fmt}" in file_names
    ]
    if len(formats) > 1:
        raise ValueError(
            f"{folder} has sessions in several formats: {', '.join(formats)}"
        )
    for fmt in formats:
        yield "charging_sessions", raw_files.read_sessions(
            spark, f"{folder}/sessions.{fmt}", fmt
        )


def import_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest source CSV and JSON files as raw tables and return each table's row count.

    ``data_dir`` may contain any of the following:

    - ``sessions.csv``, ``sessions.json`` or ``sessions.parquet``: the flat session export.
    - ``occupancy.csv``, ``price.csv``, ``duration.csv`` and ``volume.csv``: the wide matrices.
    - ``districts.csv`` and ``time_slots.csv``; if any slot index is missing, all slots are
      reindexed in time order.
    - ``exports/*.json``, ``loggers/<measure>/*.csv`` and ``runs/<run>/<stage>*.json``.
    """
    out = Folder(spark, out_dir)
    tables = dict(_tables(spark, data_dir))
    counts = (
        {"table": name, "rows": out.write(name, df).count()}
        for name, df in tables.items()
    )
    return create_small_df(spark, counts, "table string, rows bigint")


def export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every table in ``data_dir`` as ``<table>.csv`` and return each table's output path.

    Works on the output folder of any job. Nested columns are serialized as JSON strings.
    """
    source = Folder(spark, data_dir)
    out = Folder(spark, out_dir)

    def export_table(name: str) -> dict[str, str]:
        df = spark.read.parquet(source.path(name))
        json_columns = {
            c: F.to_json(c) for c, dtype in df.dtypes if dtype.endswith(">")
        }
        path = csv_tables.write_csv(df.withColumns(json_columns), out.root, name)
        return {"table": name, "path": path}

    return create_small_df(
        spark, map(export_table, source.names()), "table string, path string"
    )
