"""Parsers for wide CSV files from field loggers, given as one row per file with its ``content``.

Each file has its own district columns, so there is no common CSV schema. The first column is the
slot, regardless of its name, and the other headers are district IDs. Fields are not quoted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import optimization_barrier, alias_columns
from voltfare.functions.text import parse_decimal, parse_integer

# Matches any character except whitespace and the byte-order mark.
_NON_BLANK_PATTERN = r"[^\s\x{FEFF}]"


def _parse_header(files_df: DataFrame) -> DataFrame:
    """Parse the header into ``grid_ids`` and set ``reason`` if the whole file is rejected."""
    fields = F.split(F.substring_index("content", "\n", 1), ",")
    grid_ids = F.transform(F.slice(fields, 2, F.size(fields)), parse_integer)
    is_blank = ~F.coalesce(F.col("content").rlike(_NON_BLANK_PATTERN), F.lit(False))
    reason = F.when(is_blank, "empty_file").when(
        F.exists("grid_ids", F.isnull), "bad_header"
    )
    return files_df.withColumn("grid_ids", optimization_barrier(grid_ids)).withColumn(
        "reason", reason
    )


def _parse_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode valid files into data lines; ``timestamp_idx`` is null if the slot is unparseable."""
    lines = F.posexplode(F.split("content", r"\r?\n")).alias("place", "line")
    valid_files = _parse_header(files_df).filter(F.isnull("reason"))
    data_lines = valid_files.select("file_id", "measure", "grid_ids", lines).filter(
        "place > 0"
    )
    slot = parse_integer(F.substring_index("line", ",", 1))
    return data_lines.withColumns(
        {"line_no": F.col("place") + 1, "timestamp_idx": slot}
    )


def parse_readings(files_df: DataFrame) -> DataFrame:
    """Return one row per line and district column. Missing or non-numeric values are null."""
    valid_lines = _parse_data_lines(files_df).filter(F.isnotnull("timestamp_idx"))
    cells = valid_lines.withColumn("fields", F.split("line", ",")).select(
        "*", F.posexplode("grid_ids").alias("column", "grid_id")
    )
    column_no = F.col("column") + 1
    return cells.select(
        "file_id",
        "line_no",
        column_no.alias("column_no"),
        "measure",
        "timestamp_idx",
        "grid_id",
        parse_decimal(F.get("fields", column_no)).alias("value"),
    )


def find_rejects(files_df: DataFrame) -> DataFrame:
    """Return rejected files (with a null ``line_no``) and rejected non-blank lines."""
    bad_files = _parse_header(files_df).filter(F.isnotnull("reason"))
    bad_lines = _parse_data_lines(files_df).filter(
        F.isnull("timestamp_idx") & F.col("line").rlike(r"\S")
    )
    file_cols = alias_columns(
        line_no=F.lit(None).cast("int"), reason=F.col("reason"), text=F.col("content")
    )
    line_cols = alias_columns(
        line_no=F.col("line_no"), reason=F.lit("bad_slot"), text=F.col("line")
    )
    return bad_files.select("file_id", *file_cols).unionByName(
        bad_lines.select("file_id", *line_cols)
    )
