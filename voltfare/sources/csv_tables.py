"""CSV reader and writer for exchanging tables with other tools."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltfare.sources.folder import require_columns

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Create or overwrite ``<folder>/<name>.csv`` as part files with headers; return its path."""
    path = f"{folder}/{name}.csv"
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read CSV files with a header row and conform them to ``schema``.

    Columns are matched by name. ``required`` columns (all by default) must be in the header. Other
    missing columns and empty strings are read as null. A value of the wrong type fails the read.
    """
    header_df = spark.read.options(**READ_OPTIONS).csv(path)
    require_columns(header_df, schema.names if required is None else required, path)
    file_fields = [
        schema[f.name] if f.name in schema.names else f for f in header_df.schema
    ]
    df = spark.read.options(**READ_OPTIONS).schema(StructType(file_fields)).csv(path)
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in header_df.columns
    }
    return df.withColumns(missing_cols).select(*(f"`{name}`" for name in schema.names))
