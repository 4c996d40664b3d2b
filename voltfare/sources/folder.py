"""A directory of named Parquet tables, used for the input and output of every job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltfare.runtime import new_scratch_path, create_small_df
from voltfare.sources import files, schemas


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class PartitionLayoutError(ValueError):
    """Raised when an existing table's partitioning differs from what the writing job expects."""


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise :class:`MissingColumnsError`, citing ``source_name``, unless ``df`` has all ``names``."""
    actual_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in actual_cols]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing_cols)}"
        )


class Folder:
    """Tables stored as ``<root>/<name>.parquet``.

    Writes only affect the named table, never the root directory or its other contents.
    ``root`` defaults to a new scratch directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}.parquet"

    def names(self) -> list[str]:
        """Return the sorted names of the tables in the directory."""
        basenames = files.glob_names(self.spark, self.path("*"))
        return sorted(name.removesuffix(".parquet") for name in basenames)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the table has the ``_SUCCESS`` marker of a completed :meth:`write`."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def require_layout(self, name: str, *partition_columns: str) -> None:
        """Raise :class:`PartitionLayoutError` if the table has different partition columns.

        With two layouts in a directory, Spark would read one and silently skip the other's rows.
        """
        path = self.path(name)
        for column in (*partition_columns, ""):
            for entry in files.glob_names(self.spark, f"{path}/[^_.]*", limit=1):
                if entry.rpartition("=")[0] != column:
                    raise PartitionLayoutError(
                        f"{self.path(name)} is not partitioned by {', '.join(partition_columns)}: "
                        "another job or setting wrote it, so use a new output folder"
                    )
                path = f"{path}/{entry}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with its declared schema, failing if a declared column is missing.

        By default, Spark would fill a missing column with nulls.
        """
        schema = schema or schemas.TABLES[name]
        require_columns(
            self.spark.read.parquet(self.path(name)), schema.names, self.path(name)
        )
        return self._scan(name, schema)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read an incrementally built table, or return an empty DataFrame if it does not exist."""
        return (
            self._scan(name, schema)
            if self.has(name)
            else create_small_df(self.spark, [], schema)
        )

    def read_partitions(
        self, name: str, schema: StructType, partitions: Iterable[str]
    ) -> DataFrame:
        """Read the given partitions, such as ``day=2025-03-24``, without listing the others.

        Missing partitions are treated as empty. ``schema`` excludes the partition columns.
        """
        if not (
            paths := files.find_existing_paths(self.spark, self.path(name), partitions)
        ):
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read_stream(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as a stream of the files appended to it."""
        return self.spark.readStream.schema(schema or schemas.TABLES[name]).parquet(
            self.path(name)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self._scan(name, df.schema)

    def append(self, name: str, df: DataFrame, *partition_columns: str) -> None:
        """Append rows to a table, creating it if needed."""
        df.write.mode("append").partitionBy(*partition_columns).parquet(self.path(name))

    def append_new(
        self, name: str, df: DataFrame, key_cols: Iterable[str]
    ) -> DataFrame:
        """Idempotently append rows whose key is not yet stored, and return the full table."""
        existing_df = self.read_or_empty(name, df.schema)
        self.append(
            name,
            df.join(
                existing_df,
                [df[c].eqNullSafe(existing_df[c]) for c in key_cols],
                "anti",
            ),
        )
        return self._scan(name, df.schema)

    def has_partition(self, name: str, column: str, value: object) -> bool:
        """Return whether :meth:`write_partition` completed for this partition."""
        return files.exists(self.spark, f"{self.path(name)}/{column}={value}/_SUCCESS")

    def write_partition(
        self,
        name: str,
        df: DataFrame,
        column: str,
        value: object,
        *subpartition_columns: str,
    ) -> DataFrame:
        """Create or overwrite the partition ``column=value`` and read it back."""
        path = f"{self.path(name)}/{column}={value}"
        df.write.mode("overwrite").partitionBy(*subpartition_columns).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_partitions(
        self, name: str, df: DataFrame, *partition_columns: str
    ) -> None:
        """Write ``df`` with dynamic partition overwrite, leaving other partitions unchanged."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns).parquet(self.path(name))

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, for compression and column pruning."""
    return Folder(df.sparkSession).write("rows", df)
