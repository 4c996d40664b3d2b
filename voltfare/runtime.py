"""Helpers for running on a cluster: shared scratch space, size checks and concurrent actions."""

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 10 << 20
SMALLEST_FILE_SPLIT_BYTES = 4 << 20
SMALLEST_TASK_BYTES = 512 << 10
CONCURRENT_ACTIONS = 8
PACKAGE = Path(__file__).resolve().parent

# Number of rows that one task can sort in memory, even with the panel at its widest.
TASK_ROWS = 400_000

_ship_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="voltfare-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/voltfare-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors for tasks that run its Python code.

    The archive is staged under the ``SparkFiles`` root; executors fetch it through Spark.
    """
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{PACKAGE.name}.zip"
    )
    with _ship_lock:
        if PACKAGE.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
                for path in PACKAGE.rglob("*.py"):
                    zip_file.write(path, path.relative_to(PACKAGE.parent))
            spark.sparkContext.addPyFile(str(archive_path))


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast, assuming it is no larger than its source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(map(int, sizes)) <= BROADCAST_BYTES


def fingerprint(*parts: object) -> str:
    """Return a short, deterministic hash of the given settings and values."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def checksum(df: DataFrame) -> str:
    """Return an order-independent :func:`fingerprint` of the rows."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38)")
    return fingerprint(df.columns, *df.agg(F.count("*"), F.sum(row_hash)).first())


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across more cores if its files are too small to yield enough splits.

    Useful before steps that multiply rows. Larger inputs are returned without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(size_bytes // SMALLEST_TASK_BYTES, num_cores)
    num_splits = size_bytes // SMALLEST_FILE_SPLIT_BYTES + 1
    return df.repartition(num_tasks, *keys) if num_tasks >= 2 * num_splits else df


def repartition_for_rows(
    df: DataFrame, rows: int, *keys: str, in_order: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into enough tasks for an expected output row count of ``rows``.

    Spark sizes tasks by compressed input bytes, so it cannot account for a later step that
    multiplies rows. ``in_order`` selects range partitioning instead of hash partitioning.
    """
    repartition = df.repartitionByRange if in_order else df.repartition
    if rows <= TASK_ROWS:
        return repartition(*keys)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition(max(ceil(rows / TASK_ROWS), num_cores), *keys)


def chunks_per_task(rows_per_chunk: int) -> int:
    """Return how many chunks of ``rows_per_chunk`` rows one task can sort (at least one)."""
    return max(TASK_ROWS // max(rows_per_chunk, 1), 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
