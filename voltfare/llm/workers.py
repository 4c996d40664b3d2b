"""Helpers for running vectorized Python text functions in Spark tasks with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from voltfare.runtime import ship_library

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    ship_library(spark)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not hold it in later stages."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts of about ``target_bytes``, exceeding it by at most one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``function``, which maps an array of texts to one result per text, as an Arrow UDF.

    It receives about 1 MB of whole texts per call, with nulls replaced by empty strings.
    """
    prepare_workers(spark)

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_text_slices(texts)]
        )
        release_memory()
        return results

    return text_udf
