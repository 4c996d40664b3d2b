"""Per-group SHA-256 digests of ids, for comparing arbitrarily large groups across runs."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.llm.workers import prepare_workers

EMPTY_DIGEST = sha256().hexdigest()

# Ids that differ only in this many low-order bits are serialized into the same chunk.
ID_RANGE_BITS = 12
_GROUPS_PER_BATCH = 10_000


def compute_id_digests(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Compute the ``sha256`` of the distinct ids for each value of the binary ``key_col``.

    Ids are hashed as comma-separated decimals in ascending order. SHA-256 is sequential, so id
    ranges are first serialized in parallel, and each group's chunks are then streamed through the
    hash in order without loading the whole group into memory. Null ids are dropped, and keys with
    only null ids produce no row.
    """
    prepare_workers(df.sparkSession)
    joined_ids = F.array_join(
        F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
    )
    grouped = df.dropna(subset=id_col).groupBy(
        key_col, F.shiftright(id_col, ID_RANGE_BITS)
    )
    chunks = grouped.agg(joined_ids).toDF("key", "range", "piece")
    sorted_chunks = chunks.repartition("key").sortWithinPartitions("key", "range")
    return sorted_chunks.mapInArrow(_hash_groups, "key binary, sha256 string").toDF(
        key_col, "sha256"
    )


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = sha256(next(chunks)[1].encode())
        for _, chunk in chunks:
            hasher.update(f",{chunk}".encode())
        return hasher.hexdigest()

    columns = (
        (batch["key"].to_pylist(), batch["piece"].to_pylist()) for batch in batches
    )
    rows = (row for keys, chunks in columns for row in zip(keys, chunks))
    digests = (
        (key, hash_chunks(chunks)) for key, chunks in groupby(rows, itemgetter(0))
    )
    for digest_batch in batched(digests, _GROUPS_PER_BATCH):
        yield pa.record_batch(list(zip(*digest_batch)), ["key", "sha256"])
