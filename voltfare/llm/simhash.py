"""Near-duplicate detection using SimHash (Charikar, 2002) and a trie-based self-join."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.llm.arrays import parent_indices, concat_ranges
from voltfare.llm.components import EDGES_PER_TASK, smallest_reachable
from voltfare.llm.rows import filter_by_row_keys, row_key, unique_column_name
from voltfare.llm.trie_join import SUBTRIE_KEYS, find_spanning_edges
from voltfare.llm.words import WordSpans
from voltfare.llm.workers import make_text_udf
from voltfare.operators.skew import skew_left_join
from voltfare.runtime import materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance (inclusive) between matching fingerprints.
        seed: Seed for the XXH64 shingle hash.
        subtrie_keys, task_links: Per-task size limits. They do not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    subtrie_keys: int = SUBTRIE_KEYS
    task_links: int = EDGES_PER_TASK


def compute_fingerprints(texts: pa.Array, settings: SimHashConfig) -> pa.Array:
    """Return each text's int64 SimHash: the bits set in more than half of its shingle hashes."""
    words = WordSpans(pc.ascii_lower(texts))
    shingle_size = settings.shingle_words
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_indices = parent_indices(shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        shingle_starts, np.minimum(words.counts, shingle_size)[text_indices]
    )
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed))
    hashes = np.fromiter(digests, "<u8", len(text_indices))
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each document a fingerprint and a connected component of near duplicates.

    ASCII letters are lowercased, and shingles cover the full text, including repeated shingles. A
    text shorter than the shingle size is a single shingle. A null or blank text has fingerprint 0
    and is matched like any other. Each input row produces one output row, including duplicate rows
    and rows with a null ID. Null IDs sort last, so a component's ID is null only if all its
    document IDs are null. Other columns do not affect the components.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        settings: Shingle size and Hamming distance threshold.

    Returns:
        ``doc_id``, ``row_key``, ``fingerprint`` (bigint), ``component_id`` (the component's minimum
        ID), ``component_size`` and ``is_representative`` (true for one distinct row per component).
    """
    simhash_udf = make_text_udf(
        documents.sparkSession, lambda t: compute_fingerprints(t, settings), "long"
    )
    fingerprints_df = materialize(
        documents.select(row_key(documents), simhash_udf("text").alias("fingerprint"))
    )

    # Deduplicate by fingerprint so that only distinct fingerprints enter the trie.
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        *alias_columns(first=F.min(sort_key), rows=F.count("*"))
    )
    distinct_df = materialize(distinct_df)
    edges_df = find_spanning_edges(
        distinct_df, settings.max_distance, settings.subtrie_keys
    )
    roots_df = smallest_reachable(edges_df, settings.task_links).toDF(
        "fingerprint", "root"
    )
    with_root_df = distinct_df.join(roots_df.hint("merge"), "fingerprint", "left")
    with_root_df = with_root_df.withColumn("root", F.coalesce("root", "fingerprint"))

    agg_exprs = alias_columns(
        first=F.min("first"), component_size=F.sum("rows"), members=F.count("*")
    )
    components_df = with_root_df.groupBy("root").agg(*agg_exprs)
    labels_df = skew_left_join(
        with_root_df.drop("first"), components_df, ["root"], "members"
    )
    return skew_left_join(
        fingerprints_df, labels_df, ["fingerprint"], "rows"
    ).selectExpr(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        "first.row_key.doc_id AS component_id",
        "component_size",
        "row_key = first.row_key AS is_representative",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`near_duplicate_groups`.

    The row with the smallest ID is kept. If it has exact duplicates, only one copy is kept.
    """
    grouped_df = near_duplicate_groups(documents, settings).filter("component_size > 1")
    duplicate_keys_df = grouped_df.groupBy("row_key", "is_representative").count()
    duplicate_keys_df = materialize(
        duplicate_keys_df.filter("NOT is_representative OR count > 1")
    )
    deduplicated_df = filter_by_row_keys(documents, duplicate_keys_df, "anti")

    duplicated_representatives_df = duplicate_keys_df.filter("is_representative")
    if duplicated_representatives_df.isEmpty():
        return deduplicated_df
    key_col = unique_column_name()
    copies_df = filter_by_row_keys(
        documents, duplicated_representatives_df, "semi"
    ).withColumn(key_col, row_key(documents))
    return deduplicated_df.union(copies_df.dropDuplicates([key_col]).drop(key_col))
