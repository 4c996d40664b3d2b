"""Compute exact per-document token counts without fully tokenizing each document.

    tokens(document) = sum of frequency(document, pre-token) * pieces(pre-token)

Each distinct pre-token in the corpus is tokenized once to build the piece table. The most frequent
entries, up to a size limit, are broadcast and joined map-side with the per-document frequencies.
This removes the hot keys and most of the rows from the shuffle join, which matches the remaining
pre-tokens against the full table. Document text is never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.llm.arrays import parent_indices
from voltfare.llm.pre_tokens import PreTokenizer, decode_strings, pre_tokenizer
from voltfare.llm.tokens import resolve_tokenizer_path
from voltfare.llm.workers import (
    BATCH_BYTES,
    prepare_workers,
    release_memory,
    iter_text_slices,
)
from voltfare.sources.folder import materialize_to_scratch

DEFAULT_TOKENIZER_FILE = "piece_bpe_32k.model"
MAX_COMMON_BYTES = 4 << 20

# Overhead of a broadcast entry in addition to its text: an offset and a count.
_ENTRY_BYTES = 8

_TERMS_SCHEMA = (
    "n_bytes long, common_tokens long, rare array<binary>, frequency array<long>"
)


def build_piece_table(
    documents: DataFrame, tokenizer_path: str = DEFAULT_TOKENIZER_FILE
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and ``n_pieces``.

    Pre-tokens are the UTF-8 bytes of the text after tokenizer normalization.
    """
    prepare_workers(documents.sparkSession)
    load_tokenizer = _make_tokenizer_loader(tokenizer_path)

    @F.arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            load_tokenizer().count_pieces(decode_strings(pre_tokens)), pa.int32()
        )

    texts_df = documents.select("text")
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_pre_tokens, load=load_tokenizer),
        "pre_token binary, occurrences long",
    )
    counts_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return counts_df.withColumn("n_pieces", count_pieces("pre_token"))


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str = DEFAULT_TOKENIZER_FILE,
    max_broadcast_bytes: int = MAX_COMMON_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count the tokens in each text, matching the output of the tokenizer's own library.

    No BOS, EOS or padding tokens are added, and nothing is truncated. Special token strings in a
    text follow the library's default handling. A null or empty text has zero bytes and zero tokens.
    Each input row produces one output row, including duplicate rows and rows with a null ID, and
    identical texts get identical counts. Other columns are ignored. Empty input returns no rows.

    Args:
        documents: DataFrame with the ``keys`` columns and ``text``. It is scanned twice and must
            not change between scans.
        tokenizer_path: Path to a ``sentencepiece`` ``.model`` or ``tokenizers`` ``.json`` file.
            Relative paths are resolved against ``$TOKENIZER_DIR``.
        max_broadcast_bytes: Size limit for the broadcast part of the piece table. It does not
            affect the counts.
        keys: Columns to pass through, so the counts can be aggregated by them without a join.

    Returns:
        The ``keys`` columns, ``n_bytes`` (UTF-8 length of the text) and ``n_tokens``.
    """
    pieces_df = materialize_to_scratch(build_piece_table(documents, tokenizer_path))
    common_broadcast = documents.sparkSession.sparkContext.broadcast(
        _select_common_pre_tokens(pieces_df, max_broadcast_bytes)
    )
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts_df = documents.select(*keys, "text").toDF(*key_aliases, "text")
    key_schema = "".join(
        f"{name} {data_type}, " for name, data_type in texts_df.drop("text").dtypes
    )
    count_terms = partial(
        _count_document_terms,
        load=_make_tokenizer_loader(tokenizer_path),
        common=common_broadcast,
    )
    terms_df = texts_df.mapInArrow(count_terms, key_schema + _TERMS_SCHEMA)
    terms_df = materialize_to_scratch(
        terms_df.withColumn("row", F.monotonically_increasing_id())
    )

    exploded_terms = F.inline(F.arrays_zip("rare", "frequency")).alias(
        "pre_token", "frequency"
    )
    joined_df = terms_df.select("row", exploded_terms).join(
        pieces_df.hint("merge"), "pre_token"
    )
    rare_counts_df = joined_df.groupBy("row").agg(
        F.expr("sum(frequency * n_pieces) AS rare_tokens")
    )
    counts_df = terms_df.join(rare_counts_df.hint("merge"), "row", "left").selectExpr(
        *key_aliases, "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )
    return counts_df.toDF(*keys, "n_bytes", "n_tokens")


def _make_tokenizer_loader(tokenizer_path: str) -> Callable[[], PreTokenizer]:
    """Return a loader that embeds the file's contents, so only the driver needs the file."""
    path = resolve_tokenizer_path(tokenizer_path)
    return partial(pre_tokenizer, path.suffix, path.read_bytes())


def _select_common_pre_tokens(pieces_df: DataFrame, byte_budget: int) -> pa.Table:
    """Collect the most frequent pre-tokens, taking whole frequency buckets while they fit."""
    bucketed_df = pieces_df.withColumn("class", F.floor(4 * F.log2("occurrences")))
    bucket_sizes_df = bucketed_df.groupBy("class").agg(
        F.sum(F.length("pre_token") + _ENTRY_BYTES)
    )
    selected_buckets = []
    for bucket, size in sorted(bucket_sizes_df.collect(), reverse=True):
        if (byte_budget := byte_budget - size) >= 0:
            selected_buckets.append(bucket)
    return (
        bucketed_df.filter(F.col("class").isin(selected_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of whole rows with bounded text size, regardless of the session's batch size."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], BATCH_BYTES // 2)
        )
        release_memory()


def _dictionary_encode_pre_tokens(
    texts: pa.Array, tokenizer: PreTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's dictionary index and per-text offsets."""
    pre_tokens, offsets = tokenizer.split(texts.fill_null(""))
    encoded = pre_tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], load: Callable[[], PreTokenizer]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        dictionary, codes, _ = _dictionary_encode_pre_tokens(block["text"], load())
        yield pa.record_batch(
            {"pre_token": dictionary, "occurrences": np.bincount(codes)}
        )


def _count_document_terms(
    batches: Iterator[pa.RecordBatch],
    load: Callable[[], PreTokenizer],
    common: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token total for common pre-tokens and its frequencies for rare ones."""
    for block in _blocks(batches):
        dictionary, codes, offsets = _dictionary_encode_pre_tokens(
            block["text"], load()
        )
        packed_keys, frequencies = np.unique(
            parent_indices(np.diff(offsets)) << 32 | codes, return_counts=True
        )
        doc_indices = packed_keys >> 32
        term_codes = packed_keys & 0xFFFFFFFF
        lookup_indices = pc.index_in(dictionary, common.value["pre_token"])
        piece_counts = (
            common.value["n_pieces"]
            .take(lookup_indices)
            .fill_null(-1)
            .to_numpy()[term_codes]
        )

        is_rare = piece_counts < 0
        common_tokens = np.bincount(
            doc_indices, np.where(is_rare, 0, frequencies * piece_counts), len(block)
        )
        rare_offsets = np.searchsorted(doc_indices[is_rare], np.arange(len(block) + 1))
        yield pa.record_batch(
            {
                **{name: block[name] for name in block.schema.names if name != "text"},
                "n_bytes": pc.binary_length(block["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "common_tokens": common_tokens.astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, dictionary.take(term_codes[is_rare])
                ),
                "frequency": pa.ListArray.from_arrays(
                    rare_offsets, frequencies[is_rare]
                ),
            }
        )
