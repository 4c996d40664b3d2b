"""Pack documents into training sequences without splitting any that fit (Ding et al., 2024).

Bin packing is planned once for the whole corpus from the histogram of piece lengths, whose row
count is bounded by the sequence length. Spark then numbers the pieces of each length and joins them
to the plan to find their placements.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltfare.llm.arrays import binary_array, sizes_to_offsets, concat_ranges
from voltfare.llm.bin_packing import BinGroup, plan_bins
from voltfare.llm.rows import row_hash, unique_column_name
from voltfare.llm.tokens import TOKEN, library_encoder, read_tokenizer
from voltfare.llm.workers import make_text_udf
from voltfare.operators.ordering import number_rows
from voltfare.runtime import materialize, create_small_df

HASHED_PLACES = 250_000

_PLACES = "length long, first long, pieces long, repeats long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class SequenceConfig:
    """Settings for converting documents into training sequences.

    Attributes:
        tokenizer_path: A ``tokenizers`` file. Relative paths resolve against ``$TOKENIZER_DIR``.
        length: Maximum number of tokens per sequence.
        end_id: End-of-document token id appended to each document.
    """

    tokenizer_path: str = "word_bpe_49k.json"
    length: int = 4096
    end_id: int = 1


def tokenize_and_chunk(
    documents: DataFrame, config: SequenceConfig = SequenceConfig()
) -> DataFrame:
    """Tokenize each text in full and split it into sequence-length pieces plus a remainder.

    A null or empty text yields only the end-of-document token. Every row is processed, including
    duplicates and rows with a null id. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
        ``token_ids``, encoded as little-endian unsigned 32-bit integers.
    """
    tokenizer_definition = read_tokenizer(config.tokenizer_path)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = library_encoder(tokenizer_definition).encode_documents(
            texts, config.end_id
        )
        piece_counts = -(-np.diff(offsets) // config.length)
        starts = np.repeat(offsets[:-1], piece_counts) + config.length * concat_ranges(
            0, piece_counts
        )
        encoded_pieces = binary_array(token_ids, np.append(starts, len(token_ids)))
        return pa.ListArray.from_arrays(sizes_to_offsets(piece_counts), encoded_pieces)

    pieces = make_text_udf(documents.sparkSession, tokenize_batch, "array<binary>")(
        "text"
    )
    exploded_df = documents.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "token_ids")
    )
    return exploded_df.selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {config.length} AS start",
        f"length(token_ids) DIV {TOKEN.itemsize} AS length",
        "token_ids",
    )


def pack(pieces: DataFrame, capacity: int = SequenceConfig.length) -> DataFrame:
    """Assign each row a contiguous, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Rows of equal ``length`` are ordered by a content hash, so the result does not depend on
    partitioning. Duplicate rows are placed separately. All columns are passed through, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input yields empty output.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    row_id_col = unique_column_name()
    pieces = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    lengths_df = materialized_df.select(
        row_id_col, "length", row_hash(pieces).alias("draw")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan is small: at most three bin groups per length, each with a few distinct lengths.
    plan_df = create_small_df(
        pieces.sparkSession, _iter_placements(plan_bins(histogram, capacity)), _PLACES
    )
    numbered_df = number_rows(lengths_df, "number", ["draw"], by=["length"])
    numbered_df = numbered_df.join(F.broadcast(plan_df), "length")
    placements_df = numbered_df.filter(
        "number >= first AND number < first + pieces"
    ).selectExpr(
        row_id_col,
        "first_sequence + (number - first) DIV repeats AS sequence_id",
        "first_offset + (number - first) % repeats * length AS offset",
    )
    # A shuffle hash join avoids sorting the tokens but cannot spill, so it needs few rows per task.
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = sum(histogram.values()) <= num_partitions * HASHED_PLACES
    return materialized_df.join(
        placements_df.hint("shuffle_hash" if use_hash_join else "merge"), row_id_col
    ).drop(row_id_col)


def _iter_placements(plan: list[BinGroup]) -> Iterator[dict[str, int]]:
    """Yield placement ranges, keyed by piece length and one-based row number within that length."""
    assigned_counts, sequence_id = Counter(), 0
    for num_bins, contents in plan:
        offset = 0
        for length, repeats in contents:
            yield dict(
                length=length,
                first=assigned_counts[length] + 1,
                pieces=num_bins * repeats,
                repeats=repeats,
                first_sequence=sequence_id,
                first_offset=offset,
            )
            assigned_counts[length] += num_bins * repeats
            offset += length * repeats
        sequence_id += num_bins
