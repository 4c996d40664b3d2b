"""Helpers for joining results to documents with arbitrary schemas and null or duplicate ids."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.operators.skew import skew_left_join
from voltfare.runtime import materialize

BROADCAST_ROWS = 250_000

# Bloom filter sizing: one 64-bit word per KEYS_PER_WORD keys, capped at FILTER_WORDS words.
FILTER_WORDS = 1 << 21
KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns, regardless of their names and types."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        hash_inputs += [
            column.isNull(),
            column if dtype == "binary" else column.cast("string"),
        ]
    return F.xxhash64(*hash_inputs)


def row_key(documents: DataFrame) -> Column:
    """Build a compact, non-null key that distinguishes documents unless all columns are equal.

    Operators work on keys and metrics only, which avoids storing or shuffling the texts.
    """
    return F.struct("doc_id", row_hash(documents).alias("hash")).alias("row_key")


def unique_column_name() -> str:
    """Generate a column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_name = unique_column_name()
    rows = rows.withColumn(temp_name, struct_col)
    fields = {
        name: F.col(temp_name)[name] for name in rows.schema[temp_name].dataType.names
    }
    return rows.withColumns(fields).drop(temp_name)


def broadcast_if_small(narrow_df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow table if its row count ``rows`` is small, else hint a sort-merge join."""
    return F.broadcast(narrow_df) if rows <= BROADCAST_ROWS else narrow_df.hint("merge")


def filter_by_row_keys(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep documents whose :func:`row_key` is (``semi``) or is not (``anti``) in ``keys_df``.

    A small set of distinct keys is broadcast directly. Otherwise, a Bloom filter of bounded size is
    broadcast and only possible matches are shuffled for an exact join. Heavily duplicated rows are
    salted to avoid skew.
    """
    keys = materialize(keys_df.select("row_key").distinct())
    if (num_keys := keys.count()) <= BROADCAST_ROWS:
        key_name = unique_column_name()
        return documents.join(
            F.broadcast(keys.toDF(key_name)), row_key(documents) == F.col(key_name), how
        )

    flagged = flag_candidate_rows(
        documents.select(F.struct("*").alias("row"), row_key(documents)), keys, num_keys
    )
    candidates = flagged.filter("is_suspect")
    marked_keys = keys.withColumn("is_listed", F.lit(True))
    key_lookup = (
        candidates.groupBy("row_key")
        .count()
        .join(marked_keys.hint("merge"), "row_key", "left")
    )
    joined = skew_left_join(candidates, key_lookup, ["row_key"], "count")
    if how == "semi":
        return joined.filter("is_listed").select("row.*")
    non_candidates = flagged.filter("NOT is_suspect").select("row.*")
    return non_candidates.union(joined.filter("is_listed IS NULL").select("row.*"))


def flag_candidate_rows(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Add ``is_suspect``, a Bloom filter test of each ``row_key`` against the ``count`` keys.

    There are no false negatives. The false positive rate is at most 2% until the filter reaches its
    maximum size, and rises beyond that.
    """
    num_words = min(1 << (count // KEYS_PER_WORD).bit_length(), FILTER_WORDS)
    bit_exprs = (
        f"shiftleft(1L, int((hash >> {58 - 6 * i}) & 63))" for i in range(_BITS_PER_KEY)
    )
    probe_columns = {
        "word": F.expr(f"hash & {num_words - 1}"),
        "mask": F.expr(" | ".join(bit_exprs)),
    }

    def add_probe_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("hash", F.xxhash64("row_key")).withColumns(probe_columns)

    bloom_filter = (
        add_probe_columns(keys).groupBy("word").agg(F.bit_or("mask").alias("bits"))
    )
    joined = add_probe_columns(rows).join(F.broadcast(bloom_filter), "word", "left")
    return joined.selectExpr(*rows.columns, "(bits & mask) <=> mask AS is_suspect")
