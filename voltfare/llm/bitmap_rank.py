"""Rank rows by id within each group, using bitmaps instead of a sort.

A group's ids are stored as a two-level compressed bitmap. A *word* has a bit for each of 64 ids.
A *container* spans 64 words, stores only the non-empty ones, and flags them in its ``summary``.
Its ``directory`` holds the number of ids before each stored word, so that

    rank(id) = container's offset + directory[i] + popcount(words[i] below the id's bit)

where ``i`` is the popcount of the summary below the id's word. Words are OR-aggregated map-side
before any shuffle, and a container covers at most 4,096 ids, so a large group is not a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns
from voltfare.operators.ordering import (
    PART,
    number_rows,
    add_running_sums,
    sort_into_partitions,
)
from voltfare.operators.skew import skew_left_join
from voltfare.runtime import materialize

_CONTAINER = ("group", "container")

# Null ids map to bit 0 of a sentinel word that sorts before the word of any non-null id.
_NULL_WORD = -(1 << 62)


def rank_rows(
    rows: DataFrame, group: str, id_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 0-based rank by ascending id within the group, and the group ``size``.

    Null group keys form their own group, and null ids sort first. A bitmap cannot distinguish
    duplicate ids, so words that contain them are flagged ``crowded``. The directory counts rows
    for those words, and only their rows go through a distributed sort on id and ``tiebreakers``.

    Args:
        rows: Input DataFrame. It is scanned several times, so it should be materialized.
        group: The column to group by.
        id_col: The integer column to rank by.
        tiebreakers: The columns that order rows with equal ids.
    """
    key = F.col(id_col).cast("bigint")
    word = F.coalesce(F.shiftright(key, 6), F.lit(_NULL_WORD))
    coordinates = alias_columns(
        group=F.struct(group),
        container=F.shiftright(word, 6),
        word=word.bitwiseAND(63).cast("int"),
        bit=F.coalesce(key.bitwiseAND(63), F.lit(0)).cast("int"),
    )
    keyed_df = rows.select(F.struct("*").alias("row"), *coordinates)
    index_df = materialize(_with_offsets(build_containers(keyed_df)))
    collisions_df = index_df.filter("crowded != 0")
    if collisions_df.isEmpty():
        ranked_df = _compute_rank(
            keyed_df.join(index_df.hint("merge"), list(_CONTAINER))
        )
    else:
        ranked_df = materialize(
            _compute_rank(skew_left_join(keyed_df, index_df, _CONTAINER, "rows"))
        )
        sort_cols = [F.col("row")[name] for name in (id_col, *tiebreakers)]
        ranked_df = ranked_df.filter("NOT is_crowded").unionByName(
            _break_ties(ranked_df, sort_cols)
        )
    position = F.col("word_start") + F.col("in_word")
    output_row = (
        F.col("row").withField("position", position).withField("size", F.col("size"))
    )
    return ranked_df.select(output_row.alias("row")).select("row.*")


def build_containers(keyed_df: DataFrame) -> DataFrame:
    """Aggregate rows with a ``group``, ``container``, ``word`` and ``bit`` into containers."""
    words_df = keyed_df.groupBy(*_CONTAINER, "word").agg(
        *alias_columns(bits=F.bit_or(_bit_mask("bit")), rows=F.count("*"))
    )
    aggregations = alias_columns(
        summary=F.bit_or(_bit_mask("word")),
        crowded=F.bit_or(
            F.when(F.col("rows") > F.bit_count("bits"), _bit_mask("word")).otherwise(0)
        ),
        stored=F.sort_array(F.collect_list(F.struct("word", "bits", "rows"))),
        rows=F.sum("rows"),
    )

    def append_prefix_sum(acc: Column, word: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + word.rows)

    directory = F.aggregate(
        "stored", F.lit([0]).cast("array<bigint>"), append_prefix_sum
    )
    derived_cols = {"words": F.col("stored.bits"), "directory": directory}
    return (
        words_df.groupBy(*_CONTAINER)
        .agg(*aggregations)
        .withColumns(derived_cols)
        .drop("stored")
    )


def _bit_mask(bit: str) -> Column:
    return F.expr(f"shiftleft(1L, {bit})")


def _popcount_below(bits: Column, bit: str) -> Column:
    return F.bit_count(bits.bitwiseAND(F.expr(f"~shiftleft(-1L, {bit})")))


def _with_offsets(containers_df: DataFrame) -> DataFrame:
    """Add each container's offset in its group (``rows_before``) and the group's ``rows_total``."""
    return add_running_sums(
        sort_into_partitions(containers_df, _CONTAINER),
        ["group"],
        PART,
        ["container"],
        ["rows"],
    )


def _compute_rank(joined_df: DataFrame) -> DataFrame:
    """Compute the rank components for rows already joined to their container."""
    word_index = _popcount_below(F.col("summary"), "word")
    rank_cols = alias_columns(
        word_start=F.col("rows_before") + F.get("directory", word_index),
        in_word=_popcount_below(F.get("words", word_index), "bit").cast("bigint"),
        is_crowded=F.col("crowded").bitwiseAND(_bit_mask("word")) != 0,
        size=F.col("rows_total"),
    )
    return joined_df.select("row", "group", *rank_cols)


def _break_ties(ranked_df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Return the rows of words with duplicate ids, with ``in_word`` counting rows, not bits."""
    word_keys = ["group", "word_start"]
    numbered_df = number_rows(
        ranked_df.filter("is_crowded"), "number", [*word_keys, *sort_cols]
    )
    word_stats_df = numbered_df.groupBy(*word_keys).agg(
        *alias_columns(first=F.min("number"), rows=F.count("*"))
    )
    joined_df = skew_left_join(numbered_df, word_stats_df, word_keys, "rows")
    return joined_df.withColumn("in_word", F.expr("number - first")).select(
        *ranked_df.columns
    )
