"""Text statistics for quality filtering, computed with built-in DataFrame functions only.

Words are delimited by ASCII whitespace. All statistics are computed per row, in at most
``O(n log n)`` time in the length of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltfare.functions.columns import alias_columns

REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".!?。！？।"
_NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"


def text_statistics(text: Column) -> Column:
    """Return a struct of bigint counts over the full text. All are 0 for a null or blank text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (number of code points in words).
    - ``n_letterless_words``, ``n_letters``, ``n_capitals`` and ``n_symbols`` (see :data:`SYMBOLS`).
    - ``n_sentences``: words that end with one of :data:`SENTENCE_TERMINATORS`.
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line).
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Strip the most common character classes once, so the other counts scan a much shorter string.
    remaining_chars = F.regexp_replace(text, r"[\s\p{Ll}\p{Lo}\p{M}]+", "")

    def compute_stats(parsed: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(parsed.rest, f"[^{char_class}]+", ""))

        word_chars = F.length(F.concat_ws("", parsed.words))
        stats = dict(
            n_words=F.size(parsed.words),
            n_distinct_words=F.size(F.array_distinct(parsed.words)),
            word_chars=word_chars,
            n_letterless_words=F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(_NON_ALPHA_WORD_PATTERN)
            ),
            n_letters=word_chars - F.length(parsed.rest) + count_chars(r"\p{L}"),
            n_capitals=count_chars(r"\p{Lu}"),
            n_symbols=count_chars(SYMBOLS),
            n_sentences=F.regexp_count(text, F.lit(rf"[{SENTENCE_TERMINATORS}](?!\S)")),
            n_lines=F.size(parsed.lines),
            n_dup_lines=F.size(parsed.lines) - F.size(F.array_distinct(parsed.lines)),
            n_repeat_words=_count_repeated_words(parsed.words),
        )
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    return _let(
        F.struct(*alias_columns(words=words, lines=lines, rest=remaining_chars)),
        compute_stats,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), body)[0]


def _filter_duplicates_by_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share their prefix with at least one other element."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, index: Column) -> Column:
            return get_prefix(value).isin(
                get_prefix(F.get(sorted_values, index - 1)),
                get_prefix(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, has_duplicate)

    return _let(F.sort_array(values), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, prefiltering by a 32-bit hash before comparing the words."""

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_position(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(position)), 32) + position

    def decode_ngram(key: Column) -> Column:
        position = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            *alias_columns(words=F.concat_ws(" ", *get_ngram(position)), place=position)
        )

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_position
    )
    candidates = F.transform(
        _filter_duplicates_by_prefix(keys, lambda key: F.shiftright(key, 32)),
        decode_ngram,
    )
    starts = _filter_duplicates_by_prefix(candidates, lambda ngram: ngram.words).place
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > REPEAT_WINDOW, count).otherwise(0)
