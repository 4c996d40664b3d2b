"""Split texts into passages and encode each as a fixed-length feature vector."""

import numpy as np
import pyarrow as pa

from voltfare.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from voltfare.llm.words import WordSpans

PASSAGE_WORDS = 64
NUM_WORD_LENGTHS = 12
NUM_WORD_BUCKETS = 64

# Bytes grouped by character class. Unlisted bytes, such as symbols, form one additional class.
BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b".!?",
    b",;:'\"()-",
)
_NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 1
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(n for n, byte_class in enumerate(BYTE_CLASSES, 1) if byte in byte_class)
        for byte in range(256)
    ],
    np.uint8,
)
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + NUM_WORD_LENGTHS + NUM_WORD_BUCKETS + 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return :data:`NUM_FEATURES` values in [0, 1] per passage, and each text's passage offsets.

    Each text is split evenly into the fewest passages of at most :data:`PASSAGE_WORDS` words that
    cover it; a text without words yields one passage. Features are the square roots of: relative
    frequencies of byte-class bigrams, word lengths and hashed words; the fraction of distinct
    words; the fraction of words that start a word trigram repeated in the text; and the passage
    length relative to the maximum.
    """
    words = WordSpans(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = parent_indices(passage_counts)
    first_words = (
        words.bounds[text_ids]
        + concat_ranges(0, passage_counts)
        * words.counts[text_ids]
        // passage_counts[text_ids]
    )
    word_counts = np.diff(first_words, append=len(words))
    passage_ids = parent_indices(word_counts)

    def compute_frequencies(
        row_indices: np.ndarray,
        values: np.ndarray | int,
        num_bins: int,
        totals: np.ndarray,
    ) -> np.ndarray:
        histogram = np.bincount(
            row_indices * num_bins + values, minlength=len(word_counts) * num_bins
        )
        return histogram.reshape(-1, num_bins) / np.maximum(totals, 1)[:, None]

    first_bytes = np.append(words.starts, 0)[first_words]
    first_bytes[offsets[:-1]] = words.text_bounds[:-1]
    byte_counts = np.diff(first_bytes, append=len(words.data))
    classes = _BYTE_CLASS_LOOKUP.take(words.data)
    prev_classes = np.append(np.uint8(0), classes)
    prev_classes[words.text_bounds] = _BYTE_CLASS_LOOKUP[ord("\n")]

    length_bins = np.minimum(words.ends - words.starts, NUM_WORD_LENGTHS) - 1
    passage_word_keys = passage_ids << 32 | (words.hashes >> 32).view(np.int64)
    distinct_keys, _ = np.unique(passage_word_keys, return_counts=True)
    features = [
        compute_frequencies(
            parent_indices(byte_counts),
            prev_classes[:-1] * _NUM_BYTE_CLASSES + classes,
            _NUM_BYTE_CLASSES**2,
            byte_counts,
        ),
        compute_frequencies(passage_ids, length_bins, NUM_WORD_LENGTHS, word_counts),
        compute_frequencies(
            passage_ids,
            (words.hashes % NUM_WORD_BUCKETS).view(np.int64),
            NUM_WORD_BUCKETS,
            word_counts,
        ),
        compute_frequencies(distinct_keys >> 32, 0, 1, word_counts),
        compute_frequencies(
            passage_ids[_find_repeated_phrases(words)], 0, 1, word_counts
        ),
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), offsets


def _find_repeated_phrases(words: WordSpans) -> np.ndarray:
    """Return the start index of each word trigram that occurs more than once in its text."""
    starts = words.windows(3)
    keys = words.window_hashes(starts, 3) ^ splitmix64(
        parent_indices(words.counts)[starts].view(np.uint64)
    )
    order = np.argsort(keys)
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.diff(keys[order]) == 0
    return starts[order[equals_previous[1:] | equals_previous[:-1]]]
