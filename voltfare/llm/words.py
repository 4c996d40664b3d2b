"""Split texts into words on ASCII whitespace and build sliding windows (n-grams) over them."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from voltfare.llm.arrays import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    splitmix64,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PHRASE_BATCH_SIZE = 1 << 14


class WordSpans:
    """The words in a batch of texts, represented as UTF-8 byte offsets.

    Attributes:
        data: Concatenated bytes of all texts.
        text_bounds: Offsets of the texts in ``data``.
        starts, ends: Offsets of each word in ``data``. Words are indexed across all texts.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = to_bytes_and_offsets(texts)
        self._inside = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.empty(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the ``sizes`` words from each start index, joined by single spaces."""
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        buffer = np.full(offsets[-1], SPACE, np.uint8)
        in_word = np.ones(len(buffer), bool)
        in_word[offsets[1:] - 1] = False
        buffer[in_word] = self.data[self._inside]
        joined = buffer.tobytes()
        starts = offsets[start_indices]
        ends = offsets[start_indices + sizes] - 1
        for i in range(0, len(starts), _PHRASE_BATCH_SIZE):
            batch = slice(i, i + _PHRASE_BATCH_SIZE)
            yield from [
                joined[a:b]
                for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
            ]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A fast hash of each word, based on its length and its first and last eight bytes.

        Equal words have equal hashes. Collisions are unlikely, but callers must allow for them.
        """
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] = splitmix64(
            hashes[long_words] ^ uint64_view[self.ends[long_words] - 8]
        )
        return hashes + lengths.astype(np.uint64)

    def window_hashes(self, start_indices: np.ndarray, size: int) -> np.ndarray:
        """Return a rolling hash per window, using prefix sums of position-weighted word hashes."""
        doubled_positions = np.arange(0, 2 * len(self), 2, dtype=np.uint64)
        sums = np.cumulative_sum(self.hashes, include_initial=True)
        weighted_sums = np.cumulative_sum(
            self.hashes * (doubled_positions + 1), include_initial=True
        )
        sums = sums[size:] - sums[:-size]
        weighted_sums = weighted_sums[size:] - weighted_sums[:-size]
        return splitmix64(
            (weighted_sums - sums * doubled_positions[: len(sums)])[start_indices]
        )
