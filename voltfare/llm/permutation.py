"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Sequence

import numpy as np

from voltfare.llm.arrays import splitmix64

ROUNDS = 8


class FeistelPermutation:
    """A Feistel network with cycle-walking (Black and Rogaway, 2002).

    The network permutes the integers below the next power of four. It is reapplied to any
    out-of-range result until that is in range, which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = ((size - 1).bit_length() + 1) // 2
        digest = hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest()
        self._round_keys = np.frombuffer(digest, "<u8")

    def forward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._round_keys)

    def backward(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._round_keys[::-1])

    def _walk(
        self, indices: Sequence[int] | np.ndarray, round_keys: np.ndarray
    ) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in range({self.size})")
        half_mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & half_mask)
            values[pending] = (right << self._half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
