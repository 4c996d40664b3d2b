"""A minimal perfect hash of 16-byte digests (BBHash; Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into the next, smaller array. A key's slot is the number of set bits before its own, so
``n`` keys map to slots 0 to ``n - 1`` using about four bits per key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voltfare.llm.arrays import sizes_to_offsets, to_bytes_and_offsets, splitmix64

BITS_PER_KEY = 2

# Each level places about 60% of its keys, so only duplicates can remain after this many levels.
MAX_LEVELS = 64


class _Level(NamedTuple):
    """A bit array stored as 64-bit words, with the cumulative key count before each word."""

    words: np.ndarray
    before: np.ndarray


class PerfectHash:
    """Maps each digest in a set of distinct digests to a unique slot.

    Attributes:
        keys: The digest in each slot, used to verify every lookup.

    Raises:
        ValueError: If the digests contain duplicates.
    """

    def __init__(self, digests: pa.Array) -> None:
        self._levels: list[_Level] = []
        pending = digest_halves = _split_digests(digests)
        while len(pending):
            if len(self._levels) == MAX_LEVELS:
                raise ValueError("the digests are not distinct")
            num_bits = 64 * -(-BITS_PER_KEY * len(pending) // 64)
            positions = _bit_positions(pending, len(self._levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            words = np.packbits(has_single_key, bitorder="little").view("<u8")
            ranks = (
                len(digest_halves)
                - len(pending)
                + sizes_to_offsets(np.bitwise_count(words))
            )
            self._levels.append(_Level(words, ranks))
            pending = pending[~has_single_key[positions]]

        key_index_by_slot = np.zeros(len(digest_halves), np.int64)
        key_index_by_slot[self._probe(digest_halves)] = np.arange(len(digest_halves))
        self.keys = digests.take(key_index_by_slot)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, digests: pa.Array) -> np.ndarray:
        """Return the slot of each digest.

        Raises:
            KeyError: If a digest is not a key. Without this check it could get another key's slot.
        """
        digest_halves = _split_digests(digests)
        slots = self._probe(digest_halves)
        if (slots < 0).any() or (
            _split_digests(self.keys)[slots] != digest_halves
        ).any():
            raise KeyError("a digest is not in the table")
        return slots

    def _probe(self, digest_halves: np.ndarray) -> np.ndarray:
        slots = np.full(len(digest_halves), -1)
        pending = np.arange(len(digest_halves))
        for level, (words, ranks) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _bit_positions(digest_halves[pending], level, 64 * len(words)), 64
            )
            prefix_bits = words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots


def _split_digests(digests: pa.Array) -> np.ndarray:
    return to_bytes_and_offsets(digests)[0].view("<u8").reshape(len(digests), 2)


def _bit_positions(digest_halves: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = splitmix64(
        digest_halves[:, 0] ^ splitmix64(digest_halves[:, 1] + np.uint64(level))
    )
    return (hashes % np.uint64(num_bits)).astype(np.int64)
