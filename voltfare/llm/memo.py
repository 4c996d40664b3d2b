"""A bounded cache of byte strings with vectorized lookups.

A Python dict uses about 200 bytes per word and its token ids. This cache stores them contiguously
in one buffer and finds them by linear probing, for an overhead of 16 bytes per entry.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltfare.llm.arrays import to_bytes_and_offsets

_EMPTY_SLOT = -1


class BoundedCache:
    """Cache of up to ``max_entries`` key-value pairs, averaging up to ``entry_bytes`` per pair.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to arrive
    early. Keys are compared in full, so a lookup may miss but never returns another key's value.
    """

    def __init__(self, max_entries: int, entry_bytes: int = 40) -> None:
        self._capacity, self._size = max_entries, 0
        self._slots = np.full(2 * max_entries, _EMPTY_SLOT, np.int32)
        self._bounds = np.zeros(2 * max_entries + 1, np.int32)
        self._data = np.empty(max_entries * entry_bytes, np.uint8)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: pa.Array) -> pa.Array:
        """Return the cached value for each key, or null on a cache miss."""
        entries = self._slots[self._probe(keys)]
        return self._strings().take(
            pa.array(2 * entries + 1, mask=entries == _EMPTY_SLOT)
        )

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        """Insert as many of the key-value pairs as fit."""
        interleaved_indices = np.arange(2 * len(keys)).reshape(2, len(keys)).T.ravel()
        data, offsets = to_bytes_and_offsets(
            pa.concat_arrays([keys, values]).take(interleaved_indices)
        )
        if self._room_for(offsets) < len(keys):
            self._size = self._size * 3 // 4
            self._slots[self._slots >= self._size] = _EMPTY_SLOT
        first_entry = self._size
        count = self._room_for(offsets)
        buffer_offsets = self._bounds[2 * first_entry] + offsets[: 2 * count + 1]
        self._data[buffer_offsets[0] : buffer_offsets[-1]] = data[: offsets[2 * count]]
        self._bounds[2 * first_entry : 2 * (first_entry + count) + 1] = buffer_offsets
        self._size += count

        # When keys collide on an empty slot, one claims it and the others probe again.
        pending = np.arange(count)
        while len(pending):
            slots = self._probe(keys.take(pending))
            self._slots[slots] = first_entry + pending
            pending = pending[self._slots[slots] != first_entry + pending]

    def _strings(self) -> pa.Array:
        """Return a zero-copy view of all entries, with keys and values interleaved."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), 2 * self._size, buffers)

    def _room_for(self, offsets: np.ndarray) -> int:
        """Return how many of the pairs with these offsets fit in the remaining capacity."""
        free_bytes = len(self._data) - self._bounds[2 * self._size]
        max_pairs = np.searchsorted(offsets[2::2], free_bytes, "right")
        return min(int(max_pairs), self._capacity - self._size)

    def _probe(self, keys: pa.Array) -> np.ndarray:
        """Return the slot holding each key, or the empty slot where it would be inserted."""
        hashes = np.fromiter(
            map(hash, keys.to_numpy(zero_copy_only=False)), np.int64, len(keys)
        )
        strings = self._strings()
        slots = hashes % len(self._slots)
        pending = np.arange(len(keys))
        while len(pending := pending[self._slots[slots[pending]] != _EMPTY_SLOT]):
            stored_keys = strings.take(2 * self._slots[slots[pending]])
            pending = pending[
                pc.not_equal(stored_keys, keys.take(pending)).to_numpy(
                    zero_copy_only=False
                )
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots
