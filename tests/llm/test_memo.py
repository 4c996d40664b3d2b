import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from voltfare.llm.memo import BoundedCache


def to_binary_array(values):
    return pa.array(list(values), pa.binary())


def add(cache, keys):
    cache.add(to_binary_array(keys), to_binary_array(2 * key for key in keys))


def test_retains_all_entries_within_capacity():
    keys = [b"", b"\0", b"\0\0", *(b"%d" % n for n in range(4997))]
    cache = BoundedCache(len(keys))
    assert cache.get(to_binary_array(keys)).null_count == len(keys)
    for batch in (keys[:3000], [], keys[3000:]):
        add(cache, batch)
    assert cache.get(to_binary_array([*keys, b"other"])).to_pylist() == [
        *(2 * key for key in keys),
        None,
    ]


def test_full_cache_retains_oldest_keys_and_accepts_new_ones():
    cache = BoundedCache(100)
    batches = [[b"%d %d" % (batch, n) for n in range(25)] for batch in range(9)]
    for keys in batches:
        add(cache, keys)
    miss_counts = [cache.get(to_binary_array(keys)).null_count for keys in batches]
    assert miss_counts == [0, 0, 0, 25, 25, 25, 25, 25, 0]


@settings(deadline=None)
@given(
    st.integers(1, 12),
    st.lists(st.lists(st.binary(max_size=6), max_size=20), max_size=12),
)
def test_overflow_never_returns_incorrect_value(capacity, batches):
    cache, added_keys = BoundedCache(capacity, entry_bytes=6), []
    for keys in batches:
        add(cache, keys)
        added_keys += keys
        values = cache.get(to_binary_array(added_keys)).to_pylist()
        assert len(cache) <= capacity
        assert all(
            value in (None, 2 * key)
            for key, value in zip(added_keys, values, strict=True)
        )
