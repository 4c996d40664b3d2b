"""Deterministic random numbers derived from a hash of the row key.

``rand`` depends on how rows are partitioned, so it changes with the input order and may change
when a task is retried. Hashing the key avoids both problems.
"""

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53

# The tail probability from this count onward is below the resolution of a uniform sample.
_MAX_POISSON_COUNT = 18


def uniform(seed: Column | int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample in ``[0, 1)`` per key; different salts give independent samples."""
    hashed = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt), *keys)
    return F.shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS


def poisson_count(sample: Column) -> Column:
    """Convert a :func:`uniform` sample to a Poisson(1) count using the inverse CDF."""
    cdf = accumulate(exp(-1) / factorial(count) for count in range(_MAX_POISSON_COUNT))
    cases = (
        F.when(sample < probability, count) for count, probability in enumerate(cdf)
    )
    return F.coalesce(*cases, F.lit(_MAX_POISSON_COUNT))
