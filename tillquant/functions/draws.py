"""Deterministic pseudo-random values.

Each value is a hash of the row's key, so it is stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform(
    key: Column, seed: int | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed value in ``[low, high)``, determined by the key and the seed."""
    hash_bits = shiftrightunsigned(xxhash64(lit(str(seed)), key), 64 - _MANTISSA_BITS)
    return hash_bits * ((high - low) / 2**_MANTISSA_BITS) + low
