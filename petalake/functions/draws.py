"""Deterministic random numbers.

``rand(seed)`` depends on the partitioning. These values are hashes of the seed, a row key and a
salt, so they are reproducible across clusters and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_MANTISSA_BITS = 53


def uniform(seed: int, key: Column, salt: str) -> Column:
    """Sample uniformly from [0, 1). Samples with different salts are independent."""
    hash_value = xxhash64(lit(f"{seed}:{salt}"), key)
    return shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) * 2.0**-_MANTISSA_BITS


def normal(
    seed: int, key: Column, salt: str, mean: float = 0.0, stddev: float = 1.0
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(1.0 - uniform(seed, key, f"{salt}:radius")))
    return mean + stddev * radius * cos(math.tau * uniform(seed, key, f"{salt}:angle"))
