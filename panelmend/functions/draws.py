"""Deterministic pseudorandom numbers derived from a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so reruns and retried tasks
produce the same values.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, when, xxhash64

_UNIFORM_BITS = 52

# A Poisson(1) sample exceeds this with a probability of about one in a billion.
_MAX_POISSON_COUNT = 11


def hash_uniform(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(*key_cols), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / float(2**_UNIFORM_BITS)


def poisson_from_uniform(uniform: Column) -> Column:
    """Convert a uniform sample to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    sample = when(uniform < next(cdf), 0)
    for count, threshold in enumerate(cdf, start=1):
        sample = sample.when(uniform < threshold, count)
    return sample.otherwise(_MAX_POISSON_COUNT)
