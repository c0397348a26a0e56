"""Deterministic, hash-based random numbers, so that retried tasks produce the same values."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**63


def uniform_hash(*key_columns: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed integer in `[0, HASH_RANGE)`."""
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 1)


def uniform(*key_columns: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed double in `[0, 1)`."""
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 11) * 2.0**-53


def poisson_from_uniform(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count with mean 1, using the inverse CDF.

    Counts are capped at 18 because the remaining tail probability is below double precision.
    """
    counts = range(18)
    first_bound, *remaining_bounds = accumulate(
        math.exp(-1) / math.factorial(count) for count in counts
    )
    poisson_sample = F.when(uniform_sample < first_bound, 0)
    for count, bound in enumerate(remaining_bounds, start=1):
        poisson_sample = poisson_sample.when(uniform_sample < bound, count)
    return poisson_sample.otherwise(len(counts))
