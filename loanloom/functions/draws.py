"""Deterministic pseudorandom values derived from a seeded hash of the row id.

Unlike ``rand`` and ``randomSplit``, results are stable across row ordering, partitioning and task
retries. Each ``salt`` yields independent values, so one seed can be reused for splitting, fold
assignment and sampling.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform(id_column: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    hash_value = F.xxhash64(
        F.lit(salt), F.lit(seed).cast("bigint"), F.col(id_column).cast("bigint")
    )
    return F.shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )


def uniform_int(n: int, id_column: str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed integer from 0 to ``n - 1``."""
    if n < 1:
        raise ValueError(f"cannot draw one of {n}")
    return F.floor(uniform(id_column, seed, salt) * n).cast("int")


def weighted_choice(
    weights: Mapping[str, float], id_column: str, seed: int, salt: str
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(f"shares must not be negative or all zero: {dict(weights)}")
    random_value = uniform(id_column, seed, salt) * total_weight
    *keys, last_key = weights
    upper_bounds = accumulate(weights[key] for key in keys)
    return F.coalesce(
        *[F.when(random_value < bound, key) for key, bound in zip(keys, upper_bounds)],
        F.lit(last_key),
    )
