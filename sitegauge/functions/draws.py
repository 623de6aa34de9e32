"""Deterministic random sampling based on a hash of a seed and each row's key.

Unlike ``rand(seed)``, these values do not depend on partitioning, so a retried task reproduces them.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *key_columns: str) -> Column:
    """Hash ``key_columns`` to a uniform draw from [0, 1). Different salts give independent draws."""
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(
        F.lit(f"{seed}:{salt}"), *map(F.isnull, key_columns), *key_columns
    )
    return F.shiftrightunsigned(row_hash, 11) / float(2**53)


def uniform_int(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def weighted_index(draw: Column, weights: Sequence[float]) -> Column:
    """Map a uniform draw to a 0-based index into ``weights``, with probability proportional to its weight."""
    total_weight = sum(weights)
    index = F.when(draw < 0, 0)
    for position, cumulative_weight in enumerate(accumulate(weights[:-1])):
        index = index.when(draw < cumulative_weight / total_weight, position)
    return index.otherwise(len(weights) - 1)


def choice(draw: Column, values: Sequence[str], weights: Sequence[float]) -> Column:
    """Map a uniform draw to a weighted choice from ``values``."""
    return F.get(F.lit(list(values)), weighted_index(draw, weights))


def normal(draw: Column, second_draw: Column, mean: float, stddev: float) -> Column:
    """Map two uniform draws to a normally distributed value using the Box-Muller transform."""
    return F.sqrt(F.log1p(-draw) * -2) * F.cos(second_draw * math.tau) * stddev + mean


def poisson(draw: Column, mean: float) -> Column:
    """Map a uniform draw to a Poisson count. Intended for small means: each possible count adds a CASE branch."""
    counts = range(math.ceil(mean + 8 * math.sqrt(mean) + 10))
    return weighted_index(
        draw, [mean**count / math.factorial(count) for count in counts]
    ).cast("long")
