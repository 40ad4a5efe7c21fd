"""Deterministic random draws derived from a seed and a row key.

Spark's ``rand`` and ``randn`` depend on partitioning, so a task retry or a larger cluster changes
their values. Hashing the key gives the same draws regardless of where the row is computed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_row_hash(seed: int, keys: Sequence[Column | str]) -> Column:
    """Return a seeded 64-bit hash of the key columns. The hash also depends on their data types."""
    return F.xxhash64(F.lit(seed).cast("long"), *keys)


def uniform(key: Column, name: str) -> Column:
    """Draw uniformly from the open interval (0, 1). Draws with different names are independent."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + 0.5) * 2.0**-52


def normal(key: Column, name: str) -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log(uniform(key, f"{name}/radius")) * -2.0)
    return radius * F.cos(uniform(key, f"{name}/angle") * math.tau)
