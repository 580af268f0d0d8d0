"""Deterministic pseudo-random values derived from a seed and a row's keys.

``rand()`` depends on partitioning, so a retried task can produce different values. Hashing the keys
gives the same result regardless of row order, cluster size or task failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, columns

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *keys: ColumnRef) -> Column:
    """Return a seeded 64-bit hash of the keys. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *columns(keys))


def uniform(seed: int, salt: str, *keys: ColumnRef) -> Column:
    """Return a double uniformly distributed over [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)


def choice(count: Column | int, seed: int, salt: str, *keys: ColumnRef) -> Column:
    """Return a uniformly distributed integer from 0 to ``count - 1``."""
    return F.pmod(seeded_hash(seed, salt, *keys), F.lit(count))
