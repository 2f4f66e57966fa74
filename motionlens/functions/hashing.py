"""Repeatable pseudo-random draws from row keys, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) that depends only on the seed and the keys (53 bits of xxhash64)."""
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
