"""Per-row vector arithmetic unrolled into plain column expressions.

Centres, fences and scaling constants are small fitted models; they are folded into the plan as
literals so every distance stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest number of centre coordinates folded into one projection as literals.
MAX_LITERAL_TERMS = 200_000


def clip(col: Column, lo: float, hi: float) -> Column:
    """Winsorize to [lo, hi]; a missing value stays missing (least/greatest would fill it)."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def norm3(x: Column, y: Column, z: Column) -> Column:
    """Euclidean length of a three-axis reading."""
    return F.sqrt(x * x + y * y + z * z)


def squared_distance(values: Sequence[Column], centre: Sequence[float]) -> Column:
    """Sum of squared coordinate differences, summed left to right."""
    total = None
    for v, c in zip(values, centre, strict=True):
        d = v - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return total


def nearest(distances: Sequence[Column], ids: Sequence[int]) -> Column:
    """Struct (d, id) of the smallest distance; equal distances go to the lowest id."""
    if len(distances) == 1:
        return F.struct(distances[0].alias("d"), F.lit(int(ids[0])).alias("id"))
    return F.least(*[F.struct(d.alias("d"), F.lit(int(i)).alias("id")) for d, i in zip(distances, ids, strict=True)])


def check_literal_size(n_centres: int, dims: int) -> None:
    if n_centres * dims > MAX_LITERAL_TERMS:
        raise ValueError(
            f"{n_centres} centres x {dims} features exceed the {MAX_LITERAL_TERMS} literal terms that are "
            "folded into one projection"
        )


def array_items(col: str | Column, n: int) -> list[Column]:
    c = F.col(col) if isinstance(col, str) else col
    return [c.getItem(i) for i in range(n)]
