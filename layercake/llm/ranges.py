"""Range partitioning by given splitters, in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending ``splitters`` are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    size = 1 << len(splitters).bit_length()
    steps = F.array(*[F.lit(size >> k) for k in range(1, size.bit_length())])
    bounds = F.lit(list(splitters))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(
            (found + step <= len(splitters)) & (F.get(bounds, found + step - 1) <= key), found + step
        ).otherwise(found),
    )
