"""A set of 64-bit values as a filter of fixed size, to leave out rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24


def value_filter(rows: DataFrame, column: str) -> np.ndarray:
    """Which values the last 24 bits of the column's values have: 2 MB, however many rows there are."""
    low = F.pmod(column, F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1), (low % 8).cast("int"))
    held = rows.groupBy(F.shiftright(low, 3).cast("int").alias("byte")).agg(F.bit_or(bit).cast("short").alias("bits"))
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in held.toArrow().to_batches():
        filled[batch.column("byte").to_numpy()] = batch.column("bits").to_numpy().astype(np.uint8)
    return filled


def may_hold(filled: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for those 64-bit ``values`` that are surely not in the set."""
    low = values & (FILTER_BITS - 1)
    return (filled[low >> 3] >> (low & 7).astype(np.uint8) & 1).astype(bool)
