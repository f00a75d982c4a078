"""Grouped summaries with named measures.

``group_aggregate(df, keys, total=("amount", "sum"))`` drops rows with a NULL
key first (a missing key forms no group), then aggregates with Spark's partial
and final hash aggregation. Sums of all-missing values are 0, not NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.operators.reshape import quote


def agg_sum(c: str) -> Column:
    """Sum skipping NULLs; 0 when every value is NULL."""
    return F.coalesce(F.sum(F.col(quote(c))), F.lit(0).cast("double"))


def exact_parts(c: str, scale: int = 10) -> tuple[Column, Column]:
    """A double column as two: the values that DECIMAL(38, scale) holds exactly, and the others; see :func:`agg_exact_sum`."""
    x = F.col(quote(c))
    kind = f"decimal(38,{scale})"
    small = F.abs(x) < 10.0 ** (27 - scale)
    exact = F.when(small, F.when(x.cast(kind).cast("double") == x, x.cast(kind)))
    return exact, F.when(exact.isNull(), x)


def agg_exact_sum(c: str, scale: int = 10) -> Column:
    """Sum of a double column that for ordinary amounts does not depend on the order of addition.

    Values that DECIMAL(38, scale) holds exactly and that are too small for their
    total to overflow it are summed as such, so equal amounts always compare equal
    (ranks and ties stay stable across runs). Other values, very large or with more
    decimals, are summed as doubles and added. Infinities and NaN follow IEEE rules.
    All NULL gives 0.
    """
    exact, rest = exact_parts(c, scale)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(rest), F.lit(0.0))


def agg_count_distinct(c: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(quote(c)))


def agg_mean(c: str) -> Column:
    """Arithmetic mean of non-NULL values."""
    return F.avg(F.col(quote(c)))


def agg_count(c: str) -> Column:
    """Number of non-NULL values."""
    return F.count(F.col(quote(c)))


MEASURES = {
    "sum": agg_sum,
    "exact_sum": agg_exact_sum,
    "nunique": agg_count_distinct,
    "mean": agg_mean,
    "count": agg_count,
    "min": lambda c: F.min(F.col(quote(c))),
    "max": lambda c: F.max(F.col(quote(c))),
}


def group_aggregate(df: DataFrame, keys: Sequence[str], **measures: tuple[str, str]) -> DataFrame:
    """Group on ``keys`` and compute ``name=(column, function)`` measures.

    Functions: sum, exact_sum (order-independent, for money), nunique,
    mean, count, min, max.
    """
    keys = list(keys)
    cond = None
    for k in keys:
        c = F.col(quote(k)).isNotNull()
        cond = c if cond is None else cond & c
    kept = df.where(cond) if cond is not None else df
    aggs = [MEASURES[fn](col).alias(name) for name, (col, fn) in measures.items()]
    return kept.groupBy(*[F.col(quote(k)) for k in keys]).agg(*aggs)
