"""Positions of rows inside ordered groups, without one task per group.

A window partitioned by a hot key (one industry, one customer, or no key at
all) puts that whole group in one task. Here equal values are counted first, so
one repeated value is one row however often it occurs. The different values
then fall into ranges by magnitude: a window over a group sees only its
ranges, at most some thousands per power of two, and a window over a range only the
values in it. Nothing is sorted as a whole, written or numbered by row.

Values are ordered as Spark orders them, NULL lowest; a NULL group is a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.operators.reshape import quote

RANGES = 4096  # ranges of values for each factor of e in magnitude


def _range_of(value: Column) -> Column:
    """A whole number that never falls as the number ``value`` rises; infinity and NaN share the last one."""
    x = value.cast("double")
    step = F.floor(F.least(F.log1p(F.abs(x)), F.lit(1000.0)) * RANGES)
    return F.when(x < 0, -step).when(x.isNotNull(), step)


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on columns of the same names, NULL equal to NULL."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(quote(k)).eqNullSafe(F.col(quote(f"_right_{k}")))
    return left.join(renamed, same).drop(*[f"_right_{k}" for k in keys])


def value_positions(df: DataFrame, groups: Sequence[str], value: str, descending: bool = False) -> DataFrame:
    """One row per group and different number in ``value``: how often it occurs and where it stands.

    ``copies`` is the number of rows with the value, ``before`` the number of rows
    of the group that sort strictly before it, and ``group_rows`` that of all its rows.
    """
    keys = [quote(g) for g in groups]
    order = lambda c: F.col(c).desc() if descending else F.col(c).asc()
    counted = df.groupBy(*keys, quote(value)).agg(F.count(F.lit(1)).alias("copies")).withColumn("_range", _range_of(F.col(quote(value))))
    earlier = (Window.unboundedPreceding, -1)
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("copies").alias("_rows")).select(
        *keys, "_range", F.sum("_rows").over(Window.partitionBy(*keys).orderBy(order("_range")).rowsBetween(*earlier)).alias("_lower"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_rows"))
    inside = F.sum("copies").over(Window.partitionBy(*keys, "_range").orderBy(order(quote(value))).rowsBetween(*earlier))
    placed = _join(counted.withColumn("_inside", inside), ranges, [*groups, "_range"])
    before = F.coalesce("_lower", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return placed.withColumn("before", before).select(*keys, quote(value), "copies", "before", "group_rows")


def rows_before(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool = False, name: str = "before", size: str = "group_rows"
) -> DataFrame:
    """Add the number of rows of the same group that sort strictly before each row, and the size of the group."""
    placed = value_positions(df, groups, value, descending).drop("copies")
    return _join(df, placed.withColumnsRenamed({"before": name, "group_rows": size}), [*groups, value])


def rank_in_groups(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool = True, name: str = "rank"
) -> DataFrame:
    """Competition rank of ``value`` within each group: 1 + rows strictly better."""
    ranked = rows_before(df, groups, value, descending, name="_before", size="_size")
    return ranked.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before", "_size")


def percentiles_in_groups(
    df: DataFrame, groups: Sequence[str], value: str, probabilities: dict[str, float], count_name: str | None = None
) -> DataFrame:
    """Exact percentiles per group with linear interpolation.

    For n sorted values v[0..n-1] and probability p, h = p * (n - 1) and the
    result is v[floor(h)] + (h - floor(h)) * (v[floor(h)+1] - v[floor(h)]).
    NULL values don't count. Only different values and their counts are looked at.
    """
    v = F.col(quote(value))
    placed = value_positions(df.where(v.isNotNull()), groups, value)
    aggs = [F.max("group_rows").alias(count_name)] if count_name else []
    for name, p in probabilities.items():
        h = F.lit(p) * (F.col("group_rows") - 1)
        holds = lambda at: (F.col("before") <= at) & (at < F.col("before") + F.col("copies"))
        lo, hi = F.max(F.when(holds(F.floor(h)), v)), F.max(F.when(holds(F.floor(h) + 1), v))
        part = F.max(h - F.floor(h))
        aggs.append(F.when((part == 0) | (lo == hi), lo).otherwise(lo + part * (hi - lo)).alias(name))
    return placed.groupBy(*[quote(g) for g in groups]).agg(*aggs)
