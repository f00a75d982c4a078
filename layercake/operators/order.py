"""Sorting, previews and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.operators.reshape import quote


def sort_desc(df: DataFrame, measure: str, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Sort by one measure descending, ties broken by ``tie_keys`` ascending."""
    return df.orderBy(F.col(quote(measure)).desc(), *[F.col(quote(k)).asc() for k in tie_keys])


def preview_rows(df: DataFrame, n: int, measure: str | None = None, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows; repeatable when an order is given (a top-n, not a full sort)."""
    if measure is None:
        return df.limit(n)
    return sort_desc(df, measure, tie_keys).limit(n)


def rank_within(
    df: DataFrame, partition: Sequence[str], measure: str, max_rank: int | None = None, name: str = "rank"
) -> DataFrame:
    """Competition rank (1 + rows strictly greater) of ``measure`` within ``partition``.

    Meant for pre-aggregated input, where each partition holds one row per
    item; with ``max_rank`` Spark inserts a group limit before the shuffle.
    """
    w = Window.partitionBy(*[F.col(quote(p)) for p in partition]).orderBy(F.col(quote(measure)).desc())
    ranked = df.withColumn(name, F.rank().over(w))
    if max_rank is not None:
        ranked = ranked.where(F.col(name) <= max_rank)
    return ranked
