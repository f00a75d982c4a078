"""Keyed and whole-row deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.operators.reshape import quote


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending).

    Expressed as ``min`` over a struct whose leading fields are the order
    columns, so Spark plans a hash aggregate with a map-side partial step:
    a key with millions of rows is reduced before the shuffle instead of being
    sorted in one task. Rows that tie on ``order`` are broken by their
    remaining values, which makes the pick deterministic.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(quote(c)) for c in order + rest]).alias("_first")
    picked = df.groupBy(*[F.col(quote(k)) for k in keys]).agg(F.min(packed).alias("_first"))
    out = picked.select(*[F.col(quote(k)) for k in keys], "_first.*")
    return out.select(*[F.col(quote(c)) for c in df.columns])


def read_position(df: DataFrame) -> Column:
    """Where each row sits in its source: (file path, row index in the file).

    File sources expose this as hidden metadata through projections and
    filters. For other DataFrames the scan order of Spark's monotonically
    increasing id stands in.
    """
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
        return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except AnalysisException:
        return F.struct(F.lit(""), F.monotonically_increasing_id())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats; NULLs compare equal."""
    return df.distinct()
