"""Enrichment joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def left_join_enrich(
    facts: DataFrame, dimension: Sequence[str] | DataFrame, on: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Left outer equi-join of fact rows to a dimension that is unique on ``on``.

    No broadcast is forced: the dimension grows with the data. Adaptive query
    execution broadcasts it only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge
    join whose skewed partitions (one owner may hold a large share of the facts)
    it splits at run time.
    """
    dim = dimension if columns is None else dimension.select(on, *columns)
    clash = [c for c in dim.columns if c != on and c in facts.columns]
    if clash:
        dim = dim.withColumnsRenamed({c: f"{c}_dim" for c in clash})
    return facts.join(dim, on=on, how="left")
