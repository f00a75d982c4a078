"""Reusable DataFrame operators: reshape, dedup, join, aggregate, order."""

from layercake.operators.aggregate import (
    agg_count,
    agg_count_distinct,
    agg_exact_sum,
    agg_mean,
    agg_sum,
    group_aggregate,
)
from layercake.operators.dedup import dedup_keep_first, distinct_rows, read_position
from layercake.operators.join import left_join_enrich
from layercake.operators.order import preview_rows, rank_within, sort_desc
from layercake.operators.reshape import (
    alias_headers,
    drop_columns,
    drop_null_rows,
    explode_with_parent,
    flatten_structs,
    literal_column,
    quote,
    rename_mapped,
    rename_positional,
    resolve_long_headers,
    select_columns,
)

__all__ = [
    "agg_count",
    "agg_count_distinct",
    "agg_exact_sum",
    "agg_mean",
    "agg_sum",
    "alias_headers",
    "dedup_keep_first",
    "distinct_rows",
    "drop_columns",
    "drop_null_rows",
    "explode_with_parent",
    "flatten_structs",
    "group_aggregate",
    "left_join_enrich",
    "literal_column",
    "preview_rows",
    "quote",
    "read_position",
    "rank_within",
    "rename_mapped",
    "rename_positional",
    "resolve_long_headers",
    "select_columns",
    "sort_desc",
]
