"""Column-level functions: number coercion, text cleanup and time stamps."""

from layercake.functions.numbers import (
    NUMBER_TEXT,
    coerce_numeric,
    coerce_numeric_columns,
    coerce_text_number,
    null_if_zero,
    safe_divide,
)
from layercake.functions.text import (
    WHITE_SPACE_CHARS,
    casefold_spaces,
    email_domain,
    fill_null_text,
    join_names,
    strip_edge_space,
)
from layercake.functions.times import load_stamp, to_day

__all__ = [
    "NUMBER_TEXT",
    "WHITE_SPACE_CHARS",
    "casefold_spaces",
    "coerce_numeric",
    "coerce_numeric_columns",
    "coerce_text_number",
    "email_domain",
    "fill_null_text",
    "join_names",
    "load_stamp",
    "null_if_zero",
    "safe_divide",
    "strip_edge_space",
    "to_day",
]
