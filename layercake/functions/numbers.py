"""Numeric coercion that parses numbers but never cleans them.

Dirty feeds send prices, quantities and salaries as text. A value counts as a
number only when, after trimming white space, it is an optional sign followed
by decimal digits with an optional point and exponent, or ``inf`` /
``infinity`` in any case. Everything else -- ``NaN``, thousands separators,
currency signs, ``50k``, hex, words, the empty string -- becomes NULL. Spark's
own ``try_cast`` is more generous (``5d``, ``0x1p3``, ``NaN``), so the text is
matched first and cast second.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from layercake.functions.text import strip_edge_space

# An optional sign, then digits with an optional point and exponent, or inf/infinity.
NUMBER_TEXT = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_text_number(c: Column | str) -> Column:
    """Parse a string column to double; anything that is not a number is NULL."""
    t = strip_edge_space(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def coerce_numeric(c: Column | str, data_type=None) -> Column:
    """Coerce a column to double.

    Strings go through :func:`coerce_text_number`. Numeric columns keep their
    value, with NaN turned into NULL so that it cannot poison sums.
    """
    col = _col(c)
    if data_type is None or isinstance(data_type, StringType):
        return coerce_text_number(col)
    if isinstance(data_type, NumericType):
        d = col.cast("double")
        return F.when(~F.isnan(d), d)
    return coerce_text_number(col.cast("string"))


def coerce_numeric_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Coerce each named column of ``df`` in place; absent names are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in types]
    return df.withColumns({c: coerce_numeric(c, types[c]) for c in present})


def null_if_zero(c: Column | str) -> Column:
    """Zero becomes NULL."""
    col = _col(c)
    return F.when(col != 0, col)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL, never an error or infinity, for a zero or NULL divisor."""
    return F.try_divide(_col(numerator), null_if_zero(denominator))
