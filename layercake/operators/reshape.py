"""Projection and reshaping of nested records.

All of these are narrow: they never shuffle, and Catalyst prunes the nested
fields that a later projection does not use down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

IDENTIFIER_BYTES = 63


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def _leaf_paths(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType) and field.dataType.fields:
            paths.extend(_leaf_paths(field.dataType, path))
        else:
            paths.append(path)
    return paths


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs to top-level columns named by their dotted path.

    Arrays stay whole. A NULL parent struct gives NULL in every leaf below it.
    """
    cols: list[Column] = []
    for path in _leaf_paths(df.schema):
        c = F.col(quote(path[0]))
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def explode_with_parent(
    df: DataFrame,
    record_path: str,
    meta: Sequence[str] = (),
    meta_prefix: str = "",
    position: str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """One row per element of the struct array ``record_path``.

    The element's fields come first, then the parent fields in ``meta``, each
    renamed with ``meta_prefix``. Empty and NULL arrays give no rows. With
    ``position`` the 0-based element index is kept under that name. With
    ``fields`` only those element fields are kept, and only they are read
    from a columnar source.
    """
    if record_path not in df.columns:
        raise KeyError(f"column {record_path!r} is absent")
    missing = [m for m in meta if m not in df.columns]
    if missing:
        raise KeyError(f"parent columns {missing} are absent")
    parent = [F.col(quote(m)).alias(meta_prefix + m) for m in meta]
    if fields is not None:
        array = F.arrays_zip(*[F.col(quote(record_path)).getField(f).alias(f) for f in fields])
        df = df.withColumn(record_path, array)
    if position is None:
        return df.select(F.inline(F.col(quote(record_path))), *parent)
    exploded = df.select(
        F.posexplode(F.col(quote(record_path))).alias(position, "_element"), *parent
    )
    element_fields = [
        F.col("_element").getField(f.name).alias(f.name)
        for f in exploded.schema["_element"].dataType.fields
    ]
    return exploded.select(*element_fields, F.col(position).cast("int").alias(position),
                           *[F.col(quote(meta_prefix + m)) for m in meta])


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep and order the named columns; names are taken literally."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns {missing} are absent")
    return df.select(*[F.col(quote(n)) for n in names])


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def rename_mapped(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old-to-new mapping; names not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns; dropping an absent column does nothing."""
    return df.drop(*[n for n in names if n in df.columns])


def literal_column(value, name: str) -> Column:
    """A constant column."""
    return F.lit(value).alias(name)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the listed columns."""
    return df.dropna(how="any", subset=list(subset))


def _cut(name: str, limit: int) -> str:
    return name.encode("utf-8")[:limit].decode("utf-8", errors="ignore").rstrip(" ")


def resolve_long_headers(
    columns: Sequence[str], header: str, limit: int = IDENTIFIER_BYTES
) -> str:
    """Find the one column whose header is ``header``.

    An exact match wins. Otherwise headers are compared on their first
    ``limit`` UTF-8 bytes with trailing spaces ignored, which is how database
    identifiers cut long question texts. Raises unless exactly one column
    matches.
    """
    if header in columns:
        return header
    want = _cut(header, limit)
    hits = [c for c in columns if _cut(c, limit) == want]
    if len(hits) != 1:
        what = "no column" if not hits else f"{len(hits)} columns"
        raise KeyError(f"{what} match the header {header!r}")
    return hits[0]


def alias_headers(
    df: DataFrame, mapping: Sequence[tuple[str, str]], limit: int = IDENTIFIER_BYTES
) -> DataFrame:
    """Select ``(header, short_name)`` pairs, resolving each header first."""
    cols = [
        F.col(quote(resolve_long_headers(df.columns, header, limit))).alias(name)
        for header, name in mapping
    ]
    return df.select(*cols)
