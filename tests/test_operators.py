"""Operator edge cases: missing columns, wrong name counts, empty and NULL arrays."""

from __future__ import annotations

import pytest

from layercake.operators import (
    drop_columns,
    explode_with_parent,
    flatten_structs,
    rename_positional,
    select_columns,
)

SCHEMA = "id bigint, info struct<a: string, deep: struct<b: int>>, items array<struct<x: int, y: string>>"
# made-up records: one with two items, one with an empty list, one with none
ROWS = [(1, ("p", (7,)), [(1, "u"), (2, "v")]), (2, None, []), (3, ("q", None), None)]


def test_flatten_names_every_leaf(spark):
    df = flatten_structs(spark.createDataFrame(ROWS, SCHEMA))
    assert df.columns == ["id", "info.a", "info.deep.b", "items"]
    assert [r["info.deep.b"] for r in df.orderBy("id").collect()] == [7, None, None]


def test_explode_keeps_parents_and_skips_empty(spark):
    df = explode_with_parent(spark.createDataFrame(ROWS, SCHEMA), "items", meta=["id"], meta_prefix="p_",
                             position="pos")
    assert df.columns == ["x", "y", "pos", "p_id"]
    assert sorted((r.p_id, r.pos, r.x) for r in df.collect()) == [(1, 0, 1), (1, 1, 2)]
    pruned = explode_with_parent(spark.createDataFrame(ROWS, SCHEMA), "items", meta=["id"], fields=["y"])
    assert pruned.columns == ["y", "id"] and pruned.count() == 2


def test_missing_columns_raise(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(KeyError):
        explode_with_parent(df, "nope")
    with pytest.raises(KeyError):
        select_columns(df, ["id", "nope"])
    with pytest.raises(ValueError):
        rename_positional(df, ["a", "b"])


def test_dropping_an_absent_column_does_nothing(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert drop_columns(df, ["nope", "items"]).columns == ["id", "info"]
