"""Small cases whose results are worked out by hand."""

from __future__ import annotations

import io
import math
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from layercake.operators import agg_exact_sum
from layercake.operators.graph import connected_components
from layercake.operators.positions import percentiles_in_groups
from layercake.plans import cart_reports
from layercake.sources.layers import LayerStore, sql_query_source
from layercake.sources.workbooks import decode_workbook


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 132).selectExpr("id * 7 % 132 AS src", "(id + 1) * 7 % 132 AS dst").where("dst != 0")
    extra = spark.createDataFrame([(500, 500), (600, 601), (601, 600)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(chain.unionByName(extra)).collect()}
    assert {found[k] for k in found if k < 200} == {1}
    assert (found[500], found[600], found[601]) == (500, 600, 600)
    assert connected_components(extra.where("false")).count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sums_follow_ieee(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        inf, nan = float("inf"), float("nan")
        rows = {"large": [1e29, 5.0], "tiny": [1e-12, 1e-12], "prices": [0.1] * 10, "inf": [inf, 1.0], "both": [inf, -inf], "nan": [nan, 1.0], "none": [None, None]}
        frame = spark.createDataFrame([(k, v) for k, own in rows.items() for v in own], "k string, v double")
        got = {r.k: r.s for r in frame.groupBy("k").agg(agg_exact_sum("v").alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert (got["large"], got["tiny"], got["prices"], got["inf"], got["none"]) == (1e29 + 5, 2e-12, 1.0, inf, 0.0)
    assert math.isnan(got["both"]) and math.isnan(got["nan"])


def test_median_of_infinite_values(spark):
    frame = spark.createDataFrame([("a", float("inf")), ("a", float("inf")), ("b", 1.0), ("b", 4.0)], "g string, v double")
    assert {r.g: r.m for r in percentiles_in_groups(frame, ["g"], "v", {"m": 0.5}).collect()} == {"a": float("inf"), "b": 2.5}


def test_partitions_without_rows_are_removed(spark):
    store = LayerStore(spark)
    days = lambda *rows: spark.createDataFrame(rows, "day date, v long").select("v", "day") if rows else spark.createDataFrame([], "v long, day date")
    day = lambda k: datetime(2026, 3, k).date()
    rows = lambda: sorted((r.day.day, r.v) for r in store.table("gold_layer", "by_day").collect())
    store.replace_partitions(days((day(1), 1), (day(2), 2), (day(3), 3)), "gold_layer", "by_day", ["day"])
    store.replace_partitions(days(), "gold_layer", "by_day", ["day"], named=["day=2026-03-02"])
    assert rows() == [(1, 1), (3, 3)]
    store.replace_partitions(days((day(3), 4), (day(4), 5)), "gold_layer", "by_day", ["day"], named=None)
    assert rows() == [(3, 4), (4, 5)]
    assert sql_query_source(spark, "SELECT sum(v) AS s FROM gold_layer.by_day WHERE day = DATE'2026-03-04'").first().s == 5


def test_refresh_with_other_nullability_keeps_the_table(spark, monkeypatch):
    store = LayerStore(spark)
    frame = spark.range(3).withColumn("one", F.lit(1))
    store.replace(frame, "gold_layer", "kept")
    statements = []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, run=type(spark).sql, **k: (statements.append(text), run(self, text, *a, **k))[1])
    store.replace(frame, "gold_layer", "kept")
    assert not any(s.startswith("DROP") for s in statements) and store.table("gold_layer", "kept").count() == 3


def test_refetch_is_compared_with_one_earlier_row(spark):
    """Two different rows of the first pull; the one that landed later counts."""
    at = lambda day, hour=0: datetime(2026, 3, day, hour)
    rows = [(1, at(1), at(1, 1), 1, 1, [(7, "1")]), (1, at(1), at(1, 2), 1, 1, [(8, "1")]), (1, at(2), at(2), 1, 1, [(8, "1"), (9, "2")])]
    schema = "id long, fetched_at timestamp_ntz, landed_at timestamp_ntz, page_no int, pos_in_page int, products array<struct<id:long,quantity:string>>"
    folder = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/refetch.parquet"
    spark.createDataFrame(rows, schema).write.parquet(folder)
    found = cart_reports.cart_refetch_diff(spark.read.parquet(folder)).collect()
    assert len(found) == 1
    assert 1 in found[0].asDict().values() and found[0].fetched_at == at(2)


@pytest.mark.parametrize("references", [True, False])
def test_workbook_keeps_blank_rows_between_data(references):
    """A made-up sheet: a blank row in the middle, one at the end, with and without cell references."""
    sheet = [["name", "age"], ["Ann", "30"], [None, None], ["Bo", "41"], [None, None]]
    ref = lambda r, c: f' r="{"AB"[c]}{r + 1}"' if references else ""
    cell = lambda r, c, v: f'<c{ref(r, c)} t="str">' + (f"<v>{v}</v></c>" if v else "</c>")
    rows = "".join("<row>" + "".join(cell(r, c, v) for c, v in enumerate(own)) + "</row>" for r, own in enumerate(sheet) if r != 2 or not references)
    main, package = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/package/2006/relationships"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="s" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    assert decode_workbook(content.getvalue()) == (["name", "age"], [["Ann", "30"], [None, None], ["Bo", "41"]])


def test_long_worksheet_comes_in_parts():
    """12,000 data rows leave the reader some thousands at a time, in order and complete."""
    from unittest.mock import MagicMock

    import pandas as pd
    from pyspark.sql.types import StringType, StructField, StructType

    from layercake.sources.workbooks import read_workbooks

    main, package = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/package/2006/relationships"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    texts = ["answer", *(f"text {i}" for i in range(12_000))]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="s" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
        cells = "".join(f'<row><c t="inlineStr"><is><t>{t}</t></is></c></row>' for t in texts)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    files = MagicMock()
    files.read.format.return_value.option.return_value.load.return_value.select.return_value.mapInPandas = lambda decode, schema: decode
    decode = read_workbooks(files, "folder", StructType([StructField("answer", StringType())]))
    parts = list(decode(iter([pd.DataFrame({"path": ["a.xlsx"], "content": [content.getvalue()]})])))
    assert max(map(len, parts)) <= 5_000
    assert [t for part in parts for t in part["answer"]] == texts[1:]


def test_memory_for_a_worksheet_does_not_grow_with_its_rows():
    """Ten times the rows need about the same memory to go through."""
    import tracemalloc
    from collections import deque

    from layercake.sources.workbooks import worksheet_rows

    main, package = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/package/2006/relationships"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def peak(rows: int) -> int:
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="s" r:id="a"/></sheets></workbook>')
            zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="a" Target="worksheets/sheet1.xml"/></Relationships>')
            cells = "".join(f'<row><c t="inlineStr"><is><t>text {i}</t></is></c></row>' for i in range(rows))
            zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
        sheet = content.getvalue()
        tracemalloc.start()
        last = deque(enumerate(worksheet_rows(sheet), start=1), maxlen=1)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert last.pop() == (rows, [f"text {rows - 1}"])
        return used

    peak(10)
    assert peak(20_000) < 2 * peak(2_000)
