"""Number coercion, name joining, safe division and header resolution."""

from __future__ import annotations

import math

import pytest
from layercake.functions import coerce_text_number, join_names, safe_divide
from layercake.operators import resolve_long_headers


def test_numbers_that_parse(spark):
    texts = ["55000", " 12 ", "1e3", "-2.5", ".5", "inf", "-Infinity", "60.0", "5.", " 7　"]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(coerce_text_number("t").alias("v")).collect()]
    assert got[:5] == [55000.0, 12.0, 1000.0, -2.5, 0.5]
    assert math.isinf(got[5]) and got[6] == -math.inf and got[7:] == [60.0, 5.0, 7.0]


def test_texts_that_do_not_parse(spark):
    texts = ["55,000", "$5", "50k", "5d", "0x1p3", "1_000", "NaN", "", None, "oops", "two", "0x10", "1,299.00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_text_number("t").alias("v"))
    assert all(r.v is None for r in rows.collect())


def test_safe_divide(spark):
    df = spark.createDataFrame([(20.0, 2.0), (20.0, 0.0), (20.0, None), (None, 2.0), (9.0, -3.0)], "a double, b double")
    assert [r.v for r in df.select(safe_divide("a", "b").alias("v")).collect()] == [10.0, None, None, None, -3.0]


def test_join_names(spark):
    df = spark.createDataFrame([("\tKim", "Vale　"), ("", "Reed"), ("", ""), (None, "X")], "a string, b string")
    assert [r.v for r in df.select(join_names("a", "b").alias("v")).collect()] == ["Kim Vale", "Reed", "", None]


def test_long_header_resolution():
    cut = "What is your annual salary? (You'll indicate the currency in a "
    full = cut + "later question)"
    assert resolve_long_headers(["a", full], cut) == full
    with pytest.raises(KeyError):
        resolve_long_headers(["a", full, full + "x"], cut)
    with pytest.raises(KeyError):
        resolve_long_headers(["a"], cut)


def test_no_python_in_enrichment_plan(spark, sf001):
    from layercake.plans import carts as C

    plan = C._enriched(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan and "BatchEvalPython" not in plan
