"""Skew-safe positions, ranks and percentiles against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from layercake.operators.positions import _range_of, percentiles_in_groups, rank_in_groups, rows_before, value_positions
from tests.helpers import assert_same_rows


def _rows():
    rnd = random.Random(5)
    rows = []
    # made-up values: one hot group holding most rows, ties included, plus small and single-row groups
    for _ in range(3000):
        rows.append(("hot", float(rnd.randint(0, 40))))
    for g in ("a", "b", "c"):
        for _ in range(rnd.randint(2, 30)):
            rows.append((g, float(rnd.randint(0, 9))))
    rows.append(("single", 7.0))
    return rows


def test_rank_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = [(r.g, r.v, r.rank) for r in rank_in_groups(df, ["g"], "v").collect()]
    expected = [(g, v, 1 + sum(1 for h, w in rows if h == g and w > v)) for g, v in rows]
    assert sorted(got) == sorted(expected)


def test_percentiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = percentiles_in_groups(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_name="n").collect()
    expected = []
    for g in {r[0] for r in rows}:
        vals = np.array([v for h, v in rows if h == g])
        expected.append((g, len(vals), *[float(np.percentile(vals, q)) for q in (25, 50, 75)]))
    assert_same_rows([tuple(r) for r in got], expected)


def test_positions_of_odd_values(spark):
    """NULL, zeros of both signs, infinities, NaN and neighbours far out, in both directions and with a NULL group."""
    order = [None, -math.inf, -1e300, -2.5, -1e-9, 0.0, 1e-9, 1.0, math.nextafter(1.0, 2), 2.0**53, 1e300, math.inf, math.nan]
    values = [(k, v) for k, v in enumerate(order) for _ in range(1 + k % 3)] + [(5, -0.0)]
    df = spark.createDataFrame([(g, k, v) for g in ("a", None) for k, v in values], "g string, k int, v double").repartition(5)
    for descending in (False, True):
        found = rows_before(df, ["g"], "v", descending).collect()
        assert len(found) == 2 * len(values) and {r.group_rows for r in found} == {len(values)}
        assert all(r.before == sum(j > r.k if descending else j < r.k for j, _ in values) for r in found)
    assert rows_before(df.limit(0), ["g"], "v").count() == 0


def test_windows_see_ranges_and_different_values_only(spark):
    """A third of the rows share one value; the others are amounts to the cent in one group."""
    rows = spark.range(90000).selectExpr("if(id % 3 = 0, 1.0D, id / 100D) AS v")
    ranges = rows.distinct().groupBy(_range_of(F.col("v"))).count()
    assert ranges.count() < 30000 and ranges.agg(F.max("count")).first()[0] < 50
    assert value_positions(rows, [], "v").agg(F.sum("copies"), F.max("before")).first() == (90000, 89999)
