"""Graph, itemset and model queries checked by brute force or by their stated laws."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.plans import baskets as B
from layercake.plans import models as M
from layercake.plans.carts import enriched_from_feeds
from layercake.plans.survey import survey_data, survey_data_transformed
from layercake.sources.feeds import read_carts, read_survey, read_users


@pytest.fixture(scope="module")
def carts(spark, sf001):
    return read_carts(spark, sf001).cache()


@pytest.fixture(scope="module")
def baskets(carts):
    return [set(r.items) for r in B.transactions(carts).collect()]


def test_pair_counts_brute_force(carts, baskets):
    counts = {}
    for items in baskets:
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = {k: v for k, v in counts.items() if v >= 3}
    got = {(r.product_a, r.product_b): r.carts for r in B.product_pair_counts(carts).collect()}
    assert got == expected


def test_frequent_sets_brute_force(spark):
    # made-up baskets with one large repeated set and a few noise items
    tx = [[1, 2, 3, 4]] * 5 + [[1, 2]] * 2 + [[5, 6]] * 3 + [[7]]
    df = spark.createDataFrame([(i, None, i, items) for i, items in enumerate(tx)],
                               "id long, fetched_at timestamp_ntz, landed_at long, ids array<long>")
    carts = df.select("id", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
                      F.lit("2026-03-02 00:00:00").cast("timestamp_ntz").alias("landed_at"),
                      F.lit(0).alias("page_no"), F.lit(0).alias("pos_in_page"), F.lit(1).cast("long").alias("userId"),
                      F.lit("1").alias("total"),
                      F.transform("ids", lambda x: F.struct(x.alias("id"))).alias("products"))
    got = {tuple(r.items): r.carts for r in B.frequent_product_sets(carts).collect()}
    expected = {}
    for items in map(set, tx):
        for n in range(1, len(items) + 1):
            for sub in itertools.combinations(sorted(items), n):
                expected[sub] = expected.get(sub, 0) + 1
    assert got == {k: v for k, v in expected.items() if v >= 3}


def test_components_brute_force(carts):
    pairs = [(r.product_a, r.product_b) for r in B.product_pair_counts(carts).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {n: min(members) for members in groups.values() for n in members}
    got = {r.product_id: r.component for r in B.product_copurchase_components(carts).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(carts):
    pairs = [(r.product_a, r.product_b, r.carts) for r in B.product_pair_counts(carts).collect()]
    nodes = sorted({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in pairs:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    got = {x.product_id: x.pagerank for x in B.product_copurchase_pagerank(carts).collect()}
    for n in nodes:
        assert math.isclose(got[n], r[idx[n]], rel_tol=1e-4)


def test_kmeans_is_a_fixed_point(spark, sf001):
    out = M.customer_segments_kmeans(enriched_from_feeds(read_users(spark, sf001), read_carts(spark, sf001))).toPandas()
    assert sorted(out.segment.unique()) == [0, 1, 2, 3]
    centers = out.groupby("segment")[["x1", "x2"]].mean()
    pts = out[["x1", "x2"]].to_numpy()
    d = ((pts[:, None, :] - centers.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(out)), out.segment.to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_salary_model_beats_the_mean(spark, sf001):
    silver = survey_data_transformed(survey_data(read_survey(spark, sf001)), keep=["submitted_at"])
    scored = M.salary_model(silver).toPandas()
    assert len(scored) > 0 and (scored.predicted_salary > 0).all()
    train = M.salaried(silver).where((F.col("currency") == "USD") & F.col("salary").between(10000, 1000000)
                                     & (F.col("survey_date") <= F.lit("2026-04-29").cast("date")))
    base = math.exp(train.select(F.avg(F.log("salary"))).first()[0])
    rmse = np.sqrt(np.mean((np.log(scored.predicted_salary) - np.log(scored.salary)) ** 2))
    rmse_base = np.sqrt(np.mean((math.log(base) - np.log(scored.salary)) ** 2))
    assert rmse <= 0.99 * rmse_base


def test_recommendations_shape(spark, sf0001):
    recs = M.product_recommendations(enriched_from_feeds(read_users(spark, sf0001), read_carts(spark, sf0001))).toPandas()
    assert len(recs) > 0
    for _, group in recs.groupby("userId"):
        assert sorted(group["rank"]) == list(range(1, len(group) + 1)) and len(group) <= 10
        assert group["product_id"].is_unique
        ordered = group.sort_values("rank")["score"].to_numpy()
        assert np.all(ordered[:-1] >= ordered[1:] - 1e-6)


def test_recommendations_keep_ids_beyond_32_bits(spark):
    """Customers and products with 64-bit ids get recommendations under these ids."""
    far = 10**12
    rows = [(cart, far + cart % 5, -far * (1 + (cart + i) % 4), 1.0, 1.0, 1.0, 1.0) for cart in range(20) for i in range(2)]
    lines = spark.createDataFrame(rows, "cart_id long, userId long, product_id long, product_price double, "
                                        "product_quantity double, product_total double, cart_total double")
    recs = M.product_recommendations(lines).collect()
    assert {r.userId for r in recs} == {far + i for i in range(5)}
    assert {r.product_id for r in recs} == {-far * i for i in range(1, 5)}
    assert len(recs) == 20 and {r["rank"] for r in recs} == {1, 2, 3, 4}


def test_frequent_singles_and_pairs_match_duckdb(carts, sf001):
    import os

    from tests.helpers import duckdb_rows

    path = os.path.join(os.path.dirname(__file__), "..", "layercake", "plans", "frequent_singles_and_pairs.sql")
    expected = {tuple(r[0]): r[1] for r in duckdb_rows(open(path).read(), sf001, ["cart_feed"])}
    got = {tuple(r.items): r.carts for r in B.frequent_product_sets(carts).collect() if len(r.items) <= 2}
    assert got == expected
