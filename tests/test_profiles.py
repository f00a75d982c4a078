"""Sketches, samples and profiles checked against exact answers or their stated laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from layercake.plans import carts as C
from layercake.plans import survey_reports as V
from layercake.sources.feeds import read_carts, read_users


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return C.enriched_from_feeds(read_users(spark, sf001), read_carts(spark, sf001)).cache()


def test_approx_median_rank_error(spark, sf001):
    silver = V._silver(spark, sf001)
    rows = V.salaried(silver).where(F.col("industry").isNotNull()).select("industry", "salary").toPandas()
    for r in V.approx_salary_median_by_industry(silver).collect():
        values = sorted(rows[rows.industry == r.industry].salary)
        n = len(values)
        assert r.responses == n
        lo = sum(1 for v in values if v < r.approx_median)
        hi = sum(1 for v in values if v <= r.approx_median) - 1
        target = (n - 1) / 2
        # with an even count no actual value sits exactly at (n - 1) / 2, so half a rank is the floor
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= max(0.01 * n, 0.5) + 1e-9


def test_revenue_ordering_between_gold_tables(spark):
    from tests.test_cart_pipeline import CART_SCHEMA, CARTS, USER_SCHEMA, USERS

    e = C.enriched_from_feeds(spark.createDataFrame(USERS, USER_SCHEMA), spark.createDataFrame(CARTS, CART_SCHEMA))
    by_country = C.sales_by_country(e).agg(F.sum("total_sales")).first()[0]
    by_product = C.sales_by_product(e).agg(F.sum("total_sales")).first()[0]
    by_customer = C.customer_sales_summary(e).agg(F.sum("total_spent")).first()[0]
    by_state = C.state_sales_summary(e).agg(F.sum("sales")).first()[0]
    # lines need a country for the country table, a state as well for the state table, any owner for products
    assert by_state <= by_country == by_customer <= by_product
