"""Reports on fetching, record fields, trends, data quality and pay, against results worked out by hand."""

import json
import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number
from layercake.plans import cart_trends, pay_gap, quality
from layercake.plans.carts import enriched_from_feeds, gold_input
from layercake.plans.survey import survey_data_transformed
from layercake.sources.feeds import read_carts, read_survey, read_users
from tests.helpers import close, rows_of

RESPONSE = "endpoint string, http_status int, fetched_at timestamp_ntz, body string"
CART = ("id long, userId long, total string, products array<struct<id:long,title:string,price:string,quantity:string,total:string>>, "
        "fetched_at timestamp_ntz, landed_at timestamp_ntz, page_no int, pos_in_page int")
at = lambda month, day: datetime(2026, month, day, 9)


def cart(key, owner, when, *lines):
    return key, owner, "1", [(p, f"p{p}", "1", q, t) for p, q, t in lines], when, when, 1, 1


def test_abandoned_carts(spark):
    rows = [
        cart(1, 1, at(3, 1), (7, "1", "1"), (8, None, "1")), cart(1, 1, at(3, 5), (8, None, "2"), (7, "1", "1")),
        cart(2, 1, at(3, 1), (7, "1", "1")), cart(2, 1, at(3, 2), (7, "2", "1")), cart(2, 1, at(3, 4), (7, "2", "1")),
        cart(3, 1, at(3, 1)), (3, 1, "1", None, at(3, 2), at(3, 2), 1, 1),
    ]
    found = cart_trends.cart_abandonment_by_day(spark.createDataFrame(rows + rows[:2], CART))
    assert rows_of(found) == [(date(2026, 3, 1), 2, 2, 1), (date(2026, 3, 2), 1, 1, 0)]


@pytest.fixture(scope="module")
def users(spark, sf0001):
    """Real columns with three made-up users; user 3 has no company."""
    template = read_users(spark, sf0001).where("company.address.country IS NOT NULL").limit(1)
    ids = F.explode(F.array(*[F.lit(k).cast("long") for k in (1, 2, 3)]))
    rows = template.withColumn("id", ids).withColumn("fetched_at", F.lit("2026-03-20").cast("timestamp_ntz"))
    return rows.withColumn("company", F.when(F.col("id") != 3, F.col("company")))


def test_lifetime_value(spark, users):
    rows = [cart(1, 1, at(3, 1), (7, "1", "5")), cart(1, 1, at(5, 1), (7, "1", "5"), (8, "1", "2.5")), cart(2, 1, at(5, 2), (7, "1", "inf")),
            cart(3, 2, at(4, 2), (7, "1", "4")), cart(4, 9, at(4, 2), (7, "1", "4")), cart(5, 3, at(2, 2), (7, "1", "none"))]
    found = cart_trends.customer_lifetime_value(users, spark.createDataFrame(rows, CART))
    march, inf = date(2026, 3, 1), math.inf
    assert rows_of(found) == [(1, march, 0, 1, 7.5, 7.5), (1, march, 2, 1, inf, inf), (2, march, 0, 0, 0.0, 0.0),
                              (2, march, 1, 1, 4.0, 4.0), (3, date(2026, 2, 1), 0, 0, 0.0, 0.0)]


def test_line_outcomes(spark, users):
    lines = [(7, "1", "5"), (7, "1.0", "5"), (7, "1", "5"), (8, "1", "x")]
    rows = [cart(1, 1, at(3, 1), *lines), cart(2, None, at(3, 1), *lines), cart(3, 9, at(3, 1), (7, "1", "5")), cart(4, 3, at(3, 1), (7, "1", "5")),
            (5, 1, "1", [(7, None, "1", "1", "1")] * 2, at(3, 1), at(3, 1), 1, 1)]
    found = quality.cart_line_outcomes(users, spark.createDataFrame(rows, CART)).groupBy("outcome").agg(F.sum("copies"))
    assert dict(rows_of(found)) == {"ok": 1, "repeated": 2, "no_total": 1, "no_owner": 4, "unknown_owner": 1, "no_country": 1, "no_product_name": 2}


def test_revenue_changes(spark, users):
    """Made-up carts: user 1 stays from March to April, user 2 leaves and comes back in May."""
    rows = [cart(1, 1, at(3, 1), (7, "1", "10")), cart(1, 1, at(4, 9), (7, "1", "10")), cart(2, 2, at(3, 2), (7, "1", "5")), cart(3, 1, at(4, 3), (7, "1", "4")),
            cart(4, 2, at(4, 3), (7, "1", "inf")), cart(5, 2, at(5, 3), (7, "1", "7")), cart(6, 3, at(6, 3), (7, "1", "9"))]
    found = cart_trends.revenue_change_by_country(users, spark.createDataFrame(rows, CART))
    assert rows_of(found.drop("country")) == [(date(2026, 4, 1), 15.0, 4.0, 0.0, -5.0, -6.0), (date(2026, 5, 1), 4.0, 7.0, 7.0, -4.0, 0.0)]
    assert cart_trends.revenue_change_by_country(users, spark.createDataFrame(rows[:1], CART)).count() == 0


def test_revenue_changes_with_odd_rows(spark, users):
    """Made-up carts: one pulled at no known time in a country without others, repeated ones, and lines without an owner or a title."""
    place = F.when(F.col("id") == 2, "Elsewhere").otherwise("Here")
    placed = users.withColumn("company", F.col("company").withField("address.country", place))
    unowned = cart(4, None, at(4, 2), (7, "1", "50"))
    rows = [cart(1, 1, at(3, 1), (7, "1", "10")), cart(2, 1, at(5, 1), (7, "1", "4"), (7, "1", "4")), cart(2, 1, at(5, 1), (7, "1", "4")),
            cart(3, 2, None, (7, "1", "3")), unowned, (5, 1, "1", [(7, None, "1", "1", "9")], at(4, 1), at(4, 1), 1, 1), (6, 1, "1", None, at(6, 1), at(6, 1), 1, 1)]
    found = cart_trends.revenue_change_by_country(placed, spark.createDataFrame(rows, CART))
    april, may = date(2026, 4, 1), date(2026, 5, 1)
    assert rows_of(found) == [("Elsewhere", april, 0.0, 0.0, 0.0, 0.0, 0.0), ("Elsewhere", may, 0.0, 0.0, 0.0, 0.0, 0.0),
                              ("Here", april, 10.0, 0.0, 0.0, -10.0, 0.0), ("Here", may, 0.0, 4.0, 4.0, 0.0, 0.0)]


def test_revenue_changes_read_the_feeds_once(spark, sf0001):
    """The rows come from sums for each country and month, not from the lines again."""
    plan = cart_trends.revenue_change_by_country_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan


def test_quality_counts_add_up(spark, sf0001):
    found = {(r.feed, r.outcome): r.row_count for r in quality.data_quality_checks_job(spark, sf0001).collect()}
    users, carts, survey = read_users(spark, sf0001), read_carts(spark, sf0001), read_survey(spark, sf0001)
    assert found["carts", "ok"] == gold_input(enriched_from_feeds(users, carts)).where("country IS NOT NULL").count()
    assert found["survey", "ok"] == survey.where(coerce_text_number("salary_text").isNotNull()).count()
    assert sum(n for (feed, _), n in found.items() if feed == "carts") == carts.select(F.explode("products")).count()
    assert sum(n for (feed, _), n in found.items() if feed == "survey") == survey.count()


def test_demand_forecast_beats_last_week(spark, sf001):
    rows = cart_trends.product_demand_forecast_job(spark, sf001).toPandas()
    carts = read_carts(spark, sf001)
    last = cart_trends.product_demand_forecast(carts, date(2026, 5, 4), 1).select("product_id", F.col("units").alias("last")).toPandas()
    rows = rows.merge(last, "left", "product_id").fillna({"last": 0.0})
    new = rows.product_id.isin(last.product_id)
    error = lambda c: float(np.sqrt(((rows[c] - rows.units)[new] ** 2).mean()))
    assert len(rows) == 3 * rows.product_id.nunique() and (rows.predicted_units >= 0).all()
    assert error("predicted_units") <= 0.9 * error("last")


def test_pay_gap_equals_least_squares(spark, sf001):
    """Against a dense fit in numpy over one column per answer."""
    silver = survey_data_transformed(read_survey(spark, sf001))
    found = {r.gender: r for r in pay_gap.adjusted_gender_pay_gap(silver).collect()}
    rows = silver.withColumn("salary", coerce_text_number("annual_salary")).where(
        "currency = 'USD' AND salary BETWEEN 10000 AND 1000000 AND gender IS NOT NULL").toPandas()
    columns, names = [np.ones(len(rows))], [None]
    for c in ("gender", "industry", "total_years_experience", "education_level"):
        values = rows[c].fillna("(none)")
        for v in values.unique():
            columns.append((values == v).to_numpy(float))
            names.append((c, v))
    design, y = np.array(columns).T, np.log(rows.salary.to_numpy())
    effects = dict(zip(names, np.linalg.lstsq(design, y, rcond=None)[0]))
    means = rows.assign(y=y).groupby("gender").y.mean()
    assert set(found) == set(means.index) and found["Man"].adjusted_ratio == 1
    for gender, r in found.items():
        assert close(r.raw_ratio, float(np.exp(means[gender] - means["Man"])), 1e-9)
        assert r.adjusted_ratio is None or close(r.adjusted_ratio, float(np.exp(effects["gender", gender] - effects["gender", "Man"])), 1e-6)


def test_pay_gap_that_rows_do_not_determine(spark):
    """Made-up answers: women and men share no industry, so only the raw ratio is known."""
    schema = "annual_salary string, currency string, gender string, industry string, total_years_experience string, education_level string"
    rows = [("20000", "USD", "Man", "a", None, "x"), ("40000", "USD", "Woman", "b", None, "x"), ("9", "USD", "Other", "b", None, "x")]
    found = rows_of(pay_gap.adjusted_gender_pay_gap(spark.createDataFrame(rows, schema)))
    assert found == [("Man", 1, 1.0, 1.0), ("Woman", 1, 2.0, None)]
    assert rows_of(pay_gap.adjusted_gender_pay_gap(spark.createDataFrame(rows[1:], schema))) == [("Woman", 1, None, None)]
    assert rows_of(pay_gap.adjusted_gender_pay_gap(spark.createDataFrame([], schema))) == []
