"""Star schema, standardized and released survey, and returning customers, on small tables made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from layercake.plans import customer_returns, star_schema, survey_release
from layercake.sources.feeds import read_survey, read_users
from layercake.sources.layers import LayerStore
from tests.helpers import rows_of

CART = ("id long, userId long, total string, products array<struct<id:long,title:string,price:string,quantity:string,total:string,"
        "discountPercentage:double,discountedTotal:string>>, fetched_at timestamp_ntz, landed_at timestamp_ntz, page_no int, pos_in_page int")


def at(day, month=3):
    return datetime(2026, month, day, 9)


def cart(key, owner, when, *lines):
    return key, owner, "1", [(p, title, "1", q, t, off, None) for p, title, q, t, off in lines], when, when, 1, 1


@pytest.fixture(scope="module")
def users(spark, sf0001):
    """User 1 moves on 10 March and is pulled without change on the 12th; user 2 is first seen on the 20th."""
    template = read_users(spark, sf0001).where("company.address.city IS NOT NULL").limit(1).drop("id", "fetched_at", "phone")
    pulls = spark.createDataFrame([(1, at(2), "a"), (1, at(10), "b"), (1, at(12), "b"), (2, at(20), "a")], "id long, fetched_at timestamp_ntz, phone string")
    return pulls.join(template)


def test_star_schema(spark, users):
    pen = (7, "pen", "1", "5", 0.0)
    rows = [
        cart(1, 1, at(1), pen), cart(1, 1, at(9), pen, pen, (7, "pen", "1.0", " 5 ", 0.0), (7, "pen", "1", "5", 2.0), (8, None, "1", "1", 0.0)),
        cart(2, 1, at(12), (None, "ink", "x", "inf", None)), cart(3, 2, at(4), pen), cart(4, 9, at(5), pen), cart(5, None, at(6), pen), cart(6, 1, at(7)),
    ]
    facts = star_schema.write_star_schema(LayerStore(spark), users, spark.createDataFrame(rows + rows[:2], CART))
    assert rows_of(facts) == sorted([
        (1, 1, at(2), 7, date(2026, 3, 9), 1.0, 5.0), (1, 1, at(2), 7, date(2026, 3, 9), 1.0, 5.0),
        (2, 1, at(10), None, date(2026, 3, 12), None, float("inf")), (3, 2, at(20), 7, date(2026, 3, 4), 1.0, 5.0),
        (4, 9, None, 7, date(2026, 3, 5), 1.0, 5.0)], key=repr)
    days = [r.order_date for r in spark.table("gold_layer.date_dimension").orderBy("order_date").collect()]
    assert days == [date(2026, 3, 4) + timedelta(days=k) for k in range(9)]
    assert rows_of(spark.table("gold_layer.product_dimension")) == [(7, "pen", 1.0)]
    assert spark.table("gold_layer.customer_dimension").count() == 3


def test_star_schema_without_carts(spark, users):
    store = LayerStore(spark)
    assert star_schema.write_star_schema(store, users.limit(0), spark.createDataFrame([], CART)).count() == 0
    assert store.table("gold_layer", "date_dimension").count() == 0


def test_broken_keys(spark):
    facts = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "item long")
    dimension = spark.createDataFrame([(1,), (2,), (2,), (4,)], "key long")
    assert rows_of(star_schema.broken_keys(facts, dimension, ["key"], ["item"])) == [(2, 2), (3, 0)]


@pytest.mark.parametrize(("text", "amount"), [
    ("$85k", 85000.0), ("59,500", 59500.0), ("1,234,567.5 €", 1234567.5), ("+1e5", 1e5), (".5K", 500.0),
    ("62000 per year", None), ("1,29", None), ("1234,567", None), ("$5$", None), ("-$5", None), ("", None), (None, None), ("inf", None), ("k", None), ("5 000", 5000.0)])
def test_salary_amount(spark, text, amount):
    assert spark.createDataFrame([(text,)], "t string").select(survey_release.salary_amount(F.col("t"))).first()[0] == amount


def test_one_spelling(spark):
    texts = ["Côte d'Ivoire", "côte d’ivoire ", " Côte d'Ivoire", "Peru", "PERU", "U.S.", "wales", "--", "", None]
    found = survey_release.one_spelling(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string"), "t", survey_release.COUNTRY_NAMES)
    assert [r.t for r in found.orderBy("k").collect()] == ["Côte d'Ivoire"] * 3 + ["PERU"] * 2 + ["United States", "United Kingdom", None, None, None]


def test_public_release(spark, sf0001):
    """Five alike in all answers, three and two alike but for the city, four alone in their country, one of them repeated."""
    answers = {c: F.lit("x") for c in ("gender", "age_range", "work_industry", "education", "years_overall", "work_state")}
    groups = [("A", "p", 5), ("A", "q", 3), ("A", None, 2), ("B", "p", 3), ("C", "p", 1)]
    rows = [(country, city, f"{country}{city}{k}") for country, city, n in groups for k in range(n)]
    template = read_survey(spark, sf0001).limit(1).withColumns(answers).drop("work_country", "work_city", "salary_text")
    responses = spark.createDataFrame(rows + rows[-1:], "work_country string, work_city string, salary_text string").join(template)
    found = survey_release.survey_public_release(responses)
    assert rows_of(found.groupBy("country", "city", "answers_kept").count()) == sorted([("A", "p", 8, 5), ("A", None, 7, 5)], key=repr)
    everything = survey_release.survey_public_release(responses, least=4)
    assert rows_of(everything.groupBy("country", "gender", "answers_kept").count()) == sorted([("A", "x", 8, 5), ("A", "x", 7, 5), (None, None, 0, 4)], key=repr)
    assert survey_release.survey_public_release(responses.limit(0)).count() == 0


def test_returning_customers(spark):
    """Owners of even number fill a cart every week, the others did once: the first are likelier to return."""
    rows = [(100 * u + w, u, datetime(2026, 3, 2 + u % 5) + timedelta(weeks=w)) for u in range(1, 61) for w in range(12 if u % 2 == 0 else 1)]
    rows += [(r[0], r[1], r[2] + timedelta(days=40)) for r in rows if r[1] == 1] + [(9999, None, at(5, 5)), (9998, 99, at(5, 5))]
    carts = spark.createDataFrame(rows, "id long, userId long, fetched_at timestamp_ntz")
    found = {r.userId: r for r in customer_returns.customer_return_prediction(carts.union(carts)).collect()}
    assert sorted(found) == list(range(1, 61)) and all(r.returned == (u % 2 == 0) for u, r in found.items())
    assert min(r.probability for u, r in found.items() if u % 2 == 0) > 0.8 > 0.2 > max(r.probability for u, r in found.items() if u % 2)
    one = customer_returns.customer_return_prediction(carts.where("userId = 2"))
    assert [(r.returned, 0 < r.probability < 1) for r in one.collect()] == [(True, True)]
    assert customer_returns.customer_return_prediction(carts.limit(0)).count() == 0
