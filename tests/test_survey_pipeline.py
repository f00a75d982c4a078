"""Hand-derived cases for the survey pipeline."""

from __future__ import annotations

from datetime import datetime

import pytest

from layercake.plans import survey as S
from tests.helpers import assert_same_rows, rows_of

SHORT = [short for _, short, _ in S.SILVER_SOURCES]


def response(ts, industry, salary, currency, other, country, gender):
    row = {c: f"{c}-x" for c in SHORT}
    row.update(submitted_at=ts, work_industry=industry, salary_text=salary, currency_choice=currency,
               currency_write_in=other, work_country=country, gender=gender)
    return tuple(row[c] for c in SHORT)


# made-up survey responses for the test
ROWS = [
    response(datetime(2024, 3, 1, 11, 2, 10), "Tech", "100000", "USD", None, "USA", "Woman"),
    response(datetime(2024, 3, 1, 11, 2, 10), "Tech", "100000", "USD", None, "USA", "Woman"),
    response(datetime(2024, 3, 1, 23, 59, 59), "Tech", "40000", "GBP", None, "UK", "Man"),
    response(datetime(2024, 3, 2, 0, 0, 0), "tech", "70000", "USD", None, "usa", "Woman"),
    response(datetime(2024, 3, 2, 8, 0, 0), "Health", "55,000", "USD", None, "USA", "Man"),
    response(datetime(2024, 3, 2, 9, 0, 0), None, "40000", "USD", None, "USA", "Non-binary"),
    response(datetime(2024, 3, 2, 10, 0, 0), "Health", "0", "Other", "INR", "India", None),
    response(datetime(2024, 3, 2, 11, 0, 0), "Law", None, "USD", None, "USA", "Woman"),
    response(datetime(2024, 3, 2, 12, 0, 0), None, "3e4", "GBP", None, "UK", "Man"),
]
SCHEMA = ", ".join(f"`{c}` {'timestamp_ntz' if c == 'submitted_at' else 'string'}" for c in SHORT)


@pytest.fixture(scope="module")
def silver(spark):
    return S.survey_data_transformed(spark.createDataFrame(ROWS, SCHEMA)).cache()


def test_silver_shape(silver):
    assert silver.columns == S.SILVER_COLUMNS
    days = sorted(str(r.survey_date) for r in silver.collect())
    assert days.count("2024-03-01") == 3 and days.count("2024-03-02") == 6
    assert {r.other_currency for r in silver.collect()} == {None, "INR"}


def test_literal_currency(spark):
    lit = S.survey_data_transformed(spark.createDataFrame(ROWS, SCHEMA), other_currency_literal=True)
    assert {r.other_currency for r in lit.collect()} == {S.OTHER_CURRENCY_QUESTION}


def test_industry(silver):
    assert_same_rows(rows_of(S.industry_salary_summary(silver)),
                     [("Health", 0.0, 1), ("Tech", 80000.0, 3), ("tech", 70000.0, 1)])


def test_country(silver):
    assert_same_rows(rows_of(S.country_salary_summary(silver)),
                     [("India", 0.0, 1), ("UK", 35000.0, 2), ("USA", 80000.0, 3), ("usa", 70000.0, 1)])


def test_gender(silver):
    assert_same_rows(rows_of(S.gender_salary_summary(silver)),
                     [("Man", 35000.0, 2), ("Non-binary", 40000.0, 1), ("Woman", 90000.0, 3)])


def test_question_headers(spark):
    questions = [q for _, _, q in S.SILVER_SOURCES]
    # cut headers get an invented ending, as a worksheet would carry the full question
    long = [q + "continued text" if len(q.encode()) == 63 else q for q in questions]
    df = spark.createDataFrame(ROWS, SCHEMA).toDF(*long)
    out = S.survey_data_transformed(df)
    assert out.columns == S.SILVER_COLUMNS
    assert_same_rows(rows_of(S.gender_salary_summary(out)),
                     [("Man", 35000.0, 2), ("Non-binary", 40000.0, 1), ("Woman", 90000.0, 3)])


def test_missing_column_fails(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).drop("work_country")
    with pytest.raises(KeyError):
        S.survey_data_transformed(df)


def test_header_resolution(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = dict(S.resolve_survey_headers(df.columns))
    assert got["survey_date"] == "submitted_at" and got["race"] == "race" and len(got) == 18
