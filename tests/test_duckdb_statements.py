"""Each query with a DuckDB statement beside it gives the same rows at sf0.01."""

from __future__ import annotations

import os

import pytest

from layercake.plans import cart_reports as R
from layercake.plans import carts as C
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

PLANS = os.path.join(os.path.dirname(__file__), "..", "layercake", "plans")
SOURCES = os.path.join(os.path.dirname(__file__), "..", "layercake", "sources")
STREAMING = os.path.join(os.path.dirname(__file__), "..", "layercake", "streaming")
TABLES = ["user_feed", "cart_feed", "api_responses", "survey_responses"]

QUERIES = {
    "cart_user_enriched": lambda s, d: C._enriched(s, d),
    "sales_by_country": lambda s, d: C.sales_by_country(C._enriched(s, d)),
    "sales_by_product": lambda s, d: C.sales_by_product(C._enriched(s, d)),
    "customer_sales_summary": lambda s, d: C.customer_sales_summary(C._enriched(s, d)),
    "state_sales_summary": lambda s, d: C.state_sales_summary(C._enriched(s, d)),
    "cart_line_unit_price": C.cart_line_unit_price_job,
    "top_products_per_country": R.top_products_per_country_job,
    "top_customers_by_spend": R.top_customers_by_spend_job,
    "customer_spend_deciles": R.customer_spend_deciles_job,
    "cart_rank_within_customer": R.cart_rank_within_customer_job,
    "sales_rollup_country_state": R.sales_rollup_country_state_job,
    "revenue_by_age_band_gender": R.revenue_by_age_band_gender_job,
    "state_customer_reach": R.state_customer_reach_job,
    "email_domain_customers": R.email_domain_customers_job,
    "country_name_variants": R.country_name_variants_job,
    "orphan_cart_users": R.orphan_cart_users_job,
    "users_without_carts": R.users_without_carts_job,
    "cart_latest_state": R.cart_latest_state_job,
    "basket_size_distribution": R.basket_size_distribution_job,
    "cart_total_reconciliation": R.cart_total_reconciliation_job,
    "line_total_check": R.line_total_check_job,
    "discount_by_product": R.discount_by_product_job,
    "product_price_variants": R.product_price_variants_job,
    "daily_cart_activity": R.daily_cart_activity_job,
    "late_landing_report": R.late_landing_report_job,
    "duplicate_line_report": R.duplicate_line_report_job,
    "measure_parse_failures": R.measure_parse_failures_job,
    "product_revenue_moving_average": R.product_revenue_moving_average_job,
    "cart_refetch_diff": R.cart_refetch_diff_job,
    "sales_by_normalized_country": R.sales_by_normalized_country_job,
}


ALL = {**QUERIES}


@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_duckdb_statement(spark, sf001, name):
    path = os.path.join(PLANS, f"{name}.sql")
    for folder in (SOURCES, STREAMING):
        if not os.path.exists(path):
            path = os.path.join(folder, f"{name}.sql")
    if not os.path.exists(path):
        pytest.skip("no DuckDB statement")
    sql = open(path).read()
    expected = duckdb_rows(sql, sf001, TABLES)
    actual = rows_of(ALL[name](spark, sf001))
    assert_same_rows(actual, expected)
