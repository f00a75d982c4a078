"""Hand-derived cases for the cart pipeline, built as nested feed rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from layercake.plans import carts as C
from tests.helpers import assert_same_rows, rows_of

USER_SCHEMA = (
    "id bigint, firstName string, lastName string, age bigint, gender string, email string, "
    "phone string, username string, company struct<address: struct<city: string, state: string, "
    "stateCode: string, country: string>>, fetched_at timestamp_ntz, page_no int, pos_in_page int"
)
CART_SCHEMA = (
    "id bigint, userId bigint, total string, products array<struct<id: bigint, title: string, "
    "price: string, quantity: string, total: string, discountPercentage: double, "
    "discountedTotal: string, thumbnail: string>>, fetched_at timestamp_ntz"
)
T0 = datetime(2026, 3, 2, 8, 0, 0)


def user(uid, first, last, state, country, pos):
    company = {"address": {"city": "C", "state": state, "stateCode": "S", "country": country}}
    return (uid, first, last, 30, "female", f"u{uid}@x.io", "555", f"u{uid}", company, T0, 1, pos)


# made-up user records for the test, one per rule they exercise
USERS = [
    user(1, "Ada", "Stone", "Texas", "United States", 0),
    user(1, "Later", "Copy", "Ontario", "Canada", 5),  # stale copy later in read order
    user(2, None, "Reed", "Texas", "United States", 1),
    user(3, None, None, "Ontario", "Canada", 2),
    user(4, "\tKim", "Vale　", None, None, 3),
    user(5, "Lee", "Park", None, "Canada", 4),
    user(6, "Max", "Idle", "Ohio", "United States", 6),
]


def line(pid, title, price, qty, total, disc=0.0):
    return {"id": pid, "title": title, "price": price, "quantity": qty, "total": total,
            "discountPercentage": disc, "discountedTotal": None, "thumbnail": "t"}


# made-up carts for the test; each cart's own total (999) must never reach gold
CARTS = [
    (10, 1, "999", [line(100, "Lamp", "10", "2", "20"), line(100, "Lamp", "10", "2", "20"),
                    line(101, "Desk", "30", "1", "30")], T0),
    (11, 1, "999", [line(100, "Lamp", "10", "1", "10"), line(100, "Lamp", "10", "1", "10", 5.0)], T0),
    (12, 2, "999", [line(101, "Desk", "30", "2", "60"), line(101, "Desk", "30", "2", "60.0"),
                    line(102, None, "5", "1", "5")], T0),
    (13, 3, "999", [line(103, "Mug", "5", None, "15"), line(100, "Lamp", "10", "0", "0")], T0),
    (14, 4, "999", [line(101, "Desk", "30", "1", "30")], T0),
    (15, 5, "999", [line(100, "Lamp", "10", "4", " 40 "), line(101, "Desk", "30", "1", "oops")], T0),
    (16, 99, "999", [line(100, "Lamp", "10", "5", "50")], T0),
    (17, None, "999", [line(100, "Lamp", "10", "1", "10")], T0),
    (18, 2, "999", [], T0),
    (19, 2, "999", None, T0),
]


@pytest.fixture(scope="module")
def enriched(spark):
    users = spark.createDataFrame(USERS, USER_SCHEMA)
    carts = spark.createDataFrame(CARTS, CART_SCHEMA)
    return C.enriched_from_feeds(users, carts).cache()


def test_bronze_counts(spark):
    users = spark.createDataFrame(USERS, USER_SCHEMA)
    carts = spark.createDataFrame(CARTS, CART_SCHEMA)
    assert C.customer_details_raw(users).count() == 7
    assert C.carts_record_raw(carts).count() == 15
    assert "thumbnail" not in C.carts_record_raw(carts).columns


def test_silver(enriched):
    assert enriched.columns == C.SILVER_COLUMNS
    assert enriched.count() == 11
    names = {r.userId: r.customer_name for r in enriched.select("userId", "customer_name").collect()}
    assert names[3] == "" and names[4] == "Kim Vale" and names[99] is None and names[1] == "Ada Stone"


def test_sales_by_country(enriched):
    assert_same_rows(rows_of(C.sales_by_country(enriched)),
                     [("Canada", 55.0, 4.0, 2), ("United States", 130.0, 7.0, 3)])


def test_sales_by_product(enriched):
    assert_same_rows(rows_of(C.sales_by_product(enriched)),
                     [(100, "Lamp", 130.0, 13.0, 5), (101, "Desk", 120.0, 4.0, 3), (103, "Mug", 15.0, 0.0, 1)])


def test_customer_sales_summary(enriched):
    assert_same_rows(rows_of(C.customer_sales_summary(enriched)), [
        (1, "Ada Stone", "United States", 70.0, 2), (2, "Reed", "United States", 60.0, 1),
        (5, "Lee Park", "Canada", 40.0, 1), (3, "", "Canada", 15.0, 1)])


def test_state_sales_summary(enriched):
    assert_same_rows(rows_of(C.state_sales_summary(enriched)),
                     [("United States", "Texas", 2, 130.0), ("Canada", "Ontario", 1, 15.0)])


def test_unit_price(enriched):
    got = {(r.cart_id, r.product_id, r.product_quantity): r.unit_price
           for r in C.cart_line_unit_price(enriched).collect()}
    assert got[(13, 100, 0.0)] is None
    assert got[(13, 103, None)] is None
    assert got[(10, 100, 2.0)] == 10.0


def test_gold_of_empty_silver(enriched):
    empty = enriched.limit(0)
    for build in C.GOLD_TABLES.values():
        out = build(empty)
        assert out.count() == 0 and len(out.columns) >= 4


def test_results_ignore_partitioning(enriched):
    a = rows_of(C.sales_by_product(enriched))
    b = rows_of(C.sales_by_product(enriched.repartition(7, "cart_id")))
    assert a == b
