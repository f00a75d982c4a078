"""Daily loads of the cart job against full rebuilds. All users and carts are made up for the tests."""

from __future__ import annotations

import os
import random
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from layercake.plans import carts as C
from layercake.plans.cart_loads import SUMMARIES, CartDays
from layercake.sources.feeds import read_carts, read_users
from layercake.sources.layers import LayerStore
from tests.helpers import assert_same_rows, rows_of
from tests.test_cart_pipeline import CART_SCHEMA, USER_SCHEMA, line, user

DAY = datetime(2026, 3, 2, 8)


@pytest.fixture()
def days(spark, scratch):
    return CartDays(LayerStore(spark, root=os.path.join(scratch, f"loads-{uuid.uuid4().hex}")), f"load_{uuid.uuid4().hex[:8]}")


def feeds(spark, users, carts):
    """Feeds from (day, user record) and (day, cart)."""
    own = [(*r[:9], DAY + timedelta(d), *r[10:]) for d, r in users]
    pulled = [(*r[:4], DAY + timedelta(d), DAY + timedelta(d)) for d, r in carts]
    return spark.createDataFrame(own, USER_SCHEMA), spark.createDataFrame(pulled, f"{CART_SCHEMA}, landed_at timestamp_ntz")


def assert_equals_rebuild(days, users, carts):
    silver = C.enriched_from_feeds(users, carts)
    assert_same_rows(rows_of(days.store.table("silver_layer", "cart_user_enriched")), rows_of(silver))
    for table in SUMMARIES:
        shown, built = days.store.table("gold_layer", table), C.GOLD_TABLES[table](silver)
        assert shown.columns == built.columns
        assert_same_rows(rows_of(shown), rows_of(built))


def test_customer_after_their_cart(spark, days):
    """Worked by hand: user 2 is first pulled on the third day, after two carts."""
    users = [(0, user(1, "Ada", "Stone", "Texas", "United States", 0)), (2, user(2, "Bo", "Reed", "Ohio", "Canada", 0)), (2, user(1, "New", "Name", "Ohio", "Canada", 1))]
    carts = [
        (0, (10, 1, "9", [line(100, "Lamp", "10", "2", "20"), line(101, "Desk", "30", "1", None)])),
        (0, (11, 2, "9", [line(100, "Lamp", "10", "1", "10")])),
        (1, (11, 2, "9", [line(100, "Lamp", "10", "1", "10"), line(102, "Mug", "5", "1", "x")])),
        (3, (12, 2, "9", [line(100, "Lamp", "10", "3", "30")])),
        (3, (10, 1, "9", [line(100, "Lamp", "10", "2", "20")])),
    ]
    users, carts = feeds(spark, users, carts)
    expected = [(date(2026, 3, 2), 3, 0, 1), (date(2026, 3, 3), 1, 0, 0), (date(2026, 3, 4), 0, 2, 1), (date(2026, 3, 5), 1, 0, 1)]
    for k in range(4):
        until = F.lit(DAY + timedelta(k, 3600)).cast("timestamp_ntz")
        ledger = days.load(users.where(F.col("fetched_at") < until), carts.where(F.col("landed_at") < until))
        assert rows_of(ledger) == expected[: k + 1]
    assert_equals_rebuild(days, users, carts)
    shown = {r["country"]: (r["total_sales"], r["total_orders"]) for r in days.store.table("gold_layer", "sales_by_country").collect()}
    assert shown == {"United States": (20.0, 1), "Canada": (40.0, 2)}

    us, canada = "United States", "Canada"
    assert rows_of(days.country_history()) == sorted([
        *((date(2026, 3, d), us, 20.0, 2.0, 1) for d in (2, 3, 4, 5)), (date(2026, 3, 4), canada, 10.0, 1.0, 1), (date(2026, 3, 5), canada, 40.0, 4.0, 2)], key=repr)

    before = days.committed()
    assert rows_of(days.load(users, carts)) == expected and days.committed() == before
    at_once = CartDays(days.store, f"{days.name}_at_once")
    assert rows_of(at_once.load(users, carts)) == expected
    C.CartSalesJob(days.store, users, carts).run()  # full tables take the place of the views
    assert days.store.table("gold_layer", "sales_by_country").count() == 2


def test_any_split_of_days_gives_the_same(spark, days):
    rng = random.Random(1)
    users = [(rng.randrange(6), user(k % 12, rng.choice(["A", None]), f"n{k}", rng.choice(["S", "T", None]), rng.choice(["X", "Y", "", None]), k)) for k in range(30)]
    carts = [(rng.randrange(6), (rng.randrange(15), rng.choice([*range(14), None]), "9", [
        line(rng.randrange(5), rng.choice(["Lamp", "Mug", None]), "1", rng.choice(["1", "2", None]), rng.choice(["0.1", "0.2", "inf", "oops", "1e300"]), rng.choice([0.0, 5.0]))
        for _ in range(rng.randrange(4))])) for _ in range(80)]
    users, carts = feeds(spark, users, carts)
    for until in (3, 6):
        end = F.lit(DAY + timedelta(until - 1, 3600)).cast("timestamp_ntz")
        ledger = days.load(users.where(F.col("fetched_at") < end), carts.where(F.col("landed_at") < end))
    assert_equals_rebuild(days, users, carts)
    ledger = rows_of(ledger)
    assert sum(r[1] for r in ledger) == days.store.table("silver_layer", "cart_user_enriched").count()
    assert rows_of(CartDays(days.store, f"{days.name}_at_once").load(users, carts)) == ledger
    # An older day that comes late: everything is loaded anew.
    late = CartDays(days.store, f"{days.name}_late")
    late.load(users.where(F.col("fetched_at") >= F.lit(DAY + timedelta(2)).cast("timestamp_ntz")), carts.where(F.col("landed_at") >= F.lit(DAY + timedelta(2)).cast("timestamp_ntz")))
    assert rows_of(late.load(users, carts)) == ledger
    assert_equals_rebuild(late, users, carts)


@pytest.mark.parametrize("step", ["days", "runs"])
def test_stopped_run_leaves_nothing_and_can_be_repeated(spark, days, monkeypatch, step):
    users, carts = feeds(spark, [(k, user(k, "A", f"n{k}", "S", "X", k)) for k in range(3)],
                         [(k % 2, (k, 2 - k % 3, "9", [line(k, "Lamp", "1", "1", "1")])) for k in range(6)])
    first = F.lit(DAY + timedelta(0, 3600)).cast("timestamp_ntz")
    days.load(users.where(F.col("fetched_at") < first), carts.where(F.col("landed_at") < first))
    write, append = LayerStore.replace_partitions, LayerStore.append

    def stopping(method):
        def run(store, rows, layer, table, *args, **kw):
            if table.endswith(f"_{step}"):
                raise RuntimeError("stopped")
            return method(store, rows, layer, table, *args, **kw)
        return run

    monkeypatch.setattr(LayerStore, "replace_partitions", stopping(write))
    monkeypatch.setattr(LayerStore, "append", stopping(append))
    with pytest.raises(RuntimeError):
        days.load(users, carts)
    assert_equals_rebuild(days, users.where(F.col("fetched_at") < first), carts.where(F.col("landed_at") < first))
    monkeypatch.undo()
    days.load(users, carts)
    assert_equals_rebuild(days, users, carts)


def test_loads_of_the_feeds_equal_a_rebuild(spark, days, sf001):
    users, carts = read_users(spark, sf001), read_carts(spark, sf001)
    for until in ("2026-04-15", "2027-01-01"):
        ledger = days.load(users.where(F.col("fetched_at") < until), carts.where(F.col("landed_at") < until))
    assert_equals_rebuild(days, users, carts)
    history = days.country_history().where(F.col("load_date") == ledger.agg(F.max("load_date")).first()[0])
    assert_same_rows(rows_of(history.drop("load_date")), rows_of(days.store.table("gold_layer", "sales_by_country")))
    found = [r["load_date"] for r in ledger.collect()]
    assert len(found) == len(set(found)) > 90


def test_partitions_follow_the_rows(spark, days, monkeypatch):
    """More lines are loaded in more partitions; the session's own number is back afterwards."""
    from functools import partial

    from layercake.plans import cart_loads

    key, seen = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(key)
    monkeypatch.setattr(cart_loads, "partitions_for", partial(cart_loads.partitions_for, each=2))
    monkeypatch.setattr(CartDays, "_run", lambda *_: seen.append(int(spark.conf.get(key))))
    monkeypatch.setattr(CartDays, "_show", lambda _: None)
    lines = [line(k, "Lamp", "10", "1", "10") for k in range(99)]
    days.load(*feeds(spark, [(0, user(1, "Ada", "Stone", "Texas", "United States", 0))], [(1, (10, 1, "9", lines))]))
    assert seen == [50] and spark.conf.get(key) == before
