"""Layer store: replace, append, fail mode, layer names, and job restart."""

from __future__ import annotations

import os
import uuid

import pytest

from layercake.plans import carts as C
from layercake.plans import survey as S
from layercake.sources.feeds import read_carts, read_survey, read_users
from layercake.sources.layers import LayerStore
from tests.helpers import rows_of


@pytest.fixture()
def store(spark, scratch):
    return LayerStore(spark, root=os.path.join(scratch, f"layers-{uuid.uuid4().hex}"))


def test_replace_changes_rows_and_schema(spark, store):
    store.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string"), "gold_layer", "t1")
    store.replace(spark.createDataFrame([(1.5,), (2.5,)], "x double"), "gold_layer", "t1")
    out = store.table("gold_layer", "t1")
    assert out.columns == ["x"] and out.count() == 2


def test_append_pads_missing_columns(spark, store):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    store.append(rows, "silver_layer", "t2")
    store.append(spark.createDataFrame([(4,), (5,)], "k int"), "silver_layer", "t2")
    got = rows_of(store.table("silver_layer", "t2"))
    assert len(got) == 5 and (4, None) in got and (5, None) in got


def test_repeated_batches_are_added_once(spark, store, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    store.append_once(rows, "silver_layer", "t6", "2026-03-02")
    store.append_once(rows, "silver_layer", "t6", "2026-03-02")
    more = spark.createDataFrame([(3,)], "k int")

    def stopped(*_):
        raise RuntimeError("stopped")

    sql = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda s, q, *a, **kw: stopped() if " ADD " in q else sql(s, q, *a, **kw))
    with pytest.raises(RuntimeError):
        store.append_once(more, "silver_layer", "t6", "it's day two")
    assert store.table("silver_layer", "t6").count() == 3
    monkeypatch.undo()
    for _ in range(2):
        store.append_once(more, "silver_layer", "t6", "it's day two")
    assert rows_of(store.table("silver_layer", "t6")) == [(1, "a"), (1, "a"), (2, None), (3, None)]
    with pytest.raises(ValueError):
        store.append_once(more.withColumn("x", more["k"]), "silver_layer", "t6", "b")


def test_fail_mode_leaves_table(spark, store):
    rows = spark.createDataFrame([(1,)], "k int")
    store.append(rows, "bronze_layer", "t3")
    with pytest.raises(ValueError):
        store.append(rows, "bronze_layer", "t3", mode="fail")
    assert store.table("bronze_layer", "t3").count() == 1


def test_unknown_layer_is_rejected(spark, store):
    with pytest.raises(ValueError):
        store.replace(spark.createDataFrame([(1,)], "k int"), "platinum_layer", "t4")
    assert not spark.catalog.databaseExists("platinum_layer")


def test_cart_job_restart_equals_one_run(spark, store, sf0001):
    users, carts = read_users(spark, sf0001), read_carts(spark, sf0001)
    whole = {r.table_name: r.row_count for r in C.CartSalesJob(store, users, carts).run().collect()}
    expected_gold = rows_of(store.table("gold_layer", "sales_by_product"))
    first = C.CartSalesJob(store, users, carts)
    first.run(["cust", "cart", "enrich"])
    resumed = C.CartSalesJob(store, users, carts, run_id=first.run_id)
    manifest = {r.table_name: r.row_count for r in resumed.run().collect()}
    assert manifest == whole and len(manifest) == 7
    assert rows_of(store.table("gold_layer", "sales_by_product")) == expected_gold
    again = {r.table_name: r.row_count for r in C.CartSalesJob(store, users, carts, run_id=first.run_id).run().collect()}
    assert again == whole


def test_cart_job_rejects_unknown_layer(spark, store, sf0001):
    with pytest.raises(ValueError):
        C.CartSalesJob(store, read_users(spark, sf0001), read_carts(spark, sf0001), gold="platinum_layer")


def test_survey_stage_failure_stops_gold(spark, store, sf0001):
    broken = read_survey(spark, sf0001).drop("work_country")
    job = S.SurveyJob(store, broken)
    with pytest.raises(KeyError):
        job.run()
    assert not store.exists("gold_layer", "country_salary_summary")


def test_survey_job_tables(spark, store, sf0001):
    manifest = {r.table_name: r.row_count for r in S.SurveyJob(store, read_survey(spark, sf0001)).run().collect()}
    assert set(manifest) == {"bronze_layer.survey_data", "silver_layer.survey_data_transformed",
                             "gold_layer.industry_salary_summary", "gold_layer.country_salary_summary",
                             "gold_layer.gender_salary_summary"}
    assert manifest["bronze_layer.survey_data"] == read_survey(spark, sf0001).count()


def test_partitioned_rewrite_replaces_one_day(spark, store):
    first = spark.createDataFrame([("2026-03-02", "A", 1.0), ("2026-03-03", "A", 2.0)], "d string, c string, v double")
    store.replace_partitions(first, "gold_layer", "daily", ["d"])
    store.replace_partitions(spark.createDataFrame([("2026-03-03", "B", 5.0)], "d string, c string, v double"),
                             "gold_layer", "daily", ["d"])
    got = sorted((r.d, r.c, r.v) for r in store.table("gold_layer", "daily").collect())
    assert got == [("2026-03-02", "A", 1.0), ("2026-03-03", "B", 5.0)]


def test_gold_failure_then_resume(spark, store, sf0001):
    users, carts = read_users(spark, sf0001), read_carts(spark, sf0001)
    C.CartSalesJob(store, users, carts).run()
    expected = {t: rows_of(store.table("gold_layer", t)) for t in C.GOLD_TABLES}

    class Stopping(C.CartSalesJob):
        def build(self, table):
            if table == "state_sales_summary":
                raise RuntimeError("stopped while building a gold table")
            return super().build(table)

    broken = Stopping(store, users, carts)
    with pytest.raises(RuntimeError):
        broken.run()
    resumed = C.CartSalesJob(store, users, carts, run_id=broken.run_id).run()
    assert resumed.count() == 7
    for t in C.GOLD_TABLES:
        assert rows_of(store.table("gold_layer", t)) == expected[t]


def test_managed_table_is_not_replaced(spark, store):
    store.ensure_layer("gold_layer")
    spark.createDataFrame([(1,)], "k int").write.saveAsTable("gold_layer.someone_elses")
    with pytest.raises(ValueError):
        store.replace(spark.createDataFrame([(2,)], "k int"), "gold_layer", "someone_elses")
    assert [r.k for r in spark.table("gold_layer.someone_elses").collect()] == [1]
