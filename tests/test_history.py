"""Merging daily pulls one at a time gives the batch current-customer table."""

from __future__ import annotations

from pyspark.sql import functions as F

from layercake.plans import customer_history as H
from layercake.sources.feeds import read_users
from tests.helpers import assert_same_rows, rows_of


def test_merging_pulls_in_order_equals_batch(spark, sf0001):
    users = read_users(spark, sf0001)
    days = sorted(r.d for r in users.select(F.col("fetched_at").cast("date").alias("d")).distinct().collect())[:6]
    subset = users.where(F.col("fetched_at").cast("date").isin(days)).cache()
    current = None
    for day in days:
        pull = subset.where(F.col("fetched_at").cast("date") == day)
        current = H.current_customers(pull) if current is None else H.merge_pull(current, pull)
        current = current.cache()
    expected = rows_of(H.current_customers(subset))
    assert_same_rows(rows_of(current), expected)
    again = H.merge_pull(current, subset.where(F.col("fetched_at").cast("date") == days[-1]))
    assert_same_rows(rows_of(again), expected)


def test_merging_pulls_into_history_equals_batch(spark, sf0001):
    users = read_users(spark, sf0001)
    days = sorted(r.d for r in users.select(F.col("fetched_at").cast("date").alias("d")).distinct().collect())[:6]
    subset = users.where(F.col("fetched_at").cast("date").isin(days)).cache()
    history = None
    for day in days:
        pull = subset.where(F.col("fetched_at").cast("date") == day)
        history = H.customer_history_scd2(pull) if history is None else H.merge_history(history, pull)
        # a stored history table is read fresh each day; checkpoint stands in for that here
        history = history.checkpoint()
    expected = rows_of(H.customer_history_scd2(subset))
    assert_same_rows(rows_of(history), expected)
    again = H.merge_history(history, subset.where(F.col("fetched_at").cast("date") == days[-1]))
    assert_same_rows(rows_of(again), expected)


def test_as_of_day_job_rerun_replaces_days(spark, sf0001):
    first = rows_of(H.sales_by_country_as_of_day_job(spark, sf0001))
    second = rows_of(H.sales_by_country_as_of_day_job(spark, sf0001))
    assert first == second and len(first) > 0


def test_jobs_merge_the_last_pull_into_stored_tables(spark, sf0001):
    users = read_users(spark, sf0001)
    assert_same_rows(rows_of(H.customer_current_upsert_job(spark, sf0001)), rows_of(H.current_customers(users)))
    assert_same_rows(rows_of(H.customer_history_scd2_job(spark, sf0001)), rows_of(H.customer_history_scd2(users)))
