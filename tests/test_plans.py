"""Physical plans: no Cartesian products, no Python in the hot path, pruned scans."""

from __future__ import annotations

import re

import pytest

from layercake.plans import cart_reports


def _plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_bronze_lines_do_not_read_thumbnails(spark, sf0001):
    from layercake.plans.carts import carts_record_raw
    from layercake.sources.feeds import read_carts

    schema = re.findall(r"ReadSchema: [^\n]*", _plan(spark, carts_record_raw(read_carts(spark, sf0001))))[0]
    assert "thumbnail" not in schema and "title" in schema


def test_orphan_owners_read_two_columns(spark, sf0001):
    plan = _plan(spark, cart_reports.orphan_cart_users_job(spark, sf0001))
    schemas = re.findall(r"ReadSchema: ([^\n]*)", plan)
    assert sorted(schemas) == ["struct<id:bigint,userId:bigint>", "struct<id:bigint>"]


def test_enrichment_join_splits_a_hot_owner(spark):
    """With broadcasting off, adaptive execution splits the skewed owner's partition."""
    from pyspark.sql import functions as F

    from layercake.operators import left_join_enrich

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # a third of all fact rows belong to owner 1
        facts = spark.range(400000).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000).alias("userId"),
            (F.col("id") * 1.5).alias("v"))
        owners = spark.range(5000).select(F.col("id").alias("userId"), F.concat(F.lit("n"), F.col("id")).alias("name"))
        out = left_join_enrich(facts, owners, on="userId")
        assert len(out.collect()) == 400000
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
