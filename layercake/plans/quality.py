"""Why cart lines and survey responses do not reach the gold tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number
from layercake.operators import quote
from layercake.plans.carts import LINE_RENAMES, MEASURES, carts_record_raw, clean_customers, customer_details_raw
from layercake.plans.survey import survey_data
from layercake.sources.feeds import read_carts, read_survey, read_users
from layercake.sources.layers import LayerStore


def cart_line_outcomes(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Bronze cart lines with their ``outcome`` and how many rows share both (``copies``).

    Lines are repeats when they are equal after the silver stage's number coercion. One of
    them is kept; the others are 'repeated'. Equal bronze rows are counted before they are
    compared, so a line repeated many times is one row by then.
    """
    raw = carts_record_raw(carts).drop("loading_datetime")
    columns = raw.columns
    rows = raw.groupBy(*[quote(c) for c in columns]).agg(F.count(F.lit(1)).alias("copies"))
    measures = ["cart_total", *[old for old, new in LINE_RENAMES.items() if new in MEASURES]]
    rows = rows.withColumns({f"_{c}": coerce_text_number(c) for c in measures})
    same = [f"_{c}" if c in measures else quote(c) for c in columns]
    kept = F.row_number().over(Window.partitionBy(*same).orderBy(*measures)) == 1

    owners = clean_customers(customer_details_raw(users), keep=["country"]).select(
        F.col("userId").alias("cart_userId"), F.col("country").alias("_country"), F.lit(True).alias("_known"))
    rows = rows.withColumn("_kept", kept).join(owners, "cart_userId", "left")
    single = (
        F.when(F.col("cart_userId").isNull(), "no_owner").when(F.col("title").isNull(), "no_product_name")
    )
    first = (
        F.when(F.col("_total").isNull(), "no_total").when(F.col("_known").isNull(), "unknown_owner")
        .when(F.col("_country").isNull(), "no_country").otherwise("ok")
    )
    part = lambda outcome, n: F.struct(outcome.alias("outcome"), n.cast("long").alias("copies"))
    one = F.col("_kept").cast("long")
    parts = F.when(single.isNotNull(), F.array(part(single, F.col("copies")))).otherwise(
        F.array(part(first, one), part(F.lit("repeated"), F.col("copies") - one)))
    return rows.select(*[quote(c) for c in columns], F.explode(parts).alias("p")).select(
        *[quote(c) for c in columns], "p.*").where("copies > 0")


def survey_outcomes(bronze: DataFrame) -> DataFrame:
    """Survey responses with their ``outcome``: whether the salary is there and a number."""
    outcome = F.when(F.col("salary_text").isNull(), "no_salary").when(
        coerce_text_number("salary_text").isNull(), "salary_not_numeric").otherwise("ok")
    return bronze.withColumn("outcome", outcome).withColumn("copies", F.lit(1).cast("long"))


def data_quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per feed and outcome; rows that are not 'ok' are written to two quarantine tables.

    ``bronze_layer.cart_line_quarantine`` and ``bronze_layer.survey_quarantine`` hold every
    rejected row with its outcome. The rows that pass are counted while these are written.
    """
    store = LayerStore(spark)
    found = {
        "carts": ("cart_line_quarantine", cart_line_outcomes(read_users(spark, data_dir), read_carts(spark, data_dir))),
        "survey": ("survey_quarantine", survey_outcomes(survey_data(read_survey(spark, data_dir)))),
    }
    passed, counts = [], None
    for feed, (table, rows) in found.items():
        ok = Observation(f"ok_{feed}_{uuid.uuid4().hex}")
        rows = rows.observe(ok, F.sum(F.when(F.col("outcome") == "ok", F.col("copies"))).alias("rows"))
        every = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
        store.replace(rows.where("outcome != 'ok'").withColumn("_copy", every).drop("copies", "_copy"), "bronze_layer", table)
        passed.append((feed, "ok", ok.get["rows"] or 0))
        rejected = store.table("bronze_layer", table).groupBy(F.lit(feed).alias("feed"), "outcome").agg(F.count("*").alias("row_count"))
        counts = rejected if counts is None else counts.unionByName(rejected)
    return counts.unionByName(spark.createDataFrame(passed, "feed string, outcome string, row_count long").where("row_count > 0"))
