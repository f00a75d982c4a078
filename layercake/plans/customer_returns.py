"""Which customers will fill another cart within the next weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.sources.feeds import read_carts

FEATURES = ["pace", "recent", "silence"]


def cart_days(carts: DataFrame) -> DataFrame:
    """One row per cart and owner with the day of its first pull; carts without an owner are left out."""
    owned = carts.where("userId IS NOT NULL").groupBy("userId", "id")
    return owned.agg(F.min("fetched_at").cast("date").alias("day"))


def customers_at(days: DataFrame, start: date, until: date, window: int) -> DataFrame:
    """What is known before ``until`` of each customer with a cart by then, and whether they return in ``window`` days.

    pace is the logarithm of carts a week since ``start``, recent that of carts in the
    last four weeks, silence that of days since the last cart. All three mean the
    same after a short history as after a long one, so a model can be carried over.
    """
    weeks = (until - start).days / 7
    before, later = F.col("day") < F.lit(until), F.col("day").between(F.lit(until), F.lit(until + timedelta(days=window - 1)))
    seen = days.groupBy("userId").agg(
        F.count_if(before).alias("carts"), F.count_if(before & (F.col("day") >= F.lit(until - timedelta(days=28)))).alias("lately"),
        F.max(F.when(before, F.col("day"))).alias("last"), F.coalesce(F.max(later), F.lit(False)).alias("returned"),
    ).where("carts > 0")
    return seen.select(
        "userId", "returned", F.log((F.col("carts") + 0.5) / (weeks + 1)).alias("pace"),
        F.log1p("lately").alias("recent"), F.log1p(F.datediff(F.lit(until), "last")).alias("silence"))


def customer_return_prediction(carts: DataFrame, until: date = date(2026, 5, 4), window: int = 28) -> DataFrame:
    """Each customer with a cart before ``until``: whether they fill a new one within ``window`` days, and the chance of it.

    The chance comes from a logistic regression on the customers of ``window`` days
    earlier, whose return or absence is known by ``until``; no later pull is used for
    it. If all of these did the same, or there are none, everybody gets their smoothed share.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    days, known = cart_days(carts), cart_days(carts.where(F.col("fetched_at") < F.lit(until)))
    start = known.agg(F.min("day")).first()[0] or until
    earlier = until - timedelta(days=window)
    rows = customers_at(days, start, until, window)
    train = customers_at(known, start, earlier, window).withColumn("label", F.col("returned").cast("double"))
    count, back = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if back in (0, count):
        return rows.select("userId", "returned", F.lit((back + 1) / (count + 2)).alias("probability"))
    model = LogisticRegression(regParam=0.001).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        odds = odds + float(weight) * F.col(name)
    return rows.select("userId", "returned", (1 / (1 + F.exp(-odds))).alias("probability"))


def customer_return_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_return_prediction(read_carts(spark, data_dir))
