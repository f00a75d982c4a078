"""How customers and products develop over time: lifetime spend, carts left as they were, weekly demand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number
from layercake.operators import agg_exact_sum
from layercake.plans.cart_reports import LATEST
from layercake.plans.carts import enriched_from_feeds, gold_input
from layercake.session import checkpoint_dir
from layercake.sources.feeds import read_carts, read_users


def customer_lifetime_value(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Carts and spend of each pulled customer per month since first seen, with the running total.

    A cart counts in the month of its first pull. Everyone has a row for month 0.
    """
    first_pulls = carts.where("userId IS NOT NULL").groupBy("userId", F.col("id").alias("cart_id")).agg(F.min("fetched_at").alias("at"))
    seen = users.groupBy(F.col("id").alias("userId")).agg(F.min("fetched_at").alias("at"), F.lit(True).alias("known"))
    seen = seen.unionByName(first_pulls.groupBy("userId").agg(F.min("at").alias("at"), F.lit(None).cast("boolean").alias("known")))
    customers = seen.groupBy("userId").agg(F.trunc(F.min("at"), "month").alias("cohort_month"), F.max("known").alias("known"))
    customers = customers.where("known").drop("known")

    spent = gold_input(enriched_from_feeds(users, carts)).groupBy("userId", "cart_id").agg(agg_exact_sum("product_total").alias("amount"))
    monthly = spent.join(first_pulls, ["userId", "cart_id"]).groupBy("userId", F.trunc("at", "month").alias("month")).agg(
        F.count("cart_id").alias("carts"), agg_exact_sum("amount").alias("spend"))
    month_no = F.months_between("month", "cohort_month").cast("int")
    rows = monthly.join(customers, "userId").select("userId", "cohort_month", month_no.alias("month_no"), "carts", "spend")
    start = customers.select("userId", "cohort_month", F.lit(0).alias("month_no"), F.lit(0).cast("long").alias("carts"), F.lit(0.0).alias("spend"))
    rows = rows.unionByName(start).groupBy("userId", "cohort_month", "month_no").agg(F.sum("carts").alias("carts"), F.sum("spend").alias("spend"))
    so_far = Window.partitionBy("userId").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("lifetime_spend", F.sum("spend").over(so_far))


def cart_abandonment_by_day(carts: DataFrame, days: int = 3) -> DataFrame:
    """Per day, the carts that did not change from that day's pull on, and those still alike ``days`` later.

    A cart's lines are compared as (product id, quantity text) in any order. The last row
    read on a day is the cart's state on that day.
    """
    day = F.col("fetched_at").cast("date").alias("day")
    states = carts.groupBy("id", day).agg(F.max(F.struct(*LATEST)).alias("r"))
    lines = F.transform("r.products", lambda p: F.struct(p.getField("id").alias("id"), p.getField("quantity").alias("quantity")))
    lines = F.coalesce(F.sort_array(lines), F.array().cast("array<struct<id:bigint,quantity:string>>"))
    in_order = Window.partitionBy("id").orderBy("day")
    states = states.select("id", "day", lines.alias("lines")).withColumn("before", F.lag("lines").over(in_order))
    changed = F.col("before").isNull() | (F.col("before") != F.col("lines"))
    quiet = states.groupBy("id").agg(F.max(F.when(changed, F.col("day"))).alias("quiet_date"), F.max("day").alias("last_day"))
    left_for = F.date_diff("last_day", "quiet_date")
    return quiet.groupBy("quiet_date").agg(
        F.count("id").alias("carts"), F.count_if(left_for > 0).alias("pulled_again"), F.count_if(left_for >= days).alias("abandoned"))


def product_demand_forecast(carts: DataFrame, start: date = date(2026, 5, 11), weeks: int = 3) -> DataFrame:
    """Units ordered of each product per week from ``start``, a Monday, with a forecast from the weeks before.

    The forecast is the product's mean over all earlier weeks, those without an order
    included. Single weeks vary by chance far more than demand moves between them.
    """
    latest = carts.groupBy("id").agg(F.max(F.struct(*LATEST)).alias("r"))
    lines = latest.select(F.trunc("r.fetched_at", "week").alias("week_start"), F.explode("r.products").alias("line"))
    quantity = coerce_text_number("line.quantity")
    finite = F.when(F.abs(quantity) < float("inf"), quantity)
    weekly = lines.where("line.id IS NOT NULL").groupBy(F.col("line.id").alias("product_id"), "week_start").agg(
        F.coalesce(F.sum(finite), F.lit(0.0)).alias("units"))

    known = weekly.where(F.col("week_start") < F.lit(start))
    days = carts.agg(F.date_diff(F.lit(start), F.trunc(F.min("fetched_at"), "week"))).scalar()
    learned = known.groupBy("product_id").agg(F.greatest(F.lit(0.0), F.sum("units") * 7).alias("before")).select(
        "product_id", (F.col("before") / days).alias("predicted_units"))
    coming = F.array(*[F.lit(start + timedelta(weeks=k)) for k in range(weeks)])
    rows = learned.withColumn("week_start", F.explode(coming)).join(weekly, ["product_id", "week_start"], "left")
    return rows.select("product_id", "week_start", F.coalesce("units", F.lit(0.0)).alias("units"), "predicted_units")


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_value(read_users(spark, data_dir), read_carts(spark, data_dir))


def cart_abandonment_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_abandonment_by_day(read_carts(spark, data_dir))


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_demand_forecast(read_carts(spark, data_dir))


def revenue_change_by_country(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Revenue of each country and month against the month before, split by new, lost and staying customers.

    A line counts in the month in which its cart was first pulled; totals that are not
    finite are left out. Every country has a row for each month after the first of all.
    """
    pulled = carts.groupBy("userId", F.col("id").alias("cart_id")).agg(F.trunc(F.min("fetched_at"), "month").alias("month"))
    lines = gold_input(enriched_from_feeds(users, carts)).where("country IS NOT NULL AND abs(product_total) < double('inf')")
    bought = lines.join(pulled, ["userId", "cart_id"]).groupBy("country", "userId", "month").agg(agg_exact_sum("product_total").alias("amount"))

    # Each month's amount is also what the next month is compared with.
    next_month = F.add_months("month", 1)
    none = F.lit(None).cast("double")
    both = F.array(
        F.struct("month", F.col("amount").alias("now"), none.alias("before")),
        F.struct(next_month.alias("month"), none.alias("now"), F.col("amount").alias("before")),
    )
    pairs = bought.select("country", "userId", F.inline(both)).groupBy("country", "userId", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    parts = pairs.select(
        "country", "month", "now", "before", F.when(F.col("before").isNull(), F.col("now")).alias("new"),
        F.when(F.col("now").isNull(), -F.col("before")).alias("lost"), (F.col("now") - F.col("before")).alias("stayed"),
    )
    named = {"before": "previous_revenue", "now": "revenue", "new": "from_new", "lost": "from_lost", "stayed": "from_stayed"}
    checkpoint_dir(carts.sparkSession)
    # Read three times below, with a row for each country and month; the lines are read and joined once.
    sums = parts.groupBy("country", "month").agg(*(F.sum(c).alias(name) for c, name in named.items())).checkpoint()

    # A month has revenue if anyone bought in it; the one after the last has only what it is compared with.
    span = sums.where("revenue IS NOT NULL").agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["first"] is None or span["first"] == span["last"]:
        return sums.where("false")
    months = F.sequence(F.add_months(F.lit(span["first"]), 1), F.lit(span["last"]), F.expr("INTERVAL 1 MONTH"))
    every = sums.select("country").distinct().select("country", F.explode(months).alias("month"))
    amounts = (F.round(F.coalesce(name, F.lit(0.0)), 2).alias(name) for name in named.values())
    return every.join(sums, ["country", "month"], "left").select("country", "month", *amounts)


def revenue_change_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_change_by_country(read_users(spark, data_dir), read_carts(spark, data_dir))
