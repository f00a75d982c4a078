"""Star schema of cart sales for dashboards.

gold_layer.customer_dimension   one row per version of a customer (userId, valid_from)
gold_layer.product_dimension    one row per product id, named as in its latest cart
gold_layer.date_dimension       every day from the first to the last order
gold_layer.sales_facts          one row per cart line, tied to the owner's version at that time
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number
from layercake.plans.cart_reports import LATEST
from layercake.plans.customer_history import customer_history_scd2
from layercake.sources.feeds import read_carts, read_users
from layercake.sources.layers import LayerStore

FACT_COLUMNS = ["cart_id", "userId", "customer_from", "product_id", "order_date", "quantity", "total"]
# The key of each dimension, and the columns of the facts that refer to it.
DIMENSION_KEYS = {
    "customer_dimension": (["userId", "valid_from"], ["userId", "customer_from"]),
    "product_dimension": (["product_id"], ["product_id"]),
    "date_dimension": (["order_date"], ["order_date"]),
}


def latest_cart_lines(carts: DataFrame) -> DataFrame:
    """Lines of each cart's latest pull that have an owner and a title; repeated lines count once.

    The distinct keeps the cart id among its keys, so it runs where the latest
    pull was found and shuffles nothing again.
    """
    latest = carts.groupBy(F.col("id").alias("cart_id")).agg(F.max(F.struct(*LATEST)).alias("r"))
    lines = latest.where("r.userId IS NOT NULL").select(
        "cart_id", "r.userId", "r.fetched_at", F.explode("r.products").alias("line"))
    return lines.where("line.title IS NOT NULL").select(
        "cart_id", "userId", "fetched_at", F.col("line.id").alias("product_id"), F.col("line.title").alias("product_name"),
        *[coerce_text_number(F.col(f"line.{c}")).alias(c) for c in ("price", "quantity", "total")],
        "line.discountPercentage", "line.discountedTotal",
    ).distinct()


def sales_facts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Each line with the start of its owner's version in force when the cart was pulled.

    That is the latest version that began by then, or the first if all began
    later; NULL for an owner without any. An owner's versions travel as one
    array, at most one entry per day of pulls, so the join is on the owner alone
    and an owner of very many carts can be split over tasks.
    """
    versions = customers.groupBy("userId").agg(F.collect_set("valid_from").alias("_starts"))
    begun = F.array_max(F.filter("_starts", lambda start: start <= F.col("fetched_at")))
    return lines.join(versions, "userId", "left").withColumns({
        "customer_from": F.coalesce(begun, F.array_min("_starts")), "order_date": F.col("fetched_at").cast("date"),
    }).select(*FACT_COLUMNS)


def product_dimension(lines: DataFrame) -> DataFrame:
    """One row per product id with its name and price in the latest cart (ties: the greatest)."""
    latest = F.max(F.struct("fetched_at", "product_name", "price")).alias("r")
    return lines.where("product_id IS NOT NULL").groupBy("product_id").agg(latest).select(
        "product_id", "r.product_name", F.col("r.price").alias("latest_price"))


def date_dimension(facts: DataFrame) -> DataFrame:
    """Every day from the first to the last order date; no rows without orders."""
    span = facts.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    day = F.col("order_date")
    return span.select(F.explode(F.sequence("first", "last")).alias("order_date")).select(
        day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"), (F.weekday(day) + 1).alias("iso_weekday"))


def broken_keys(facts: DataFrame, dimension: DataFrame, key: Sequence[str], reference: Sequence[str]) -> DataFrame:
    """Keys without NULL in the facts that don't have exactly one row in the dimension, with the number they have."""
    used = facts.select(*[F.col(r).alias(k) for r, k in zip(reference, key, strict=True)]).dropna().distinct()
    held = dimension.groupBy(*key).agg(F.count(F.lit(1)).alias("dimension_rows"))
    found = used.join(held, list(key), "left").fillna(0, subset=["dimension_rows"])
    return found.where("dimension_rows <> 1")


def write_star_schema(store: LayerStore, users: DataFrame, carts: DataFrame, layer: str = "gold_layer") -> DataFrame:
    """Write the four tables, check every key, then publish them; returns the facts.

    A key that finds no row or several in its dimension raises ValueError before
    anything is published, so dashboards keep the tables of the last good run.
    """
    commits = {}

    def stored(name: str, rows: DataFrame) -> DataFrame:
        commits[name] = store.write_version(rows, layer, name), rows.schema
        return store.spark.read.schema(rows.schema).parquet(commits[name][0].location)

    lines = latest_cart_lines(carts)
    tables = {"customer_dimension": stored("customer_dimension", customer_history_scd2(users))}
    facts = stored("sales_facts", sales_facts(lines, tables["customer_dimension"]))
    tables["product_dimension"] = stored("product_dimension", product_dimension(lines))
    tables["date_dimension"] = stored("date_dimension", date_dimension(facts))
    for name, (key, reference) in DIMENSION_KEYS.items():
        if broken := broken_keys(facts, tables[name], key, reference).take(3):
            raise ValueError(f"keys of sales_facts without exactly one row in {name}, such as {broken}")
    for name, (commit, schema) in commits.items():
        store.publish(layer, name, commit.location, schema)
    return store.table(layer, "sales_facts")


def sales_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema's dimensions and facts into the gold layer and return the facts."""
    return write_star_schema(LayerStore(spark), read_users(spark, data_dir), read_carts(spark, data_dir))
