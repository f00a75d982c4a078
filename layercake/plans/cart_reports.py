"""Reports over the cart feed and the enriched cart lines.

Every report reads the raw feeds (or silver built from them) whole. Reports
that group by a key that may be hot -- one owner holds a large share of all
carts -- aggregate partially before any shuffle or use the skew-safe
position operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import casefold_spaces, coerce_text_number, email_domain
from layercake.operators import agg_exact_sum, group_aggregate, preview_rows, rank_within, read_position
from layercake.operators.positions import rank_in_groups, rows_before
from layercake.plans.carts import (
    clean_customers,
    customer_details_raw,
    customer_sales_summary,
    enriched_from_feeds,
    gold_input,
)
from layercake.session import checkpoint_dir
from layercake.sources.feeds import read_carts, read_users


def line_totals(products: Column) -> Column:
    """Array of each line's total, coerced to double (NULL where not a number)."""
    return F.transform(products, lambda p: coerce_text_number(p.getField("total")))


def sum_present(values: Column) -> Column:
    """Sum of the non-NULL elements of a double array; NULL when there are none."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v))


def line_count(products: Column) -> Column:
    """Number of lines, 0 for an empty or NULL product list (whatever size() gives for NULL)."""
    return F.when(products.isNull(), F.lit(0)).otherwise(F.size(products)).cast("long")


def distinct_pulls(carts: DataFrame) -> DataFrame:
    """Cart rows with exact repeats (replayed pages) removed."""
    return carts.distinct()


def pulled_lines(carts: DataFrame) -> DataFrame:
    """Product lines of distinct cart rows, repeated lines kept, with their position."""
    return distinct_pulls(carts).select(
        F.col("id").alias("cart_id"), "userId", "fetched_at",
        F.posexplode("products").alias("line_pos", "line"),
    ).select("cart_id", "userId", "fetched_at", F.col("line_pos").cast("int").alias("line_pos"), "line.*")


# -- latest state and basket shapes -----------------------------------------
# The greatest of these decides which row of a cart is its latest pull.
LATEST = ["fetched_at", "landed_at", "page_no", "pos_in_page", "userId", "total", "products"]


def cart_latest_state(carts: DataFrame) -> DataFrame:
    """Owner, line count, stated total and sum of line totals of each cart's latest pull.

    Latest is the greatest (fetched_at, landed_at, page_no, pos_in_page); of rows
    tying on all four, the one with the greatest owner, total and products.
    """
    latest = carts.groupBy("id").agg(F.max(F.struct(*LATEST)).alias("r"))
    return latest.select(
        F.col("id").alias("cart_id"), "r.userId", "r.fetched_at",
        line_count(F.col("r.products")).alias("line_count"),
        coerce_text_number(F.col("r.total")).alias("cart_total"),
        sum_present(line_totals(F.col("r.products"))).alias("line_total_sum"),
    )


def basket_size_distribution(carts: DataFrame) -> DataFrame:
    """Number of carts with each line count, on each cart's latest pull."""
    return cart_latest_state(carts).groupBy(F.col("line_count").alias("lines")).agg(
        F.count(F.lit(1)).alias("carts")
    )


def cart_total_reconciliation(carts: DataFrame) -> DataFrame:
    """Stated cart total against the sum of its line totals, per distinct pull."""
    rows = distinct_pulls(carts).select(
        F.col("id").alias("cart_id"), "fetched_at", coerce_text_number(F.col("total")).alias("cart_total"),
        line_totals(F.col("products")).alias("_totals"), line_count(F.col("products")).alias("_n"),
    )
    sums = F.aggregate("_totals", F.lit(0.0), lambda acc, v: acc + v)
    unparseable = F.col("cart_total").isNull() | F.exists("_totals", lambda v: v.isNull())
    status = (
        F.when(F.col("_n") == 0, "empty")
        .when(unparseable, "unparseable")
        .when(F.abs(F.col("cart_total") - sums) <= 0.01, "match")
        .otherwise("mismatch")
    )
    return rows.withColumn("status", status).select(
        "cart_id", "fetched_at", "cart_total",
        F.when(F.col("status").isin("match", "mismatch"), sums).alias("line_total_sum"), "status",
    )


def line_total_check(carts: DataFrame) -> DataFrame:
    """Lines whose supplied total differs from price times quantity by more than 0.01."""
    lines = pulled_lines(carts).select(
        "cart_id", "fetched_at", "line_pos", F.col("id").alias("product_id"),
        coerce_text_number(F.col("price")).alias("price"), coerce_text_number(F.col("quantity")).alias("quantity"),
        coerce_text_number(F.col("total")).alias("total"),
    ).withColumn("expected", F.col("price") * F.col("quantity"))
    finite = None
    for c in ("price", "quantity", "total"):
        cond = F.col(c).isNotNull() & ~F.col(c).isin(float("inf"), float("-inf"))
        finite = cond if finite is None else finite & cond
    return lines.where(finite & (F.abs(F.col("total") - F.col("expected")) > 0.01))


def duplicate_line_report(carts: DataFrame) -> DataFrame:
    """Distinct pulls whose product list repeats a line, with counts before and after."""
    rows = distinct_pulls(carts).select(
        F.col("id").alias("cart_id"), "fetched_at",
        line_count(F.col("products")).alias("lines"),
        line_count(F.array_distinct("products")).alias("distinct_lines"),
    )
    return rows.where(F.col("lines") != F.col("distinct_lines"))


def cart_refetch_diff(carts: DataFrame) -> DataFrame:
    """Lines added and removed between consecutive pulls of the same cart.

    Lines are compared as multisets of (product id, quantity text). Each pull
    becomes a map from line to multiplicity; a window over one cart's pulls
    (a cart is pulled a handful of times) pairs it with the previous pull.
    """
    projected = F.transform(
        "products", lambda p: F.struct(p.getField("id").alias("id"), p.getField("quantity").alias("quantity"))
    )
    lines = F.coalesce(projected, F.array().cast("array<struct<id:bigint,quantity:string>>"))
    pulls = distinct_pulls(carts).select(F.col("id").alias("cart_id"), "fetched_at", lines.alias("lines"))
    slim = carts.select(F.col("id").alias("cart_id"), "fetched_at", "landed_at", "page_no", "pos_in_page",
                        read_position(carts).alias("_read_pos"), lines.alias("lines"))
    # Each distinct row is compared with the latest row of the cart's previous fetch time.
    w = Window.partitionBy("cart_id").orderBy("fetched_at")
    latest = slim.groupBy("cart_id", "fetched_at").agg(F.max_by("lines", F.struct("landed_at", "page_no", "pos_in_page", "_read_pos")).alias("l"))
    previous = latest.select(
        "cart_id", "fetched_at", F.lag("fetched_at").over(w).alias("previous_fetched_at"), F.lag("l").over(w).alias("prev_lines")
    ).where("previous_fetched_at IS NOT NULL")
    paired = pulls.join(previous, ["cart_id", "fetched_at"])

    def surplus(a: str, b: str) -> Column:
        # elements of a beyond their multiplicity in b
        counted = F.transform(
            F.array_distinct(F.col(a)),
            lambda x: F.greatest(
                F.lit(0),
                F.size(F.filter(F.col(a), lambda y: y.eqNullSafe(x)))
                - F.size(F.filter(F.col(b), lambda y: y.eqNullSafe(x))),
            ),
        )
        return F.aggregate(counted, F.lit(0), lambda acc, v: acc + v).cast("long")

    return paired.select(
        "cart_id", "fetched_at", "previous_fetched_at",
        surplus("lines", "prev_lines").alias("lines_added"),
        surplus("prev_lines", "lines").alias("lines_removed"),
    )


# -- owners ------------------------------------------------------------------
def orphan_cart_users(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Owners named by carts but never seen in the user pulls, with their cart counts."""
    per_owner = carts.where(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count_distinct("id").alias("carts")
    )
    known = users.select(F.col("id").alias("userId")).distinct()
    return per_owner.join(known, "userId", "left_anti")


def users_without_carts(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Users seen in the pulls who own no cart."""
    owners = carts.where(F.col("userId").isNotNull()).select("userId").distinct()
    return users.select(F.col("id").alias("userId")).distinct().join(owners, "userId", "left_anti")


def email_domain_customers(users: DataFrame) -> DataFrame:
    """Customers (first record per id) per email domain."""
    customers = clean_customers(customer_details_raw(users), keep=["email"])
    return (
        customers.select(email_domain("email").alias("domain"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain").agg(F.count(F.lit(1)).alias("customers"))
    )


def country_name_variants(users: DataFrame) -> DataFrame:
    """Raw company-country spellings grouped by a case- and space-insensitive form."""
    country = F.col("company.address.country")
    return (
        users.where(country.isNotNull())
        .select(casefold_spaces(country).alias("normalized"), country.alias("variant"))
        .groupBy("normalized", "variant").agg(F.count(F.lit(1)).alias("rows"))
    )


def state_customer_reach(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Share of known customers per company country and state who bought anything."""
    customers = clean_customers(customer_details_raw(users), keep=["country", "state"]).where(
        F.col("country").isNotNull() & F.col("state").isNotNull()
    ).select("userId", "country", "state")
    buyers = gold_input(enriched_from_feeds(users, carts)).select("userId").distinct().withColumn("_b", F.lit(1))
    reach = customers.join(buyers, "userId", "left")
    return reach.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_b").alias("buyers")
    ).withColumn("share", F.col("buyers") / F.col("customers"))


# -- revenue views -----------------------------------------------------------
def top_products_per_country(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Products ranked by revenue within each country, ranks up to ``k`` (ties kept).

    Revenue is summed per (country, product) first; the ranking window then
    sees one row per product, and Spark trims each group to its top rows
    before the shuffle.
    """
    revenue = gold_input(enriched).where(F.col("country").isNotNull()).groupBy("country", "product_id").agg(
        agg_exact_sum("product_total").alias("revenue")
    )
    ranked = rank_within(revenue, ["country"], "revenue", max_rank=k)
    return ranked.select("country", "product_id", "revenue", F.col("rank").cast("int").alias("rank"))


def sales_by_normalized_country(enriched: DataFrame) -> DataFrame:
    """Revenue and carts per company country with case and white space folded.

    The gold table keeps 'Canada' and 'Canada ' apart, as the source sent
    them; this view folds such spellings together and counts how many raw
    variants each country had.
    """
    rows = gold_input(enriched).where(F.col("country").isNotNull())
    return rows.groupBy(casefold_spaces("country").alias("country")).agg(
        agg_exact_sum("product_total").alias("total_sales"),
        F.count_distinct("cart_id").alias("carts"),
        F.count_distinct("country").alias("variants"),
    )


def top_customers_by_spend(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total spend."""
    return preview_rows(customer_sales_summary(enriched), k, "total_spent", ["userId", "customer_name", "country"])


def customer_spend_deciles(enriched: DataFrame) -> DataFrame:
    """Spend decile of every customer, 1 for the top tenth; sizes differ by at most one.

    Customers of equal spend follow each other by id, then by name and country.
    """
    checkpoint_dir(enriched.sparkSession)
    # The summary is read several times below; it is computed and planned once.
    placed = rows_before(customer_sales_summary(enriched).checkpoint(), [], "total_spent", descending=True, name="_richer", size="_n")
    placed = rows_before(placed, ["total_spent"], "userId", name="_lower_id", size="_equals")
    same_id = Window.partitionBy("total_spent", "userId").orderBy("customer_name", "country")
    place = F.col("_richer") + F.col("_lower_id") + F.row_number().over(same_id) - 1
    q, r = F.floor(F.col("_n") / 10), F.col("_n") % 10
    big = r * (q + 1)
    decile = F.when(F.col("_p") < big, F.floor(F.col("_p") / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(F.col("_p") - big, q)) + 1
    )
    return placed.withColumn("_p", place).select(
        "userId", "customer_name", "country", "total_spent", decile.cast("int").alias("decile")
    )


def cart_rank_within_customer(enriched: DataFrame) -> DataFrame:
    """Each customer's carts ranked by value (sum of line totals), 1 for the largest."""
    values = gold_input(enriched).where(F.col("userId").isNotNull()).groupBy("userId", "cart_id").agg(
        agg_exact_sum("product_total").alias("cart_value")
    )
    checkpoint_dir(enriched.sparkSession)
    return rank_in_groups(values.checkpoint(), ["userId"], "cart_value").select("userId", "cart_id", "cart_value", "rank")


def sales_rollup_country_state(enriched: DataFrame) -> DataFrame:
    """Revenue per (country, state), per country and overall, from one partial aggregate."""
    base = gold_input(enriched).groupBy("country", "state").agg(F.sum("product_total").alias("s"))
    rolled = base.rollup("country", "state").agg(
        F.sum("s").alias("total_sales"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "country").otherwise("all")
    keep = ((F.col("_gid") == 0) & F.col("country").isNotNull() & F.col("state").isNotNull()) | (
        (F.col("_gid") == 1) & F.col("country").isNotNull()) | (F.col("_gid") == 3)
    return rolled.where(keep).select(level.alias("level"), "country", "state", "total_sales")


def revenue_by_age_band_gender(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Revenue, buying customers and carts per customer age band and gender."""
    per_cart = gold_input(enriched_from_feeds(users, carts)).groupBy("userId", "cart_id").agg(
        F.sum("product_total").alias("revenue")
    )
    people = clean_customers(customer_details_raw(users), keep=["age", "gender"]).select(
        "userId", (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_band"), "gender"
    )
    return group_aggregate(
        per_cart.join(people, "userId"), ["age_band", "gender"],
        revenue=("revenue", "sum"), customers=("userId", "nunique"), carts=("cart_id", "nunique"),
    )


def daily_cart_activity(carts: DataFrame) -> DataFrame:
    """Carts, lines and revenue per pull day, with a running total of carts."""
    rows = distinct_pulls(carts).select(
        F.col("fetched_at").cast("date").alias("fetch_date"), "id",
        line_count(F.col("products")).alias("n"), sum_present(line_totals(F.col("products"))).alias("rev"),
    )
    daily = rows.groupBy("fetch_date").agg(
        F.count_distinct("id").alias("carts"), F.sum("n").alias("lines"),
        F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"),
    )
    # One row per calendar day: the running sum's window is bounded by the number of days.
    running = Window.orderBy("fetch_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_carts", F.sum("carts").over(running))


def late_landing_report(carts: DataFrame, late_after_hours: int = 12) -> DataFrame:
    """Per pull day: rows, rows landing more than 12 hours late, and the longest delay."""
    delay_us = F.expr("timestampdiff(MICROSECOND, fetched_at, landed_at)")
    return carts.select(F.col("fetched_at").cast("date").alias("fetch_date"), delay_us.alias("us")).groupBy(
        "fetch_date"
    ).agg(
        F.count(F.lit(1)).alias("cart_rows"),
        F.count(F.when(F.col("us") > late_after_hours * 3600 * 1_000_000, 1)).alias("late_rows"),
        F.floor(F.max("us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


def discount_by_product(carts: DataFrame) -> DataFrame:
    """Lines and discount range per product over all pulled lines."""
    return pulled_lines(carts).groupBy(F.col("id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("discountPercentage").alias("avg_discount"),
        F.min("discountPercentage").alias("min_discount"), F.max("discountPercentage").alias("max_discount"),
    )


def product_price_variants(carts: DataFrame) -> DataFrame:
    """Products whose price text or value varies, with the spread of parsed prices."""
    lines = pulled_lines(carts).withColumn("_p", coerce_text_number(F.col("price")))
    return lines.groupBy(F.col("id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("price").alias("price_texts"),
        F.count(F.when(F.col("_p").isNull(), 1)).alias("unparsed"),
        F.min("_p").alias("min_price"), F.max("_p").alias("max_price"),
    )


def measure_parse_failures(carts: DataFrame) -> DataFrame:
    """Every non-numeric text in the cart measures, with how often it occurs."""
    pulls = distinct_pulls(carts)
    line_values = pulls.select(F.explode("products").alias("l")).select(
        F.explode(F.array(
            F.struct(F.lit("price").alias("measure"), F.col("l.price").alias("raw_value")),
            F.struct(F.lit("quantity").alias("measure"), F.col("l.quantity").alias("raw_value")),
            F.struct(F.lit("total").alias("measure"), F.col("l.total").alias("raw_value")),
        )).alias("m")
    ).select("m.*")
    cart_values = pulls.select(F.lit("cart_total").alias("measure"), F.col("total").alias("raw_value"))
    values = line_values.unionByName(cart_values)
    failed = values.where(F.col("raw_value").isNotNull() & coerce_text_number(F.col("raw_value")).isNull())
    return failed.groupBy("measure", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def product_revenue_moving_average(carts: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per product with a trailing seven-day average (missing days count 0).

    A product has at most one row per day, so a window over one product stays small.
    """
    lines = pulled_lines(carts).select(
        F.col("id").alias("product_id"), F.col("fetched_at").cast("date").alias("fetch_date"),
        coerce_text_number(F.col("total")).alias("t"),
    ).where("product_id IS NOT NULL")
    daily = lines.groupBy("product_id", "fetch_date").agg(F.coalesce(F.sum("t"), F.lit(0.0)).alias("revenue"))
    trailing = Window.partitionBy("product_id").orderBy(F.unix_date("fetch_date")).rangeBetween(1 - days, 0)
    return daily.withColumn("revenue_7d_avg", F.sum("revenue").over(trailing) / days)


# -- jobs over landing tables ----------------------------------------------
def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_users(spark, data_dir), read_carts(spark, data_dir)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from_feeds(*_feeds(spark, data_dir))


def top_products_per_country_job(spark, data_dir):
    return top_products_per_country(_enriched(spark, data_dir))


def sales_by_normalized_country_job(spark, data_dir):
    return sales_by_normalized_country(_enriched(spark, data_dir))


def top_customers_by_spend_job(spark, data_dir):
    return top_customers_by_spend(_enriched(spark, data_dir))


def customer_spend_deciles_job(spark, data_dir):
    return customer_spend_deciles(_enriched(spark, data_dir))


def cart_rank_within_customer_job(spark, data_dir):
    return cart_rank_within_customer(_enriched(spark, data_dir))


def sales_rollup_country_state_job(spark, data_dir):
    return sales_rollup_country_state(_enriched(spark, data_dir))


def revenue_by_age_band_gender_job(spark, data_dir):
    return revenue_by_age_band_gender(*_feeds(spark, data_dir))


def state_customer_reach_job(spark, data_dir):
    return state_customer_reach(*_feeds(spark, data_dir))


def orphan_cart_users_job(spark, data_dir):
    return orphan_cart_users(*_feeds(spark, data_dir))


def users_without_carts_job(spark, data_dir):
    return users_without_carts(*_feeds(spark, data_dir))


def email_domain_customers_job(spark, data_dir):
    return email_domain_customers(read_users(spark, data_dir))


def country_name_variants_job(spark, data_dir):
    return country_name_variants(read_users(spark, data_dir))


def cart_latest_state_job(spark, data_dir):
    return cart_latest_state(read_carts(spark, data_dir))


def basket_size_distribution_job(spark, data_dir):
    return basket_size_distribution(read_carts(spark, data_dir))


def cart_total_reconciliation_job(spark, data_dir):
    return cart_total_reconciliation(read_carts(spark, data_dir))


def line_total_check_job(spark, data_dir):
    return line_total_check(read_carts(spark, data_dir))


def duplicate_line_report_job(spark, data_dir):
    return duplicate_line_report(read_carts(spark, data_dir))


def cart_refetch_diff_job(spark, data_dir):
    return cart_refetch_diff(read_carts(spark, data_dir))


def daily_cart_activity_job(spark, data_dir):
    return daily_cart_activity(read_carts(spark, data_dir))


def late_landing_report_job(spark, data_dir):
    return late_landing_report(read_carts(spark, data_dir))


def discount_by_product_job(spark, data_dir):
    return discount_by_product(read_carts(spark, data_dir))


def product_price_variants_job(spark, data_dir):
    return product_price_variants(read_carts(spark, data_dir))


def measure_parse_failures_job(spark, data_dir):
    return measure_parse_failures(read_carts(spark, data_dir))


def product_revenue_moving_average_job(spark, data_dir):
    return product_revenue_moving_average(read_carts(spark, data_dir))
