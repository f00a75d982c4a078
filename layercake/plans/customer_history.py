"""Customer history from the daily user pulls.

A pull is the set of user records fetched on one calendar day. Within a pull
an id's record is its first in read order (fetched_at, page_no, pos_in_page);
later copies in the same pull are stale. Every history below starts from
one record per (id, pull day), so a window over one id spans at most one
row per day, however many times the id was returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.plans.cart_reports import distinct_pulls, line_totals
from layercake.sources.feeds import read_carts, read_users
from layercake.sources.layers import LayerStore

# Attributes whose change starts a new customer version, in output order.
TRACKED = ["first_name", "last_name", "email", "phone", "city", "state", "country"]


def user_records(users: DataFrame) -> DataFrame:
    """Flat user records with the read order and the pull day."""
    addr = F.col("company.address")
    return users.select(
        F.col("id").alias("userId"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "email", "phone", addr.getField("city").alias("city"), addr.getField("state").alias("state"),
        addr.getField("country").alias("country"), "fetched_at", "page_no", "pos_in_page",
        F.col("fetched_at").cast("date").alias("pull_date"),
    )


def pull_records(users: DataFrame) -> DataFrame:
    """One record per (id, pull day): the first in read order, by a partial min aggregate.

    Of rows tying on (fetched_at, page_no, pos_in_page), the one with the
    smallest tracked values counts.
    """
    recs = user_records(users)
    first = recs.groupBy("userId", "pull_date").agg(
        F.min(F.struct("fetched_at", "page_no", "pos_in_page", *TRACKED)).alias("r")
    )
    return first.select("userId", "pull_date", "r.fetched_at", *[f"r.{c}" for c in TRACKED])


def current_customers(users: DataFrame) -> DataFrame:
    """Each id's record from its latest pull: the result of merging every pull in date order."""
    latest = pull_records(users).groupBy("userId").agg(
        F.max(F.struct("pull_date", "fetched_at", *TRACKED)).alias("r")
    )
    return latest.select("userId", *[f"r.{c}" for c in TRACKED], "r.fetched_at")


def merge_pull(current: DataFrame, pull: DataFrame) -> DataFrame:
    """Upsert one pull's user rows into a current-customer table.

    Changed ids are updated, new ids inserted, and an id keeps its row when the
    pull is older than what the table holds, so merging a pull twice, or out
    of order, changes nothing.
    """
    incoming = current_customers(pull)
    both = current.withColumn("_src", F.lit(0)).unionByName(incoming.withColumn("_src", F.lit(1)))
    best = both.groupBy("userId").agg(
        F.max(F.struct(F.col("fetched_at").cast("date").alias("d"), F.col("_src"), "fetched_at", *TRACKED)).alias("r")
    )
    return best.select("userId", *[f"r.{c}" for c in TRACKED], "r.fetched_at")


def _changed(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def customer_history_scd2(users: DataFrame) -> DataFrame:
    """Type-2 history: one row per period in which the tracked attributes stayed the same."""
    recs = pull_records(users)
    w = Window.partitionBy("userId").orderBy("pull_date")
    prev = {c: F.lag(c).over(w) for c in TRACKED}
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | _changed(F.col(c), prev[c])
    starts = recs.withColumn("_first", F.row_number().over(w) == 1).withColumn("_chg", changed)
    versions = starts.where(F.col("_first") | F.col("_chg")).select("userId", *TRACKED, F.col("fetched_at").alias("valid_from"))
    wv = Window.partitionBy("userId").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(wv)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def merge_history(history: DataFrame, pull: DataFrame) -> DataFrame:
    """Merge one day's user pull into a type-2 history table.

    An id whose tracked values differ from its current version gets its
    current version closed (valid_to = the new record's fetched_at,
    is_current false) and a new current version; a new id gets its first
    version; unchanged ids keep their rows. A pull no newer than an id's
    current version changes nothing for that id, so merging a pull twice is
    a no-op. Only ids present in the pull are touched.
    """
    incoming = pull_records(pull).select("userId", *TRACKED, F.col("fetched_at").alias("_new_from"))
    current = history.where("is_current").select(
        "userId", *[F.col(c).alias(f"_cur_{c}") for c in TRACKED], F.col("valid_from").alias("_cur_from"))
    joined = incoming.join(current, "userId", "left")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | _changed(F.col(c), F.col(f"_cur_{c}"))
    newer = F.col("_cur_from").isNull() | (F.col("_new_from").cast("date") > F.col("_cur_from").cast("date"))
    starts = joined.where(newer & (F.col("_cur_from").isNull() | changed))
    opened = starts.select("userId", *TRACKED, F.col("_new_from").alias("valid_from"),
                           F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    closing = starts.where(F.col("_cur_from").isNotNull()).select(
        "userId", F.col("_cur_from").alias("valid_from"), F.col("_new_from").alias("_close_at"))
    kept = history.join(closing, ["userId", "valid_from"], "left").select(
        "userId", *TRACKED, "valid_from",
        F.coalesce(F.col("_close_at"), F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_close_at").isNull()).alias("is_current"),
    )
    return kept.unionByName(opened)


def user_attribute_changes(users: DataFrame) -> DataFrame:
    """Every tracked attribute that changed between an id's consecutive pulls."""
    recs = pull_records(users)
    w = Window.partitionBy("userId").orderBy("pull_date")
    pairs = recs.select(
        "userId", "fetched_at", F.lag("pull_date").over(w).alias("_prev_day"),
        *[F.col(c).alias(f"n_{c}") for c in TRACKED], *[F.lag(c).over(w).alias(f"o_{c}") for c in TRACKED],
    ).where(F.col("_prev_day").isNotNull())
    diffs = F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"o_{c}").alias("old_value"), F.col(f"n_{c}").alias("new_value"),
                 _changed(F.col(f"o_{c}"), F.col(f"n_{c}")).alias("changed"))
        for c in TRACKED
    ])
    return pairs.select("userId", "fetched_at", F.explode(diffs).alias("d")).where("d.changed").select(
        "userId", "fetched_at", "d.attribute", "d.old_value", "d.new_value"
    )


def user_first_last_seen(users: DataFrame) -> DataFrame:
    """First and last fetch time of each id, its number of pull days and of rows."""
    return users.groupBy(F.col("id").alias("userId")).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct(F.col("fetched_at").cast("date")).alias("pulls"), F.count(F.lit(1)).alias("rows"),
    )


def user_pull_retention(users: DataFrame) -> DataFrame:
    """Weekly retention: users first seen in each week, and how many are seen again N weeks later.

    Weeks start on Monday. One row per (cohort_week, weeks_since) with at
    least one user; weeks_since 0 counts the whole cohort.
    """
    weeks = users.select(F.col("id").alias("userId"), F.date_trunc("week", "fetched_at").cast("date").alias("week")).distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    seen = weeks.join(first, "userId").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "userId")
    return seen.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("users"))


def stale_copy_report(users: DataFrame) -> DataFrame:
    """Ids returned more than once in one pull with differing values."""
    payload = [c for c in users.columns if c not in ("page_no", "pos_in_page")]
    groups = users.groupBy(F.col("id").alias("userId"), F.col("fetched_at").cast("date").alias("pull_date")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*payload)).alias("versions")
    )
    return groups.where(F.col("versions") > 1)


def sales_by_country_as_of_day(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Daily revenue per country, crediting each line to its owner's country as known that day.

    The owner's record for day D is the user record with the greatest
    fetched_at on or before the end of D (ties: smallest page_no, pos_in_page).
    Cart revenue is first reduced to (owner, day, cart); the as-of lookup then
    runs on one row per (owner, day) from each side, ordered by day within an
    owner -- at most two rows per owner per day -- and is joined back on the
    exact (owner, day) key.
    """
    rows = distinct_pulls(carts).where(F.col("userId").isNotNull()).select(
        "userId", F.col("id").alias("cart_id"), F.col("fetched_at").cast("date").alias("fetch_date"),
        F.filter(line_totals(F.col("products")), lambda v: v.isNotNull()).alias("_t"),
    ).where(F.size("_t") > 0)
    per_cart = rows.groupBy("userId", "fetch_date", "cart_id").agg(
        F.sum(F.aggregate("_t", F.lit(0.0), lambda a, v: a + v)).alias("sales")
    )
    recs = user_records(users).groupBy("userId", "pull_date").agg(
        F.max(F.struct("fetched_at", (-F.col("page_no")).alias("np"), (-F.col("pos_in_page")).alias("nq"),
                       "country")).alias("r")
    ).select("userId", F.col("pull_date").alias("day"), F.col("r.country").alias("country"), F.lit(0).alias("_k"))
    wanted = per_cart.select("userId", F.col("fetch_date").alias("day")).distinct().select(
        "userId", "day", F.lit(None).cast("string").alias("country"), F.lit(1).alias("_k")
    )
    both = recs.withColumn("_has", F.lit(True)).unionByName(wanted.withColumn("_has", F.lit(False)))
    w = Window.partitionBy("userId").orderBy("day", "_k").rowsBetween(Window.unboundedPreceding, 0)
    last_rec = F.last(F.when(F.col("_has"), F.struct("country")), ignorenulls=True).over(w)
    as_of = both.withColumn("_r", last_rec).where(F.col("_k") == 1).select(
        "userId", F.col("day").alias("fetch_date"), F.col("_r.country").alias("country")
    ).where(F.col("country").isNotNull())
    credited = per_cart.join(as_of, ["userId", "fetch_date"])
    return credited.groupBy("fetch_date", "country").agg(
        F.sum("sales").alias("total_sales"), F.count_distinct("cart_id").alias("carts")
    )


# -- jobs over landing tables ----------------------------------------------
def _load_and_merge(spark: SparkSession, users: DataFrame, table: str, load: Callable, merge: Callable) -> DataFrame:
    """Load all pulls but the last into a silver table at once, merge the last into it, and return the table."""
    store = LayerStore(spark)
    day = F.col("fetched_at").cast("date")
    newest = day.eqNullSafe(F.lit(users.agg(F.max(day)).first()[0]))
    store.replace(load(users.where(~newest)), "silver_layer", table)
    store.replace(merge(store.table("silver_layer", table), users.where(newest)), "silver_layer", table)
    return store.table("silver_layer", table)


def customer_current_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer table: each user's record from their latest daily pull, the last pull merged in."""
    return _load_and_merge(spark, read_users(spark, data_dir), "customer_latest", current_customers, merge_pull)


def customer_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer history, with the last daily pull merged into the stored versions."""
    return _load_and_merge(spark, read_users(spark, data_dir), "customer_history", customer_history_scd2, merge_history)


def user_attribute_changes_job(spark, data_dir):
    return user_attribute_changes(read_users(spark, data_dir))


def user_first_last_seen_job(spark, data_dir):
    return user_first_last_seen(read_users(spark, data_dir))


def user_pull_retention_job(spark, data_dir):
    return user_pull_retention(read_users(spark, data_dir))


def stale_copy_report_job(spark, data_dir):
    return stale_copy_report(read_users(spark, data_dir))


def sales_by_country_as_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold_layer.sales_by_country_as_of_day partitioned by day and return it."""
    store = LayerStore(spark)
    df = sales_by_country_as_of_day(read_users(spark, data_dir), read_carts(spark, data_dir))
    store.replace_partitions(df, "gold_layer", "sales_by_country_as_of_day", ["fetch_date"], named=None)
    return store.table("gold_layer", "sales_by_country_as_of_day").select(
        "fetch_date", "country", "total_sales", "carts"
    )
