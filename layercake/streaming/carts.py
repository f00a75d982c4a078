"""Streaming cart jobs: bronze line ingest and daily revenue windows.

Both read cart pulls in landing order. Exact repeats of a row (replayed
pages) are dropped; rows landing up to four days after they were fetched
still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.plans.cart_reports import line_totals, sum_present
from layercake.streaming.common import (
    event_time,
    fresh_stream_dir,
    read_table_stream,
    run_available,
    wall_clock,
    write_batch,
)

LINE_COLUMNS = ["cart_id", "cart_userId", "cart_total", "fetched_at", "landed_at", "line_pos", "product_id",
                "title", "price", "quantity", "total", "discountPercentage", "discountedTotal"]
KEYS = ["landed_on", "row_digest"]
STORED_LINES = """cart_id long, cart_userId long, cart_total string, fetched_at timestamp_ntz, landed_at timestamp_ntz,
    line_pos int, product_id long, title string, price string, quantity string, total string, discountPercentage double,
    discountedTotal string, row_digest string, batch_id long, landed_on string"""


def row_digest(pulls: DataFrame) -> Column:
    """A digest of the whole row, equal for exact repeats only."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*pulls.columns), options), 256)


def cart_lines(pulls: DataFrame) -> DataFrame:
    """Product lines of cart rows, text measures unchanged, with the columns of ``pulls`` named in ``KEYS``."""
    lines = pulls.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("cart_userId"), F.col("total").alias("cart_total"),
        "fetched_at", "landed_at", *KEYS, F.posexplode("products").alias("line_pos", "l"),
    )
    return lines.select(
        "cart_id", "cart_userId", "cart_total", "fetched_at", "landed_at",
        F.col("line_pos").cast("int").alias("line_pos"), F.col("l.id").alias("product_id"),
        "l.title", "l.price", "l.quantity", "l.total", "l.discountPercentage", "l.discountedTotal", *KEYS,
    )


def landed_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The bronze lines under ``sink``, with each line's micro-batch, landing day and the digest of its cart row."""
    return spark.read.schema(STORED_LINES).parquet(sink)


def land_cart_lines(pulls: DataFrame, batch_id: int, sink: str) -> None:
    """Write the lines of one micro-batch's cart rows, leaving out rows that landed before.

    A replayed row equals its original in every column, landing time included.
    So the rows are compared only with lines of the same landing days, by a
    digest of the whole row, and a file may come however late.
    """
    day = F.coalesce(F.col("landed_at").cast("date").cast("string"), F.lit("unknown"))
    fresh = pulls.distinct().withColumn("row_digest", row_digest(pulls)).withColumn("landed_on", day)
    if batch_id > 0:
        days = [r[0] for r in pulls.select(day).distinct().collect()]
        earlier = landed_lines(pulls.sparkSession, sink).where((F.col("batch_id") < batch_id) & F.col("landed_on").isin(days))
        fresh = fresh.join(earlier.select(*KEYS), KEYS, "left_anti")
    cart_lines(fresh).write.mode("overwrite").partitionBy("landed_on").parquet(f"{sink}/batch_id={batch_id}")


def ingest_cart_lines(pulls: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append the lines of ``pulls`` to the bronze lines folder ``sink``; read it with :func:`landed_lines`.

    A micro-batch that failed and is retried overwrites its own folder.
    """
    writer = (pulls.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: land_cart_lines(df, batch_id, sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def cart_feed_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cart feed into a fresh bronze lines folder and return its rows."""
    base = fresh_stream_dir(spark, "cart_lines")
    run_available(ingest_cart_lines(read_table_stream(spark, data_dir, "cart_feed"), f"{base}/lines", f"{base}/cp"))
    return landed_lines(spark, f"{base}/lines").select(*LINE_COLUMNS)


# -- daily revenue ------------------------------------------------------------
CART_DAYS = "_start timestamp, cart_id long, revenue double, batch_id long"
WINDOWS = "window_start timestamp_ntz, window_end timestamp_ntz, carts long, revenue double, batch_id long"


def cart_day_revenue(pulls: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Streaming revenue of each (one-day window, cart), over distinct pulled rows.

    Exact repeats are dropped first, by a digest of the whole row (fetched_at's
    watermark bounds the state); the aggregation then keeps one small state
    row per (day, cart), so no key holds a whole day. In update mode each
    micro-batch emits the (day, cart) pairs it changed.
    """
    revenue = sum_present(line_totals(F.col("products")))
    timed = pulls.select(event_time("fetched_at").alias("_fetched"), F.unhex(row_digest(pulls)).alias("_row"), F.col("id").alias("cart_id"), revenue.alias("revenue"))
    distinct = timed.withWatermark("_fetched", lateness).dropDuplicates(["_fetched", "_row"])
    by_cart = distinct.groupBy(F.window("_fetched", "1 day").alias("w"), "cart_id").agg(F.sum("revenue").alias("revenue"))
    return by_cart.select(F.col("w.start").alias("_start"), "cart_id", "revenue")


def daily_revenue_windows(updates: DataFrame) -> DataFrame:
    """Windows from the stored updates: the latest value of each (day, cart), rolled up by day."""
    latest = updates.groupBy("_start", "cart_id").agg(F.max_by("revenue", "batch_id").alias("revenue"))
    daily = latest.groupBy("_start").agg(F.count(F.lit(1)).alias("carts"), F.sum("revenue").alias("revenue"))
    start = wall_clock(F.col("_start"))
    return daily.select(start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                        "carts", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def emit_windows(changed: DataFrame, batch_id: int, sink: str) -> None:
    """Store the (day, cart) pairs that a micro-batch changed, and write the whole windows of their days.

    Only days from the first of those on are read again. A replayed micro-batch writes the same windows once more into its own folder.
    """
    spark = changed.sparkSession
    changed.sortWithinPartitions("_start").write.mode("overwrite").parquet(f"{sink}/carts/batch_id={batch_id}")
    stored = spark.read.schema(CART_DAYS).parquet(f"{sink}/carts").where(F.col("batch_id") <= batch_id)
    days = stored.where(F.col("batch_id") == batch_id).select("_start").distinct()
    first = days.agg(F.min(F.unix_micros("_start"))).first()[0]
    if first is None and batch_id > 0:
        return
    # The files hold rows in order of their days, so earlier ones are skipped.
    since = F.timestamp_micros(F.lit(first or 0).cast("long"))
    write_batch(daily_revenue_windows(stored.where(F.col("_start") >= since).join(days, "_start", "left_semi")), f"{sink}/windows", batch_id)


def latest_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Each window as the last micro-batch that changed it wrote it."""
    emitted = spark.read.schema(WINDOWS).parquet(f"{sink}/windows")
    last = emitted.groupBy("window_start").agg(F.max_by(F.struct("window_end", "carts", "revenue"), "batch_id").alias("w"))
    return last.select("window_start", "w.*")


def stream_daily_revenue(pulls: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the windowed revenue stream; each micro-batch writes the windows that it changed, see :func:`latest_windows`."""
    writer = (cart_day_revenue(pulls).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: emit_windows(df, batch_id, sink)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cart feed into daily revenue windows and return the last state of each."""
    base = fresh_stream_dir(spark, "daily_revenue")
    run_available(stream_daily_revenue(read_table_stream(spark, data_dir, "cart_feed"), f"{base}/revenue", f"{base}/cp"))
    return latest_windows(spark, f"{base}/revenue")
