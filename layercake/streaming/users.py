"""Streaming upsert of user pulls into the current customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.plans.customer_history import TRACKED, user_records
from layercake.sources.layers import LayerStore
from layercake.streaming.common import fresh_stream_dir, read_table_stream, run_available

CURRENT_COLUMNS = ["userId", *TRACKED, "fetched_at"]
UPSERT_JOB = "customer_upsert"


def _ranked(records: DataFrame) -> DataFrame:
    """Records with the merge preference: latest pull day first, then first in read order."""
    return records.select(
        "userId", (-F.datediff(F.col("fetched_at").cast("date"), F.lit("1970-01-01"))).alias("_day"),
        "fetched_at", "page_no", "pos_in_page", *TRACKED,
    )


def upsert_records(current: DataFrame | None, batch_users: DataFrame) -> DataFrame:
    """Merge raw user rows into the current table (which keeps its read-order columns).

    Per id the record of the latest pull day wins; within a day the first in
    read order. The choice does not depend on which micro-batch brought a
    row, so replays and split pulls give the same table.
    """
    incoming = _ranked(user_records(batch_users))
    both = incoming if current is None else current.unionByName(incoming)
    best = both.groupBy("userId").agg(
        F.min(F.struct("_day", "fetched_at", "page_no", "pos_in_page", *TRACKED)).alias("r")
    )
    return best.select("userId", "r._day", "r.fetched_at", "r.page_no", "r.pos_in_page", *[f"r.{c}" for c in TRACKED])


def upsert_stream(users: DataFrame, store: LayerStore, layer: str, table: str, checkpoint: str,
                  run_id: str, available_now: bool = True):
    """Upsert each micro-batch into ``layer.table``.

    Every batch writes the merged table to a new version folder, records it
    in the store's ledger under ``run_id`` and publishes it. The next batch
    merges into the latest recorded version, so a replayed batch merges into
    a table that may already hold it -- which changes nothing.
    """
    name = f"{layer}.{table}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = store.committed(UPSERT_JOB, run_id)
        current = batch.sparkSession.read.parquet(done[name].location) if name in done else None
        merged = upsert_records(current, batch)
        commit = store.write_version(merged, layer, table)
        store.record(UPSERT_JOB, run_id, commit)
        store.publish(layer, table, commit.location, merged.schema)

    writer = users.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_view(table: DataFrame) -> DataFrame:
    return table.select(*CURRENT_COLUMNS)


def latest_current(store: LayerStore, run_id: str, layer: str = "silver_layer",
                   table: str = "customer_current") -> DataFrame:
    """The latest upserted version of the current customer table."""
    commit = store.committed(UPSERT_JOB, run_id)[f"{layer}.{table}"]
    return current_view(store.spark.read.parquet(commit.location))


def user_feed_stream_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user feed into the current customer table, one upsert per micro-batch."""
    base = fresh_stream_dir(spark, "user_upsert")
    store = LayerStore(spark, root=f"{base}/tables")
    run_available(upsert_stream(read_table_stream(spark, data_dir, "user_feed"), store, "silver_layer",
                                "customer_current", f"{base}/cp", run_id="stream"))
    return latest_current(store, "stream")
