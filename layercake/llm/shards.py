"""Balanced shards of a corpus by sampled splitters."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.ranges import range_of
from layercake.session import checkpoint_dir

RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 16


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes.

    Keys are hashes of the text, so equal texts stand together. Keys drawn with
    a chance in proportion to size give the splitters of many small ranges.
    Ranges are measured exactly; one over half a shard (a very common text) is
    subdivided by document, and the ranges go, largest first, to the shard with
    the least so far. Equal texts therefore share a shard unless their range was
    overfull.

    Returns doc_id, size (UTF-8 bytes plus 1; a NULL text has size 1),
    text_crc32 (of the UTF-8 bytes, NULL as empty), shard (from 0) and slot
    (place in the shard, from 0 without gaps). Repeated rows each get a slot. An
    empty table gives no rows; other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64("doc_id", text).alias("draw"),
    ).checkpoint()

    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    # The draw is a fixed function of the row: a repeated task draws the same sample.
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    drawn = rows.filter(chance * total < F.col("size") * ranges * SAMPLES_PER_RANGE)
    quantiles = drawn.agg(
        F.percentile_approx("key", F.lit([k / ranges for k in range(1, ranges)]), ranges * SAMPLES_PER_RANGE)
    ).first()[0]
    rows = rows.withColumn("range", range_of(F.col("key"), sorted(set(quantiles or [])))).checkpoint()

    # No unit has more than this, so that a shard can always be filled evenly and no sort task is large.
    unit = max(1, total // ranges * 2)
    measured = rows.groupBy("range").agg(F.sum("size").alias("bytes")).collect()
    overfull = {r["range"]: r["bytes"] > total // shards // 2 for r in measured}
    parts = [1] * (1 + max(overfull, default=0))
    for r in measured:
        parts[r["range"]] = -(-r["bytes"] // unit)
    rows = rows.withColumn("part", F.pmod(F.col("draw"), F.get(F.lit(parts), F.col("range"))).cast("int"))

    units = sorted((r["range"], r["part"], r["bytes"], r["rows"]) for r in rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
    together: dict[tuple[int, int], list] = {}
    for u in units:
        together.setdefault((u[0], u[1] if overfull[u[0]] else 0), []).append(u)
    load = [(0, s) for s in range(shards)]
    filled = [0] * shards
    places = []
    for group in sorted(together.values(), key=lambda g: (-sum(u[2] for u in g), g[0])):
        used, shard = heapq.heappop(load)
        heapq.heappush(load, (used + sum(u[2] for u in group), shard))
        for r, part, _, count in group:
            places.append(((r << 32) + part, shard, filled[shard]))
            filled[shard] += count
    placed = docs.sparkSession.createDataFrame(places, "unit long, shard int, first long")

    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "text_crc32")
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .join(F.broadcast(placed), F.shiftleft(F.col("range").cast("long"), 32) + F.col("part") == F.col("unit"))  # at most two rows a range and a few more
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
    )
