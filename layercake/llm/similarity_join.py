"""Groups of documents whose word shingles are nearly the same sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.filters import may_hold, value_filter
from layercake.llm.text import chunks, mix, shingles, words
from layercake.operators.graph import connected_components
from layercake.session import checkpoint_dir

COMMON_SHINGLES = 1 << 16
COUNTED_AT_ONCE = 1 << 22
PROFILE = 64


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order; a shorter text is one shingle, an empty one none."""
    hashes, bounds = words(column)
    rolled = shingles(hashes, width)
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        else:
            yield shingles(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of all documents in ascending order, and about how often each occurs.

    Tasks leave out what is rare among the millions of shingles that they count at
    once. That changes only the order in which shingles are tried, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            values, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= max(2, n.sum() >> 20)
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

        held, size = [], 0
        for part in (part for batch in batches for part in chunks(batch)):
            held += shingle_sets(part.column("text"), width)
            size += sum(map(len, held[-len(part) :]))
            if size >= COUNTED_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        yield counted(held)

    found = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = found.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas().sort_values("shingle")
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], top["n"].to_numpy(np.int64)[order]


def least_shared(size: Column, other: Column, percent: int) -> Column:
    """The fewest shingles that two sets of these sizes share at a Jaccard similarity of ``percent``."""
    return F.ceil(percent * (size + other) / (100 + percent))


def sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, low, high, prefix, profile) of every document.

    low and high identify the set. prefix holds its rarest shingles: so many that
    two sets over the threshold share one of them. profile counts the shingles by
    six bits of their value, up to 127 each.
    """
    common, often = common_shingles(docs, width)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            sizes, marks, prefixes, profiles = [], [], [], []
            for own in shingle_sets(part.column("text"), width):
                n = len(own)
                frequency = np.zeros(n, np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                    frequency = np.where(common[at] == own, often[at], 0)
                kept = n - -(-n * percent // 100) + 1 if n else 0
                prefixes.append(own[np.lexsort((own, frequency))[:kept]].view(np.int64))
                profiles.append(np.minimum(np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=PROFILE), 127).astype(np.int8))
                marks.append((own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)))
                sizes.append(n)
            low, high = np.array(marks, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low), pa.array(high), pa.array(prefixes, pa.list_(pa.int64())), pa.array(profiles, pa.list_(pa.int8()))],
                ["doc_id", "n_shingles", "low", "high", "prefix", "profile"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, low long, high long, prefix array<long>, profile array<tinyint>"
    )


def _possible(percent: int, matched: Column | None = None) -> Column:
    """Length and positional filter for one shingle of two sets, each given by size and place (where, where2).

    At most ``matched`` shingles before it are in both; unless known, all of the
    shorter stretch. Those after it can all be.
    """
    n, n2 = (F.shiftright(c, 32) for c in ("where", "where2"))
    at, at2 = (F.col(c).bitwiseAND((1 << 32) - 1) for c in ("where", "where2"))
    most = (F.least(at, at2) if matched is None else matched) + F.least(n - at, n2 - at2)
    return (100 * F.least(n, n2) >= percent * F.greatest(n, n2)) & (most >= least_shared(n, n2, percent))


def _room(n: Column, n2: Column, percent: int) -> Column:
    """Suffix filter: whether profile and profile2 differ by no more shingles than two similar sets can."""
    apart = F.zip_with("profile", "profile2", lambda x, y: F.abs(x.cast("int") - y.cast("int")))
    return F.aggregate(apart, F.lit(0), lambda total, x: total + x) <= n + n2 - 2 * least_shared(n, n2, percent)


def _enough_met(met: Column, n: Column, n2: Column, percent: int) -> Column:
    """Whether two sets that share ``met`` of their rarest shingles can be similar enough.

    In the common order, one of the two prefixes ends first. All shared shingles are
    then either in both prefixes or after that prefix in its own set.
    """
    rest = F.greatest(F.ceil(percent * n / 100), F.ceil(percent * n2 / 100)) - 1
    return met + rest >= least_shared(n, n2, percent)


def verified(pairs: DataFrame, docs: DataFrame, slim: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole texts are similar enough, each compared once.

    Only the texts of pairs that pass the suffix filter are fetched.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            alike = []
            for x, y in zip(shingle_sets(part.column("text"), width), shingle_sets(part.column("text2"), width), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(ids, batch.column("doc_id").to_numpy())))

    first, second = slim.toDF("a", "n", "profile"), slim.toDF("b", "n2", "profile2")
    near = pairs.join(first, "a").join(second, "b").where(_room(F.col("n"), F.col("n2"), percent)).select("a", "b").distinct().checkpoint()
    ids = value_filter(near.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(wanted, "doc_id long, text string")
    return near.join(texts.toDF("b", "text2"), "b").join(texts.toDF("a", "text"), "a").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Sets hold the distinct runs of ``width`` words, A-Z taken as a-z; a text with
    fewer words is one run, one without words an empty set that links with
    nothing. Returns one row per row of ``docs``: doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to. Rows that repeat a
    doc_id are versions of one document and share a group. Other columns are not
    read.

    Documents with equal sets are linked to the first of them, which alone goes
    on. Sets that are similar enough share one of their rarest shingles. Under
    each such shingle, all sets are first compared with one of them; then, among
    sets that this left in different groups, every possible pair is. So a large
    group of near copies takes work in proportion to its size, and no link
    between groups is missed.
    """
    checkpoint_dir(docs.sparkSession)
    sketched = sketches(docs, width, percent).checkpoint()
    filled = sketched.where("n_shingles > 0")
    firsts = filled.groupBy("low", "high").agg(F.min("doc_id").alias("first"))
    copies = filled.join(firsts, ["low", "high"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    single = filled.join(firsts.withColumnRenamed("first", "doc_id"), ["low", "high", "doc_id"], "left_semi")
    slim = single.select("doc_id", "n_shingles", "profile").checkpoint()
    listed = single.select("doc_id", "n_shingles", F.posexplode("prefix").alias("at", "shingle"))
    listed = listed.select("shingle", "doc_id", (F.shiftleft("n_shingles", 32) + F.col("at")).alias("where"))

    hubs = listed.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.min_by("where", "doc_id").alias("where2"))
    shared = listed.join(hubs, "shingle").where("hub != doc_id").checkpoint()
    pairs = shared.where(_possible(percent)).select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = copies.unionByName(verified(pairs, docs, slim, width, percent)).checkpoint()

    alone = slim.select(F.col("doc_id").alias("src"), F.col("doc_id").alias("dst"))
    groups = connected_components(links.toDF("src", "dst").unionByName(alone)).checkpoint()
    hubs = shared.select("shingle", F.col("hub").alias("doc_id"), F.col("where2").alias("where"), F.lit(True).alias("met")).distinct()
    # Of the rarest shingles, only those listed for more than one document can be in both of a pair.
    earlier = F.row_number().over(Window.partitionBy("doc_id").orderBy("where")) - 1
    every = hubs.unionByName(shared.select("shingle", "doc_id", "where", F.lit(False).alias("met"))).withColumn("earlier", earlier)
    # The set that all others under a shingle were compared with needs no second comparison.
    grouped = every.where("NOT met").drop("met").join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    split = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = grouped.join(split.select("shingle"), "shingle", "left_semi").join(slim.drop("n_shingles"), "doc_id").checkpoint()
    others = open_.select("shingle", *(F.col(c).alias(f"{c}2") for c in open_.columns if c != "shingle"))
    sizes = [F.shiftright(c, 32) for c in ("where", "where2")]
    pairs = open_.join(others, (open_["shingle"] == others["shingle"]) & (F.col("component") < F.col("component2")) & _possible(percent, F.least("earlier", "earlier2")) & _room(*sizes, percent))
    met = pairs.groupBy(F.col("doc_id").alias("a"), F.col("doc_id2").alias("b"), sizes[0].alias("n"), sizes[1].alias("n2")).agg(F.count("*").alias("met"))
    pairs = met.where(_enough_met(F.col("met"), F.col("n"), F.col("n2"), percent)).select("a", "b").distinct()
    bridges = verified(pairs, docs, slim, width, percent).checkpoint()
    bridged = bridges.join(groups.toDF("a", "src"), "a").join(groups.toDF("b", "dst"), "b").select("src", "dst")
    merged = connected_components(bridged).toDF("component", "merged")

    final = groups.join(merged, "component", "left").select(F.col("node").alias("doc_id"), F.coalesce("merged", "component").alias("component"))
    return sketched.join(final, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
