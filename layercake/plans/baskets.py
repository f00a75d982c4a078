"""Market-basket analysis over each cart's latest pull.

Each cart's latest pull (as in the latest-state report) gives a transaction:
its set of distinct non-NULL product ids. Pair counts prune products that
appear in fewer carts than the threshold before any pair is formed (a pair
can never be more frequent than either of its products); frequent sets use
Spark's parallel FP-growth, which never lists all subsets of a basket. The
co-purchase graph (products linked by pairs bought together in at least three
carts) feeds connected components and PageRank, both iterated as DataFrame
joins with the lineage cut by checkpoints.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.graph import connected_components
from layercake.plans.cart_reports import LATEST
from layercake.session import checkpoint_dir
from layercake.sources.feeds import read_carts


def transactions(carts: DataFrame) -> DataFrame:
    """(cart_id, items): distinct non-NULL product ids of each cart's latest pull, sorted."""
    latest = carts.groupBy("id").agg(F.max(F.struct(*LATEST)).alias("r"))
    ids = F.array_sort(F.array_distinct(F.filter(F.col("r.products.id"), lambda x: x.isNotNull())))
    return latest.select(F.col("id").alias("cart_id"), F.coalesce(ids, F.array().cast("array<bigint>")).alias("items"))


def product_pair_counts(carts: DataFrame, min_carts: int = 3) -> DataFrame:
    """Carts containing both products, for every pair bought together in ``min_carts`` carts or more."""
    tx = transactions(carts)
    singles = tx.select("cart_id", F.explode("items").alias("item"))
    frequent = singles.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_carts).select("item")
    kept = singles.join(frequent, "item").groupBy("cart_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    # Each kept item pairs with the larger kept items of its own cart.
    anchors = kept.select("items", F.explode("items").alias("a"))
    pairs = anchors.select("a", F.explode(F.filter("items", lambda x: x > F.col("a"))).alias("b"))
    return pairs.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("carts")
    ).where(F.col("carts") >= min_carts)


def frequent_product_sets(carts: DataFrame, share: float = 0.002, floor: int = 3) -> DataFrame:
    """Every product set in at least max(floor, ceil(share * T)) of the T non-empty transactions."""
    from pyspark.ml.fpm import FPGrowth

    tx = transactions(carts).where(F.size("items") > 0)
    total = tx.count()
    if total == 0:
        return tx.sparkSession.createDataFrame([], "items array<bigint>, carts bigint")
    need = max(floor, math.ceil(share * total))
    # FP-growth keeps sets with count >= ceil(minSupport * T); half a count below keeps rounding exact.
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / total).fit(tx.select("items"))
    sets = model.freqItemsets
    return sets.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("carts")
    )


def _graph(carts: DataFrame, min_carts: int = 3) -> DataFrame:
    pairs = product_pair_counts(carts, min_carts)
    forward = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"), F.col("carts").alias("w"))
    backward = pairs.select(F.col("product_b").alias("src"), F.col("product_a").alias("dst"), F.col("carts").alias("w"))
    return forward.unionByName(backward)


def product_copurchase_components(carts: DataFrame) -> DataFrame:
    """Connected component of every co-purchase product, named by its smallest product id."""
    found = connected_components(_graph(carts).select("src", "dst"))
    return found.select(F.col("node").alias("product_id"), "component")


def product_copurchase_pagerank(carts: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                                rounds_per_check: int = 5) -> DataFrame:
    """PageRank over the weighted, undirected co-purchase graph (scores sum to 1).

    r(v) = (1 - d) / N + d * sum over neighbours u of r(u) * w(u, v) / w(u),
    iterated until no score changes by more than the share ``tol`` of itself. Each
    round shrinks all errors by the factor d, so this ends for any graph.
    """
    checkpoint_dir(carts.sparkSession)
    edges = _graph(carts)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("wu"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("wu")).alias("p")).checkpoint()
    nodes = links.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("product_id"), F.lit(0.0).alias("pagerank"))
    ranks = nodes.withColumn("r", F.lit(1.0 / n)).checkpoint()
    while True:
        current = ranks
        for _ in range(rounds_per_check):
            flow = links.join(current, links.src == current.node).groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("s"))
            current = nodes.join(flow, nodes.node == flow.dst, "left").select(
                "node", (F.lit((1 - damping) / n) + damping * F.coalesce(F.col("s"), F.lit(0.0))).alias("r")
            )
        current = current.checkpoint()
        delta = current.join(ranks.withColumnRenamed("r", "old"), "node").agg(
            F.max(F.abs(F.col("r") - F.col("old")) / F.col("old")).alias("d")).first().d
        ranks = current
        if delta < tol:
            break
    return ranks.select(F.col("node").alias("product_id"), F.col("r").alias("pagerank"))


def product_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pair_counts(read_carts(spark, data_dir))


def frequent_product_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_product_sets(read_carts(spark, data_dir))


def product_copurchase_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_copurchase_components(read_carts(spark, data_dir))


def product_copurchase_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_copurchase_pagerank(read_carts(spark, data_dir))
