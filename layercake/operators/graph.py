"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.session import checkpoint_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), named by its smallest node.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node next to it. Distances shrink by a factor each round, so a
    long chain takes about as many rounds as its length has digits. It ends when
    a round changes no edge, which is then a star around each smallest node.
    Loops and repeated edges are allowed; edges with a NULL end are left out.
    """
    checkpoint_dir(edges.sparkSession)
    loops = edges.where("src = dst").select(F.col("src").alias("node")).distinct()
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _least_neighbour(both).withColumn("least", F.least("node", "least"))
        up = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        up = up.distinct()
        least = _least_neighbour(up)
        down = up.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = down.unionByName(least.withColumnRenamed("least", "other")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("other").alias("node")).unionByName(loops).distinct()
    named = links.select("node", F.col("other").alias("component"))
    return named.unionByName(roots.join(links, "node", "left_anti").withColumn("component", F.col("node")))
