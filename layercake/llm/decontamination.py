"""Benchmark passages in a corpus, found whole or in reordered parts by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.filters import may_hold, value_filter
from layercake.llm.text import NOT_ALPHANUMERIC, chunks, shingles, words
from layercake.session import checkpoint_dir

LEAST_MATCH = 5


def seeds(rows: DataFrame, key: str, widths: Sequence[int], wanted: np.ndarray | None = None) -> DataFrame:
    """(key, seed, at, n, width): every run of so many words of each text by its running hash, its first word's place
    and the text's number of words.

    Words are runs of letters and digits in any case, and single characters in
    scripts without spaces. With ``wanted``, seeds that this filter can't hold are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            hashes, bounds = words(part.column("text"), NOT_ALPHANUMERIC, split=True)
            rows_of = np.repeat(np.arange(len(part)), np.diff(bounds))
            for width in widths:
                rolled = shingles(hashes, width)
                whole = rows_of[: len(rolled)] == rows_of[width - 1 :] if len(rolled) else np.zeros(0, bool)
                if wanted is not None:
                    whole &= may_hold(wanted, rolled[: len(whole)].view(np.int64))
                at = np.flatnonzero(whole)
                row = rows_of[at]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row)), pa.array(rolled[at].view(np.int64)), pa.array((at - bounds[row]).astype(np.int32)), pa.array(np.diff(bounds)[row].astype(np.int32)), pa.array(np.full(len(at), width, np.int32))],
                    [key, "seed", "at", "n", "width"],
                )

    return rows.select(F.col(key).cast("long"), F.lower("text").alias("text")).mapInArrow(run, f"`{key}` long, seed long, at int, n int, width int")


def tiles(item: dict[int, list[int]], width: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in the item, place in the text, words) of each tile, longest first.

    ``item`` gives for each place of a seed in the item the places in the text
    that have the same seed. Again and again the longest match of words not yet
    covered on either side is marked, the first of equals. Seeds that touch marked
    words are then out, so what remains of a longer match can still be a tile.
    """
    item = {i: set(there) for i, there in item.items()}
    found = []
    while True:
        best, ending = (0, 0, 0), {}
        previous = -2
        for i in sorted(item):
            before = ending if i == previous + 1 else {}
            ending = {t: before.get(t - 1, 0) + 1 for t in sorted(item[i])}
            for t, n in ending.items():
                if n > best[0]:
                    best = (n, i, t)
            previous = i
        n, i, t = best
        if not n:
            return found
        i, t, length = i - n + 1, t - n + 1, n + width - 1
        found.append((i, t, length))
        item = {
            j: {u for u in there if not t - width < u < t + length}
            for j, there in item.items()
            if not i - width < j < i + length
        }


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8, least_match: int = LEAST_MATCH) -> DataFrame:
    """Documents that hold at least the share ``coverage`` of a benchmark item's words, in any order of its parts.

    Takes docs (doc_id, text) and benchmark (item_id, text). Parts are runs of
    ``least_match`` words or more that stand in both, none counted twice. Returns
    doc_id, item_id, coverage and tiles, an array of (item_word, doc_word, words).
    An item shorter than ``least_match`` words is found where it stands whole; NULL
    and empty texts hold nothing. Repeated rows are taken as one text. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    own_width = F.least("n", F.lit(least_match))
    items = seeds(benchmark, "item_id", range(1, least_match + 1)).where(F.col("width") == own_width).distinct().checkpoint()
    widths = [r["width"] for r in items.select("width").distinct().collect()]
    hits = seeds(docs, "doc_id", widths, value_filter(items, "seed")).select("doc_id", "seed", "at")
    in_docs = hits.groupBy("doc_id", "seed").agg(F.collect_set("at").alias("there"))
    in_items = items.select("item_id", "seed", "n", F.col("at").alias("here"))

    @F.pandas_udf("array<struct<item_word:int, doc_word:int, words:int>>")
    def tiled(matches: pd.Series, width: pd.Series) -> pd.Series:
        def one(found, width: int) -> list[tuple[int, int, int]]:
            places = defaultdict(list)
            for match in found:
                places[match["here"]].extend(match["there"])
            return tiles(places, width)

        return pd.Series([one(*row) for row in zip(matches, width, strict=True)], dtype=object)

    pairs = in_docs.join(in_items, "seed").groupBy("doc_id", "item_id", "n").agg(
        F.count("*").alias("seeds"), F.collect_list(F.struct("here", "there")).alias("matches")
    )
    # Seeds at m places of an item cover at most m times their width.
    enough = pairs.where(F.col("seeds") * least_match >= coverage * F.col("n"))
    covered = enough.select("doc_id", "item_id", "n", tiled("matches", own_width).alias("tiles"))
    share = F.aggregate("tiles", F.lit(0), lambda total, tile: total + tile["words"]) / F.col("n")
    return covered.withColumn("coverage", share).where(F.col("coverage") >= coverage).select("doc_id", "item_id", "coverage", "tiles")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``docs`` without the documents that :func:`contaminated` finds."""
    return docs.join(contaminated(docs, benchmark, coverage).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
