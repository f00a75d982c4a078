"""Ranked lexical search: the best documents of each query by exact integer scores, from impact-sorted lists."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.filters import may_hold, value_filter
from layercake.llm.text import NOT_ALPHANUMERIC, chunks, words
from layercake.session import checkpoint_dir

#: Saturation of repeated terms and share of the length correction, as 1000ths and percent.
LENGTH_SHARE = 75
SCALE = 1_000_000_000
DOCS_PER_SHARD = 1 << 14
QUERIES_PER_BLOCK = 1 << 10
FIRST_READ = 64


def term_counts(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, length, terms, counts) of every text: its number of terms, and its distinct terms with how often each occurs.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII,
    A-Z taken as a-z, as 64-bit hashes. With ``wanted``, terms that this filter can't hold are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            hashes, bounds = words(part.column("text"), NOT_ALPHANUMERIC)
            row = np.repeat(np.arange(len(part)), np.diff(bounds))
            if wanted is not None:
                held = may_hold(wanted, hashes.view(np.int64))
                hashes, row = hashes[held], row[held]
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            first = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))) if len(row) else np.zeros(0, np.int64)
            ends = pa.array(np.searchsorted(row[first], np.arange(len(part) + 1)), pa.int32())
            counts = np.diff(np.append(first, len(row))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (hashes[first].view(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(np.diff(bounds)), *lists], [key, "length", "terms", "counts"])

    return rows.select(F.col(key).cast("long"), "text").mapInArrow(run, f"`{key}` long, length long, terms array<long>, counts array<int>")


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of all that can be among the ``k`` best, by sequential reads without random access.

    Each list has documents below ``documents`` and their parts of the score,
    greatest first. What was read of a document is its lower bound; the last part
    read from each list that has not shown it yet adds up to its upper bound. Reads
    go on, only in lists that still matter, until every document that can reach
    the k-th best lower bound has its final score. So ties at the last place are
    all returned.
    """
    lower = np.zeros(documents, np.int64)
    unseen = np.ones((len(lists), documents), bool)
    read = np.zeros(len(lists), np.int64)
    most = np.array([parts[0] for _, parts in lists], np.int64)
    due, size = np.arange(len(lists)), FIRST_READ
    while True:
        for n in due:
            (found, parts), start = lists[n], read[n]
            own = found[start : start + size]
            lower[own] += parts[start : start + size]
            unseen[n, own] = False
            read[n] += len(own)
            most[n] = parts[read[n] - 1] if read[n] < len(parts) else 0
        size *= 2
        kth = max(1, np.partition(lower, -k)[-k] if documents >= k else 0)
        rest = np.zeros(documents, np.int64)
        for n in np.flatnonzero(most):
            rest += most[n] * unseen[n]
        undecided = (rest > 0) & (lower + rest >= kth)
        if not undecided.any():
            top = np.flatnonzero(lower >= kth)
            return top, lower[top]
        due = np.flatnonzero((most > 0) & unseen[:, undecided].any(axis=1))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of all documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    A term's weight grows with its rarity: floor(1000 ln((2N + 2) / (2 df + 1))) for
    N documents with terms, df of them with this one. A document's share of it is
    10**9 tf div (1000 tf + 8 m), where m corrects for its length against the mean.
    All but the logarithm is integer arithmetic. Scores above 0 rank, equal ones by
    doc_id. Terms count as often as the query repeats them.

    NULL and empty texts have no terms and never rank; a query without known terms
    gives no rows, nor do empty tables. Equal query rows count once; others that
    share an item_id are parts of one query. Rows that repeat a doc_id are ranked
    each. Other columns are not read.

    Documents are dealt to shards by their id, so that no list of a common term is
    in one place. Each shard finds its own best with :func:`best_of`, and these are ranked.
    """
    spark = docs.sparkSession
    asked = term_counts(queries.select("item_id", "text").distinct(), "item_id").select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    asked = asked.groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times"))
    folder = f"{checkpoint_dir(spark)}/terms-{uuid.uuid4().hex}"
    term_counts(docs, "doc_id", value_filter(asked, "term")).where("length > 0").write.parquet(folder)
    listed = spark.read.parquet(folder)
    n, total = listed.agg(F.count("*"), F.sum("length")).first()

    holding = listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1))) * F.col("times")
    weighted = asked.join(holding, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0")
    shards = 1 + n // DOCS_PER_SHARD
    blocks = 1 + queries.count() // QUERIES_PER_BLOCK
    dealt = listed.where(F.size("terms") > 0).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "doc_id", "length", "terms", "counts",
    )
    weighted = weighted.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block"), "item_id", "term", "weight",
    )

    def rank(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(rows) and len(asked):
            rows = rows.combine_chunks()
            ids, length = rows["doc_id"].to_numpy(), rows["length"].to_numpy()
            sizes = np.diff(np.concatenate([[0], np.cumsum(rows["terms"].combine_chunks().value_lengths().to_numpy())]))
            document = np.repeat(np.arange(len(ids)), sizes)
            term, tf = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            m = 100 - LENGTH_SHARE + LENGTH_SHARE * length * n // total
            part = SCALE * tf // (1000 * tf + 8 * m[document])
            order = np.lexsort((document, -part, term))
            document, term, part = document[order], term[order], part[order]
            asked = asked.sort_by("item_id")
            items, wanted, weights = (asked[c].to_numpy() for c in ("item_id", "term", "weight"))
            starts, ends = (np.searchsorted(term, wanted, side) for side in ("left", "right"))
            for own in np.split(np.arange(len(items)), np.flatnonzero(np.diff(items)) + 1):
                lists = [(document[starts[t] : ends[t]], weights[t] * part[starts[t] : ends[t]]) for t in own if ends[t] > starts[t]]
                if lists:
                    top, score = best_of(lists, len(ids), k)
                    best = np.lexsort((ids[top], -score))[:k]
                    out.append((np.full(len(best), items[own[0]]), ids[top[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["item_id", "doc_id", "score"])

    keys = ("shard", "block")
    found = dealt.groupBy(*keys).cogroup(weighted.groupBy(*keys)).applyInArrow(rank, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
