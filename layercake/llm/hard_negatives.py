"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives, by exact integer scores."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.session import checkpoint_dir

SCALE = 256
#: The reference directions are rows far apart from each other, out of so many sampled ones.
DIRECTIONS = 16
SAMPLED = 1024
ROWS_PER_BLOCK = 1 << 13
ANCHORS_PER_GROUP = 1 << 12
#: Angles and norms are rounded doubles; bounds are wider by this share of the greatest score and one unit.
SLACK = 1e-6


def integer_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, label, vector) of the rows with a label and finite components only, each as floor(256 x)."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(column, lambda x: F.floor(SCALE * x.cast("double")))
    return rows.where(F.col("label").isNotNull() & F.col(column).isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")
    )


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(column), width), column.type.value_type.to_pandas_dtype())
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def reference_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Unit vectors far apart from each other, picked one after another from a sample of ``SAMPLED`` rows."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLED).toArrow()["vector"]
    rows = _matrix(sample, width).astype(float)
    rows = rows[rows.any(axis=1)]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    chosen, nearest = [], np.full(len(rows), -np.inf)
    for _ in range(min(DIRECTIONS, len(rows))):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """``vectors`` with norm and the angles to the reference directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), directions.shape[1]).astype(float)
            norm = np.linalg.norm(rows, axis=1)
            angles = np.arccos(np.clip(rows @ directions.T / np.maximum(norm, 1)[:, None], -1, 1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(directions), pa.int32()), pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), lists], [*batch.schema.names, "norm", "angles"])

    return vectors.mapInArrow(run, "vec_id long, label long, vector array<long>, norm double, angles array<double>")


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that one vector can have with others, from angles to shared directions.

    Two vectors are at least as far apart as their angles to a direction differ, and
    no farther than these add up to, on either way around.
    """
    scale = norm * norms
    if not len(angles):
        return -scale - 1, scale + 1
    least = np.abs(others - angles).max(axis=1)
    both = others + angles
    most = np.minimum(both, 2 * np.pi - both).min(axis=1)
    slack = SLACK * scale + 1
    return scale * np.cos(most) - slack, scale * np.cos(least) + slack


class _Block:
    """Rows of one block as arrays."""

    def __init__(self, rows: pa.Table, width: int, directions: int):
        self.ids, self.labels, self.norms = (rows[c].to_numpy() for c in ("vec_id", "label", "norm"))
        self.vectors, self.angles = _matrix(rows["vector"], width), _matrix(rows["angles"], directions)

    def bounds(self, anchor: _Block, n: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return score_bounds(anchor.norms[n], anchor.angles[n], self.norms[own], self.angles[own])


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best ``negatives`` rows of other labels in between.

    ``rows`` has vec_id, embedding and label; ``anchors`` says which rows are
    anchors. A score is the inner product of two vectors of floor(256 x). A negative's
    score lies between ``percent[0]`` and ``percent[1]`` percent of the positive's.
    Higher scores come first, equal ones by vec_id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows without a label, without a vector or with a component that is NULL or not
    finite take no part. Equal rows count once; a row with the anchor's own vec_id
    is never its positive or negative. A shorter vector ends in zeros. An empty
    table gives no rows. Other columns are not read.

    Every row's angles to a few reference directions are stored. With the norms they
    bound each score from both sides, and only rows whose bounds reach into the
    scores looked for are scored. Blocks of rows meet groups of anchors, so memory
    stays bounded for any table and any label, however frequent.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_dir(spark)}/vectors-{uuid.uuid4().hex}"
    asked = rows.where(anchors).select(F.col("vec_id").cast("long")).distinct()
    vectors = integer_vectors(rows).distinct()
    vectors.write.parquet(f"{folder}/whole")
    vectors = spark.read.parquet(f"{folder}/whole")
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    directions = reference_directions(vectors, width or 0)
    with_angles(vectors, directions).write.parquet(f"{folder}/angles")
    vectors = spark.read.parquet(f"{folder}/angles")
    blocks = 1 + total // ROWS_PER_BLOCK
    groups = 1 + asked.count() // ANCHORS_PER_GROUP
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    dealt = vectors.withColumn("block", part(blocks)).withColumn("group", every(groups))
    anchored = spark.read.parquet(f"{folder}/angles").join(asked, "vec_id", "left_semi")
    to_blocks = lambda frame: frame.withColumn("group", part(groups)).withColumn("block", every(blocks))
    keys, size = ("block", "group"), (width or 0, len(directions))

    def nearest(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """The best rows of each anchor's label in this block."""
        block, anchor, out = _Block(rows, *size), _Block(asked, *size), []
        of_label = {label: np.flatnonzero(block.labels == label) for label in np.unique(anchor.labels)}
        for n, label in enumerate(anchor.labels):
            own = of_label[label]
            own = own[block.ids[own] != anchor.ids[n]]
            low, high = block.bounds(anchor, n, own)
            if len(own) > positives:
                own = own[high >= np.partition(low, -positives)[-positives]]
            score = block.vectors[own] @ anchor.vectors[n]
            best = np.lexsort((block.ids[own], -score))[:positives]
            out.append((np.full(len(best), anchor.ids[n]), block.ids[own[best]], score[best]))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    found = dealt.groupBy(*keys).cogroup(to_blocks(anchored).groupBy(*keys)).applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    place = lambda by, score, other: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))
    found = found.withColumn("place", place(["anchor_id"], "positive_score", "positive_id")).where(F.col("place") <= positives)
    listed = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores")
    )

    def between(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """The best rows of other labels in this block for each anchor and positive."""
        block, anchor, out = _Block(rows, *size), _Block(asked, *size), []
        for n, (ids, scores) in enumerate(zip(asked["positives"].to_pylist(), asked["scores"].to_pylist(), strict=True)):
            windows = [(-(-percent[0] * s // 100), percent[1] * s // 100) for s in scores]
            own = np.flatnonzero((block.labels != anchor.labels[n]) & (block.ids != anchor.ids[n]))
            low, high = block.bounds(anchor, n, own)
            own = own[(high >= min(a for a, _ in windows)) & (low <= max(b for _, b in windows))]
            score = block.vectors[own] @ anchor.vectors[n]
            order = np.lexsort((block.ids[own], -score))
            own, score = own[order], score[order]
            for positive, of_positive, (least, most) in zip(ids, scores, windows, strict=True):
                a, b = np.searchsorted(-score, -most), np.searchsorted(-score, -least, "right")
                best = slice(a, min(b, a + negatives))
                n_best = len(own[best])
                out.append((np.full(n_best, anchor.ids[n]), np.full(n_best, positive), np.full(n_best, of_positive), block.ids[own[best]], score[best]))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    mined = dealt.groupBy(*keys).cogroup(to_blocks(anchored.join(listed, "vec_id")).groupBy(*keys)).applyInArrow(
        between, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    ranked = mined.withColumn("rank", place(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * len(names), names)
