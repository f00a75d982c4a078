"""Prepare a corpus for training: language, near copies, benchmark leaks, personal data, packing.

``run`` takes the ``documents`` table of a folder through all stages. Each stage
reads what the one before it kept, as Parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import decontamination, language, packing, personal_data, similarity_join
from layercake.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language: without text or without a letter."""
    columns, model = tuple(docs.columns), language.train(docs)
    if not model.languages:  # no row names its language
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = language.identify_languages(docs.select(*columns), model, columns)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*columns)


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """Of rows with the same doc_id, the one whose other values come first in order."""
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return docs
    values = F.struct(*(c for c in docs.columns if c != "doc_id"))
    first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(values).alias("first"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first.select("doc_id", "first.*")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of similar ones (five-word shingles, 80 percent)."""
    checkpoint_dir(spark)
    docs = one_row_per_document(docs)
    groups = similarity_join.similar_groups(docs, percent=80, width=5)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold most of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in the place of the data; n_chars follows the new text."""
    columns = tuple(docs.columns)
    found = personal_data.find_personal_data(docs, columns)
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens as pieces with a place in a training sequence."""
    folder = f"{checkpoint_dir(spark)}/pieces-{uuid.uuid4().hex}"
    pieces = packing.tokenize_pieces(docs, os.environ["TOKENIZER_DIR"]).withColumn("row", F.monotonically_increasing_id())
    pieces.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    # Places are found without the ids, which are then shuffled only once.
    places = packing.pack_pieces(pieces.select("row", "doc_id", "piece", "length")).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; between them the documents are Parquet in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if place < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{place}")
            docs = spark.read.parquet(f"{folder}/{place}")
    return docs
