"""Corpus jobs over the tables of a folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import (
    archives,
    decontamination,
    language,
    language_model,
    packing,
    personal_data,
    ranked_search,
    shards,
    similarity_join,
    toxicity,
    word_bpe,
)
from layercake.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold by its id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold 80 percent or more of a benchmark item's words, in whatever order of its parts."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1024, with a checksum of each piece."""
    pieces = packing.tokenize_pieces(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(slim)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are alike by 90 percent or more."""
    return similarity_join.similar_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(4) == 2)
    found = language.identify_languages(docs, language.train(docs.where("NOT held_out")), ("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(5) == 0)
    model = toxicity.train(docs.where("NOT held_out"), table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model, ("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes, and every document's place in them."""
    placed = shards.shard_documents(table(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS[:4])),
        F.sha2(personal_data.span_texts(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_texts(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back through its index."""
    out = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    directory = archives.write_index(archives.write_archives(table(spark, folder, "pages"), out), out)
    return archives.read_archives(directory, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a byte model and a word model of nine tenths of them."""
    docs = table(spark, folder, "documents").withColumn("learned", fold(10) != 0)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "code_length")
    return language_model.score_texts(docs).select("doc_id", (~F.col("learned")).alias("held_out"), *columns)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by a word-level vocabulary and decoded again, as checksums of ids and text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = word_bpe.decode(word_bpe.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
