"""The stages that prepare a corpus for training. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from layercake.llm import packing


def test_packed_sequences_hold_the_tokens(spark):
    texts = {1: "a short text", 2: "many words " * 2000, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values(["doc_id", "piece"])
    encoding = packing.byte_bpe(os.environ["TOKENIZER_DIR"])
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(packed.loc[packed["doc_id"] == doc_id, "ids"]), "<u4").tolist()
        assert ids.pop() == packing.END_TOKEN
        assert encoding.decode(ids) == (text or "")
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()


def test_one_row_stays_for_each_document(spark):
    text = {k: " ".join(f"{k}{n}" for n in range(40)) for k in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (2, text["c"]), (2, text["b"]), (3, text["c"]), (4, text["d"]), (5, text["d"])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(1, text["a"]), (2, text["b"]), (3, text["c"]), (4, text["d"])]


def test_documents_without_a_named_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "слово", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}
