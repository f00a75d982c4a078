"""Languages of documents that may mix several, from byte n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.llm.text import chunks, lower_ascii, utf8, word_spans

GRAM_BITS = 16
#: Everything in ASCII but letters.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
ROUNDS = 12
#: Successive words that are taken to be of one language.
STRETCH = 8
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages, and by language the log probability of every n-gram value."""

    languages: list[str]
    log_p: np.ndarray


def word_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, first gram of each word, first word of each row with the end appended).

    A word's grams are its runs of three bytes with a space on either side, as hashes of 16 bits.
    """
    data, starts = utf8(column)
    data = lower_ascii(data)
    first, last = word_spans(data, starts, NO_LETTERS)
    # One byte between words, and each word ends with its gram of two bytes and a space.
    length = last - first
    begin = np.cumsum(length) - length
    source = np.arange(length.sum()) + np.repeat(first - begin, length)
    padded = np.full(len(source) + len(first) + 1, 32, np.uint32)
    padded[1 + np.arange(len(source)) + np.repeat(np.arange(len(first)), length)] = data[source]
    after = np.append(padded[1:], 32).astype(np.uint32)
    third = np.append(after[1:], 32).astype(np.uint32)
    grams = ((padded | after << 8 | third << 16) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    return grams[:-1], begin + np.arange(len(first)), np.searchsorted(first, starts)


def train(docs: DataFrame) -> LanguageModel:
    """N-gram frequencies of every language of ``docs`` (text, lang), from all rows with both."""
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in (part for batch in batches for part in chunks(batch)):
            grams, begin, bounds = word_grams(part.column("text"))
            ends = np.append(begin, len(grams))[bounds]
            for lang, a, b in zip(part.column("lang").to_pylist(), ends, ends[1:], strict=False):
                if lang not in counts:
                    counts[lang] = np.zeros(1 << GRAM_BITS, np.int64)
                np.add.at(counts[lang], grams[a:b], 1)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(n[seen])], ["lang", "gram", "n"])

    totals = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    for k, lang in enumerate(languages):
        own = totals[totals["lang"] == lang]
        counts[k, own["gram"]] += own["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def proportions(model: LanguageModel, column: pa.Array) -> np.ndarray:
    """Each text's share by language (rows by languages); all 0 for a text without words.

    Expectation-maximisation: a stretch of words belongs to languages in proportion
    to their share times its likelihood, and shares are the means over stretches.
    It runs for the one, two, ... most likely languages of each text, and a further
    language is accepted only where the log likelihood gains more than a penalty
    that grows with the logarithm of the text's length.
    """
    grams, begin, bounds = word_grams(column)
    place = np.arange(len(begin)) - np.repeat(bounds[:-1], np.diff(bounds))
    stretches = np.flatnonzero(place % STRETCH == 0)
    begin, bounds = begin[stretches], np.searchsorted(stretches, bounds)
    rows, words = len(column), np.diff(bounds)
    shares = np.zeros((rows, len(model.languages)))
    some = np.flatnonzero(words)
    if not len(some) or not model.languages:
        return shares
    log_p = np.stack([np.add.reduceat(own[grams], begin) for own in model.log_p], axis=1)
    most = log_p.max(axis=1, keepdims=True)
    likely = np.exp(log_p - most)
    row, firsts, n = np.repeat(np.arange(len(some)), words[some]), bounds[:-1][some], words[some, None]

    def fit(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(ROUNDS):
            joint = likely * weights[row]
            total = joint.sum(axis=1, keepdims=True)
            weights = np.add.reduceat(joint / np.maximum(total, 1e-30), firsts) / n
        return weights, np.add.reduceat(np.log(np.maximum(total[:, 0], 1e-30)), firsts)

    everything, _ = fit(np.full((len(some), len(model.languages)), 1 / len(model.languages)))
    place = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
    best, score = fit((place < 1).astype(float))
    for k in range(2, len(model.languages) + 1):
        weights, fitted = fit(np.where(place < k, 1 / k, 0.0))
        better = fitted - score > np.log(n[:, 0]) + 2
        if not better.any():
            break
        best[better], score[better] = weights[better], fitted[better]
    shares[some] = best
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with lang_pred, score and languages for every whole text.

    languages maps each language found to its share of words; lang_pred is the one
    with the greatest share (the first by name of equals) and score that share. A
    NULL text or one without letters is ``und`` with score 0. Only text is read;
    repeated rows are kept, an empty table gives no rows.
    """
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("languages", T.MapType(T.StringType(), T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            shares = proportions(model, part.column("text"))
            shares[~part.column("has_letter").to_numpy(zero_copy_only=False)] = 0
            top = shares.argmax(axis=1) if model.languages else np.zeros(len(part), int)
            score = shares.max(axis=1, initial=0.0)
            names = [model.languages[k] if s else UNDETERMINED for k, s in zip(top, score, strict=True)]
            held = [[(model.languages[k], float(own[k])) for k in np.flatnonzero(own > 0.005)] for own in shares]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(held, pa.map_(pa.string(), pa.float64()))], schema.names
            )

    letter = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("has_letter")
    return docs.select(*dict.fromkeys((*keep, "text")), letter).mapInArrow(run, schema)
