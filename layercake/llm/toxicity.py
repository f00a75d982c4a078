"""A convolutional text classifier for toxic documents, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm import language
from layercake.llm.filters import may_hold, value_filter
from layercake.llm.text import NOT_ALPHANUMERIC, chunks, lower_ascii, utf8, word_hashes, word_spans

PART_VALUES = 1 << 16
#: Characters in a row that count as a part of a longer word.
GRAM = 4
EMBEDDING = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: The weights are fitted to at most about this many labelled documents, chosen by a hash of their doc_id.
TRAINING_ROWS = 12_000
EPOCHS = 5
BATCH = 64
RATE = 0.01
#: The threshold of all languages counts as much as so many labelled documents of a language's own.
SHARED_WEIGHT = 40
#: Scores are counted in so many steps for each unit of log odds, up to the last step on either side.
BINS = 64
MOST_BIN = 1 << 12


class ToxicityModel(NamedTuple):
    """Embeddings of word parts, a matrix per filter place, output weights, and thresholds as log odds by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    languages: language.LanguageModel
    thresholds: np.ndarray


class Words(NamedTuple):
    """Texts as places in a list of different words, and the parts of these words as values below ``PART_VALUES``.

    bounds and ends give where each text and each different word begins, with the end appended.
    """

    places: np.ndarray
    bounds: np.ndarray
    parts: np.ndarray
    ends: np.ndarray


def words_of(column: pa.Array) -> Words:
    """Every word with its parts: the whole word and all its runs of ``GRAM`` characters, so that words with other endings are alike.

    A character of a script without spaces is a word. Two empty words close each
    text, so that all filters fit.
    """
    data, starts = utf8(column)
    data = lower_ascii(data)
    first, last = word_spans(data, starts, NOT_ALPHANUMERIC, split=True)
    bounds = np.searchsorted(first, starts)
    hashes, at, place = np.unique(word_hashes(data, first, last), return_index=True, return_inverse=True)
    pad = max(WIDTHS) - 1
    places = np.zeros(len(place) + pad * len(column), np.int64)
    places[np.arange(len(place)) + pad * np.repeat(np.arange(len(column)), np.diff(bounds))] = 1 + place

    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    begin = np.searchsorted(characters, first[at])
    length = np.searchsorted(characters, last[at]) - begin
    grams = np.where(length > GRAM, length - GRAM + 1, 0)
    ends = np.concatenate(([0, 1], 1 + np.cumsum(grams + 1)))
    k = np.arange(grams.sum()) + np.repeat(begin - np.cumsum(grams) + grams, grams)
    values = np.zeros(ends[-1], np.uint64)
    whole = np.zeros(ends[-1], bool)
    whole[ends[:-1]] = True
    values[ends[1:-1]] = hashes
    values[~whole] = word_hashes(data, characters[k], characters[k + GRAM])
    parts = 1 + (values % np.uint64(PART_VALUES - 1)).astype(np.int64)
    parts[0] = 0
    return Words(places, bounds + pad * np.arange(len(bounds)), parts, ends)


def _embedded(embeddings: np.ndarray, parts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each different word's embedding: the sum of those of its parts, over the root of their number so that long words weigh no more."""
    return np.add.reduceat(embeddings[parts], ends[:-1]) / np.sqrt(np.diff(ends)[:, None]).astype(np.float32)


def _responses(embeddings: np.ndarray, matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A filter bank's response at every word."""
    out = (embeddings @ matrix[0])[values]
    for k in range(1, len(matrix)):
        out[:-k] += (embeddings @ matrix[k])[values[k:]]
    return out


def _pooled(embeddings: np.ndarray, filters: list[np.ndarray], values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's greatest response to every filter."""
    return np.concatenate([np.maximum.reduceat(_responses(embeddings, m, values), bounds[:-1]) for m in filters], axis=1)


def _places(embeddings: np.ndarray, filters: list[np.ndarray], values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where in each text the greatest response to every filter is."""
    out = np.zeros((len(bounds) - 1, len(filters) * FILTERS), np.int64)
    for w, matrix in enumerate(filters):
        response = _responses(embeddings, matrix, values)
        for row, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            out[row, w * FILTERS : (w + 1) * FILTERS] = a + response[a:b].argmax(axis=0)
    return out


def _fit(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    values, lists, counts, known = [], [], [], 0
    for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"])):
        words = words_of(part.column("text"))
        values += [known + words.places[a:b] for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        lists.append(words.parts)
        counts.append(np.diff(words.ends))
        known += len(counts[-1])
    parts_of, n_parts = np.concatenate(lists), np.concatenate(counts)
    begin = np.cumsum(n_parts) - n_parts

    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (PART_VALUES, EMBEDDING)).astype(np.float32)
    filters = [rng.normal(0, 0.5, (width, EMBEDDING, FILTERS)).astype(np.float32) for width in WIDTHS]
    weights = np.append(rng.normal(0, 0.3, len(WIDTHS) * FILTERS), 0).astype(np.float32)
    parts = [embeddings, *filters, weights]
    squares = [np.full_like(p, 1e-8) for p in parts]
    for epoch in range(EPOCHS):
        order = rng.permutation(len(values))
        for start in range(0, len(order), BATCH):
            chosen = order[start : start + BATCH]
            flat = np.concatenate([values[k] for k in chosen])
            bounds = np.cumsum([0, *(len(values[k]) for k in chosen)])
            # Only the batch's own words and their parts take part.
            held, flat = np.unique(flat, return_inverse=True)
            n = n_parts[held]
            ends = np.concatenate(([0], np.cumsum(n)))
            own, inner = np.unique(parts_of[np.arange(ends[-1]) + np.repeat(begin[held] - ends[:-1], n)], return_inverse=True)
            embedded = _embedded(embeddings[own], inner, ends)
            top, place = (f(embedded, filters, flat, bounds) for f in (_pooled, _places))
            active = np.maximum(top, 0)
            odds = active @ weights[:-1] + weights[-1]
            error = (1 / (1 + np.exp(-odds)) - labels[chosen]) / len(chosen)
            grads = [np.zeros((len(held), EMBEDDING), np.float32), *(np.zeros_like(f) for f in filters), np.append(error @ active, error.sum())]
            back = error[:, None] * weights[:-1] * (top > 0)
            for w, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    at, g = place[:, w * FILTERS + f], back[:, w * FILTERS + f]
                    for k in range(width):
                        word = flat[np.minimum(at + k, len(flat) - 1)]
                        grads[1 + w][k, :, f] = g @ embedded[word]
                        np.add.at(grads[0], word, g[:, None] * filters[w][k, :, f])
            shared = np.repeat(grads[0] / np.sqrt(n[:, None]), n, axis=0)
            grads[0] = np.stack([np.bincount(inner, column, len(own)) for column in shared.T], axis=1).astype(np.float32)
            for p, (part, square, grad) in enumerate(zip(parts, squares, grads, strict=True)):
                at = own if p == 0 else slice(None)
                square[at] = 0.95 * square[at] + 0.05 * grad**2
                part[at] -= RATE * (1 - epoch / EPOCHS) * grad / (np.sqrt(square[at]) + 1e-6)
    return embeddings, filters, weights


def _scores(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How likely each whole text is toxic, as log odds, and the place of its threshold."""
    words = words_of(column)
    top = _pooled(_embedded(model.embeddings, words.parts, words.ends), model.filters, words.places, words.bounds)
    odds = np.maximum(top, 0) @ model.weights[:-1] + model.weights[-1]
    shares = language.proportions(model.languages, column)
    own = np.where(shares.any(axis=1), shares.argmax(axis=1), len(model.languages.languages)) if shares.shape[1] else np.zeros(len(column), int)
    return odds, own


def log_odds(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """How likely each whole text is toxic, as log odds over its language's threshold."""
    odds, own = _scores(model, column)
    return odds - model.thresholds[own]


def _threshold(counts: pd.DataFrame) -> float:
    """The middle of the gap between scores where the fewest labels are on the wrong side."""
    by_bin = counts.pivot_table("count", "bin", "toxic", "sum", fill_value=0).reindex(columns=[0, 1], fill_value=0).sort_index()
    bins, clean, toxic = by_bin.index.to_numpy(), by_bin[0].to_numpy(), by_bin[1].to_numpy()
    wrong = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    edges = np.concatenate(([bins[0] - 1], (bins[1:] + bins[:-1]) / 2, [bins[-1] + 1]))
    best = edges[wrong == wrong.min()]
    return float(best[len(best) // 2]) / BINS


def thresholds(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """A threshold for each language and one for all others, from every document with a row in ``labels``; None without any.

    The texts are scored where they are read, and only their scores are joined with
    the labels. Counts by language, label and score reach the driver.
    """
    wanted = value_filter(labels, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.filter(pa.array(may_hold(wanted, batch.column("doc_id").to_numpy())))):
                odds, own = _scores(model, part.column("text"))
                bins = np.clip(np.round(odds * BINS), -MOST_BIN, MOST_BIN).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own.astype(np.int32)), pa.array(bins)], ["doc_id", "own", "bin"])

    scored = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, own int, bin int")
    counts = scored.join(labels, "doc_id").groupBy("own", "toxic", "bin").count().toPandas()
    if counts.empty:
        return None
    shared = _threshold(counts)
    found = np.full(len(model.languages.languages) + 1, shared, np.float32)
    for k, own in counts[counts["own"] < len(found) - 1].groupby("own"):
        n = own["count"].sum()
        found[k] = (n * _threshold(own) + SHARED_WEIGHT * shared) / (n + SHARED_WEIGHT)
    return found


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from documents (doc_id, text, lang) with a label (doc_id, toxic of 0 or 1).

    The weights are fitted in one task, to four fifths of the labelled documents
    but no more than about ``rows``; all others set the thresholds. The lang of all
    ``docs`` only teaches the language model that picks a text's threshold. Without
    labelled documents all texts score alike.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(0.8, rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    # No more than about ``rows`` labels, so they can go to every task that reads texts.
    chosen = F.broadcast(known.where(draw < share * (1 << 20)))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", draw.alias("draw"))
    languages = language.train(docs)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["draw", "text"], ignore_index=True)
        embeddings, filters, weights = _fit(pa.array(frame["text"], pa.large_string()), frame["toxic"].to_numpy(np.float32))
        arrays = [embeddings, *filters, weights]
        return pd.DataFrame({"part": range(len(arrays)), "values": [a.astype("<f4").tobytes() for a in arrays]})

    found = sample.groupBy().applyInPandas(fit, "part int, values binary").collect()
    arrays = [np.frombuffer(r["values"], "<f4") for r in sorted(found, key=lambda r: r["part"])]
    even = np.zeros(len(languages.languages) + 1, np.float32)
    if not arrays:
        blank = [np.zeros((w, EMBEDDING, FILTERS), np.float32) for w in WIDTHS]
        return ToxicityModel(np.zeros((PART_VALUES, EMBEDDING), np.float32), blank, np.append(np.zeros(len(WIDTHS) * FILTERS), -1), languages, even)
    filters = [a.reshape(w, EMBEDDING, FILTERS) for w, a in zip(WIDTHS, arrays[1:4], strict=True)]
    model = ToxicityModel(arrays[0].reshape(PART_VALUES, EMBEDDING), filters, arrays[4], languages, even)
    found = thresholds(model, docs, known.where(draw >= share * (1 << 20)))
    return model._replace(thresholds=thresholds(model, docs, known) if found is None else found)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with score, from 0 to 1, for every whole text; 0.5 and over is toxic.

    Only text is read. NULL and empty texts get the score of a text without any
    telling word. Repeated rows are kept, an empty table gives no rows.
    """
    schema = docs.select(*keep).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            score = 1 / (1 + np.exp(-log_odds(model, part.column("text")).astype(float)))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(score)], schema.names)

    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(run, schema)
