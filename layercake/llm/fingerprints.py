"""Similarity digests of texts from their statistically improbable byte windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.text import chunks, mix, utf8

WINDOW = 32
NEIGHBOURS = 32
WINS = 8
LEVELS = 256
#: Windows below this share of the greatest entropy (runs of one character, rules) say nothing about a text.
LEAST_ENTROPY = 0.25
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

_GAIN = np.zeros(WINDOW + 1)
_GAIN[1:] = np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))
_GAIN = np.round(np.diff(_GAIN) * 4096).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``data``, as a level from 0 to ``LEVELS`` - 1.

    Moving a window by one byte changes the sum of c * log2(c) over its byte
    counts c by what the entering byte adds and the leaving one takes, so two
    running sums give it for all windows.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        earlier[k:] += same
        later[:-k] += same
    added, taken = np.cumsum(_GAIN[earlier]), np.cumsum(_GAIN[later])
    repeated = added[WINDOW - 1 :] - np.concatenate(([0], taken[: len(data) - WINDOW]))
    return (LEVELS - 1) - repeated * (LEVELS - 1) // _GAIN.sum()


def _inside(starts: np.ndarray, n: int) -> np.ndarray:
    """Which windows lie in one row."""
    inside = np.ones(max(0, n - WINDOW + 1), bool)
    for end in starts[1:-1]:
        inside[max(0, end - WINDOW + 1) : end] = False
    return inside


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Each entropy level's rank by how few windows of all documents have it, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for part in (part for batch in batches for part in chunks(batch)):
            data, starts = utf8(part.column("text"))
            counts += np.bincount(entropy_levels(data)[_inside(starts, len(data))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    rows = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    ranks[: int(LEVELS * LEAST_ENTROPY)] = LEVELS
    return ranks


def digests(column: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of every text, end to end."""
    data, starts = utf8(column)
    rank = ranks[entropy_levels(data)]
    rank[~_inside(starts, len(data))] = LEVELS
    # The least key in a neighbourhood is its rarest window, the first of equals. Neighbourhoods
    # reach past a row's last window only into windows that cross its end, which never win.
    least = np.concatenate((rank << 40 | np.arange(len(rank)), np.full(NEIGHBOURS, LEVELS << 40)))
    for k in range(NEIGHBOURS.bit_length() - 1):
        least = np.minimum(least[: -(1 << k)], least[1 << k :])
    least = least[: len(rank)][rank < LEVELS]
    first = np.flatnonzero(np.diff(least, prepend=-1))
    wins = np.diff(first, append=len(least))
    chosen = least[first[wins >= WINS]] & ((1 << 40) - 1)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen] if len(chosen) else np.zeros((0, WINDOW), np.uint8)
    hashes = np.zeros(len(chosen), np.uint64)
    for part in np.ascontiguousarray(windows).view("<u8").T:
        hashes = mix(hashes + part)

    out = []
    bounds = np.searchsorted(chosen, starts)
    for row, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        features = hashes[a:b]
        if a == b:  # too short for a window that stands out: the whole text is the one feature
            whole = data[starts[row] : starts[row + 1]].tobytes()
            features = np.frombuffer(hashlib.blake2b(whole, digest_size=8).digest(), np.uint64)
        features = features[np.sort(np.unique(features, return_index=True)[1])]
        bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
        for k in range(BITS_PER_FEATURE):
            bits[np.arange(len(features)) // FILTER_FEATURES, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
        out.append(np.packbits(bits).tobytes())
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Overlap of two digests from 0 (as by chance) to 1.

    Every filter of the shorter digest counts by its best match in the other:
    shared bits beyond what chance gives two filters of their fill, as a share of
    the most there could be.
    """
    if a == b:
        return 1.0
    short, long = (np.frombuffer(d, np.uint64).reshape(-1, FILTER_BITS // 64) for d in sorted((a, b), key=lambda d: (len(d), d)))
    fill = np.bitwise_count(long).sum(axis=1, dtype=np.int64)
    total = score = 0.0
    for bits in short:
        own = int(np.bitwise_count(bits).sum())
        chance = own * fill / FILTER_BITS
        shared = np.bitwise_count(long & bits).sum(axis=1, dtype=np.int64)
        score += own * max(0.0, float(np.max((shared - chance) / np.maximum(np.minimum(own, fill) - chance, 1e-9))))
        total += own
    return min(1.0, score / total)


def fingerprint(docs: DataFrame, ranks: np.ndarray, others: tuple[str, ...] = (), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The digest of every whole text, and how like it the texts of other columns are.

    ``docs`` has text, the columns named in ``others`` with texts to compare and
    those in ``keep``, which are returned as they are; NULL texts count as empty.
    Equal texts have equal digests for equal ``ranks``. Adds digest (binary, 256
    bytes per 160 features) and for each other column <name>_digest and
    <name>_likeness (0 to 1). Repeated rows are kept, an empty table gives no rows.
    """
    schema = docs.select(*keep).schema.add("digest", "binary")
    for name in others:
        schema = schema.add(f"{name}_digest", "binary").add(f"{name}_likeness", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in chunks(batch)):
            own = digests(part.column("text"), ranks)
            arrays = [*(part.column(name) for name in keep), pa.array(own, pa.binary())]
            for name in others:
                other = digests(part.column(name), ranks)
                arrays += [pa.array(other, pa.binary()), pa.array(list(map(likeness, own, other)), pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.select(*dict.fromkeys((*keep, "text", *others))).mapInArrow(run, schema)
