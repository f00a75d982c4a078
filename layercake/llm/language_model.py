"""Context-tree weighting over bytes: how probable each text is under a model of the corpus."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.text import chunks, lower_ascii, mix, utf8, words
from layercake.session import checkpoint_dir, kept_partitioning

DEPTH = 5
BLOCK_BYTES = 16 << 20
MOST_BUCKETS = 4096
#: Closes every text and stands for what is before it. UTF-8 never has this byte.
EDGE = 0xFF
WORDS, GRAMS = 0, 1
SMOOTHING = 0.1


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and the end of each text, its context and itself as one number; and where texts start.

    The nearest byte is the highest, so contexts that share a suffix are neighbours.
    """
    data, starts = utf8(column)
    length = np.diff(starts)
    padded = np.full(len(data) + DEPTH * (len(length) + 1), EDGE, np.uint64)
    padded[np.arange(len(data)) + DEPTH * (1 + np.repeat(np.arange(len(length)), length))] = lower_ascii(data)
    key = np.zeros(len(padded) - DEPTH, np.uint64)
    for k in range(1, DEPTH + 1):
        key = key << np.uint64(8) | padded[DEPTH - k : len(padded) - k]
    key = key << np.uint64(8) | padded[DEPTH:]
    bounds = starts + np.arange(len(starts))
    # A text and its end, without the remaining edge bytes up to the next text.
    return key[np.arange(bounds[-1]) + (DEPTH - 1) * np.repeat(np.arange(len(length)), length + 1)], bounds


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words as hashes and one end token, 0; and where texts start."""
    hashes, bounds = words(column)
    out = np.zeros(len(hashes) + len(column), np.uint64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(len(column)), np.diff(bounds))] = hashes
    return out, bounds + np.arange(len(bounds))


def pack(ascending: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, byte by byte of equal rank."""
    steps = np.diff(ascending, prepend=ascending.dtype.type(0)).astype("<u8")
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    own, place = np.unique(np.concatenate(keys), return_inverse=True)
    return own, np.bincount(place, np.concatenate(counts), len(own)), place


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, brought back to x."""
    y = x + 8
    below = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - below


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def weigh(zeros: np.ndarray, ones: np.ndarray, children: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(log weighted probability of all that a node saw, weight of the node's own estimate).

    ``children`` has the sum of the same over longer contexts; a deepest node has none.
    """
    own = log_kt(zeros, ones)
    if children is None:
        return own, np.ones(len(own))
    both = np.logaddexp(own, children)
    return both - np.log(2), np.exp(own - both)


def deep_mixture(keys: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """One of the eight decisions that spell a byte, mixed over contexts of ``DEPTH`` down to 2 bytes.

    ``keys`` has all grams of whole 2-byte contexts. Returns the probability of each
    gram's own bit, and for every node of 2 bytes (node without its second byte, zeros, ones,
    log weighted probability).
    """
    symbol = keys & np.uint64(255)
    is_one = (symbol >> np.uint64(7 - bit) & np.uint64(1)).astype(float)
    spelled = np.uint64(1 << bit) | symbol >> np.uint64(8 - bit)
    chance = below = longer = None
    for depth in range(DEPTH, 1, -1):
        context = keys >> np.uint64(8 * (DEPTH - depth) + 8)
        nodes, place = np.unique(context << np.uint64(8) | spelled, return_inverse=True)
        ones = np.bincount(place, counts * is_one, len(nodes))
        zeros = np.bincount(place, counts, len(nodes)) - ones
        children = None
        if longer is not None:
            parent = np.zeros(len(below), np.int64)
            parent[longer] = place
            children = np.bincount(parent, below, len(nodes))
        below, own = weigh(zeros, ones, children)
        longer = place
        estimate = (np.where(is_one > 0, ones[place], zeros[place]) + 0.5) / (zeros + ones + 1)[place]
        chance = estimate if chance is None else own[place] * estimate + (1 - own[place]) * chance
    short = (nodes >> np.uint64(16) << np.uint64(8) | nodes & np.uint64(255)).astype(np.int64)
    return chance, (short, zeros, ones, below)


def top_mixture(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> np.ndarray:
    """For nodes of contexts of one byte: the part of a 0's and of a 1's probability that comes from
    contexts of one and no byte, and the weight left to longer ones. Shape (65536, 3)."""
    out = np.zeros((1 << 16, 3))
    out[:, 2] = 1
    if not len(nodes):
        return out
    weighted, first = weigh(zeros, ones, below)
    spelled = nodes & 255
    all_ones, all_zeros = np.bincount(spelled, ones, 256), np.bincount(spelled, zeros, 256)
    _, root = weigh(all_zeros, all_ones, np.bincount(spelled, weighted, 256))
    for k, (own, every) in enumerate(((zeros, all_zeros), (ones, all_ones))):
        near = first * (own + 0.5) / (zeros + ones + 1)
        far = ((every + 0.5) / (all_zeros + all_ones + 1))[spelled]
        out[nodes, k] = root[spelled] * far + (1 - root[spelled]) * near
    out[nodes, 2] = (1 - root[spelled]) * (1 - first)
    return out


def score_texts(docs: DataFrame, learned: str = "learned") -> DataFrame:
    """How probable every whole text is, from the texts of the rows where ``learned`` is true.

    A-Z count as a-z. score is the log10 probability of the text's bytes and its
    end. Each byte is spelled by eight decisions; for each, the
    Krichevsky-Trofimov estimates of all contexts of 0 to ``DEPTH`` bytes are mixed
    by how well each length explains the learned texts. code_length is the same in
    bits per byte. base_score is the log10 probability under smoothed word
    frequencies, with n_tokens (words and one end), n_known (seen in learned texts)
    and train_tokens (all of these).

    Returns these with doc_id and ``learned``. NULL is an empty text; repeated rows
    are kept and count each time. Without learned texts every bit has probability one half.

    Texts go to blocks of about 16 MB. A block asks only for its own distinct words
    and grams, packed into arrays; their counts are summed and turned into
    probabilities bucket by bucket. These go back to the blocks that asked, without the
    words and grams, which a block finds again in its texts in the same order. The
    model is never in one place, whatever its size.
    """
    checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    buckets = min(blocks, MOST_BUCKETS)
    placed = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(learned, F.lit(False)).alias("learned"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
    )

    def bucket_of(kind: int, keys: np.ndarray) -> np.ndarray:
        """All grams that share the two nearest bytes meet in one bucket."""
        return mix(keys >> np.uint64(8 * (DEPTH - 1)) if kind == GRAMS else keys) % np.uint64(buckets)

    def ask(rows: pa.Table) -> pa.Table:
        block, out = rows["block"][0].as_py(), []
        held: dict[int, tuple[list, list]] = {WORDS: ([], []), GRAMS: ([], [])}
        for part in (part for batch in rows.to_batches() for part in chunks(batch)):
            taught = part.column("learned").to_numpy(zero_copy_only=False)
            for kind, split in ((WORDS, tokens), (GRAMS, grams)):
                keys, bounds = split(part.column("text"))
                counted = np.repeat(taught, np.diff(bounds))
                for own, n in (np.unique(keys[counted], return_counts=True), (asked := np.unique(keys[~counted]), np.zeros(len(asked)))):
                    held[kind][0].append(own)
                    held[kind][1].append(n)
        for kind, (keys, counts) in held.items():
            keys, counts, _ = _summed(keys, counts)
            bucket = bucket_of(kind, keys)
            for b in np.unique(bucket):
                own = bucket == b
                out.append((kind, int(b), block, pack(keys[own]), zlib.compress(counts[own].astype("<u4").tobytes(), 1)))
        return pa.table([pa.array(c) for c in zip(*out, strict=True)], ["kind", "bucket", "block", "keys", "counts"])

    asked = placed.groupBy("block").applyInArrow(ask, "kind long, bucket long, block long, keys binary, counts binary")
    with kept_partitioning(docs.sparkSession):  # two passes read the buckets as they are stored here
        asked = asked.repartition("kind", "bucket").checkpoint()

    def merge(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        keys = [unpack(k) for k in rows["keys"].to_pylist()]
        counts = [np.frombuffer(zlib.decompress(c), "<u4").astype(float) for c in rows["counts"].to_pylist()]
        return *_summed(keys, counts), keys

    def summarise(rows: pa.Table) -> pa.Table:
        keys, counts, _, _ = merge(rows)
        if rows["kind"][0].as_py() == WORDS:
            found = [np.array([-1]), np.array([counts.sum()]), np.array([float((counts > 0).sum())]), np.zeros(1)]
        else:
            found = [np.concatenate(c) for c in zip(*(deep_mixture(keys, counts, bit)[1] for bit in range(8)), strict=True)]
            own, place = np.unique(found[0], return_inverse=True)
            found = [own, *(np.bincount(place, c, len(own)) for c in found[1:])]
        return pa.table(found, ["node", "zeros", "ones", "below"])

    by_bucket = asked.groupBy("kind", "bucket")
    summed = by_bucket.applyInArrow(summarise, "node long, zeros double, ones double, below double").groupBy("node")
    # At most 65,536 nodes of one-byte contexts.
    top = summed.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below")).toPandas()
    total, distinct = (float(top.loc[top["node"] == -1, c].sum()) for c in ("zeros", "ones"))
    top = top[top["node"] >= 0]
    shallow = top_mixture(*(top[c].to_numpy() for c in top.columns))

    def answer(rows: pa.Table) -> pa.Table:
        keys, counts, place, parts = merge(rows)
        values = counts
        if rows["kind"][0].as_py() == GRAMS:
            symbol, values = (keys & np.uint64(255)).astype(np.int64), np.zeros(len(keys))
            nearest = (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
            for bit in range(8):
                node = shallow[nearest << 8 | 1 << bit | symbol >> (8 - bit)]
                one = symbol >> (7 - bit) & 1
                values += np.log10(np.where(one, node[:, 1], node[:, 0]) + node[:, 2] * deep_mixture(keys, counts, bit)[0])
        ends = np.cumsum([len(k) for k in parts])[:-1]
        back = [v.astype("<f4").tobytes() for v in np.split(values[place], ends)]
        return pa.table([rows["kind"], rows["bucket"], rows["block"], pa.array(back, pa.binary())], ["kind", "bucket", "block", "found"])

    answers = by_bucket.applyInArrow(answer, "kind long, bucket long, block long, found binary")
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, code_length double"

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        parts, out = [part for batch in rows.to_batches() for part in chunks(batch)], []

        def look_up(kind: int, split: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """For each part, what was found for its words or grams in order, and where its texts start."""
            held = []
            for part in parts:
                keys, bounds = split(part.column("text"))
                keys, place = np.unique(keys, return_inverse=True)
                held.append((keys, place.astype(np.int32), bounds))
            every = np.unique(np.concatenate([keys for keys, _, _ in held]))
            back = found.filter(pc.equal(found["kind"], kind)).sort_by("bucket")["found"].to_pylist()
            values = np.empty(len(every))
            values[np.argsort(bucket_of(kind, every), kind="stable")] = np.concatenate([np.frombuffer(v, "<f4") for v in back])
            for keys, place, bounds in held:
                yield values[np.searchsorted(every, keys)][place], bounds

        for part, (counts, bounds), (log_p, places) in zip(parts, look_up(WORDS, tokens), look_up(GRAMS, grams), strict=True):
            base = np.log10((counts + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
            log_p = np.add.reduceat(log_p, places[:-1])
            out.append(pa.table([
                part.column("doc_id"), part.column("learned"), np.diff(bounds), np.add.reduceat((counts > 0).astype(np.int64), bounds[:-1]),
                np.full(len(part), int(total)), np.add.reduceat(base, bounds[:-1]), log_p, -log_p / np.log10(2) / np.diff(places),
            ], [field.split()[0] for field in schema.split(", ")]))
        return pa.concat_tables(out)

    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
