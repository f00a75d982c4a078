"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.text import chunks
from layercake.session import checkpoint_dir

CAPACITY = 1024
END_TOKEN = 2
#: How byte-level BPE vocabularies of this family split text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that are taken whole wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
ROWS_PER_BUCKET = 200_000
LEAST_BUCKETS = 64


def byte_bpe(folder: str, name: str = "byte_bpe_50k.tiktoken"):
    """The byte-level BPE tokenizer whose rank file is in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def encoder(folder: str) -> Callable[[str], list[int]]:
    """Text to token ids. Very long runs of white space are beyond the fast tokenizer; such a text goes to the slower one."""
    from tokenizers import Tokenizer

    fast = partial(byte_bpe(folder).encode, allowed_special="all")

    def encode(text: str) -> list[int]:
        try:
            return fast(text)
        except ValueError:
            return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids

    return encode


def tokenize_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document and a closing end token, cut into pieces of at most ``capacity``.

    ``folder`` holds the vocabulary's files and must be readable on every executor. Only
    documents over the capacity are cut; all their pieces are full but the first.
    A NULL or empty text is the end token alone. Returns doc_id, piece, start
    (tokens before it), length and ids (little-endian unsigned 32-bit, binary).
    Repeated rows are tokenised as rows of their own.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in (part for whole in batches for part in chunks(whole)):
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), END_TOKEN], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    for column, value in zip(out, (doc_id, piece, start, end - start, ids[start:end].tobytes()), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def plan_sequences(sizes: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences from counts by size: (number of sequences, [(size, items of it in each)]).

    First Martello and Toth's dominance reduction: for each item, a set that
    dominates all others holding the item is fixed for good. That is the item
    alone if nothing fits beside it, or with its largest partner if both fill the
    sequence or no two other items fit beside it. The remainder goes, in
    decreasing size, where the least room is left. Work grows with the number of
    different sizes, not of items.
    """
    left = {s: n for s, n in sizes.items() if n}
    out: list[tuple[int, list[tuple[int, int]]]] = []
    for size in sorted(left, reverse=True):
        while left[size]:
            room = capacity - size
            others = [s for s in sorted(left) if left[s] > (s == size)]
            partner = max((s for s in others if s <= room), default=None)
            smallest = [s for s in others[:2] for _ in range(min(2, left[s] - (s == size)))][:2]
            if partner is None:
                n, fixed = left[size], [(size, 1)]
            elif size + partner < capacity and len(smallest) == 2 and sum(smallest) <= room:
                break
            elif partner == size:
                n, fixed = left[size] // 2, [(size, 2)]
            else:
                n, fixed = min(left[size], left[partner]), [(size, 1), (partner, 1)]
            out.append((n, fixed))
            for s, k in fixed:
                left[s] -= n * k
    room_left: dict[int, list[list]] = {}
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            room = next((r for r in range(size, capacity) if room_left.get(r)), capacity)
            count, held = room_left[room].pop() if room < capacity else (n, [])
            each = min(room // size, n)
            filled = min(count, n // each)
            if filled < count and held:
                room_left[room].append([count - filled, held])
            room_left.setdefault(room - size * each, []).append([filled, [*held, (size, each)]])
            n -= filled * each
    return out + [(n, held) for groups in room_left.values() for n, held in groups]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` tokens as the plan can.

    ``pieces`` has doc_id, piece and length, from 1 to ``capacity``; other columns
    are carried along. Adds sequence_id and offset, the place there, without gaps
    from 0. Rows that repeat a doc_id and piece have places of their own. Only counts by length reach the driver. A piece finds its place by its
    rank among pieces of its length; ranks are counted in buckets, so a length
    that a third of all documents share is no large task. An empty table gives no
    rows.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequence, ranked = [], 0, Counter()
    for n, held in plan_sequences(counts, capacity):
        offset = 0
        for size, each in held:
            slots.append((size, ranked[size], ranked[size] + n * each, sequence, each, offset))
            ranked[size] += n * each
            offset += size * each
        sequence += n
    # At most a few rows for each length up to the capacity.
    places = spark.createDataFrame(slots, "size long, first long, last long, sequence long, each int, at int")

    buckets = LEAST_BUCKETS + sum(counts.values()) // ROWS_PER_BUCKET
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = (
        bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
        .drop("n")
    )
    rank = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    nth = F.col("rank") - F.col("first")
    own = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    return (
        bucketed.withColumn("rank", rank)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(places), own)
        .select(
            *pieces.columns,
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("at") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
        )
    )
