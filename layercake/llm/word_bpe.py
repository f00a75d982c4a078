"""Byte-pair encoding of whole texts through a table of their distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layercake.llm.text import CHUNK_BYTES, WHITE_SPACE, chunks, utf8, word_hashes

BLOCK_BYTES = 32 << 20
WORDS_AT_ONCE = 1 << 20
#: Words whose tokens are put in place together.
JOINED_AT_ONCE = 1 << 17
LETTERS = bytes([*range(65, 91), *range(97, 123)])
#: No token crosses the border between one of these and an ASCII letter.
MARKS = b".,;:!?"


def _class(of: bytes) -> np.ndarray:
    held = np.zeros(256, bool)
    held[list(of)] = True
    return held


def word_borders(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run without white space, cut where a letter and a mark meet."""
    inside, letter, mark = ~_class(WHITE_SPACE)[data], _class(LETTERS)[data], _class(MARKS)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    edge[1:-1] |= letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    edge[:-1] |= ~np.concatenate(([False], inside[:-1]))[: len(data)]
    ends = edge[1:] | ~np.concatenate((inside[1:], [False]))[: len(data)]
    return np.flatnonzero(inside & edge[:-1]), np.flatnonzero(inside & ends) + 1


def _spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The bytes of each span as one binary array."""
    ends = np.concatenate(([0], np.cumsum(last - first)))
    held = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], last - first)]
    return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(held))])


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte of equal rank."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T).data)


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _block(parts: list[pa.RecordBatch]) -> list[tuple[list[int], list[int], bytes, bytes]]:
    """Rows of a block's documents: doc_ids, number of words in each, and every word's place among the block's distinct words.

    The first row also has that list of distinct words, one a line.
    """
    ids, sizes, hashes, counts, places, held, known = [], [], [], [], [], [], 0
    while parts:
        part = parts.pop(0)
        data, starts = utf8(part.column("text"))
        first, last = word_borders(data, starts)
        own, at, place, n = np.unique(word_hashes(data, first, last), return_index=True, return_inverse=True, return_counts=True)
        ids += part.column("doc_id").to_pylist()
        sizes += np.diff(np.searchsorted(first, starts)).tolist()
        hashes.append(own)
        counts.append(n)
        places.append((place + known).astype(np.uint32))
        held.append(_spans(data, first[at], last[at]))
        known += len(own)
    _, at, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    # Common words come first, so that their places are small numbers.
    order = np.argsort(-np.bincount(place, np.concatenate(counts), len(at)), kind="stable")
    rank = np.empty(len(at), np.uint32)
    rank[order] = np.arange(len(at))
    rank = rank[place]
    words = pa.chunked_array(held).take(pa.array(at[order])).combine_chunks().cast(pa.binary())
    listed = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), b"\n")[0].as_py()
    places, ends = np.concatenate([rank[p] for p in places]), np.cumsum(sizes)
    cuts = [0, *(1 + np.flatnonzero(np.diff(ends // JOINED_AT_ONCE))).tolist(), len(ids)]
    ends, rows = np.append(0, ends), []
    for a, b in zip(cuts, cuts[1:], strict=False):
        rows.append((ids[a:b], sizes[a:b], _planes(places[ends[a] : ends[b]]), b"" if a else zstandard.compress(listed)))
    return rows


def split_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES`` of text, each word as its place among the block's distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
            rows = [(block, *row) for row in _block(parts)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["block", "ids", "sizes", "places", "words"])

        for part in (part for batch in batches for part in chunks(batch)):
            parts.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield packed()
                block, parts, size = block + 1, [], 0
        if parts:
            yield packed()
        del parts
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "block long, ids array<long>, sizes array<int>, places binary, words binary"
    )


def distinct_words(blocks: DataFrame) -> DataFrame:
    """(word, block, at): each block's distinct words and their places there, all copies of a word next to each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.binary_length(batch.column("words")), 0))
            for block, words in zip(batch.column("block").to_pylist(), batch.column("words"), strict=True):
                listed = pc.split_pattern(pa.array([zstandard.decompress(words.as_py())], pa.binary()).cast(pa.string()), "\n").flatten()
                for start in range(0, len(listed), WORDS_AT_ONCE):
                    own = listed[start : start + WORDS_AT_ONCE]
                    yield pa.RecordBatch.from_arrays([own, pa.array(np.full(len(own), block)), pa.array(np.arange(start, start + len(own), dtype=np.int32))], ["word", "block", "at"])

    return blocks.mapInArrow(run, "word string, block long, at int").repartition("word").sortWithinPartitions("word")


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Encoded words as one row for each block: their places, numbers of tokens and tokens."""
    rows = pa.Table.from_batches(parts).sort_by([("block", "ascending"), ("at", "ascending")]).combine_chunks()
    block, at, ids = rows["block"].to_numpy(), rows["at"].to_numpy(), rows["ids"].combine_chunks()
    size = ids.value_lengths().to_numpy()
    ends, tokens = np.concatenate(([0], np.cumsum(size))), ids.flatten().to_numpy()
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(block)]))
    out = [(int(block[a]), _planes(at[a:b]), _planes(size[a:b]), _planes(tokens[ends[a] : ends[b]])) for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["block", "at", "lengths", "tokens"])


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every whole text by the word-level BPE vocabulary in the file ``path``, which every executor can read.

    Returns doc_id and ids (little-endian unsigned 32-bit, binary), equal to what the
    ``tokenizers`` library gives for the text without added special tokens. NULL,
    empty and blank texts have no ids; repeated rows are encoded each; an empty
    table gives no rows. Other columns are not read.

    Texts are split into words, each distinct word is encoded once, and its ids go
    back to every block of documents that has it, where they are put in the places
    of the word. No token reaches over white space, so the parts make up the whole.
    """
    blocks = split_blocks(docs).repartition("block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, held, size = _tokenizer(path), [], 0
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            found = tokenizer.encode_batch(words.dictionary.to_pylist(), add_special_tokens=False)
            ids = pa.array([x.ids for x in found], pa.list_(pa.uint32())).take(words.indices)
            held.append(pa.RecordBatch.from_arrays([batch.column("block"), batch.column("at"), ids], ["block", "at", "ids"]))
            size += len(batch)
            if size >= WORDS_AT_ONCE:
                yield _packed(held)
                held, size = [], 0
        if held:
            yield _packed(held)

    encoded = distinct_words(blocks).mapInArrow(run, "block long, at binary, lengths binary, tokens binary")

    def join(rows: pa.Table, found: pa.Table) -> pa.Table:
        at, size, held = (np.concatenate([np.zeros(0, np.uint32), *map(_from_planes, found[c].to_pylist())]) for c in ("at", "lengths", "tokens"))
        begin, length = np.zeros((2, len(at)), np.int64)
        begin[at], length[at] = np.cumsum(size, dtype=np.int64) - size, size
        out = []
        for ids, sizes, places in zip(*(rows[c] for c in ("ids", "sizes", "places")), strict=True):
            own = _from_planes(places.as_py())
            n = length[own]
            last = np.append(0, np.cumsum(n))
            tokens = held[np.arange(last[-1]) + np.repeat(begin[own] - last[:-1], n)]
            bounds = 4 * last[np.append(0, np.cumsum(sizes.values.to_numpy(), dtype=np.int64))]
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(tokens)])
            out.append(pa.RecordBatch.from_arrays([ids.values, texts.cast(pa.binary())], ["doc_id", "ids"]))
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(out)

    return blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join, "doc_id long, ids binary")


def _by_size(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``CHUNK_BYTES`` in a binary column."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(1 + np.flatnonzero(np.diff(ends // CHUNK_BYTES))).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with text, the pieces of its ids joined by spaces, as the library decodes a vocabulary without rules of its own.

    Each id is joined with its piece; the table of pieces is as long as the
    vocabulary and goes to every task. Ids that it lacks leave nothing, NULL ids
    are none.
    """
    schema = StructType([*encoded.schema, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        listed = [None] * (1 + max(vocabulary.values()))
        for piece, k in vocabulary.items():
            listed[k] = piece
        pieces = pa.array(listed, pa.string())
        known = pieces.is_valid().to_numpy(zero_copy_only=False)
        for part in (part for batch in batches for part in _by_size(batch, "ids")):
            rows = [np.frombuffer(ids or b"", "<u4") for ids in part.column("ids").to_pylist()]
            rows = [ids[(ids < len(known)) & known[np.minimum(ids, len(known) - 1)]] for ids in rows]
            bounds = np.concatenate(([0], np.cumsum([len(ids) for ids in rows])))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces.take(pa.array(np.concatenate(rows)))), " ")
            yield pa.RecordBatch.from_arrays([*part.columns, joined], schema.names)

    return encoded.mapInArrow(run, schema)
