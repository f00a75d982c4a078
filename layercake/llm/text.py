"""Words and shingles of whole columns of text, as numpy arrays over UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: First and last code points of scripts written without spaces between words: Thai to Tibetan, Burmese, Khmer, kana, Han.
UNSPACED = ((0xE00, 0xFFF), (0x1000, 0x107F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31C0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Whether a character that begins with these two bytes is of such a script; 64 code points or more share them.
_UNSPACED = np.zeros(1 << 16, bool)
_UNSPACED[[int.from_bytes(chr(c).encode()[:2]) for a, b in UNSPACED for c in range(a, b, 64)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.zeros(0, np.uint64)
_INVERSE_POWERS = np.zeros(0, np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows end to end, and each row's start with the end appended; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text each; a longer row is a slice of its own."""
    _, starts = utf8(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, every other byte unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSE_POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _ODD)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
        steps[1:] = np.uint64(pow(int(_ODD), -1, 1 << 64))
        _INVERSE_POWERS = np.multiply.accumulate(steps)
    return _POWERS, _INVERSE_POWERS


def word_spans(data: np.ndarray, starts: np.ndarray, separators: bytes = WHITE_SPACE, split: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``; words end at separators and at row ends.

    With ``split``, each character of a script without spaces is a word.
    """
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = ~apart[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    if split:
        lead = np.flatnonzero(data >= 0xE0)
        lead = lead[_UNSPACED[data[lead].astype(np.int32) << 8 | data[lead + 1]]]
        edge[lead] = edge[lead + 3 + (data[lead] >= 0xF0)] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one running polynomial hash over all of them.

    The hash of a span is a difference of two running values moved back to
    position 0, so equal spans have equal hashes wherever they stand.
    """
    powers, inverse = _powers(len(data) + 1)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[: len(data)], out=running[1:])
    return mix((running[last] - running[first]) * inverse[first] + (last - first).astype(np.uint64))


def words(column: pa.Array, separators: bytes = WHITE_SPACE, split: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows in order, and each row's first word with the end appended.

    A-Z count as a-z. ``separators`` are the ASCII bytes between words. With
    ``split``, each character of a script without spaces is a word.
    """
    data, starts = utf8(column)
    data = lower_ascii(data)
    first, last = word_spans(data, starts, separators, split)
    return word_hashes(data, first, last), np.searchsorted(first, starts)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A running hash of every ``width`` successive words; an array shorter than that gives none."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = rolled * _ODD + hashes[k : k + n]
    return mix(rolled)
