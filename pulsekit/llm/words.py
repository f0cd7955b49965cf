"""Vectorised word splitting and hashing of Arrow text columns.

Python tasks receive whole texts as Arrow batches.  The helpers here split a
batch into blocks of bounded size and find every word of a block with NumPy,
so no per-word Python code runs.  Words are compared by a 64-bit hash of their
bytes; a collision between two given words has a chance of about 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 2 ** 64)
BLOCK_BYTES = (2 << 20) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_CODE = np.arange(256)
# 0-9, a-z and every byte of a non-ASCII character.
ALNUM = ((_CODE >= 48) & (_CODE <= 57)) | ((_CODE >= 97) & (_CODE <= 122)) | (_CODE >= 128)
# Everything but space and the control characters from tab to carriage return.
NON_SPACE = ~((_CODE == 32) | ((_CODE >= 9) & (_CODE <= 13)))
# a-z and non-ASCII: words without digits.
LETTERS = ((_CODE >= 97) & (_CODE <= 122)) | (_CODE >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all 64 bits (splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * U64(_RADIX))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2 ** 64, at least ``n``."""
    have = next((size for size in _POWERS if size >= n), 0)
    if not have:
        have = max(1 << 16, 1 << int(n - 1).bit_length())
        def series(base):
            out = np.full(have, base, dtype=np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)
        _POWERS.clear()
        _POWERS[have] = series(_RADIX), series(_RADIX_INVERSE)
    return _POWERS[have]


class SpanHasher:
    """Hashes of any byte spans of one buffer, from prefix sums."""

    def __init__(self, data: np.ndarray):
        forward, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * forward[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray      # the block's lower-cased bytes
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # index of each row's first word, then the number of words
    hasher: SpanHasher

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def hashes(self) -> np.ndarray:
        return self.hasher(self.start, self.end)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and row offsets of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.string()), "")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def split_words(column: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Lower-case A-Z and find the maximal runs of ``word_bytes`` in each row."""
    raw, offsets = string_buffers(column)
    data = LOWER[raw]
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(data, start, np.flatnonzero(inside & ~after) + 1,
                 np.searchsorted(start, offsets), SpanHasher(data))


def hash_word(word: str) -> int:
    """The hash that ``Words.hashes`` gives this (lower-case) word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(SpanHasher(data)(np.array([0]), np.array([len(data)]))[0])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``max_bytes`` of text, or
    one row whose text alone is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            used = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, used + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from concatenated values and each row's count."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
