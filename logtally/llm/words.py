"""Words of whole Arrow string columns as numpy arrays: where they stand and a 64-bit hash of each.

A task receives texts in Arrow batches. ``slices`` cuts a batch into runs of documents of about a
megabyte, and ``split`` finds the words of such a run in a handful of array operations, so no
Python code runs per word. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 15
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that belong to words when words are separated by space, tab, LF, VT, FF and CR.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


class Texts(NamedTuple):
    """Documents ``rows`` of a batch: their bytes, and where each begins (one more entry ends the last)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Byte spans and hashes of words; those of document ``i`` are ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def document(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Runs of whole documents of about ``size`` bytes each; a longer document comes alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield Texts(slice(lo, hi), data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit numbers over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def _symbols(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D) + np.uint64(seed))


@lru_cache(maxsize=16)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    grown = []
    for base in (_BASE, _INVERSE):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        grown.append(np.cumprod(steps, dtype=np.uint64))
    return grown[0], grown[1]


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span; spans ascend and do not overlap. Equal bytes hash alike."""
    out = np.empty(len(start), np.uint64)
    for i in range(0, len(start), WORDS_AT_ONCE):
        a, b = start[i : i + WORDS_AT_ONCE], end[i : i + WORDS_AT_ONCE]
        part = data[a[0] : b[-1]]
        power, inverse = _powers(max(16, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_symbols(seed)[part] * power[: len(part)], out=sums[1:])
        out[i : i + WORDS_AT_ONCE] = (sums[b - a[0]] - sums[a - a[0]]) * inverse[a - a[0]]
    return mix(out)


def split(texts: Texts, inside: np.ndarray = NOT_SPACE, data: np.ndarray | None = None, cut: np.ndarray | None = None) -> Words:
    """The words of some documents: maximal runs of bytes that ``inside`` marks, never across documents.

    ``data`` may hold changed bytes of the same length, such as lower-cased ones. ``cut`` marks
    positions where a new word begins although the byte before belongs to a word as well.
    """
    data = texts.data if data is None else data
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(texts.offsets), np.int64), none.astype(np.uint64))
    word = inside[data]
    fresh = np.empty(len(word) + 1, bool)
    fresh[0], fresh[-1] = True, True
    np.logical_not(word[:-1], out=fresh[1:-1])
    fresh[texts.offsets] = True
    if cut is not None:
        fresh[:-1] |= cut
    start = np.flatnonzero(word & fresh[:-1])
    closed = fresh[1:].copy()
    closed[:-1] |= ~word[1:]
    end = np.flatnonzero(word & closed) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets), hashes(data, start, end))


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes, by the position of the first; documents are not kept apart."""
    count = max(0, len(words) - n + 1)
    out = words[:count].copy()
    for j in range(1, n):
        out *= np.uint64(_BASE)
        out += words[j : j + count]
    return mix(out)


def starts_within(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``n`` consecutive words lie in one document, and how many each document has."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    begins = np.repeat(first[:-1] - (np.cumsum(count) - count), count)
    return begins + np.arange(len(begins)), count


def sliding(best: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every ``n`` neighbours, by the position of the first."""
    if len(values) < n:
        return values[:0]
    width = 1
    while 2 * width <= n:
        values = best(values[:-width], values[width:])
        width *= 2
    return values if width == n else best(values[: len(values) - (n - width)], values[n - width :])
