"""Words of many texts at once, as NumPy arrays over an Arrow column.

Text reaches Python as Arrow batches of raw UTF-8. One batch is handled in
slices of a few megabytes, so memory stays the same however long the texts of
a partition are in total; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close values spread over the whole range."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``size`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = raw_text(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each row; a null has no bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, the sum of a value given for every byte."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def byte_classes(kept: Iterable[int], lower: bool) -> np.ndarray:
    """For each byte 0 if it separates words, else the byte itself (A-Z lowered if asked)."""
    table = np.zeros(256, dtype=np.uint8)
    for b in kept:
        table[b] = b + 32 if lower and 65 <= b <= 90 else b
    return table


#: Runs of ASCII letters (lowered), digits and all non-ASCII characters.
PLAIN_WORDS = byte_classes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)], lower=True)
#: Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED_WORDS = byte_classes([b for b in range(1, 256) if b not in (9, 10, 11, 12, 13, 32)], lower=False)


@dataclass(frozen=True)
class Words:
    """Words of a run of texts: 64-bit hash, first byte and end byte of each, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    """Find the words of each text and hash them."""
    shown = classes[data]
    inside = shown != 0
    if classes is SPACED_WORDS:
        inside = inside | (data == 0)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[inside[edges] & inside[edges - 1]]
    opens[joined] = True
    closes[joined - 1] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first)
    lengths = ends - starts
    begin = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    value = (shown[inside].astype(np.uint64) + np.uint64(1)) * powers(_BASE, int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(value, begin)), starts, ends, first)


def runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for k, p in enumerate(powers(_STEP, n)):
        total += words.hashes[k:k + count] * p
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    at = np.flatnonzero(np.arange(count) + n <= last)
    return mix(total[at]), at
