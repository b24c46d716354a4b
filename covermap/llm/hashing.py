"""Vectorised hashing of whole texts: word hashes and word n-gram hashes over Arrow string columns.

Everything works on the UTF-8 bytes of a slice of documents at once, so the cost per
byte is a few array passes and no Python object is made per word. Slices are bounded in
bytes and rows; a document longer than the bound forms a slice by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole 64-bit word."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = mix(_LOWER.astype(np.uint64))

#: Bytes of words split at white space: anything but space, tab, LF, VT, FF and CR.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes of words made of letters: ASCII letters and every byte of a multi-byte character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1] = LETTERS[128:] = True


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen by this worker."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, SLICE_BYTES + 4096)
            cls.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE)]), dtype=np.uint64)
            cls.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE_INVERSE)]), dtype=np.uint64)
        return cls.up, cls.down


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; null texts count as empty ones."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    rows = len(texts)
    if not rows:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED, first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, ASCII case ignored, and where each document's words begin.

    With ``first``, only that many bytes at the start of each word count.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = letters[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[1:-1][edges]  # a document's end also ends a word
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if first is not None:
        ends = np.minimum(ends, starts + first)
    up, down = _Powers.of(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per document, and where each document's runs begin.

    A document with fewer words has its whole word sequence as its one run; one without
    words has none.
    """
    counts = np.diff(bounds)
    grams = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(grams)])
    total = int(begins[-1])
    if not total:
        return np.zeros(0, dtype=np.uint64), begins
    at = np.arange(total) - np.repeat(begins[:-1] - bounds[:-1], grams)
    left = np.repeat(bounds[1:], grams)
    out = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        word = np.where(at + k < left, words[np.minimum(at + k, len(words) - 1)], np.uint64(k))
        out = (out ^ word) * _BASE
        out ^= out >> np.uint64(29)
    return mix(out), begins
