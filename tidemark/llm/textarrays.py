"""Words, word hashes and shingles of many texts at once, as numpy arrays.

A Spark task receives texts in Arrow batches. These helpers look at the UTF-8
bytes of a whole slice of texts together, so the cost is a few nanoseconds per
byte and no Python object is made per word.

Hashes are 64-bit. Two different words (or word windows) count as equal if
their hashes collide, which for n distinct values happens with a chance of
about n^2 / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds memory; one longer text is a slice of its own.
SLICE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one finalizer)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def byte_class(chars: bytes) -> np.ndarray:
    """A lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: Space and the control characters tab to carriage return.
SPACE = byte_class(b" \t\n\x0b\x0c\r")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """A slice of texts: their bytes in one array, and where each text starts (one more entry than texts)."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into slices of bounded size: (index of the first row, its texts). A null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        to = min(to, n)
        yield at, Texts(raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


@dataclass
class Words:
    """Word positions in a slice: first byte, end byte (exclusive) and the text's index; ``first`` has each text's first word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def words(texts: Texts, separator: np.ndarray = SPACE) -> Words:
    """The maximal runs of bytes outside ``separator``, never across texts."""
    inside = ~separator[texts.data]
    n = len(inside)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.bounds] = True
    before = np.empty(n + 1, dtype=bool)
    before[0], before[1:] = False, inside
    after = np.empty(n + 1, dtype=bool)
    after[n], after[:n] = False, inside
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    first = np.searchsorted(start, texts.bounds)
    return Words(start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    up, down = np.full(size, _ODD), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    size = 1 << max(12, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each ``width`` neighbouring values (as many fewer as the width exceeds 1)."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * _ODD + hashes[k : k + n]
    return mix(out)


def shingles(texts: Texts, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, ASCII letters in lower case: (hashes sorted within each text, bounds).

    A text of fewer words, but not none, has its whole word sequence as its
    one shingle; a text without words has none.
    """
    lowered = LOWER[texts.data]
    found = words(texts)
    hashes = hash_spans(lowered, found.start, found.end)
    windows = hash_windows(hashes, width)
    count = np.diff(found.first)
    out, sizes = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for i, (at, n) in enumerate(zip(found.first[:-1].tolist(), count.tolist())):
        if n >= width:
            own = np.sort(windows[at : at + n - width + 1])
            if len(own) > 1:
                keep = np.empty(len(own), dtype=bool)
                keep[0] = True
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                own = own[keep]
        elif n:
            own = hash_windows(hashes[at : at + n], n) ^ np.uint64(n)
        else:
            continue
        out.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.cumsum(sizes)
