"""Work that depends on one word at a time, done once per distinct word.

Texts repeat most of their words. A ``WordTable`` cuts texts into words,
computes a list of integers for each word it hasn't met, and puts the lists of
whole texts together from what it has. It stays in the Python worker from one
batch to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from tidemark.llm.textarrays import SPACE, Texts, hash_spans


def word_starts(texts: Texts, separator: np.ndarray = SPACE) -> np.ndarray:
    """First byte of each word with the white space before it; these pieces cover all bytes.

    A piece starts at a text's start, and where ASCII white space (or another
    class of ``separator`` bytes) follows something else. After other Unicode white space no piece
    starts, so that a run of white space stays whole.
    """
    data = texts.data
    space = separator[data]
    start = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    back = [data[np.maximum(start - k, 0)] for k in (1, 2, 3)]
    maybe = (back[0] >= 128) & ((back[1] == 0xC2) | ((back[2] >= 0xE1) & (back[2] <= 0xE3)))
    first = np.zeros(len(data), dtype=bool)
    first[start[~maybe]] = True
    first[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(first)


class WordTable:
    """Integer lists by word. ``compute`` gets new words (with their leading white space) and returns their lists."""

    def __init__(
        self,
        compute: Callable[[list[str]], list[Sequence[int]]],
        separator: np.ndarray = SPACE,
        limit: int = 1_000_000,
    ):
        self.compute, self.separator, self.limit = compute, separator, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.values = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _add(self, keys: np.ndarray, lists: list[Sequence[int]]) -> None:
        size = np.fromiter(map(len, lists), np.int32, len(lists))
        flat = np.fromiter(chain.from_iterable(lists), np.int32, int(size.sum()))
        while self.used + len(flat) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(len(self.values), np.int32)])
        self.values[self.used : self.used + len(flat)] = flat
        at = self.used + np.cumsum(size, dtype=np.int64) - size
        self.used += len(flat)
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.at = np.insert(self.at, place, at)
        self.size = np.insert(self.size, place, size)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The joined lists of all words of each text: (values, bounds with one more entry than texts)."""
        start = word_starts(texts, self.separator)
        end = np.append(start[1:], len(texts.data))
        keys, first, which = np.unique(hash_spans(texts.data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._clear()
        place = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[place] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = texts.data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            self._add(keys[new], self.compute(words))
        place = np.searchsorted(self.keys, keys)[which]
        size = self.size[place].astype(np.int64)
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        index = np.repeat(self.at[place] - (ends - size), size) + np.arange(total)
        bounds = np.concatenate([[0], ends])[np.searchsorted(start, texts.bounds)]
        return self.values[index], bounds
