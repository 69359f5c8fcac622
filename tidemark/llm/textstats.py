"""Countable properties of whole texts, for quality models and rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.frames import map_batches
from tidemark.llm.textarrays import SPACE, Texts, byte_class, hash_spans, hash_windows, mix, slices, words

SYMBOLS = byte_class(b"#*$%&|<>")
UPPER = byte_class(bytes(range(65, 91)))
LETTER = byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGIT = byte_class(b"0123456789")
MARKS = byte_class(b"!?\"'()[]{}=+/\\_~^@;:`-")

COUNTS = {
    "n_words": "words, that is runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines with a word",
    "n_dup_lines": "those equal to an earlier line",
    "n_repeat_words": "words in a window of three that the text has twice or more",
    "n_distinct_words": "different words",
    "n_upper": "letters A to Z",
    "n_letters": "ASCII letters, and bytes of other characters",
    "n_digits": "digits 0 to 9",
    "n_marks": "other ASCII marks than full stops and commas",
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it is there more than once, and whether it is the first such one."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    last = np.ones(len(keys), dtype=bool)
    last[:-1] = new[1:]
    many, first = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    many[order], first[order] = ~(new & last), new
    return many, first


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """All ``COUNTS`` of each text."""
    data, bounds, n = texts.data, texts.bounds, len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    found = words(texts)
    out = {"n_words": np.diff(found.first), "word_chars": per_text(~SPACE[data] & (data & 0xC0 != 0x80))}
    own = mix(np.arange(1, n + 1, dtype=np.uint64))  # so that equal words of different texts differ
    hashes = hash_spans(data, found.start, found.end)
    _, first = _repeats(hashes ^ own[found.text])
    out["n_distinct_words"] = np.bincount(found.text[first], minlength=n)

    # Windows of three words; those that reach into the next text don't count.
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(hashes) >= 3:
        at = np.flatnonzero(found.text[2:] == found.text[:-2])
        many, _ = _repeats(hash_windows(hashes, 3)[at] ^ own[found.text[at]])
        at = at[many]
        covered[at] += 1
        np.subtract.at(covered, at + 3, 1)
    out["n_repeat_words"] = np.bincount(found.text[np.cumsum(covered)[:-1] > 0], minlength=n)

    # Lines: from a text's start or a line break to the next.
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(breaks + 1, bounds[:-1]).astype(np.int64)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - ((data[np.maximum(end - 1, 0)] == 10) & (end > start))
    worded = np.concatenate([[0], np.cumsum(~SPACE[data], dtype=np.int64)])
    full = worded[end] > worded[start]
    start, end = start[full], end[full]
    text = np.searchsorted(bounds, start, side="right") - 1
    _, first = _repeats(hash_spans(data, start, end) ^ own[text])
    out["n_lines"] = np.bincount(text, minlength=n)
    out["n_dup_lines"] = np.bincount(text[~first], minlength=n)
    for name, table in (("n_symbols", SYMBOLS), ("n_upper", UPPER), ("n_letters", LETTER), ("n_digits", DIGIT), ("n_marks", MARKS)):
        out[name] = per_text(table[data])
    return out


def count_texts(texts: DataFrame) -> DataFrame:
    """All ``COUNTS`` per row of a table with columns id and text; a null text counts as empty."""

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at, part in slices(batch["text"]):
            counts = text_counts(part)
            columns = [batch["id"].slice(at, len(part)), *(pa.array(counts[x].astype(np.int64)) for x in COUNTS)]
            yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts.select("id", "text"), make, f"id {kind}, " + ", ".join(f"{x} long" for x in COUNTS))
