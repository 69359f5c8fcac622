"""Licence notices in documents, by patience alignment with known wordings.

To compare a passage with a template, words that occur exactly once in both
are matched, the longest run of matches in the same order is kept as anchors
(a longest increasing subsequence), and the gaps between anchors are aligned
in the same way. The coverage is the share of the template's words that found
a partner, so small changes of the wording lower it only a little.

The words that tell licences apart, such as name and version, must stand in the
passage without a change. A passage is looked for around each place where they
do, so every notice of a text is found. Where several wordings share these
words, as a licence's first sentence and its whole text do, the one with the
most matched words is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.frames import id_and_text, map_batches
from tidemark.llm.license_texts import wordings

WORD = re.compile(r"[^\W_]+")
MARKED = re.compile(r"\[([^]]*)\]")
SPELLING = {"licence": "license", "licences": "licenses", "licenced": "licensed"}


def plain_words(text: str) -> list[str]:
    return [SPELLING.get(word, word) for word in WORD.findall(text.lower())]


class Template(NamedTuple):
    """A wording as words, with the runs of them (start, end) that may not vary."""

    license: str
    words: list[str]
    fixed: list[tuple[int, int]]

    @classmethod
    def of(cls, license: str, wording: str, title: str | None = None) -> Template:
        words = plain_words(wording)
        if title:
            run = plain_words(title)
            at = next(k for k in range(len(words)) if words[k : k + len(run)] == run)
            return cls(license, words, [(at, at + len(run))])
        runs = [(len(plain_words(wording[: m.start()])), len(plain_words(m[1]))) for m in MARKED.finditer(wording)]
        return cls(license, words, [(at, at + size) for at, size in runs if size])


class Passage(NamedTuple):
    license: str
    coverage: float
    matched: list[int]  # word numbers, ascending
    fixed: list[int]  # those of them that may not vary


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matched positions of two word lists, ascending in both."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        once = {word for word, n in Counter(a[a0:a1]).items() if n == 1}
        counts = Counter(b[b0:b1])
        at = {a[k]: k for k in range(a0, a1) if a[k] in once and counts[a[k]] == 1}
        pairs = [(at[b[k]], k) for k in range(b0, b1) if b[k] in at]
        # Longest increasing subsequence: the smallest end of a chain of each length, and who came before.
        ends: list[int] = []
        chain: list[int] = []
        before = [-1] * len(pairs)
        for k, (place, _) in enumerate(pairs):
            length = bisect_left(ends, place)
            before[k] = chain[length - 1] if length else -1
            ends[length : length + 1] = [place]
            chain[length : length + 1] = [k]
        anchors, k = [], chain[-1] if chain else -1
        while k >= 0:
            anchors.append(pairs[k])
            k = before[k]
        if anchors:
            found += anchors
            edges = [(a0 - 1, b0 - 1), *reversed(anchors), (a1, b1)]
            todo += [(x0 + 1, x1, y0 + 1, y1) for (x0, y0), (x1, y1) in zip(edges, edges[1:])]
    return sorted(found)


def places_of(run: list[str], words: list[str], places: Mapping[str, list[int]]) -> list[int]:
    """Where a run of words starts, ascending."""
    rare = min(range(len(run)), key=lambda k: len(places.get(run[k], ())))
    return [at - rare for at in places.get(run[rare], ()) if at >= rare and words[at - rare : at - rare + len(run)] == run]


def passages(words: list[str], places: Mapping[str, list[int]], template: Template, percent: int) -> Iterator[Passage]:
    """Every passage that covers at least ``percent`` of a template, around each place of its fixed words.

    A template without fixed words leaves at most a few words out, so one of
    its rarest words, one more than may be missing, must be there.
    """
    name, wording, fixed = template
    size = len(wording)
    slack = size // 5 + 2
    starts = fixed[:1]
    if not fixed:
        rare = sorted(range(size), key=lambda k: (len(places.get(wording[k], ())), k))
        starts = [(k, k + 1) for k in rare[: size * (100 - percent) // 100 + 1]]
    more = None
    for first, end in starts:
        for at in places_of(wording[first:end], words, places):
            if more is None:
                more = [(a, b, places_of(wording[a:b], words, places)) for a, b in fixed[1:]]
            pins = [(first + k, at + k) for k in range(end - first)]
            for a, b, found in more:
                last, expected = pins[-1][1], pins[-1][1] + a - pins[-1][0]
                near, after = bisect_left(found, expected), bisect_right(found, last)
                choices = [x for x in (*found[max(0, near - 1) : near + 1], *found[after : after + 1]) if x > last]
                if not choices or abs((place := min(choices, key=lambda x: abs(x - expected))) - expected) > slack:
                    break
                pins += [(a + k, place + k) for k in range(b - a)]
            else:
                low, high = max(0, at - first - slack), min(len(words), pins[-1][1] + size - pins[-1][0] + slack)
                edges = [(-1, low - 1), *pins, (size, high)]
                matched = [y for _, y in pins]
                for (a, x), (b, y) in zip(edges, edges[1:]):
                    if b - a > 1 and y - x > 1:
                        matched += [x + 1 + k for _, k in aligned(wording[a + 1 : b], words[x + 1 : y])]
                if 100 * len(matched) >= percent * size:
                    yield Passage(name, len(matched) / size, sorted(matched), [y for _, y in pins])


def without_parts(found: list[Passage]) -> list[Passage]:
    """Leave out passages whose fixed words belong to a passage with more matched words."""
    kept, taken = [], set()
    for passage in sorted(found, key=lambda x: (-len(x.matched), -x.coverage, x.license, x.matched)):
        if not taken.issuperset(passage.fixed):
            kept.append(passage)
            taken.update(passage.matched)
    return sorted(kept, key=lambda x: (x.matched[0], x.license))


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] | None = None, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licences of each whole text: (id column, licenses), a list of (license, coverage, start, end).

    Every passage that covers at least ``percent`` of a wording is listed, in
    order of its start; start and end are character positions. ``notices`` gives
    other wordings by name, with the words that may not vary in square brackets.
    Words are runs of letters and digits in any case. A null or empty text has
    no licences. Every input row gives a row; other columns are ignored.
    """
    templates = [Template.of(*x) for x in (notices.items() if notices else wordings())]
    templates = [x for x in templates if x.words]
    wanted = {word for template in templates for word in template.words}
    # A text without any of these words has no passage, and its words need not be listed.
    signs = {max((word for a, b in x.fixed for word in x.words[a:b]), key=len, default="") for x in templates}
    signs |= {other for other, word in SPELLING.items() if word in signs}
    sign = re.compile(rf"(?<![^\W_])(?:{'|'.join(sorted(signs))})(?![^\W_])" if "" not in signs else "")
    texts = id_and_text(docs, id_col, text_col)

    def scan(text: str) -> list[dict]:
        if not sign.search(text.lower()):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words = [SPELLING.get(word, word) for word in (text[a:b].lower() for a, b in spans)]
        places: dict[str, list[int]] = {}
        for k, word in enumerate(words):
            if word in wanted:
                places.setdefault(word, []).append(k)
        found = without_parts([x for template in templates for x in passages(words, places, template, percent)])
        return [
            {"license": x.license, "coverage": x.coverage, "start": spans[x.matched[0]][0], "end": spans[x.matched[-1]][1]} for x in found
        ]

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [scan(text.as_py() or "") for text in batch["text"]]
        kind = pa.struct({"license": pa.string(), "coverage": pa.float64(), "start": pa.int64(), "end": pa.int64()})
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(kind))], ["id", "licenses"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    return map_batches(texts, make, schema).withColumnRenamed("id", id_col)
