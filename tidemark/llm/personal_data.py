"""Personal data in documents: fixed patterns, and a character tagger for what they miss.

The patterns find e-mail addresses, network addresses, payment cards and phone
numbers in their usual form. The tagger (``char_tagger``) learns from labelled
spans: those of the patterns in the documents at hand, as they stand and
rewritten to forms that the patterns don't know, and numbers that are nobody's data. It
finds such forms in all texts, and numbers that stand too close to others for the patterns.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.char_tagger import CharTagger
from tidemark.llm.frames import id_and_text, map_batches

#: Kinds of the patterns, in the order in which spans are listed; the tagger's are ``likely_`` these.
KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters around a labelled span that an example shows, and the shortest span that the tagger may add.
AROUND, SHORTEST = 30, 7
#: What a span of the tagger must contain, by kind.
EVIDENCE = {"email": re.compile(r"\w *(?:@|[\[(]at[)\]]| at ) *\w+ *(?:\.|dot) *\w"), "ip": re.compile("(?:[0-9][^0-9]*){4}"), "card": re.compile("(?:[0-9][^0-9]*){14}"), "phone": re.compile("(?:[0-9][^0-9]*){9}")}

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at + 1)):
            done = host.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the patterns' matches, by kind, then start."""
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m.groups())]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() > 15 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    return found + [(*m.span(), "phone") for m in PHONE.finditer(text) if 8 <= sum(x.isdigit() for x in m[0]) <= 15]


def rewritten(kind: str, value: str, rng: random.Random) -> str:
    """The same kind of data with other digits, in a form that people use but the patterns don't know."""
    value = re.sub("[0-9]", lambda _: rng.choice("0123456789"), value)
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return value.replace("@", rng.choice([" at ", " (at) ", "[at]", " @ "])).replace(".", rng.choice([".", " dot ", "."]))
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", " . "]))
    if kind == "card":
        return rng.choice([".", "/", "  ", ""]).join(digits[k : k + 4] for k in range(0, len(digits), 4))
    area, rest = digits[-10:-7] or "030", digits[-7:]
    return rng.choice([f"({area}) {rest[:3]}-{rest[3:]}", f"{area}-{rest[:3]}-{rest[3:]}", f"00{digits[:2]} {area} {rest}", f"+{digits[:-10]} ({area}) {rest[:3]}-{rest[3:]}"])


def harmless(rng: random.Random) -> str:
    """A date, time, amount, version, key or other number that is nobody's data."""
    n = rng.randrange
    return rng.choice([
        f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(1, 29)}.{n(1, 13)}.{n(1990, 2040)}", f"{n(24):02}:{n(60):02}:{n(60):02}", f"${n(1, 999)},{n(1000):03}.{n(100):02}",
        f"{n(10)}.{n(30)}.{n(30)}", f"{n(10 ** n(1, 12))}", f"{n(1900, 2100)}", f"{n(1 << 62):x}", f"AKIA{n(1 << 60):X}", f"{n(1, 999)} {n(1, 99)}", f"password={n(1 << 60):x}", f'token = "{n(1 << 128):x}"', f"{n(1 << 160):x}", f"{n(100)}.", f"{n(3000)}-{n(3000)}",
    ])


def labelled_examples(texts: DataFrame, examples: int) -> list[tuple[str, list[Span]]]:
    """Passages with the patterns' spans in them: up to ``examples`` of each kind, and as many without any.

    Each takes the passage with the lowest hash in one of ``examples`` groups of hashes, so copies
    count once, and no more than that many rows reach the driver, however many tasks there are.
    """

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for text in filter(None, batch["text"].to_pylist()):
            spans = pattern_spans(text)
            for a, b, kind in spans:
                if b - a <= 2 * AROUND:
                    low, high = max(0, a - AROUND), b + AROUND
                    near = [{"a": x - low, "b": y - low, "kind": k} for x, y, k in spans if x < high and y > low]
                    rows.append((kind, text[low:high], near))
            if not spans:
                at = zlib.crc32(text.encode()) % len(text)
                passage = text[at : at + 3 * AROUND]
                if not any(x.search(passage) for x in EVIDENCE.values()):  # else it may hold data that the patterns missed
                    rows.append(("none", passage, []))
        near_type = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64(), "kind": pa.string()}))
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], near_type)], ["kind", "passage", "spans"])

    found = map_batches(texts.select("text"), make, "kind string, passage string, spans array<struct<a: long, b: long, kind: string>>")
    hashed = found.withColumn("hash", F.xxhash64("passage"))
    least = hashed.groupBy("kind", F.pmod("hash", F.lit(examples)).alias("group")).agg(F.min(F.struct("hash", "passage", "spans")).alias("x"))
    rows = sorted(least.select("kind", "x.*").collect(), key=lambda r: (r["kind"], r["hash"], r["passage"]))
    return [(r["passage"], [tuple(s) for s in r["spans"]]) for r in rows]


def fit_tagger(examples: list[tuple[str, list[Span]]], steps: int = 300) -> CharTagger | None:
    """Learn from texts with labelled spans (start, end, kind); None if no span is given."""
    if not any(spans for _, spans in examples):
        return None
    rng = random.Random(0)
    plain = [text for text, spans in examples if not spans] or [" "]
    texts, tags = [], []
    for text, spans in examples:
        forms = [(text, spans)]
        for a, b, kind in spans[:1]:
            for _ in range(2):
                new = rewritten(kind, text[a:b], rng)
                around = rng.choice(plain)
                cut = rng.randrange(len(around) + 1)
                head = around[:cut].rstrip() + " "
                forms.append((head + new + " " + around[cut:].lstrip(), [(len(head), len(head) + len(new), kind)]))
        for _ in range(0 if spans else 4):
            cut = rng.randrange(len(text) + 1)
            forms.append((f"{text[:cut].rstrip()} {harmless(rng)} {text[cut:].lstrip()}", []))
        for form, own in forms:
            tagged = np.zeros(len(form), np.int64)
            for a, b, kind in own:
                tagged[max(0, a) : b] = 1 + KINDS.index(kind)
            texts.append(form[: 4 * AROUND])
            tags.append(tagged[: 4 * AROUND])
    return CharTagger.new(["outside", *KINDS]).fit(texts, tags, steps)


def find_personal_data(texts: list[str], tagger: CharTagger | None) -> list[list[Span]]:
    """The spans of each text, by kind, then start; the tagger's are those that touch none of the patterns'."""
    found = [pattern_spans(text) for text in texts]
    for k, a, b, kind in tagger.spans(texts) if tagger else ():
        a, b = b - len(texts[k][a:b].lstrip()), a + len(texts[k][a:b].rstrip())
        alone = not (texts[k][max(0, a - 1) : a].isalnum() or texts[k][b : b + 1].isalnum())
        if alone and b - a >= SHORTEST and EVIDENCE[kind].search(texts[k], a, b) and not any(a < y and x < b for x, y, _ in found[k]):
            found[k].append((a, b, f"likely_{kind}"))
    order = [*KINDS, *(f"likely_{x}" for x in KINDS)]
    return [sorted(spans, key=lambda x: (order.index(x[2]), x[0])) for spans in found]


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 300) -> DataFrame:
    """Personal data in each whole text: (id column, spans), a list of (start, end, kind).

    Positions count characters, and the end is exclusive. A null or empty text
    has no spans. Every input row gives a row, also where ids repeat or are null; other columns are
    ignored. The tagger learns from at most ``examples`` passages of each kind; if the patterns find nothing in
    any text, there is nothing to learn and only they are used.
    """
    texts = id_and_text(docs, id_col, text_col)
    tagger = fit_tagger(labelled_examples(texts, examples))

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, found, at = [x or "" for x in batch["text"].to_pylist()], [], 0
        while at < len(rows):  # some million characters at a time
            to, size = at, 0
            while to < len(rows) and (to == at or size + len(rows[to]) < 2_000_000):
                size += len(rows[to])
                to += 1
            found += find_personal_data(rows[at:to], tagger)
            at = to
        out = [[{"start": a, "end": b, "kind": kind} for a, b, kind in spans] for spans in found]
        spans = pa.array(out, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})))
        yield pa.RecordBatch.from_arrays([batch["id"], spans], ["id", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, make, f"id {kind}, spans array<struct<start: long, end: long, kind: string>>").withColumnRenamed("id", id_col)
