"""Secrets in documents: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to names such as ``password``, cloud access keys
and long hexadecimal strings. The random field adds secrets of other forms. It
tags the tokens of a text as begin, inside or outside of a secret from each
token's shape, its neighbours, the words before it and the file around it, and
the Viterbi algorithm finds the best tags.

A secret of the random field is a part, of at least 12 characters, of one run of
non-space characters. Shorter runs are therefore outside, and the chain falls
apart into the longer ones: decoding each by itself gives the same tags as
decoding the whole text. A secret with spaces in it isn't found.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import id_and_text, keep, map_batches

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Span kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "model")

RUN = re.compile(r"\S{12,}")
TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
#: Characters before and after a run that its features may look at.
AROUND = 200
HINTS = re.compile(r"pass|secret|token|key|auth|credential|bearer|private", re.IGNORECASE)
OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns' matches, in characters."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def token_features(text: str, run: re.Match) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """The tokens of a run (start, end) and the names of the features that hold for each."""
    before = text[max(0, run.start() - 40) : run.start()]
    around = [f"hint={bool(HINTS.search(before) or HINTS.search(run[0]))}", f"set={before.rstrip()[-1:] in {'=', ':'}}"]
    low, high = max(0, run.start() - AROUND), run.end() + AROUND
    around.append(f"file={min(3, text.count('=', low, high) * 200 // (min(high, len(text)) - low))}")
    spans, shapes, features = [], [], []
    for m in TOKEN.finditer(run[0]):
        word = m[0]
        spans.append((run.start() + m.start(), run.start() + m.end()))
        digits, upper = sum(map(str.isdigit, word)), sum(map(str.isupper, word))
        kind = "mark" if not word.isalnum() else "digits" if digits == len(word) else "mixed" if digits else "letters"
        case = "upper" if upper and word.upper() == word else "both" if upper else "lower"
        shapes.append(f"{kind}{min(len(word).bit_length(), 6)}")
        features.append([f"shape={shapes[-1]}", f"case={case}", f"changes={min(6, len(re.findall('[0-9][A-Za-z]|[a-z][A-Z]', word)))}"])
    for k, own in enumerate(features):
        own += [f"before={shapes[k - 1] if k else ''}", f"after={shapes[k + 1] if k + 1 < len(shapes) else ''}", *around]
    return spans, features


@dataclass
class ChainField:
    """Weights of a linear-chain conditional random field with three tags."""

    names: dict[str, int]
    weights: np.ndarray  # feature x tag
    moves: np.ndarray  # tag x next tag; the last row holds for a run's first token

    @classmethod
    def fit(cls, runs: list[tuple[list[list[str]], list[int]]], rounds: int = 12, rate: float = 0.2, decay: float = 1e-3) -> ChainField:
        """Maximise the likelihood of tagged runs, by gradient steps over one run at a time."""
        names: dict[str, int] = {}
        coded = [([[names.setdefault(x, len(names)) for x in own] for own in features], tags) for features, tags in runs]
        field = cls(names, np.zeros((len(names) + 1, 3)), np.zeros((4, 3)))
        field.moves[[OUTSIDE, 3], INSIDE] = -1e4  # inside needs a begin before it
        order = np.random.default_rng(0)
        for step in range(rounds):
            for k in order.permutation(len(coded)):
                field._step(*coded[k], rate / (1 + step), decay)
        return field

    def _step(self, features: list[list[int]], tags: list[int], rate: float, decay: float) -> None:
        own = np.array([self.weights[x].sum(axis=0) for x in features])
        n = len(own)
        forward, backward = np.zeros((n, 3)), np.zeros((n, 3))
        forward[0] = own[0] + self.moves[3]
        for k in range(1, n):
            forward[k] = own[k] + np.logaddexp.reduce(forward[k - 1][:, None] + self.moves[:3], axis=0)
        for k in range(n - 2, -1, -1):
            backward[k] = np.logaddexp.reduce(self.moves[:3] + (own[k + 1] + backward[k + 1])[None], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        change = -np.exp(forward + backward - total)
        change[np.arange(n), tags] += 1
        self.moves[3] += rate * change[0]
        for k in range(1, n):
            both = np.exp(forward[k - 1][:, None] + self.moves[:3] + (own[k] + backward[k])[None] - total)
            both[tags[k - 1], tags[k]] -= 1
            self.moves[:3] -= rate * both
        for x, grown in zip(features, change):
            self.weights[x] += rate * (grown - decay * self.weights[x])

    def tags(self, features: list[list[str]]) -> list[int]:
        """The most likely tags of a run, by the Viterbi algorithm."""
        none = len(self.names)
        own = [self.weights[[self.names.get(x, none) for x in names]].sum(axis=0) for names in features]
        best, back = own[0] + self.moves[3], []
        for score in own[1:]:
            paths = best[:, None] + self.moves[:3]
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        out = [int(best.argmax())]
        for choice in reversed(back):
            out.append(int(choice[out[-1]]))
        return out[::-1]

    def spans(self, text: str) -> list[Span]:
        """Secrets that the tags mark, of at least 12 characters."""
        found = []
        for run in RUN.finditer(text):
            tokens, features = token_features(text, run)
            start = None
            for (at, _), tag in zip([*tokens, (run.end(), 0)], [*self.tags(features), OUTSIDE]):
                if start is not None and tag != INSIDE:
                    if at - start >= 12:
                        found.append((start, at, "model"))
                    start = None
                if tag == BEGIN:
                    start = at
        return found


def _tagged_runs(text: str) -> Iterator[tuple[str, int, int, int, bool]]:
    """Long runs with their surroundings, as (context, start, end, first tagged character, tagged or not)."""
    known = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if "=" in text or ":" in text else []
    known += [(a, b) for a, b, kind in pattern_spans(text) if kind != "assign"]
    for run in RUN.finditer(text):
        inside = [(max(a, run.start()), min(b, run.end())) for a, b in known if a < run.end() and b > run.start()]
        low, high = max(0, run.start() - AROUND), min(len(text), run.end() + AROUND)
        a, b = (min(x for x, _ in inside), max(x for _, x in inside)) if inside else (0, 0)
        yield text[low:high], run.start() - low, run.end() - low, a - low, b - low


def fit_secret_model(texts: DataFrame, examples: int = 1500) -> ChainField | None:
    """Learn from what the patterns find: at most ``examples`` runs with secrets and as many without.

    The examples are those with the lowest hashes, so they don't depend on how
    the table is stored, and copies of a run with its surroundings count once. Without any secret there is nothing to learn.
    """

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        runs = {x for text in batch["text"].to_pylist() if text for x in _tagged_runs(text)}
        rows = []
        for secret in (True, False):  # no other runs of this batch can be among the lowest of all
            coded = ((zlib.crc32(x[0].encode(), x[1]), *x) for x in runs if (x[4] > 0) == secret)
            rows += heapq.nsmallest(examples, coded)
        names = ["hash", "context", "start", "end", "a", "b"]
        types = [pa.int64(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 6, types)], names)

    runs = map_batches(texts.select("text"), make, "hash long, context string, start long, end long, a long, b long")
    runs = keep(runs.distinct())
    tagged = []
    for part in (runs.where("b > 0"), runs.where("b <= 0")):
        for row in part.orderBy("hash", "context", "start").limit(examples).collect():
            run = RUN.match(row["context"], row["start"], row["end"])
            tokens, features = token_features(row["context"], run)
            inside = [row["b"] > 0 and row["a"] <= at < row["b"] for at, _ in tokens]
            tagged.append((features, [INSIDE if x and k and inside[k - 1] else BEGIN if x else OUTSIDE for k, x in enumerate(inside)]))
    return ChainField.fit(tagged) if any(BEGIN in tags for _, tags in tagged) else None


def find_secrets(text: str | None, model: ChainField | None) -> list[Span]:
    """The secrets of one text in order; the model's spans are those that overlap none of the patterns'."""
    spans = pattern_spans(text := text or "")
    if model:
        spans += [(a, b, kind) for a, b, kind in model.spans(text) if not any(a < y and x < b for x, y, _ in spans)]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 1500) -> DataFrame:
    """Secrets of each whole text: (id column, spans), a list of (start, end, kind).

    Positions count characters, and the end is exclusive. Spans come in order
    of start, then kind. A null or empty text has no spans. Every input row
    gives a row; other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    model = fit_secret_model(texts, examples)

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [find_secrets(text.as_py(), model) for text in batch["text"]]
        out = [[{"start": a, "end": b, "kind": kind} for a, b, kind in spans] for spans in found]
        spans = pa.array(out, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})))
        yield pa.RecordBatch.from_arrays([batch["id"], spans], ["id", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<start: long, end: long, kind: string>>"
    return map_batches(texts, make, schema).withColumnRenamed("id", id_col)


def redact(text: str | None, spans: list[Span], mark: str = "<secret>") -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    if not spans:
        return text
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", examples: int = 1500) -> DataFrame:
    """The same table with the secrets in its texts replaced by a mark. All rows and columns stay; null texts stay null."""
    model = fit_secret_model(docs.select(docs[text_col].alias("text")), examples)
    at = docs.columns.index(text_col)

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [redact(text, find_secrets(text, model)) for text in (x.as_py() for x in batch.column(at))]
        yield batch.set_column(at, text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(lambda batches: (x for batch in batches if batch.num_rows for x in make(batch)), docs.schema)
