"""Byte-pair encoding as a deterministic automaton, and decoding by its arc labels.

The automaton reads tokens. Its state is the token read last, and an arc from
a to b exists if byte-pair merging would leave a and b side by side. It is
built merge by merge: the gadget of merge (u, v) adds the arc uv wherever u and
v could follow each other, and takes the arc v away behind u. In practice this
needs only each token's history at its edges, the symbols that stood there
while it was being merged. An arc is looked up once, when a word first asks
for it, and kept in the transition table.

Exactly one path of arcs spells any word, and its labels are the word's
encoding. ``encode_texts`` handles each distinct word once per worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.frames import id_and_text, map_batches
from tidemark.llm.textarrays import slices
from tidemark.llm.wordtable import WordTable

NEVER = 1 << 60
INNER, FINAL = "inner", "final"  # a token that ends at a node of the spelling tree, the second at a word's end only
#: How words of ASCII characters are split where a definition has the usual pattern and lower case.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class MergeAutomaton:
    """The automaton of a tokenizer definition with a merge list (the JSON text of the tokenizers library)."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.merge: dict[tuple[int, int], int] = {}
        # Per token, the symbols at its last and first place over time: (the merge that ends the symbol, symbol).
        self.last = {x: [(NEVER, x)] for x in self.vocab.values()}
        self.first = {x: [(NEVER, x)] for x in self.vocab.values()}
        self.arcs: dict[int, bool] = {}
        unused = set()
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            u, v, made = self.vocab[left], self.vocab[right], self.vocab[left + right]
            self.merge[u, v] = rank
            if self._crossing(u, v) == rank:
                self.last[made] = [*self.last[v][:-1], (rank, v), (NEVER, made)]
                self.first[made] = [*self.first[u][:-1], (rank, u), (NEVER, made)]
            else:  # merging never gets to make it this way
                unused.add(left + right)
        self.spelling: dict = {}  # a tree of the tokens' characters
        for token, k in self.vocab.items():
            if token not in unused:
                final, node = self.suffix and token.endswith(self.suffix), self.spelling
                for c in token.removesuffix(self.suffix):
                    node = node.setdefault(c, {})
                node[FINAL if final else INNER] = k

    def _crossing(self, a: int, b: int) -> int | None:
        """The first merge across the border of two neighbours, or None if they stay apart."""
        left, right = self.last[a], self.first[b]
        i = j = 0
        while True:
            (until_a, x), (until_b, y) = left[i], right[j]
            rank = self.merge.get((x, y), NEVER)
            # Of equal merges the leftmost comes first: inside a, then across the border, then inside b.
            if rank < until_a and rank <= until_b:
                return rank
            if until_a == until_b == NEVER:
                return None
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def _ahead(self, word: str, at: int) -> list[tuple[int, int]]:
        """The tokens that the word has at a place, each after its end; the longest comes last."""
        node, found = self.spelling, []
        for to in range(at, len(word)):
            node = node.get(word[to])
            if node is None:
                return found
            if (token := node.get(INNER)) is not None:
                found.append((to + 1, token))
        if self.suffix and found and found[-1][0] == len(word):
            found.pop()
        if (token := node.get(FINAL)) is not None:
            found.append((len(word), token))
        return found

    def encode(self, word: str) -> list[int]:
        """The tokens of one pre-split word.

        From each place the longest arc is tried first. A place from which no
        arc leads on is left for good, so a word takes a number of steps in
        proportion to its length.
        """
        n, arcs = len(word), self.arcs
        path, closed = [], set()
        open_arcs = [(0, self._ahead(word, 0))]
        while True:
            at, ahead = open_arcs[-1]
            while ahead:
                to, token = ahead.pop()
                if to in closed:
                    continue
                if path:
                    key = path[-1] << 32 | token
                    if (arc := arcs.get(key)) is None:
                        if len(arcs) > 500_000:
                            arcs.clear()
                        arc = arcs[key] = self._crossing(path[-1], token) is None
                    if not arc:
                        continue
                path.append(token)
                if to == n:
                    return path
                open_arcs.append((to, self._ahead(word, to)))
                break
            else:
                closed.add(at)
                open_arcs.pop()
                path.pop()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordTable:
    """A table of encoded words, split and normalized as the definition says."""
    automaton, library = MergeAutomaton(definition), Tokenizer.from_str(definition)
    added = {x["content"]: x["id"] for x in json.loads(definition)["added_tokens"]}
    marks = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
    probe = " It's 42 %-Signs, WE'LL x_y!"
    plain = library.normalizer and [x for x, _ in library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(probe))]
    plain = plain == ASCII_PIECES.findall(probe.lower())
    known: dict[str, list[int]] = {}

    def encode(piece: str) -> list[int]:
        if (found := known.get(piece)) is None:
            if len(known) > 50_000:
                known.clear()
            found = known[piece] = automaton.encode(piece)
        return found

    def pieces(text: str) -> list[str]:
        text = library.normalizer.normalize_str(text) if library.normalizer else text
        return [x for x, _ in library.pre_tokenizer.pre_tokenize_str(text)] if text else []

    def compute(words: list[str]) -> list[list[int]]:
        out = []
        for word in words:
            if plain and word.isascii() and "<|" not in word and word.isprintable():
                out.append([k for piece in ASCII_PIECES.findall(word.lower()) for k in encode(piece)])
                continue
            ids: list[int] = []
            for k, part in enumerate(marks.split(word) if marks else [word]):
                if k % 2:
                    ids.append(added[part])
                else:
                    for piece in pieces(part):
                        ids += encode(piece)
            out.append(ids)
        return out

    return WordTable(compute)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: (id column, n_tokens, ids), with ids packed as little-endian unsigned 32-bit integers.

    Marker tokens that the definition lists count as one token wherever they
    stand in a text. A null or empty text has no tokens. Every input row gives
    a row, repeated and null ids too; other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = id_and_text(docs, id_col, text_col)

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = _encoder(definition)
        for at, part in slices(batch["text"]):
            ids, bounds = table.encode(part)
            raw = pa.py_buffer(np.ascontiguousarray(ids, dtype="<u4"))
            packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((4 * bounds).astype(np.int32)), raw])
            columns = [batch["id"].slice(at, len(part)), pa.array(np.diff(bounds)), packed]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, make, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _labels(definition: str) -> tuple[Tokenizer, list[str]]:
    library = Tokenizer.from_str(definition)
    return library, [library.id_to_token(k) or "" for k in range(library.get_vocab_size())]


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that packed ids stand for: the arc labels in order, put together by the definition's decoder.

    A definition without a decoder separates labels by spaces. Null ids give a null text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        library, labels = _labels(definition)
        for row in range(0, batch.num_rows, 500):
            part, texts = batch.slice(row, 500), []
            for packed in part[ids_col]:
                if not packed.is_valid:
                    texts.append(None)
                    continue
                found = [labels[k] for k in np.frombuffer(packed.as_buffer(), "<u4").tolist()]
                texts.append(library.decoder.decode(found) if library.decoder else " ".join(found))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text_col])

    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema)
    return map_batches(encoded, make, f"{fields}, `{text_col}` string")
