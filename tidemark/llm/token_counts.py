"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits a word into the pieces with the highest sum of log
probabilities. To know only how many pieces that takes, an Aho-Corasick
automaton lists every vocabulary piece in the word, and one pass over the word
carries, for each position, the best score so far and the number of pieces of
that best path.

Ties are settled as the tokenizers library does: of equally good paths the one
whose last piece starts earliest wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemark.llm.frames import id_and_text, map_batches
from tidemark.llm.textarrays import byte_class, slices
from tidemark.llm.wordtable import WordTable

#: A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
MARK = "▁"  # stands for the space before a word


def ranked_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model with log probabilities.

    The public model at hand ranks its pieces instead of giving probabilities;
    by Zipf's law the piece of rank r gets a probability in proportion to 1/r.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [k for k in range(len(pieces)) if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_byte(k) or pieces.is_unused(k))]
    ids.sort(key=lambda k: (-pieces.get_score(k), k))
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return [(pieces.id_to_piece(k), -math.log(r) - total) for r, k in enumerate(ids, 1)]


class PieceCounter:
    """Counts the pieces of the best split of a word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Pieces of one word; neighbouring unknown characters make one piece."""
        n = len(word)
        score, count, known = [0.0] * (n + 1), [0] * (n + 1), [True] * (n + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for last, match in self.pieces.iter(word):
            ends[last].append(match)
        for end, matches in enumerate(ends, 1):
            best, single = -math.inf, False
            for length, own in sorted(matches, reverse=True):
                single |= length == 1
                if (found := score[end - length] + own) > best:
                    best, count[end], known[end] = found, count[end - length] + 1, True
            if not single and (found := score[end - 1] + self.unknown) > best:
                best, known[end] = found, False
                count[end] = count[end - 1] + (end == 1 or known[end - 1])
            score[end] = best
        return count[n]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> WordTable:
    counter, split = PieceCounter(ranked_vocabulary(model)), re.compile(f"{MARK}?[^{MARK}]+|{MARK}")

    def compute(words: list[str]) -> list[list[int]]:
        out = []
        for word in words:
            marked = word.replace(" ", MARK)
            marked = marked if marked[0] == MARK else MARK + marked
            out.append([sum(map(counter.count, split.findall(marked)))])
        return out

    return WordTable(compute, separator=byte_class(b" "))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text: (id column, n_tokens).

    Each space starts a new word and belongs to it. A null or empty text has no
    tokens. Every input row gives a row; other columns are ignored.
    """
    model = Path(model_file).read_bytes()
    texts = id_and_text(docs, id_col, text_col)

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = _counter(model)
        for at, part in slices(batch["text"]):
            counts, bounds = table.encode(part)
            total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(at, len(part)), pa.array(total[bounds[1:]] - total[bounds[:-1]])], ["id", "n_tokens"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, make, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
