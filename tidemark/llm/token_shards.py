"""Token ids of a corpus in wavelet-matrix shards.

A wavelet matrix stores a sequence of ids as one bit plane per bit of the
largest id. Plane 0 has the top bit of every id in order; each next plane has
the next bit after a stable sort by the bits before. With a count of ones kept
for every 64 bits, the id at any position, the number of times an id occurs
before a position and the position of its k-th occurrence each take one step
per plane, straight from the compressed form.

``write_token_shards`` writes one Parquet dataset. Each row is a block:

- ``part``, ``block``: order of the blocks; documents ascend by id through them
- ``start``: ids before this block in its part
- ``n_tokens``, ``zeros`` (zero bits per plane), ``planes`` (the packed bits)
- ``doc_ids``, ``doc_tokens``: the documents in it and their lengths
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.frames import id_and_text, map_batches
from tidemark.llm.textarrays import slices
from tidemark.llm.wordtable import WordTable

#: A block is closed once it has this many ids; only a single longer document exceeds it by more than its own length.
BLOCK_TOKENS = 1 << 20


class WaveletMatrix:
    """A sequence of unsigned integers in bit planes, with rank and select."""

    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray):
        self.n, self.zeros, self.planes = n, zeros, planes
        self._ones: np.ndarray | None = None

    @classmethod
    def build(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        values = np.asarray(values)
        top = int(values.max()) if len(values) else 0
        bits = bits or max(1, top.bit_length())
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        words = (len(values) + 63) // 64
        planes, zeros = np.zeros((bits, words * 8), np.uint8), np.zeros(bits, np.int64)
        for k in range(bits):
            bit = (values >> (bits - 1 - k) & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            planes[k, : len(packed)] = packed
            low = values.compress(~bit)
            zeros[k] = len(low)
            values = np.concatenate([low, values.compress(bit)])
        return cls(len(bit), zeros, planes)

    @classmethod
    def load(cls, n: int, zeros: list[int], planes: bytes) -> WaveletMatrix:
        return cls(n, np.asarray(zeros, np.int64), np.frombuffer(planes, np.uint8).reshape(len(zeros), -1))

    def _rank1(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        words = self.planes.view(np.uint64)
        if self._ones is None:
            counts = np.bitwise_count(words).astype(np.int64)
            self._ones = np.concatenate([np.zeros((len(words), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
        word, rest = at // 64, (at % 64).astype(np.uint64)
        own = words[plane][np.minimum(word, max(0, words.shape[1] - 1))] if words.shape[1] else np.zeros_like(rest)
        return self._ones[plane][word] + np.bitwise_count(own & ((np.uint64(1) << rest) - np.uint64(1)))

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for k in range(len(self.zeros)):
            ones = self._rank1(k, at)
            bit = self._rank1(k, at + 1) - ones
            out = out << 1 | bit
            at = np.where(bit == 1, self.zeros[k] + ones, at - ones)
        return out

    def _range(self, value: int, at: int) -> tuple[int, int]:
        """Where, after all planes, the occurrences of a value begin, and where those before a position end."""
        low, high = 0, at
        for k in range(len(self.zeros)):
            a, b = self._rank1(k, np.array([low, high])).tolist()
            low, high = (self.zeros[k] + a, self.zeros[k] + b) if value >> (len(self.zeros) - 1 - k) & 1 else (low - a, high - b)
        return int(low), int(high)

    def rank(self, value: int, at: int) -> int:
        """How often a value occurs before a position."""
        if value >> len(self.zeros):
            return 0
        low, high = self._range(value, at)
        return high - low

    def select(self, value: int, k: int) -> int:
        """The position of a value's occurrence number k, counted from 0; -1 if there are fewer."""
        if k < 0 or k >= self.rank(value, self.n):
            return -1
        at = self._range(value, 0)[0] + k
        for plane in range(len(self.zeros) - 1, -1, -1):
            one = value >> (len(self.zeros) - 1 - plane) & 1
            wanted = at - self.zeros[plane] if one else at
            low, high = 0, self.n  # the position with as many equal bits before it
            while low < high:
                mid = (low + high) // 2
                ones = int(self._rank1(plane, np.array([mid + 1]))[0])
                low, high = (low, mid) if (ones if one else mid + 1 - ones) > wanted else (mid + 1, high)
            at = low
        return int(at)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for k in range(len(self.zeros) - 1, -1, -1):
            bit = np.unpackbits(self.planes[k], count=self.n, bitorder="little").astype(bool)
            before = np.empty_like(out)
            # what is sorted so far holds the lower bits
            before[np.flatnonzero(~bit)] = out[: self.zeros[k]]
            before[np.flatnonzero(bit)] = out[self.zeros[k] :] | out.dtype.type(1 << (len(self.zeros) - 1 - k))
            out = before
        return out


class WordEncoder:
    """Token ids of many words at a time under a byte-level tokenizer.

    Words that begin with white space and end with something else are split
    alike in any surroundings. So they are encoded as one text, and the byte
    lengths of the tokens tell where each word ends; other words go one by one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        sizes = {k: len(token) for token, k in self.tokenizer.get_vocab().items()}  # a character stands for a byte
        sizes |= {k: len(token.content.encode()) for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def _each(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> list[list[int]]:
        ids = self._each(["".join(words)])[0]
        token_ends = np.cumsum(self.sizes[ids])
        word_ends = np.cumsum([len(word.encode()) for word in words])
        last = np.searchsorted(token_ends, word_ends)
        if last[-1] != len(ids) - 1 or (token_ends[last] != word_ends).any():
            return self._each(words)  # the tokenizer changes texts first, so lengths say nothing
        ends = (last + 1).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def __call__(self, words: list[str]) -> list[list[int]]:
        free = [word[0] in " \t\n\x0b\x0c\r" and word[-1] != " " and word[-1].isprintable() for word in words]
        joined = [word for word, x in zip(words, free) if x]
        single = [word for word, x in zip(words, free) if not x]
        found = iter(self._joined(joined) if joined else []), iter(self._each(single))
        return [next(found[0] if x else found[1]) for x in free]


@lru_cache(maxsize=2)
def _table(definition: str) -> WordTable:
    return WordTable(WordEncoder(definition), limit=2_000_000)


BLOCKS = "part int, block int, start long, n_tokens long, zeros array<long>, planes binary, doc_ids array<{id}>, doc_tokens array<long>"


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts with a byte-level tokenizer and write them as wavelet-matrix blocks in ascending id order.

    ``end_id`` follows each document. A null or empty text is that id alone.
    Rows with a null id come first; rows that repeat an id stay apart, in the
    order of their texts' hashes. An empty table gives an empty dataset. Other
    columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = id_and_text(docs, id_col, text_col)
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    kind = texts.schema["id"].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = _table(definition), TaskContext.get().partitionId()
        block, start, held = 0, 0, []

        def close() -> pa.RecordBatch:
            ids = pa.concat_arrays([x[0] for x in held])
            sizes = np.concatenate([x[1] for x in held])
            matrix = WaveletMatrix.build(np.concatenate([x[2] for x in held]))
            row = [[part], [block], [start], [matrix.n], [matrix.zeros.tolist()], [matrix.planes.tobytes()]]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), x) for x in (ids, pa.array(sizes))]
            return pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.int32()), *map(pa.array, row[2:]), *lists], names)

        names = [x.split()[0] for x in BLOCKS.split(", ")]
        for batch in batches:
            for at, texts in slices(batch["text"]):
                ids, bounds = table.encode(texts)
                ids = np.insert(ids, bounds[1:], end_id)
                held.append((batch["id"].slice(at, len(texts)), np.diff(bounds) + 1, ids))
                if (n := sum(len(x[2]) for x in held)) >= BLOCK_TOKENS:
                    yield close()
                    block, start, held = block + 1, start + n, []
        if held:
            yield close()

    sorted_texts = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_texts.mapInArrow(make, BLOCKS.format(id=kind)).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a dataset, each with ``first``: the ids of all blocks before it."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each writing task
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.join(parts.select("part", before.alias("before")), "part").withColumn("first", F.col("before") + F.col("start"))


def document_tokens(blocks: DataFrame) -> DataFrame:
    """Per document of the blocks: id, start (ids before it), n_tokens and ids_crc32, of its ids as little-endian 32-bit integers."""

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            matrix = WaveletMatrix.load(batch["n_tokens"][row].as_py(), batch["zeros"][row].as_py(), batch["planes"][row].as_buffer())
            raw = memoryview(matrix.values().astype("<u4")).cast("B")
            sizes = batch["doc_tokens"][row].values.to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            starts = ends - sizes + batch["first"][row].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"][row].values, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"],
            )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    columns = blocks.select("first", "n_tokens", "zeros", "planes", "doc_ids", "doc_tokens")
    return map_batches(columns, make, f"id {kind}, start long, n_tokens long, ids_crc32 long")
