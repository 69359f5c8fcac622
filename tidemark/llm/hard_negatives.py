"""Hard negatives from embeddings: rows of another label that score close below an anchor's positives.

Scores are exact integers, yet come from fast float32 matrix products. Each
component is taken modulo several small primes, so every sum of products
stays below 2 ** 24 and is exact; the signed score is put together from the
residues by the Chinese remainder theorem.

The anchors are a stated set of queries against all rows. Rows are dealt over
lanes of bounded size, and every lane passes all anchors by its rows,
some at a time. Only each lane's best few candidates per anchor go on, and are
merged by a window function. A common label or a hot region of the space fills no task, as rows are dealt by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import keep

#: Rows that a lane holds in memory at most (twice that is unlikely, as they are dealt by hash).
LANE_ROWS = 65_536
#: Scores computed at a time.
TILE = 4_000_000
#: Components multiplied at a time; longer vectors are added up piece by piece.
PIECE = 1024


@cache
def primes(width: int) -> list[int]:
    """Odd primes, largest first, for which ``width`` products of centred residues add up to less than 2 ** 24."""
    top = 2 * math.isqrt((1 << 24) // max(width, 1)) + 1
    found = [p for p in range(3, min(top, 2048), 2) if all(p % q for q in range(3, math.isqrt(p) + 1, 2))]
    return found[::-1]


def centred(x: np.ndarray, p: int) -> np.ndarray:
    """Values of the same residue modulo p, between -p/2 and p/2 up to rounding."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


class Residues:
    """Rows of whole numbers, as residues modulo as many primes as a product needs."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.top, self.parts = rows, int(np.abs(rows).max(initial=0)), {}

    def part(self, p: int) -> np.ndarray:
        if p not in self.parts:
            rest = self.rows % p
            self.parts[p] = (rest - p * (rest > p // 2)).astype(np.float32)
        return self.parts[p]


def exact_scores(left: Residues, right: Residues, columns: slice = slice(None)) -> np.ndarray:
    """All inner products of the rows of ``left`` and the chosen rows of ``right``, exact while they fit in 64 bits."""
    width = left.rows.shape[1]
    bound = min(left.top * right.top * max(width, 1), 1 << 63)
    used, product, digits = [], 1, []
    for p in primes(min(width, PIECE)):
        if product > 4 * bound:
            break
        a, b = left.part(p), right.part(p)[columns]
        rest = np.zeros((len(a), len(b)), np.float32)
        for k in range(0, width, PIECE):
            rest = centred(rest + centred(a[:, k : k + PIECE] @ b[:, k : k + PIECE].T, p), p)
        for q, digit in zip(used, digits):  # the next digit of the mixed-radix form
            rest = centred(centred(rest - digit, p) * np.float32(pow(q, -1, p)), p)
        used.append(p)
        digits.append(rest)
        product *= p
    total, scale = np.zeros((len(left.rows), len(right.rows[columns])), np.int64), 1
    for p, digit in zip(used, digits):
        total += digit.astype(np.int64) * np.int64((scale + (1 << 63)) % (1 << 64) - (1 << 63))
        scale *= p
    return total


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, highest first and earlier places first among equals."""
    at = np.arange(len(scores))
    if len(scores) > n:
        at = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """A list column as a matrix; shorter lists end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Lane:
    """The rows of one lane, by label and then id, so that the rows of a label are neighbours."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = table["vector"].combine_chunks()
        rows, ids, labels = _matrix(vectors), table["id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((ids, labels))
        self.ids, self.labels, self.right = ids[order], labels[order], Residues(rows[order])

    def anchors(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, slice]]:
        """(place of the anchor in the batch, its scores with all rows, the rows of its label)."""
        rows, labels = _matrix(batch["vector"], self.right.rows.shape[1]), batch["label"].to_numpy()
        if rows.shape[1] > self.right.rows.shape[1]:
            rows = rows[:, : self.right.rows.shape[1]]  # the lane's vectors end in zeros there
        step = max(1, TILE // len(self.ids))
        for a in range(0, len(rows), step):
            scores = exact_scores(Residues(rows[a : a + step]), self.right)
            for k, own in enumerate(scores, a):
                low, high = np.searchsorted(self.labels, [labels[k], labels[k] + 1])
                yield k, own, slice(int(low), int(high))


def _pass_by(rows: DataFrame, anchors: DataFrame, lanes: int, pick: Callable, schema: str) -> DataFrame:
    """Pass all anchors by the rows of every lane; ``pick(lane, batch)`` gives the tuples to return."""
    lane = F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int").alias("lane")
    none = [F.lit(None).cast(anchors.schema[x].dataType).alias(x) for x in ("anchor", "positives")]
    held = rows.select(lane, F.lit(False).alias("asks"), "id", "label", "vector", *none)
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(True).alias("asks"), "id", "label", "vector", "anchor", "positives")
    dealt = held.unionByName(asking).repartition(lanes, "lane").sortWithinPartitions("lane", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, lane = None, [], None
        for batch in batches:
            keys = batch["lane"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if keys[a] // 2 != number:
                    number, waiting, lane = keys[a] // 2, [], None
                part = batch.slice(a, b - a)
                if not keys[a] % 2:
                    waiting.append(part)
                elif waiting or lane:
                    if not lane:
                        lane, waiting = Lane(waiting), []
                    if found := list(pick(lane, part)):
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names)

    names = [x.split()[0] for x in schema.split(", ")]
    return dealt.mapInArrow(run, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    between: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score within a window below it.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Components
    are multiplied by ``scale`` and rounded down; a score is the inner product. A positive is a row of the
    anchor's label with another id. A negative has another label, and ``between`` percent of the positive's
    score. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component, or one that isn't finite,
    take no part. Rows that repeat an id count one by one. A shorter vector ends in zeros. Labels and ids are whole
    numbers. An anchor without positives, or a positive without negatives, gives no rows.
    """
    low, high = between
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~odd
    rows = vectors.where(fit).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    anchors = keep(rows.where("is_anchor").withColumn("anchor", F.monotonically_increasing_id()))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    lanes = max(2 * cores, -(-rows.count() // LANE_ROWS))

    def same_label(lane: Lane, batch: pa.RecordBatch) -> Iterator[tuple]:
        who, ids = batch["anchor"].to_pylist(), batch["id"].to_pylist()
        for k, scores, own in lane.anchors(batch):
            others = np.flatnonzero(lane.ids[own] != ids[k]) + own.start
            for at in others[best(scores[others], positives)].tolist():
                yield who[k], int(lane.ids[at]), int(scores[at])

    none = F.lit(None).cast("array<struct<n: long, id: long, score: long>>").alias("positives")
    found = _pass_by(rows, anchors.select("*", none), lanes, same_label, "anchor long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    top = found.withColumn("n", F.row_number().over(order).cast("long")).where(F.col("n") <= positives)
    chosen = keep(top.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("positives")))

    def within(lane: Lane, batch: pa.RecordBatch) -> Iterator[tuple]:
        who, wanted = batch["anchor"].to_pylist(), batch["positives"].to_pylist()
        for k, scores, own in lane.anchors(batch):
            tops = [(p["n"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in wanted[k]]
            near = np.flatnonzero((scores >= min(a for _, a, _ in tops)) & (scores <= max(b for *_, b in tops)))
            near = near[(near < own.start) | (near >= own.stop)]
            near = near[np.lexsort((lane.ids[near], -scores[near]))]
            for n, a, b in tops:
                for at in near[(scores[near] >= a) & (scores[near] <= b)][:negatives].tolist():
                    yield who[k], n, int(lane.ids[at]), int(scores[at])

    asking = anchors.join(chosen, "anchor")
    close = _pass_by(rows, asking, lanes, within, "anchor long, n long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "n").orderBy(F.desc("negative_score"), "negative_id")
    ranked = close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    named = asking.select("anchor", F.col("id").alias("anchor_id"), F.inline("positives").alias("n", "positive_id", "positive_score"))
    return ranked.join(named, ["anchor", "n"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
