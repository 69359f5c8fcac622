"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two sets of sizes r and s with a Jaccard similarity of at least p percent
differ in at most D = (100 - p) (r + s) / (100 + p) elements. So if all
possible elements are hashed into more than D segments, at least one segment
holds the same elements of both sets. Documents that share the signature of
such a segment are the only pairs to look at, and those are verified exactly.

- **Size bands.** Segments are laid out per band of set sizes (each band up to
  twice its smallest size). A pair belongs to the band of its smaller set; a
  set also appears in a lower band if a partner of it can lie there.
- **Segment subsets.** A band has some more segments than it needs. Each set
  leaves out the signatures expected to match most strangers, those of the
  fewest elements, and keeps as many as the bound demands for its own size.
  All sets rank signatures alike, so a linked pair still meets in one.
- **One-deletion neighbourhoods.** Where sets are small, fewer and larger
  segments are cheaper: such a segment is indexed whole and with each single
  element left out, which also finds segments that differ in one element and
  so counts twice towards the bound. The cheaper allocation is taken per band.
- **Empty segments** say nothing about a set. A set with too many of them also
  appears in a second layout with another hash, and so on; sets that fail in
  every layout are compared with each other directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.frames import id_and_text, keep, map_batches, sent_if_small
from tidemark.llm.textarrays import mix, shingles, slices

#: Other layouts tried for sets that leave too many segments empty.
LAYOUTS = 8
#: What indexing one small segment costs, in rows of a larger one.
SMALL_SEGMENT_COST = 3.5
#: Words of 64 bits in a set's parity sketch.
SKETCH = 8


@dataclass(frozen=True)
class Band:
    """Set sizes from ``low`` to ``high`` share ``segments``; with ``deletions`` each segment counts twice."""

    low: int
    high: int
    segments: int
    deletions: bool


def max_difference(r: int, s: int, percent: int) -> int:
    """Most elements in which linked sets of these sizes can differ."""
    return (100 - percent) * (r + s) // (100 + percent)


@lru_cache(maxsize=100_000)
def bands(size: int, percent: int) -> tuple[tuple[Band, int], ...]:
    """The bands in which a set of this size appears, each with the largest difference from a partner there."""
    found, low = [], 1
    while low <= size:
        high = 2 * low - 1
        worst = max_difference(high, high * 100 // percent, percent)
        least = -(-size * percent // 100)  # of a smaller partner
        if worst and high >= least:
            largest = size * 100 // percent if high >= size else high
            # Halving the segments costs a row per element more, but these match fewer strangers than small segments do.
            deletions = high + (worst + 2) // 2 <= SMALL_SEGMENT_COST * (worst + 2)
            segments = (worst + 2) // 2 if deletions else worst + 2 + worst // 7
            found.append((Band(low, high, segments, deletions), max_difference(size, largest, percent)))
        low = high + 1
    return tuple(found)


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of 64-bit values: any two linked sets that aren't equal share at least one."""
    out = []
    for band, difference in bands(len(own), percent):
        for layout in range(LAYOUTS):
            salt = np.uint64(band.low * 1009 + layout * 7 + 1)
            values = mix(own + salt)
            segment = (values % np.uint64(band.segments)).astype(np.int64)
            count = np.bincount(segment, minlength=band.segments)
            total = np.zeros(band.segments, dtype=np.uint64)
            np.add.at(total, segment, values)
            place = mix(np.arange(band.segments, dtype=np.uint64) ^ (salt << np.uint64(20)))
            full = count > 0
            if band.deletions:
                rest = count[segment] > 1
                out += [mix(total[full] ^ place[full]), mix((total[segment] - values)[rest] ^ place[segment[rest]])]
                enough = bool((count > 1).all())
            else:
                found, elements = mix(total[full] ^ place[full]), count[full]
                enough = len(found) > difference
                if enough:
                    rank = (np.minimum(elements, 255).astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                    found = found[np.argpartition(rank, len(rank) - difference - 1)[len(rank) - difference - 1 :]]
                out.append(found)
            if enough:
                break
        else:
            out.append(mix(np.array([salt], dtype=np.uint64)))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _lists(values: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(kind)))


def shingle_keys(texts: DataFrame, width: int) -> DataFrame:
    """Per text its number of distinct shingles and a 128-bit key that equal shingle sets share."""

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at, part in slices(batch["text"]):
            hashes, bounds = shingles(part, width)
            keys = []
            for salt in (3, 5):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
                keys.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
            ids = batch["id"].slice(at, len(part))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *keys], ["id", "n_shingles", "k1", "k2"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, make, f"id {kind}, n_shingles long, k1 long, k2 long")


def set_signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text the signatures of its shingle set."""

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at, part in slices(batch["text"]):
            hashes, bounds = shingles(part, width)
            found = [signatures(hashes[a:b], percent) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(part)), _lists(found)], ["id", "signatures"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, make, f"id {kind}, signatures array<long>")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Per text its shingle hashes and their parity sketch.

    The sketch has one bit per hash bucket: whether the bucket holds an odd
    number of elements. Two sketches never differ in more bits than the sets
    differ in elements.
    """

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at, part in slices(batch["text"]):
            hashes, bounds = shingles(part, width)
            sets = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            bits = [np.bincount((x % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1 for x in sets]
            sketch = np.packbits(np.array(bits, dtype=np.uint8), axis=1).view(np.int64)
            columns = [batch["id"].slice(at, len(part)), _lists(sets), *(pa.array(c) for c in sketch.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "elements", *(f"s{k}" for k in range(SKETCH))])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, make, f"id {kind}, elements array<long>, " + ", ".join(f"s{k} long" for k in range(SKETCH)))


def _may_link(percent: int) -> Column:
    """Whether the sizes and sketches of two sets (columns a_* and b_*) leave a link possible."""
    differ = sum((F.bit_count(F.col(f"a_s{k}").bitwiseXOR(F.col(f"b_s{k}"))) for k in range(SKETCH)), F.lit(0))
    size = F.col("a_n") + F.col("b_n")
    return ((100 + percent) * differ <= (100 - percent) * size) & (
        (100 + percent) * F.abs(F.col("a_n") - F.col("b_n")) <= (100 - percent) * size
    )


def _side(sketches: DataFrame, side: str) -> DataFrame:
    return sketches.select(*(F.col(c).alias(side if c == "id" else f"{side}_{c}") for c in sketches.columns))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: (id column, n_shingles, component_id), where
    component_id is the smallest id that links can reach. No link is lost: of
    equal sets one represents all, and any two different sets that are linked
    end in one component.

    - A null, empty or blank text has no shingles and is linked with nothing.
    - Fewer than ``width`` words make one shingle.
    - A row with a null id is kept, and is linked with nothing.
    - Rows that repeat an id are each grouped by their own text.
    - Other columns of the input are ignored, whatever their names.
    """
    texts = id_and_text(docs, id_col, text_col)
    keyed = keep(shingle_keys(texts, width))
    first = keyed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("k1", "k2").agg(F.min("id").alias("same"))
    member = keyed.join(first, ["k1", "k2"], "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("same")).alias("same")
    )
    member = keep(member)
    leaders = member.where("id = same").select("id", F.col("n_shingles").alias("n")).distinct()

    # Documents that share a signature with another one.
    rows = (
        set_signatures(texts.where("id IS NOT NULL"), width, percent)
        .join(leaders.select("id"), "id", "left_semi")
        .select(F.explode("signatures").alias("signature"), "id")
    )
    rows.createOrReplaceTempView("signature_rows")
    shared = rows.sparkSession.sql(
        "SELECT * FROM (SELECT signature, id, min(id) OVER same AS low, max(id) OVER same AS high"
        " FROM signature_rows WINDOW same AS (PARTITION BY signature)) WHERE low < high"
    )
    shared = keep(shared.select("signature", "id", "low"))
    rows.sparkSession.catalog.dropTempView("signature_rows")
    involved = sent_if_small(shared.select("id").distinct())
    sets = keep(shingle_sets(texts.join(involved, "id", "left_semi"), width).join(leaders, "id"))
    sketches = sets.drop("elements")

    # First each document with the smallest id of its signatures: one link joins most copies to their group.
    stars = shared.select(F.col("low").alias("a"), F.col("id").alias("b")).where("a < b").distinct()
    stars = stars.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b").where(_may_link(percent))
    links = keep(_verified(stars.select("a", "b"), sets, percent))
    groups = components(links)

    # Then every pair that shares a signature and isn't in one group yet.
    placed = shared.join(groups, "id", "left").select(
        "signature", "id", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_rows = keep(placed.join(mixed.select("signature"), "signature", "left_semi").join(sketches, "id"))
    left = open_rows.select("signature", *(F.col(c).alias(f"a_{c}") for c in open_rows.columns if c != "signature"))
    right = open_rows.select("signature", *(F.col(c).alias(f"b_{c}") for c in open_rows.columns if c != "signature"))
    rest = (
        left.join(right, (left.signature == right.signature) & F.expr("a_id < b_id AND a_component <> b_component") & _may_link(percent))
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
        .distinct()
    )
    more = _verified(rest, sets, percent)
    groups = components(links.union(more))
    return member.join(groups.withColumnRenamed("id", "same"), "same", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "same", "id").alias("component_id")
    )
