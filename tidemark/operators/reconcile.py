"""Reconcile an archive with its source: which rows are missing, which are unexpected.

Both sides are multisets of ``topic, partition, offset, value``. First each
side gets a checksum per block of offsets, which doesn't depend on the order of
rows. Only blocks whose checksums differ are opened: there one aggregation
counts each distinct row on both sides, and the difference of the two counts says how many
copies are missing or unexpected. So the payloads of matching blocks are read, but never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.offset_runs import KEYS, with_block
from tidemark.operators.offsets import resume_offsets
from tidemark.operators.records import RECORD_KEY, archive_records

ROW = ["topic", "partition", "offset", "value"]


BLOCK = [*KEYS, "block"]


def _expected(archive: DataFrame, records: DataFrame) -> DataFrame:
    """The source's records of archived partitions below their resume offset, as archive rows; copies are still in."""
    below = records.join(resume_offsets(archive), KEYS).where(F.col("offset") < F.col("next_offset"))
    return archive_records(below)


def _blocks(archive: DataFrame, expected: DataFrame) -> DataFrame:
    """Per block of offsets: rows expected (``e``) and archived (``a``), and whether the two sides differ."""
    row_hash = F.xxhash64("offset", F.col("value").isNull(), "value").alias("hash")
    sides = {"a": archive.select(*RECORD_KEY, row_hash), "e": expected.select(*RECORD_KEY, row_hash).distinct()}
    both = None
    for name, rows in sides.items():
        one = with_block(rows).select(*BLOCK, F.lit(name).alias("side"), (F.col("hash").bitwiseAND(0xFFFFFFFF)).alias("low"), F.shiftright("hash", 32).alias("high"))
        both = one if both is None else both.unionByName(one)

    def total(name: str, value: Column) -> Column:
        return F.sum(F.when(F.col("side") == name, value).otherwise(0))

    sums = both.groupBy(*BLOCK).agg(*(total(n, v).alias(f"{n}{k}") for n in "ea" for k, v in (("", F.lit(1)), ("_low", F.col("low")), ("_high", F.col("high")))))
    same = [F.col(f"e{k}") == F.col(f"a{k}") for k in ("", "_low", "_high")]
    return sums.select(*BLOCK, "e", "a", (~(same[0] & same[1] & same[2])).alias("differs"))


def _row_counts(archive: DataFrame, expected: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per distinct row of the blocks that differ: copies expected from the source (``e``) and archived (``a``)."""
    opened = blocks.where("differs").select(*BLOCK)
    wanted = with_block(expected).join(opened, BLOCK, "left_semi").select(*ROW, F.lit(1).alias("_e"), F.lit(0).alias("_a")).distinct()
    actual = with_block(archive).join(opened, BLOCK, "left_semi").select(*ROW, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    return wanted.unionByName(actual).groupBy(*ROW).agg(F.sum("_e").alias("e"), F.sum("_a").alias("a"))


def reconcile_archive(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of the expected archive it lacks (``missing``) and rows it should not hold
    (``unexpected``: extra copies, offsets the source no longer has, changed values).

    A matching archive gives no rows. Values compare exactly; null equals null.
    """
    expected = _expected(archive, records)
    counts = _row_counts(archive, expected, _blocks(archive, expected)).where(F.col("e") != F.col("a"))
    status = F.when(F.col("e") > F.col("a"), "missing").otherwise("unexpected")
    copies = F.abs(F.col("e") - F.col("a"))
    return counts.select(
        *ROW,
        status.alias("status"),
        F.explode(F.array_repeat(F.lit(1), copies.cast("int"))).alias("_copy"),
    ).drop("_copy")


def reconcile_summary(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Per archived partition: expected, archived, missing and unexpected row counts.

    ``archived_rows - unexpected = expected_rows - missing`` always holds.
    """
    expected = _expected(archive, records)
    blocks = _blocks(archive, expected)
    totals = blocks.groupBy(*KEYS).agg(F.sum("e").alias("expected_rows"), F.sum("a").alias("archived_rows"))
    wrong = _row_counts(archive, expected, blocks).groupBy(*KEYS).agg(
        F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))).alias("unexpected"),
    )
    found = totals.join(wrong, KEYS, "left")
    return found.select(*KEYS, "expected_rows", "archived_rows", *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("missing", "unexpected")))
