"""Ordered scans along each topic partition's offsets, without one task per partition.

A window partitioned by ``(topic, partition)`` would put a whole partition's
log in one task, and a hot partition can hold a large share of all records.
These helpers cut each partition into blocks of consecutive offsets
(``offset >> block_bits``), run the window inside each block, and carry what
crosses a block boundary through a small per-block table. The largest window
then holds ``2 ** block_bits`` distinct offsets whatever the skew, and the
per-block table has one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEYS = ("topic", "partition")
DEFAULT_BLOCK_BITS = 16


def with_next(
    df: DataFrame,
    *,
    keys: Sequence[str] = PARTITION_KEYS,
    order: str = "offset",
    out: str = "next_offset",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``out``: the next larger ``order`` value in the same ``keys`` group.

    ``order`` must be distinct within each group (deduplicate first). The last
    row of a group gets null.
    """
    keys = list(keys)
    blk = "_blk"
    d = df.withColumn(blk, F.shiftright(F.col(order), block_bits))
    inside = Window.partitionBy(*keys, blk).orderBy(order)
    d = d.withColumn("_next_in_block", F.lead(order).over(inside))
    firsts = d.groupBy(*keys, blk).agg(F.min(order).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(blk)
    firsts = firsts.select(
        *keys, blk, F.lead("_first").over(across).alias("_next_block_first")
    )
    return (
        d.join(firsts, [*keys, blk], "left")
        .withColumn(out, F.coalesce("_next_in_block", "_next_block_first"))
        .drop(blk, "_next_in_block", "_next_block_first")
    )


def with_prior_max(
    df: DataFrame,
    value: str,
    *,
    keys: Sequence[str] = PARTITION_KEYS,
    order: str = "offset",
    out: str = "prior_max",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the group with a smaller ``order``.

    Nulls in ``value`` are ignored; a row with no earlier non-null value gets
    null. ``order`` must be distinct within each group.
    """
    keys = list(keys)
    blk = "_blk"
    d = df.withColumn(blk, F.shiftright(F.col(order), block_bits))
    inside = (
        Window.partitionBy(*keys, blk)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_max_in_block", F.max(value).over(inside))
    blocks = d.groupBy(*keys, blk).agg(F.max(value).alias("_block_max"))
    earlier = (
        Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(*keys, blk, F.max("_block_max").over(earlier).alias("_carry"))
    return (
        d.join(blocks, [*keys, blk], "left")
        .withColumn(out, F.greatest("_max_in_block", "_carry"))
        .drop(blk, "_max_in_block", "_carry")
    )
