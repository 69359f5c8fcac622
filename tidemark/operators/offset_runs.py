"""Runs of archived offsets: ``topic, partition, first_offset, last_offset``, both ends included.

A run stands for all whole numbers between its ends, so a partition that was archived
without gaps needs one row, however long it is. All steps work on blocks of
offsets, so no task holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_prior_max

KEYS = ["topic", "partition"]
SCHEMA = "topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT"
#: Offsets per block, as a power of two.
BLOCK_BITS = 14


def with_block(rows: DataFrame) -> DataFrame:
    """Add ``block``, the block of offsets that a row belongs to."""
    return rows.selectExpr("*", f"shiftright(offset, {BLOCK_BITS}) AS block")


def block_runs(rows: DataFrame) -> DataFrame:
    """The runs of offsets inside each block, for rows with a ``block``; copies count once, and runs end at block borders."""
    rank = "dense_rank() OVER (PARTITION BY topic, partition, block ORDER BY offset)"
    ranked = rows.selectExpr(*KEYS, "block", f"offset - {rank} AS island", "offset")
    runs = ranked.groupBy(*KEYS, "block", "island").agg(F.expr("min(offset) AS first_offset"), F.expr("max(offset) AS last_offset"))
    return runs.drop("block", "island")


def merge_runs(runs: DataFrame) -> DataFrame:
    """The fewest runs that cover the same offsets: overlapping and touching ones become one."""
    starts = runs.groupBy(*KEYS, "first_offset").agg(F.max("last_offset").alias("last_offset"))
    reached = with_prior_max(starts, "last_offset", order="first_offset", out="reached")
    opens = F.col("reached").isNull() | (F.col("first_offset") > F.col("reached") + 1)
    marked = reached.withColumn("opened", F.when(opens, F.col("first_offset")))
    placed = with_prior_max(marked, "opened", order="first_offset", out="before")
    island = F.coalesce("opened", "before").alias("first_offset")
    return placed.groupBy(*KEYS, island).agg(F.max("last_offset").alias("last_offset"))


def archived_runs(archive: DataFrame) -> DataFrame:
    """The runs of offsets that an archive holds."""
    return merge_runs(block_runs(with_block(archive)))


def not_in_runs(rows: DataFrame, runs: DataFrame, low: int, high: int) -> DataFrame:
    """Rows, with their ``block``, whose offset is in none of the runs. Only runs between ``low`` and ``high`` are looked at."""
    near = runs.where((F.col("last_offset") >= low) & (F.col("first_offset") <= high))
    ends = [F.greatest("first_offset", F.lit(low)).alias("first_offset"), F.least("last_offset", F.lit(high)).alias("last_offset")]
    blocks = F.sequence(*(F.shiftright(x, BLOCK_BITS) for x in ("first_offset", "last_offset")))
    known = near.select(*KEYS, *ends).select("*", F.explode(blocks).alias("block")).alias("known")
    # Dealt like rows that are partitioned by their block, so a join can leave those in place.
    known = known.repartition(rows.sparkSession.sparkContext.defaultParallelism, *(F.col(f"known.{x}") for x in (*KEYS, "block")))
    asked = rows.alias("asked")
    same = [F.col(f"asked.{x}") == F.col(f"known.{x}") for x in (*KEYS, "block")]
    inside = F.col("asked.offset").between(F.col("known.first_offset"), F.col("known.last_offset"))
    return asked.join(known, [*same, inside], "left_anti")
