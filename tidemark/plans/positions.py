"""Start positions for a restart or a seek, checked against the broker's offset listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import offsets
from tidemark.plans.tables import records, table
from tidemark.session import work_dir
from tidemark.streaming.ingest import ArchiveIngest


def start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offset and status for every broker partition, from the archive or the broker."""
    return offsets.start_positions(
        table(spark, tables_dir, "archive_rows"), table(spark, tables_dir, "partition_offsets")
    )


def starting_offsets_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's start map as the JSON a stream source takes as its starting offsets."""
    return offsets.starting_offsets_json(start_positions(spark, tables_dir))


def lost_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets that the broker dropped before they were archived, per partition."""
    return offsets.lost_offsets(table(spark, tables_dir, "archive_rows"), table(spark, tables_dir, "partition_offsets"))


def ingest_lag_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the archive was behind at each listing of the broker's offsets, and how fast it caught up."""
    return offsets.ingest_lag_trend(*(table(spark, tables_dir, x) for x in ("offset_listings", "archive_commits", "archive_rows")))


def seek_positions_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested start offset with a status from the broker's listing."""
    return offsets.check_seek_positions(
        table(spark, tables_dir, "seek_positions"), table(spark, tables_dir, "partition_offsets")
    )


def cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offsets of a first run: with no archive yet, each partition starts at its earliest record.

    Uses the ingest's own recovery on an archive path that does not exist,
    which must give no positions rather than fail.
    """
    missing = work_dir(spark, "archive-not-yet-written")
    starts = ArchiveIngest(spark, missing).recover_starts()
    earliest = records(spark, tables_dir).groupBy("topic", "partition").agg(
        F.min("offset").alias("_first")
    )
    return earliest.join(starts, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("start", "_first").alias("next_offset")
    )


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the archive is behind the broker, per broker partition."""
    return offsets.ingest_lag(
        table(spark, tables_dir, "archive_rows"), table(spark, tables_dir, "partition_offsets")
    )
