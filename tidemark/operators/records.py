"""Per-record transforms of the envelope. All work on batch and streaming input alike."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8
from tidemark.sources.envelope import EARLIEST, LATEST

RECORD_KEY = ["topic", "partition", "offset"]

#: A seek over more topics than this gives its source no conditions; so many would cost more than they save.
PUSHED_TOPICS = 100


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, invalid sequences as U+FFFD; null stays null.

    Topic, partition, offset, timestamp and timestamp type are copied. Nothing
    is trimmed or normalized.
    """
    return records.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )


def project_records(records: DataFrame) -> DataFrame:
    """``offset, value`` with the value decoded, the two fields an archive line holds."""
    return records.select(F.col("offset").cast("bigint"), decode_utf8("value").alias("value"))


def archive_records(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, value``: what the partitioned archive stores per record."""
    return records.select(
        "topic", "partition", F.col("offset").cast("bigint"), decode_utf8("value").alias("value")
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: repeated deliveries share topic, partition and offset."""
    return records.dropDuplicates(RECORD_KEY)


def seek(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after each listed partition's start offset.

    ``positions`` has ``topic, partition, offset``. Unlisted partitions give
    nothing; -2 (earliest) keeps every record of the partition and -1 (latest)
    none, since nothing arrives after the start of a bounded stream. Works on
    streams too, as a stream-static join: a restarted query ignores its
    source's start offsets, so filtering rows is what makes a seek hold.

    Put :func:`from_first_sought` before it to spare a stream's source the rest.
    """
    starts = positions.select(
        "topic", "partition", F.col("offset").alias("_seek")
    ).dropDuplicates(["topic", "partition"])
    keep = (F.col("_seek") == F.lit(EARLIEST)) | (
        (F.col("_seek") != F.lit(LATEST)) & (F.col("offset") >= F.col("_seek"))
    )
    return records.join(starts, ["topic", "partition"], "inner").where(keep).drop("_seek")


def sought_starts(positions: DataFrame, starts: DataFrame) -> DataFrame:
    """``topic, partition, start``: the first offset that both a :func:`seek` and the given ``starts`` let pass.

    Partitions that the seek gives nothing of are left out; those without a given start have the seek's own.
    """
    asked = positions.select("topic", "partition", F.col("offset").alias("_seek")).dropDuplicates(["topic", "partition"])
    first = F.when(F.col("_seek") == F.lit(EARLIEST), F.lit(-(1 << 63))).otherwise(F.col("_seek"))
    both = asked.where(F.col("_seek") != F.lit(LATEST)).join(starts, ["topic", "partition"], "left")
    return both.select("topic", "partition", F.greatest(first, "start").alias("start"))


def from_first_sought(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Leave out topics that a seek doesn't name, and records below the smallest start it asks of their topic.

    These are plain conditions, which Spark hands to the source: Parquet files
    and row groups that lie below all starts are not read. :func:`seek` does the
    exact part. With very many topics every record passes.
    """
    asked = positions.where(F.col("offset") != F.lit(LATEST)).groupBy("topic").agg(F.min("offset").alias("low"))
    lows = asked.where("topic IS NOT NULL").limit(PUSHED_TOPICS + 1).collect()
    if len(lows) > PUSHED_TOPICS:
        return records
    each = [(F.col("topic") == r["topic"]) & (F.col("offset") >= r["low"]) for r in lows]
    return records.where(reduce(Column.__or__, each, F.lit(False)))


def seek_by_time(records: DataFrame, start_time: dt.datetime | str) -> DataFrame:
    """Records from each partition's first offset whose time is at or after ``start_time``.

    Later offsets are kept even when late records carry earlier times.
    Partitions with no record at or after the time give nothing.
    """
    t0 = F.lit(start_time).cast("timestamp")
    starts = (
        records.where(F.col("timestamp") >= t0)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    return (
        records.join(starts, ["topic", "partition"], "inner")
        .where(F.col("offset") >= F.col("_start"))
        .drop("_start")
    )
