"""Positions: where each topic partition resumes, and whether a requested start is valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.envelope import EARLIEST, LATEST

KEYS = ["topic", "partition"]


def resume_offsets(archive: DataFrame) -> DataFrame:
    """``topic, partition, next_offset``: the largest archived offset + 1 per partition.

    Reads only the offset column and the directory values. Repeats, holes
    and expired offsets do not move it; each partition stands alone.
    """
    return archive.groupBy(*KEYS).agg((F.max("offset") + F.lit(1)).alias("next_offset"))


def resume_offsets_by_count(archive: DataFrame) -> DataFrame:
    """``topic, partition, next_offset`` with next_offset = the partition's archived rows.

    The count equals the next offset only for an archive that starts at
    offset 0 with no gaps or repeats; kept for archives that were resumed
    this way.
    """
    return archive.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("next_offset"))


def resume_flat_by_count(lines: DataFrame, topic: str, partition: int = 0) -> DataFrame:
    """One row ``topic, partition, next_offset`` for a flat archive, by its number of text lines.

    ``lines`` comes from ``scan_raw_lines``, so a value with line breaks counts
    several times, as older jobs counted it. Topic and partition only label the
    result: every line is counted, whatever partition it came from.
    """
    return lines.agg(F.count(F.lit(1)).alias("next_offset")).select(
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        "next_offset",
    )


def start_positions(archive: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """A start offset and status for every partition the broker lists.

    With ``r`` = largest archived offset + 1: no archive rows gives the
    broker's earliest offset (``new``); ``r`` below the earliest gives the
    earliest (``expired``: records in between are gone); ``r`` past the end
    gives ``r`` (``ahead``); otherwise ``r`` (``resume``). Archive rows of
    partitions the broker does not list are ignored.
    """
    r = resume_offsets(archive)
    listing = partition_offsets.dropDuplicates(KEYS)
    joined = listing.join(r, KEYS, "left")
    status = (
        F.when(F.col("next_offset").isNull(), "new")
        .when(F.col("next_offset") < F.col("earliest_offset"), "expired")
        .when(F.col("next_offset") > F.col("latest_offset"), "ahead")
        .otherwise("resume")
    )
    start = F.when(
        F.col("next_offset").isNull() | (F.col("next_offset") < F.col("earliest_offset")),
        F.col("earliest_offset"),
    ).otherwise(F.col("next_offset"))
    return joined.select(
        "topic", "partition", start.cast("bigint").alias("start_offset"), status.alias("status")
    )


def starting_offsets_json(starts: DataFrame, offset_col: str = "start_offset") -> DataFrame:
    """``topic, starting_offsets``: one JSON start map per topic, as Kafka's source takes it.

    Shape ``{"t":{"0":23,"1":5}}``: partitions in ascending numeric order,
    no spaces, the topic name escaped as JSON requires.
    """
    per_topic = starts.groupBy("topic").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("partition"), F.col(offset_col).cast("bigint")))
        ).alias("_parts")
    )
    return per_topic.select(
        "topic",
        F.to_json(F.create_map(F.col("topic"), F.map_from_entries("_parts"))).alias(
            "starting_offsets"
        ),
    )


def check_seek_positions(positions: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """Every requested start with a status, by the first rule that applies.

    ``earliest`` (-2), ``latest`` (-1), ``invalid`` (other negatives),
    ``unknown`` (the broker lists no such topic partition), ``expired``
    (below the earliest offset), ``beyond_end`` (past the latest offset),
    else ``ok``; an offset equal to the latest is ``ok``: nothing to read yet.
    """
    listing = partition_offsets.select("topic", "partition", "earliest_offset", "latest_offset")
    listing = listing.dropDuplicates(KEYS)
    o = F.col("offset")
    status = (
        F.when(o == F.lit(EARLIEST), "earliest")
        .when(o == F.lit(LATEST), "latest")
        .when(o < 0, "invalid")
        .when(F.col("earliest_offset").isNull(), "unknown")
        .when(o < F.col("earliest_offset"), "expired")
        .when(o > F.col("latest_offset"), "beyond_end")
        .otherwise("ok")
    )
    return positions.join(listing, KEYS, "left").select(
        "topic", "partition", "offset", status.alias("status")
    )


def sought_positions(positions: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """``topic, partition, start_offset, status``: where a source starts each partition of the broker for a seek.

    A source needs a start for every partition. One that isn't asked for starts
    at the latest offset (``not asked``), and so does an ``invalid`` request.
    Requests outside what the broker holds move to its first or last record;
    ``status`` (see ``check_seek_positions``) reports them. Requests for
    partitions that the broker doesn't list can't be part of a start map.
    """
    asked = check_seek_positions(positions, partition_offsets).withColumnRenamed("offset", "_asked")
    listing = partition_offsets.select("topic", "partition", "earliest_offset", "latest_offset").dropDuplicates(KEYS)
    start = (
        F.when(F.col("status").isin("earliest", "ok"), F.col("_asked"))
        .when(F.col("status") == "expired", F.col("earliest_offset"))
        .when(F.col("status") == "beyond_end", F.col("latest_offset"))
        .otherwise(F.lit(LATEST))
    )
    return listing.join(asked.dropDuplicates(KEYS), KEYS, "left").select(
        *KEYS, start.cast("bigint").alias("start_offset"), F.coalesce("status", F.lit("not asked")).alias("status")
    )


def lost_offsets(archive: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """``topic, partition, lost_from, lost_to``: offsets that the broker dropped before they were archived, ends included."""
    listing = partition_offsets.select("topic", "partition", "earliest_offset").dropDuplicates(KEYS)
    return (
        resume_offsets(archive)
        .join(listing, KEYS)
        .where(F.col("next_offset") < F.col("earliest_offset"))
        .select(*KEYS, F.col("next_offset").alias("lost_from"), (F.col("earliest_offset") - 1).alias("lost_to"))
    )


def ingest_lag_trend(listings: DataFrame, commits: DataFrame, archive: DataFrame) -> DataFrame:
    """How far the archive was behind at each listing of the broker's offsets, and how fast it caught up.

    An archive file counts from its commit on. ``archived_to`` is the next
    offset that the committed files of the partition gave at that time, and
    ``behind`` the records the broker still held beyond it.
    ``caught_up_per_hour`` compares with the partition's listing before.
    """
    keys = ["topic", F.col("partition").cast("bigint").alias("partition")]
    files = archive.groupBy(*keys, "file_name").agg((F.max("offset") + 1).alias("next"))
    none = F.lit(None).cast("bigint")
    written = files.join(commits.select("file_name", "committed_at"), "file_name").select(
        *KEYS, F.col("committed_at").alias("at"), "next", none.alias("earliest"), none.alias("latest")
    )
    listed = listings.select(*keys, F.col("listed_at").alias("at"), none.alias("next"), F.col("earliest_offset").alias("earliest"), F.col("latest_offset").alias("latest"))
    so_far = Window.partitionBy(*KEYS).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = written.unionByName(listed).withColumn("archived_to", F.max("next").over(so_far)).where("latest IS NOT NULL")
    behind = F.greatest(F.col("latest") - F.greatest("archived_to", "earliest"), F.lit(0))  # greatest skips nulls
    order = Window.partitionBy(*KEYS).orderBy("at")
    hours = (F.unix_micros("at") - F.unix_micros(F.lag("at").over(order))) / F.lit(3_600_000_000.0)
    return known.withColumn("behind", behind).select(
        *KEYS, F.col("at").alias("listed_at"), "archived_to", "behind",
        ((F.lag("behind").over(order) - F.col("behind")) / hours).alias("caught_up_per_hour"),
    )


def ingest_lag(archive: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """Per broker partition: where a restart would start, the broker's end, and the lag between.

    ``lag = latest_offset - start_offset`` (never below 0) counts the offsets
    not yet archived; control markers at the end of a log count too.
    """
    starts = start_positions(archive, partition_offsets)
    listing = partition_offsets.select("topic", "partition", "latest_offset").dropDuplicates(KEYS)
    return starts.join(listing, KEYS, "inner").select(
        "topic",
        "partition",
        "start_offset",
        "latest_offset",
        F.greatest(F.col("latest_offset") - F.col("start_offset"), F.lit(0)).alias("lag"),
    )
