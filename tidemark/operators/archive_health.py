"""Archive maintenance: find repeats, holes, cut files and expired-only copies; compact; merge.

The inspection functions take archive rows with ``topic, partition, offset,
value, file_name`` (see :func:`with_file_name` for an archive read from disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_prior_max
from tidemark.operators.records import RECORD_KEY
from tidemark.sources.archive import (
    LEGACY,
    PARTITIONED,
    ArchiveFormat,
    ArchiveLayoutError,
    append_spread,
    layout_of,
    read_archive,
    write_archive,
)

KEYS = ["topic", "partition"]


def with_file_name(archive: DataFrame, root: str) -> DataFrame:
    """Add ``file_name``: each row's file path relative to the archive root."""
    prefix = root.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    rel = F.substring_index(path, prefix, -1)
    return archive.withColumn("file_name", rel)


def archive_duplicates(archive: DataFrame) -> DataFrame:
    """Offsets archived more than once: copies, files holding them, distinct values.

    Null counts as one value, apart from empty text.
    """
    # Values are told apart by their SHA-256, so no payload is shuffled.
    values = archive.select(*RECORD_KEY, "file_name", F.unhex(F.sha2("value", 256)).alias("value"))
    return (
        values.groupBy(*RECORD_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"),
        )
        .where(F.col("copies") >= 2)
    )


def archive_file_stats(archive: DataFrame) -> DataFrame:
    """Per file: its topic partition, rows and offset range."""
    return archive.groupBy("file_name").agg(
        F.min("topic").alias("topic"),
        F.min("partition").alias("partition"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def archive_partition_summary(archive: DataFrame) -> DataFrame:
    """Per archived partition: rows, distinct offsets, range, repeated rows, files.

    Offsets are first counted per ``(topic, partition, offset)``, which spreads
    a hot partition over many tasks; the second step only adds partial counts.
    """
    per_offset = archive.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_offset.groupBy(*KEYS).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    files = (
        archive.select(*KEYS, "file_name")
        .distinct()
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("files"))
    )
    return offsets.join(files, KEYS, "inner").select(
        *KEYS,
        "rows",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        "files",
    )


def archive_gaps(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Holes: runs of source offsets inside each archived range that the archive lacks.

    Only offsets the source holds can be missing, so compaction gaps and
    transaction markers never count. A run is a maximal set of missing offsets
    with no archived source offset between them; it is keyed by the greatest
    archived source offset below it, found with a blocked ordered scan.
    """
    ranges = archive.groupBy(*KEYS).agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    archived = archive.select(*RECORD_KEY).distinct().withColumn("_present", F.lit(True))
    source = (
        records.select(*RECORD_KEY)
        .distinct()
        .join(ranges, KEYS, "inner")
        .where(F.col("offset").between(F.col("_lo"), F.col("_hi")))
        .select(*RECORD_KEY)
    )
    flagged = source.join(archived, RECORD_KEY, "left").withColumn(
        "_mark", F.when(F.col("_present"), F.col("offset"))
    )
    runs = with_prior_max(flagged, "_mark", out="_run")
    return (
        runs.where(F.col("_present").isNull())
        .groupBy(*KEYS, "_run")
        .agg(
            F.min("offset").alias("first_missing"),
            F.max("offset").alias("last_missing"),
            F.count(F.lit(1)).cast("bigint").alias("n_missing"),
        )
        .drop("_run")
    )


def archive_only_records(archive: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """Archived records below the broker's earliest offset: the archive holds the only copy.

    One row per offset; where copies disagree, the smallest value. Partitions
    the broker does not list are ignored.
    """
    earliest = partition_offsets.select(*KEYS, "earliest_offset").dropDuplicates(KEYS)
    return (
        archive.join(earliest, KEYS, "inner")
        .where(F.col("offset") < F.col("earliest_offset"))
        .groupBy(*RECORD_KEY)
        .agg(F.min("value").alias("value"))
    )


def compact_archive(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    *,
    rows_per_file: int = 1_000_000,
    fmt: ArchiveFormat = PARTITIONED,
) -> DataFrame:
    """Rewrite an archive with one row per offset into few large files.

    The new archive goes to ``target_path``, which must not hold an archive
    yet; the old one stays readable until the caller switches over. Holes stay
    holes and one copy of a repeated offset is kept (the smallest value where
    copies disagree), so resuming gives the
    same offsets before and after, and compacting twice equals compacting
    once. Rows are range-partitioned on their key and files are capped at
    ``rows_per_file``, so a hot partition becomes several bounded files of
    consecutive offsets rather than one. Must not run while an ingest
    writes to the same partitions. Returns the new archive.
    """
    if layout_of(spark, target_path) is not None:
        raise ArchiveLayoutError(f"{target_path} already holds an archive")
    keys = RECORD_KEY if fmt.partitioned else ["offset"]
    rows = read_archive(spark, source_path, fmt).groupBy(*keys).agg(F.min("value").alias("value"))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_archive(ordered, target_path, fmt, max_records_per_file=rows_per_file)
    return read_archive(spark, target_path, fmt)


def merge_into_archive(
    spark: SparkSession,
    batch: DataFrame,
    archive_path: str,
    *,
    topics: list[str] | None = None,
) -> int:
    """Append only the batch's offsets that the archive lacks; return the rows written.

    ``batch`` has ``topic, partition, offset, value``. Offsets already
    archived are skipped, repeated deliveries are written once, and holes get
    filled. Existing files never change, so merging the same batch again
    writes nothing, and a merge stopped half way is completed by running it
    again. New rows are written by ranges of offsets, so a hot partition is
    split over many tasks. ``topics`` limits the archive scan to those topic
    folders.
    """
    if layout_of(spark, archive_path) is None:
        existing = None
    else:
        existing = read_archive(spark, archive_path).select(*RECORD_KEY)
        if topics is not None:
            existing = existing.where(F.col("topic").isin(list(topics)))
    fresh = batch.select("topic", "partition", "offset", "value").dropDuplicates(RECORD_KEY)
    if existing is not None:
        fresh = fresh.join(existing.distinct(), RECORD_KEY, "left_anti")
    return append_spread(fresh, archive_path)


def migrate_flat_archive(
    spark: SparkSession,
    flat_path: str,
    archive_path: str,
    topic: str,
    partition: int = 0,
    *,
    flat_fmt: ArchiveFormat = LEGACY,
) -> int:
    """Copy a flat archive of one partition into ``topic=T/partition=P`` of a partitioned archive.

    Records are read whole, quoted line breaks included, and keep exactly
    what the flat format held: a default-option archive has already lost
    leading and trailing blanks and the difference between empty text and
    null. Repeats are kept; the flat archive is left unchanged. Refuses a
    target partition that already holds rows. Returns the rows written.
    """
    if layout_of(spark, archive_path) is not None:
        target = read_archive(spark, archive_path).where(
            (F.col("topic") == topic) & (F.col("partition") == partition)
        )
        if not target.isEmpty():
            raise ArchiveLayoutError(
                f"{archive_path}: topic {topic!r} partition {partition} already holds rows"
            )
    rows = read_archive(spark, flat_path, flat_fmt).select(
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        "offset",
        "value",
    )
    return append_spread(rows, archive_path)


def compaction_plan(archive: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Per archived partition: files now, rows, distinct offsets, and files after compaction.

    Compaction keeps one row per offset in files of at most ``rows_per_file``
    rows, so ``files_after = ceil(distinct_offsets / rows_per_file)``.
    """
    summary = archive_partition_summary(archive)
    return summary.select(
        *KEYS,
        "files",
        "rows",
        "distinct_offsets",
        F.ceil(F.col("distinct_offsets") / F.lit(rows_per_file)).cast("bigint").alias("files_after"),
    )
