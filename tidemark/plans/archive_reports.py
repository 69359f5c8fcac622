"""Reports on an archive given as rows (``archive_rows``: topic, partition, offset, value, file_name)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import archive_health, reconcile, repair
from tidemark.operators.messages import split_messages
from tidemark.plans.tables import records, table
from tidemark.session import work_dir
from tidemark.sources.archive import read_archive

log = logging.getLogger(__name__)


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "archive_rows")


def archive_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets archived more than once, as replayed batches leave them."""
    return archive_health.archive_duplicates(_archive(spark, tables_dir))


def archive_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and offset range per archive file, to plan compaction and spot cut files."""
    return archive_health.archive_file_stats(_archive(spark, tables_dir))


def archive_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of each archived partition: rows, distinct offsets, range, repeats, files."""
    return archive_health.archive_partition_summary(_archive(spark, tables_dir))


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of source records inside each archived range that the archive lacks."""
    return archive_health.archive_gaps(_archive(spark, tables_dir), records(spark, tables_dir))


def archive_only_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived records below the broker's earliest offset: the archive is the only copy."""
    return archive_health.archive_only_records(
        _archive(spark, tables_dir), table(spark, tables_dir, "partition_offsets")
    )


def reconcile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing from the archive or unexpected in it, compared with the source."""
    archive = _archive(spark, tables_dir).drop("file_name")
    return reconcile.reconcile_archive(archive, records(spark, tables_dir))


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived partition: expected, archived, missing and unexpected rows."""
    archive = _archive(spark, tables_dir).drop("file_name")
    return reconcile.reconcile_summary(archive, records(spark, tables_dir))


def archive_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive repaired from its source, as a new version; logs what changed in each partition."""
    archive, source = _archive(spark, tables_dir), records(spark, tables_dir)
    for row in repair.repair_report(archive, source).where("filled + removed + corrected > 0").toLocalIterator():
        log.info("%s partition %s: %s rows filled, %s removed, %s corrected", *row)
    versions = work_dir(spark, "archive-versions")
    repair.repair_archive(archive, source, versions)
    return read_archive(spark, repair.latest_version(spark, versions))


def archive_to_table(spark: SparkSession, tables_dir: str, topic: str = "hotel-bookings") -> DataFrame:
    """The archived messages of one topic split into fields; malformed ones go to a quarantine table with the reason."""
    path = work_dir(spark, "messages")
    split = split_messages(_archive(spark, tables_dir).where(F.col("topic") == topic))
    split.withColumn("malformed", F.col("reason").isNotNull()).write.partitionBy("malformed").parquet(path)
    return spark.read.schema(split.schema.add("malformed", "boolean")).parquet(path).where("NOT malformed").select("partition", "offset", "fields")


def archive_compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per archived partition now and after compaction into files of a million rows."""
    return archive_health.compaction_plan(_archive(spark, tables_dir))
