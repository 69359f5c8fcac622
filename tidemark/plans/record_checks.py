"""Checks and statistics of the delivered records, run over the whole log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality
from tidemark.operators.records import seek_by_time as seek_records_by_time
from tidemark.plans.tables import records

#: Start time of the time-based seek report, UTC.
SEEK_TIME = dt.datetime(2026, 5, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def undecodable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key or payload is not valid UTF-8 and will be archived with U+FFFD."""
    return quality.undecodable_records(records(spark, tables_dir))


def legacy_unsafe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a default-option flat CSV archive would not read back unchanged."""
    return quality.legacy_unsafe_records(records(spark, tables_dir))


def record_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: what the ingestion must carry."""
    return quality.record_quality_summary(records(spark, tables_dir))


def source_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset gaps inside each source partition (compaction, transaction markers)."""
    return quality.source_offset_gaps(records(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the source delivered more than once."""
    return quality.redelivered_records(records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str, *, allowed_lateness: str = "10 minutes") -> DataFrame:
    """Records more than the allowed lateness behind earlier records of their partition."""
    return quality.late_records(records(spark, tables_dir), allowed_lateness)


def key_skew_top(spark: SparkSession, tables_dir: str, *, top: int = 5) -> DataFrame:
    """The busiest message keys per topic."""
    return quality.key_skew_top(records(spark, tables_dir), top)


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the busiest partition and its share of the records."""
    return quality.partition_skew(records(spark, tables_dir))


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct message keys per topic."""
    return quality.distinct_keys_approx(records(spark, tables_dir))


def value_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload size distribution per topic."""
    return quality.value_length_quantiles_approx(records(spark, tables_dir))


def latest_value_per_key(spark: SparkSession, tables_dir: str, *, topic: str = "rate-updates") -> DataFrame:
    """Compacted view of a keyed topic: the last payload per partition and key."""
    return quality.latest_value_per_key(records(spark, tables_dir), topic)


def seek_by_time(spark: SparkSession, tables_dir: str, *, start_time: dt.datetime = SEEK_TIME) -> DataFrame:
    """Records from each partition's first offset at or after a point in time."""
    recs = records(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    return seek_records_by_time(recs, start_time)
