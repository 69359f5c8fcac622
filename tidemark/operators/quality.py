"""What an ingest must carry: bad bytes, unsafe payloads, repeats, gaps, late data, hot keys.

All take envelope records (``key, value`` as bytes). A record is identified by
``topic, partition, offset``; repeated deliveries of it are identical.
Groupings that could concentrate on one hot key or partition either include
the offset in their key or are partial aggregates, which Spark combines on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import byte_length, decode_utf8, has_blank_edge, has_line_break, is_valid_utf8
from tidemark.operators.ordered import with_next, with_prior_max
from tidemark.operators.records import RECORD_KEY, distinct_records

KEYS = ["topic", "partition"]


def undecodable_records(records: DataFrame) -> DataFrame:
    """Records whose key or value bytes are not valid UTF-8: ``bad_field`` key, value or both.

    Reported, not dropped: the ingest still archives them with U+FFFD.
    """
    bad_key = F.col("key").isNotNull() & ~is_valid_utf8("key")
    bad_value = F.col("value").isNotNull() & ~is_valid_utf8("value")
    field = (
        F.when(bad_key & bad_value, "both").when(bad_key, "key").when(bad_value, "value")
    )
    return (
        records.select(*RECORD_KEY, field.alias("bad_field"))
        .where(F.col("bad_field").isNotNull())
        .dropDuplicates(RECORD_KEY)
    )


def legacy_unsafe_records(records: DataFrame) -> DataFrame:
    """Records whose decoded payload a default-option flat CSV archive would alter.

    ``line_break`` (read back as several lines), ``padded`` (first or last
    character at or below U+0020, trimmed on write), ``empty`` (read back as
    null), by the first rule that holds. Null payloads are safe.
    """
    v = decode_utf8("value")
    reason = (
        F.when(has_line_break(v), "line_break")
        .when(has_blank_edge(v), "padded")
        .when(v == F.lit(""), "empty")
    )
    return (
        records.select(*RECORD_KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(RECORD_KEY)
    )


def record_quality_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, records, and per-record counts of nulls, empties,
    invalid UTF-8, line breaks and null keys, with the largest payload in bytes."""
    # Payloads are measured where they are read, so only these small columns are shuffled.
    v = F.col("value")
    flags = {
        "null_values": v.isNull(),
        "empty_values": byte_length(v) == 0,
        "invalid_values": v.isNotNull() & ~is_valid_utf8(v),
        "multiline_values": has_line_break(v),
        "null_keys": F.col("key").isNull(),
    }
    measured = records.select(
        *RECORD_KEY,
        F.coalesce(byte_length(v), F.lit(0)).cast("bigint").alias("max_value_bytes"),
        *(F.coalesce(flag, F.lit(False)).cast("bigint").alias(name) for name, flag in flags.items()),
    )
    columns = [*flags, "max_value_bytes"]
    per_record = measured.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"), *(F.max(name).alias(name) for name in columns)
    )
    return per_record.groupBy(*KEYS).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        *(F.sum(name).alias(name) for name in flags),
        F.max("max_value_bytes").alias("max_value_bytes"),
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of deliveries.

    Producer retries (same key and payload at two offsets) are separate
    records and are not reported.
    """
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def source_offset_gaps(records: DataFrame) -> DataFrame:
    """Gaps between neighbouring offsets of each source partition.

    ``after_offset``, ``next_offset`` and ``missing = next - after - 1`` for
    every pair more than one apart: compaction or transaction markers, which
    reconciliation must not mistake for lost records.
    """
    offsets = records.select(*RECORD_KEY).distinct()
    return (
        with_next(offsets, out="next_offset")
        .where((F.col("next_offset") - F.col("offset")) > 1)
        .select(
            *KEYS,
            F.col("offset").alias("after_offset"),
            "next_offset",
            (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
        )
    )


def late_records(records: DataFrame, allowed_lateness: str = "10 minutes") -> DataFrame:
    """Records older than the allowed lateness behind the latest time seen earlier in their log.

    ``lateness_us`` is how far the record's time lies behind the greatest
    time among records of its partition with smaller offsets. A partition's
    first record is never late.
    """
    times = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    prior = with_prior_max(times, "timestamp", out="_prior")
    limit = F.col("_prior") - F.expr(f"INTERVAL {allowed_lateness}")
    return prior.where(F.col("_prior").isNotNull() & (F.col("timestamp") < limit)).select(
        *RECORD_KEY,
        "timestamp",
        (F.unix_micros("_prior") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


def key_skew_top(records: DataFrame, top: int = 5) -> DataFrame:
    """The busiest non-null keys per topic: ``rank`` 1..top by records, ties by key bytes.

    Per-key counts are partial aggregates, so a hot key costs one row per
    map task; the rank filter becomes a group limit that each task applies
    before the shuffle.
    """
    per_key = (
        distinct_records(records.select(*RECORD_KEY, "key"))
        .where(F.col("key").isNotNull())
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )
    order = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    return (
        per_key.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("topic", F.col("rank").cast("int"), "key", "records")
    )


def distinct_keys_approx(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per topic (HyperLogLog++, ``relative_sd`` error).

    Repeated deliveries and null keys add nothing; one pass, fixed memory.
    """
    return records.groupBy("topic").agg(
        F.approx_count_distinct("key", relative_sd).cast("double").alias("approx_keys")
    )


def value_length_quantiles_approx(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of payload bytes per topic, one length per record.

    Values are actual lengths from the data, ranked within ``1/accuracy``.
    """
    lengths = (
        records.where(F.col("value").isNotNull())
        .groupBy(*RECORD_KEY)
        .agg(F.max(byte_length("value")).alias("_len"))
    )
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("topic").agg(q.alias("_q")).select(
        "topic",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def latest_value_per_key(records: DataFrame, topic: str) -> DataFrame:
    """Compacted view of a keyed topic: per partition and key, the payload at its highest offset.

    Keys whose last record is a tombstone (null payload) are dropped; null
    keys are ignored. ``max`` over ``(offset, value)`` is a partial aggregate,
    so a hot key does not gather in one task.
    """
    last = (
        records.where((F.col("topic") == topic) & F.col("key").isNotNull())
        .groupBy("partition", "key")
        .agg(F.max(F.struct("offset", "value")).alias("_last"))
    )
    return last.where(F.col("_last.value").isNotNull()).select(
        "partition",
        "key",
        F.col("_last.offset").alias("offset"),
        decode_utf8("_last.value").alias("value"),
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Per topic: partitions, records, and the busiest partition with its share of the records.

    The busiest partition is written by one task per micro-batch, so its share
    times the per-trigger limit bounds the largest write task. Ties go to the
    lowest partition number.
    """
    per_partition = records.groupBy("topic", "partition").agg(
        F.count_distinct("offset").cast("bigint").alias("_n")
    )
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("partitions"),
        F.sum("_n").cast("bigint").alias("records"),
        F.max(F.struct("_n", (-F.col("partition")).alias("_neg"))).alias("_top"),
    ).select(
        "topic",
        "partitions",
        "records",
        (-F.col("_top._neg")).cast("int").alias("busiest_partition"),
        F.col("_top._n").alias("busiest_records"),
        (F.col("_top._n") / F.col("records")).alias("busiest_share"),
    )
