"""Jobs that read the delivered records as a stream and keep what the stream produced.

Each runs a Structured Streaming query over everything available, with an
``availableNow`` trigger, into a new folder under the session's checkpoint
directory, and returns that output read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import records as ops
from tidemark.operators.offsets import check_seek_positions
from tidemark.plans.tables import record_stream, table
from tidemark.session import work_dir
from tidemark.sources.archive import read_archive
from tidemark.streaming.ingest import ArchiveIngest
from tidemark.streaming.monitor import run_records_per_window

log = logging.getLogger(__name__)


def _run_to_parquet(spark: SparkSession, stream: DataFrame, label: str) -> DataFrame:
    out = work_dir(spark, label)
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", out + "-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record, streamed with the declared envelope schema and kept unchanged."""
    return _run_to_parquet(spark, record_stream(spark, tables_dir), "stream-source")


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream with key and payload decoded as UTF-8, invalid bytes as U+FFFD."""
    return _run_to_parquet(spark, ops.decode_records(record_stream(spark, tables_dir)), "decoded")


def project_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream reduced to what an archive line holds: offset and decoded payload."""
    return _run_to_parquet(spark, ops.project_records(record_stream(spark, tables_dir)), "projected")


def seek_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream started at requested offsets: listed partitions only, from their offset on."""
    positions = table(spark, tables_dir, "seek_positions")
    sought = ops.seek(ops.from_first_sought(record_stream(spark, tables_dir), positions), positions)
    return _run_to_parquet(
        spark, sought.select("topic", "partition", "offset", "value"), "sought"
    )


def records_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic per minute of record time, late records included, repeats once."""
    out = work_dir(spark, "records-per-minute")
    return run_records_per_window(
        spark, record_stream(spark, tables_dir), out, out + "-checkpoint", window="1 minute"
    )


def ingest_from_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every topic from requested offsets into a new archive; other partitions give nothing."""
    positions = table(spark, tables_dir, "seek_positions")
    checked = check_seek_positions(positions, table(spark, tables_dir, "partition_offsets"))
    for row in checked.where("status NOT IN ('earliest', 'latest', 'ok')").toLocalIterator():
        log.warning("%s partition %s: the requested start %s is %s", *row)
    archive = work_dir(spark, "archive")
    # A broker source gets these starts as its option; rows are filtered too, as a checkpoint overrides the option.
    job = ArchiveIngest(spark, archive, seek_positions=positions)
    job.run_available_now(record_stream(spark, tables_dir))
    return read_archive(spark, archive)


def ingest_first_run(spark: SparkSession, tables_dir: str, *, topic: str = "hotel-searches") -> DataFrame:
    """First run of the ingest: the archive does not exist yet, so every record is archived."""
    archive = work_dir(spark, "archive")
    stream = record_stream(spark, tables_dir).where(F.col("topic") == topic)
    cores = spark.sparkContext.defaultParallelism
    job = ArchiveIngest(spark, archive, state_partitions=cores, topics=[topic])
    job.run_available_now(stream)
    return read_archive(spark, archive)
