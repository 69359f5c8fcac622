"""Load the input tables of a dataset folder: one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.envelope import file_stream


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered records, ``topic_records``, as a batch table."""
    return table(spark, tables_dir, "topic_records")


def record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered records as a stream with the envelope schema.

    The glob names exactly the ``topic_records`` table, which may be one
    Parquet file or a folder of them.
    """
    return file_stream(spark, f"{tables_dir.rstrip('/')}/{{topic_records.parquet}}")
