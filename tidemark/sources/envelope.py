"""The record envelope and the streaming sources that deliver it.

A record stream is a DataFrame in the schema of Spark's Kafka source:
``key, value, topic, partition, offset, timestamp, timestampType, headers``.
Two sources produce it:

* :func:`kafka_stream` reads a live topic through Spark's Kafka connector. The
  connector jar must be on the classpath; :func:`kafka_options` builds its
  options and can be checked without a broker.
* :func:`file_stream` reads envelope rows from Parquet files, oldest file first,
  a bounded number of bytes per trigger. It stands in for a topic wherever no
  broker is available, and replays a dumped topic.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Schema of one delivered record, as Spark's Kafka source produces it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
                )
            ),
        ),
    ]
)

#: Kafka start positions: -2 is the earliest offset, -1 the latest.
EARLIEST = -2
LATEST = -1

#: Parquet bytes that a micro-batch takes from a folder of files; it also bounds the write task of a hot partition.
BATCH_BYTES = 4 << 30


def file_stream(
    spark: SparkSession,
    path: str,
    *,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    schema: T.StructType = ENVELOPE,
) -> DataFrame:
    """Stream envelope rows from the Parquet files under ``path``.

    The schema is declared, never inferred. Files are taken oldest first by
    modification time (Spark's default), as many as ``max_bytes_per_trigger``
    allows per micro-batch, or ``max_files_per_trigger`` if that is given. So
    writing one file per offset range in offset order replays a topic in order. ``path`` may be a directory or a Hadoop glob; a glob such as
    ``dir/{records.parquet}`` streams a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    else:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    return reader.parquet(path)


def starting_offsets_json(starts: Mapping[str, Mapping[int, int]]) -> str:
    """Render ``{topic: {partition: offset}}`` as Kafka ``startingOffsets`` JSON.

    Partitions are written in ascending numeric order, without spaces.
    """
    doc = {
        topic: {str(p): int(o) for p, o in sorted(parts.items())}
        for topic, parts in sorted(starts.items())
    }
    return json.dumps(doc, separators=(",", ":"), ensure_ascii=False)


def kafka_options(
    bootstrap_servers: str,
    topics: str | list[str],
    *,
    starting_offsets: str | Mapping[str, Mapping[int, int]] = "earliest",
    starting_timestamp_ms: int | None = None,
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Keys and values arrive as bytes and are decoded by the ingest, so no
    deserializer is set. Spark's source never commits offsets to the broker;
    the archive itself is the record of progress. ``starting_offsets`` only
    applies to a new checkpoint, which is why the ingest also filters each batch
    by the positions recovered from the archive. ``starting_timestamp_ms``
    starts every partition at its first offset whose record time is at or
    after that instant (Kafka resolves it per partition); it takes precedence
    over ``starting_offsets``.
    """
    topic_list = [topics] if isinstance(topics, str) else list(topics)
    if isinstance(starting_offsets, Mapping):
        starting_offsets = starting_offsets_json(starting_offsets)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topic_list),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
        opts.pop("startingOffsets")
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id is not None:
        opts["kafka.group.id"] = group_id
    if extra:
        opts.update({k: str(v) for k, v in extra.items()})
    return opts


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream records from Kafka with options from :func:`kafka_options`.

    Needs the ``spark-sql-kafka`` connector on the classpath and a reachable
    broker; the result has the :data:`ENVELOPE` schema.
    """
    return spark.readStream.format("kafka").options(**dict(options)).load()
