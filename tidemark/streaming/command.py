"""The ingest as a program: ``spark-submit command.py ARCHIVE TOPIC INTERVAL``.

Appends a topic to an archive, with a batch every INTERVAL milliseconds, until
the program is stopped (SIGTERM or Ctrl-C), and says after each batch how many
records it saved. Started again it goes on from its checkpoint, which lies beside the archive. The first
start takes up where the archive ends: given the number of partitions, the broker
is asked for nothing that is archived already.
"""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.envelope import file_stream, kafka_options, kafka_stream
from tidemark.streaming.ingest import ArchiveIngest


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Ends the program with a message if an argument is missing or the interval is no number."""
    parser = argparse.ArgumentParser(description="Append a topic to a CSV archive until stopped.")
    parser.add_argument("archive", help="path of the archive")
    parser.add_argument("topic", help="topic to read")
    parser.add_argument("interval", type=int, help="milliseconds from one batch to the next")
    parser.add_argument("--servers", default="localhost:9092", help="broker addresses (default: %(default)s)")
    parser.add_argument("--files", help="read records from Parquet files at this path instead of a broker")
    parser.add_argument("--partitions", type=int, help="partitions of the topic at the broker; without it the first start reads the topic from its beginning")
    parser.add_argument("--checkpoint", help="folder of the stream's checkpoint (default: one for the topic beside the archive)")
    parser.add_argument("--max-records", type=int, default=1_000_000, help="records per batch from a broker (default: %(default)s)")
    return parser.parse_args(argv)


def start_ingest(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the ingest that the arguments describe."""
    job = ArchiveIngest(spark, args.archive, topics=[args.topic])
    checkpoint = args.checkpoint or f"{args.archive.rstrip('/')}/_log/checkpoints/{quote(args.topic, safe='')}"
    if args.files:
        records = file_stream(spark, args.files)
    else:
        records = kafka_stream(spark, broker_options(job, args))
    return job.start(records, checkpoint_path=checkpoint, interval_ms=args.interval)


def broker_options(job: ArchiveIngest, args: argparse.Namespace) -> dict[str, str]:
    """Reader options of the broker's topic, with the archive's positions as start offsets."""
    partitions = list(range(args.partitions)) if args.partitions else None
    starts = job.kafka_starting_offsets(args.topic, partitions)
    return kafka_options(args.servers, args.topic, starting_offsets=starts, max_offsets_per_trigger=args.max_records)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    stopped = threading.Event()
    for name in (signal.SIGTERM, signal.SIGINT):
        signal.signal(name, lambda *_: stopped.set())
    spark = SparkSession.builder.appName(f"archive {args.topic}").getOrCreate()
    query = start_ingest(spark, args)
    while query.isActive and not stopped.wait(1):
        pass
    if not stopped.is_set():
        query.awaitTermination()  # raises what ended the query
    query.stop()
    spark.stop()


if __name__ == "__main__":
    main()
