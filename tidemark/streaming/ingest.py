"""The resumable ingest: a record stream appended to the CSV archive, resumed from the archive.

With a new checkpoint the job asks the archive where each topic partition
stopped (largest archived offset + 1) and takes nothing below that. It saves
these starts beside the checkpoint, and a restart on that checkpoint uses them
again, so records that arrive out of offset order are still taken after it.
Recovery from the archive alone needs a source in offset order: what a
partition lacked below its largest archived offset is not read again then.

No record is archived twice, however late its copy comes. The job knows the
largest archived offset of each partition. Records above it are new. Only those
at or below it, which are repeats, late records or a batch replayed after a
crash, are looked up in an index of archived offsets that lies beside the
archive (:mod:`~tidemark.streaming.archive_log`). The archive itself is not read again.

Per micro-batch (``foreachBatch``):

1. drop records below their partition's start and, optionally, records outside
   requested seek positions; of copies in the batch keep one;
2. drop records at or below the largest archived offset that the archive holds;
3. append the rest as CSV files, a busy partition by several tasks, counting the rows with an
   observation on the write; if nothing is left, no file is written;
4. commit the batch by adding its offsets to the index.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.offset_runs import block_runs, with_block
from tidemark.operators.records import RECORD_KEY, decode_records, from_first_sought, seek, sought_starts
from tidemark.session import work_dir
from tidemark.sources import files
from tidemark.sources.archive import (
    LEGACY,
    PARTITIONED,
    ArchiveFormat,
    check_layout,
    layout_of,
    prepare_batch,
    read_archive,
    scan_raw_lines,
    write_archive,
)
from tidemark.sources.envelope import EARLIEST, starting_offsets_json
from tidemark.streaming.archive_log import LEASE_SECONDS, ArchiveLog

log = logging.getLogger(__name__)

KEYS = ["topic", "partition"]

#: Largest start table (one row per topic partition) joined by broadcast, about 25 MB.
BROADCAST_START_ROWS = 500_000

#: Records of one partition that a write task takes at least, so that small batches leave few files.
ROWS_PER_TASK = 20_000


@dataclass
class BatchReport:
    """What one micro-batch did: its id and the archive rows it appended (0: nothing written)."""

    batch_id: int
    rows: int


@dataclass
class ArchiveIngest:
    """Append a record stream to a CSV archive, resuming each partition from the archive.

    ``fmt=PARTITIONED`` (default) stores ``topic=T/partition=P/`` folders and
    resumes every partition at its largest archived offset + 1; a partition
    without archive rows starts at its first record.

    ``fmt=LEGACY`` writes the flat default-option archive of older jobs. It
    reads a single ``partition`` and resumes it at the archive's number of text lines
    (``resume="count"``, the old behaviour) or its largest offset + 1
    (``resume="max"``). It refuses to write into a partitioned archive and
    vice versa.

    ``seek_positions`` (``topic, partition, offset``; -2 earliest, -1
    latest) additionally limits the run to listed partitions from their
    offsets on.

    ``topics`` names the topics the stream carries: recovery then reads only
    their folders of the archive, and records of other topics are dropped. While a run writes to a partitioned
    archive, another one on the same topics ends with :class:`~tidemark.streaming.archive_log.ArchiveBusy`;
    after a crash the next run can start once ``lease_seconds`` have passed.

    In the flat format, which doesn't say where a row came from, repeats are
    removed if they arrive within ``redelivery_horizon``. ``state_partitions``
    sets how many state stores keep the recent keys for that. Spark fixes it when a checkpoint is first
    used, from ``spark.sql.shuffle.partitions``; when given, that setting is
    changed only while the query starts and then restored. The query also
    runs no micro-batches without input: expired keys are dropped on the next
    batch that has data.
    """

    spark: SparkSession
    archive_path: str
    fmt: ArchiveFormat = PARTITIONED
    resume: str = "max"
    partition: int = 0
    seek_positions: DataFrame | None = None
    redelivery_horizon: str = "10 minutes"
    state_partitions: int | None = None
    topics: list[str] | None = None
    lease_seconds: float = LEASE_SECONDS
    batches: list[BatchReport] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.resume not in ("max", "count"):
            raise ValueError("resume must be 'max' or 'count'")
        if self.fmt.partitioned and self.resume != "max":
            raise ValueError("a partitioned archive resumes by largest offset")
        self._starts: DataFrame | None = None
        self._broadcast_starts = False
        self._log: ArchiveLog | None = None
        self._flat_start: int = 0
        self._side_by_side = False

    # -- positions ---------------------------------------------------------

    def recover_starts(self) -> DataFrame:
        """``topic, partition, start``: the next offset of every archived partition.

        A missing or empty archive is a first run and gives no rows, so every
        partition starts at its first record. Any other read error is raised:
        an unreadable archive must not look like a first run.
        """
        return ArchiveLog(self.spark, self.archive_path, self.topics).starts().checkpoint(eager=True)

    def _load_starts(self, checkpoint_path: str) -> None:
        """The starts saved with the checkpoint, or for a new one those of the archive."""
        now, saved = self._log.recover(), f"{checkpoint_path}/archive-starts"
        while not files.exists(self.spark, f"{saved}/_SUCCESS"):
            if files.exists(self.spark, saved):  # an earlier start ended while saving
                saved += "-again"
            else:
                now.coalesce(1).write.parquet(saved)
        starts = self.spark.read.schema("topic STRING, partition INT, start BIGINT").parquet(saved)
        if self.seek_positions is not None:
            starts = sought_starts(self.seek_positions, starts)
        count = starts.count()
        self._broadcast_starts = count <= BROADCAST_START_ROWS
        if self._broadcast_starts:  # kept at hand, so that no batch reads or works them out again
            starts = self.spark.createDataFrame(starts.toArrow())
        self._starts = starts if count or self.seek_positions is not None else None

    def recover_flat_start(self) -> int:
        """Next offset of the single partition of a flat archive (0 on a first run)."""
        if layout_of(self.spark, self.archive_path) is None:
            return 0
        if self.resume == "count":
            return scan_raw_lines(self.spark, self.archive_path).count()
        archive = read_archive(self.spark, self.archive_path, self.fmt)
        top = archive.agg(F.max("offset")).first()[0]
        return 0 if top is None else int(top) + 1

    def kafka_starting_offsets(self, topic: str, partitions: list[int] | dict[int, int] | None = None) -> str:
        """``startingOffsets`` for ``topic``: the recovered starts, earliest (-2) elsewhere.

        Spark's Kafka source needs every partition of the topic in a start
        map, so ``partitions`` must be the broker's full list. Given as a map
        to each partition's earliest offset, it also moves starts that the
        broker has dropped to the first record it still holds; else such a
        start makes the source fail while ``failOnDataLoss`` is on. Without the
        list the answer is ``"earliest"``: the batch filter then drops what is
        archived, at the cost of reading it again.
        """
        if partitions is None:
            return "earliest"
        held = partitions if isinstance(partitions, dict) else {}
        starts = self.recover_starts().where(F.col("topic") == topic)
        found = {r["partition"]: r["start"] for r in starts.select("partition", "start").collect()}
        return starting_offsets_json(
            {topic: {p: max(found[p], held.get(p, 0)) if p in found else EARLIEST for p in partitions}}
        )

    # -- running -----------------------------------------------------------

    def _project(self, records: DataFrame) -> DataFrame:
        if self.seek_positions is not None:
            records = from_first_sought(records, self.seek_positions)
        decoded = decode_records(records)
        if self.topics is not None:
            decoded = decoded.where(F.col("topic").isin(list(self.topics)))
        if not self.fmt.partitioned:
            decoded = decoded.where(F.col("partition") == self.partition)
        else:
            return decoded.select("topic", "partition", "offset", "value")
        arrived = decoded.select("topic", "partition", "offset", "value").withColumn(
            "_arrival", F.current_timestamp()
        )
        return (
            arrived.withWatermark("_arrival", self.redelivery_horizon)
            .dropDuplicatesWithinWatermark(RECORD_KEY)
            .drop("_arrival")
        )

    def _fresh(self, batch: DataFrame) -> DataFrame:
        if not self.fmt.partitioned:
            fresh = batch.where(F.col("offset") >= F.lit(self._flat_start))
            return fresh if self.seek_positions is None else seek(fresh, self.seek_positions)
        if self._starts is None:
            return batch
        starts = F.broadcast(self._starts) if self._broadcast_starts else self._starts
        taken = F.col("offset") >= F.col("start")
        if self.seek_positions is None:  # else partitions without a start are not wanted
            return batch.join(starts, KEYS, "left").where(F.col("start").isNull() | taken).drop("start")
        return batch.join(starts, KEYS).where(taken).drop("start")

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.fmt.partitioned:
            self._append_partitioned(batch, int(batch_id))
        else:
            self._append_flat(batch, int(batch_id))

    def _on_numbered_batch(self, streams: int, stream: int, batch: DataFrame, batch_id: int) -> None:
        self._on_batch(batch, int(batch_id) * streams + stream)

    def _append_partitioned(self, batch: DataFrame, batch_id: int) -> None:
        # Copies of a record share its block's task, so removing them takes no shuffle of its own.
        tasks = self.spark.sparkContext.defaultParallelism
        dealt = with_block(self._fresh(batch)).repartition(tasks, *KEYS, "block")
        fresh = dealt.dropDuplicates([*RECORD_KEY, "block"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            runs = [tuple(r) for r in block_runs(fresh).collect()]  # no more than a batch has records, mostly far fewer
            held, rows = sum(last - first + 1 for *_, first, last in runs), 0
            if held:
                written = Observation(f"ingest-out-{uuid.uuid4().hex}")
                # On a file system where creating a file is slow, a task that writes all partitions would take most of a small batch's time.
                writers = max(-(-held // ROWS_PER_TASK), len({run[:2] for run in runs}))
                out = self._log.not_archived(fresh, runs).coalesce(min(tasks, writers))
                counted = out.sortWithinPartitions(*RECORD_KEY).observe(written, F.count(F.lit(1)).alias("rows"))
                write_archive(counted, self.archive_path, self.fmt, check_layout=False, beside_others=self._side_by_side)
                rows = int(written.get["rows"])
            if rows:
                self._log.commit(batch_id, runs)
            self._report(batch_id, rows)
        finally:
            fresh.unpersist()

    def _report(self, batch_id: int, rows: int) -> None:
        self.batches.append(BatchReport(batch_id, rows))
        log.info("batch %d: %s", batch_id, f"saved {rows} records" if rows else "nothing new to save")

    def _append_flat(self, batch: DataFrame, batch_id: int) -> None:
        # A flat write of no rows would still leave an empty file, so check
        # first. Caching keeps the batch's stateful deduplication from
        # running twice.
        raw = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if raw.isEmpty():
                return
            fresh = self._fresh(raw)
            if fresh.isEmpty():
                self._report(batch_id, 0)
                return
            written = Observation(f"ingest-out-{uuid.uuid4().hex}")
            out = prepare_batch(fresh, self.fmt).observe(written, F.count(F.lit(1)).alias("rows"))
            write_archive(out, self.archive_path, self.fmt, check_layout=False)
            self._report(batch_id, int(written.get["rows"]))
        finally:
            raw.unpersist()

    def start(
        self,
        records: DataFrame,
        *,
        checkpoint_path: str | None = None,
        available_now: bool = False,
        interval_ms: int = 3000,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Recover the starts from the archive and start the streaming query.

        ``records`` is an envelope stream (:func:`~tidemark.sources.file_stream`
        or :func:`~tidemark.sources.kafka_stream`). With ``available_now`` the
        query reads what is available at its start, in bounded batches, and
        stops by itself; otherwise it triggers every ``interval_ms``.
        """
        return self._start_all([records], checkpoint_path, available_now, interval_ms, query_name)[0]

    def _start_all(
        self,
        streams: list[DataFrame],
        checkpoint_path: str | None,
        available_now: bool,
        interval_ms: int = 3000,
        query_name: str | None = None,
    ) -> list[StreamingQuery]:
        """Start a query for each stream, all under one claim on the archive."""
        check_layout(self.spark, self.archive_path, self.fmt)
        checkpoint_path = checkpoint_path or work_dir(self.spark, "ingest-checkpoint")
        if not self.fmt.partitioned:
            if len(streams) != 1:
                raise ValueError("a flat archive takes a single stream")
            self._flat_start = self.recover_flat_start()
            return [self._start(streams[0], self._on_batch, checkpoint_path, available_now, interval_ms, query_name)]
        self._log = ArchiveLog(self.spark, self.archive_path, self.topics, self.lease_seconds)
        self._log.claim()
        self._side_by_side = len(streams) > 1
        queries: list[StreamingQuery] = []
        try:
            self._load_starts(checkpoint_path)
            for k, records in enumerate(streams):
                own = checkpoint_path if len(streams) == 1 else f"{checkpoint_path}/stream-{k}"
                # Batches of all streams get different numbers.
                on_batch = partial(self._on_numbered_batch, len(streams), k)
                queries.append(self._start(records, on_batch, own, available_now, interval_ms, query_name))
        except BaseException:
            for query in queries:
                query.stop()
            self._log.end(failed=True)
            raise
        self._log.hold_while(*queries)
        return queries

    def _start(
        self,
        records: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        checkpoint_path: str,
        available_now: bool,
        interval_ms: int,
        query_name: str | None,
    ) -> StreamingQuery:
        writer = (
            self._project(records)
            .writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_path)
        )
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
        # Batches are dealt to tasks explicitly; adaptive execution would only run each shuffle as a job of its own.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false", "spark.sql.adaptive.enabled": "false"}
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(int(self.state_partitions))
        before = {k: self.spark.conf.get(k, None) for k in settings}
        for k, v in settings.items():
            self.spark.conf.set(k, v)
        try:
            return writer.start()
        finally:
            for k, v in before.items():
                if v is None:
                    self.spark.conf.unset(k)
                else:
                    self.spark.conf.set(k, v)

    def run_available_now(
        self, records: DataFrame | list[DataFrame], *, checkpoint_path: str | None = None
    ) -> list[BatchReport]:
        """Archive everything available now, then stop; return this run's batch reports.

        A backlog that must be taken in small batches drains faster as several streams, whose batches
        run side by side. Every topic partition must come in one stream only, and a restart on the same
        checkpoint needs the same streams in the same order.
        """
        first = len(self.batches)
        streams = [records] if isinstance(records, DataFrame) else list(records)
        queries = self._start_all(streams, checkpoint_path, available_now=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
            if self._log:
                self._log.finish(*queries)
        return self.batches[first:]

    def report(self) -> DataFrame:
        """``batch_id, rows`` for every batch with input so far; 0 rows: nothing was left to write."""
        return self.spark.createDataFrame(
            [(b.batch_id, b.rows) for b in self.batches], "batch_id BIGINT, rows BIGINT"
        )


def ingest_legacy(
    spark: SparkSession, archive_path: str, partition: int = 0, **kw
) -> ArchiveIngest:
    """An ingest in the old flat format: one partition, resumed at the archive's number of text lines."""
    return ArchiveIngest(spark, archive_path, fmt=LEGACY, resume="count", partition=partition, **kw)
