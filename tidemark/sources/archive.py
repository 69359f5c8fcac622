"""The CSV archive: append-only directories of headerless ``offset,value`` files.

Two formats exist.

``PARTITIONED`` (the default) stores each topic partition under
``topic=T/partition=P/`` and writes values exactly: RFC 4180 quoting with
``""`` for an inner quote, no trimming, and null kept apart from empty text
(null is an empty field, empty text is ``""``). It round-trips every payload.

``LEGACY`` is a flat directory written and read with Spark's default CSV
options. It is compatible with archives made by older jobs, which trims
leading and trailing blanks and reads empty text back as null.

``FLAT`` is a flat directory in the exact dialect, for archives of a single
partition that must keep values exactly.

Reads name the line separator (``\n``, what Spark's writer ends lines with):
left to detect it, a multi-line reader takes it from the start of each file
and, when a file's first value holds ``\r\n``, rewrites that to ``\n``.

Reads in the exact dialect mark null with a lone surrogate, a string that no
decoded UTF-8 text can contain, so that no payload, not even ``\\u0001``, can
be mistaken for null. Spark accepts such a string only through SQL escapes,
hence the temporary view.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import files


@dataclass(frozen=True)
class ArchiveFormat:
    """Layout (topic and partition directories or flat) and CSV dialect."""

    partitioned: bool
    exact: bool

    @property
    def columns(self) -> list[str]:
        return ["topic", "partition", "offset", "value"] if self.partitioned else ["offset", "value"]


PARTITIONED = ArchiveFormat(partitioned=True, exact=True)
LEGACY = ArchiveFormat(partitioned=False, exact=False)
FLAT = ArchiveFormat(partitioned=False, exact=True)

# Writer options of the exact dialect; the rest are Spark's defaults.
_EXACT_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ArchiveLayoutError(ValueError):
    """The directory holds an archive of the other layout."""


class ArchiveNotFound(FileNotFoundError):
    """The archive path does not exist."""


def _condition(e: AnalysisException) -> str | None:
    getter = getattr(e, "getCondition", None) or e.getErrorClass
    return getter()


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_layout(spark: SparkSession, path: str, fmt: ArchiveFormat) -> str | None:
    """The layout found at ``path`` (None: missing or empty); raises if it is the other one."""
    return _check_layout(spark, path, fmt)


def layout_of(spark: SparkSession, path: str) -> str | None:
    """``"partitioned"``, ``"flat"``, or None for a missing or empty archive.

    A file below ``topic=…/partition=…`` folders settles it, so an archive of many
    partitions is not listed. Otherwise partition discovery does the work. Reads one
    record at most, and only when the tree is flat.
    """
    if {"topic", "partition"} <= set(files.branch(spark, path)):
        return "partitioned"
    try:
        probe = spark.read.schema("offset BIGINT, value STRING").csv(path)
    except AnalysisException as e:
        if _condition(e) == "PATH_NOT_FOUND":
            return None
        raise
    if {"topic", "partition"} <= set(probe.columns):
        return "partitioned"
    if len(probe.columns) > 2:
        raise ArchiveLayoutError(f"{path}: unexpected directory columns {probe.columns[2:]}")
    return None if probe.isEmpty() else "flat"


def _check_layout(spark: SparkSession, path: str, fmt: ArchiveFormat) -> str | None:
    found = layout_of(spark, path)
    want = "partitioned" if fmt.partitioned else "flat"
    if found is not None and found != want:
        raise ArchiveLayoutError(f"{path} holds a {found} archive; refusing to use it as {want}")
    return found


@contextmanager
def _listing_by_few_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders with a few tasks per core. Spark's default is a task per folder, which costs far more than the listing."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_archive(spark: SparkSession, path: str, fmt: ArchiveFormat = PARTITIONED) -> DataFrame:
    """Read an archive back as typed records.

    Multi-line quoted values are single records. Partitioned archives give
    ``topic, partition, offset, value`` with topic and partition from the
    directory names; flat ones give ``offset, value``. Raises
    :class:`ArchiveNotFound` for a missing path and
    :class:`ArchiveLayoutError` for an archive of the other layout. An empty
    directory reads as no rows.
    """
    found = _check_layout(spark, path, fmt)
    if found is None:
        try:
            spark.read.format("text").load(path)
        except AnalysisException as e:
            if _condition(e) == "PATH_NOT_FOUND":
                raise ArchiveNotFound(path) from e
            raise
    if not fmt.exact:
        df = (
            spark.read.schema("offset BIGINT, value STRING")
            .option("multiLine", "true")
            .option("lineSep", "\n")
            .csv(path)
        )
        return df.select("offset", "value")
    view = f"tidemark_archive_{uuid.uuid4().hex}"
    columns = "`offset` BIGINT, `value` STRING"
    if fmt.partitioned:
        columns += ", `topic` STRING, `partition` INT"
    with _listing_by_few_tasks(spark):
        spark.sql(
            f"CREATE TEMPORARY VIEW `{view}` ({columns}) USING csv OPTIONS ("
            f"path {_sql_string(path)}, escape '\"', multiLine 'true', lineSep '\\n', "
            f"nullValue '\\uD800', mode 'FAILFAST')"
        )
    return spark.table(view).select(*fmt.columns)


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat default-written archive with no schema, header or options.

    One row per text line, as ``_c0, _c1`` strings: a value with a line break
    becomes several rows. This is how older jobs counted their archive.
    """
    return spark.read.csv(path)


def write_archive(
    df: DataFrame,
    path: str,
    fmt: ArchiveFormat = PARTITIONED,
    *,
    max_records_per_file: int | None = None,
    check_layout: bool = True,
    beside_others: bool = False,
) -> None:
    """Append ``df`` to the archive as new files, creating the directory if absent.

    Existing files are never touched, not even a ``_SUCCESS`` marker; no
    header is written and nothing is deduplicated. Each task writes one file
    per archive partition it holds (more if ``max_records_per_file`` cuts it),
    so the caller's partitioning decides the files; a partitioned write of no
    rows creates no file. Refuses a directory that holds the other layout,
    unless the caller has already checked it (``check_layout=False``).

    A write normally clears the ``_temporary`` folder of the archive when it ends, with what other
    writes have there. With ``beside_others`` it uses and clears a part of its own.
    """
    if check_layout:
        _check_layout(df.sparkSession, path, fmt)
    writer = (
        df.selectExpr(*fmt.columns)
        .write.mode("append")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    )
    if fmt.partitioned:
        writer = writer.partitionBy("topic", "partition")
    if fmt.exact:
        writer = writer.options(**_EXACT_WRITE_OPTIONS)
    if max_records_per_file is not None:
        writer = writer.option("maxRecordsPerFile", str(int(max_records_per_file)))
    if not beside_others:
        writer.csv(path)
        return
    own = uuid.uuid4().int >> 97  # a positive 32-bit number
    writer = writer.option("mapreduce.job.application.attempt.id", str(own))
    writer.option("mapreduce.fileoutputcommitter.cleanup.skipped", "true").csv(path)
    files.remove(df.sparkSession, f"{path.rstrip('/')}/_temporary/{own}")


def prepare_batch(df: DataFrame, fmt: ArchiveFormat = PARTITIONED) -> DataFrame:
    """Arrange a batch so that each archive partition gets one file, in offset order.

    One file per topic partition per batch keeps every partition's archive a
    prefix of its log even if a job commit stops half way: a file is either
    fully renamed into place or absent. A batch is bounded by the source's
    per-trigger limit, which bounds the largest task. The batch is spread over
    as many write tasks as the cluster has cores.
    """
    if fmt.partitioned:
        tasks = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(tasks, "topic", "partition").sortWithinPartitions(
            "topic", "partition", "offset"
        )
    return df.repartition(1).sortWithinPartitions("offset")


def append_batch(df: DataFrame, path: str, fmt: ArchiveFormat = PARTITIONED) -> int:
    """Append one batch with one file per archive partition; return the rows written.

    An empty batch writes nothing at all, not even an empty file. The rows
    are counted by an observation on the write itself, not by a second read.
    The batch is cached for the duration, so the emptiness check and the
    write read the source once.
    """
    cached = prepare_batch(df, fmt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.isEmpty():
            return 0
        seen = Observation(f"archive-append-{uuid.uuid4().hex}")
        counted = cached.observe(seen, F.count(F.lit(1)).alias("rows"))
        write_archive(counted, path, fmt)
        return int(seen.get["rows"])
    finally:
        cached.unpersist()


def append_spread(
    df: DataFrame, path: str, fmt: ArchiveFormat = PARTITIONED, *, rows_per_file: int = 1_000_000
) -> int:
    """Append rows by ranges of offsets, several bounded files per partition; return the rows written.

    For writes that are safe to repeat (merges that skip archived offsets,
    migrations into an empty partition): a half-done commit is repaired by
    running them again, so they need not keep one file per partition, and a
    hot partition is split over many tasks. Writes nothing for no rows.
    """
    keys = ["topic", "partition", "offset"] if fmt.partitioned else ["offset"]
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.isEmpty():
            return 0
        seen = Observation(f"archive-append-{uuid.uuid4().hex}")
        spread = cached.repartitionByRange(*keys).sortWithinPartitions(*keys)
        counted = spread.observe(seen, F.count(F.lit(1)).alias("rows"))
        write_archive(counted, path, fmt, max_records_per_file=rows_per_file)
        return int(seen.get["rows"])
    finally:
        cached.unpersist()


def archive_count(archive: DataFrame) -> DataFrame:
    """One row, ``n``: every archived record, repeats included."""
    return archive.agg(F.count(F.lit(1)).alias("n"))
