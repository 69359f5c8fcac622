"""Repair of an archive from its source: holes filled, repeats removed, damaged values corrected.

The repaired archive is a new version in a folder of versions. Readers ask for
the latest one (:func:`latest_version`), which changes only after all files of the new one are in
place, and old versions stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.offsets import resume_offsets
from tidemark.operators.records import RECORD_KEY, archive_records
from tidemark.sources import files
from tidemark.sources.archive import write_archive

KEYS = ["topic", "partition"]


def _both(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Archive rows, and the source's records below the resume offset of archived partitions, told apart by ``sourced``."""
    limits = resume_offsets(archive)
    below = archive_records(records).join(limits, KEYS).where(F.col("offset") < F.col("next_offset"))
    return archive.select(*RECORD_KEY, "value", F.lit(False).alias("sourced")).unionByName(below.select(*RECORD_KEY, "value", F.lit(True).alias("sourced")))


def repaired_rows(archive: DataFrame, records: DataFrame) -> DataFrame:
    """One row per offset that is archived, or that the source has below the partition's resume offset.

    The source's value counts if it has the record, else the smallest archived
    one (null comes first). Resume offsets stay the same, and repairing twice changes nothing.
    """
    chosen = F.max(F.struct("sourced", F.when(F.col("sourced"), F.col("value")).alias("value")))
    rows = _both(archive, records).groupBy(*RECORD_KEY).agg(chosen.alias("best"), F.min(F.when(~F.col("sourced"), F.struct("value"))).alias("kept"))
    return rows.select(*RECORD_KEY, F.when(F.col("best.sourced"), F.col("best.value")).otherwise(F.col("kept.value")).alias("value"))


def repair_report(archive: DataFrame, records: DataFrame) -> DataFrame:
    """``topic, partition, filled, removed, corrected``: what a repair changes in each archived partition.

    Counts rows that are added, surplus copies that go, and archived offsets of which a copy has another value than the
    source. Values are compared by 64-bit hashes, so no payload is shuffled.
    """
    value = F.xxhash64(F.col("value").isNull(), "value")
    thin = _both(archive, records).select(*RECORD_KEY, "sourced", value.alias("hash"))

    def ends(side: Column) -> list[Column]:
        return [f(F.when(side, F.col("hash"))) for f in (F.min, F.max)]

    (low, high), (right, _) = ends(~F.col("sourced")), ends(F.col("sourced"))
    copies = F.sum((~F.col("sourced")).cast("long"))
    offsets = thin.groupBy(*RECORD_KEY).agg(copies.alias("copies"), low.alias("low"), high.alias("high"), right.alias("right"))
    wrong = (F.col("low") != F.col("right")) | (F.col("high") != F.col("right"))
    return offsets.groupBy(*KEYS).agg(
        F.count_if(F.col("copies") == 0).alias("filled"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("removed"),
        F.count_if((F.col("copies") > 0) & wrong).alias("corrected"),
    )


def latest_version(spark: SparkSession, versions: str) -> str | None:
    """The path of the latest complete archive in a folder of versions; None if there is none yet."""
    done = [x for x in files.listing(spark, versions) if x.endswith(".complete")]
    return f"{versions}/{max(done).removesuffix('.complete')}" if done else None


def repair_archive(archive: DataFrame, records: DataFrame, versions: str, *, rows_per_file: int = 1_000_000) -> str:
    """Write the repaired archive as the next version and return its path.

    ``archive`` has ``topic, partition, offset, value``; ``records`` are those of the source. A run that
    fails leaves an unfinished folder that no reader is shown. No ingest may write to the archive meanwhile.
    """
    spark = archive.sparkSession
    taken = [x.removesuffix(".complete") for x in files.listing(spark, versions)]
    path = f"{versions}/{int(max(taken, default='0')) + 1:06}"
    rows = repaired_rows(archive, records).repartitionByRange(*RECORD_KEY).sortWithinPartitions(*RECORD_KEY)
    write_archive(rows, path, max_records_per_file=rows_per_file)
    files.create(spark, f"{path}.complete", "")
    return path
