"""Streaming volume monitor: records per topic per minute of record time, each record once.

The monitor keeps which offsets it has counted, as runs of consecutive offsets
whose records lie in one window. A run stands for all records between its ends,
so the counts come from the same small table that tells repeats apart. A record that is
delivered again counts once, however late its copy comes, also after a restart
with a new checkpoint. Nothing expires, and no late record is dropped.

Each micro-batch adds one folder of runs, which counts from the moment it is
complete. Offsets above all counted ones of their partition are new; only the others
are looked up. Every 32 folders are merged into one.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.offset_runs import KEYS, SCHEMA, not_in_runs, with_block
from tidemark.operators.records import RECORD_KEY
from tidemark.sources import files

#: So many folders of one size are merged into one of the next.
FAN_IN = 32

COUNTED = f"{SCHEMA}, window_start TIMESTAMP"


class WindowCounts:
    """Counts of distinct records per topic and tumbling window of record time, kept under ``path``.

    One query at a time may write to a path. Records without a time are not counted.
    """

    def __init__(self, spark: SparkSession, path: str, window: str = "1 minute"):
        self.spark, self.path, self.window = spark, path.rstrip("/"), window
        self.parts: dict[tuple[int, int], str] = {}  # (first batch, last batch) of each complete folder
        for name in files.listing(spark, self.path):
            if files.exists(spark, f"{self.path}/{name}/_SUCCESS"):
                first, last, _ = name.split("-")
                self.parts[int(first), int(last)] = name
        merged = [(a, b) for a, b in self.parts if a < b]
        for a, b in list(self.parts):
            if any(x <= a and b <= y and (x, y) != (a, b) for x, y in merged):
                del self.parts[a, b]
        tops = self._counted().groupBy(*KEYS).agg(F.max("last_offset").alias("top"))
        self.tops = {(r["topic"], r["partition"]): r["top"] for r in tops.collect()}  # a row per partition

    def _counted(self, parts: list[tuple[int, int]] | None = None) -> DataFrame:
        paths = [f"{self.path}/{self.parts[x]}" for x in (self.parts if parts is None else parts)]
        return self.spark.read.schema(COUNTED).parquet(*paths) if paths else self.spark.createDataFrame([], COUNTED)

    def _write(self, runs: DataFrame, first: int, last: int) -> None:
        name = f"{first:09}-{last:09}-{uuid.uuid4().hex}"
        runs.write.parquet(f"{self.path}/{name}")
        self.parts[first, last] = name

    def add(self, batch: DataFrame) -> None:
        """Count the records of a batch that have not been counted yet."""
        timed = batch.select(*RECORD_KEY, F.window("timestamp", self.window)["start"].alias("window_start"))
        # The number of tasks is left to Spark, which sizes them by the batch; each writes the runs of its own blocks.
        dealt = with_block(timed).repartition(*KEYS, "block")
        fresh = dealt.dropDuplicates([*RECORD_KEY, "block"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ends = fresh.groupBy(*KEYS).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()  # a row per partition
            if not ends:
                return
            late = [r for r in ends if r["low"] <= self.tops.get((r["topic"], r["partition"]), -1)]
            new = fresh
            if late:
                same = F.col("topic").isin(sorted({r["topic"] for r in late})) & F.col("partition").isin(sorted({r["partition"] for r in late}))
                new = not_in_runs(fresh, self._counted().where(same), min(r["low"] for r in late), max(r["high"] for r in late))
            rank = "row_number() OVER (PARTITION BY topic, partition, block, window_start ORDER BY offset)"
            islands = new.selectExpr("*", f"offset - {rank} AS island").groupBy(*KEYS, "block", "window_start", "island")
            runs = islands.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            number = max((last for _, last in self.parts), default=-1) + 1
            self._write(runs.select(*KEYS, "first_offset", "last_offset", "window_start"), number, number)
        finally:
            fresh.unpersist()
        for r in ends:
            self.tops[r["topic"], r["partition"]] = max(r["high"], self.tops.get((r["topic"], r["partition"]), -1))
        self._merge()

    def _merge(self) -> None:
        """Fold the latest folders into one while there are enough of one size, sorted so that lookups can skip most of it."""
        while len(last := sorted(self.parts)[-FAN_IN:]) == FAN_IN and len({b - a for a, b in last}) == 1:
            rows = self._counted(last).sort(*KEYS, "first_offset")
            self._write(rows, last[0][0], last[-1][1])
            for part in last:
                del self.parts[part]

    def start(
        self, records: DataFrame, checkpoint_path: str, *, available_now: bool = True, interval_ms: int = 60_000
    ) -> StreamingQuery:
        """Count a stream of records, either what is available now or until the query is stopped."""
        trigger = {"availableNow": True} if available_now else {"processingTime": f"{int(interval_ms)} milliseconds"}
        writer = records.writeStream.foreachBatch(lambda batch, _: self.add(batch))
        return writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()

    def counts(self) -> DataFrame:
        """``topic, window_start, records`` for every window with a record so far."""
        records = F.sum(F.col("last_offset") - F.col("first_offset") + 1).alias("records")
        return self._counted().groupBy("topic", "window_start").agg(records)


def run_records_per_window(
    spark: SparkSession, records: DataFrame, output_path: str, checkpoint_path: str, window: str = "1 minute"
) -> DataFrame:
    """Run the monitor over everything available now and return the counts."""
    monitor = WindowCounts(spark, output_path, window)
    monitor.start(records, checkpoint_path).awaitTermination()
    return monitor.counts()
