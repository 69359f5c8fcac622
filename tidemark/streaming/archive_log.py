"""The log beside an archive: which runs wrote to it, what each batch added, and which offsets it holds.

It lies in the folder ``_log`` of the archive, which readers of the archive skip.

- ``runs/000007`` is the claim of the seventh run, created atomically. While it
  lasts, a second run on the same topics stops with an error. A run that ends
  leaves ``000007.done``; one that crashed is known by its age, as a living run
  renews its claim all the time.
- ``offsets/run=7/start`` has the runs of offsets that the archive held when run 7 began, and
  ``offsets/run=7/batch=12.json`` those of batch 12. This small file is the batch's
  commit: it appears after all data files of the batch.

If the last run on the same topics ended well and nobody changed the archive
since, these files say what is archived, and no data is read. Otherwise the
archive is scanned once. What a crashed run had not committed is taken from the source again, as far as the
archive lacks it; so a batch may write a busy partition with several tasks, and a torn one
neither loses nor repeats records.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.offset_runs import BLOCK_BITS, KEYS, SCHEMA, block_runs, merge_runs, not_in_runs, with_block
from tidemark.sources import files
from tidemark.sources.archive import layout_of, read_archive

#: Seconds after which a run that no longer renews its claim counts as crashed.
LEASE_SECONDS = 60
#: The runs of so many batches are merged into one file of the offset index, and so many files of one level into one of the next.
BATCHES_PER_FILE, FAN_IN = 64, 16
#: Blocks of offsets that the driver remembers, 2 KB each.
REMEMBERED_BLOCKS = 20_000

# Claims of this process, to know at once which of its own runs have ended.
_living: dict[str, bool] = {}
# The archive and queries of each claim that this process holds, and what tells that it was given up.
_holding: dict[str, tuple[str, tuple[StreamingQuery, ...], threading.Event]] = {}


class ArchiveBusy(RuntimeError):
    """Another run is writing the same topics to the archive."""


def _overlap(a: list[str] | None, b: list[str] | None) -> bool:
    return a is None or b is None or bool(set(a) & set(b))


def _lines(runs: list[tuple], between: str = "\n", around: str = "  ") -> str:
    """Runs as JSON objects."""
    names = ("topic", "partition", "first_offset", "last_offset")
    return around[0] + between.join(json.dumps(dict(zip(names, x))) for x in runs) + around[1]


def _bits(first: int, last: int) -> int:
    """The offsets of a run inside one block, a bit each."""
    return ((1 << last - first + 1) - 1) << (first & (1 << BLOCK_BITS) - 1)


class ArchiveLog:
    """One run's view of the log. ``topics`` are those it writes (None: any)."""

    def __init__(self, spark: SparkSession, archive_path: str, topics: list[str] | None = None, lease_seconds: float = LEASE_SECONDS):
        self.spark, self.archive, self.topics, self.lease = spark, archive_path, topics, lease_seconds
        self.root = f"{archive_path.rstrip('/')}/_log"
        self.run = 0
        self.owner = uuid.uuid4().hex
        self.parts: list[tuple[int, str]] = []  # (level, folder) of the offset index
        self.recent: list[tuple] = []  # runs of the latest batches, not in these folders yet
        self.waiting = 0  # how many batches those are
        self.tops: dict[tuple[str, int], int] = {}
        self.blocks: dict[tuple[str, int, int], int] = {}  # archived offsets of whole blocks, a bit each
        self.failed = False
        self.changing = threading.RLock()  # batches of several streams may look up and commit offsets at the same time

    # -- claims ------------------------------------------------------------

    def _runs(self) -> dict[int, dict]:
        """Every run: its topics, how it ended (None: not yet), and whether it is still at work."""
        names = files.listing(self.spark, f"{self.root}/runs")
        out = {}
        for name in sorted(x for x in names if x.isdigit()):
            claim = json.loads(files.read_text(self.spark, f"{self.root}/runs/{name}") or "{}")
            ended = json.loads(files.read_text(self.spark, f"{self.root}/runs/{name}.done")) if f"{name}.done" in names else None
            fresh = time.time() * 1000 - names[name] < self.lease * 1000
            at_work = ended is None and _living.get(claim.get("owner"), fresh)
            out[int(name)] = {"topics": claim.get("topics"), "ended": ended, "at_work": at_work}
        return out

    def _claim_text(self) -> str:
        return json.dumps({"owner": self.owner, "topics": self.topics})

    def claim(self) -> None:
        """Become the next run, or raise :class:`ArchiveBusy` if another one writes the same topics."""
        for root, queries, given_up in list(_holding.values()):
            if root == self.root and not any(query.isActive for query in queries):
                given_up.wait()  # a stopped run takes a moment to note how the archive's files stand
        _living[self.owner] = True
        self.run = max(self._runs(), default=0) + 1
        while not files.create(self.spark, f"{self.root}/runs/{self.run:06}", self._claim_text()):
            self.run += 1
        # Of two runs that claim at the same time, both see the other; the smaller number goes on.
        busy = [n for n, r in self._runs().items() if n < self.run and r["at_work"] and _overlap(r["topics"], self.topics)]
        if busy:
            self.end(failed=True)
            raise ArchiveBusy(f"run {busy[0]} is writing to {self.archive}; if it crashed, its claim ends after {self.lease:g} seconds")

    def renew(self) -> None:
        files.create(self.spark, f"{self.root}/runs/{self.run:06}", self._claim_text(), replace=True)

    def end(self, failed: bool = False) -> None:
        """Give up the claim and note how the archive's files stand."""
        ended = {"failed": failed or self.failed, "files": self._files()}
        files.create(self.spark, f"{self.root}/runs/{self.run:06}.done", json.dumps(ended))
        _living[self.owner] = False

    def hold_while(self, *queries: StreamingQuery) -> None:
        """Renew the claim until all queries have ended, then give it up."""

        given_up = threading.Event()
        _holding[self.owner] = self.root, queries, given_up

        def keep() -> None:
            try:
                renewed = time.monotonic()
                while any(query.isActive for query in queries):
                    time.sleep(0.05)
                    if time.monotonic() - renewed > self.lease / 4:
                        self.renew()
                        renewed = time.monotonic()
                self.finish(*queries)
            finally:
                del _holding[self.owner]
                given_up.set()

        threading.Thread(target=keep, daemon=True, name=f"archive-claim-{self.run}").start()

    def finish(self, *queries: StreamingQuery) -> None:
        """Give up the claim of ended queries, once."""
        if _living.get(self.owner):
            self.end(failed=any(query.exception() is not None for query in queries))

    def _files(self) -> dict[str, list[int]]:
        """Number and size of the data files per topic folder."""
        names = [x for x in files.listing(self.spark, self.archive) if x.startswith("topic=")]
        return {x: files.contents(self.spark, f"{self.archive}/{x}") for x in sorted(names)}

    # -- archived offsets --------------------------------------------------

    def _read(self, paths: list[str]) -> DataFrame:
        """The runs in some folders and commits of the log."""
        commits = [x for x in paths if x.endswith(".json")]
        folders = [x for x in paths if not x.endswith(".json")]
        out = self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)
        return out.unionByName(self.spark.read.schema(SCHEMA).json(commits)) if commits else out

    def _mine(self, rows: DataFrame) -> DataFrame:
        return rows if self.topics is None else rows.where(F.col("topic").isin(list(self.topics)))

    def _committed(self, run: int) -> list[str]:
        """The start and the commits of a run; none if it ended before its start was saved."""
        folder = f"{self.root}/offsets/run={run}"
        if not files.exists(self.spark, f"{folder}/start/_SUCCESS"):
            return []
        return [f"{folder}/start", *(f"{folder}/{x}" for x in files.listing(self.spark, folder) if x.startswith("batch="))]

    def _survey(self) -> tuple[DataFrame, DataFrame | None]:
        """Runs that cover the archived offsets, and those that a crashed last run had committed (None: it ended well).

        Topics whose files are as the last run left them are known from the log; only the others are scanned.
        """
        earlier = {n: r for n, r in self._runs().items() if n != self.run and _overlap(r["topics"], self.topics)}
        worked = [n for n in earlier if self._committed(n)]
        last = max(worked, default=None)
        covers = last is not None and (earlier[last]["topics"] is None or (self.topics is not None and set(self.topics) <= set(earlier[last]["topics"])))
        ended = earlier[last]["ended"] if covers else None
        now = self._files()
        wanted = [f"topic={x}" for x in self.topics] if self.topics else sorted({*now, *(ended["files"] if ended else ())})
        committed = self._mine(self._read(self._committed(last))) if covers else None
        crashed = covers and (ended is None or ended["failed"])
        known = covers and not crashed
        changed = [unquote(x.removeprefix("topic=")) for x in wanted if now.get(x) != ended["files"].get(x)] if known else []
        if known and not changed:
            return merge_runs(committed), None
        if layout_of(self.spark, self.archive) is None:
            return self._read([]), None
        held = self._mine(read_archive(self.spark, self.archive))
        if known:
            scanned = block_runs(with_block(held.where(F.col("topic").isin(changed))))
            return merge_runs(committed.where(~F.col("topic").isin(changed))).unionByName(scanned), None
        return block_runs(with_block(held)), committed if crashed else None

    def starts(self, found: DataFrame | None = None, committed: DataFrame | None = None) -> DataFrame:
        """``topic, partition, start``: the first offset to take from the source, the one after the last committed."""
        if found is None:
            found, committed = self._survey()
        sure = found if committed is None else committed
        return sure.groupBy(*KEYS).agg((F.max("last_offset") + 1).alias("start"))

    def recover(self) -> DataFrame:
        """Find out what is archived, save it as this run's start, and return the ``starts``."""
        found, committed = self._survey()
        start = f"{self.root}/offsets/run={self.run}/start"
        found.write.parquet(start)
        self._use([(99, start)])
        tops = self._read([start]).groupBy(*KEYS).agg(F.max("last_offset").alias("top"))
        self.tops = {(r["topic"], r["partition"]): r["top"] for r in tops.collect()}  # a row per partition
        return self.starts(self._read([start]), committed)

    def _use(self, parts: list[tuple[int, str]]) -> None:
        self.parts, self.recent, self.waiting = parts, [], 0
        self.older = self._read([path for _, path in parts])  # listed once, not with each batch

    def index(self) -> DataFrame:
        """Runs that cover all offsets the archive holds by now; ``merge_runs`` makes them as few as possible."""
        with self.changing:
            return self.older.unionByName(self._recent())

    def _recent(self) -> DataFrame:
        text = F.lit(_lines(self.recent, ",", "[]"))
        return self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(text, f"array<struct<{SCHEMA}>>")))

    def _all_new(self, runs: list[tuple]) -> bool:
        """True if the driver remembers the blocks of all late runs, and none of their offsets is archived."""
        for t, p, first, last in runs:
            if first <= self.tops.get((t, p), -1):
                held = self.blocks.get((t, p, first >> BLOCK_BITS))
                if held is None or held & _bits(first, last):
                    return False
        return True

    def not_archived(self, rows: DataFrame, runs: list[tuple]) -> DataFrame:
        """Leave out rows that the archive holds. ``rows`` have their ``block``, and ``runs`` cover their offsets.

        Blocks that began during this run are remembered, so late records there need no lookup unless some are repeats.
        """
        if self._all_new(runs):
            return rows
        late = [(t, p, low, min(high, self.tops[t, p])) for t, p, low, high in runs if low <= self.tops.get((t, p), -1)]
        index = self.index().where(F.col("topic").isin(sorted({x[0] for x in late})) & F.col("partition").isin(sorted({x[1] for x in late})))
        return not_in_runs(rows, index, min(x[2] for x in late), max(x[3] for x in late))

    def commit(self, batch_id: int, runs: list[tuple]) -> None:
        """Note the offsets of a batch, which are all archived by now; from here on the batch counts."""
        folder = f"{self.root}/offsets/run={self.run}"
        files.create(self.spark, f"{folder}/batch={batch_id}.json", _lines(runs))
        with self.changing:
            before = dict(self.tops)
            for t, p, first, last in runs:
                block = first >> BLOCK_BITS
                if (t, p, block) in self.blocks or block << BLOCK_BITS > before.get((t, p), -1):
                    self.blocks[t, p, block] = self.blocks.get((t, p, block), 0) | _bits(first, last)
                self.tops[t, p] = max(last, self.tops.get((t, p), -1))
            while len(self.blocks) > REMEMBERED_BLOCKS:
                del self.blocks[next(iter(self.blocks))]
            self.recent += runs
            self.waiting += 1
            if self.waiting == BATCHES_PER_FILE:
                self._merge(f"{folder}/merged={batch_id}")

    def _merge(self, path: str) -> None:
        """Fold the latest batches, and with them every full set of files of one level, into one file."""
        level, kept = 1, list(self.parts)
        while len(kept) >= FAN_IN - 1 and all(x == level for x, _ in kept[-FAN_IN + 1 :]):
            kept, level = kept[: -FAN_IN + 1], level + 1
        folded = self._read([x for _, x in self.parts[len(kept) :]]).unionByName(self._recent())
        merge_runs(folded).coalesce(1).write.parquet(path)
        self._use([*kept, (level, path)])


def archived_offsets(spark: SparkSession, archive_path: str) -> DataFrame:
    """The index of an archive: its longest runs of consecutive archived offsets.

    Comes from the log if that is up to date, else from one scan of the archive.
    """
    return merge_runs(ArchiveLog(spark, archive_path)._survey()[0])


def run_history(spark: SparkSession, archive_path: str) -> DataFrame:
    """``run, topic, partition, rows, first_offset, last_offset``: what each run has added to an archive so far."""
    log = ArchiveLog(spark, archive_path)
    added, tasks = None, spark.sparkContext.defaultParallelism
    for run in log._runs():
        start, *commits = log._committed(run) or [None]
        if commits:
            # Committed runs lie inside one block each. They are dealt before they are spread out into offsets, which then stay in place.
            dealt = log._read(commits).withColumn("block", F.shiftright("first_offset", BLOCK_BITS)).repartition(tasks, *KEYS, "block")
            offsets = dealt.select(*KEYS, "block", F.explode(F.sequence("first_offset", "last_offset")).alias("offset")).distinct()
            new = not_in_runs(offsets, log._read([start]), 0, (1 << 63) - 1).withColumn("run", F.lit(run))
            added = new if added is None else added.unionByName(new)
    if added is None:
        return spark.createDataFrame([], "run INT, topic STRING, partition INT, rows BIGINT, first_offset BIGINT, last_offset BIGINT")
    ends = [F.count(F.lit(1)).alias("rows"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")]
    return added.groupBy("run", *KEYS).agg(*ends)
