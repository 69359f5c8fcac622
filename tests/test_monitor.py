"""Records per minute over a multi-batch stream with late and repeated records."""

import datetime as dt
import glob
import os
import time
from collections import Counter

from tidemark.sources import ENVELOPE, file_stream
from tidemark.streaming import WindowCounts, monitor, run_records_per_window

T0 = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_counts_every_record_once_late_ones_included(spark, scratch):
    # Made-up records: offsets in order, times mostly rising, some hours late,
    # and some delivered again in a later file.
    rows = []
    for o in range(120):
        late = o % 17 == 0
        t = T0 + dt.timedelta(seconds=20 * o) - (dt.timedelta(hours=3) if late else dt.timedelta(0))
        rows.append((b"k", b"v", "t1" if o % 3 else "t2", o % 2, o, t, 0, None))
    files = [rows[:50], rows[45:90] + rows[10:12], rows[88:]]
    clock = time.time() - 1000
    for i, part in enumerate(files):
        path = f"{scratch}/in/f{i}"
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*.parquet"):
            os.utime(f, (clock + i, clock + i))
    stream = file_stream(spark, f"{scratch}/in/f*/*.parquet", max_files_per_trigger=1)
    got = Counter(
        {(r["topic"], r["window_start"].replace(tzinfo=dt.timezone.utc)): r["records"]
         for r in run_records_per_window(spark, stream, f"{scratch}/out", f"{scratch}/cp").collect()}
    )
    want = Counter()
    for _, _, topic, _, _, t, _, _ in rows:
        want[(topic, t.replace(second=0, microsecond=0))] += 1
    assert got == want


def test_a_copy_counts_once_after_a_restart_and_a_merge(spark, scratch, monkeypatch):
    monkeypatch.setattr(monitor, "FAN_IN", 3)
    rows = [(b"k", b"v", "t", 0, o, T0 + dt.timedelta(seconds=25 * (o * 7 % 40)), 0, None) for o in range(40)]  # made up, times out of order
    table = spark.createDataFrame(rows, ENVELOPE)
    counts = WindowCounts(spark, f"{scratch}/out")
    for low, high in ((10, 20), (0, 12), (25, 40), (5, 30), (0, 40)):
        counts.add(table.where(f"offset >= {low} AND offset < {high}"))
    again = WindowCounts(spark, f"{scratch}/out")
    assert len(again.parts) < 5 and again.parts == counts.parts
    again.add(table.union(table))
    want = Counter(r[5].replace(second=0) for r in rows)
    assert {r["window_start"].replace(tzinfo=dt.timezone.utc): r["records"] for r in again.counts().collect()} == want
    again.add(table.where("false"))
    assert WindowCounts(spark, f"{scratch}/none").counts().count() == 0


def test_several_tasks_write_the_runs_of_a_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidemark.operators.offset_runs.BLOCK_BITS", 4)
    rows = [(b"k", b"v", "t", 0, o, T0 + dt.timedelta(seconds=25 * o), 0, None) for o in range(400)]  # made up
    counts = WindowCounts(spark, f"{scratch}/out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as if the batch were large
    try:
        counts.add(spark.createDataFrame(rows, ENVELOPE))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/out/*/*.parquet")) > 1
    assert sum(r["records"] for r in counts.counts().collect()) == 400
