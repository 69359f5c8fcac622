"""The log beside an archive: claims, torn batches, what runs have added. All records are made up for the tests."""

import glob
import os
import re
import time
from collections import Counter

import pytest

from tests.test_ingest import Stream, archive_rows, decoded, log, record
from tidemark.operators.offset_runs import block_runs
from tidemark.sources import files, write_archive
from tidemark.streaming import ArchiveIngest
from tidemark.streaming.archive_log import ArchiveBusy, ArchiveLog, archived_offsets, run_history


def test_a_second_run_on_the_same_topic_stops(spark, scratch):
    s = Stream(spark, f"{scratch}/in")
    s.add(log())
    path = f"{scratch}/archive"
    first = ArchiveIngest(spark, path, topics=["orders"]).start(s.df(), interval_ms=100)
    with pytest.raises(ArchiveBusy):
        ArchiveIngest(spark, path, topics=["orders"]).run_available_now(s.df())
    with pytest.raises(ArchiveBusy):
        ArchiveIngest(spark, path).run_available_now(s.df())
    assert ArchiveIngest(spark, path, topics=["other"]).run_available_now(s.df())[0].rows == 0
    first.processAllAvailable()
    first.stop()
    assert [b.rows for b in ArchiveIngest(spark, path, topics=["orders"]).run_available_now(s.df())] == [0]
    assert archive_rows(spark, path) == decoded(log())


def test_a_run_may_start_right_after_another_was_stopped(spark, scratch, monkeypatch):
    s = Stream(spark, f"{scratch}/in")
    s.add(log())
    path = f"{scratch}/archive"
    first = ArchiveIngest(spark, path, topics=["orders"]).start(s.df(), interval_ms=100)
    first.processAllAvailable()
    look = ArchiveLog._files
    monkeypatch.setattr(ArchiveLog, "_files", lambda self: (time.sleep(1), look(self))[1])  # as for a large archive
    first.stop()
    assert [b.rows for b in ArchiveIngest(spark, path, topics=["orders"]).run_available_now(s.df())] == [0]


def test_a_crashed_run_blocks_others_until_its_claim_is_old(spark, scratch):
    path = f"{scratch}/archive"
    files.create(spark, f"{path}/_log/runs/000001", '{"owner": "a program that died", "topics": null}')
    with pytest.raises(ArchiveBusy):
        ArchiveLog(spark, path).claim()
    later = ArchiveLog(spark, path, lease_seconds=1)
    time.sleep(1.5)
    later.claim()
    assert later.run == 3
    later.end()


@pytest.mark.parametrize("same_checkpoint", [True, False])
def test_a_torn_batch_neither_loses_nor_repeats_records(spark, scratch, monkeypatch, same_checkpoint):
    monkeypatch.setattr("tidemark.operators.offset_runs.BLOCK_BITS", 4)  # several tasks write each partition
    monkeypatch.setattr("tidemark.streaming.archive_log.BLOCK_BITS", 4)
    monkeypatch.setattr("tidemark.streaming.ingest.ROWS_PER_TASK", 5)
    rows, path = log(partitions=2, n=200), f"{scratch}/archive"
    s = Stream(spark, f"{scratch}/in")
    s.add([r for r in rows if r[4] < 100])
    s.add([r for r in rows if r[4] >= 100])
    commit = ArchiveLog.commit

    def torn(self, batch_id, runs):
        if batch_id == 1:  # every other file of this batch did not make it
            new = [f for f in glob.glob(f"{path}/topic=*/partition=*/part-*.csv") if f not in before]
            assert len(new) > 4
            for f in sorted(new)[::2]:
                os.rename(f, f"{scratch}/lost-{os.path.basename(f)}-{f.count('partition=1')}")
            raise RuntimeError("made-up crash")
        commit(self, batch_id, runs)
        before.extend(glob.glob(f"{path}/topic=*/partition=*/part-*.csv"))

    before: list[str] = []
    monkeypatch.setattr(ArchiveLog, "commit", torn)
    with pytest.raises(Exception, match="made-up crash"):
        ArchiveIngest(spark, path).run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    monkeypatch.setattr(ArchiveLog, "commit", commit)
    assert sum(archive_rows(spark, path).values()) < len(rows)
    again = f"{scratch}/cp" if same_checkpoint else f"{scratch}/cp2"
    ArchiveIngest(spark, path).run_available_now(s.df(), checkpoint_path=again)
    assert archive_rows(spark, path) == decoded(rows)


def test_only_topics_that_changed_are_scanned(spark, scratch, monkeypatch):
    path, schema = f"{scratch}/archive", "topic string, partition int, offset long, value string"
    s = Stream(spark, f"{scratch}/in")
    s.add([record(t, 0, o, b"v") for t in ("orders", "returns") for o in range(10)])
    ArchiveIngest(spark, path).run_available_now(s.df())
    write_archive(spark.createDataFrame([("orders", 0, 12, "by hand"), ("refunds", 1, 3, "by hand")], schema), path)
    scanned = []
    found = block_runs
    monkeypatch.setattr("tidemark.streaming.archive_log.block_runs", lambda rows: (scanned.extend(r[0] for r in rows.select("topic").distinct().collect()), found(rows))[1])
    starts = ArchiveLog(spark, path).starts()
    assert sorted(map(tuple, starts.collect())) == [("orders", 0, 13), ("refunds", 1, 4), ("returns", 0, 10)]
    assert sorted(scanned) == ["orders", "refunds"]


def test_history_and_index_after_changes_from_outside(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidemark.streaming.archive_log.BATCHES_PER_FILE", 2)
    monkeypatch.setattr("tidemark.streaming.archive_log.FAN_IN", 2)
    path = f"{scratch}/archive"
    schema = "topic string, partition int, offset long, value string"
    write_archive(spark.createDataFrame([("orders", 0, o, "old") for o in (0, 1, 5)], schema), path)
    s = Stream(spark, f"{scratch}/in")
    for a in range(0, 50, 10):
        s.add([record("orders", 0, o, b"v") for o in (*range(a, a + 10), max(0, a - 3))])
    ArchiveIngest(spark, path).run_available_now(s.df())
    assert sorted(map(tuple, archived_offsets(spark, path).collect())) == [("orders", 0, 0, 1), ("orders", 0, 5, 49)]
    write_archive(spark.createDataFrame([("orders", 0, 50, "by hand")], schema), path)
    s.add([record("orders", p, o, b"v") for p in (0, 1) for o in (50, 51, 53)])
    ArchiveIngest(spark, path).run_available_now(s.df())
    assert Counter(map(tuple, archived_offsets(spark, path).collect())) == Counter(
        [("orders", 0, 0, 1), ("orders", 0, 5, 51), ("orders", 0, 53, 53), ("orders", 1, 50, 51), ("orders", 1, 53, 53)]
    )
    assert sorted(map(tuple, run_history(spark, path).select("run", "partition", "rows", "first_offset", "last_offset").collect())) == [
        (1, 0, 44, 6, 49), (2, 0, 2, 51, 53), (2, 1, 3, 50, 53)
    ]


def test_history_shuffles_runs_instead_of_single_offsets(spark, scratch):
    s, path = Stream(spark, f"{scratch}/in"), f"{scratch}/archive"
    s.add([record("orders", 0, o, b"v") for o in (*range(20), 3)])
    ArchiveIngest(spark, path).run_available_now(s.df())
    history = run_history(spark, path)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\([^)]*\boffset#", plan)
    assert [tuple(r) for r in history.collect()] == [(1, "orders", 0, 20, 0, 19)]
