"""The resumable ingest on small made-up streams."""

import datetime as dt
import glob
import hashlib
import json
import os
import tempfile
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_archive_format import HOTELS10, HOTELS10_SHA256
from tidemark.sources import (
    ENVELOPE,
    LEGACY,
    PARTITIONED,
    file_stream,
    kafka_options,
    read_archive,
    scan_raw_lines,
    write_archive,
)
from tidemark.streaming import ArchiveIngest, ingest_legacy

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def record(topic, partition, offset, value, key=b"k"):
    return (key, value, topic, partition, offset, T0 + dt.timedelta(seconds=offset), 0, None)


def log(topic="orders", partitions=3, n=40):
    """A made-up log: payloads with commas, quotes, line breaks, a bad byte, nulls and empties."""
    out = []
    for p in range(partitions):
        for o in range(5 * p, 5 * p + n):
            if o % 9 == 4:
                continue  # offset gaps, as compaction leaves them
            v = [f"{o},x".encode(), f'say "{o}"\nnext'.encode(), b"\xff bad", None, b"", b"  pad  "][o % 6]
            out.append(record(topic, p, o, v))
    return out


class Stream:
    """Parquet files in a folder, handed to a file stream in the order they were added."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.n = spark, folder, 0
        self.clock = time.time() - 10_000

    def add(self, rows):
        path = f"{self.folder}/f{self.n:05d}"
        self.spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*.parquet"):
            os.utime(f, (self.clock, self.clock))
        self.clock += 1
        self.n += 1

    def df(self, files_per_trigger=1):
        return file_stream(self.spark, f"{self.folder}/f*/*.parquet", max_files_per_trigger=files_per_trigger)


def decoded(rows):
    return Counter(
        (t, p, o, None if v is None else bytes(v).decode("utf-8", "replace")) for _, v, t, p, o, *_ in rows
    )


def archive_rows(spark, path):
    return Counter(tuple(r) for r in read_archive(spark, path).collect())


def test_first_run_archives_everything_once(spark, scratch):
    rows = log()
    s = Stream(spark, f"{scratch}/in")
    s.add(rows[:50])
    s.add(rows[45:])  # five records delivered again in the next batch
    job = ArchiveIngest(spark, f"{scratch}/archive")
    reports = job.run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)
    assert sum(r.rows for r in reports) == len(rows)
    assert [r.batch_id for r in reports] == [0, 1]


@pytest.mark.parametrize("cuts", [[10], [1, 2, 3], [30, 31, 70, 90]])
def test_pieces_with_lost_checkpoints_equal_one_run(spark, scratch, cuts):
    rows = log()
    s = Stream(spark, f"{scratch}/in")
    bounds = [0, *cuts, len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        s.add(rows[a:b])
        ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df(2), checkpoint_path=f"{scratch}/cp{i}")
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)


def test_restart_on_the_same_checkpoint_adds_nothing(spark, scratch):
    rows = log()
    s = Stream(spark, f"{scratch}/in")
    s.add(rows)
    ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    before = sorted(glob.glob(f"{scratch}/archive/**/*.csv", recursive=True))
    again = ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    fresh = ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df(), checkpoint_path=f"{scratch}/cp2")
    assert again == [] and [r.rows for r in fresh] == [0]
    assert sorted(glob.glob(f"{scratch}/archive/**/*.csv", recursive=True)) == before
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)


def test_resume_keeps_existing_rows_and_starts_after_them(spark, scratch):
    rows = log(partitions=2)
    path = f"{scratch}/archive"
    # An existing archive: partition 0 up to offset 20 with one repeated row and a hole.
    old = [(t, p, o, "old") for _, _, t, p, o, *_ in rows if p == 0 and o <= 20 and o != 12]
    old.append(old[0])
    write_archive(spark.createDataFrame(old, "topic string, partition int, offset long, value string"), path)
    s = Stream(spark, f"{scratch}/in")
    s.add(rows)
    ArchiveIngest(spark, path).run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    want = Counter(old) + decoded([r for r in rows if r[3] == 1 or r[4] > 20])
    assert archive_rows(spark, path) == want


def test_records_out_of_offset_order_are_kept(spark, scratch):
    rows = log(partitions=1)
    s = Stream(spark, f"{scratch}/in")
    s.add(rows[20:])
    s.add(rows[:20])  # earlier offsets arrive later, as when batches follow record time
    ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)


def test_older_records_after_a_restart_are_kept(spark, scratch):
    stream = Stream(spark, f"{scratch}/in")
    stream.add([record("orders", 0, o, b"v") for o in range(20, 40)])
    archive, checkpoint = f"{scratch}/archive", f"{scratch}/checkpoint"
    ArchiveIngest(spark, archive).run_available_now(stream.df(), checkpoint_path=checkpoint)
    stream.add([record("orders", 0, o, b"v") for o in range(20)])
    ArchiveIngest(spark, archive).run_available_now(stream.df(), checkpoint_path=checkpoint)
    found = [r["offset"] for r in read_archive(spark, archive, PARTITIONED).collect()]
    assert sorted(found) == list(range(40))


def test_a_copy_many_batches_later_is_not_archived_again(spark, scratch):
    stream = Stream(spark, f"{scratch}/in")
    for start in range(0, 50, 10):
        stream.add([record("orders", 0, o, b"v") for o in range(start, start + 10)])
    stream.add([record("orders", 0, o, b"v") for o in (0, 7, 50, 50)])
    batches = ArchiveIngest(spark, f"{scratch}/archive").run_available_now(stream.df())
    assert [b.rows for b in batches] == [10, 10, 10, 10, 10, 1]
    found = [r["offset"] for r in read_archive(spark, f"{scratch}/archive", PARTITIONED).collect()]
    assert sorted(found) == list(range(51))


def test_seek_positions_limit_partitions_and_offsets(spark, scratch):
    rows = log()
    s = Stream(spark, f"{scratch}/in")
    s.add(rows)
    positions = spark.createDataFrame(
        [("orders", 0, -2), ("orders", 1, 20), ("orders", 2, -1), ("other", 0, 0)],
        "topic string, partition int, offset long",
    )
    job = ArchiveIngest(spark, f"{scratch}/archive", seek_positions=positions)
    job.run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    want = decoded([r for r in rows if r[3] == 0 or (r[3] == 1 and r[4] >= 20)])
    assert archive_rows(spark, f"{scratch}/archive") == want


def test_seek_positions_are_worked_out_once_however_many_batches(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def offset_of(partition):
        seen.add(1)
        return 10 * partition

    listed = spark.createDataFrame([("orders", p) for p in range(3)], "topic string, partition int")
    positions = listed.withColumn("offset", F.udf(offset_of, "bigint")("partition"))
    rows, work = log(), []
    for batches in (1, 5):
        s = Stream(spark, f"{scratch}/in{batches}")
        for k in range(batches):
            s.add(rows[k::batches])
        before = seen.value
        done = ArchiveIngest(spark, f"{scratch}/archive{batches}", seek_positions=positions).run_available_now(s.df())
        work.append(seen.value - before)
        assert len(done) == batches
        assert archive_rows(spark, f"{scratch}/archive{batches}") == decoded([r for r in rows if r[4] >= 10 * r[3]])
    assert work[0] == work[1] > 0


def test_a_seek_does_not_go_back_behind_the_archive(spark, scratch):
    path = f"{scratch}/archive"
    held = spark.createDataFrame([("orders", p, 20, "old") for p in (0, 1)], "topic string, partition int, offset long, value string")
    write_archive(held, path)
    s = Stream(spark, f"{scratch}/in")
    s.add([record("orders", p, o, b"v") for p in range(4) for o in range(30)])
    wanted = [("orders", 0, -2), ("orders", 1, 25), ("orders", 2, -1), ("orders", 3, 28)]
    positions = spark.createDataFrame(wanted, "topic string, partition int, offset long")
    ArchiveIngest(spark, path, seek_positions=positions).run_available_now(s.df())
    found = Counter((r["partition"], r["offset"]) for r in read_archive(spark, path).collect())
    firsts = {0: 21, 1: 25, 3: 28}
    assert found == Counter([(0, 20), (1, 20), *((p, o) for p, first in firsts.items() for o in range(first, 30))])


def test_legacy_ingest_resumes_at_the_number_of_text_lines(spark, scratch):
    rows = [record("t", p, o, f"v{o}, with comma\nand a line".encode()) for p in (0, 1) for o in range(30)]
    path = f"{scratch}/legacy"
    old = spark.createDataFrame([(o, f"old {o}\nline") for o in range(10)], "offset long, value string")
    write_archive(old, path, LEGACY)
    s = Stream(spark, f"{scratch}/in")
    s.add(rows)
    job = ingest_legacy(spark, path)
    job.run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    back = Counter(tuple(r) for r in read_archive(spark, path, LEGACY).collect())
    want = Counter((o, f"old {o}\nline") for o in range(10)) + Counter(
        (o, f"v{o}, with comma\nand a line") for o in range(20, 30)  # ten records of two lines each
    )
    assert back == want
    with pytest.raises(ValueError):
        ArchiveIngest(spark, path, fmt=PARTITIONED).start(s.df(), checkpoint_path=f"{scratch}/cp2")


def test_kafka_options():
    opts = kafka_options(
        "broker:9092", "hotel-bookings", starting_offsets={"hotel-bookings": {1: 5, 0: 23}},
        max_offsets_per_trigger=10_000, group_id="archive",
    )
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "hotel-bookings"
    assert opts["startingOffsets"] == '{"hotel-bookings":{"0":23,"1":5}}'
    assert json.loads(opts["startingOffsets"]) == {"hotel-bookings": {"0": 23, "1": 5}}
    assert opts["maxOffsetsPerTrigger"] == "10000"
    assert opts["kafka.group.id"] == "archive"
    assert "key.deserializer" not in opts and "auto.offset.reset" not in opts


def test_kafka_options_by_time():
    opts = kafka_options("broker:9092", ["a", "b"], starting_timestamp_ms=1_778_198_400_000)
    assert opts["subscribe"] == "a,b"
    assert opts["startingTimestamp"] == "1778198400000"
    assert "startingOffsets" not in opts


def test_golden_run_of_the_legacy_ingest(spark, scratch):
    path = f"{scratch}/hotels10"
    assert not os.path.exists(path)
    job = ingest_legacy(spark, path)
    assert job.recover_flat_start() == 0
    s = Stream(spark, f"{scratch}/in")
    s.add([record("hotels10", 0, i, m.encode(), key=None) for i, m in enumerate(HOTELS10)])
    job.run_available_now(s.df(), checkpoint_path=f"{scratch}/cp")
    assert os.path.exists(path)
    lines = [tuple(r) for r in scan_raw_lines(spark, path).collect()]
    assert len(lines) == 10
    assert sorted(lines, key=lambda r: int(r[0])) == [(str(i), m) for i, m in enumerate(HOTELS10)]
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    assert hashlib.sha256(open(files[0], "rb").read()).hexdigest() == HOTELS10_SHA256
    assert ingest_legacy(spark, path).recover_flat_start() == 10


def test_kafka_start_map_from_the_archive(spark, scratch):
    path = f"{scratch}/archive"
    rows = [("orders", p, o, "v") for p in (0, 1) for o in range(3 + p)]
    write_archive(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), path)
    job = ArchiveIngest(spark, path)
    assert json.loads(job.kafka_starting_offsets("orders", [0, 1, 2])) == {"orders": {"0": 3, "1": 4, "2": -2}}
    assert job.kafka_starting_offsets("orders") == "earliest"
    held = {0: 9, 1: 2, 2: 5}  # the broker has dropped what partition 0 would go on with
    assert json.loads(job.kafka_starting_offsets("orders", held)) == {"orders": {"0": 9, "1": 4, "2": -2}}
    missing = ArchiveIngest(spark, f"{scratch}/missing")
    assert missing.kafka_starting_offsets("orders", [1, 0]) == '{"orders":{"0":-2,"1":-2}}'


@settings(max_examples=3, deadline=None)
@given(
    cuts=st.lists(st.integers(min_value=1, max_value=99), min_size=1, max_size=3, unique=True),
    again=st.lists(st.integers(min_value=0, max_value=99), max_size=8),
)
def test_any_cut_points_and_restarts_give_one_clean_archive(spark, cuts, again):
    scratch = tempfile.mkdtemp(prefix="tidemark-law-")
    rows = log(partitions=2, n=60)
    s = Stream(spark, f"{scratch}/in")
    bounds = [0, *sorted(c for c in cuts if c < len(rows)), len(rows)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        piece = rows[a:b] + [rows[j] for j in again if a <= j < b]  # made-up redeliveries
        if piece:
            s.add(piece)
        ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df(2), checkpoint_path=f"{scratch}/cp{i}")
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)


def test_a_batch_takes_several_small_files(spark, scratch):
    rows = log(partitions=1, n=60)
    s = Stream(spark, f"{scratch}/in")
    for k in range(0, len(rows), 10):
        s.add(rows[k : k + 10])
    job = ArchiveIngest(spark, f"{scratch}/archive")
    batches = job.run_available_now(file_stream(spark, f"{scratch}/in/*/*.parquet"), checkpoint_path=f"{scratch}/cp")
    assert len(batches) == 1
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)


def test_several_tasks_write_a_small_batch_of_many_partitions(spark, scratch):
    rows = log(partitions=16, n=10)
    s = Stream(spark, f"{scratch}/in")
    s.add(rows)
    ArchiveIngest(spark, f"{scratch}/archive").run_available_now(s.df())
    written = [os.path.basename(f) for f in glob.glob(f"{scratch}/archive/topic=*/partition=*/*.csv")]
    assert len(written) == 16
    assert len({f.split("-")[1] for f in written}) > 1
    assert archive_rows(spark, f"{scratch}/archive") == decoded(rows)


def test_streams_side_by_side_leave_the_archive_of_one(spark, scratch):
    rows, parts = log(partitions=4, n=60), []
    write_archive(spark.createDataFrame([("orders", 1, 20, "old")], "topic string, partition int, offset long, value string"), f"{scratch}/archive")
    for k in range(4):
        s = Stream(spark, f"{scratch}/in{k}")
        own = [r for r in rows if r[3] == k]
        for a in range(0, len(own), 10):
            s.add(own[max(0, a - 2) : a + 10])  # two records come again in the next batch
        parts.append(s.df())
    run = ArchiveIngest(spark, f"{scratch}/archive").run_available_now(parts, checkpoint_path=f"{scratch}/cp")
    want = decoded([r for r in rows if r[3] != 1 or r[4] > 20])
    assert len({b.batch_id for b in run}) == len(run) > 16
    assert max(b.rows for b in run) == 10 and sum(b.rows for b in run) == sum(want.values())
    assert archive_rows(spark, f"{scratch}/archive") == want + Counter([("orders", 1, 20, "old")])
    assert os.listdir(f"{scratch}/archive/_temporary") == []
    assert ArchiveIngest(spark, f"{scratch}/archive").run_available_now(parts, checkpoint_path=f"{scratch}/cp") == []
