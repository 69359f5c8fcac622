"""The CSV archive: exact round trips, the older default-option format, layouts."""

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import decode_utf8
from tidemark.sources import (
    FLAT,
    LEGACY,
    PARTITIONED,
    ArchiveLayoutError,
    ArchiveNotFound,
    append_batch,
    layout_of,
    read_archive,
    scan_raw_lines,
    write_archive,
)

# Made-up payloads that CSV tends to alter: null, empty text, blanks at the ends,
# separators, quotes, backslashes, every kind of line break, non-ASCII text, control
# characters and the text a null marker might use.
EDGE_VALUES = [
    None, "", "  pad  ", "a,b", 'say "hi"', "back\\slash", "l1\nl2", "c1\r\nc2", "żółć 日本",
    "tail,\\", "\\N", "r1\rr2", "\u0001", "\u0000", '"', '\\"x', " ", "\t", "😀", "x" * 12000,
]

# The golden input of ten hotel messages (unparsed, comma-separated) and the SHA-256 of the flat
# default-option archive that holds them at offsets 0 to 9.
HOTELS10 = [
    "0,195,2,0,8803,0,3,151,1236,82",
    "1,66,3,0,12009,,1,0,9,6/26/2015",
    "2,66,2,0,12009,1,2,50,368,95",
    "3,3,2,3,66,0,6,105,35,25",
    "4,3,2,3,23,0,6,105,35,82",
    "5,3,2,3,3,0,6,105,35,8",
    "6,3,2,0,3,1,6,105,35,15",
    "7,23,2,1,23,0,3,151,1236,30",
    "8,23,2,1,8278,0,2,50,368,91",
    "9,23,2,1,8278,0,2,50,368,0",
]
HOTELS10_SHA256 = "5bcc4093c9bca323c6a769c1e12df3d48ea486536c884b402e5617430f0bc233"


def edge_rows(spark, topic="t.x", partition=0):
    rows = [(topic, partition, i, v) for i, v in enumerate(EDGE_VALUES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value string")


def test_many_partitions_are_listed_once_by_few_tasks(spark, scratch):
    path, folders = f"{scratch}/archive", 8 * spark.sparkContext.defaultParallelism + 40
    rows = spark.range(0, folders, 1, 1).selectExpr("'t' AS topic", "int(id) AS partition", "id AS offset", "'v' AS value")
    write_archive(rows, path)
    tracker, group = spark.sparkContext.statusTracker(), f"listing {scratch}"

    def tasks(call):
        spark.sparkContext.setJobGroup(f"{group} {call.__name__}", "listing")
        call(spark, path)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs = tracker.getJobIdsForGroup(f"{group} {call.__name__}")
        return [tracker.getStageInfo(k).numTasks for j in jobs for k in tracker.getJobInfo(j).stageIds]

    assert tasks(layout_of) == []
    assert tasks(read_archive) == [4 * spark.sparkContext.defaultParallelism]
    assert read_archive(spark, path).count() == folders


def test_partitioned_archive_round_trips_every_payload(spark, scratch):
    path = f"{scratch}/archive"
    write_archive(edge_rows(spark).coalesce(1), path)
    back = {r["offset"]: r["value"] for r in read_archive(spark, path).collect()}
    assert back == dict(enumerate(EDGE_VALUES))


def test_flat_exact_archive_round_trips_every_payload(spark, scratch):
    path = f"{scratch}/flat"
    write_archive(edge_rows(spark).select("offset", "value"), path, FLAT)
    back = {r["offset"]: r["value"] for r in read_archive(spark, path, FLAT).collect()}
    assert back == dict(enumerate(EDGE_VALUES))


def test_legacy_archive_trims_and_loses_empty_text(spark, scratch):
    path = f"{scratch}/legacy"
    write_archive(edge_rows(spark).select("offset", "value").coalesce(1), path, LEGACY)
    back = {r["offset"]: r["value"] for r in read_archive(spark, path, LEGACY).collect()}
    assert len(back) == len(EDGE_VALUES)
    for i, v in enumerate(EDGE_VALUES):
        kept = None if v is None else v.strip("".join(map(chr, range(0x21)))) or None
        assert back[i] == kept, (i, v, back[i])


def test_raw_line_scan_splits_multi_line_values(spark, scratch):
    path = f"{scratch}/legacy"
    write_archive(edge_rows(spark).select("offset", "value").coalesce(1), path, LEGACY)
    lines = scan_raw_lines(spark, path)
    assert lines.columns == ["_c0", "_c1"]
    breaks = sum(v.count("\n") + v.count("\r") - v.count("\r\n") for v in EDGE_VALUES if v)
    assert lines.count() == len(EDGE_VALUES) + breaks


def test_legacy_write_gives_the_expected_archive_bytes(spark, scratch):
    path = f"{scratch}/hotels10"
    batch = spark.createDataFrame(list(enumerate(HOTELS10)), "offset long, value string")
    append_batch(batch, path, LEGACY)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    data = open(files[0], "rb").read()
    assert hashlib.sha256(data).hexdigest() == HOTELS10_SHA256
    assert read_archive(spark, path, LEGACY).count() == 10


def test_empty_batch_writes_no_file(spark, scratch):
    path = f"{scratch}/archive"
    assert append_batch(edge_rows(spark).where("false"), path) == 0
    assert not os.path.exists(path)
    assert append_batch(edge_rows(spark), path) == len(EDGE_VALUES)
    assert append_batch(edge_rows(spark).where("false"), path) == 0
    files = [f for _, _, fs in os.walk(path) for f in fs if not f.startswith(".")]
    assert len(files) == 1 and files[0].endswith(".csv")


def test_append_never_rewrites_files(spark, scratch):
    path = f"{scratch}/archive"
    append_batch(edge_rows(spark), path)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.csv", recursive=True)}
    append_batch(edge_rows(spark), path)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.csv", recursive=True)}
    assert all(after[f] == t for f, t in before.items())
    assert len(after) == 2 * len(before)
    assert read_archive(spark, path).count() == 2 * len(EDGE_VALUES)


def test_layouts_do_not_mix(spark, scratch):
    flat, parted = f"{scratch}/flat", f"{scratch}/parted"
    write_archive(edge_rows(spark).select("offset", "value"), flat, LEGACY)
    write_archive(edge_rows(spark), parted)
    assert layout_of(spark, flat) == "flat"
    assert layout_of(spark, parted) == "partitioned"
    assert layout_of(spark, f"{scratch}/missing") is None
    with pytest.raises(ArchiveLayoutError):
        write_archive(edge_rows(spark), flat)
    with pytest.raises(ArchiveLayoutError):
        write_archive(edge_rows(spark).select("offset", "value"), parted, LEGACY)
    with pytest.raises(ArchiveLayoutError):
        read_archive(spark, flat)
    with pytest.raises(ArchiveNotFound):
        read_archive(spark, f"{scratch}/missing")


def test_topic_names_survive_directory_encoding(spark, scratch):
    path = f"{scratch}/archive"
    names = ["a/b", "x=y", "100", "sp ace", "%25", "ü.v2"]
    rows = [(n, 3, 7, n) for n in names]
    write_archive(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"), path)
    back = {(r["topic"], r["partition"], r["value"]) for r in read_archive(spark, path).collect()}
    assert back == {(n, 3, n) for n in names}


def test_decode_follows_the_replacement_practice(spark):
    # Made-up byte strings: valid text, a stray FF, cut and overlong sequences, surrogates.
    cases = [b"a\xffb", b"\xe2\x82", b"\xe2\x82b", b"\xed\xa0\x80x", b"\xc0\xafz", b"\xf0\x9f\x98",
             b"\xf4\x90\x80\x80", b"\xfe\xfe", "ok 日".encode(), b"", None, b"\x80\x80", b"\xef\xbf\xbf"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, b binary")
    got = {r["i"]: r["s"] for r in df.select("i", decode_utf8("b").alias("s")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == (None if c is None else c.decode("utf-8", "replace"))
    assert got[0] == "a�b"


def test_crlf_in_the_first_value_of_a_file_survives(spark, scratch):
    # Made-up payloads: a file whose first record holds CR LF inside its quotes.
    vals = [(0, 'a "q"\r\nb'), (1, "x\ry"), (2, "c1\r\nc2"), (3, None), (4, "")]
    for fmt, name in ((FLAT, "flat"), (LEGACY, "legacy")):
        path = f"{scratch}/{name}"
        write_archive(spark.createDataFrame(vals, "offset long, value string").coalesce(1), path, fmt)
        back = {r["offset"]: r["value"] for r in read_archive(spark, path, fmt).collect()}
        want = dict(vals) if fmt.exact else {**dict(vals), 4: None}
        assert back == want, name
