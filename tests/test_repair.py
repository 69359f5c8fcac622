"""Archive repair against brute force."""

from collections import Counter, defaultdict

import pytest

from tests.conftest import tables_dir
from tests.expect import distinct_records, load, text
from tests.rows import diff, spark_rows
from tidemark.operators.repair import latest_version, repair_archive, repair_report, repaired_rows
from tidemark.plans import archive_reports
from tidemark.sources import files, read_archive

ROWS = "topic string, partition int, offset long, value string"


def expected(archive, records):
    """The repaired rows and, per partition, the counts of the report."""
    copies, last = defaultdict(list), {}
    for a in archive:
        copies[a["topic"], a["partition"], a["offset"]].append(a["value"])
        last[a["topic"], a["partition"]] = max(a["offset"], last.get((a["topic"], a["partition"]), -1))
    source = {k: text(r["value"]) for k, r in distinct_records(records).items() if k[2] <= last.get(k[:2], -1)}
    rows = {k: min(v, key=lambda x: (x is not None, x or "")) for k, v in copies.items()} | source
    report = defaultdict(lambda: [0, 0, 0])
    for k in rows:
        counts = report[k[:2]]
        counts[0] += k not in copies
        counts[1] += max(0, len(copies[k]) - 1) if k in copies else 0
        counts[2] += k in copies and k in source and any(v != source[k] for v in copies[k])
    return Counter((*k, v) for k, v in rows.items()), {(*k, *v) for k, v in report.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_repair_matches_brute_force(spark, sf):
    folder = tables_dir(sf)
    want, report = expected(load(folder, "archive_rows"), load(folder, "topic_records"))
    got = spark_rows(archive_reports.archive_repair(spark, folder))
    assert got == want, diff(got, want)
    tables = [spark.read.parquet(f"{folder}/{x}.parquet") for x in ("archive_rows", "topic_records")]
    assert set(map(tuple, repair_report(*tables).collect())) == report


def test_versions_and_damaged_values(spark, scratch):
    """Values here are made up: one was damaged, one is left only in the archive, one has two copies."""
    archive = spark.createDataFrame([("t", 0, 0, "only here"), ("t", 0, 1, "dam?ged"), ("t", 0, 3, ""), ("t", 0, 3, None), ("u", 0, 0, None)], ROWS)
    records = spark.createDataFrame([("t", 0, o, v) for o, v in ((1, b"good"), (2, None), (3, b""), (4, b"later"))] + [("v", 0, 0, b"x")], "topic string, partition int, offset long, value binary")
    versions = f"{scratch}/versions"
    assert latest_version(spark, versions) is None
    first = repair_archive(archive, records, versions)
    want = Counter([("t", 0, 0, "only here"), ("t", 0, 1, "good"), ("t", 0, 2, None), ("t", 0, 3, ""), ("u", 0, 0, None)])
    assert latest_version(spark, versions) == first and spark_rows(read_archive(spark, first)) == want
    assert set(map(tuple, repair_report(archive, records).collect())) == {("t", 0, 1, 1, 2), ("u", 0, 0, 0, 0)}
    assert spark_rows(repaired_rows(read_archive(spark, first), records)) == want
    files.create(spark, f"{versions}/000002/part-of-a-failed-run", "")
    assert latest_version(spark, versions) == first
    assert repair_archive(read_archive(spark, first), records, versions).endswith("000003")
