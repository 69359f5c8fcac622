"""Jobs without reference SQL, checked against brute force over the same tables."""

import random
from collections import Counter

import pytest

from tests.conftest import tables_dir
from tests.expect import distinct_records, latest_value_per_key, load, reconcile, text
from tests.rows import diff, spark_rows
from tidemark.operators.messages import split_messages
from tidemark.operators.records import from_first_sought, seek
from tidemark.plans import archive_reports, record_checks, streams

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("sf", SCALES)
def test_decode_and_project_records(spark, sf):
    folder = tables_dir(sf)
    recs = load(folder, "topic_records")
    want = Counter(
        (text(r["key"]), text(r["value"]), r["topic"], r["partition"], r["offset"]) for r in recs
    )
    got = spark_rows(streams.decode_records(spark, folder).drop("timestamp", "timestampType"))
    assert got == want, diff(got, want)
    projected = spark_rows(streams.project_records(spark, folder))
    assert projected == Counter((r["offset"], text(r["value"])) for r in recs)


@pytest.mark.parametrize("sf", SCALES)
def test_valid_payloads_encode_back_to_their_bytes(spark, sf):
    folder = tables_dir(sf)
    decoded = streams.decode_records(spark, folder).collect()
    raw = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in load(folder, "topic_records")}
    for row in decoded:
        b = raw[(row["topic"], row["partition"], row["offset"])]
        if b is None:
            assert row["value"] is None
            continue
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            assert "�" in row["value"]
        else:
            assert row["value"].encode("utf-8") == b


@pytest.mark.parametrize("sf", SCALES)
def test_reconcile_archive(spark, sf):
    folder = tables_dir(sf)
    got = spark_rows(archive_reports.reconcile_archive(spark, folder))
    want = reconcile(folder)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("sf", SCALES)
def test_reconcile_summary_adds_up(spark, sf):
    folder = tables_dir(sf)
    detail = reconcile(folder)
    for r in archive_reports.reconcile_summary(spark, folder).collect():
        assert r["archived_rows"] - r["unexpected"] == r["expected_rows"] - r["missing"]
        key = (r["topic"], r["partition"])
        assert r["missing"] == sum(n for k, n in detail.items() if k[:2] == key and k[-1] == "missing")
        assert r["unexpected"] == sum(n for k, n in detail.items() if k[:2] == key and k[-1] == "unexpected")


@pytest.mark.parametrize("sf", SCALES)
def test_latest_value_per_key(spark, sf):
    folder = tables_dir(sf)
    got = spark_rows(record_checks.latest_value_per_key(spark, folder))
    want = latest_value_per_key(folder, "rate-updates")
    assert got == want, diff(got, want)


@pytest.mark.parametrize("sf", SCALES)
def test_distinct_keys_within_five_percent(spark, sf):
    folder = tables_dir(sf)
    exact = {}
    for r in load(folder, "topic_records"):
        exact.setdefault(r["topic"], set())
        if r["key"] is not None:
            exact[r["topic"]].add(bytes(r["key"]))
    got = {r["topic"]: r["approx_keys"] for r in record_checks.distinct_keys_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for topic, keys in exact.items():
        assert abs(got[topic] - len(keys)) <= 0.05 * len(keys)


@pytest.mark.parametrize("sf", SCALES)
def test_value_length_quantiles_rank_within_one_percent(spark, sf):
    folder = tables_dir(sf)
    lengths = {}
    for (t, _, _), r in distinct_records(load(folder, "topic_records")).items():
        if r["value"] is not None:
            lengths.setdefault(t, []).append(len(r["value"]))
    for row in record_checks.value_length_quantiles_approx(spark, folder).collect():
        xs = lengths[row["topic"]]
        n = len(xs)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in xs
            assert sum(x <= v for x in xs) >= int((q - 0.01) * n)
            assert sum(x >= v for x in xs) >= int((1 - q - 0.01) * n)


def split_fields(message):
    """Fields of a message, or None if it is malformed."""
    fields, at = [], 0
    while True:
        if message[at : at + 1] == '"':
            field, at = "", at + 1
            while message[at : at + 1] != '"' or message[at : at + 2] == '""':
                if at >= len(message):
                    return None
                field, at = field + message[at], at + (2 if message[at] == '"' else 1)
            at += 1
        else:
            end = message.find(",", at)
            end = len(message) if end < 0 else end
            field, at = message[at:end], end
        fields.append(field)
        if at == len(message):
            return fields
        if message[at] != ",":
            return None
        at += 1


def test_messages_split_into_fields(spark):
    rng = random.Random(2)
    parts = ['"', '""', ",", "\n", "a", " b", "é", "\r\n", '"x"']
    texts = ["", ",", '"', '""', '"a\n', '"a"b', "a,", "😀,b", None] + ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(800)]
    texts.append('"' + 'long ""text"", ' * 20_000 + '"')
    rows = spark.createDataFrame([(0, k, x) for k, x in enumerate(texts)], "partition int, offset long, value string")
    found = {r["offset"]: r for r in split_messages(rows.union(rows)).collect()}
    assert len(found) == len(texts)
    for k, x in enumerate(texts):
        assert found[k]["fields"] == (None if x is None else split_fields(x)), repr(x)[:80]
        assert (found[k]["reason"] is None) == (x is None or split_fields(x) is not None)


@pytest.mark.parametrize("sf", SCALES)
def test_archive_to_table(spark, sf):
    folder = tables_dir(sf)
    archive = {(a["partition"], a["offset"]): a["value"] for a in load(folder, "archive_rows") if a["topic"] == "hotel-bookings"}
    got = {(r[0], r[1]): r[2] for r in archive_reports.archive_to_table(spark, folder).collect()}
    want = {k: None if v is None else split_fields(v) for k, v in archive.items()}
    good = {k for k, v in want.items() if archive[k] is None or v is not None}
    assert set(got) == good
    assert sf == "odd" or all(got[k] == want[k] for k in good)


@pytest.mark.parametrize("sf", SCALES)
def test_replay_from_positions(spark, sf):
    folder = tables_dir(sf)
    starts = {(p["topic"], p["partition"]): p["offset"] for p in load(folder, "seek_positions")}
    recs = distinct_records(load(folder, "topic_records"))
    want = {k for k in recs if (start := starts.get(k[:2], -1)) != -1 and k[2] >= start}
    rows = streams.ingest_from_positions(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r)[:3] for r in rows} == want


def test_a_seek_gives_its_source_the_smallest_starts(spark, scratch):
    rows = spark.range(1000).selectExpr("if(id % 2 = 0, 'a', 'b') AS topic", "int(id % 4) AS partition", "id AS offset", "id AS value")
    rows.write.parquet(f"{scratch}/records")
    made = spark.read.parquet(f"{scratch}/records")
    positions = spark.createDataFrame([("a", 0, 900), ("a", 2, 950), ("b", 1, -1), ("none", 0, -2)], "topic string, partition int, offset long")
    near = from_first_sought(made, positions)
    assert "GreaterThanOrEqual(offset,900)" in near._jdf.queryExecution().toString()
    assert near.count() == 50 and seek(near, positions).exceptAll(seek(made, positions)).count() == 0
    assert seek(near, positions).count() == seek(made, positions).count() == 25 + 13
    assert from_first_sought(made, positions.where("false")).count() == 0
