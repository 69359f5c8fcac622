"""Brute-force expectations computed in plain Python from the Parquet tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def distinct_records(recs: list[dict]) -> dict[tuple, dict]:
    out = {}
    for r in recs:
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def ingest(tables_dir: str, topic: str | None) -> Counter:
    """The archive after one ingest run: existing rows plus new records from each partition's start."""
    archive = [a for a in load(tables_dir, "archive_rows") if topic is None or a["topic"] == topic]
    recs = [r for r in load(tables_dir, "topic_records") if topic is None or r["topic"] == topic]
    start = {}
    for a in archive:
        k = (a["topic"], a["partition"])
        start[k] = max(start.get(k, -1), a["offset"] + 1)
    rows = Counter((a["topic"], a["partition"], a["offset"], a["value"]) for a in archive)
    for (t, p, o), r in distinct_records(recs).items():
        if o >= start.get((t, p), o):
            rows[(t, p, o, text(r["value"]))] += 1
    return rows


def reconcile(tables_dir: str) -> Counter:
    archive = load(tables_dir, "archive_rows")
    recs = load(tables_dir, "topic_records")
    r = {}
    for a in archive:
        k = (a["topic"], a["partition"])
        r[k] = max(r.get(k, -1), a["offset"] + 1)
    expected = Counter(
        (t, p, o, text(x["value"]))
        for (t, p, o), x in distinct_records(recs).items()
        if (t, p) in r and o < r[(t, p)]
    )
    actual = Counter((a["topic"], a["partition"], a["offset"], a["value"]) for a in archive)
    out = Counter()
    for row, n in (expected - actual).items():
        out[row + ("missing",)] = n
    for row, n in (actual - expected).items():
        out[row + ("unexpected",)] = n
    return out


def latest_value_per_key(tables_dir: str, topic: str) -> Counter:
    last = {}
    for r in load(tables_dir, "topic_records"):
        if r["topic"] != topic or r["key"] is None:
            continue
        k = (r["partition"], bytes(r["key"]))
        if k not in last or r["offset"] > last[k]["offset"]:
            last[k] = r
    return Counter(
        (p, key, r["offset"], text(r["value"])) for (p, key), r in last.items() if r["value"] is not None
    )
