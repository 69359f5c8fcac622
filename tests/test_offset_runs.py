"""Runs of offsets against sets in plain Python."""

import random

from tidemark.operators.offset_runs import BLOCK_BITS, archived_runs, merge_runs, not_in_runs, with_block

ROWS = "topic string, partition int, offset long"


def runs_of(offsets):
    out = []
    for o in sorted(offsets):
        if out and o == out[-1][1] + 1:
            out[-1][1] = o
        else:
            out.append([o, o])
    return [tuple(x) for x in out]


def test_runs_and_lookups_match_sets(spark):
    rng = random.Random(0)
    size = 1 << BLOCK_BITS
    held = {
        ("a", 0): {o for o in range(size - 50, size + 50)} | {5, 6, 9} | {o for o in range(3 * size, 3 * size + 90) if o % 7},
        ("a", 1): {0},
        ("b", 0): {rng.randrange(400) for _ in range(300)},
    }
    rows = [(*k, o) for k, offsets in held.items() for o in offsets for _ in range(rng.choice([1, 1, 2]))]
    rng.shuffle(rows)
    archive = spark.createDataFrame(rows, ROWS).repartition(3)
    runs = archived_runs(archive)
    want = sorted((*k, a, b) for k, offsets in held.items() for a, b in runs_of(offsets))
    assert sorted(map(tuple, runs.collect())) == want
    parts = [archived_runs(archive.where(f"offset % 3 = {k}")) for k in range(3)]
    assert sorted(map(tuple, merge_runs(parts[0].union(parts[1]).union(parts[2]).union(runs)).collect())) == want
    asked = [(t, p, o) for t, p in [("a", 0), ("a", 1), ("b", 0), ("c", 0)] for o in (*range(0, 420), *range(size - 60, size + 60), 3 * size + 7)]
    left = not_in_runs(with_block(spark.createDataFrame(asked, ROWS)), runs, 0, 4 * size).drop("block")
    assert sorted(map(tuple, left.collect())) == sorted(x for x in asked if x[2] not in held.get(x[:2], ()))
