"""Blocked ordered scans equal a plain scan of each partition, across block boundaries."""

import random

import pytest

from tidemark.operators.ordered import with_next, with_prior_max


def made_up_offsets(seed):
    rng = random.Random(seed)
    rows = []
    for topic in ("a", "b"):
        for partition in range(3):
            offset = rng.randrange(0, 50)
            for _ in range(rng.randrange(0, 60)):
                offset += rng.choice([1, 1, 1, 2, 5, 17])
                value = rng.choice([None, rng.randrange(-100, 100)])
                rows.append((topic, partition, offset, value))
    return rows


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("block_bits", [0, 2, 5])
def test_blocked_scans_match_brute_force(spark, seed, block_bits):
    rows = made_up_offsets(seed)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    got_next = {
        (r["topic"], r["partition"], r["offset"]): r["next_offset"]
        for r in with_next(df, block_bits=block_bits).collect()
    }
    got_prior = {
        (r["topic"], r["partition"], r["offset"]): r["prior_max"]
        for r in with_prior_max(df, "v", block_bits=block_bits).collect()
    }
    groups = {}
    for t, p, o, v in rows:
        groups.setdefault((t, p), []).append((o, v))
    for (t, p), items in groups.items():
        items.sort()
        for i, (o, _) in enumerate(items):
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            earlier = [v for _, v in items[:i] if v is not None]
            assert got_next[(t, p, o)] == nxt
            assert got_prior[(t, p, o)] == (max(earlier) if earlier else None)
