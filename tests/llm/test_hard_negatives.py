"""Exact scores and hard negatives against brute force. All vectors here are made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import Residues, exact_scores, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score string"  # two names the operator uses too


def test_scores_are_exact():
    rng = np.random.default_rng(0)
    for width, top in ((1, 5), (64, 256), (64, 1 << 27), (700, 1 << 20), (3000, 100_000), (0, 1)):
        a, b = (rng.integers(-top, top, (n, width), endpoint=True) for n in (7, 30))
        a[0], b[0] = top, -top
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert exact_scores(Residues(a), Residues(b)).tolist() == want


def brute_force(rows, every):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in whole:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in whole)
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            fits = [(t, k) for t, k, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(i, j, rank, k, -s, -t) for rank, (t, k) in enumerate(fits, 1)]
    return sorted(out)


def test_negatives_match_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        v = [round(rng.gauss(0, 0.4) + 0.3 * (i % 3), 1 if i % 2 else 3) for _ in range(rng.choice([6, 6, 6, 4]))]
        rows.append((i, np.float32(v).tolist(), 1 if i % 3 else rng.randrange(4), "x", None))
    nan, inf = float("nan"), float("inf")
    rows += [(500, None, 1, None, None), (510, [0.5, None], 1, None, None), (520, [nan], 1, None, None), (530, [inf, 1.0], 2, None, None), (540, [1.0] * 6, None, None, None)]
    rows += [(None, [1.0] * 6, 1, None, None), (550, [], 2, None, None), (560, [0.0] * 6, 3, None, None), rows[10], rows[10], rows[7]]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
