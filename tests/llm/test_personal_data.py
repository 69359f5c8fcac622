"""Personal data: patterns against plain regular expressions, and what the tagger adds. All data here is made up for the tests."""

import random
import re

import numpy as np
import pytest

from tidemark.llm.char_tagger import SHARED, WINDOW, CharTagger, windows
from tidemark.llm.personal_data import find_personal_data, passes_luhn, pattern_spans, scan_personal_data

SCHEMA = "doc_id long, text string, id string, spans string"  # two names the operator uses too


def plain_patterns(text):
    """The patterns as simple expressions, which take quadratic time on long runs."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    return found + [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    pieces = ["a", "@", ".", "-", " ", "+", "1", "25", "256", "x.y", "4111 1111 1111 1111", "4111111111111111", "(", "é", "com", "%", "007", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        assert pattern_spans(text) == plain_patterns(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_runs_take_linear_time():
    for text in ("x" * 2_000_000, "1" * 300_000 + ".", "+" * 500_000, "a@" * 500_000, "1." * 500_000):
        pattern_spans(text)


def test_learning_follows_the_likelihood():
    """The change that learning computes for a weight is the slope of the likelihood."""
    tagger = CharTagger.new(["outside", "a", "b"], hidden=3, seed=4)
    x = np.random.default_rng(0).integers(1, 130, (6, 2)).astype(np.int16)
    gold = np.random.default_rng(1).integers(0, 3, (6, 2))

    def likelihood():
        scores = tagger.scores(x).transpose(0, 2, 1).astype(float)
        total = 0.0
        for k in range(2):
            paths = np.zeros(1)
            own, ways = 0.0, scores[0, k] + tagger.w["first"]
            for t in range(6):
                own += scores[t, k, gold[t, k]] + (tagger.w["moves"][gold[t - 1, k], gold[t, k]] if t else tagger.w["first"][gold[0, k]])
                if t:
                    ways = np.log(np.exp(ways[:, None] + tagger.w["moves"]).sum(axis=0)) + scores[t, k]
            paths = np.log(np.exp(ways).sum())
            total += own - paths
        return total

    traces = {"ahead": [], "back": []}
    change, grown = tagger._chain_change(tagger.scores(x, traces).transpose(0, 2, 1), gold, x > 0)
    for way, trace in traces.items():
        grown |= tagger._direction_change(x, way, trace, change)
    for name, at in (("ahead_own", (0, 1, 2)), ("back_own", (2, 0, 1)), ("ahead_in", (3, x[2, 0], 1)), ("back_in", (1, x[3, 1], 0)), ("back_out", (2, 1))):
        before, around = tagger.w[name][at], []
        for step in (0.01, -0.01):
            tagger.w[name][at] = before + step
            around.append(likelihood())
        tagger.w[name][at] = before
        assert grown[name][at] == pytest.approx((around[0] - around[1]) / 0.02, abs=0.01), name


def test_windows_cover_texts_and_neighbours_do_not_matter():
    texts = ["", "a", "b" * WINDOW, "c" * (WINDOW + 1), "d" * 5000]
    x, owner, start = windows(texts)
    for k, text in enumerate(texts):
        shown = np.zeros(len(text), bool)
        for w in np.flatnonzero(owner == k):
            shown[start[w] : start[w] + WINDOW] = True
        assert shown.all()
    assert SHARED < WINDOW
    tagger = CharTagger.new(["outside", "a"], seed=2)
    alone = [x[1:] for x in tagger.spans(["some words 123"])]
    assert alone == [x[1:] for x in tagger.spans(["z" * 999, "some words 123"]) if x[0] == 1]


@pytest.fixture(scope="module")
def letters():
    """Made-up letters with personal data between random words."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghilmnoprstuy") for _ in range(rng.randrange(2, 9))) for _ in range(300)]

    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))

    def digits(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    texts = []
    for _ in range(60):
        card = next(x for x in iter(lambda: "4" + digits(15), None) if passes_luhn(x))
        data = [f"{rng.choice(words)}.{digits(2)}@{rng.choice(words)}.example.org", f"{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}.7", card, f"+1 ({digits(3)}) 555-{digits(4)}"]
        texts += [f"{some(30)} {x} {some(20)}" for x in data] + [some(60)]
    return texts


def test_tagger_finds_forms_that_the_patterns_miss(spark, letters):
    new = ["we said (415) 555-0199 to them", "write to mona.lee (at) example.org now", "call +1 (269) 555-3296 4524132264652876 and go", "nobody wrote anything of the kind here"]
    rows = [(k, text, None, "x") for k, text in enumerate(letters + new + ["", None, new[0] * 3000])] + [(None, new[1], None, None), (0, new[0], None, None)]
    got = scan_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    spans = {r["doc_id"]: r["spans"] for r in got if r["doc_id"]}
    for k, text, *_ in rows[1 : len(letters)]:
        assert [tuple(s) for s in spans[k] if not s["kind"].startswith("likely")] == pattern_spans(text)
    n = len(letters)
    for k in range(3):
        assert any(s["kind"].startswith("likely") for s in spans[n + k]), new[k]
    assert spans[n + 3] == spans[n + 4] == spans[n + 5] == []
    clean = [k for k in range(4, n, 5) if spans[k]]
    assert len(clean) <= 1


def test_without_examples_only_the_patterns_are_used(spark):
    got = scan_personal_data(spark.createDataFrame([(1, "nothing here", None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, [])]
    assert scan_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_personal_data(["a@b.co"], None) == [[(0, 6, "email")]]
