"""Conversation repair against a search over all edit sequences. All chat turns here are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm.conversation_repair import cheapest_repair, repair_conversations, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, chat string, place string"  # two names the operator uses too
VALID = re.compile(r"(s?(ua)+)?")


def fault_letters(rows):
    seen, out = set(), ""
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        out += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
    return out


def search(rows):
    """Try edit sequences in order of (cost, letters); the first that ends in a legal role order is the answer."""
    faults = fault_letters(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, k, roles, out = heapq.heappop(heap)
        if k == len(rows) and VALID.fullmatch(roles):
            return cost, audit, list(out)
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        state = (k, roles[-1:], bool(roles))
        if state in done:
            continue
        done.add(state)
        for name in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", k, roles + name[0], (*out, (name, ""))))
        if k < len(rows):
            _, role, text = rows[k]
            heapq.heappush(heap, (cost + 2, audit + "D", k + 1, roles, out))
            if faults[k] in "t-":
                stay = cost + 5 * (faults[k] == "t")
                heapq.heappush(heap, (stay, audit + "K", k + 1, roles + (role[:1] or "-"), (*out, (role, text))))
                for name in ("user", "assistant"):
                    heapq.heappush(heap, (stay + 1, audit + "R", k + 1, roles + name[0], (*out, (name, text))))


def test_repair_matches_a_search_over_all_edits():
    rng = random.Random(3)
    for _ in range(400):
        rows = [(0, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice("abcdefgh ") + rng.choice(["", ".", "."])) for _ in range(rng.randrange(8))]
        cost, digits = cheapest_repair("".join(r[:1] if r[:1] in set("sua") else "-" for _, r, _ in rows), fault_letters(rows))
        want = search(rows)
        assert (cost, digits.translate({48: "", 49: "D", 50: "I", 51: "K", 52: "R"})) == want[:2], rows


def test_halved_conversations_give_the_same_repair(monkeypatch):
    rng = random.Random(4)
    roles, faults = ("".join(rng.choice(x) for _ in range(300)) for x in ("suaua-", "-----tbd"))
    halved = cheapest_repair(roles, faults)
    monkeypatch.setattr("tidemark.llm.conversation_repair.WHOLE", 1000)
    assert cheapest_repair(roles, faults) == halved


@pytest.fixture(scope="module")
def chats(spark):
    rng = random.Random(7)
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 9)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                text = rng.choice(["Yes.", "No", "", " \n", "Why?", "Well.", "é 中文!", f"t{turn}."])
                rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["system", "user", "assistant", "assistant", None]), text, "x", None))
    rows += [(99, k, ("user", "assistant")[k % 2], f"line {k}.", None, "y") for k in range(3000) if k % 700]
    rows += [(None, 0, "user", "Alone.", None, None)] * 3 + [(98, 0, "user", None, None, None)]
    return rows


def test_conversations_match_brute_force(spark, chats):
    reports, repaired = repair_conversations(spark.createDataFrame(chats, SCHEMA).repartition(5))
    got = {r["chat"]: r for r in reports.collect()}
    assert sum(r["conv_id"] is None for r in got.values()) == 3
    messages = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r["place"], r["step"])):
        messages[r["chat"]].append((r["role"], r["text"]))
    sums = {r["chat"]: r["sha256"] for r in transcript_digests(repaired).collect()}
    assert set(sums) == set(messages)
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in chats:
        if conv is not None:
            groups[conv].append((turn, role or "", text or ""))
    by_id = {r["conv_id"]: r for r in got.values()}
    for conv, rows in groups.items():
        rows.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2].encode()))
        r, (cost, audit, out) = by_id[conv], search(rows)
        faults, turns = fault_letters(rows), {t for t, *_ in rows if t is not None}
        initials = [x[1][:1] for x in rows]
        want = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(x) for x in "bdt"))
        assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"]) == want, conv
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert (r["cost"], r["audit"]) == (cost, audit) and messages[r["chat"]] == out, conv
        if out:
            assert sums[r["chat"]] == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()


def test_empty_table(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == transcript_digests(repaired).count() == 0
