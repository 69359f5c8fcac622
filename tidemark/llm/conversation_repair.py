"""Repair of logged conversations: the cheapest edits that make the roles of a damaged log alternate again.

A repaired conversation may open with one system message, and then user and
assistant take turns, the assistant having the last word. Messages can be
kept, given another role, deleted, or inserted with an empty text; each edit has
a cost (``COSTS``). Of equally cheap repairs the one whose letters (D, I, K, R)
come first in the alphabet is taken, so the outcome never depends on chance.

Cost and letters are one integer. Its high digits are the cost; below them each
message has two octal digits, an optional insertion and its own letter, filled
up with zeros. As such a pair always ends with the message's own letter, no pair is
the beginning of another, and comparing the integers compares the letters
as text. So a shortest path over (message, last role) with plain minimum finds the
repair, and the letters are read off the sum. Long conversations are halved
and the parts' path tables joined, which keeps the work near-linear.

Spark sorts all messages by conversation and turn over all tasks and numbers
them; repeats are found by a grouping on text hashes. A conversation comes
together only as two letters per message, never with its texts. A conversation
may hold some ten million messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import keep, map_batches

#: What each edit costs; a truncated message that stays adds its own.
COSTS = {"delete": 2, "insert": 5, "rerole": 1, "truncated": 5}

#: Messages are handled in blocks of 2 ** BLOCK_BITS.
BLOCK_BITS = 8
#: Longer conversations are halved.
WHOLE = 128

START, SYSTEM, USER, ASSISTANT = range(4)
#: Role letters that may follow each state, and the state they lead to.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role an inserted or changed message takes in each state.
TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = {ord(digit): letter for digit, letter in zip("01234", ["", "D", "I", "K", "R"])}
#: Insertions that complete a conversation after its last message: state -> (cost, two digits).
ENDING = {START: (0, 0), ASSISTANT: (0, 0), USER: (COSTS["insert"], INSERT << 3), SYSTEM: (2 * COSTS["insert"], INSERT << 3 | INSERT)}


@cache
def choices(role: str, fault: str) -> list[tuple[int, int, int, int]]:
    """(state before, state after, cost, two digits) of all edits of a message with this role letter and fault letter."""
    out = [(state, state, COSTS["delete"], DELETE << 3) for state in FOLLOWS]
    if fault in "bd":
        return out
    stay = COSTS["truncated"] if fault == "t" else 0
    for state in FOLLOWS:
        for at, cost, first in ((state, stay, None), (TURN[state], stay + COSTS["insert"], INSERT)):
            own = [(TURN[at], cost + COSTS["rerole"], REROLE)]
            if role in FOLLOWS[at]:
                own.append((FOLLOWS[at][role], cost, KEEP))
            out += [(state, to, price, letter << 3 if first is None else first << 3 | letter) for to, price, letter in own]
    return out


def _paths(messages: list[tuple[str, str]], start: int) -> dict[int, int]:
    """The least weight with which each state is reached from ``start``."""
    top = 6 * len(messages)
    best = {start: 0}
    for k, message in enumerate(messages, 1):
        after: dict[int, int] = {}
        for state, to, cost, digits in choices(*message):
            if state in best:
                weight = best[state] + (cost << top) + (digits << top - 6 * k)
                if to not in after or weight < after[to]:
                    after[to] = weight
        best = after
    return best


def _table(messages: list[tuple[str, str]], starts: list[int]) -> dict[int, dict[int, int]]:
    """``_paths`` from each of the given states; long lists are halved and their tables joined."""
    if len(messages) <= WHOLE:
        return {start: _paths(messages, start) for start in starts}
    half = len(messages) // 2
    left = _table(messages[:half], starts)
    right = _table(messages[half:], sorted({x for ends in left.values() for x in ends}))
    high, low = 6 * half, 6 * (len(messages) - half)
    out: dict[int, dict[int, int]] = {}
    for start, ends in left.items():
        joined = out[start] = {}
        for middle, first in ends.items():
            for to, second in right[middle].items():
                cost = second >> low
                weight = (first + (cost << high) << low) + second - (cost << low)
                if to not in joined or weight < joined[to]:
                    joined[to] = weight
    return out


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """(cost, octal digits) of the best repair: two digits per message and two for insertions at the end.

    ``roles`` has the first letter of each message's role, and ``faults`` its
    fault: b(lank), d(uplicate), t(runcated) or any other letter for none.
    """
    n = len(roles)
    ends = _table(list(zip(roles, faults)), [START])[START]
    best = min((weight + (ENDING[state][0] << 6 * n) << 6) + ENDING[state][1] for state, weight in ends.items())
    cost = best >> 6 * (n + 1)
    return cost, f"{best - (cost << 6 * (n + 1)):0{2 * (n + 1)}o}"


def edit_letters(roles: str, digits: str) -> list[str]:
    """What becomes of each message, as two letters: the role inserted before it (``.``: none), and D, K or its new role.

    The last entry has the roles inserted at the end.
    """
    out, state = [], START
    for k, role in enumerate(roles):
        letters = ""
        if digits[2 * k] == "2":
            state = TURN[state]
            letters = " sua"[state]
        own = digits[2 * k + 1] if letters else digits[2 * k]
        if own == "4":
            state = TURN[state]
        elif own == "3":
            state = FOLLOWS[state][role]
        out.append((letters or ".") + {"1": "D", "3": "K"}.get(own, " sua"[state]))
    return [*out, {"00": "", "20": "a", "22": "ua"}[digits[-2:]]]


def _repair_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = []
    for blocks in batch["blocks"].to_pylist():
        roles, faults = ("".join(b[x] for b in blocks) for x in ("roles", "faults"))
        cost, digits = cheapest_repair(roles, faults)
        edits, at = edit_letters(roles, digits), 0
        pieces = []
        for b in blocks:
            pieces.append({"first": b["first"], "edits": "".join(edits[at : at + len(b["roles"])]), "tail": ""})
            at += len(b["roles"])
        pieces[-1]["tail"] = edits[-1]
        known = [b for b in blocks if b["low"] is not None]
        shared = sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
        gaps = known[-1]["high"] - known[0]["low"] + 1 - sum(b["turns"] for b in known) + shared if known else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        rows.append((gaps, *(faults.count(x) for x in "bdt"), illegal, cost, digits.translate(LETTERS), pieces))
    types = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.struct({"first": pa.int64(), "edits": pa.string(), "tail": pa.string()}))]
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"]
    yield pa.RecordBatch.from_arrays([batch["chat"], *(pa.array(x, t) for x, t in zip(zip(*rows), types))], ["chat", *names])


def _block(place: str = "place") -> Column:
    return F.shiftright(place, BLOCK_BITS)


def repair_conversations(
    messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; returns (reports, repaired messages).

    A report has the id column, a number ``chat`` of the conversation, gaps in its turn numbers, the number
    of blank, duplicate and truncated messages (each counts by its first
    fault), pairs of neighbours with illegal roles, the repair's cost, and
    its letters (``audit``). The repaired messages have ``chat``, the id
    column, ``place`` and ``step`` (their order), role and text.

    Messages go by turn, nulls first, then by role and text. A null role or
    text counts as empty. Each row with a null id is a conversation by itself. A conversation
    that loses all messages keeps its report. An empty table gives empty tables.
    """
    own = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    columns = [F.col(id_col).alias("id"), own.alias("lone"), F.col(turn_col).cast("long").alias("turn")]
    columns += [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(to) for x, to in ((role_col, "role"), (text_col, "text"))]
    order = ["id", "lone", "turn", "role"]
    # Only the beginnings of the texts are sampled for the ranges; the sort within a range compares whole texts.
    dealt = messages.select(*columns).repartitionByRange(*order, F.substring("text", 1, 40))
    placed = keep(dealt.sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("chat", F.struct("id", "lone"))

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    hashes = [F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role", F.lit(1)).alias("h2")]
    thin = placed.select("chat", "place", "turn", F.substring("role", 1, 1).alias("role"), blank.alias("blank"), cut.alias("cut"), *hashes)
    first = thin.groupBy("chat", "h1", "h2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), "b").when(F.col("is_first").isNull(), "d").when(F.col("cut"), "t").otherwise("-")
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("-")
    marked = thin.join(first, "place", "left").select("chat", "place", "turn", role.alias("role"), fault.alias("fault"))

    blocks = marked.groupBy("chat", _block().alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "fault"))).alias("m"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    )
    letters = [F.array_join(F.col(f"m.{x}"), "").alias(f"{x}s") for x in ("role", "fault")]
    block = F.struct(F.col("m")[0]["place"].alias("first"), *letters, "low", "high", "turns")
    chats = blocks.groupBy("chat").agg(F.array_sort(F.collect_list(block)).alias("blocks"))
    kind = placed.schema["chat"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    reports = keep(map_batches(chats, _repair_batch, f"chat {kind}, {counts}, audit string, pieces array<struct<first: long, edits: string, tail: string>>"))

    pieces = reports.select("chat", F.inline("pieces")).withColumn("block", _block("first"))
    at = ((F.col("place") - F.col("first")) * 2 + 1).cast("int")

    def added(letter: Column) -> Column:
        return F.struct(F.when(letter == "u", "user").otherwise("assistant").alias("role"), F.lit("").alias("text"))

    letter = F.substring("edit", 2, 1)
    new_role = F.when(letter == "K", F.col("role")).when(letter == "u", "user").otherwise("assistant")
    out = F.concat(
        F.transform(F.filter(F.array(F.substring("edit", 1, 1)), lambda x: x != "."), added),
        F.filter(F.array(F.struct(new_role.alias("role"), "text")), lambda _: letter != "D"),
        F.transform(F.when(at + 1 == F.length("edits"), F.filter(F.split("tail", ""), lambda x: x != "")).otherwise(F.array().cast("array<string>")), added),
    )
    joined = placed.withColumn("block", _block()).join(pieces, ["chat", "block"]).withColumn("edit", F.substr("edits", at, F.lit(2)))
    repaired = joined.select("chat", "place", F.posexplode(out).alias("step", "m")).select("chat", F.col("chat.id").alias(id_col), "place", "step", "m.role", "m.text")
    return reports.select("chat", F.col("chat.id").alias(id_col), *[x for x in reports.columns if x not in ("chat", "pieces")]), repaired


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``chat, sha256``: a checksum of each repaired conversation's ``role:text`` lines.

    The lines pass in order, one at a time, so long conversations need no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(chats: list, sums: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(chats, kind), pa.array(sums, pa.string())], ["chat", "sha256"])

        chat, running, kind = None, None, None
        for batch in batches:
            kind = batch.schema.field("chat").type
            chats, sums = [], []
            for own, line in zip(batch["chat"].to_pylist(), batch["line"].to_pylist()):
                if own != chat:
                    if running:
                        chats.append(chat)
                        sums.append(running.hexdigest())
                    chat, running = own, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield out(chats, sums)
        if running:
            yield out([chat], [running.hexdigest()])

    lines = repaired.select("chat", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("chat").sortWithinPartitions("chat", "place", "step").select("chat", "line")
    return ordered.mapInArrow(digest, f"chat {repaired.schema['chat'].dataType.simpleString()}, sha256 string")
