"""Document operators against brute force on small rows. All texts, keys and labels here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.conftest import tables_dir
from tidemark.llm import queries
from tidemark.llm.chat_format import render_conversations
from tidemark.llm.decontaminate import contamination, find_near_passages
from tidemark.llm.jaccard_join import near_duplicates, signatures
from tidemark.llm.license_scan import aligned, scan_licenses
from tidemark.llm.license_texts import NOTICES, TEXTS, TITLES, wordings
from tidemark.llm.merge_automaton import decode_ids, encode_texts
from tidemark.llm.quality_classifier import classify_quality
from tidemark.llm.quality_rules import apply_quality_rules, fit_rules
from tidemark.llm.secret_scan import fit_secret_model, redact_secrets, scan_secrets
from tidemark.llm.token_counts import count_tokens, ranked_vocabulary
from tidemark.llm.token_shards import WaveletMatrix, WordEncoder, document_tokens, read_token_shards, write_token_shards

SCHEMA = "doc_id long, text string, id string, signature string"  # two more columns whose names the operators use too
WORDS = [f"w{k}" for k in range(400)]


def rows_of(texts):
    return [(k, text, None, "x") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark):
    """Empty, blank, null, long and repeated texts, and ids that are null or repeated."""
    rng = random.Random(5)
    long = " ".join(rng.choice(WORDS) for _ in range(30_000))
    texts = ["", "   \n", None, "one", "One", "a b c d e", "A b c d e", "é ß 中文   x", long, long + " more", "x" * 50_000]
    rows = rows_of(texts) + [(None, "a b c d e", None, None), (0, "a b c d e", None, None), (3, "one", None, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(df):
    return df.where("false")


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for size in (4, 6, 8, 9, 12, 17, 24, 33, 60, 130, 300):
        base = [rng.choice(WORDS) for _ in range(size + 4)]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"]])
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if similar(sets[a], sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        k: (len(sets[k]), label[k]) for k in range(len(texts))
    }


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for size in [*range(4, 80), 150, 700]:
        for _ in range(40):
            one = rng.integers(0, 1 << 63, size).astype(np.uint64)
            gone = rng.integers(0, max(1, size // 5) + 1)
            other = np.concatenate([one[gone:], rng.integers(0, 1 << 63, rng.integers(0, size // 8 + 1)).astype(np.uint64)])
            if 100 * (size - gone) >= 80 * (len(other) + gone):
                assert len(np.intersect1d(signatures(one, 80), signatures(other, 80))) > 0


def test_near_duplicates_of_odd_rows(odd):
    found = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(odd).collect())
    assert found[0, 0, 0] == found[1, 0, 1] == found[2, 0, 2] == 1
    assert found[3, 1, 3] == 2 and found[4, 1, 3] == 1  # case doesn't matter
    assert found[None, 1, None] == 1 and found[0, 1, 0] == 1 and found[5, 1, 0] == 1 and found[6, 1, 0] == 1
    assert sum(n for (_, size, group), n in found.items() if size > 1000 and group == 8) == 2
    assert near_duplicates(empty(odd)).count() == 0


def test_quality_classifier_on_held_out_labels(spark):
    rows = queries.quality_scores(spark, tables_dir("sf0.01"))
    labels = spark.read.parquet(f"{tables_dir('sf0.01')}/labels.parquet")
    held = rows.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    right = {q: [r["predicted"] == q for r in held if r["quality"] == q] for q in (0, 1)}
    assert np.mean(right[1]) > 0.95 and np.mean(right[0]) > 0.8


def test_quality_classifier_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(0, 0), (5, 1), (8, 1), (8, None), (None, 1)], "doc_id long, quality int")
    for some in (labels, empty(labels)):
        scores = [r["score"] for r in classify_quality(odd, some).collect()]
        assert len(scores) == odd.count() and all(0 <= x <= 1 for x in scores)
    assert classify_quality(empty(odd), labels).count() == 0


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times, covered, seen, dup = Counter(windows), set(), set(), 0
    for k, window in enumerate(windows):
        covered |= {k, k + 1, k + 2} if times[window] > 1 else set()
    for line in (text or "").split("\n"):
        dup += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


def test_quality_rule_counts(spark, odd):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b ", "a b c\n", "\n", "é#", " ", "\t", "\x0b|"]) for _ in range(60)) for _ in range(150)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).union(odd)
    found = Counter(tuple(r)[1:] for r in apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    assert found == Counter(base_counts(r["text"]) for r in docs.select("text").collect())
    assert apply_quality_rules(empty(odd)).count() == 0


def test_rule_accuracies_follow_agreement():
    rng = np.random.default_rng(4)
    good = rng.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.85, 0.7])
    votes = np.where(rng.random((len(good), 4)) < accuracy, 1, -1) * np.where(good, 1, -1)[:, None]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, (bad, fine) = fit_rules(patterns, counts)
    assert abs(share - 0.8) < 0.03
    assert np.abs(bad[:, 0] - accuracy).max() < 0.03 and np.abs(fine[:, 2] - accuracy).max() < 0.03


def plain_verdicts(patterns, counts):
    """The same estimate with loops over texts' patterns."""
    first = {True: (0.02, 0.6, 0.38), False: (0.4, 0.5, 0.1)}
    n, share = len(patterns[0]), 0.8
    chance = {c: [list(first[c]) for _ in range(n)] for c in first}

    def good(p):
        g, b = share, 1 - share
        for r, v in enumerate(p):
            g, b = g * chance[True][r][v + 1], b * chance[False][r][v + 1]
        return g / (g + b)

    for _ in range(200):
        own = [good(p) for p in patterns]
        new = {}
        for c in first:
            weight = [k * (g if c else 1 - g) for g, k in zip(own, counts)]
            new[c] = [[(sum(w for w, p in zip(weight, patterns) if p[r] == v - 1) + 10 * first[c][v]) / (sum(weight) + 10) for v in range(3)] for r in range(n)]
        for good_rule, bad_rule in zip(new[True], new[False]):
            good_rule[0], bad_rule[2] = min(good_rule[0], bad_rule[0]), min(bad_rule[2], good_rule[2])
            for x in (good_rule, bad_rule):
                x[1] = 1 - x[0] - x[2]
        share = (sum(g * k for g, k in zip(own, counts)) + 8) / (sum(counts) + 10)
        chance = new
    return [good(p) >= 0.5 for p in patterns]


def test_verdicts_match_plain_python_and_silent_texts_stay(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    judged = apply_quality_rules(docs)
    names = [x for x in judged.columns if x.startswith("vote_")]
    rows = judged.select("doc_id", "base_failed", "kept", *names).collect()
    seen = Counter(tuple(r[x] for x in names) for r in rows)
    verdict = dict(zip(seen, plain_verdicts(list(seen), list(seen.values()))))
    assert all(r["kept"] == (not r["base_failed"] and verdict[tuple(r[x] for x in names)]) for r in rows)
    silent = {r["doc_id"] for r in rows if not r["base_failed"] and not any(r[x] for x in names)}
    assert silent and all(r["kept"] for r in rows if r["doc_id"] in silent)
    never_for = [r["doc_id"] for r in rows if all(r[x] <= 0 for x in names)]
    alone = {r["doc_id"]: r["kept"] for r in apply_quality_rules(docs.where(F.col("doc_id").isin(never_for))).collect()}
    assert all(alone[k] for k in silent)


def test_wavelet_matrix():
    rng = np.random.default_rng(6)
    for values in (rng.integers(0, 300, 2000), np.array([7]), np.zeros(130, int)):
        matrix = WaveletMatrix.build(values)
        assert (matrix.values() == values).all() and (matrix.access(np.arange(len(values))) == values).all()
        for value in {*values[:20].tolist(), 301}:
            places = np.flatnonzero(values == value)
            assert [matrix.rank(value, k) for k in (0, 64, len(values))] == [(places < k).sum() for k in (0, 64, len(values))]
            assert [matrix.select(value, k) for k in (0, len(places))] == [places[0] if len(places) else -1, -1]


def test_token_shards_round_trip(spark, odd, scratch):
    file = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    docs = odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    write_token_shards(docs, f"{scratch}/shards", file)
    found = {r["id"]: tuple(r)[1:] for r in document_tokens(read_token_shards(spark, f"{scratch}/shards")).collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert found.pop(row["doc_id"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
    write_token_shards(empty(odd), f"{scratch}/none", file)
    assert document_tokens(read_token_shards(spark, f"{scratch}/none")).count() == 0


def test_contamination_matches_brute_force(spark, odd):
    rng = random.Random(7)
    items = [" ".join(rng.choice(WORDS[:60]) for _ in range(n)) for n in (1, 3, 9, 10, 11, 25, 40)] + ["", None, "ÉA b"]
    texts = []
    for _ in range(80):
        words = [rng.choice(WORDS) for _ in range(30)]
        item = (rng.choice(items) or "").split()
        at = rng.randint(0, max(0, len(item) - 10))
        words[rng.randrange(30) : 30] = item[at : at + rng.randint(8, 20)]
        texts.append(rng.choice([" ", "-", ". "]).join(words).upper() if rng.random() < 0.5 else " ".join(words))
    docs = spark.createDataFrame(rows_of([*texts, "éa b", "Éa B"]), SCHEMA).union(odd)
    benchmark = spark.createDataFrame([(k, x, k) for k, x in enumerate(items)], "item_id long, text string, doc_id int")

    def split(text):
        lowered = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = [(k, tuple(w[a : a + 10])) for k, x in enumerate(items) if (w := split(x)) for a in range(max(1, len(w) - 9))]
    expected = Counter()
    for row in docs.collect():
        words, hit, found = split(row["text"]), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        expected[row["doc_id"], len(words), len(hit), tuple(sorted(found))] += 1
    result = contamination(docs, benchmark)
    assert Counter((r[0], r[1], r[2], tuple(sorted(r[3]))) for r in result.collect()) == expected
    assert contamination(empty(odd), benchmark).count() == 0
    assert contamination(odd, empty(benchmark)).where("n_hit > 0").count() == 0


def test_near_passages_match_brute_force(spark, odd):
    rng = random.Random(11)
    items = [" ".join(rng.choice(WORDS[:60]) for _ in range(n)) for n in (1, 4, 10, 14)] + ["", None, "b b a"]
    texts = []
    for _ in range(60):
        words = [rng.choice(WORDS) for _ in range(25)]
        item = (rng.choice(items) or "").split()
        for _ in range(rng.randint(0, 6)):  # words put into the passage
            item.insert(rng.randint(0, len(item)), rng.choice(WORDS))
        if rng.random() < 0.3:
            rng.shuffle(item)
        words[rng.randrange(25) : 25] = item
        texts.append(" ".join(words))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).union(odd.where("length(text) < 1000 OR text IS NULL"))
    benchmark = spark.createDataFrame([(k, x) for k, x in enumerate(items)], "item_id long, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = [(k, w[a : a + 10]) for k, x in enumerate(items) if (w := split(x)) for a in range(max(1, len(w) - 9))]
    expected = set()
    for row in docs.collect():
        words = split(row["text"])
        for item, window in windows:
            if any(set(window) <= set(words[a : a + len(window) + 5]) for a in range(len(words))):
                expected.add((row["doc_id"], item))
    found = find_near_passages(docs, benchmark).select("document.id", F.explode("hits").alias("hit"))
    assert {(r[0], r[1]) for r in found.select("id", F.explode("hit.items")).collect()} == expected
    assert find_near_passages(empty(odd), benchmark).count() == 0
    assert find_near_passages(odd, empty(benchmark)).count() == 0


def test_licenses(spark, odd):
    text = "Some words.\n" + NOTICES["MIT (grant)"].replace("hereby ", "").upper() + "\nthe end. " + NOTICES["MIT"] + ". " + NOTICES["MIT"]
    docs = spark.createDataFrame(rows_of([text, "the licence of the poet"]), SCHEMA).union(odd)
    found = {(r["doc_id"], x["license"]): x for r in scan_licenses(docs).collect() for x in r["licenses"]}
    assert set(found) == {(0, "MIT"), (0, "MIT (grant)")}
    assert found[0, "MIT"]["coverage"] == 1 and 0.9 < found[0, "MIT (grant)"]["coverage"] < 1
    assert text[found[0, "MIT"]["start"] : found[0, "MIT"]["end"]] == NOTICES["MIT"]
    assert aligned(list("abcd"), list("xaycbd")) in ([(0, 1), (1, 4), (3, 5)], [(0, 1), (2, 3), (3, 5)])


def test_licenses_are_told_apart(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cases = {
        "Released under the BSD License": ["BSD"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0, this part under CC BY 4.0": ["CC-BY-NC-4.0", "CC-BY-4.0"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "Licensed under the Apache License, Version 2.0 or released under the MIT licence": ["Apache-2.0", "MIT"],
        "Released under the MIT License. More words. Released under the MIT License": ["MIT", "MIT"],
        header.format("", 2) + " x " + header.format("Lesser ", "2.1"): ["GPL-2.0", "LGPL-2.1"],
        "This is a poem about a license, binary forms and the public domain": [],
        **{text: [name] for name, text in TEXTS},
        **{text: [name] for name, text, title in wordings() if title},
    }
    assert len(cases) == 8 + len(TEXTS) + len(TITLES)
    found = scan_licenses(spark.createDataFrame(rows_of(cases), SCHEMA)).collect()
    assert {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in found} == dict(enumerate(cases.values()))


def test_secrets(spark, odd):
    rng = random.Random(8)

    def made_up(chars, n):
        return "".join(rng.choice(chars) for _ in range(n))

    keys = [made_up("0123456789abcdef", 32) for _ in range(40)]
    mixed = [made_up("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", 36) for _ in range(41)]
    texts = [f'plain words and token = "{a}" then version2-of-page12 more' for a in keys]
    texts += [f"Some prose. secret: {a} and chapter12-section3 follow" for a in mixed[:40]]
    letters = made_up("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz", 36)
    texts += [f"the access key {mixed[40]} is here", "PASSWORD='short'", "token=token=abcdefghijkl", "AKIA" + "Q" * 14]
    texts += [f"client_key: {letters} and notwithstanding internationalisation", "Unquestionably, misunderstandings characterise telecommunications."]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in scan_secrets(docs.union(odd.withColumn("doc_id", F.lit(-1)))).collect()}
    for k, text in enumerate(texts[:80]):
        assert [text[a:b] for a, b, kind in found[k] if kind == "assign"] == [re.search(r"(token|secret).*?[\w]{32,}", text)[0]]
        assert not [x for x in found[k] if x[2] == "model" and ("page12" in text[x[0] : x[1]] or "section3" in text[x[0] : x[1]])]
    assert [(texts[80][a:b], kind) for a, b, kind in found[80]] == [(mixed[40], "model")]  # no pattern knows this one
    assert [(texts[84][a:b], kind) for a, b, kind in found[84]] == [(letters, "model")] and found[85] == []
    assert found[81] == [] and found[82] == [(0, 24, "assign")] and found[83] == [(0, 18, "access")]
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where(F.col("text").contains(keys[0]) | F.col("text").contains(mixed[40])).count() == 0
    assert scan_secrets(empty(odd)).count() == 0


def test_copies_of_a_text_count_once_as_examples_of_secrets(spark):
    texts = [f"Some prose. secret: {hashlib.sha1(bytes([k])).hexdigest()}X and chapter{k}-section3 follow" for k in range(12)]
    once, often = (spark.createDataFrame([(x,) for x in texts * n], "text string") for n in (1, 20))
    one, other = fit_secret_model(once, 6), fit_secret_model(often, 6)
    assert one.names == other.names and (one.weights == other.weights).all()


def test_chats(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "bot", "b"), (2, 0, "user", "a"), (2, 1, "bot", "b"), (2, 2, "user", "c"), (3, 0, "user", "a")]
    turns += [(4, 0, "user", "a"), (4, 1, "bot", "x"), (5, 1, "bot", "x"), (5, 0, "user", "a"), (5, 0, "user", "a"), (None, 0, None, None)]
    table = spark.createDataFrame([(*x, "z") for x in turns], "conv_id long, turn int, role string, text string, said string")
    found = {r["conv_id"]: r["text"] for r in render_conversations(table).collect()}
    assert set(found) == {2, 4, None}
    assert found[4] == "<|im_start|>user\na<|im_end|>\n<|im_start|>bot\nx<|im_end|>\n"
    assert found[None] == "<|im_start|>unknown\n<|im_end|>\n"
    assert render_conversations(empty(table)).count() == 0


def test_chats_match_a_comparison_of_all_logs(spark):
    rng = random.Random(21)  # made-up logs of few words, so that many are prefixes of others
    logs = {k: [(rng.choice(["user", "bot", None]), rng.choice(["a", "", None])) for _ in range(rng.randint(1, 4))] for k in range(150)}
    rows = [(k, 3 * at, *said) for k, log in logs.items() for at, said in enumerate(log)] + [(None, 0, "user", "a")] * 3
    found = render_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    ends = {k for k, log in logs.items() if not any(o[: len(log)] == log and (len(o) > len(log) or j < k) for j, o in logs.items())}
    assert sorted(r["conv_id"] for r in found if r["conv_id"] is not None) == sorted(ends)
    assert [r["text"] for r in found if r["conv_id"] is None] == ["<|im_start|>user\na<|im_end|>\n"] * 3


def test_a_chat_of_very_many_turns(spark):
    log = spark.range(100_000).selectExpr("7 AS conv_id", "int(id) AS turn", "'user' AS role", "string(id) AS text")
    found = render_conversations(log.union(log.where("turn < 60000").withColumn("conv_id", F.lit(1)))).collect()
    assert [(r["conv_id"], r["n_turns"], r["text"].count("<|im_start|>")) for r in found] == [(7, 100_000, 100_000)]


ALPHABET = "abtheinABΣςéß'’ś́   　\n\t12½▁aaİ中文😀\x1c\x85!!\"$"


def strange_texts():
    rng = random.Random(9)
    marks = ["<|endoftext|>", "a<|startoftext|>b <|x", "it's 'S I'LL don't", "  x  y ", "ab" * 500]
    return marks + ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 50))) for _ in range(1500)]


def test_words_encoded_together_match_single_ones():
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    words = [x for text in strange_texts() for x in re.findall(r"[ \t\n]*[^ \t\n]+|[ \t\n]+$", text)]
    assert WordEncoder(definition)(words) == [library.encode(x, add_special_tokens=False).ids for x in words]


def test_unigram_counts_match_the_tokenizers_library(spark, odd):
    file = queries.tokenizer_file("piece_bpe_32k.model")
    with open(file, "rb") as f:
        vocabulary = ranked_vocabulary(f.read())
    library = Tokenizer(models.Unigram([("<unk>", vocabulary[-1][1]), *vocabulary], unk_id=0))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    docs = spark.createDataFrame(rows_of(strange_texts()), SCHEMA).union(odd)
    expected = Counter((r["doc_id"], len(library.encode(r["text"] or "").ids)) for r in docs.collect())
    assert Counter(map(tuple, count_tokens(docs, file).collect())) == expected
    assert count_tokens(empty(odd), file).count() == 0


def test_encoding_and_decoding_match_the_tokenizers_library(spark, odd):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(file)
        docs = spark.createDataFrame(rows_of(strange_texts()), SCHEMA).union(odd)
        expected = Counter()
        for row in docs.collect():
            ids = library.encode(row["text"] or "", add_special_tokens=False).ids
            digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            expected[row["doc_id"], len(ids), digest, library.decode(ids, skip_special_tokens=False)] += 1
        result = decode_ids(encode_texts(docs, file), file).select("doc_id", "n_tokens", F.sha2("ids", 256), "decoded")
        assert Counter(map(tuple, result.collect())) == expected
        assert encode_texts(empty(odd), file).count() == 0
