"""Ready-made jobs over a folder of Parquet tables (documents, labels, benchmark, conversations).

Each takes (spark, tables folder) and returns one row per document, or per
conversation where it says so. Tokenizer files come from the folder in the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chat_format import render_conversations
from tidemark.llm.decontaminate import contamination
from tidemark.llm.jaccard_join import near_duplicates
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.merge_automaton import decode_ids, encode_texts
from tidemark.llm.personal_data import KINDS, scan_personal_data
from tidemark.llm.quality_classifier import classify_quality
from tidemark.llm.quality_rules import apply_quality_rules
from tidemark.llm.secret_scan import scan_secrets
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.token_shards import document_tokens, read_token_shards, write_token_shards
from tidemark.session import work_dir

#: Documents at or above this score count as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str) -> Column:
    """Every fifth document, by a checksum of its id, is kept out of training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by its smallest id."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out to check the scores."""
    labels = _table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    scores = classify_quality(_table(spark, tables_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the voting quality rules keep, with the counts they look at."""
    return apply_quality_rules(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def token_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, and list from the files where each one lies and what it holds."""
    path = work_dir(spark, "token-shards")
    write_token_shards(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return document_tokens(read_token_shards(spark, path)).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in each document, with how much of the usual wording they keep."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the patterns' kinds, a checksum of their spans, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda x: x["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return _span_digest(scan_secrets(_table(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone numbers."""
    return _span_digest(scan_personal_data(_table(spark, tables_dir, "documents")), KINDS)


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training text per logged conversation that no longer log repeats."""
    return render_conversations(_table(spark, tables_dir, "conversations"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under a unigram vocabulary, to budget training data."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document and decode it again, with checksums of the ids and of the decoded text."""
    file = tokenizer_file("word_bpe_49k.json")
    decoded = decode_ids(encode_texts(_table(spark, tables_dir, "documents"), file), file)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
