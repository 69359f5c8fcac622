"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes (spark, docs, tables folder) and returns the documents that
go on, with the columns of the documents table; the last one returns token
ids. ``run`` writes each stage's result as Parquet and reads it again for the
next, so a failed run loses one stage at most.

Each stage takes a table read from Parquet files, and tells its rows apart by
their places in these files. So every row gets its own verdict, also where ids
are null or repeated. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import contamination
from tidemark.llm.jaccard_join import near_duplicates
from tidemark.llm.merge_automaton import encode_texts
from tidemark.llm.quality_classifier import classify_quality
from tidemark.llm.queries import GOOD_SCORE, held_out, tokenizer_file
from tidemark.llm.secret_scan import redact_secrets
from tidemark.session import work_dir


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a number for each row from its file and its place there; it is the same in every read."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_at"))
    names = sorted(row[0] for row in placed.select("row_file").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "row_file string, file_number long")
    key = F.shiftleft("file_number", 40) + F.col("row_at")
    return placed.join(F.broadcast(files), "row_file").select(*docs.columns, key.alias("row_key"))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    return keyed.join(rejected.select("row_key"), "row_key", "left_anti").drop("row_key")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    keyed = with_row_key(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    labels = keyed.select("doc_id", "row_key").join(labels, "doc_id").select("row_key", "quality")
    return _without(keyed, classify_quality(keyed, labels, id_col="row_key").where(F.col("score") < GOOD_SCORE))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id; a null id comes last."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed, id_col="row_key").join(keyed.select("row_key", "doc_id"), "row_key")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").drop("row_key")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    keyed = with_row_key(docs)
    found = contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row_key")
    return _without(keyed, found.where("n_hit > 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian 32-bit integers."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_documents),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
