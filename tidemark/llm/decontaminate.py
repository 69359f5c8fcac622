"""Benchmark passages in training documents, found through a positional index.

A passage is a window of consecutive words of a benchmark item. The index
lists where a term stands in which document. A window needs only the lists of
its two terms that are rarest in the documents: shifted by the terms' places
in the window, they agree on where the window could start. The few places left
are compared word by word.

Everything is DataFrame code. The benchmark's windows are joined by whichever
way their size suggests to Spark; document texts are shuffled only where they
may hold a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import keep, sent_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text as they are written; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _document(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")).alias("document")


def _windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct windows: window (its words joined by spaces, A-Z in lower case), terms, length, and the items that have it."""
    words = items.select("item", split_words(F.translate("text", UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - width, F.lit(0))
    cut = words.select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    cut = cut.select("item", F.slice("words", F.col("at") + 1, width).alias("terms"))
    return cut.groupBy("terms").agg(F.collect_set("item").alias("items")).select(
        F.array_join("terms", " ").alias("window"), "terms", F.size("terms").alias("length"), "items"
    )


def _postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The index for some distinct terms: (document, at, term), a row for each place where one stands.

    A term list of moderate size goes to every executor, so that only the
    places found are ever moved.
    """
    placed = texts.select("document", F.posexplode(split_words(F.col("text"))).alias("at", "word"))
    return placed.select("document", "at", F.lower("word").alias("term")).join(sent_if_small(terms), "term", "left_semi")


def _rarest_terms(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The two terms of each window that the documents have least often: (term, window, length, offset, rank)."""
    placed = windows.select("window", "length", F.posexplode("terms").alias("offset", "word"))
    placed = placed.select("window", "length", "offset", F.lower("word").alias("term"))
    common = _postings(texts, placed.select("term").distinct()).groupBy("term").count()
    rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "offset")
    return keep(
        placed.join(common, "term", "left")
        .withColumn("rank", F.row_number().over(rarest))
        .where("rank <= 2")
        .select("term", "window", "length", "offset", "rank")
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a window of ``width`` consecutive words of a benchmark item.

    Returns (document, hits), where ``document`` is a pair of the id and a hash
    of the text, which keeps rows apart that repeat an id or have none, and hits lists (start, length, items): the
    first word of each occurrence, its number of words and the items that have
    it. Words are runs of letters and digits, with A-Z in lower case; all
    characters beyond ASCII count as letters. An item of fewer words is one
    window, one without words is none. Null
    texts have no words.
    """
    texts = docs.select(_document(id_col, text_col), F.col(text_col).alias("text"))
    windows = keep(_windows(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), width))
    anchors = _rarest_terms(texts, windows)

    # Their lists, shifted to the window's start, must agree.
    starts = (
        _postings(texts, anchors.select("term").distinct())
        .join(anchors, "term")
        .where("at >= offset")
        .groupBy("document", "window", "length", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.countDistinct("rank").alias("found"))
        .where("found = least(length, 2)")
    )
    places = starts.join(windows.select("window", "items"), "window")
    places = places.groupBy("document").agg(F.collect_list(F.struct("start", "length", "window", "items")).alias("places"))

    # Word by word.
    words = split_words(F.translate("text", UPPER, LOWER))
    checked = texts.join(places, "document").select("document", words.alias("words"), "places")
    hits = F.filter("places", lambda x: F.array_join(F.slice("words", x["start"] + 1, x["length"]), " ") == x["window"])
    hits = F.transform(hits, lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"), x["items"].alias("items")))
    return checked.select("document", hits.alias("hits")).where(F.size("hits") > 0).dropDuplicates(["document"])


def find_near_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    slack: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents where all words of a benchmark window stand close together, in any order.

    This also finds passages with a few words put in or moved. Close means
    within ``slack`` more words than the window has. Returns (document, hits)
    as ``find_passages`` does; each hit is the first such stretch around one
    place of the window's rarest word. A word that a window repeats need only
    stand there once. Null texts, short items and repeated ids are treated as
    there.
    """
    texts = docs.select(_document(id_col, text_col), F.col(text_col).alias("text"))
    windows = keep(_windows(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), width))
    anchors = _rarest_terms(texts, windows)

    # The rarest term counts where the second rarest is near it.
    reach = width + slack
    near = Window.partitionBy("document", "window").orderBy("at").rangeBetween(-reach, reach)
    places = (
        _postings(texts, anchors.select("term").distinct())
        .join(anchors.drop("offset"), "term")
        .withColumn("both", F.max("rank").over(near) == F.least("length", F.lit(2)))
        .where("rank = 1 AND both")
        .select("document", "window", "at")
        .distinct()
        .join(windows.select("window", "terms", "length", "items"), "window")
    )
    places = places.groupBy("document").agg(F.collect_list(F.struct("at", "terms", "length", "items")).alias("places"))

    words = split_words(F.translate("text", UPPER, LOWER))
    checked = texts.join(places, "document").select("document", words.alias("words"), "places")

    def stretch(x: Column) -> Column:
        size = x["length"] + slack
        starts = F.sequence(F.greatest(x["at"] - size + 1, F.lit(0)), x["at"])
        whole = F.filter(starts, lambda s: F.size(F.array_except(x["terms"], F.slice("words", s + 1, size))) == 0)
        return F.struct(F.get(whole, 0).alias("start"), size.alias("length"), x["items"].alias("items"))

    hits = F.array_distinct(F.filter(F.transform("places", stretch), lambda x: x["start"].isNotNull()))
    return checked.select("document", hits.alias("hits")).where(F.size("hits") > 0).dropDuplicates(["document"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document is benchmark text: (id column, n_words, n_hit, items).

    n_hit counts the words inside any occurrence of a window, and items lists
    the benchmark items with such windows. Every input row gives a row, with
    zeros and an empty list where nothing was found; other columns are ignored.
    """
    found = find_passages(docs, benchmark, width, id_col, text_col, item_col, item_text_col)
    inside = F.flatten(F.transform("hits", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    found = found.select(
        "document",
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten("hits.items")).alias("items"),
    )
    sizes = docs.select(
        _document(id_col, text_col), F.size(split_words(F.col(text_col))).cast("long").alias("n_words")
    )
    none = F.array().cast(found.schema["items"].dataType)
    return sizes.join(found, "document", "left").select(
        F.col("document.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )
