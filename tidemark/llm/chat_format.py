"""Training texts from logged conversations, without the snapshots that longer logs repeat.

A chat service often logs a conversation after every turn, so each log is a
prefix of the next. A rolling hash over the turns gives every prefix of every
conversation one number. A conversation whose own number appears among the
proper prefixes of another one is a snapshot of it, and an anti-join removes
it. Of equal conversations the one with the smallest id stays.

Only hashes take part in this; the texts are moved once, to render what stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Ids of the conversations that no other one continues or repeats, as (id, n_turns). Rows without an id take no part.

    The hash of a prefix combines a hash of each turn and its place, so one pass
    over the ordered turns gives all of them, and only hashes are sorted.
    """
    said = [F.col(role_col), F.col(text_col), F.isnull(role_col), F.isnull(text_col)]
    hashes = [F.xxhash64(*said).alias("one"), F.xxhash64(F.lit("other"), *said).alias("other")]
    known = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *hashes).where("id IS NOT NULL")
    distinct = known.repartition("id").dropDuplicates()
    order = Window.partitionBy("id").orderBy("turn", "one", "other")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = distinct.select("*", F.row_number().over(order).alias("n_turns"), F.lead(F.lit(True)).over(order).alias("goes_on"))
    rolled = [F.bit_xor(F.xxhash64("n_turns", name)).over(so_far).alias(name) for name in ("one", "other")]
    prefixes = placed.select("id", "turn", "n_turns", "goes_on", *rolled)
    same = ["n_turns", "one", "other"]
    whole = prefixes.where("goes_on IS NULL").groupBy(*same).agg(F.min("id").alias("id"))
    return whole.join(prefixes.where("goes_on").select(*same).distinct(), same, "left_anti").select("id", "n_turns")


def render_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One training text per maximal conversation: (id column, n_turns, text).

    Each turn is rendered as its role and its text between chat markers. Turns
    come in the order of their numbers; a row that is there twice counts once.
    A null role is rendered as ``unknown`` and a null text as an empty one.
    Nobody can say which rows without an id belong together, so each of them gives a text of its
    own, and stays whatever the others hold. Other columns are ignored.
    """
    kept = maximal_conversations(turns, id_col, turn_col, role_col, text_col)
    said = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("said")
    turns = turns.select(F.col(id_col).alias("id"), said)
    talks = turns.join(kept, "id").groupBy("id", "n_turns").agg(F.sort_array(F.collect_set("said")).alias("said"))
    single = turns.where("id IS NULL").select("id", F.lit(1).alias("n_turns"), F.array("said").alias("said"))

    def render(turn):
        role, text = F.coalesce(turn["role"], F.lit("unknown")), F.coalesce(turn["text"], F.lit(""))
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))

    return talks.unionByName(single).select(F.col("id").alias(id_col), "n_turns", F.array_join(F.transform("said", render), "").alias("text"))
