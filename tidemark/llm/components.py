"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import keep


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component).

    ``links`` has columns a and b. Each round gives every id the smallest label
    among its neighbours and then the label of that label, so chains shorten by
    more than half; a round moves one small row per link. Rounds end when no
    label changes.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = keep(labels)
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("new"))
        above = labels.select(F.col("id").alias("new"), F.col("component").alias("top"))
        moved = keep(hooked.join(above, "new").select("id", "component", F.least("new", "top").alias("new")))
        changed = not moved.where("new <> component").isEmpty()
        labels = moved.select("id", F.col("new").alias("component"))
        if not changed:
            return labels
