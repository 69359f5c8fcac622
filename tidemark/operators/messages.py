"""Archived messages as rows of fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One field after its comma: quoted, with doubled quotes inside and a comma or the end behind it, or plain.
FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'


def split_messages(archive: DataFrame) -> DataFrame:
    """``partition, offset, value, fields, reason`` for one copy of each archived message of a topic.

    A message is fields separated by commas. A field that begins with a double
    quote ends at the next one that isn't doubled, may hold commas and line
    breaks, and loses its outer quotes. ``reason`` says why a message can't be
    split, and is null for a good one; a null message has null fields.
    """
    messages = archive.select("partition", "offset", "value").dropDuplicates(["partition", "offset"])
    text = F.concat(F.lit(","), F.col("value"))
    found = messages.withColumn("_raw", F.regexp_extract_all(text, F.lit(FIELD), F.lit(1)))
    length = F.aggregate("_raw", F.lit(0), lambda n, x: n + F.length(x) + 1)
    rest = F.substring(text, length + 2, F.length(text))  # from the quote of the field that can't be read
    reason = F.when(length < F.length(text), F.when(rest.rlike(r'^"[^"]*+(?:""[^"]*+)*+"'), "text after a closing quote").otherwise("open quote"))

    def plain(x):
        return F.when(x.startswith('"'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)

    found = found.withColumn("reason", reason)
    return found.select("partition", "offset", "value", F.when(F.col("reason").isNull(), F.transform("_raw", plain)).alias("fields"), "reason")
