"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def keep(df: DataFrame) -> DataFrame:
    """Compute a table once, into the session's shared checkpoint folder, and go on from there.

    Later steps read the files, so a lost executor costs none of the work before them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Key tables of up to so many rows (some tens of MB) are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def sent_if_small(keys: DataFrame) -> DataFrame:
    """Compute a table of keys, and have it broadcast in joins if its counted rows are few enough."""
    keys = keep(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """Only the needed columns, under fixed names, so other columns of the input can't clash."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *more)


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to each Arrow batch of a table; partitions without rows are fine.

    Python workers live on after a task, so it gives back the memory that Arrow keeps for later batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from make(batch)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
