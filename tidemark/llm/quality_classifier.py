"""Document quality by regularised quadratic discriminant analysis.

Each class of documents, good and bad, is a normal distribution over
transformed document statistics. The score is the probability of the good
class: the difference of the two log densities, which are Mahalanobis
distances plus a constant, and of the class shares. A class covariance is
shrunk towards its diagonal and towards the covariance of all documents, so it
stays invertible where a statistic is constant in one class. Its Cholesky
factor is inverted once, when the model is fitted, and scoring is one small
matrix product per document and class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import id_and_text, keep, map_batches
from tidemark.llm.textstats import count_texts


#: Features as SQL over the text counts. Ratios are taken as logarithms, with a little added so that none is a finite value.
FEATURES = {
    "length": "ln(n_words + 1)",
    "word_length": "ln((word_chars + 50) / (n_words + 10))",
    "symbols": "ln((n_symbols + 0.5) / (n_words + 10))",
    "marks": "ln((n_marks + 0.5) / (n_words + 10))",
    "capitals": "ln((n_upper + 2) / (n_letters + 50))",
    "digits": "ln((n_digits + 0.5) / (word_chars + 50))",
    "repeated_lines": "sqrt(n_dup_lines / (n_lines + 5))",
    "repeated_phrases": "sqrt(n_repeat_words / (n_words + 10))",
    "distinct_words": "ln((n_distinct_words + 10) / (n_words + 10))",
}


@dataclass(frozen=True)
class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, and the log of share over root determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrink: float, pool: float) -> Discriminant:
        """From each class's number of rows, feature sums and sums of feature products."""
        size = np.maximum(counts, 1)[:, None]
        means = sums / size
        own = products / size[..., None] - np.einsum("ci,cj->cij", means, means)
        pooled = np.einsum("c,cij->ij", counts, own) / max(1, counts.sum())
        factors, offsets = [], []
        for k in range(2):
            mixed = (1 - pool) * own[k] + pool * pooled
            mixed = (1 - shrink) * mixed + shrink * np.diag(np.diag(mixed)) + 1e-4 * np.eye(len(mixed))
            root = np.linalg.cholesky(mixed)
            factors.append(np.linalg.inv(root))
            offsets.append(np.log((counts[k] + 1) / (counts.sum() + 2)) - np.log(np.diag(root)).sum())
        return cls(means, np.array(factors), np.array(offsets))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the good class per row."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            density.append(offset - 0.5 * (((features - mean) @ factor.T) ** 2).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The transformed statistics of each text, as (id, features array<double>)."""
    counts = count_texts(id_and_text(docs, id_col, text_col))
    return counts.select("id", F.array(*map(F.expr, FEATURES.values())).alias("features"))


def fit_quality(features: DataFrame, labels: DataFrame, shrink: float = 0.1, pool: float = 0.05) -> Discriminant:
    """Fit on all rows that ``labels`` (columns id and good, 0 or 1) covers.

    The class sums are added up per batch and then by Spark; only one small
    matrix per class reaches the driver process. Null labels are ignored. If a
    class has no rows it keeps a density of its own with the pooled spread,
    and without any label all scores are one half.
    """
    known = features.join(labels.where("good IS NOT NULL AND id IS NOT NULL"), "id").select("good", "features")
    width = len(FEATURES)

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = batch["features"].flatten().to_numpy().reshape(-1, width)
        good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
        rows = [np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()]) for own in (x[~good], x[good])]
        at = np.tile(np.arange(len(rows[0])), 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], len(rows[0]))), pa.array(at), pa.array(np.concatenate(rows))], ["good", "at", "value"]
        )

    parts = map_batches(known, make, "good long, at long, value double")
    total = np.zeros((2, 1 + width + width * width))
    for row in parts.groupBy("good", "at").agg(F.sum("value").alias("value")).collect():
        total[row["good"], row["at"]] = row["value"]
    return Discriminant.fit(total[:, 0], total[:, 1 : 1 + width], total[:, 1 + width :].reshape(2, width, width), shrink, pool)


def score_quality(features: DataFrame, model: Discriminant) -> DataFrame:
    """The probability of good quality of each row of ``document_features``, as (id, score)."""

    width = len(FEATURES)

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        x = batch["features"].flatten().to_numpy().reshape(-1, width)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(x))], ["id", "score"])

    return map_batches(features, make, f"id {features.schema['id'].dataType.simpleString()}, score double")


def classify_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Fit on the labelled documents and score all of them: (id column, score).

    ``labels`` has the same id column and 1 for good documents, 0 for bad ones.
    Every input row gives a row, with a score between 0 and 1; a null text
    counts as empty. Rows that repeat an id count once each. Other columns are
    ignored.
    """
    features = keep(document_features(docs, id_col, text_col))
    model = fit_quality(features, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")))
    return score_quality(features, model).withColumnRenamed("id", id_col)
