"""Quality rules that vote, weighed by how accurate they turn out to be.

Each rule looks at one property of a text and votes for keeping it, against,
or abstains. No rule decides alone. How accurate each rule is gets estimated
without labels, by expectation-maximisation over how the rules agree and
differ across the corpus: given a guess of which texts are good, count how
often each rule votes for, votes against and abstains among good and among bad texts; given these chances,
guess again. As most rules only know faults, their silence speaks for a text. A text
is kept if its probability of being good is at least one half.

The corpus enters only as the number of texts per vote pattern, which is
bounded by three to the power of the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import id_and_text, keep
from tidemark.llm.textstats import count_texts


#: By rule: a property as SQL over the text counts, the value up to which the rule votes to keep (if it ever does),
#: and the value from which it votes against. Most rules know a fault, not a merit.
RULES: Mapping[str, tuple[str, float | None, float]] = {
    "symbols": ("n_symbols / greatest(n_words, 1)", None, 0.2),
    "not_letters": ("1 - least(n_letters / greatest(word_chars, 1), 1)", 0.04, 0.2),
    "repeated_phrases": ("n_repeat_words / greatest(n_words, 1)", None, 0.35),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", None, 0.35),
    "few_different_words": ("1 - n_distinct_words / least(greatest(n_words, 1), 400)", None, 0.8),
    "capitals": ("n_upper / greatest(n_letters, 1)", None, 0.4),
    "marks": ("n_marks / greatest(n_words, 1)", None, 0.8),
    "word_length": ("abs(ln(greatest(word_chars, 1) / greatest(n_words, 1) / 6))", None, 1.2),
}


#: Chances of a vote against, an abstention and a vote for, that each rule starts with: among bad texts, and among good ones.
FIRST_GUESS = np.array([[0.4, 0.5, 0.1], [0.02, 0.6, 0.38]])


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray]:
    """The share of good texts, and the chance of each vote by class (bad, good), rule and vote (against, none, for).

    ``patterns`` has a row of votes (-1, 0 or 1) per pattern. The chances are smoothed by ten texts of each
    class that vote as in ``FIRST_GUESS``. A rule never votes against good texts more often than
    against bad ones, nor for bad ones more often than for good ones, so the classes can't change places.
    """
    cast = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    share, chances = 0.8, np.repeat(FIRST_GUESS[:, None], patterns.shape[1], axis=1)
    for _ in range(rounds):
        good = posterior(patterns, share, chances)
        weight = np.stack([1 - good, good]) * counts
        new = np.einsum("cp,prv->crv", weight, cast) + 10 * FIRST_GUESS[:, None]
        new /= weight.sum(axis=1)[:, None, None] + 10
        new[1, :, 0], new[0, :, 2] = np.minimum(new[1, :, 0], new[0, :, 0]), np.minimum(new[0, :, 2], new[1, :, 2])
        new[:, :, 1] = 1 - new[:, :, 0] - new[:, :, 2]
        share = (weight[1].sum() + 8) / (counts.sum() + 10)
        done = np.abs(new - chances).max() < 1e-9
        chances = new
        if done:
            break
    return share, chances


def evidence(chances: np.ndarray) -> np.ndarray:
    """How much each vote (against, none, for) of each rule adds to the log-odds of a good text."""
    return np.log(np.maximum(chances[1], 1e-9) / np.maximum(chances[0], 1e-9))


def posterior(patterns: np.ndarray, share: float, chances: np.ndarray) -> np.ndarray:
    """Probability of a good text for each vote pattern."""
    odds = np.log(share / (1 - share)) + evidence(chances)[np.arange(patterns.shape[1]), patterns + 1].sum(axis=1)
    return 1 / (1 + np.exp(-odds))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge each text: its counts, the rules' votes, base_failed, p_good and kept.

    Texts of fewer than 50 words, and those of which more than half the words
    lie in repeated three-word windows, fail whatever the votes. They still
    count in the estimate. Null texts have no words, so they fail. Every input row gives a row; other columns are ignored.
    """
    counts = count_texts(id_and_text(docs, id_col, text_col))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    votes = [
        F.expr(f"CASE WHEN {value} >= {against} THEN -1 WHEN {value} <= {keeps if keeps else -1} THEN 1 ELSE 0 END").alias(f"vote_{name}")
        for name, (value, keeps, against) in RULES.items()
    ]
    names = [f"vote_{name}" for name in RULES]
    judged = keep(counts.select("*", failed.alias("base_failed"), *votes))
    seen = judged.groupBy(names).count().toPandas()  # at most 3^8 rows
    share, chances = fit_rules(seen[names].to_numpy(), seen["count"].to_numpy())
    odds = F.lit(float(np.log(share / (1 - share))))
    for name, (against, none, votes_for) in zip(names, evidence(chances).tolist()):
        odds += F.when(F.col(name) < 0, against).when(F.col(name) > 0, votes_for).otherwise(none)
    judged = judged.withColumn("p_good", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)).withColumnRenamed("id", id_col)
