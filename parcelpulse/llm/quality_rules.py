"""Document quality by weak supervision.

Each rule votes good or bad on a document, or abstains. How far each rule can be trusted
is not set by hand: expectation-maximisation estimates it from how the rules agree over
the whole corpus, and a document is kept when its posterior probability of being good is
at least one half. A single mistaken rule therefore rejects nothing by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from parcelpulse.llm.scans import marked
from parcelpulse.llm.staging import stage
from parcelpulse.llm.statistics import text_counts

#: Votes, as SQL conditions (bad, good) over the counts of `text_counts`. If neither holds, the rule abstains.
RULES = {
    "symbols": ("10 * n_symbols > 3 * n_words", "20 * n_symbols < n_words"),
    "capitals": ("n_upper > n_lower", "5 * n_upper < n_lower"),
    "short_words": ("10 * n_short_words < n_words", "5 * n_short_words > n_words"),
    "word_length": ("word_chars > 7 * n_words OR word_chars < 3 * n_words", "word_chars BETWEEN 4 * n_words AND 6 * n_words"),
    "repeated_words": ("10 * n_repeat_words > 3 * n_words", "10 * n_repeat_words < n_words"),
    "marks": ("10 * n_marks > 4 * n_words", "10 * n_marks < 3 * n_words"),
    "closed_lines": ("2 * n_closed_lines < n_lines", "10 * n_closed_lines > 9 * n_lines"),
    "vocabulary": ("5 * n_distinct_words < n_words", "2 * n_distinct_words > n_words"),
    "repeated_lines": ("10 * n_dup_lines > 3 * n_lines", "20 * n_dup_lines < n_lines"),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass
class VoteModel:
    """What the votes are worth: the share of good documents, and each rule's accuracy by class."""

    prior: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds that a good vote and a bad vote of each rule add."""
        return (
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )


def fit_votes(votes: np.ndarray, counts: np.ndarray, iterations: int = 100) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns (1 good, 0 bad, -1 abstained).

    It starts from rules that seldom blame a good document but know only one kind of bad one.
    """
    good, bad = votes == 1, votes == 0
    model = VoteModel(0.8, np.full(votes.shape[1], 0.99), np.full(votes.shape[1], 0.3))
    for _ in range(iterations):
        for_good, for_bad = model.weights()
        odds = np.log(model.prior / (1 - model.prior)) + good @ for_good + bad @ for_bad
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        on_good, on_bad = counts * posterior, counts * (1 - posterior)
        # One right and one wrong vote are added, so that no rule is ever held infallible.
        model = VoteModel(
            (on_good.sum() + 1) / (counts.sum() + 2),
            (on_good @ good + 1) / (on_good @ (good | bad) + 2),
            (on_bad @ bad + 1) / (on_bad @ (good | bad) + 2),
        )
    return model


def vote(name: str) -> Column:
    bad, good = RULES[name]
    return F.when(F.col("n_words") == 0, -1).when(F.expr(bad), 0).when(F.expr(good), 1).otherwise(-1)


def judge_quality(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` of every row, its text counts, `base_failed`, `posterior` and `kept`.

    `base_failed` marks texts under 50 words or with over half their words in repeated
    three-word runs; they are never kept. A NULL or empty text has no words and so fails.
    The vote patterns are counted over all rows; there are at most three to the power of
    the number of rules (19,683), whatever the size of the corpus.
    """
    votes = [vote(name).alias(f"vote_{name}") for name in RULES]
    counts = stage(text_counts(docs, keep, text), "quality_counts")
    patterns = counts.groupBy(*votes).count().collect()
    table = np.array([tuple(p) for p in patterns], np.int64).reshape(-1, len(RULES) + 1)
    table = table[np.lexsort(table.T)]
    model = fit_votes(table[:, :-1], table[:, -1].astype(float))

    odds = F.lit(float(np.log(model.prior / (1 - model.prior))))
    for name, for_good, for_bad in zip(RULES, *model.weights()):
        odds += F.when(vote(name) == 1, float(for_good)).when(vote(name) == 0, float(for_bad)).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        counts.withColumn("base_failed", failed)
        .withColumn("posterior", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5))
    )


def drop_rejected(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, that `judge_quality` keeps."""
    rows = docs.select(F.col(f"`{key}`").alias(key), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias(text))
    return marked(docs, judge_quality(rows, [key, "version"], text).where("NOT kept"), key, text, "left_anti")
