"""A learned quality score for documents.

Ridge regression on random Fourier features, which approximate a Gaussian kernel over
document statistics. Each task adds up its own part of the normal equations; only their
sum, whose size depends on the number of features alone, reaches Spark's driver. Isotonic
regression on labelled rows that the fit has not seen turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from parcelpulse.llm.staging import stage
from parcelpulse.llm.statistics import text_counts

FEATURES = 128
RIDGE = 1e-3
#: Raw scores are calibrated in steps of this width between -1 and 2.
STEP = 0.002

_RATIOS = {
    "length": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "ln(1 + n_symbols / greatest(n_words, 1))",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "closed_lines": "n_closed_lines / greatest(n_lines, 1)",
    "capitals": "n_upper / greatest(n_upper + n_lower, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks": "ln(1 + n_marks / greatest(n_words, 1))",
    "short_words": "n_short_words / greatest(n_words, 1)",
    "capital_words": "n_capital_words / greatest(n_words, 1)",
    "vocabulary": "ln(greatest(n_distinct_words, 1)) / ln(1 + greatest(n_words, 2))",
}


@dataclass
class FourierMap:
    """Standardises statistics and maps them to random cosine features."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 7

    def __call__(self, x: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(self.seed)
        width = np.sqrt(x.shape[1])
        directions = draw.normal(0, 1 / width, (x.shape[1], FEATURES - 1))
        shifts = draw.uniform(0, 2 * np.pi, FEATURES - 1)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / FEATURES) * np.cos(x @ directions + shifts)])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in _RATIOS])


def normal_equations(rows: DataFrame, fourier: FourierMap) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over all rows; tasks send one row per matrix cell, summed by Spark."""
    upper = np.triu_indices(FEATURES)

    def partial(batches):
        total, right = np.zeros((FEATURES, FEATURES)), np.zeros(FEATURES)
        for batch in batches:
            z = fourier(_matrix(batch))
            total += z.T @ z
            right += z.T @ batch.column("label").to_numpy(zero_copy_only=False)
        values = np.concatenate([total[upper], right])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    cells = rows.mapInArrow(partial, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.zeros(len(upper[0]) + FEATURES)
    for cell, value in cells.collect():
        values[cell] = value
    gram = np.zeros((FEATURES, FEATURES))
    gram[upper] = values[:-FEATURES]
    return gram + np.triu(gram, 1).T, values[-FEATURES:]


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the centre and mean label of each pooled block, in score order."""
    pooled: list[list[float]] = []
    for score, label, weight in zip(scores, labels, weights):
        pooled.append([score * weight, label * weight, weight])
        while len(pooled) > 1 and pooled[-2][1] * pooled[-1][2] >= pooled[-1][1] * pooled[-2][2]:
            last = pooled.pop()
            pooled[-1] = [a + b for a, b in zip(pooled[-1], last)]
    blocks = np.array(pooled)
    return blocks[:, 0] / blocks[:, 2], blocks[:, 1] / blocks[:, 2]


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """`key` and `score` (0 to 1, higher: label 1 likelier) of every row of `docs`.

    `learn` and `calibrate` are conditions on `key` that choose the labelled rows used for
    the fit and for the calibration. Rows without a label, or with a NULL one, are scored
    but teach nothing; several labels of one key count as their mean. An empty text is
    scored like any other. Without a labelled row to calibrate on, every score is 0.5.
    """
    columns = [F.expr(f"CAST({x} AS double)").alias(c) for c, x in _RATIOS.items()]
    rows = stage(text_counts(docs, [key], text).select(F.col(key).alias("key"), *columns), "quality_statistics")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.avg(label).alias("label"))
    known = known.withColumn(key, F.col("key")).select("key", "label", learn.alias("learn"), calibrate.alias("calibrate"))
    labelled = stage(rows.join(known.where("learn OR calibrate"), "key"), "quality_labelled")

    moments = rows.agg(*[f(c) for c in _RATIOS for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([0.0 if v is None else v for v in moments]).reshape(-1, 2)
    fourier = FourierMap(moments[:, 0], np.maximum(moments[:, 1], 1e-6))
    gram, right = normal_equations(labelled.where("learn"), fourier)
    weights = np.linalg.solve(gram + (RIDGE * max(gram[0, 0], 1)) * np.eye(FEATURES), right)

    def score(batches):
        for batch in batches:
            raw = pa.array(np.clip(fourier(_matrix(batch)) @ weights, -1, 2))
            yield pa.RecordBatch.from_arrays([batch.column("key"), raw], ["key", "raw"])

    raw_type = f"key {rows.schema['key'].dataType.simpleString()}, raw double"
    held = labelled.where("calibrate").select("label", *_RATIOS)
    bins = (
        held.withColumn("key", F.col("label")).mapInArrow(score, "key double, raw double")
        .groupBy(F.round(F.col("raw") / STEP).alias("bin")).agg(F.avg("key"), F.count("*")).collect()
    )
    table = np.array(sorted(map(tuple, bins)), float).reshape(-1, 3)
    knots, chances = isotonic(table[:, 0] * STEP, table[:, 1], table[:, 2]) if len(table) else (np.zeros(1), np.full(1, 0.5))

    def calibrated(batches):
        for batch in score(batches):
            chance = np.interp(batch.column("raw").to_numpy(), knots, chances)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(chance)], ["key", "raw"])

    return rows.mapInArrow(calibrated, raw_type).select(F.col("key").alias(key), F.col("raw").alias("score"))
