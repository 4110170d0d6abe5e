"""Whitening of embeddings: components without correlation and with variance one.

Equal vectors are common in large collections (copied texts give copied embeddings), so
vectors are first put on an integer grid and grouped. The covariance is fitted on the
distinct vectors, weighted by how many rows hold them, each distinct vector is whitened
once, and the rows get their components back by a join. Tasks add up their own part of the
covariance; only sums, whose size depends on the vectors' width alone, reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm.staging import stage

#: An entry c becomes floor(STEPS * c) + ORIGIN.
STEPS, ORIGIN = 1024, 100_000
#: Entries at or beyond this size have no place on the grid.
LARGEST = 2.0**30
#: A component whose variance is a smaller share of the largest one's is numerical noise.
LEAST_VARIANCE = 1e-12
_HALF = 20


def on_grid(rows: DataFrame, id: str, vector: str) -> DataFrame:
    """`id`, the grid vector `x` and its digest `same` of every row with a usable vector.

    Not usable: NULL vectors, those with a NULL, non-finite or very large entry, and those
    whose width isn't the most common one (the larger of two equally common ones).
    """
    c = F.col(f"`{vector}`")
    good = F.forall(c, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False)))
    good = rows.where(c.isNotNull() & good).select(F.col(f"`{id}`").alias("id"), c.alias("vector"))
    width = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = F.transform("vector", lambda v: F.floor(v.cast("double") * STEPS).cast("bigint") + ORIGIN)
    usable = good.where(F.size("vector") == (width["width"] if width else 0)).select("id", x.alias("x"))
    return usable.withColumn("same", F.sha2(F.array_join(F.col("x").cast("array<string>"), ","), 256))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(rows: DataFrame, part, kind: str) -> np.ndarray:
    """The sum over all batches of the array that `part(batch)` gives, added up in tasks and then by cell."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell")
    return cells.toArrow()["value"].to_numpy()


def _covariance(rows: DataFrame, n: int, centred) -> np.ndarray:
    """Weighted covariance with divisor `n` of the rows that `centred(batch)` gives."""

    def part(batch):
        d = centred(batch)
        return (d.T @ (d * batch.column("weight").to_numpy()[:, None])).ravel() / n

    cells = _add_up(rows, part, "double")
    width = int(len(cells) ** 0.5)
    return cells.reshape(width, width)


def whiten(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 8, count_copies: bool = True) -> DataFrame:
    """Whitened components of every row of `rows` with a usable vector (see `on_grid`).

    Returns `id`, `n` (rows fitted on), `deviation` (sum over dimensions of (n * x - S)^2 for
    the grid vector x and the sums S; NULL where it exceeds a long), `whitened` (the first
    `components` components, by falling variance), `explained` (each component's share of the
    total variance) and `identity_error` (the largest difference between the covariance of the
    whitened fit list and the identity matrix). With `count_copies` every row counts in the fit,
    otherwise every distinct vector counts once. A component without variance, as when all
    vectors are equal, is NULL. Repeated rows each get their result; no usable vector, no rows.
    """
    usable = on_grid(rows, id, vector)
    weight = F.count("*") if count_copies else F.lit(1).cast("bigint")
    distinct = stage(usable.groupBy("same", "x").agg(weight.alias("weight")), "distinct_vectors")

    def sums(batch):
        # Two halves of each x, so that no sum of products leaves 64 bits.
        x, w = _matrix(batch.column("x")), batch.column("weight").to_numpy()
        return np.concatenate([[w.sum()], w @ (x >> _HALF), w @ (x & ((1 << _HALF) - 1))])

    found = [int(v) for v in _add_up(distinct, sums, "bigint")] or [0]
    n, width = found[0], len(found) // 2
    total = [(high << _HALF) + low for high, low in zip(found[1 : 1 + width], found[1 + width :])]
    whole, rest = np.array([s // n for s in total], np.int64), np.array([s % n / n for s in total])
    centred = lambda batch: (_matrix(batch.column("x")) - whole) - rest

    spread = _covariance(distinct, n, centred) if n else np.zeros((0, 0))
    variances, directions = np.linalg.eigh(spread)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    real = variances > LEAST_VARIANCE * max(variances, default=0)
    scaled = directions[:, real] / np.sqrt(variances[real])
    wrapped = np.array([s % 2**64 for s in total], np.uint64)

    def apply(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            # Unsigned products wrap, so the sum is exact whenever the true one fits.
            off = x.astype(np.uint64) * np.uint64(n) - wrapped
            exact = (off * off).sum(axis=1).view(np.int64)
            d = centred(batch)
            whitened = d @ scaled
            fits = float(n) ** 2 * (d * d).sum(axis=1) < 2.0**63
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("same"), batch.column("weight"), pa.array(exact, mask=~fits), lists], ["same", "weight", "deviation", "whitened"]
            )

    white = stage(distinct.mapInArrow(apply, "same string, weight bigint, deviation bigint, whitened array<double>"), "whitened_vectors")
    error = 0.0
    if real.any():
        z = lambda batch: _matrix(batch.column("whitened"))
        centre = _add_up(white, lambda batch: batch.column("weight").to_numpy() @ z(batch), "double") / n
        error = float(np.abs(_covariance(white, n, lambda batch: z(batch) - centre) - np.eye(real.sum())).max())
    shares = (variances / max(np.trace(spread), 1e-300)).tolist()
    padding = F.array_repeat(F.lit(None).cast("double"), int((~real).sum()))
    return usable.select("id", "same").join(white, "same").select(
        F.col("id").alias(id), F.lit(n).cast("bigint").alias("n"), "deviation", F.concat("whitened", padding).alias("whitened"),
        F.lit(shares).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
