"""Mixing sources to target weights.

A corpus is mixed by deciding how many words each source contributes and dealing them to
output shards so that every shard is a random sample of the mixture. Documents are hashed
into blocks. The number of blocks that each source gives to each shard comes from a
splitting tree: the source quotas are halved again and again, each time by a draw from the
multivariate hypergeometric distribution, until single shards remain. Quotas add up
exactly, no block is dealt twice in one pass over its source, and only block totals, never
documents, are needed to plan the mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm.staging import stage
from parcelpulse.llm.statistics import word_counts

#: Blocks of all sources together (at least MIN_BLOCKS for each), so the plan's size doesn't depend on the corpus.
BLOCKS = 1 << 15
MIN_BLOCKS = 256
WORDS_PER_SHARD = 10_000_000


def share_out(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Targets in proportion to the weights that add up to all sizes, none above `most` times its size.

    What a capped source cannot give is shared among the others by weight, until none is above.
    """
    limits, targets = sizes * float(most), np.zeros(len(sizes))
    capped = np.zeros(len(sizes), bool)
    while not capped.all():
        left = sizes.sum() - limits[capped].sum()
        targets = np.where(capped, limits, left * weights / weights[~capped].sum())
        above = ~capped & (targets > limits)
        if not above.any():
            break
        capped |= above
    return np.where(capped, limits, targets)


def fill(words: np.ndarray, target: float, order: np.ndarray) -> np.ndarray:
    """Blocks, taken in `order` while they fit, whose words come as near to the target as the last one allows."""
    chosen, left = [], target
    for block in order if target > 0 else []:
        if words[block] <= left:
            chosen.append(block)
            left -= words[block]
    rest = np.setdiff1d(order, chosen)
    if len(rest) and left > 0:
        nearest = rest[np.argmin(np.abs(words[rest] - left))]
        if abs(words[nearest] - left) < left:
            chosen.append(nearest)
    return np.array(chosen, int)


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Blocks that each source (column) gives to each shard (row), by recursive halving."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = draw.multivariate_hypergeometric(quotas, int(quotas.sum() * left // shards), method="marginals")
    return np.vstack([split_quotas(part, left, draw), split_quotas(quotas - part, shards - left, draw)])


def plan_shards(blocks: dict[int, np.ndarray], targets: np.ndarray, shards: int, seed: int) -> list[tuple[int, int, list[int]]]:
    """(source, block, shards that get it) for every block drawn. `blocks`: words of each source's blocks."""
    draw = np.random.default_rng(seed)
    dealt = {}
    for source, words in blocks.items():
        total = words.sum()
        passes = int(targets[source] // total) if total else 0
        rest = fill(words, targets[source] - passes * total, draw.permutation(len(words))) if total else np.zeros(0, int)
        dealt[source] = np.concatenate([draw.permutation(len(words)) for _ in range(passes)] + [rest]).astype(int)
    quotas = split_quotas(np.array([len(dealt[s]) for s in sorted(dealt)]), shards, draw)
    where: dict[tuple[int, int], list[int]] = {}
    for source, quota in zip(sorted(dealt), quotas.T):
        for block, shard in zip(dealt[source], np.repeat(np.arange(shards), quota)):
            where.setdefault((source, int(block)), []).append(int(shard))
    return [(*at, to) for at, to in where.items()]


def draw_mixture(docs: DataFrame, weights: Sequence[float], key: str, source: str = "source", text: str = "text", most: float = 3, seed: int = 0, shards: int | None = None) -> DataFrame:
    """`key` and `source` of every row with its size in words, and the shards that draw it.

    Without a number of `shards`, one holds about WORDS_PER_SHARD words.

    Sources are ranked by code point, NULL last, and take the weights in turn, repeating.
    Together they give as many words as the corpus has; none gives more than `most` times
    its own, and no document is drawn more often than `most`, rounded up. `source_size` and
    `target` are those of the row's source; `shards` is empty for rows that are not drawn,
    as for every row of a source without words. Equal keys within a source are drawn
    together. Equal input gives equal draws. The plan holds one row per source and block.
    """
    docs = word_counts(docs, [key, source], text).withColumnRenamed("n_words", "size")
    names = [r[0] for r in docs.select(source).distinct().collect()]
    names.sort(key=lambda s: (s is None, (s or "").encode()))
    if not names:
        return docs.selectExpr(f"`{key}`", f"`{source}`", "size", "0L source_size", "0D target", "array(0) shards")
    spark = docs.sparkSession
    per_source = max(BLOCKS // len(names), MIN_BLOCKS)
    docs = docs.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(per_source)).cast("int"))
    ranks = spark.createDataFrame(list(enumerate(names)), f"rank int, name {docs.schema[source].dataType.simpleString()}")
    docs = stage(docs.join(F.broadcast(ranks), F.col(source).eqNullSafe(F.col("name"))).drop("name"), "mixture_sizes")

    words: dict[int, np.ndarray] = {}
    for rank, block, total in sorted(map(tuple, docs.groupBy("rank", "block").agg(F.sum("size")).collect())):
        words.setdefault(rank, []).append((block, total))
    numbers = {rank: np.array([b for b, _ in found]) for rank, found in words.items()}
    words = {rank: np.array([w for _, w in found], np.int64) for rank, found in words.items()}
    sizes = np.array([words[rank].sum() for rank in range(len(names))])
    targets = share_out(sizes, np.resize(np.array(weights, float), len(names)), most)
    shards = shards or max(1, round(sizes.sum() / WORDS_PER_SHARD))
    plan = [(rank, int(numbers[rank][at]), to) for rank, at, to in plan_shards(words, targets, shards, seed)]

    drawn = spark.createDataFrame(plan, "rank int, block int, shards array<int>")
    sources = spark.createDataFrame([(i, int(s), float(t)) for i, (s, t) in enumerate(zip(sizes, targets))], "rank int, source_size bigint, target double")
    return (
        docs.join(F.broadcast(sources), "rank").join(F.broadcast(drawn), ["rank", "block"], "left")
        .select(key, source, "size", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    )


def mix(docs: DataFrame, weights: Sequence[float], key: str, source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of `docs`, repeated as drawn, with their `shard` (in place of any column of that name), in random order within each.

    `draw_mixture` says how much of each source is drawn. Keys must be unique; rows with a NULL key are drawn as one.
    """
    drawn = draw_mixture(docs, weights, key, source, text, seed=seed)
    drawn = drawn.where(F.size("shards") > 0).select(key, "shards").dropDuplicates([key])
    kept = [docs[c] for c in docs.columns if c != "shard"]
    mixed = docs.join(drawn, docs[key].eqNullSafe(drawn[key])).select(*kept, F.explode(drawn["shards"]).alias("shard"))
    return mixed.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), key))
