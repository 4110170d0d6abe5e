"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parcelpulse.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node of `links` (`a`, `b`).

    Links are moved towards the smallest neighbour of each node until all point at a root.
    Each round is a few joins and grouped minima; no node's neighbours are ever gathered.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("least"))
        down = upward.join(least, "a")
        down = down.select("a", F.col("least").alias("b")).union(down.where("b != least").select("b", "least")).distinct()
        links = stage(down, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = now
