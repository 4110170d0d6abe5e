"""Turns a raw document table into a training corpus.

Documents of poor quality go first, then passages that documents share, near duplicates
and documents that give away benchmark items; what is left is mixed to source weights.
Each stage is a function (spark, docs, data_dir) -> documents; the result of one is
written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelpulse.llm import decontamination, jaccard_join, line_dedup, mixing, quality_rules
from parcelpulse.llm.staging import stage
from parcelpulse.sources import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.drop_rejected(docs, "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes shared passages, and documents that held nothing else; `n_chars` follows the text."""
    cut = line_dedup.drop_repeated_chunks(docs.where(F.trim("text") != ""), "doc_id").where(F.trim("text") != "")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold most of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources have their weights; adds `shard`."""
    return mixing.mix(docs, SOURCE_WEIGHTS, "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
