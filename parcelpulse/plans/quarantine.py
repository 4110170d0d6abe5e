"""A ledger of quarantined export lines and what has made them good.

Two tables grow by extraction day: the faulty lines with their full raw text, and the first
faultless line of every delivery. An entry of the ledger is open while no other line of its
delivery is faultless, whether extracted before or after it; reading the ledger joins both
tables, so a good line closes its delivery's entries as soon as it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import usable_id
from ..operators import cleaning, quality
from ..schema import RAW_SCHEMA, SOURCE_ORDER
from .clean_parts import changed_days, lines_of_days, read_parts, write_parts

_PART = [T.StructField("made_from", T.StringType()), T.StructField("part", T.StringType())]
FAULTY_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())), *_PART])
GOOD_SCHEMA = T.StructType([T.StructField("id", T.LongType()), *[RAW_SCHEMA[c] for c in SOURCE_ORDER], *_PART])


def update_ledger(lines: DataFrame, path: str) -> list[str]:
    """Store the faulty and the good lines of days that are new or have changed; returns the days.

    Days count as done once both tables hold them, so a stop between the two is made up for
    by the next run, which replaces what the first one wrote.
    """
    days = changed_days(lines, read_parts(lines.sparkSession, f"{path}/good", GOOD_SCHEMA))
    if days:
        checked = lines_of_days(lines, days).withColumn("reasons", quality.line_faults())
        write_parts(checked.where(F.size("reasons") > 0).hint("rebalance", "part"), days, f"{path}/faulty")
        good = checked.where(F.size("reasons") == 0).select(usable_id("delivery_id").alias("id"), *SOURCE_ORDER, "part")
        first = cleaning.first_per_key(good, ["id", "part"], SOURCE_ORDER)
        write_parts(first.hint("rebalance", "part"), days, f"{path}/good")
    return list(days)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines with their full raw text and reasons."""
    return read_parts(spark, f"{path}/faulty", FAULTY_SCHEMA).where("made_from IS NULL").drop("made_from", "part")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per quarantined line and reason, with the first good line of its delivery.

    A line that landed twice counts once. `good_file`, `good_line` and `good_at` are NULL
    while the entry is open, and always for a line without a usable id.
    """
    entries = read_quarantined(spark, path).select(
        "source_file", "source_line", F.explode("reasons").alias("reason"), usable_id("delivery_id").alias("delivery_id")
    ).dropDuplicates(["source_file", "source_line", "reason"])
    good = read_parts(spark, f"{path}/good", GOOD_SCHEMA).where("id IS NOT NULL")
    asked = entries.select(F.col("delivery_id").alias("id")).where("id IS NOT NULL").distinct()
    first = good.join(asked, "id", "left_semi").groupBy("id").agg(F.min(F.struct(*SOURCE_ORDER)).alias("good"))
    return entries.join(first, F.col("delivery_id") == F.col("id"), "left").select(
        "source_file",
        "source_line",
        "reason",
        "delivery_id",
        F.col("good.source_file").alias("good_file"),
        F.col("good.source_line").alias("good_line"),
        F.col("good.extracted_at").alias("good_at"),
    )
