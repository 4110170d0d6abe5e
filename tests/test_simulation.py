"""Messy export lines with known truth."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelpulse.operators import cleaning, simulation
from parcelpulse.plans import table_queries as tq
from parcelpulse.schema import CLEAN_COLUMNS, CLEAN_SCHEMA


def as_export(lines):
    """The lines with a source position, as if each copy came from a file of its own."""
    position = {"source_file": F.concat(F.lit("copy_"), "copy"), "source_line": F.lit(2).cast("long"), "extracted_at": F.lit("2026-01-01").cast("timestamp")}
    return lines.withColumns(position)


def test_lines_carry_the_stated_noise_and_clean_back(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lines = tq.simulate_messy_export(spark, folder).cache()
    clean = tq.clean_from(spark, folder).cache()
    n, total = clean.count(), lines.count()
    assert lines.dtypes == [*[(c, "string") for c in CLEAN_COLUMNS], ("copy", "int")]
    assert total == n + n // 50 and lines.where("copy = 2").select("delivery_id").distinct().count() == n // 50
    assert lines.where("region = ''").count() == total // 100

    spelled = {"MM/dd/yyyy": "^../../....$", "yyyy-MM-dd": "^....-..-..$", "dd-MMM-yyyy": "^..-[A-Z][a-z]{2}-....$"}
    dated = lines.where("ship_date != ''")
    for pattern in spelled.values():
        assert dated.where(F.col("ship_date").rlike(pattern)).count() / dated.count() == pytest.approx(1 / 3, abs=0.02)
    for c in ("carrier", "delivery_status"):
        counted = lines.select(F.avg((F.col(c) == F.upper(c)).cast("int")), F.avg((F.col(c) == F.lower(c)).cast("int")), F.avg(F.col(c).startswith("  ").cast("int")))
        assert counted.first() == pytest.approx((0.05, 0.05, 0.05), abs=0.01)

    # Letters beyond ASCII may change when a label is written in capitals and back.
    ascii_only = clean.where(~F.concat("region", "carrier").rlike("[^\\x20-\\x7E]"))
    back = cleaning.clean_lines(as_export(lines)).join(ascii_only.select("delivery_id"), "delivery_id", "left_semi")
    whole = back.where("region != 'Unknown'").select(*CLEAN_COLUMNS)
    assert whole.count() > 0.9 * total and whole.subtract(clean).count() == 0
    without = [c for c in CLEAN_COLUMNS if c != "region"]
    assert back.select(*without).subtract(clean.select(*without)).count() == 0


def test_a_seed_gives_the_same_lines_from_any_partitions(spark):
    # Made-up deliveries with missing values, the longest possible id among them.
    day = dt.date(2025, 7, 4)
    rows = [(i, None, "West", "Carrier A", day, None, None, "Delivered", None, "Y", 10) for i in [*range(149), 10**18 - 1]]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    made = [sorted(map(tuple, simulation.messy_export(clean.repartition(n), seed).collect())) for n, seed in ((1, 3), (7, 3), (1, 4))]
    assert made[0] == made[1] != made[2]
    assert len(made[0]) == 153 and sum(r[2] == "" for r in made[0]) == 1
    assert simulation.messy_export(clean.limit(0), 3).count() == 0
    assert simulation.messy_export(clean.limit(20), 3).count() == 20
