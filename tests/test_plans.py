"""Physical plans: one shuffle to clean, pruned scans, no Python in the hot path."""

from __future__ import annotations

import re

from parcelpulse.operators import cleaning, diagnostics, quality
from parcelpulse.sources import read_export


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    raw = read_export(spark, f"{data_root}/sf0.001")
    plan = _plan(diagnostics.failure_by_region_carrier(cleaning.clean_deliveries(raw)))
    assert plan.count("Exchange hashpartitioning") == 2  # the id shuffle and the group shuffle
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Only the id, the three labels and the source position are read from the export.
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert [c.split("#")[0] for c in scanned.split(",")] == [
        "delivery_id", "region", "carrier", "delivery_status", "source_file", "source_line", "extracted_at"
    ]
    assert "IsNotNull(delivery_id)" in plan


def test_clean_table_has_one_shuffle(spark, data_root):
    raw = read_export(spark, f"{data_root}/sf0.001")
    plan = _plan(cleaning.clean_deliveries(raw))
    assert plan.count("Exchange") == 1


def test_cleaning_all_fields_makes_methods_that_the_jvm_compiles(spark, data_root, capsys):
    """The JVM interprets methods of more than 8000 bytes, which made cleaning twice as slow."""
    cleaning.clean_lines(read_export(spark, f"{data_root}/sf0.001")).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_region_filter_reaches_scan(spark, data_root):
    clean = spark.read.parquet(f"{data_root}/sf0.001/delivery_export.parquet").where("region = 'Gulf Shore'")
    assert "EqualTo(region,Gulf Shore)" in _plan(clean)


def test_percentiles_shuffle_the_histogram_not_the_rows(spark, data_root):
    raw = read_export(spark, f"{data_root}/sf0.001")
    plan = _plan(diagnostics.lead_time_percentiles(cleaning.clean_deliveries(raw)))
    # The id shuffle, the (carrier, days) count shuffle after a partial count, and the
    # carrier shuffle of that histogram; the final aggregation reuses the last one.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_count(1)" in plan
    assert "percentile" not in plan.lower()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_copies_are_compared_before_fields_become_rows(spark, data_root):
    plan = _plan(quality.copy_disagreements(read_export(spark, f"{data_root}/sf0.001")))
    # Plans print from the result down: the lines meet by id below the explode.
    assert "Exchange hashpartitioning(delivery_id#" in plan[plan.index("Generate explode") :]
