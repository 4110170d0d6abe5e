"""Sources, sinks, landing, the clean table store and the stream, on files the tests write."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from golden import golden_raw, golden_rows
from pyspark.sql import functions as F

from parcelpulse.operators import cleaning
from parcelpulse.plans import  quarantine
from parcelpulse.schema import CLEAN_SCHEMA, EXPORT_FILE_SCHEMA, EXPORT_HEADER
from parcelpulse.sources import (
    scan_text_csv,
    scan_typed_csv,
    sink_csv,
)


def _write_export(path: str, rows: list[tuple], when: dt.datetime) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(EXPORT_HEADER)
        for r in rows:
            out.writerow(["" if v is None else v for v in r[:11]])
    stamp = when.timestamp()
    os.utime(path, (stamp, stamp))


def _land_golden(root: str) -> None:
    rows = golden_rows()
    first, second = rows[:10], rows[10:]
    _write_export(f"{root}/arrival=001/export/plant_1/deliveries_20251020.csv", first, first[0][13])
    _write_export(f"{root}/arrival=002/export/plant_1/deliveries_20251021.csv", second, second[0][13])


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up labels with padding, tabs, U+00A0, commas and quotes.
    values = [("  West  ", "\tTab", " Delivered", 'say "hi", ok', ""), ("x" * 3000, None, "a,b", "", "end ")]
    df = spark.createDataFrame(values, "a string, b string, c string, d string, e string")
    sink_csv(df, f"{scratch}/out")
    back = scan_text_csv(spark, f"{scratch}/out", df.schema)
    expected = [tuple(None if v == "" else v for v in r) for r in values]
    assert sorted(map(repr, (tuple(r) for r in back.collect()))) == sorted(map(repr, expected))


def test_csv_files_stay_small(spark, scratch):
    sink_csv(spark.range(10).selectExpr("string(id) AS a").coalesce(1), f"{scratch}/out", records_per_file=4)
    assert sum(f.endswith(".csv") for f in os.listdir(f"{scratch}/out")) == 3
    assert scan_text_csv(spark, f"{scratch}/out", "a string").count() == 10


def test_typed_csv_round_trip(spark, scratch):
    clean = cleaning.clean_deliveries(golden_raw(spark))
    sink_csv(clean, f"{scratch}/clean")
    assert _sorted(scan_typed_csv(spark, f"{scratch}/clean", CLEAN_SCHEMA)) == _sorted(clean)


def test_export_schema_is_all_text():
    assert all(f.dataType.simpleString() == "string" for f in EXPORT_FILE_SCHEMA.fields)


def test_ledger_entries_close_when_a_good_line_is_stored(spark, scratch, monkeypatch):
    raw = golden_raw(spark).cache()
    bad = raw.where("delivery_id = '1'").withColumn("ship_date", F.lit("TBD")).withColumn("source_file", F.lit("bad.csv")).cache()
    first = bad.where("source_line = 2 AND extracted_at < '2025-10-21'")
    quarantine.update_ledger(first, scratch)
    entry = lambda: [tuple(r)[2:6] for r in quarantine.read_ledger(spark, scratch).where("source_file = 'bad.csv'").collect()]
    assert entry() == [("bad_date", 1, None, None)]
    both = first.union(raw.where("source_file LIKE '%21.csv'"))
    # A stop after the faulty lines were written.
    write = quarantine.write_parts
    monkeypatch.setattr(quarantine, "write_parts", lambda rows, days, path: write(rows, days, path) if path.endswith("faulty") else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        quarantine.update_ledger(both, scratch)
    monkeypatch.setattr(quarantine, "write_parts", write)
    assert quarantine.update_ledger(both, scratch) == ["2025-10-21"]
    assert entry() == [("bad_date", 1, "export/plant_1/deliveries_20251021.csv", 2)]
    assert quarantine.update_ledger(both, scratch) == []
    assert [r.ship_date for r in quarantine.read_quarantined(spark, scratch).collect()] == ["TBD"]
