"""The twelve-line golden export through cleaning, diagnostics, measures and costs."""

from __future__ import annotations

from golden import golden_raw
from pyspark.sql import functions as F

from parcelpulse.operators import cleaning, diagnostics, measures, quality


def _clean(spark):
    return cleaning.clean_deliveries(golden_raw(spark))


def test_row_counts(spark):
    raw = golden_raw(spark)
    row = quality.row_count_reconciliation(raw, cleaning.clean_deliveries(raw)).first()
    assert (row.raw_rows, row.unusable_id_rows, row.clean_rows, row.removed_copies) == (12, 0, 10, 2)


def test_regions_prefer_known_copy(spark):
    regions = {r.delivery_id: r.region for r in _clean(spark).collect()}
    assert regions[7] == "Mid-Atlantic"
    assert regions[8] == "Unknown"
    assert regions[10] == "Pacific Northwest"
    assert regions[1] == "West"


def test_business_days(spark):
    got = {r.delivery_id: r.business_days for r in cleaning.business_days_of(_clean(spark)).collect()}
    assert [got[i] for i in range(1, 11)] == [3, 2, 1, 4, 5, 4, 3, 5, None, 4]


def test_breaches(spark):
    got = sorted((r.delivery_id, r.rule) for r in quality.validate_deliveries(_clean(spark)).collect())
    assert got == [(9, "planned_dates"), (10, "delivered_fields")]


def test_rates(spark):
    clean = _clean(spark)
    assert diagnostics.first_attempt_rate(clean).first()[0] == 60.0
    assert diagnostics.otif_rate(clean).first()[0] == 30.0
    cards = measures.kpi_cards(clean).first()
    assert cards.avg_lead_time_days == 3.0
    total = measures.failure_rate_by_carrier(clean).where(F.col("carrier").isNull()).first()
    assert total.failure_rate == 0.4


def test_hotspots(spark):
    clean = _clean(spark)
    got = [tuple(r) for r in diagnostics.failure_by_region_carrier(clean, min_support=3).collect()]
    assert got == [("Mid-Atlantic", "Carrier B", 3, 2, 66.67), ("West", "Carrier A", 4, 1, 25.0)]
    assert diagnostics.failure_by_region_carrier(clean).count() == 0


def test_headline_without_qualifying_segment(spark):
    row = diagnostics.headline_kpis(_clean(spark)).collect()
    assert len(row) == 1
    h = row[0]
    assert (h.first_attempt_pct, h.otif_pct, h.total_records) == (60.0, 30.0, 10)
    assert (h.worst_combo_region, h.worst_combo_carrier, h.worst_combo_failure_rate) == (None, None, None)
    assert (h.top_failure_cause, h.top_failure_cause_pct) == ("CARRIER_DELAY", 50.0)


def test_root_causes(spark):
    got = [tuple(r) for r in diagnostics.root_cause_breakdown(_clean(spark)).collect()]
    assert got == [("CARRIER_DELAY", 2, 50.0), ("ADDR_ERR", 1, 25.0), ("CUST_UNAVAIL", 1, 25.0)]


def test_lead_time_by_carrier(spark):
    got = {r.carrier: tuple(r)[1:] for r in diagnostics.lead_time_by_carrier(_clean(spark)).collect()}
    assert got == {
        "Carrier A": (3.0, 1.73, 3),
        "Carrier B": (3.0, None, 1),
        "Carrier C": (3.0, None, 1),
        "Carrier D": (None, None, 0),
    }
