"""Laws the cleaning and the reports obey whatever the data layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelpulse.functions import clean_label
from parcelpulse.operators import cleaning, diagnostics, measures
from parcelpulse.sources import read_export


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_table_independent_of_partitioning(spark, data_root):
    raw = read_export(spark, f"{data_root}/odd")
    one = cleaning.clean_deliveries(raw.coalesce(1))
    many = cleaning.clean_deliveries(raw.repartition(7))
    assert _sorted(one) == _sorted(many)


def test_clean_table_unique_and_canonical(spark, data_root):
    clean = cleaning.clean_deliveries(read_export(spark, f"{data_root}/odd"))
    assert clean.count() == clean.select("delivery_id").distinct().count()
    for c in ["region", "carrier", "delivery_status"]:
        assert clean.where(F.col(c) != clean_label(F.col(c))).count() == 0
        assert clean.where(F.col(c).isNull() | (F.col(c) == "")).count() == 0


def test_rate_laws(spark, data_root):
    clean = cleaning.clean_deliveries(read_export(spark, f"{data_root}/odd"))
    h = diagnostics.headline_kpis(clean).first()
    assert h.otif_pct <= h.first_attempt_pct
    matrix = measures.region_carrier_matrix(clean)
    assert matrix.agg(F.sum("deliveries")).first()[0] == clean.count()
    shares = diagnostics.share_of_total(clean).agg(F.sum("share_of_failures")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    lift = diagnostics.hotspot_lift(clean)
    weighted = lift.agg(F.sum(F.col("lift") * F.col("total_deliveries")) / F.sum("total_deliveries")).first()[0]
    assert abs(weighted - 1.0) < 1e-9
    rollup = measures.segment_kpi_rollup(clean)
    for level in ["region_carrier", "region", "carrier", "total"]:
        assert rollup.where(F.col("level") == level).agg(F.sum("deliveries")).first()[0] == clean.count()


def test_filters_partition_rows(spark, data_root):
    clean = cleaning.clean_deliveries(read_export(spark, f"{data_root}/odd"))
    delivered = diagnostics.filter_delivered(clean).select("delivery_id")
    failed = diagnostics.filter_failed(clean).select("delivery_id")
    assert delivered.intersect(failed).count() == 0


def test_slice_of_no_region_is_all_rows(spark, data_root):
    clean = cleaning.clean_deliveries(read_export(spark, f"{data_root}/odd"))
    every = [r[0] for r in clean.select("region").distinct().collect()]
    cards = tuple(measures.kpi_cards(clean).first())
    assert tuple(measures.slice_by_region(clean, []).first()) == cards
    assert tuple(measures.slice_by_region(clean, every).first()) == cards


def _nearest_rank(values, percent):
    ordered = sorted(values)
    for i, v in enumerate(ordered, start=1):
        if 100 * i >= percent * len(ordered):
            return v
    return None


def test_lead_time_percentiles_match_brute_force(spark):
    import datetime as dt

    day = dt.date(2024, 1, 1)

    def row(carrier, status, ship, actual):
        return (
            carrier,
            status,
            None if ship is None else day + dt.timedelta(days=ship),
            None if actual is None else day + dt.timedelta(days=actual),
        )

    rows = (
        # ties, an odd count, and a row failed at the first attempt that must not count
        [row("A", "Delivered", 0, d) for d in (3, 1, 2, 2, 9)]
        + [row("A", "Failed - Address", 0, 50)]
        # an even count (lower median) and a late delivery with a missing ship date
        + [row("B", "Delivered - Late", 0, d) for d in (4, 1, 7, 2)]
        + [row("B", "Delivered", None, 5)]
        # a carrier whose delivered rows all lack a date
        + [row("C", "Delivered", 1, None), row("C", "Delivered", None, None)]
        # a single delivery, and a NULL carrier
        + [row("D", "Delivered", 2, 2), row(None, "Delivered", 0, 6)]
    )
    clean = spark.createDataFrame(
        rows, "carrier string, delivery_status string, ship_date date, actual_delivery_date date"
    )
    got = {r.carrier: tuple(r)[1:] for r in diagnostics.lead_time_percentiles(clean).collect()}

    want = {}
    for carrier in {r[0] for r in rows}:
        leads = [
            (a - s).days
            for c, st, s, a in rows
            if c == carrier and st in ("Delivered", "Delivered - Late") and s is not None and a is not None
        ]
        want[carrier] = (len(leads), _nearest_rank(leads, 50), _nearest_rank(leads, 90))
    assert got == want
    assert got["A"] == (5, 2, 9) and got["B"] == (4, 2, 7) and got["C"] == (0, None, None)


def test_lead_time_percentiles_ordered_and_counted(spark, data_root):
    clean = cleaning.clean_deliveries(read_export(spark, f"{data_root}/sf0.001"))
    pct = {r.carrier: r for r in diagnostics.lead_time_percentiles(clean).collect()}
    summary = {r.carrier: r.n_deliveries for r in diagnostics.lead_time_by_carrier(clean).collect()}
    assert {c: r.n_deliveries for c, r in pct.items()} == summary
    for r in pct.values():
        if r.n_deliveries:
            assert r.median_lead_time_days <= r.p90_lead_time_days
