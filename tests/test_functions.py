"""Edge cases of the shared column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelpulse.functions import (
    business_days,
    clean_label,
    clean_label_or_unknown,
    is_failed,
    is_unknown_label,
    parse_mixed_date,
    pct,
    usable_id,
)


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("n,d,want", [(23, 4000, 0.58), (1, 32, 3.13), (2, 3, 66.67), (1, 4, 25.0), (0, 5, 0.0), (1, 0, None)])
def test_pct_rounds_half_up_exactly(spark, n, d, want):
    assert _one(spark, pct(F.col("n"), F.col("d")), "n long, d long", n, d) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("1/5/2026", dt.date(2026, 1, 5)),
        ("03-OCT-2025", dt.date(2025, 10, 3)),
        ("3-oct-2025", dt.date(2025, 10, 3)),
        ("2025-10-03", dt.date(2025, 10, 3)),
        (" 10/03/2025 ", dt.date(2025, 10, 3)),
        ("13/10/2025", None),
        ("02/30/2025", None),
        ("2025-11-31", None),
        ("007/01/2025", None),
        ("TBD", None),
        ("45931", None),
        ("", None),
        ("\t2025-10-03", None),
        (None, None),
    ],
)
def test_parse_mixed_date(spark, text, want):
    assert _one(spark, parse_mixed_date("s"), "s string", text) == want


@pytest.mark.parametrize(
    "a,b,want",
    [
        (dt.date(2025, 10, 4), dt.date(2025, 10, 5), 0),  # Saturday to Sunday
        (dt.date(2025, 10, 8), dt.date(2025, 10, 8), 1),  # a weekday to itself
        (dt.date(2025, 10, 6), dt.date(2025, 10, 3), -2),  # Monday back to Friday
        (dt.date(2025, 10, 1), dt.date(2025, 10, 3), 3),
        (dt.date(2025, 12, 29), dt.date(2026, 1, 2), 5),
        (None, dt.date(2025, 10, 3), None),
    ],
)
def test_business_days(spark, a, b, want):
    assert _one(spark, business_days("a", "b"), "a date, b date", a, b) == want


def test_business_days_matches_calendar_count(spark):
    start = dt.date(2025, 9, 1)
    pairs = [(start + dt.timedelta(days=i), start + dt.timedelta(days=j)) for i in range(0, 40, 3) for j in range(0, 40, 4)]

    def brute(a, b):
        lo, hi, sign = (a, b, 1) if a <= b else (b, a, -1)
        days = (lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1))
        return sign * sum(1 for d in days if d.weekday() < 5)

    df = spark.createDataFrame(pairs, "a date, b date").select("a", "b", business_days("a", "b").alias("n"))
    for r in df.collect():
        assert r.n == brute(r.a, r.b)


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("MID-VALLEY", "Mid-Valley"),
        ("QRX Logistics", "Qrx Logistics"),
        ("  Harbor  Reach\t", "Harbor Reach"),
        (" Delivered", " Delivered"),
        ("delivered - late", "Delivered - Late"),
        ("o'brien x2y", "O'Brien X2Y"),
        ("", ""),
        ("\U0001d400B \U0001f600west", "\U0001d400b \U0001f600West"),
        (None, None),
    ],
)
def test_clean_label(spark, raw, clean):
    assert _one(spark, clean_label("s"), "s string", raw) == clean


@pytest.mark.parametrize("raw", ["", "   ", "\t", "\x01\x02", None, "unknown", " UNKNOWN "])
def test_unusable_labels_become_unknown(spark, raw):
    df = spark.createDataFrame([(raw,)], "s string")
    row = df.select(clean_label_or_unknown("s").alias("c"), is_unknown_label("s").alias("u")).first()
    assert row.c == "Unknown" and row.u


def test_cleaning_is_idempotent_and_case_blind(spark):
    labels = ["MID-VALLEY", "mid-valley", "Mid-Valley", "  gulf   shore ", "QRX LOGISTICS", "Delivered\t", "a-b-c d"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    rows = df.select(
        clean_label("s").alias("once"),
        clean_label(clean_label("s")).alias("twice"),
        clean_label(F.upper("s")).alias("upper"),
        clean_label(F.lower("s")).alias("lower"),
    ).collect()
    for r in rows:
        assert r.once == r.twice == r.upper == r.lower


@pytest.mark.parametrize(
    "raw,want",
    [("4200000003535", 4200000003535), ("  42 ", 42), ("0042", 42), ("N/A", None), ("#REF!", None), ("4.2E+12", None), ("", None), ("1234567890123456789", None), (None, None)],
)
def test_usable_id(spark, raw, want):
    assert _one(spark, usable_id("s"), "s string", raw) == want


@pytest.mark.parametrize("status,want", [("FAILED - WRONG ADDRESS", True), ("Failed - Damaged", True), ("Unknown", False), ("Delivered", False)])
def test_failed_predicate_ignores_case(spark, status, want):
    assert _one(spark, is_failed("s"), "s string", status) is want


def test_rules_look_at_the_whole_text(spark):
    from parcelpulse.functions import dates, text

    rows = spark.createDataFrame([("West\n", "123\n", "0000-01-01"), ("Ab" + "c" * 60_000, "12", "2025-1-2\n"), ("\u0085", "1", "1/2/0000")], "label string, id string, day string")
    found = rows.select(
        text.clean_label("label").alias("label"), text.usable_id("id").alias("id"),
        dates.parse_mixed_date("day").alias("day"), text.is_unknown_label("label").alias("unknown"),
    ).collect()
    assert [r.label for r in found] == ["West", "Ab" + "c" * 60_000, "\u0085"]
    assert [r.id for r in found] == [None, 12, 1]
    assert [r.day for r in found] == [None, None, None]
    assert not any(r.unknown for r in found)
