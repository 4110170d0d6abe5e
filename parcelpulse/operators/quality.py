"""Data quality of the raw export and invariants of the clean table.

Every check is an aggregate or a narrow projection over the lines; breaches and
quarantined lines come back as rows, never as exceptions, so a bad batch cannot
stop a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    DATE_FORMATS,
    clean_label_or_unknown,
    count_where,
    is_bad_date,
    parse_date_as,
    trim_spaces,
    usable_id,
    utc_wall_clock,
)
from ..schema import (
    CLEAN_COLUMNS,
    DATE_FIELDS,
    DELIVERED_LATE,
    DELIVERED_STATUSES,
    FAILURE_CODE_OF_STATUS,
    KNOWN_STATUSES,
    SOURCE_ORDER,
    UNKNOWN,
)
from .cleaning import clean_deliveries, clean_lines


def _rule(name: str, holds: Column) -> Column:
    """The rule's name when it does not hold; a rule evaluating to NULL counts as broken."""
    return F.when(~F.coalesce(holds, F.lit(False)), F.lit(name))


def validate_deliveries(clean: DataFrame) -> DataFrame:
    """One (delivery_id, rule) row for every invariant a clean row breaks.

    known_status, planned_dates, failed_fields, delivered_fields and lateness; label
    comparisons are exact.
    """
    status = F.col("delivery_status")
    code = F.col("failure_reason_code")
    actual = F.col("actual_delivery_date")
    matching_code = F.lit(None).cast("string")
    for failed_status, failed_code in FAILURE_CODE_OF_STATUS.items():
        matching_code = F.when(status == failed_status, F.lit(failed_code)).otherwise(matching_code)
    failed = status.startswith("Failed")
    delivered = status.isin(*DELIVERED_STATUSES)
    rules = [
        _rule("known_status", status.isin(*KNOWN_STATUSES)),
        _rule(
            "planned_dates",
            F.col("ship_date").isNotNull()
            & F.col("promised_delivery_date").isNotNull()
            & (F.col("ship_date") <= F.col("promised_delivery_date")),
        ),
        _rule(
            "failed_fields",
            ~failed
            | (
                matching_code.isNotNull()
                & code.eqNullSafe(matching_code)
                & actual.isNull()
                & F.col("order_complete").isNull()
            ),
        ),
        _rule(
            "delivered_fields",
            ~delivered | (actual.isNotNull() & F.col("order_complete").isin("Y", "N") & code.isNull()),
        ),
        _rule(
            "lateness",
            actual.isNull() | ((status == DELIVERED_LATE) == (actual > F.col("promised_delivery_date"))),
        ),
    ]
    return clean.select("delivery_id", F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def line_faults() -> Column:
    """Why cleaning cannot use or trust an export line: an array of bad_id, missing_date,
    bad_date and unknown_status, empty for a good line."""

    def blank(c: str) -> Column:
        return F.coalesce(trim_spaces(c), F.lit("")) == ""

    def unparseable(c: str) -> Column:
        return F.coalesce(is_bad_date(c), F.lit(False))

    reasons = [
        F.when(usable_id("delivery_id").isNull(), F.lit("bad_id")),
        F.when(blank("ship_date") | blank("promised_delivery_date"), F.lit("missing_date")),
        F.when(reduce(lambda a, b: a | b, [unparseable(c) for c in DATE_FIELDS]), F.lit("bad_date")),
        F.when(~clean_label_or_unknown("delivery_status").isin(*KNOWN_STATUSES), F.lit("unknown_status")),
    ]
    return F.array_compact(F.array(*reasons))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Export lines cleaning cannot use or trust, one row per line and reason.

    A line that landed twice gives each reason once; the raw id text is kept.
    """
    flagged = raw.select("source_file", "source_line", F.explode(line_faults()).alias("reason"), "delivery_id")
    return flagged.dropDuplicates(["source_file", "source_line", "reason"])


def export_quality_profile(raw: DataFrame) -> DataFrame:
    """One row counting each kind of defect in the raw export.

    Label and date checks run on distinct values, never once per line: the lines are
    counted per (kind, text) with partial aggregation, and only those few thousand
    distinct texts are cleaned and parsed. Distinct lines and distinct usable ids are
    two more partial-aggregated counts. An empty export gives a row of zeros.
    """
    zero = F.lit(0).cast("long")
    per_line = raw.agg(
        F.count(F.lit(1)).alias("raw_lines"), count_where(usable_id("delivery_id").isNull()).alias("unusable_ids")
    )
    sources = [(c, c) for c in ("region", "carrier", "delivery_status")] + [("date", c) for c in DATE_FIELDS]
    texts = raw.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("text")) for k, c in sources])).alias("p")
    ).groupBy("p.kind", "p.text").agg(F.count(F.lit(1)).alias("n"))
    is_label = F.col("kind") != "date"
    cleaned = F.when(is_label, clean_label_or_unknown("text"))

    def lines_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), zero).cast("long")

    def noncanonical(kind: str) -> Column:
        return (F.col("kind") == kind) & (cleaned != UNKNOWN) & ~F.col("text").eqNullSafe(cleaned)

    is_date = F.col("kind") == "date"
    by_text = texts.agg(
        F.struct(
            lines_where((F.col("kind") == "region") & (cleaned == UNKNOWN)).alias("blank_regions"),
            lines_where(noncanonical("region")).alias("noncanonical_region"),
            lines_where(noncanonical("carrier")).alias("noncanonical_carrier"),
            lines_where(noncanonical("delivery_status")).alias("noncanonical_status"),
            *[
                lines_where(is_date & parse_date_as("text", name).isNotNull()).alias(f"dates_{name}")
                for name, _, _ in DATE_FORMATS
            ],
            lines_where(is_date & F.coalesce(is_bad_date("text"), F.lit(False))).alias("bad_dates"),
        )
    ).scalar()
    # Lines equal in source_file and source_line are whole copies, so those two columns
    # identify a distinct line and are all the distinct count needs to shuffle.
    distinct_lines = raw.select("source_file", "source_line").distinct().agg(F.count(F.lit(1))).scalar()
    rid = usable_id("delivery_id")
    distinct_ids = raw.select(rid.alias("_id")).where(F.col("_id").isNotNull()).distinct().agg(F.count(F.lit(1))).scalar()
    return per_line.select(
        "raw_lines",
        (F.col("raw_lines") - distinct_lines).alias("repeated_lines"),
        "unusable_ids",
        distinct_ids.alias("distinct_ids"),
        (F.col("raw_lines") - F.col("unusable_ids") - distinct_ids).alias("surplus_copies"),
        *[
            by_text[c].alias(c)
            for c in (
                "blank_regions",
                "noncanonical_region",
                "noncanonical_carrier",
                "noncanonical_status",
                "dates_mdy",
                "dates_iso",
                "dates_dmy",
                "bad_dates",
            )
        ],
    )


def row_count_reconciliation(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Row counts before and after cleaning in one row: raw lines, lines dropped for
    unusable ids, clean rows and copies removed."""
    raw_counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), count_where(usable_id("delivery_id").isNull()).alias("unusable_id_rows")
    )
    clean_rows = clean.agg(F.count(F.lit(1))).scalar()
    return raw_counts.select(
        "raw_rows",
        "unusable_id_rows",
        clean_rows.alias("clean_rows"),
        (F.col("raw_rows") - F.col("unusable_id_rows") - clean_rows).alias("removed_copies"),
    )


def duplicate_scan_report(raw: DataFrame) -> DataFrame:
    """Usable delivery ids carried by two or more lines, with their line and file counts
    and the first and last extraction time."""
    lines = raw.select(usable_id("delivery_id").alias("delivery_id"), "source_file", "extracted_at").where(
        F.col("delivery_id").isNotNull()
    )
    return (
        lines.groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
        .where(F.col("n_lines") >= 2)
    )


COMPARED_FIELDS = [
    "order_id",
    "region",
    "carrier",
    "ship_date",
    "promised_delivery_date",
    "actual_delivery_date",
    "delivery_status",
    "failure_reason_code",
    "order_complete",
    "distance_miles",
]


def copy_disagreements(raw: DataFrame) -> DataFrame:
    """(delivery_id, field) pairs whose copies hold two or more distinct cleaned values.

    NULL is a value of its own, and fields are compared through their text form. Lines that
    are equal once cleaned are merged first. The others are compared with one line of their id,
    and only the values that differ from it are counted.
    """
    fields = [F.col(c).cast("string").alias(c) for c in COMPARED_FIELDS]
    lines = clean_lines(raw).where(F.col("delivery_id").isNotNull()).select("delivery_id", *fields).distinct()
    upto = Window.partitionBy("delivery_id").orderBy("order_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = lines.withColumn("one", F.first(F.struct(*COMPARED_FIELDS)).over(upto))
    others = [
        F.when(~F.col(c).eqNullSafe(F.col("one")[c]), F.struct(F.lit(c).alias("field"), F.col(c).alias("value")))
        for c in COMPARED_FIELDS
    ]
    differing = compared.select("delivery_id", F.explode(F.array_compact(F.array(*others))).alias("p"))
    return (
        differing.select("delivery_id", "p.field", "p.value")
        .distinct()
        .groupBy("delivery_id", "field")
        .agg((F.count(F.lit(1)) + 1).alias("n_values"))
    )


def preview_rows(raw: DataFrame, n: int = 100) -> DataFrame:
    """The first n export lines in source order, unchanged (a top-n, not a full sort)."""
    return raw.orderBy(*SOURCE_ORDER).limit(n)


def approx_distinct_ids(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct usable ids per UTC extraction month.

    HyperLogLog++ sketches merge across partitions, so the estimate costs one pass
    and a tiny shuffle; rsd 0.01 keeps the error far inside a few percent.
    """
    month = F.date_format(utc_wall_clock("extracted_at"), "yyyy-MM")
    return (
        raw.select(month.alias("extract_month"), usable_id("delivery_id").alias("_id"))
        .groupBy("extract_month")
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("_id", rsd).alias("approx_distinct_ids"))
    )


def lost_line_matches(raw: DataFrame) -> DataFrame:
    """For each export line without a usable id, the deliveries whose cleaned facts equal its own.

    An unknown region agrees with any. `delivery_id` is set if exactly one delivery matches;
    with no match, the clean table lacks the line's delivery. Deliveries with equal facts are
    counted before they meet the lines, so a fact that many share stays a few rows.
    """
    facts = [c for c in CLEAN_COLUMNS if c not in ("delivery_id", "region")]
    lines = clean_lines(raw.where(usable_id("delivery_id").isNull())).dropDuplicates(["source_file", "source_line"])
    known = clean_deliveries(raw).groupBy(*facts, "region").agg(F.count(F.lit(1)).alias("n"), F.min("delivery_id").alias("id"))
    lines, known = lines.drop("delivery_id").alias("line"), known.alias("known")
    agree = (F.col("line.region") == F.col("known.region")) | (F.col("line.region") == UNKNOWN) | (F.col("known.region") == UNKNOWN)
    for c in facts:
        agree &= F.col(f"line.{c}").eqNullSafe(F.col(f"known.{c}"))
    matches = F.coalesce(F.sum("n"), F.lit(0))
    return lines.join(known, agree, "left").groupBy("source_file", "source_line").agg(
        matches.alias("matches"), F.when(matches == 1, F.min("id")).alias("delivery_id")
    )
