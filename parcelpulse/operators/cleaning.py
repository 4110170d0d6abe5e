"""Cleaning: from the raw all-text export to the typed deliveries table, one row per delivery.

The clean table is the input of every report. It is built with one shuffle on the
delivery id. Before the shuffle each line gets only its numeric id and a cheap
"region is unusable" flag; a window then keeps the preferred line per id. Spark
plans `row_number() == 1` as a WindowGroupLimit on both sides of the shuffle, so a
hot id is cut to one row per input partition before it is exchanged. The costly
label and date cleaning runs after the shuffle, on surviving lines only, spread
evenly over the hash partitions whatever the layout of the input files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    business_days,
    clean_label,
    clean_label_or_unknown,
    digits_as,
    is_unknown_label,
    label_or_unknown,
    parse_mixed_date,
    trimmed_or_null,
    usable_id,
)
from ..schema import (
    BUSINESS_COLUMNS,
    CLEAN_COLUMNS,
    DATE_FIELDS,
    EXPORT_HEADER,
    LABEL_FIELDS,
    RAW_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_ORDER,
)


def project_rename(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Select columns in the mapping's order under new names; by default the 11 business
    columns under the export's header names (Delivery_ID ... Distance_Miles)."""
    mapping = mapping or dict(zip(BUSINESS_COLUMNS, EXPORT_HEADER))
    return raw.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def _typed_fields(raw: DataFrame, id_digits: int | None, clean_labels: bool) -> list[Column]:
    """Typed forms of the business columns of each line (delivery_id first)."""
    def label(c: str) -> Column:
        return (clean_label_or_unknown(c) if clean_labels else F.col(c)).alias(c)

    def code(c: str) -> Column:
        return (trimmed_or_null(c) if clean_labels else F.col(c)).alias(c)

    return [
        usable_id("delivery_id").alias("delivery_id"),
        digits_as("order_id", "bigint", id_digits).alias("order_id"),
        label("region"),
        label("carrier"),
        *[parse_mixed_date(c).alias(c) for c in DATE_FIELDS],
        label("delivery_status"),
        code("failure_reason_code"),
        code("order_complete"),
        digits_as("distance_miles", "int", id_digits).alias("distance_miles"),
    ]


def cast_schema(raw: DataFrame) -> DataFrame:
    """Give every export line its types without removing copies or touching labels.

    Ids and distance are 1 to 18 trimmed ASCII digits, else NULL; dates parse under any
    of the export's spellings, else NULL. A failed conversion never fails the job.
    """
    return raw.select(*_typed_fields(raw, 18, clean_labels=False), *SOURCE_COLUMNS)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Every export line cleaned field by field, copies kept, with its source position.

    Labels are canonical with Unknown for unusable ones, dates parsed, numbers typed,
    reason code and completeness flag trimmed with empty as NULL. delivery_id is NULL
    when the id is not usable.
    """
    return raw.select(*_typed_fields(raw, None, clean_labels=True), *SOURCE_COLUMNS)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The first row of each key under an explicit order (a deterministic drop-duplicates).

    Planned as a partial WindowGroupLimit before the shuffle and a final one after it,
    so a key holding a large share of the rows does not reach one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_by_key(raw: DataFrame) -> DataFrame:
    """The first export line of each usable delivery id in source order
    (extracted_at, source_file, source_line), with that line's source position."""
    lines = raw.select(usable_id("delivery_id").alias("delivery_id"), *SOURCE_COLUMNS).where(
        F.col("delivery_id").isNotNull()
    )
    return first_per_key(lines, ["delivery_id"], SOURCE_ORDER)


def clean_deliveries(raw: DataFrame, keep_source: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """The typed deliveries table: one row per usable delivery id.

    Lines whose id is not usable are dropped. Among an id's lines, prefer one whose
    clean region is known, then the first in source order. `keep_source` also keeps
    the chosen line's extracted_at, source_file and source_line. With `within`, a line is
    chosen for each value of these columns, which are kept too.
    """
    # The explicit NULL test is pushed into the scan; the id rule itself is a regex.
    present = raw.where(F.col("delivery_id").isNotNull())
    lines = present.withColumn("_id", usable_id("delivery_id")).where(F.col("_id").isNotNull())
    lines = lines.withColumn("_unknown_region", is_unknown_label("region"))
    first = first_per_key(lines, ["_id", *within], ["_unknown_region", *SOURCE_ORDER])
    kept = [*(SOURCE_ORDER if keep_source else []), *within]
    # The id computed before the shuffle is the output id, so the table is known to be
    # hash-partitioned by delivery_id and later joins or groupings on it reuse that.
    typed = [F.col("_id").alias("delivery_id"), *_typed_fields(first, None, clean_labels=True)[1:]]
    return first.select(*typed, *kept).select(*CLEAN_COLUMNS, *kept)


def label_values(raw: DataFrame) -> DataFrame:
    """Distinct (field, raw_value) pairs of the region, carrier and status columns, NULL kept.

    Partial aggregation runs before the shuffle, so only distinct labels travel.
    """
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value")) for c in LABEL_FIELDS])
        ).alias("p")
    ).select("p.field", "p.raw_value")
    return stacked.distinct()


def normalize_text(raw: DataFrame) -> DataFrame:
    """Each distinct label with its canonical spelling (`clean_label`); cleaning runs on
    the distinct values only, never once per line."""
    return label_values(raw).select("field", "raw_value", clean_label("raw_value").alias("clean_value"))


def fill_unknown(raw: DataFrame) -> DataFrame:
    """Each distinct label with its cleaned value, or Unknown when cleaning leaves nothing."""
    return label_values(raw).select(
        "field", "raw_value", label_or_unknown(clean_label("raw_value")).alias("label")
    )


def parse_mixed_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text of the three date columns with the date it denotes."""
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in DATE_FIELDS])).alias("raw_value"))
    distinct = texts.where(F.col("raw_value").isNotNull()).distinct()
    return distinct.select("raw_value", parse_mixed_date("raw_value").alias("parsed"))


def business_days_of(clean: DataFrame) -> DataFrame:
    """Weekdays from ship date to promised date for each clean delivery, both ends counted."""
    return clean.select(
        "delivery_id",
        "ship_date",
        "promised_delivery_date",
        business_days("ship_date", "promised_delivery_date").alias("business_days"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Every export line's raw labels beside their clean forms, with promised business days."""
    return raw.select(
        usable_id("delivery_id").alias("delivery_id"),
        F.col("region").alias("region_raw"),
        clean_label_or_unknown("region").alias("region_clean"),
        F.col("carrier").alias("carrier_raw"),
        clean_label_or_unknown("carrier").alias("carrier_clean"),
        F.col("delivery_status").alias("status_raw"),
        clean_label_or_unknown("delivery_status").alias("status_clean"),
        business_days(parse_mixed_date("ship_date"), parse_mixed_date("promised_delivery_date")).alias(
            "business_days"
        ),
    )


def append_exports(batches: Iterable[DataFrame]) -> DataFrame:
    """Append export batches whose columns come in any order, matched by name.

    Every line is kept, repeats included, for de-duplication to resolve later. The
    result has the export's column order.
    """
    combined = reduce(lambda a, b: a.unionByName(b), batches)
    return combined.select(*RAW_SCHEMA.fieldNames())
