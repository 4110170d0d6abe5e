"""Dashboard measures: named aggregates evaluated for any filter and grouping.

A measure is an aggregate Column. The dashboard's visuals (cards, region by carrier
chart, donut, carrier table, slicer) are all `where(...).groupBy(...).agg(measures)`
over the clean table, so every visual shares the definitions below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import count_where, is_delivered, is_failed, is_otif, lead_time_days, pct, ratio

Measure = Callable[[], Column]


def deliveries() -> Column:
    """COUNTROWS: rows in the filter context."""
    return F.count(F.lit(1))


def first_attempt_rate() -> Column:
    """Delivered rows over all rows, unrounded fraction."""
    return ratio(count_where(is_delivered()), F.count(F.lit(1)))


def otif_rate() -> Column:
    """On-time-in-full rows over all rows, failures included, unrounded fraction."""
    return ratio(count_where(is_otif()), F.count(F.lit(1)))


def failure_rate() -> Column:
    """Failed rows over all rows, unrounded fraction."""
    return ratio(count_where(is_failed()), F.count(F.lit(1)))


def avg_lead_time_days() -> Column:
    """Mean ship-to-delivery days over delivered rows with both dates."""
    return F.avg(F.when(is_delivered(), lead_time_days())).cast("double")


# The dashboard's named measures.
MEASURES: dict[str, Measure] = {
    "deliveries": deliveries,
    "first_attempt_rate": first_attempt_rate,
    "otif_rate": otif_rate,
    "failure_rate": failure_rate,
    "avg_lead_time_days": avg_lead_time_days,
}


def evaluate_measures(
    clean: DataFrame,
    measures: Sequence[str] | Mapping[str, Measure] = tuple(MEASURES),
    by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Evaluate named measures for a filter context and grouping in one aggregation.

    `where` is applied before aggregating, so Catalyst pushes it into the scan where
    it can (a region or date filter prunes Parquet row groups and partitions).
    """
    chosen = measures if isinstance(measures, Mapping) else {m: MEASURES[m] for m in measures}
    df = clean if where is None else clean.where(where)
    return df.groupBy(*by).agg(*[fn().alias(name) for name, fn in chosen.items()])


def kpi_cards(clean: DataFrame) -> DataFrame:
    """The three dashboard cards in one row, unrounded; one row also for an empty table."""
    return evaluate_measures(clean, ["first_attempt_rate", "otif_rate", "avg_lead_time_days"])


def slice_by_region(clean: DataFrame, regions: Iterable[str] | None) -> DataFrame:
    """The cards restricted to the regions chosen on the slicer; no choice means all rows.

    Region labels match exactly; the filter sits below the aggregate, so a table laid
    out by region reads only the chosen regions' files.
    """
    chosen = list(regions or [])
    where = F.col("region").isin(*chosen) if chosen else None
    return evaluate_measures(clean, ["first_attempt_rate", "otif_rate", "avg_lead_time_days"], where=where)


def _with_total(clean: DataFrame, key: str, aggs: list[Column]) -> DataFrame:
    """Per-key rows plus one total row whose key is NULL, from a single rollup.

    Clean labels are never NULL, so a NULL key only ever marks the total row.
    """
    return clean.rollup(key).agg(*aggs)


def failure_rate_by_carrier(clean: DataFrame) -> DataFrame:
    """Failure rate per carrier plus a total row (carrier NULL), unrounded fractions."""
    return _with_total(
        clean,
        "carrier",
        [
            F.count(F.lit(1)).alias("deliveries"),
            count_where(is_failed()).alias("failures"),
            failure_rate().alias("failure_rate"),
        ],
    )


def avg_lead_time_by_region(clean: DataFrame) -> DataFrame:
    """Mean lead time of delivered rows per region plus a total row (region NULL)."""
    lead = F.when(is_delivered(), lead_time_days())
    return _with_total(
        clean,
        "region",
        [F.avg(lead).cast("double").alias("avg_lead_time_days"), F.count(lead).alias("n_lead_times")],
    )


def carrier_scorecard(clean: DataFrame) -> DataFrame:
    """Per carrier: all its deliveries and the average lead time, with a total row.

    The total row's mean is over all delivered rows, not a mean of carrier means.
    """
    return _with_total(
        clean, "carrier", [F.count(F.lit(1)).alias("deliveries"), avg_lead_time_days().alias("avg_lead_time_days")]
    )


def region_carrier_matrix(clean: DataFrame) -> DataFrame:
    """Failure rate of every region and carrier pair with rows, no floor or limit,
    for the region by carrier chart."""
    return clean.groupBy("region", "carrier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        count_where(is_failed()).alias("failures"),
        failure_rate().alias("failure_rate"),
    )


def failure_reason_counts(clean: DataFrame) -> DataFrame:
    """Delivery ids counted per failure reason among failed rows (the donut's data)."""
    return clean.where(is_failed()).groupBy("failure_reason_code").agg(F.count("delivery_id").alias("delivery_count"))


def segment_kpi_rollup(clean: DataFrame) -> DataFrame:
    """Reliability percentages at every level of the region and carrier hierarchy.

    Deliveries are counted per pair; a `cube` over these few counts adds the region, carrier
    and total levels. `grouping_id` names the level, so a NULL label is never mistaken for a subtotal.
    """
    pairs = clean.groupBy("region", "carrier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        count_where(is_delivered()).alias("_delivered"),
        count_where(is_otif()).alias("_otif"),
        count_where(is_failed()).alias("_failed"),
    )
    cubed = pairs.cube("region", "carrier").agg(
        F.grouping_id("region", "carrier").alias("_gid"),
        *[F.sum(c).alias(c) for c in ("deliveries", "_delivered", "_otif", "_failed")],
    )
    level = (
        F.when(F.col("_gid") == 0, "region_carrier")
        .when(F.col("_gid") == 1, "region")
        .when(F.col("_gid") == 2, "carrier")
        .otherwise("total")
    )
    return cubed.select(
        level.alias("level"),
        "region",
        "carrier",
        "deliveries",
        pct("_delivered", "deliveries").alias("first_attempt_pct"),
        pct("_otif", "deliveries").alias("otif_pct"),
        pct("_failed", "deliveries").alias("failure_rate_pct"),
    )


def carrier_measures_shipped_between(clean: DataFrame, start: str, end: str) -> DataFrame:
    """The dashboard measures per carrier for deliveries shipped from start to end, inclusive;
    rows without a ship date are outside every range."""
    shipped = F.col("ship_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return evaluate_measures(
        clean,
        ["deliveries", "first_attempt_rate", "otif_rate", "failure_rate", "avg_lead_time_days"],
        by=["carrier"],
        where=shipped,
    )
