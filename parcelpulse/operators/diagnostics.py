"""Reliability diagnostics over the clean deliveries table.

The five diagnostic queries (first-attempt rate, on-time-in-full rate, failure
hotspots, root causes, lead times), the lead-time summary, the headline record and
the views the report derives from them. Every aggregate is a partial-plus-final
hash aggregation; ranking happens on the aggregated rows only, so no detail row is
ever sorted globally or brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_where, is_delivered, is_failed, is_otif, lead_time_days, pct, ratio

DEFAULT_MIN_SUPPORT = 15
DEFAULT_TOP_K = 8


def filter_delivered(clean: DataFrame) -> DataFrame:
    """Rows delivered at the first attempt (status exactly Delivered or Delivered - Late)."""
    return clean.where(is_delivered())


def filter_failed(clean: DataFrame) -> DataFrame:
    """Rows whose status begins with 'failed' in any letter case."""
    return clean.where(is_failed())


def flag_otif(clean: DataFrame) -> DataFrame:
    """1 for deliveries on time and in full, else 0, per delivery id."""
    return clean.select("delivery_id", is_otif().cast("int").alias("otif"))


def lead_time_days_of(clean: DataFrame) -> DataFrame:
    """Carrier and ship-to-delivery calendar days of every delivered row (diagnostic query 5)."""
    return filter_delivered(clean).select("carrier", lead_time_days().cast("double").alias("lead_time_days"))


def first_attempt_rate(clean: DataFrame) -> DataFrame:
    """Percentage of all clean rows delivered at the first attempt (diagnostic query 1)."""
    return clean.agg(pct(count_where(is_delivered()), F.count(F.lit(1))).alias("first_attempt_pct"))


def otif_rate(clean: DataFrame) -> DataFrame:
    """Percentage of all clean rows delivered on time and in full (diagnostic query 2)."""
    return clean.agg(pct(count_where(is_otif()), F.count(F.lit(1))).alias("otif_pct"))


def segment_failures(clean: DataFrame, by: list[str] | tuple[str, ...] = ("region", "carrier")) -> DataFrame:
    """Rows and failed rows per group, no floor or limit."""
    return clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_deliveries"), count_where(is_failed()).alias("failures")
    )


def _rank_hotspots(segments: DataFrame, min_support: int, k: int | None) -> DataFrame:
    ranked = (
        segments.where(F.col("total_deliveries") >= min_support)
        .withColumn("failure_rate_pct", pct("failures", "total_deliveries"))
        .orderBy(F.desc_nulls_last("failure_rate_pct"), F.asc_nulls_last("region"), F.asc_nulls_last("carrier"))
    )
    return ranked if k is None else ranked.limit(k)


def failure_by_region_carrier(
    clean: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT, k: int | None = DEFAULT_TOP_K
) -> DataFrame:
    """The worst region and carrier combinations by failure rate (diagnostic query 3).

    Groups with at least `min_support` rows are ranked by the rounded failure
    percentage, ties by region then carrier, and the first `k` are returned.
    """
    return _rank_hotspots(segment_failures(clean), min_support, k).select(
        "region", "carrier", "total_deliveries", "failures", "failure_rate_pct"
    )


def worst_segment(clean: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """The single worst qualifying region and carrier combination, or no row."""
    return failure_by_region_carrier(clean, min_support, 1)


def _cause_order():
    return [F.desc("failure_count"), F.asc_nulls_last("failure_reason_code")]


def root_cause_breakdown(clean: DataFrame) -> DataFrame:
    """Each failure reason's count and share of all failures, largest first (query 4).

    The denominator is summed once over the aggregated reasons, not by a second scan.
    """
    counts = filter_failed(clean).groupBy("failure_reason_code").agg(F.count(F.lit(1)).alias("failure_count"))
    everything = Window.partitionBy()
    return counts.select(
        "failure_reason_code",
        "failure_count",
        pct("failure_count", F.sum("failure_count").over(everything)).alias("pct_of_failures"),
    ).orderBy(*_cause_order())


def top_failure_cause(clean: DataFrame) -> DataFrame:
    """The reason with the most failures and its share of all failures, or no row."""
    return root_cause_breakdown(clean).limit(1)


def lead_time_by_carrier(clean: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and count of lead times per carrier, to two
    decimals with halves to even; computed in one aggregation, no detail rows leave
    the executors."""
    lead = lead_time_days_of(clean)
    return lead.groupBy("carrier").agg(
        F.bround(F.avg("lead_time_days"), 2).alias("avg_lead_time_days"),
        F.bround(F.stddev_samp("lead_time_days"), 2).alias("stdev_lead_time_days"),
        F.count("lead_time_days").alias("n_deliveries"),
    )


# The three levels the headline needs, as grouping sets: segments, reasons, total.
_HEADLINE_SETS = [["region", "carrier"], ["failure_reason_code"], []]
_HEADLINE_KEYS = ["region", "carrier", "failure_reason_code"]
# grouping_id of each level (bits: region, carrier, failure_reason_code).
_SEGMENT_LEVEL, _REASON_LEVEL, _TOTAL_LEVEL = 1, 6, 7


def _fold_headline(levels: DataFrame, min_support: int) -> DataFrame:
    """One row from the segment, reason and total levels (columns _gid, n, delivered,
    otif, failed): overall rates, the worst qualifying segment and the top reason,
    each picked with `min_by` on an explicit ordering key."""
    gid = F.col("_gid")
    segment = (gid == _SEGMENT_LEVEL) & (F.col("n") >= min_support)
    seg_pct = pct("failed", "n")
    worst = F.min_by(
        F.when(segment, F.struct("region", "carrier", seg_pct.alias("pct"))),
        F.when(segment, F.struct(-seg_pct, "region", "carrier")),
    )
    reason = (gid == _REASON_LEVEL) & (F.col("failed") > 0)
    top = F.min_by(
        F.when(reason, F.struct("failure_reason_code", F.col("failed").alias("count"))),
        F.when(
            reason, F.struct(-F.col("failed"), F.col("failure_reason_code").isNull(), "failure_reason_code")
        ),
    )

    def total(c: str) -> F.Column:
        return F.sum(F.when(gid == _TOTAL_LEVEL, F.col(c)))

    folded = levels.agg(
        total("n").alias("_n"),
        total("delivered").alias("_delivered"),
        total("otif").alias("_otif"),
        total("failed").alias("_failed"),
        worst.alias("_worst"),
        top.alias("_top"),
    )
    return folded.select(
        pct("_delivered", "_n").alias("first_attempt_pct"),
        pct("_otif", "_n").alias("otif_pct"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_records"),
        F.col("_worst.region").alias("worst_combo_region"),
        F.col("_worst.carrier").alias("worst_combo_carrier"),
        F.col("_worst.pct").alias("worst_combo_failure_rate"),
        # A top reason that is NULL stays NULL, like the other missing fields.
        F.col("_top.failure_reason_code").alias("top_failure_cause"),
        pct("_top.count", "_failed").alias("top_failure_cause_pct"),
    )


def headline_from_counts(counts: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """The headline row from pre-aggregated counts per (region, carrier, reason) with
    columns n, delivered, otif and failed."""
    levels = counts.groupingSets(_HEADLINE_SETS, *_HEADLINE_KEYS).agg(
        F.grouping_id(*_HEADLINE_KEYS).alias("_gid"),
        F.sum("n").alias("n"),
        F.sum("delivered").alias("delivered"),
        F.sum("otif").alias("otif"),
        F.sum("failed").alias("failed"),
    )
    return _fold_headline(levels, min_support)


def headline_kpis(clean: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """The one-row summary behind the dashboard cards, also for an empty table.

    Deliveries are counted once per region, carrier and reason; every field is folded from
    these few counts, with no join and no window. Fields with no source row are NULL.
    """
    counts = clean.groupBy(*_HEADLINE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        count_where(is_delivered()).alias("delivered"),
        count_where(is_otif()).alias("otif"),
        count_where(is_failed()).alias("failed"),
    )
    return headline_from_counts(counts, min_support)


def status_distribution(clean: DataFrame) -> DataFrame:
    """Clean rows per delivery status, largest first, ties by status."""
    return (
        clean.groupBy("delivery_status")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .orderBy(F.desc("deliveries"), F.asc_nulls_last("delivery_status"))
    )


def share_of_total(clean: DataFrame, by: str = "region") -> DataFrame:
    """Each group's failures and their share of all failures; groups without failures are absent.

    The denominator is a window sum over the aggregated groups (one small partition of
    group rows) instead of a scalar subquery and a second scan of the table.
    """
    counts = filter_failed(clean).groupBy(by).agg(F.count(F.lit(1)).alias("failures"))
    return counts.select(by, "failures", ratio("failures", F.sum("failures").over(Window.partitionBy())).alias(
        "share_of_failures"
    ))


def failure_heat_score(
    clean: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """A 0-to-1 colour-scale score over the hotspot rows' failure rates (min 0, max 1);
    NULL for all rows when every rate is equal. The window spans at most k rows."""
    hot = failure_by_region_carrier(clean, min_support, k)
    w = Window.partitionBy()
    lo, hi = F.min("failure_rate_pct").over(w), F.max("failure_rate_pct").over(w)
    return hot.select(
        "region",
        "carrier",
        "failure_rate_pct",
        F.try_divide(F.col("failure_rate_pct") - lo, F.nullif(hi - lo, F.lit(0.0))).alias("heat_score"),
    )


def top_k(clean: DataFrame, k: int = 5, by: str = "carrier") -> DataFrame:
    """Groups ranked by failed deliveries, ties by name; ranks 1..k without gaps or shares.

    Top-k is taken on the aggregated rows first (TakeOrderedAndProject), so the
    numbering window only ever sees k rows.
    """
    counts = clean.groupBy(by).agg(count_where(is_failed()).alias("failures"))
    order = [F.desc("failures"), F.asc_nulls_last(by)]
    best = counts.orderBy(*order).limit(k)
    return best.select(by, "failures", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def hotspot_lift(clean: DataFrame) -> DataFrame:
    """Each region and carrier combination's failure rate divided by the overall rate.

    NULL when nothing failed at all. The overall rate is summed over the aggregated
    combinations, so the table is read once.
    """
    seg = segment_failures(clean)
    w = Window.partitionBy()
    overall = ratio(F.sum("failures").over(w), F.sum("total_deliveries").over(w))
    return seg.select(
        "region",
        "carrier",
        "total_deliveries",
        "failures",
        F.try_divide(ratio("failures", "total_deliveries"), F.nullif(overall, F.lit(0.0))).alias("lift"),
    )


def carrier_expected_failures(clean: DataFrame) -> DataFrame:
    """Each carrier's failures against those expected from the regions it serves.

    Expected are as many as if each delivery failed with its region's overall failure share.
    A ratio above 1 means the carrier does worse than its regions explain; NULL if none
    are expected. The shares are taken over the aggregated combinations.
    """
    region = Window.partitionBy("region")
    share = ratio(F.sum("failures").over(region), F.sum("total_deliveries").over(region))
    segments = segment_failures(clean).withColumn("expected", F.col("total_deliveries") * share)
    carriers = segments.groupBy("carrier").agg(
        F.sum("total_deliveries").alias("deliveries"),
        F.sum("failures").alias("failures"),
        F.sum("expected").alias("expected_failures"),
    )
    return carriers.withColumn("failure_ratio", ratio("failures", "expected_failures"))


def root_cause_by_segment(clean: DataFrame) -> DataFrame:
    """Failure causes split by region and carrier, with each cause's share of the segment's failures."""
    counts = filter_failed(clean).groupBy("region", "carrier", "failure_reason_code").agg(
        F.count(F.lit(1)).alias("failure_count")
    )
    seg = Window.partitionBy("region", "carrier")
    return counts.select(
        "region",
        "carrier",
        "failure_reason_code",
        "failure_count",
        F.sum("failure_count").over(seg).cast("long").alias("segment_failures"),
    ).withColumn("pct_of_segment_failures", pct("failure_count", "segment_failures"))


def late_delivery_by_carrier(clean: DataFrame) -> DataFrame:
    """Per carrier: delivered rows, late deliveries, their share, and mean days late.

    Late means status exactly Delivered - Late; days late is actual minus promised
    over late rows with both dates. Shows which carrier's lateness drives OTIF down.
    """
    late = F.col("delivery_status") == "Delivered - Late"
    days_late = F.when(late, F.datediff("actual_delivery_date", "promised_delivery_date"))
    counts = clean.groupBy("carrier").agg(
        count_where(is_delivered()).alias("delivered"),
        count_where(late).alias("late"),
        F.avg(days_late).cast("double").alias("avg_days_late"),
    )
    return counts.select("carrier", "delivered", "late", pct("late", "delivered").alias("late_pct"), "avg_days_late")


def weekly_failure_trend(clean: DataFrame) -> DataFrame:
    """Deliveries, failures and failure percentage per ship week (weeks start Monday).

    Rows without a ship date form their own week (NULL). The data behind a trend line
    of reliability over time.
    """
    week = F.date_trunc("week", F.col("ship_date")).cast("date")
    counts = clean.groupBy(week.alias("ship_week")).agg(
        F.count(F.lit(1)).alias("deliveries"), count_where(is_failed()).alias("failures")
    )
    return counts.select("ship_week", "deliveries", "failures", pct("failures", "deliveries").alias("failure_rate_pct"))


def lead_time_percentiles(clean: DataFrame, percents: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Exact lead-time percentiles per carrier: for each percent p, the smallest lead
    time whose cumulative share of the carrier's deliveries with a lead time reaches p.

    Lead times are whole days, so the distribution is first counted per (carrier, days)
    with a partial aggregation. The running sums then run over that histogram, whose
    size is bounded by the number of distinct day values, not the number of rows, so
    no carrier's detail rows are ever gathered into one task, however large it is.
    Carriers whose delivered rows all lack a date keep n_deliveries 0 and NULL
    percentiles.
    """
    days = lead_time_days()
    hist = filter_delivered(clean).groupBy("carrier", days.alias("days")).agg(F.count(F.lit(1)).alias("rows"))
    counted = F.when(F.col("days").isNotNull(), F.col("rows")).otherwise(F.lit(0))
    by_carrier = Window.partitionBy("carrier")
    running = by_carrier.orderBy(F.col("days").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = hist.select(
        "carrier",
        "days",
        F.sum(counted).over(running).alias("at_or_below"),
        F.sum(counted).over(by_carrier).alias("n"),
    )
    names = {50: "median_lead_time_days"}
    reached = [
        F.min(F.when(F.col("days").isNotNull() & (F.col("at_or_below") * 100 >= F.col("n") * p), F.col("days"))).alias(
            names.get(p, f"p{p}_lead_time_days")
        )
        for p in percents
    ]
    return cumulative.groupBy("carrier").agg(F.max("n").alias("n_deliveries"), *reached)
