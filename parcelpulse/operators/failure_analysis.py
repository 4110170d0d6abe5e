"""Why deliveries fail, why the failure rate moves, and whether failed orders still arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import count_where, is_delivered, is_failed, ratio

#: What failure_driver_search splits deliveries by, in the order its names are listed.
DRIVERS = ("region", "carrier", "ship_weekday", "promised_days", "from_miles")


def failed_order_recovery(clean: DataFrame) -> DataFrame:
    """For each failed delivery, the later shipment of its order that arrived first, if any.

    `wait_days` counts from the promised date. An order is first reduced to one row per ship
    date, so even an order with a large share of all deliveries is searched in a few rows.
    """
    arrived = F.when(
        is_delivered() & F.col("actual_delivery_date").isNotNull(),
        F.struct(F.col("actual_delivery_date").alias("on"), F.col("delivery_id").alias("by")),
    )
    dated = clean.where(F.col("order_id").isNotNull() & F.col("ship_date").isNotNull())
    days = dated.groupBy("order_id", "ship_date").agg(F.min(arrived).alias("arrived"))
    later = Window.partitionBy("order_id").orderBy("ship_date").rowsBetween(1, Window.unboundedFollowing)
    recoveries = days.select("order_id", "ship_date", F.min("arrived").over(later).alias("recovery"))
    return clean.where(is_failed()).join(recoveries, ["order_id", "ship_date"], "left").select(
        "delivery_id",
        "order_id",
        F.col("recovery.by").alias("recovered_by"),
        F.col("recovery.on").alias("recovered_on"),
        F.datediff("recovery.on", "promised_delivery_date").alias("wait_days"),
    )


def failure_change_breakdown(clean: DataFrame) -> DataFrame:
    """Each region and carrier pair's part in the change of the failure rate between ship months.

    `performance_effect` is what the pair's own rate changed, `mix_effect` what its share of the
    volume changed. Both, summed over a month, give the change of the overall rate. A pair
    absent from one of the two months is taken to have had the same rate there.
    """
    month = F.date_format("ship_date", "yyyy-MM").alias("ship_month")
    pairs = clean.where(F.col("ship_date").isNotNull()).groupBy(month, "region", "carrier").agg(
        F.count(F.lit(1)).alias("n"), count_where(is_failed()).alias("failed")
    )
    totals = pairs.groupBy("ship_month").agg(F.sum("n").alias("all_n"), F.sum("failed").alias("all_failed"))
    # One row per month, so a window over all of them is small.
    order = Window.partitionBy().orderBy("ship_month")
    months = totals.select(
        "*",
        F.lead("ship_month").over(order).alias("next_month"),
        *[F.lag(c).over(order).alias(f"previous_{c}") for c in ("ship_month", "all_n", "all_failed")],
    )

    def counted(month: str, now: bool) -> Column:
        figures = {"deliveries": ("n", now), "failures": ("failed", now), "previous_deliveries": ("n", not now), "previous_failures": ("failed", not now)}
        return F.struct(F.col(month).alias("ship_month"), *[(F.col(c) if use else F.lit(0).cast("long")).alias(name) for name, (c, use) in figures.items()])

    both = pairs.join(months.select("ship_month", "next_month"), "ship_month")
    both = both.select("region", "carrier", F.explode(F.array(counted("ship_month", True), counted("next_month", False))).alias("c"))
    figures = ["deliveries", "failures", "previous_deliveries", "previous_failures"]
    both = both.select("region", "carrier", "c.*").groupBy("ship_month", "region", "carrier").agg(*[F.sum(c).alias(c) for c in figures])

    now, before = ratio("failures", "deliveries"), ratio("previous_failures", "previous_deliveries")
    rates = both.join(months.where(F.col("previous_ship_month").isNotNull()), "ship_month").select(
        "*",
        F.coalesce(now, before).alias("r"),
        F.coalesce(before, now).alias("r0"),
        ratio("deliveries", "all_n").alias("w"),
        ratio("previous_deliveries", "previous_all_n").alias("w0"),
        (ratio("all_failed", "all_n") + ratio("previous_all_failed", "previous_all_n")).alias("overall"),
    )
    return rates.select(
        "ship_month",
        F.col("previous_ship_month").alias("previous_month"),
        "region",
        "carrier",
        "deliveries",
        "previous_deliveries",
        F.expr("(r - r0) * (w + w0) / 2").alias("performance_effect"),
        F.expr("(w - w0) * (r + r0 - overall) / 2").alias("mix_effect"),
    )


def failure_driver_search(clean: DataFrame, min_support: int = 15, deviations: float = 4.0) -> DataFrame:
    """Segments that fail more than every broader segment around them explains.

    A segment is all deliveries that share their values of one to five DRIVERS. It is returned
    if its failures exceed those expected at the highest rate among its broader segments by
    `deviations` standard deviations. Segments are counted once from one grouped table. A
    broader segment is never smaller, so those below `min_support` are dropped before any is compared.
    """
    miles = F.col("distance_miles")
    values = {
        "region": F.col("region"),
        "carrier": F.col("carrier"),
        "ship_weekday": F.weekday("ship_date") + 1,
        "promised_days": F.datediff("promised_delivery_date", "ship_date"),
        "from_miles": miles - miles % 100,
    }
    finest = clean.groupBy(*[v.alias(c) for c, v in values.items()]).agg(
        F.count(F.lit(1)).alias("n"), count_where(is_failed()).alias("failed")
    )
    # A bit of `left_out` is set for each attribute outside the segment's set, the first attribute's being the highest.
    segments = finest.cube(*DRIVERS).agg(
        F.grouping_id().cast("int").alias("left_out"), F.sum("n").alias("deliveries"), F.sum("failed").alias("failures")
    )
    segments = segments.where(F.col("deliveries") >= min_support).withColumn("failure_rate", ratio("failures", "deliveries"))

    bits = {c: 1 << i for i, c in enumerate(reversed(DRIVERS))}
    every = F.array(*[F.lit(m) for m in range(1 << len(DRIVERS))])
    wider = F.filter(every, lambda m: (m != F.col("left_out")) & (m.bitwiseAND(F.col("left_out")) == F.col("left_out")))
    asked = segments.withColumn("wider", F.explode(wider))
    known = segments.select(F.col("left_out").alias("wider"), *[F.col(c).alias(f"wider_{c}") for c in DRIVERS], F.col("failure_rate").alias("wider_rate"))
    same = [F.when(F.col("wider").bitwiseAND(F.lit(bit)) == 0, F.col(c)).alias(f"wider_{c}") for c, bit in bits.items()]
    asked = asked.select(*segments.columns, "wider", *same)
    matches = asked["wider"] == known["wider"]
    for c in DRIVERS:
        matches &= asked[f"wider_{c}"].eqNullSafe(known[f"wider_{c}"])
    compared = asked.join(known, matches).groupBy(*segments.columns).agg(F.max("wider_rate").alias("broader_rate"))

    excess = F.col("failures") - F.col("deliveries") * F.col("broader_rate")
    spread = F.sqrt(F.col("deliveries") * F.col("broader_rate") * (1 - F.col("broader_rate")))
    names = F.concat_ws(",", *[F.when(F.col("left_out").bitwiseAND(F.lit(bits[c])) == 0, F.lit(c)) for c in DRIVERS])
    return compared.where((excess > 0) & (excess >= deviations * spread)).select(
        names.alias("attributes"), *DRIVERS, "deliveries", "failures", "failure_rate", "broader_rate"
    )
