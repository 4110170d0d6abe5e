"""Where to roll out the delivery fix first when only part of the deliveries can get it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .costs import failure_cost_by_segment, pair_with_scenarios

WIDE = "decimal(38,0)"


def exact_quotient(n: Column, d: Column) -> list[Column]:
    """n / d (whole numbers, d below 10^18) as its whole part and 36 decimals, to order by.

    Two different quotients of such numbers always differ within these digits.
    """
    n, d, shift = n.cast(WIDE), d.cast(WIDE), F.lit(10**18).cast(WIDE)
    parts = []
    for _ in range(3):
        left = F.pmod(n, d)
        parts.append(((n - left) / d).cast(WIDE))
        n = (left * shift).cast(WIDE)
    return parts


def fix_rollout_plan(clean: DataFrame, unit_costs: DataFrame, scenarios: DataFrame, min_support: int = 15) -> DataFrame:
    """The deliveries of each region and carrier pair that get the fix, per adoption scenario.

    A scenario can treat its adoption share of all deliveries. Pairs with `min_support`
    deliveries are served by addressable cost per delivery, dearest first, as long as the
    fix pays for itself there; the last pair may be served in part. That order gives the
    highest total net value. Every pair is returned, untreated ones with zeros.
    """
    pairs = failure_cost_by_segment(clean, unit_costs).select("region", "carrier", "deliveries", "addressable_cost")
    ranked = F.col("deliveries") >= min_support
    by_cost = [F.desc(part) for part in ("whole", "high", "low")]
    rank = F.row_number().over(Window.partitionBy(ranked).orderBy(*by_cost, F.asc_nulls_last("region"), F.asc_nulls_last("carrier")))
    quotient = exact_quotient(F.col("addressable_cost") * 100, F.col("deliveries"))
    # These windows see one row per pair, or per pair and scenario, never the deliveries.
    pairs = (
        pairs.select("*", *[part.alias(name) for part, name in zip(quotient, ("whole", "high", "low"))])
        .withColumn("priority", F.when(ranked, rank).cast("long"))
        .withColumn("all_deliveries", F.sum("deliveries").over(Window.partitionBy()))
        .drop("whole", "high", "low")
    )
    options = pair_with_scenarios(pairs, scenarios)
    count = F.col("deliveries").cast("decimal(20,0)")
    pays = F.col("priority").isNotNull() & (F.col("addressable_cost") * F.col("effectiveness") > count * F.col("cost_per_delivery"))
    earlier = Window.partitionBy("scenario").orderBy(F.asc_nulls_last("priority")).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.when(pays, F.col("deliveries"))).over(earlier), F.lit(0)).cast("decimal(20,0)")
    room = F.greatest(F.col("all_deliveries").cast("decimal(20,0)") * F.col("adoption") - taken, F.lit(0))
    treated = F.when(pays, F.least(count, room)).otherwise(F.lit(0)).cast("decimal(38,2)")
    share = F.col("treated_deliveries").cast("double")
    benefit = F.col("addressable_cost").cast("double") * F.col("effectiveness").cast("double") * share / F.col("deliveries")
    return (
        options.withColumn("treated_deliveries", treated)
        .withColumn("benefit", benefit)
        .withColumn("program_cost", share * F.col("cost_per_delivery").cast("double"))
        .select(
            "scenario", "region", "carrier", "priority", "deliveries", "treated_deliveries", "benefit", "program_cost",
            (F.col("benefit") - F.col("program_cost")).alias("net_value"),
        )
    )
