"""The risk that a delivery fails, known when it is dispatched.

The model is a table of counts: earlier deliveries and failures overall, per carrier, per
carrier and region, and per carrier, region and distance. A delivery's risk starts from the
overall failure share and moves towards the share of each narrower group it belongs to, the
more so the more deliveries that group had. A label not seen before just leaves the risk of
the wider group unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import count_where, is_failed

MILES_PER_BAND = 100
#: The wider group's share counts as much as this many deliveries.
PRIOR_DELIVERIES = 50.0
KEYS = ["carrier", "region", "miles"]


def _at_dispatch(deliveries: DataFrame) -> list[Column]:
    miles = F.floor(F.col("distance_miles") / MILES_PER_BAND).cast("int")
    return [F.col("carrier"), F.col("region"), F.coalesce(miles, F.lit(-1)).alias("miles")]


def learn_failure_risk(earlier: DataFrame) -> DataFrame:
    """The model: `deliveries` and `failures` at each `depth`, the number of KEYS that a group fixes."""
    unused = F.grouping_id(*KEYS)
    groups = earlier.select(*_at_dispatch(earlier), "delivery_status").rollup(*KEYS)
    counted = groups.agg(unused.alias("unused"), F.count(F.lit(1)).alias("deliveries"), count_where(is_failed()).alias("failures"))
    depth = len(KEYS) - F.bit_count("unused")
    return counted.select(depth.cast("int").alias("depth"), *KEYS, "deliveries", "failures")


def score_failure_risk(deliveries: DataFrame, model: DataFrame) -> DataFrame:
    """`delivery_id` and `failure_risk`, from 0 to 1, of every delivery; 0.5 if the model saw none.

    Only the carrier, region and distance of the scored deliveries are read.
    """
    overall = model.where("depth = 0").agg(F.sum("failures"), F.sum("deliveries")).first()
    risk = F.lit(overall[0] / overall[1] if overall[1] else 0.5)
    scored = deliveries.select("delivery_id", *_at_dispatch(deliveries))
    for depth in range(1, len(KEYS) + 1):
        keys, n, failures = KEYS[:depth], f"deliveries_{depth}", f"failures_{depth}"
        group = model.where(F.col("depth") == depth).select(*keys, F.col("deliveries").alias(n), F.col("failures").alias(failures))
        scored = scored.join(group, keys, "left")
        known = [F.coalesce(c, F.lit(0)) for c in (failures, n)]
        risk = (known[0] + PRIOR_DELIVERIES * risk) / (known[1] + PRIOR_DELIVERIES)
    return scored.select("delivery_id", risk.alias("failure_risk"))
