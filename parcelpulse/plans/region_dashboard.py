"""The region dashboard's visuals as tables that answer every choice on its region slicer.

Each visual is stored as counts per region and group. Counts of several regions add up, so
one small table serves no choice, a single region and any set of regions alike, and no choice
needs the deliveries again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import count_where, is_delivered, is_failed, is_otif, lead_time_days, ratio
from .batch_jobs import write_all

COUNTS = ["deliveries", "delivered", "otif", "failed", "lead_days", "lead_times"]
GROUPS = ["region", "carrier", "failure_reason_code"]
# What each visual groups by and the figures it shows.
VISUALS = {
    "cards": ([], ["first_attempt_rate", "otif_rate", "avg_lead_time_days"]),
    "failure_bars": (["region", "carrier"], ["deliveries", "failure_rate"]),
    "root_causes": (["failure_reason_code"], ["deliveries"]),
    "carrier_table": (["carrier"], ["deliveries", "avg_lead_time_days"]),
}


def _figures() -> dict[str, Column]:
    total = {c: F.sum(c) for c in COUNTS}
    return {
        "deliveries": total["deliveries"],
        "first_attempt_rate": ratio(total["delivered"], total["deliveries"]),
        "otif_rate": ratio(total["otif"], total["deliveries"]),
        "failure_rate": ratio(total["failed"], total["deliveries"]),
        "avg_lead_time_days": ratio(total["lead_days"], total["lead_times"]),
    }


def dashboard_counts(clean: DataFrame) -> DataFrame:
    """Counts per region, carrier, reason code and whether the delivery failed."""
    lead = F.when(is_delivered(), lead_time_days())
    return clean.groupBy(*GROUPS, F.coalesce(is_failed(), F.lit(False)).alias("is_failed")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        count_where(is_delivered()).alias("delivered"),
        count_where(is_otif()).alias("otif"),
        count_where(is_failed()).alias("failed"),
        F.coalesce(F.sum(lead), F.lit(0)).cast("long").alias("lead_days"),
        F.count(lead).alias("lead_times"),
    )


def publish_region_dashboard(clean: DataFrame, out_dir: str) -> None:
    """Write one table per visual below `out_dir`, replacing earlier versions.

    The deliveries are aggregated once, into `<out_dir>/counts`; the visuals derive from it.
    """
    dashboard_counts(clean).write.mode("overwrite").parquet(f"{out_dir}/counts")
    counts = clean.sparkSession.read.parquet(f"{out_dir}/counts")

    def write(visual: str, keys: list[str]):
        rows = counts.where("is_failed") if visual == "root_causes" else counts
        table = rows.groupBy(*dict.fromkeys(["region", *keys])).agg(*[F.sum(c).alias(c) for c in COUNTS])
        return lambda: table.write.mode("overwrite").parquet(f"{out_dir}/{visual}")

    write_all([write(visual, keys) for visual, (keys, _) in VISUALS.items()])


def read_visual(spark: SparkSession, out_dir: str, visual: str, regions: Sequence[str] = ()) -> DataFrame:
    """One visual's groups and figures over the chosen regions, or over all without a choice."""
    keys, shown = VISUALS[visual]
    table = spark.read.parquet(f"{out_dir}/{visual}")
    if regions:
        table = table.where(F.col("region").isin(*regions))
    figures = _figures()
    return table.groupBy(*keys).agg(*[figures[name].alias(name) for name in shown])


def read_every_choice(spark: SparkSession, out_dir: str) -> DataFrame:
    """All visuals for every single region and for no choice (`chosen_region` NULL).

    One row per group that has deliveries; figures that a visual doesn't show are NULL.
    """
    result = None
    for visual, (keys, shown) in VISUALS.items():
        table = spark.read.parquet(f"{out_dir}/{visual}")
        choices = table.withColumn("chosen_region", F.explode(F.array("region", F.lit(None))))
        figures = choices.groupBy("chosen_region", *keys).agg(*[f.alias(f"_{name}") for name, f in _figures().items()])
        rows = figures.select(
            "chosen_region",
            F.lit(visual).alias("visual"),
            *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in GROUPS],
            *[
                (F.col(f"_{name}") if name in shown else F.lit(None)).cast("long" if name == "deliveries" else "double").alias(name)
                for name in _figures()
            ],
        )
        result = rows if result is None else result.unionByName(rows)
    return result
