"""Orders, promises and the export feed over time.

Whether whole orders arrive, whether promised dates keep to the carriers' quotes, how late
exports report a delivery, whether every plant's files came, and how published figures
changed as late lines arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import business_days, count_where, is_delivered, is_failed, is_otif, is_unknown_label, pct, ratio, utc_wall_clock
from .cleaning import clean_deliveries, dedup_by_key


def plant_of(source_file: str = "source_file") -> Column:
    """The digits after 'plant_' in an export file's path, NULL if there are none."""
    return F.nullif(F.regexp_extract(source_file, "plant_([0-9]+)", 1), F.lit(""))


def extract_date() -> Column:
    return utc_wall_clock("extracted_at").cast("date")


def order_fulfilment(clean: DataFrame) -> DataFrame:
    """One row per sales order: its deliveries, and whether and when all of it arrived.

    `completed_on` is NULL until every delivery has arrived with a known date. Deliveries
    are counted per order and carrier first, so an order of any size reaches the final
    step as a few rows.
    """
    arrived = F.when(is_delivered(), F.col("actual_delivery_date"))
    parts = clean.where(F.col("order_id").isNotNull()).groupBy("order_id", "carrier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        count_where(is_failed()).alias("failures"),
        F.min("ship_date").alias("first_ship_date"),
        F.max(arrived).alias("last_arrival"),
        F.count(arrived).alias("arrived"),
        count_where(is_otif()).alias("otif"),
    )
    orders = parts.groupBy("order_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("carriers"),
        F.min("first_ship_date").alias("first_ship_date"),
        F.when(F.sum("arrived") == F.sum("deliveries"), F.max("last_arrival")).alias("completed_on"),
        (F.sum("otif") == F.sum("deliveries")).alias("order_otif"),
    )
    days = F.datediff("completed_on", "first_ship_date").alias("order_days")
    return orders.select(
        "order_id", "deliveries", "failures", "carriers", "first_ship_date", "completed_on", days, "order_otif"
    )


def promised_window_compliance(clean: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per carrier and region, deliveries promised within the carrier's quoted business days.

    A delivery without a ship or promised date, or promised before it shipped, is not
    within the quote. Carriers without a quote have NULL figures.
    """
    promised_in = F.when(
        F.col("promised_delivery_date") >= F.col("ship_date"), business_days("ship_date", "promised_delivery_date")
    )
    counts = clean.groupBy("carrier", "region", promised_in.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    quoted = counts.join(quotes.select("carrier", "quoted_business_days"), "carrier", "left")
    within = F.when(F.col("days") <= F.col("quoted_business_days"), F.col("n")).otherwise(0)
    totals = quoted.groupBy("carrier", "region", "quoted_business_days").agg(
        F.sum("n").alias("deliveries"), F.sum(within).alias("within")
    )
    within_quote = F.when(F.col("quoted_business_days").isNotNull(), F.col("within"))
    return totals.select(
        "carrier", "region", "deliveries", "quoted_business_days", within_quote.alias("within_quote")
    ).withColumn("within_quote_pct", pct("within_quote", "deliveries"))


def extraction_lag_report(raw: DataFrame) -> DataFrame:
    """Per plant and extraction month, days from ship date to a delivery's first export line.

    Lags are whole days, so the 90th percentile comes from a count per day, exactly.
    """
    shipped = clean_deliveries(raw).select("delivery_id", "ship_date")
    first = dedup_by_key(raw).select(
        "delivery_id", plant_of().alias("plant"), extract_date().alias("extracted_on")
    )
    lags = first.join(shipped, "delivery_id").groupBy(
        "plant",
        F.date_format("extracted_on", "yyyy-MM").alias("extract_month"),
        F.datediff("extracted_on", "ship_date").alias("lag"),
    ).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("plant", "extract_month")
    dated = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    up_to = F.sum(dated).over(group.orderBy(F.asc_nulls_first("lag")))
    enough = up_to * 10 >= F.sum(dated).over(group) * 9
    lags = lags.withColumns({"dated": dated, "enough": enough})
    return lags.groupBy("plant", "extract_month").agg(
        F.sum("n").alias("deliveries"),
        F.sum("dated").alias("dated_deliveries"),
        ratio(F.sum(F.col("lag") * F.col("n")), F.sum("dated")).alias("avg_lag_days"),
        F.min(F.when(F.col("enough"), F.col("lag"))).alias("p90_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def export_feed_audit(raw: DataFrame) -> DataFrame:
    """Files, lines, repeated lines and missing lines per plant and extraction day.

    Every day from a plant's first to its last file has a row, so a day on which nothing
    arrived shows as zeros. Missing are the numbers up to a file's last line that no line
    carries; the header is line 1.
    """
    lines = raw.groupBy(plant_of().alias("plant"), extract_date().alias("day"), "source_file", "source_line").agg(
        F.count(F.lit(1)).alias("n")
    )
    files = lines.groupBy("plant", "day", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").alias("all_lines"),
        (F.greatest(F.max("source_line") - 1, F.lit(0)) - F.count_if(F.col("source_line") > 1)).alias("missing"),
    )
    days = files.groupBy("plant", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        (F.sum("all_lines") - F.sum("lines")).alias("repeated_lines"),
        F.sum("missing").alias("missing_lines"),
    )
    following = F.lead("day").over(Window.partitionBy("plant").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("day"))
    calendar = days.withColumn("until", until).select("*", F.explode(F.sequence("day", "until")).alias("extract_date"))
    figures = ["files", "lines", "repeated_lines", "missing_lines"]
    arrived = F.col("extract_date") == F.col("day")
    return calendar.select("plant", "extract_date", *[F.when(arrived, F.col(c)).otherwise(0).alias(c) for c in figures])


def kpi_restatement(raw: DataFrame) -> DataFrame:
    """Each ship month's reliability figures as they stood after every extraction month.

    A delivery's clean row changes at most once: when its first lines have no usable region
    and a later month brings one that has. So each delivery adds to the figures in the month
    it is first known and, if its row changes, moves in the month of the better line. Running
    sums of these changes give every state without cleaning the export once per month.
    """

    def states(lines: DataFrame, name: str) -> DataFrame:
        figures = F.struct(
            F.date_trunc("month", utc_wall_clock("extracted_at")).cast("date").alias("month"),
            F.date_format("ship_date", "yyyy-MM").alias("ship_month"),
            is_delivered().cast("int").alias("delivered"),
            is_otif().cast("int").alias("otif"),
            is_failed().cast("int").alias("failed"),
        )
        return clean_deliveries(lines, keep_source=True).select("delivery_id", figures.alias(name))

    def change(state: str, month: str, sign: int) -> Column:
        figures = [F.col(f"{state}.{c}").alias(c) for c in ("ship_month", "delivered", "otif", "failed")]
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("sign"), *figures)

    both = states(raw, "last").join(states(raw.where(is_unknown_label("region")), "early"), "delivery_id", "left")
    moved = F.col("early.month") < F.col("last.month")
    changes = F.when(
        moved, F.array(change("last", "last.month", 1), change("early", "early.month", 1), change("early", "last.month", -1))
    ).otherwise(F.array(change("last", "last.month", 1)))
    counted = ["deliveries", "delivered", "otif", "failed"]
    monthly = both.select(F.explode(changes).alias("c")).select("c.*").groupBy("ship_month", "month").agg(
        F.sum("sign").alias("deliveries"), *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in counted[1:]]
    )

    months = raw.select(F.date_trunc("month", utc_wall_clock("extracted_at")).cast("date").alias("as_of")).distinct()
    group = Window.partitionBy("ship_month")
    ordered = group.orderBy("month")
    running = monthly.select(
        "ship_month",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(ordered), -1), months.agg(F.max("as_of")).scalar()).alias("until"),
        F.sum("deliveries").over(group).alias("final"),
        *[F.sum(c).over(ordered).alias(c) for c in counted],
    )
    every = running.withColumn("as_of", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return every.join(months, "as_of", "left_semi").where("deliveries > 0").select(
        F.date_format("as_of", "yyyy-MM").alias("as_of_month"),
        "ship_month",
        "deliveries",
        pct("delivered", "deliveries").alias("first_attempt_pct"),
        pct("otif", "deliveries").alias("otif_pct"),
        pct("failed", "deliveries").alias("failure_rate_pct"),
        pct("deliveries", "final").alias("known_pct"),
    )
