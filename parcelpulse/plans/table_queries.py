"""Every report as a function of (spark, data_dir) over the stored tables.

`data_dir` holds the tables as `<name>.parquet`: delivery_export (the raw export),
failure_costs, roi_scenarios and roi_grid. Reports over clean deliveries clean the
export first (one shuffle on the delivery id), so each function runs over the whole
export and its work grows with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..operators import cleaning, costs, diagnostics, failure_analysis, measures, quality, risk, rollout, simulation, timeliness
from ..schema import CLEAN_COLUMNS, EXPORT_FILE_SCHEMA
from ..sources import csv_io, headline, read_export, read_table
from ..streaming import failure_alerts as alerts
from . import batch_jobs, clean_parts, landing, quarantine, region_dashboard
from .sql_text import answer_sql_text
from .workspace import run_dir

# The regions chosen on the dashboard's region slicer in the published report view.
SLICER_REGIONS = ["Gulf Shore", "Harbor Reach"]
# The filter context of the carrier measures view: deliveries shipped in October 2025.
MEASURE_WINDOW = ("2025-10-01", "2025-10-31")


def clean_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean deliveries built from the export stored in data_dir."""
    return cleaning.clean_deliveries(read_export(spark, data_dir))


# Cleaning and typing


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.project_rename(read_export(spark, data_dir))


def cast_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_schema(read_export(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_text(read_export(spark, data_dir))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_unknown(read_export(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_mixed_dates(read_export(spark, data_dir))


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.business_days_of(clean_from(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_by_key(read_export(spark, data_dir))


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_from(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_export(spark, data_dir))


# Quality


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_deliveries(clean_from(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines that cleaning cannot use or trust to a table of their own, and return it."""
    out = run_dir(spark, "quarantine")
    quality.quarantine_bad_rows(read_export(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def export_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_quality_profile(read_export(spark, data_dir))


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_export(spark, data_dir)
    return quality.row_count_reconciliation(raw, cleaning.clean_deliveries(raw))


def duplicate_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_scan_report(read_export(spark, data_dir))


def copy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.copy_disagreements(read_export(spark, data_dir))


def lost_line_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lost_line_matches(read_export(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(read_export(spark, data_dir), 100)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_ids(read_export(spark, data_dir))


# Diagnostics


def filter_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.filter_delivered(clean_from(spark, data_dir))


def filter_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.filter_failed(clean_from(spark, data_dir))


def flag_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.flag_otif(clean_from(spark, data_dir))


def lead_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.lead_time_days_of(clean_from(spark, data_dir))


def first_attempt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.first_attempt_rate(clean_from(spark, data_dir))


def otif_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.otif_rate(clean_from(spark, data_dir))


def failure_by_region_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.failure_by_region_carrier(clean_from(spark, data_dir), min_support=15, k=8)


def root_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.root_cause_breakdown(clean_from(spark, data_dir))


def lead_time_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.lead_time_by_carrier(clean_from(spark, data_dir))


def worst_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.worst_segment(clean_from(spark, data_dir))


def top_failure_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.top_failure_cause(clean_from(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.headline_kpis(clean_from(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.status_distribution(clean_from(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.share_of_total(clean_from(spark, data_dir), "region")


def failure_heat_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.failure_heat_score(clean_from(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.top_k(clean_from(spark, data_dir), k=5)


def hotspot_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.hotspot_lift(clean_from(spark, data_dir))


def root_cause_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.root_cause_by_segment(clean_from(spark, data_dir))


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root-cause diagnostic answered as SQL text against a registered view."""
    clean_from(spark, data_dir).createOrReplaceTempView("deliveries")
    return spark.sql(ROOT_CAUSE_SQL)


# The root-cause diagnostic as Spark SQL text against the view `deliveries`.
ROOT_CAUSE_SQL = """
SELECT failure_reason_code,
       failure_count,
       CAST((20000 * failure_count + all_failed) DIV (2 * all_failed) AS DOUBLE) / 100 AS pct_of_failures
FROM (
    SELECT failure_reason_code,
           count(*) AS failure_count,
           sum(count(*)) OVER () AS all_failed
    FROM deliveries
    WHERE delivery_status ILIKE 'failed%'
    GROUP BY failure_reason_code
)
ORDER BY failure_count DESC, failure_reason_code ASC NULLS LAST
"""


# Does distance drive failures? One row per band of 100 miles.
FAILURES_BY_DISTANCE_SQL = """
SELECT d.distance_miles - d.distance_miles % 100 AS from_miles,
       COUNT(*) AS deliveries,
       COUNT(CASE WHEN d.delivery_status LIKE 'Failed%' THEN 1 END) AS failures,
       SUM(c.unit_cost) AS failure_cost
FROM deliveries d
LEFT JOIN failure_costs c ON c.failure_reason_code = d.failure_reason_code AND d.delivery_status LIKE 'Failed%'
GROUP BY d.distance_miles - d.distance_miles % 100
"""


def failures_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAILURES_BY_DISTANCE_SQL answered over clean deliveries and failure costs."""
    tables = {"deliveries": clean_from(spark, data_dir), "failure_costs": read_table(spark, data_dir, "failure_costs")}
    return answer_sql_text(spark, FAILURES_BY_DISTANCE_SQL, tables)


def late_delivery_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.late_delivery_by_carrier(clean_from(spark, data_dir))


def weekly_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.weekly_failure_trend(clean_from(spark, data_dir))


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.lead_time_percentiles(clean_from(spark, data_dir))


def failure_cost_by_cause_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.failure_cost_by_cause_and_segment(
        clean_from(spark, data_dir), read_table(spark, data_dir, "failure_costs")
    )


def carrier_expected_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.carrier_expected_failures(clean_from(spark, data_dir))


def failed_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_analysis.failed_order_recovery(clean_from(spark, data_dir))


def failure_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_analysis.failure_change_breakdown(clean_from(spark, data_dir))


def failure_driver_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_analysis.failure_driver_search(clean_from(spark, data_dir))


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts that stand once all of the export is known."""
    return alerts.failure_alerts(clean_from(spark, data_dir))


# Orders, promises and the export feed


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness.order_fulfilment(clean_from(spark, data_dir))


def promised_window_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness.promised_window_compliance(
        clean_from(spark, data_dir), read_table(spark, data_dir, "carrier_quotes")
    )


def extraction_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness.extraction_lag_report(read_export(spark, data_dir))


def export_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness.export_feed_audit(read_export(spark, data_dir))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness.kpi_restatement(read_export(spark, data_dir))


# Dashboard measures


def failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.failure_rate_by_carrier(clean_from(spark, data_dir))


def avg_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.avg_lead_time_by_region(clean_from(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.kpi_cards(clean_from(spark, data_dir))


def slice_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.slice_by_region(clean_from(spark, data_dir), SLICER_REGIONS)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.carrier_scorecard(clean_from(spark, data_dir))


def region_carrier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.region_carrier_matrix(clean_from(spark, data_dir))


def failure_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.failure_reason_counts(clean_from(spark, data_dir))


def segment_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.segment_kpi_rollup(clean_from(spark, data_dir))


def evaluate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = MEASURE_WINDOW
    return measures.carrier_measures_shipped_between(clean_from(spark, data_dir), start, end)


# Cost and return


def lookup_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.lookup_unit_cost(clean_from(spark, data_dir), read_table(spark, data_dir, "failure_costs"))


def failure_cost_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.failure_cost_by_segment(clean_from(spark, data_dir), read_table(spark, data_dir, "failure_costs"))


def scenario_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.scenario_roi(
        clean_from(spark, data_dir),
        read_table(spark, data_dir, "failure_costs"),
        read_table(spark, data_dir, "roi_scenarios"),
    )


def roi_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.roi_sensitivity(
        clean_from(spark, data_dir),
        read_table(spark, data_dir, "failure_costs"),
        read_table(spark, data_dir, "roi_grid"),
    )


def cost_by_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_by_root_cause(clean_from(spark, data_dir), read_table(spark, data_dir, "failure_costs"))


def breakeven_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.breakeven_effectiveness(
        clean_from(spark, data_dir),
        read_table(spark, data_dir, "failure_costs"),
        read_table(spark, data_dir, "roi_scenarios"),
        scenario="moderate",
    )


def roi_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.roi_by_scenario(
        clean_from(spark, data_dir),
        read_table(spark, data_dir, "failure_costs"),
        read_table(spark, data_dir, "roi_scenarios"),
    )


def fix_rollout_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which regions and carriers get the fix first under each adoption scenario."""
    return rollout.fix_rollout_plan(
        clean_from(spark, data_dir),
        read_table(spark, data_dir, "failure_costs"),
        read_table(spark, data_dir, "roi_scenarios"),
    )


def raw_export_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's lines with empty text as NULL, as they read back from CSV."""
    raw = read_export(spark, data_dir)
    return raw.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes]
    )


# Jobs that write tables. Each run writes below a new folder in the session's shared
# folder (`spark.checkpoint.dir`) and returns what it wrote, read back.


def clean_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write the typed table and return it read back."""
    out = run_dir(spark, "clean_deliveries")
    batch_jobs.write_clean_deliveries(read_export(spark, data_dir), out)
    return spark.read.parquet(out)


def export_bi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the BI copy laid out by region and return it read back in full."""
    out = run_dir(spark, "bi_table")
    batch_jobs.export_bi_table(clean_from(spark, data_dir), out)
    return batch_jobs.read_bi_table(spark, out)


def publish_region_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the region dashboard's tables and return every visual for every slicer choice."""
    out = run_dir(spark, "region_dashboard")
    region_dashboard.publish_region_dashboard(clean_from(spark, data_dir), out)
    return region_dashboard.read_every_choice(spark, out)


# Deliveries shipped from this day on are scored by what earlier ones taught.
RISK_FROM = "2025-12-01"


def failure_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn failure risks from deliveries shipped before RISK_FROM, store them, score the others."""
    clean, path = clean_from(spark, data_dir), run_dir(spark, "failure_risk")
    start = F.lit(RISK_FROM).cast("date")
    risk.learn_failure_risk(clean.where(F.col("ship_date") < start)).write.parquet(path)
    return risk.score_failure_risk(clean.where(F.col("ship_date") >= start), spark.read.parquet(path))


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.run_diagnostics(clean_from(spark, data_dir), run_dir(spark, "diagnostics"))


def publish_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.publish_report_tables(clean_from(spark, data_dir), run_dir(spark, "report"))


def cost_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_jobs.cost_roi_report(
        clean_from(spark, data_dir),
        read_table(spark, data_dir, "failure_costs"),
        read_table(spark, data_dir, "roi_scenarios"),
        read_table(spark, data_dir, "roi_grid"),
        run_dir(spark, "costs"),
    )


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export's best lines by extraction day and return the clean table they make."""
    path = run_dir(spark, "clean_parts")
    clean_parts.merge_days(read_export(spark, data_dir), path)
    return clean_parts.read_clean(spark, path)


# A recall: every file extracted on these UTC days, both included, is withdrawn.
RECALLED_DAYS = ("2025-11-03", "2025-11-09")


def retract_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, withdraw the files of RECALLED_DAYS and return the corrected clean table."""
    landed, clean = run_dir(spark, "landing"), run_dir(spark, "clean_parts")
    landing.land_lines(read_export(spark, data_dir), landed)
    clean_parts.merge_days(landing.read_landed(spark, landed), clean)
    recalled = clean_parts.extraction_day().between(*RECALLED_DAYS)
    landing.withdraw_files(landing.read_landed(spark, landed).where(recalled), landed)
    clean_parts.merge_days(landing.read_landed(spark, landed), clean)
    return clean_parts.read_clean(spark, clean)


def quarantine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines and the good line, if any, that later or earlier made up for each."""
    path = run_dir(spark, "quarantine")
    quarantine.update_ledger(read_export(spark, data_dir), path)
    return quarantine.read_ledger(spark, path)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as headered CSV and read it back as text."""
    out = run_dir(spark, "export_csv")
    csv_io.sink_csv(cleaning.project_rename(read_export(spark, data_dir)), out)
    return csv_io.scan_text_csv(spark, out, EXPORT_FILE_SCHEMA)


# Another seed makes other lines of the same deliveries.
SIMULATION_SEED = 7


def simulate_messy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean deliveries as the known truth, and messy export lines made from them as CSV; returns the lines."""
    out = run_dir(spark, "simulated_export")
    clean_from(spark, data_dir).write.parquet(f"{out}/truth")
    csv_io.sink_csv(simulation.messy_export(spark.read.parquet(f"{out}/truth"), SIMULATION_SEED), f"{out}/lines")
    schema = StructType([*[StructField(c, StringType()) for c in CLEAN_COLUMNS], StructField("copy", IntegerType())])
    return csv_io.scan_text_csv(spark, f"{out}/lines", schema).fillna("")


def sink_headline_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headline as key=value lines and return the lines as written."""
    out = run_dir(spark, "headline_kv")
    headline.sink_headline_kv(diagnostics.headline_kpis(clean_from(spark, data_dir)), out)
    return headline.read_text_lines(spark, out)
