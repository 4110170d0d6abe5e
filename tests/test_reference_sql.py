"""Every report over the stored tables against its reference statement in DuckDB."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pytest

from parcelpulse.operators.reference_sql import reference_sql
from parcelpulse.plans import table_queries as tq

# Reports computed from the tables alone (no staged files), by name.
REPORTS = {
    "project_rename": tq.project_rename,
    "cast_schema": tq.cast_schema,
    "normalize_text": tq.normalize_text,
    "fill_unknown": tq.fill_unknown,
    "parse_mixed_dates": tq.parse_mixed_dates,
    "business_days": tq.business_days,
    "dedup_by_key": tq.dedup_by_key,
    "clean_deliveries": tq.clean_deliveries,
    "cleaning_audit": tq.cleaning_audit,
    "validate_deliveries": tq.validate_deliveries,
    "quarantine_bad_rows": tq.quarantine_bad_rows,
    "export_quality_profile": tq.export_quality_profile,
    "row_count_reconciliation": tq.row_count_reconciliation,
    "duplicate_scan_report": tq.duplicate_scan_report,
    "copy_disagreements": tq.copy_disagreements,
    "preview_rows": tq.preview_rows,
    "filter_delivered": tq.filter_delivered,
    "filter_failed": tq.filter_failed,
    "flag_otif": tq.flag_otif,
    "lead_time_days": tq.lead_time_days,
    "first_attempt_rate": tq.first_attempt_rate,
    "otif_rate": tq.otif_rate,
    "failure_by_region_carrier": tq.failure_by_region_carrier,
    "root_cause_breakdown": tq.root_cause_breakdown,
    "lead_time_by_carrier": tq.lead_time_by_carrier,
    "worst_segment": tq.worst_segment,
    "top_failure_cause": tq.top_failure_cause,
    "headline_kpis": tq.headline_kpis,
    "status_distribution": tq.status_distribution,
    "share_of_total": tq.share_of_total,
    "failure_heat_score": tq.failure_heat_score,
    "top_k": tq.top_k,
    "hotspot_lift": tq.hotspot_lift,
    "root_cause_by_segment": tq.root_cause_by_segment,
    "sql_over_view": tq.sql_over_view,
    "failure_rate": tq.failure_rate,
    "avg_lead_time": tq.avg_lead_time,
    "kpi_cards": tq.kpi_cards,
    "slice_by_region": tq.slice_by_region,
    "carrier_scorecard": tq.carrier_scorecard,
    "region_carrier_matrix": tq.region_carrier_matrix,
    "failure_reason_counts": tq.failure_reason_counts,
    "segment_kpi_rollup": tq.segment_kpi_rollup,
    "evaluate_measures": tq.evaluate_measures,
    "lookup_unit_cost": tq.lookup_unit_cost,
    "failure_cost_by_segment": tq.failure_cost_by_segment,
    "scenario_roi": tq.scenario_roi,
    "roi_sensitivity": tq.roi_sensitivity,
    "cost_by_root_cause": tq.cost_by_root_cause,
    "breakeven_effectiveness": tq.breakeven_effectiveness,
    "roi_by_scenario": tq.roi_by_scenario,
    "late_delivery_by_carrier": tq.late_delivery_by_carrier,
    "weekly_failure_trend": tq.weekly_failure_trend,
    "lead_time_percentiles": tq.lead_time_percentiles,
    "failure_cost_by_cause_and_segment": tq.failure_cost_by_cause_and_segment,
    "carrier_expected_failures": tq.carrier_expected_failures,
    "order_fulfilment": tq.order_fulfilment,
    "promised_window_compliance": tq.promised_window_compliance,
    "extraction_lag_report": tq.extraction_lag_report,
    "export_feed_audit": tq.export_feed_audit,
    "kpi_restatement": tq.kpi_restatement,
    "raw_export_as_text": tq.raw_export_as_text,
    "export_bi_table": tq.export_bi_table,
    "run_diagnostics": tq.run_diagnostics,
    "publish_report_tables": tq.publish_report_tables,
    "cost_roi_report": tq.cost_roi_report,
    "sink_csv": tq.sink_csv,
    "incremental_clean_merge": tq.incremental_clean_merge,
    "quarantine_ledger": tq.quarantine_ledger,
    "failures_by_distance": tq.failures_by_distance,
    "fix_rollout_plan": tq.fix_rollout_plan,
    "publish_region_dashboard": tq.publish_region_dashboard,
    "failed_order_recovery": tq.failed_order_recovery,
    "failure_alerts": tq.failure_alerts,
    "failure_change_breakdown": tq.failure_change_breakdown,
    "failure_driver_search": tq.failure_driver_search,
    "lost_line_matches": tq.lost_line_matches,
}
TABLES = ["delivery_export", "failure_costs", "roi_scenarios", "roi_grid", "carrier_quotes"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    if getattr(v, "tzinfo", None) is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_recalled_files_leave_as_if_they_had_never_landed(spark, tables):
    folder, con = tables
    first, last = tq.RECALLED_DAYS
    kept = f"(SELECT * FROM delivery_export WHERE CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) NOT BETWEEN '{first}' AND '{last}')"
    want = con.execute(reference_sql("clean_deliveries").replace("FROM delivery_export", f"FROM {kept}")).fetchall()
    assert _rows(tq.retract_export_files(spark, folder).collect()) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_ids_within_five_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.extract_month: (r.lines, r.approx_distinct_ids) for r in tq.approx_distinct_ids(spark, folder).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = con.execute(
        f"""
        SELECT strftime(extracted_at AT TIME ZONE 'UTC', '%Y-%m') AS m, count(*) AS lines,
               count(DISTINCT CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{{1,18}}')
                                   THEN CAST(trim(delivery_id, ' ') AS BIGINT) END) AS ids
        FROM '{folder}/delivery_export.parquet' GROUP BY 1
        """
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, lines, ids in exact:
        assert got[month][0] == lines
        assert abs(got[month][1] - ids) <= 0.05 * ids
