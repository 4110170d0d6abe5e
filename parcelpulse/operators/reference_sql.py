"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each statement reads the tables under their own names (delivery_export,
failure_costs, roi_scenarios, roi_grid). Statements over clean deliveries are
prefixed with `sql/clean_deliveries_cte.sql`, which states the cleaning rules
independently of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries whose result is by definition another query's result.
SAME_RESULT_AS = {
    "export_bi_table": "clean_deliveries",
    "incremental_clean_merge": "clean_deliveries",
    "scan_typed_csv": "clean_deliveries",
    "sql_over_view": "root_cause_breakdown",
    "run_diagnostics": "headline_kpis",
    "cost_roi_report": "roi_by_scenario",
    "answer_sql_text": "failures_by_distance",
    "duplicate_scan_report": "duplicate_scan_report",
}


def available() -> list[str]:
    """Names of every query with a reference statement."""
    own = [p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "clean_deliveries_cte"]
    return sorted(set(own) | {k for k, v in SAME_RESULT_AS.items() if v in own})


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query `name`."""
    body = (SQL_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()
    return (SQL_DIR / "clean_deliveries_cte.sql").read_text() + body
