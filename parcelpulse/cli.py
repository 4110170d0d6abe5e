"""Command line: run the reliability jobs with spark-submit or python -m parcelpulse.cli.

    python -m parcelpulse.cli clean   --tables DIR --out DIR
    python -m parcelpulse.cli report  --tables DIR --out DIR
    python -m parcelpulse.cli daily   --landing DIR --tables DIR --work DIR
    python -m parcelpulse.cli stream  --landing DIR --work DIR

`--tables` holds delivery_export.parquet (for clean and report) and the parameter
tables failure_costs, roi_scenarios and roi_grid (for report and daily). The
session's settings (master, memory, spark.checkpoint.dir) come from spark-submit
or spark-defaults.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from .operators import cleaning, diagnostics
from .plans import batch_jobs, daily_run
from .sources import read_export, read_table
from .streaming import reliability_stream


def _session(name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(f"parcelpulse-{name}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("clean", help="clean the export and write the typed deliveries table")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("report", help="diagnostics, report tables, BI copy and cost tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("daily", help="land new export files and refresh every table")
    p.add_argument("--landing", required=True)
    p.add_argument("--tables", required=True)
    p.add_argument("--work", required=True)
    p = sub.add_parser("stream", help="merge arriving export files into the clean table")
    p.add_argument("--landing", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=50)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = _session(args.command)
    if args.command == "clean":
        counts = batch_jobs.write_clean_deliveries(read_export(spark, args.tables), args.out)
        print(counts)
    elif args.command == "report":
        clean = cleaning.clean_deliveries(read_export(spark, args.tables))
        clean.write.mode("overwrite").parquet(f"{args.out}/clean_deliveries")
        stored = spark.read.parquet(f"{args.out}/clean_deliveries")
        batch_jobs.run_diagnostics(stored, f"{args.out}/diagnostics").show(truncate=False)
        batch_jobs.publish_report_tables(stored, f"{args.out}/report").show()
        batch_jobs.export_bi_table(stored, f"{args.out}/bi_table")
        batch_jobs.cost_roi_report(
            stored,
            read_table(spark, args.tables, "failure_costs"),
            read_table(spark, args.tables, "roi_scenarios"),
            read_table(spark, args.tables, "roi_grid"),
            f"{args.out}/costs",
        ).show(truncate=False)
    elif args.command == "daily":
        daily_run.reliability_daily_run(
            spark,
            args.landing,
            args.work,
            read_table(spark, args.tables, "failure_costs"),
            read_table(spark, args.tables, "roi_scenarios"),
            read_table(spark, args.tables, "roi_grid"),
        ).show(truncate=False)
    elif args.command == "stream":
        clean = reliability_stream.run_reliability_stream(
            spark, args.landing, f"{args.work}/clean_parts", f"{args.work}/checkpoint", args.max_files_per_trigger
        )
        diagnostics.failure_by_region_carrier(clean).show(truncate=False)
        reliability_stream.live_carrier_kpis(clean).show(truncate=False)


if __name__ == "__main__":
    main()
