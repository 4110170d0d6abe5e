"""Sources and sinks: export CSV files, typed CSV, headline text and Parquet tables."""

from .csv_io import CSV_WRITE_OPTIONS, scan_text_csv, scan_typed_csv, sink_csv
from .tables import read_export, read_table

__all__ = [
    "CSV_WRITE_OPTIONS",
    "read_export",
    "read_table",
    "scan_text_csv",
    "scan_typed_csv",
    "sink_csv",
]
