"""Headered CSV in and out, text kept exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .export_files import CSV_OPTIONS

# Writing: header line, no index, every space and tab kept, NULL and the empty string
# both written as an empty field, quotes doubled inside quoted fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


#: As fields may hold line breaks, one task reads a file whole, so files must stay small.
RECORDS_PER_FILE = 1_000_000


def sink_csv(df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a table as headered CSV, replacing whatever the target held.

    Spark writes a folder of part files, so the write is parallel and each part stays
    readable on its own. A task begins another file after `records_per_file` records.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", records_per_file).csv(path)


def scan_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV under a declared all-text schema; an empty field is NULL.

    Quoted fields may span lines, so each part file is read by one task.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def scan_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV under a declared typed schema: dates as yyyy-MM-dd, empty as NULL,
    nothing inferred."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
