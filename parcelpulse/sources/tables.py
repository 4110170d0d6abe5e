"""Reading the Parquet tables a run starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery export table (all business columns as text, with source position)."""
    return read_table(spark, data_dir, "delivery_export")
