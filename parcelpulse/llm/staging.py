"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelpulse.plans.workspace import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the session's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
