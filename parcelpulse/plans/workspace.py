"""Where jobs put the tables they write when the caller names no location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir` of the session, or the
    checkpoint folder set on its SparkContext.

    Jobs write intermediate and result tables below it, so every executor can read
    them and they outlive a lost executor. Raises when neither is set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of job `name`."""
    return f"{shared_dir(spark)}/parcelpulse/{name}/run-{uuid.uuid4().hex[:12]}"
