"""Answering SQL that a user hands over, against tables registered by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def answer_sql_text(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows and columns that `text` defines over `tables`, given by name.

    The names stay registered in the session, so later texts may use them too. A name that
    was registered before stands for its new table from then on; answers already returned
    keep reading the old one.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(text)
