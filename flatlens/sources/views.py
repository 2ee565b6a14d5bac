"""Caller-supplied SQL over DataFrames registered under names.

The SQL is planned by Catalyst like any DataFrame query, so filters in it
reach the Parquet (or JDBC) scans of the views and aggregates run partial
then final.  Values come in as bound parameters (``:name`` markers), never
pasted into the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, views: Mapping[str, DataFrame],
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, then run ``sql`` with ``args`` bound."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
