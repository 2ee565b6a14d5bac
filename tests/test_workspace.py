"""Staged tables."""

from __future__ import annotations

import time

from flatlens import workspace


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_staged_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    setting = spark.conf.get(workspace.SHUFFLE_CLEANUP, "false")
    staged = workspace.stage(spark, spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count())
    until = time.time() + 20  # Spark deletes them in the background
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left and staged.count() == 100
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP) == setting
