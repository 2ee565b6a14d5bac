"""Exact medians per group, with one plan for every size.

Values are counted per (group, value), so repeats cost nothing, and then dealt
into ranges by group and value.  The totals of the ranges, a few rows per group,
tell which range holds a group's middle ranks, and only that range is ranked value
by value.  A group with a third of all rows is spread over many ranges, and no
task ranks more than one range of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens import workspace


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median",
                 count: str | None = None, mean: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for even counts.

    NULL values don't count, and a group without other values gives no row; NULL
    in a group column is a group of its own.  ``count`` and ``mean`` name optional
    columns with the number of values and their mean.
    """
    groups = list(groups)
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = workspace.stage(
        df.sparkSession, counted.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))

    group = Window.partitionBy(*groups)
    up_to_here = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy(*groups, "_range").agg(
        F.sum("_c").alias("_in"), F.sum(F.col(value) * F.col("_c")).alias("_sum"),
    ).withColumns({
        "_before": F.sum("_in").over(up_to_here) - F.col("_in"),
        "_n": F.sum("_in").over(group),
        "_total": F.sum("_sum").over(group),
    })
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = totals.where((F.col("_before") + F.col("_in") >= low) & (F.col("_before") < high))

    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*groups, "_range"]]
    near = ranged.alias("v").join(middle.alias("m"), same).select("v.*", "_before", "_n", "_total")
    in_range = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_rank", F.col("_before") + F.sum("_c").over(in_range))
    columns = [((F.min(F.when(F.col("_rank") >= low, F.col(value)))
                 + F.min(F.when(F.col("_rank") >= high, F.col(value)))) / 2).alias(name)]
    if count:
        columns.append(F.first("_n").cast("bigint").alias(count))
    if mean:
        columns.append((F.first("_total") / F.first("_n")).alias(mean))
    return ranked.groupBy(*groups).agg(*columns)


def ranked_in_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``rank``, each row's number within its group from 1, in ascending ``order``.

    Rows are dealt into ranges by group and order, so a large group is sorted by many
    tasks; the counts of the ranges, a few rows for each group, give where each one starts.
    No group column may be NULL, and ``order`` must tell the rows of a group apart.
    """
    groups = list(groups)
    keys = [*groups, *order]
    placed = workspace.stage(df.sparkSession, df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    starts = placed.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_in"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_before", F.coalesce(F.sum("_in").over(earlier), F.lit(0))).drop("_in")
    return placed.join(starts, [*groups, "_range"]).withColumn(
        "rank", F.col("_before") + F.col("_place") - F.col("_first") + 1).drop("_range", "_place", "_first", "_before")
