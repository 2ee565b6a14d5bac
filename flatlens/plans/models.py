"""Statistical reports over the stored listings table and the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators import models, sketches
from flatlens.sources.tables import read_table


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flat_listings")


def hedonic_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price model on area, rooms, distance and year, with its r2."""
    return models.price_model_terms(spark, _listings(spark, folder))


def underpriced_listings(spark: SparkSession, folder: str, sigmas: float = 2.0) -> DataFrame:
    """Stored listings priced far below the model's prediction."""
    return models.underpriced(_listings(spark, folder), sigmas=sigmas)


def location_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Market areas from listing positions."""
    return models.location_clusters(spark, _listings(spark, folder), k)


def approx_price_per_sqm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of price per m² per district."""
    return sketches.approx_price_per_sqm_quantiles(_listings(spark, folder))


def stratified_listing_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A reproducible sample of stored listings at ``fraction`` within every district."""
    return sketches.stratified_sample(_listings(spark, folder), "district", fraction, seed)


def approx_heavy_listing_ids(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Listing ids that carry at least ``phi`` of the landed records."""
    return sketches.heavy_ids(read_table(spark, folder, "listing_records"), phi)


def landing_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: snapshot, first landing, delay, lines and number of landings."""
    lines = read_table(spark, folder, "listing_records")
    agg = lines.groupBy("source_file").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        F.min("landed_at").alias("first_landed"),
        F.countDistinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("_rows"),
    )
    lag = F.expr("timestampdiff(MINUTE, snapshot_ts, first_landed)")
    return agg.select(
        "source_file", "snapshot_ts", "first_landed", lag.cast("bigint").alias("lag_minutes"),
        (lag > 1440).alias("late"), F.col("lines").cast("bigint"),
        F.expr("_rows div lines").cast("bigint").alias("copies"),
    )


LANDING_LAG_REPORT_SQL = """
SELECT source_file, min(snapshot_ts) AS snapshot_ts, min(landed_at) AS first_landed,
  date_diff('minute', min(snapshot_ts), min(landed_at))::BIGINT AS lag_minutes,
  date_diff('minute', min(snapshot_ts), min(landed_at)) > 1440 AS late,
  count(DISTINCT line_no)::BIGINT AS lines, (count(*) // count(DISTINCT line_no))::BIGINT AS copies
FROM listing_records GROUP BY source_file
"""
