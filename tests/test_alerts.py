"""The alert logs: each alert once, also after late files, unchanged sightings and replayed batches."""

from __future__ import annotations

from datetime import datetime

from flatlens.schema import LISTING_SCHEMA

DAY = datetime(2024, 3, 1)
ROWS = "id long, snapshot_ts timestamp_ntz, last_price int"


def _alerts(spark, log, batch):
    df = spark.read.parquet(f"{log}/batch_id={batch}")
    return sorted((r.id, (r.snapshot_ts - DAY).days, r.removed) for r in df.collect())


def _land(spark, folder, rows):
    spark.createDataFrame(rows, ROWS + ", district string").coalesce(1).write.mode("append").parquet(folder)


def test_listing_schema_has_the_columns_the_alerts_read():
    assert {"id", "last_price", "district"} <= set(LISTING_SCHEMA.names)
