"""What a micro-batch costs: files written, cores used and rows sent through the driver."""

from __future__ import annotations

from datetime import datetime
from flatlens.streaming import geocodes

DAY = datetime(2024, 3, 1)


def test_locations_are_upserted_into_few_files(spark, scratch):
    table = f"{scratch}/locations"
    geocodes.create_location_table(spark, table)
    for lat, ids in ((1.0, range(300)), (2.0, range(200, 400))):
        rows = [(f"street {i}", lat, 0.0, None) for i in ids]
        geocodes.upsert_locations(spark, spark.createDataFrame(rows, geocodes.LOCATION_SCHEMA), table)
    stored = geocodes.read_locations(spark, table)
    assert {(r.lat, r["count"]) for r in stored.groupBy("lat").count().collect()} == {(1.0, 200), (2.0, 200)}
    assert len(stored.inputFiles()) < 50
