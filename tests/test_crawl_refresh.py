"""The refresh from stored crawl pages, against DuckDB reference SQL over the records it extracted."""

from __future__ import annotations

import json
from datetime import datetime

from flatlens.plans import tables
from tests.oracle import assert_same_rows, duck_rows


def test_crawl_refresh_merges_its_records_and_repeats_without_change(spark, data_dir, scratch):
    folder, table = f"{data_dir}/sf0.01", f"{scratch}/listings"
    merged = tables.refresh_listings_from_crawl(spark, folder, table, f"{scratch}/crawl").collect()

    records = spark.read.parquet(f"{scratch}/crawl/records").collect()
    assert records
    at = datetime(2024, 1, 1)
    lines = [("crawl", i, at, at, json.dumps({**r.attrs, "id": r.id, "last_price": r.last_price}, ensure_ascii=False))
             for i, r in enumerate(records)]
    spark.createDataFrame(
        lines, "source_file string, line_no int, snapshot_ts timestamp_ntz, landed_at timestamp_ntz, payload string"
    ).toPandas().to_parquet(f"{scratch}/lines.parquet")
    sql = tables.REFRESH_SQL.replace("listing_records", f"read_parquet('{scratch}/lines.parquet')")
    assert_same_rows(merged, duck_rows(sql, folder), "refresh from crawl")

    again = tables.refresh_listings_from_crawl(spark, folder, table, f"{scratch}/second").collect()
    assert_same_rows(again, merged, "second refresh")
