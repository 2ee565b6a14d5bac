"""Rows kept for a later join: all that it needs, and hardly any others."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatlens.operators import membership


def test_no_wanted_row_is_lost_and_few_others_pass(spark):
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 100 = 7").select(F.col("key").alias("k"))
    kept = {r.id for r in membership.likely_among(rows, F.col("key"), wanted, F.col("k")).collect()}
    needed = set(range(7, 200_000, 100))
    assert needed <= kept and len(kept - needed) < 20
    assert membership.likely_among(rows, F.col("key"), wanted.limit(0), F.col("k")).collect() == []


def test_every_bit_of_the_bitmap_is_found_again(spark, monkeypatch):
    monkeypatch.setattr(membership, "BITS", 100_000)
    rows = spark.range(100_000)
    wanted = rows.where("id % 3 = 0").select(F.col("id").alias("k"))
    kept = membership.likely_among(rows, F.col("id"), wanted, F.col("k"))
    assert kept.where("id % 3 <> 0").count() == 0 and kept.count() == wanted.count()
