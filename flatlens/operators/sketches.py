"""Approximate and sampled views of the data, for cheap dashboards and checks.

Each is a single aggregate whose per-task state is a fixed-size sketch
(HyperLogLog++ for distinct counts, a quantile summary for percentiles),
or a per-row filter, so none of them gathers a group's values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.market import price_per_sqm
from flatlens.sources.records import with_object


def approx_price_per_sqm_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: exact row count and approximate quartiles of price per m².

    With ``accuracy`` a, each quartile's rank is within n / a of the exact rank.
    """
    rows = price_per_sqm(listings)
    q = F.percentile_approx("price_per_sqm", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("district").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "district", F.col("n").cast("bigint"), F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 17,
                      fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability (``fraction`` by default).

    ``df`` reads stored files.  The draw is a hash of the seed and the row's place
    in its file, so the same seed over the same files keeps the same rows however
    they are split into tasks, and repeated rows are drawn each by itself.
    """
    p = F.lit(float(fraction))
    for value, f in (fractions or {}).items():
        match = F.col(stratum).isNull() if value is None else (F.col(stratum) == F.lit(value))
        p = F.when(match, F.lit(float(f))).otherwise(p)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 53)) / F.lit(float(1 << 53)) < p)


def heavy_ids(lines: DataFrame, phi: float = 0.01) -> DataFrame:
    """Ids carried by at least ``phi`` of all parsable landed rows, with their row counts.

    Rows are counted per id with map-side combine, so an id repeated on every
    page is summed inside each task before anything is shuffled.
    """
    ids = with_object(lines.select("payload"), "record", ["id"]).select("record.id").where("id IS NOT NULL")
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(phi * total)).select("id", F.col("count").cast("bigint"))
