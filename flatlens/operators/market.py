"""Market questions over the stored listings table.

All of these are projections, filters and aggregates that Catalyst plans
as partial (map-side) and final hash aggregates, so a district holding a
large share of the rows is combined inside each task before the shuffle.
Medians are exact (see :mod:`flatlens.operators.medians`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens.functions.geo import distance_to_point
from flatlens.operators.medians import exact_median
from flatlens.schema import HOUSING, LISTING_COLUMNS

# The room choices of the dashboard: four exact counts and "5 or more".
ROOM_CHOICES = ("1", "2", "3", "4", "5 и более")
FIVE_OR_MORE = "5 и более"


def room_predicate(rooms: Column, selection: Iterable[str] = ROOM_CHOICES) -> Column:
    """Rows whose room count is selected: one of the chosen counts, or >= 5 if that is chosen.

    NULL or zero rooms never match; an empty selection matches nothing.
    """
    selection = list(selection)
    counts = sorted({int(s) for s in selection if s != FIVE_OR_MORE})
    terms = []
    if counts:
        terms.append(rooms.isin(*counts))
    if FIVE_OR_MORE in selection:
        terms.append(rooms >= 5)
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def filter_buckets(df: DataFrame, selection: Iterable[str] = ROOM_CHOICES, col: str = "number_of_rooms") -> DataFrame:
    """Rows of ``df`` under a room selection."""
    return df.where(room_predicate(F.col(col), selection))


def price_vs_distance(listings: DataFrame, selection: Iterable[str] = ROOM_CHOICES) -> DataFrame:
    """Scatter data: (last_price, distance_to_center, rooms as text) per selected row."""
    return filter_buckets(listings, selection).select(
        "last_price", "distance_to_center", F.col("number_of_rooms").cast("string").alias("rooms")
    )


def district_listing_counts(listings: DataFrame, selection: Iterable[str] = ROOM_CHOICES) -> DataFrame:
    """Bar data: number of selected rows per district (exact text, NULL its own group)."""
    return filter_buckets(listings, selection).groupBy("district").agg(F.count(F.lit(1)).alias("num"))


def category_totals(df: DataFrame, category: str, weight: str, name: str = "total") -> DataFrame:
    """Sum of ``weight`` per ``category`` value (bar heights of a histogram)."""
    return df.groupBy(category).agg(F.sum(weight).cast("bigint").alias(name))


def room_bucket(rooms: Column) -> Column:
    """'1'..'4' for those counts, '5+' for five or more, NULL otherwise."""
    return (
        F.when(rooms >= 5, F.lit("5+"))
        .when(rooms.between(1, 4), rooms.cast("string"))
    )


def price_per_sqm(df: DataFrame) -> DataFrame:
    """Rows with a price and a positive total area, with ``price_per_sqm``."""
    return df.where(F.col("last_price").isNotNull() & (F.col("total_area") > 0)).withColumn(
        "price_per_sqm", F.col("last_price") / F.col("total_area")
    )


def district_price_per_sqm(listings: DataFrame) -> DataFrame:
    """Per (district, room bucket): listings, mean and exact median price per m²."""
    rows = price_per_sqm(listings).withColumn("rooms", room_bucket(F.col("number_of_rooms"))).where(
        F.col("rooms").isNotNull()
    )
    out = exact_median(rows, ["district", "rooms"], "price_per_sqm", "median_price_per_sqm",
                       count="listings", mean="avg_price_per_sqm")
    return out.select("district", "rooms", "listings", "avg_price_per_sqm", "median_price_per_sqm")


def distance_band_prices(listings: DataFrame) -> DataFrame:
    """Per whole-kilometre ring around the centre: count, mean price, mean price per m², range."""
    rows = price_per_sqm(listings).where(F.col("distance_to_center").isNotNull())
    return rows.groupBy(F.floor("distance_to_center").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("last_price").alias("avg_price"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"),
        F.min("last_price").alias("min_price"),
        F.max("last_price").alias("max_price"),
    )


def district_room_rollup(listings: DataFrame) -> DataFrame:
    """Counts per (district, room bucket), per district and overall, told apart by ``level``."""
    rows = listings.withColumn("rooms", room_bucket(F.col("number_of_rooms"))).where(F.col("rooms").isNotNull())
    agg = rows.rollup("district", "rooms").agg(
        F.count(F.lit(1)).alias("num"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("level"), "district", "rooms", "num")


def construction_decade_profile(listings: DataFrame) -> DataFrame:
    """Per decade of construction (NULL its own group): count, mean price per m², mean area."""
    rows = price_per_sqm(listings)
    decade = (F.floor(F.col("year_of_construction") / 10) * 10).cast("int")
    return rows.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"),
        F.avg("total_area").alias("avg_total_area"),
    )


def cheapest_per_district(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cheapest distinct rows per m² in each district, ranked 1..k.

    Ties on price per m² go to the smaller id, then the lower price.  The
    rank filter lets Spark keep only ``k`` rows per district in each task
    before the shuffle, so a large district costs ``k`` rows per task.
    """
    rows = price_per_sqm(
        listings.where(F.col("district").isNotNull() & F.col("id").isNotNull()).distinct()
    )
    w = Window.partitionBy("district").orderBy("price_per_sqm", "id", "last_price")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "district", F.col("rank").cast("int"), "id", "last_price", "total_area", "price_per_sqm"
    )


_FLAT_KEY = ["street", "house_num", "floor", "number_of_rooms", "total_area"]


def duplicate_flats_across_ids(listings: DataFrame) -> DataFrame:
    """Rows agreeing on street, house, floor, rooms and area under two or more ids."""
    cond = F.col("id").isNotNull()
    for c in _FLAT_KEY:
        cond = cond & F.col(c).isNotNull()
    pairs = listings.where(cond).select(*_FLAT_KEY, "id").distinct()
    groups = pairs.groupBy(*_FLAT_KEY).agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)
    return pairs.join(groups, _FLAT_KEY, "inner").select(*_FLAT_KEY, "id", "ids")


def building_summary(listings: DataFrame) -> DataFrame:
    """Per (street, house number): distinct listings, mean price per m², mean position."""
    rows = price_per_sqm(listings.where(F.col("street").isNotNull() & F.col("house_num").isNotNull()))
    both = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return rows.groupBy("street", "house_num").agg(
        F.countDistinct("id").alias("listings"),
        F.avg("price_per_sqm").alias("avg_price_per_sqm"),
        F.avg(F.when(both, F.col("lat"))).alias("lat"),
        F.avg(F.when(both, F.col("lon"))).alias("lon"),
    )


def stored_table_quality_report(listings: DataFrame) -> DataFrame:
    """One row: rows, distinct rows, NULL ids, ids with conflicting rows, rows missing coordinates."""
    cols = list(listings.columns)
    copies = listings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    no_coord = F.col("lat").isNull() | F.col("lon").isNull()
    per_id = copies.groupBy("id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(no_coord, F.col("_copies")).otherwise(0)).alias("_nocoord"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("_distinct") >= 2), 1)).cast("bigint").alias("conflicting_ids"),
        F.coalesce(F.sum("_nocoord"), F.lit(0)).cast("bigint").alias("missing_coordinates"),
    )


def recompute_centre_distance(listings: DataFrame, centre: tuple[float, float] | None = None) -> DataFrame:
    """Every row with ``distance_to_center`` recomputed to ``centre`` (lat, lon)."""
    centre = centre or (HOUSING.centre_lat, HOUSING.centre_lon)
    return listings.withColumn("distance_to_center", distance_to_point(F.col("lat"), F.col("lon"), centre))


# Reference SQL for DuckDB over the table ``flat_listings``.
_PPSQM = "last_price IS NOT NULL AND total_area > 0"
_BUCKET = "CASE WHEN number_of_rooms >= 5 THEN '5+' WHEN number_of_rooms BETWEEN 1 AND 4 THEN CAST(number_of_rooms AS VARCHAR) END"

PRICE_VS_DISTANCE_SQL = """
SELECT last_price, distance_to_center, CAST(number_of_rooms AS VARCHAR) AS rooms
FROM flat_listings WHERE number_of_rooms IN (1, 2, 3, 4) OR number_of_rooms >= 5
"""

DISTRICT_LISTING_COUNTS_SQL = """
SELECT district, count(*)::BIGINT AS num FROM flat_listings
WHERE number_of_rooms IN (1, 2, 3, 4) OR number_of_rooms >= 5 GROUP BY district
"""

DISTRICT_BAR_TOTALS_SQL = """
SELECT district, count(*)::BIGINT AS total FROM flat_listings
WHERE number_of_rooms IN (1, 2, 3, 4) OR number_of_rooms >= 5 GROUP BY district
"""

DISTRICT_PRICE_PER_SQM_SQL = f"""
SELECT district, {_BUCKET} AS rooms, count(*)::BIGINT AS listings,
  avg(last_price / total_area) AS avg_price_per_sqm,
  median(last_price / total_area) AS median_price_per_sqm
FROM flat_listings WHERE {_PPSQM} AND {_BUCKET} IS NOT NULL
GROUP BY 1, 2
"""

DISTANCE_BAND_PRICES_SQL = f"""
SELECT CAST(floor(distance_to_center) AS INTEGER) AS band, count(*)::BIGINT AS listings,
  avg(last_price) AS avg_price, avg(last_price / total_area) AS avg_price_per_sqm,
  min(last_price) AS min_price, max(last_price) AS max_price
FROM flat_listings WHERE {_PPSQM} AND distance_to_center IS NOT NULL GROUP BY 1
"""

DISTRICT_ROOM_ROLLUP_SQL = f"""
WITH r AS (SELECT district, {_BUCKET} AS rooms FROM flat_listings WHERE {_BUCKET} IS NOT NULL)
SELECT 0 AS level, district, rooms, count(*)::BIGINT AS num FROM r GROUP BY district, rooms
UNION ALL SELECT 1, district, NULL, count(*)::BIGINT FROM r GROUP BY district
UNION ALL SELECT 2, NULL, NULL, count(*)::BIGINT FROM r
"""

CONSTRUCTION_DECADE_PROFILE_SQL = f"""
SELECT CAST(floor(year_of_construction / 10) * 10 AS INTEGER) AS decade, count(*)::BIGINT AS listings,
  avg(last_price / total_area) AS avg_price_per_sqm, avg(total_area) AS avg_total_area
FROM flat_listings WHERE {_PPSQM} GROUP BY 1
"""

CHEAPEST_PER_DISTRICT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flat_listings WHERE district IS NOT NULL AND id IS NOT NULL AND {_PPSQM}),
r AS (SELECT *, last_price / total_area AS price_per_sqm,
  row_number() OVER (PARTITION BY district ORDER BY last_price / total_area, id, last_price) AS rank FROM d)
SELECT district, CAST(rank AS INTEGER) AS rank, id, last_price, total_area, price_per_sqm FROM r WHERE rank <= 10
"""

DUPLICATE_FLATS_SQL = """
WITH p AS (SELECT DISTINCT street, house_num, floor, number_of_rooms, total_area, id FROM flat_listings
  WHERE id IS NOT NULL AND street IS NOT NULL AND house_num IS NOT NULL AND floor IS NOT NULL
    AND number_of_rooms IS NOT NULL AND total_area IS NOT NULL),
g AS (SELECT street, house_num, floor, number_of_rooms, total_area, count(*)::BIGINT AS ids FROM p
  GROUP BY ALL HAVING count(*) >= 2)
SELECT p.*, g.ids FROM p JOIN g USING (street, house_num, floor, number_of_rooms, total_area)
"""

BUILDING_SUMMARY_SQL = f"""
SELECT street, house_num, count(DISTINCT id)::BIGINT AS listings, avg(last_price / total_area) AS avg_price_per_sqm,
  avg(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END) AS lat,
  avg(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END) AS lon
FROM flat_listings WHERE street IS NOT NULL AND house_num IS NOT NULL AND {_PPSQM} GROUP BY street, house_num
"""

STORED_TABLE_QUALITY_SQL = """
SELECT (SELECT count(*) FROM flat_listings)::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_listings))::BIGINT AS distinct_rows,
  (SELECT count(*) FROM flat_listings WHERE id IS NULL)::BIGINT AS null_ids,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM flat_listings) WHERE id IS NOT NULL
     GROUP BY id HAVING count(*) >= 2))::BIGINT AS conflicting_ids,
  (SELECT count(*) FROM flat_listings WHERE lat IS NULL OR lon IS NULL)::BIGINT AS missing_coordinates
"""

RECOMPUTE_CENTRE_DISTANCE_SQL = """
SELECT * REPLACE (CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN round(2 * 6371.0088 * asin(sqrt(least(1.0,
  pow(sin(radians(53.902627 - lat) / 2), 2)
  + cos(radians(lat)) * cos(radians(53.902627)) * pow(sin(radians(27.561216 - lon) / 2), 2)))), 3) END
  AS distance_to_center)
FROM flat_listings
"""

LISTING_COLUMN_LIST = ", ".join(LISTING_COLUMNS)
