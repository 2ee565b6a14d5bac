"""Reports over the stored listings table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flatlens.operators import components, market, nearest
from flatlens.sources.tables import read_table
from flatlens.sources.views import sql_over_views


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flat_listings")


def price_vs_distance(spark: SparkSession, folder: str, selection: Iterable[str] = market.ROOM_CHOICES) -> DataFrame:
    """Dashboard scatter: price against distance for the selected room counts."""
    return market.price_vs_distance(_listings(spark, folder), selection)


def district_listing_counts(spark: SparkSession, folder: str,
                            selection: Iterable[str] = market.ROOM_CHOICES) -> DataFrame:
    """Dashboard bars: flats on sale per district for the selected room counts."""
    return market.district_listing_counts(_listings(spark, folder), selection)


# The dashboard's bar query as SQL: flats per district whose room count is
# one of the chosen counts, or five or more when that choice is on.
DISTRICT_COUNTS_QUERY = """
WITH selected AS (
    SELECT district
    FROM flat_listings
    WHERE array_contains(:rooms, number_of_rooms)
       OR (:five_or_more AND number_of_rooms >= 5)
)
SELECT district, COUNT(*) AS num
FROM selected
GROUP BY district
"""


def district_counts_over_views(spark: SparkSession, folder: str,
                               selection: Iterable[str] = market.ROOM_CHOICES,
                               sql: str = DISTRICT_COUNTS_QUERY) -> DataFrame:
    """Run dashboard SQL over the listings registered as the view ``flat_listings``.

    The room selection is bound as parameters ``:rooms`` (the chosen exact
    counts) and ``:five_or_more``; callers may pass their own ``sql`` over
    the same view and parameters.
    """
    selection = list(selection)
    rooms = sorted({int(s) for s in selection if s != market.FIVE_OR_MORE})
    args = {"rooms": rooms, "five_or_more": market.FIVE_OR_MORE in selection}
    return sql_over_views(spark, sql, {"flat_listings": _listings(spark, folder)}, args)


def district_bar_totals(spark: SparkSession, folder: str, selection: Iterable[str] = market.ROOM_CHOICES) -> DataFrame:
    """Bar heights: per-district totals of the district counts."""
    counts = district_listing_counts(spark, folder, selection)
    return market.category_totals(counts, "district", "num", "total")


def district_price_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median price per m² by district and room bucket."""
    return market.district_price_per_sqm(_listings(spark, folder))


def distance_band_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price level by one-kilometre ring around the centre."""
    return market.distance_band_prices(_listings(spark, folder))


def district_room_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per district and room bucket with district and grand totals."""
    return market.district_room_rollup(_listings(spark, folder))


def construction_decade_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Price and size by decade of construction."""
    return market.construction_decade_profile(_listings(spark, folder))


def cheapest_per_district_top10(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The cheapest listings per m² in each district."""
    return market.cheapest_per_district(_listings(spark, folder), k)


def duplicate_flats_across_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Flats listed under more than one id."""
    return market.duplicate_flats_across_ids(_listings(spark, folder))


def relisted_flat_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ids that are probably one flat, linked through near-equal attributes."""
    return components.relisted_flat_components(spark, _listings(spark, folder))


def impute_missing_district(spark: SparkSession, folder: str) -> DataFrame:
    """Districts for rows without one, from the nearest listing that has one."""
    return nearest.impute_missing_district(spark, _listings(spark, folder))


def value_by_comparables(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """What each stored flat is worth, judging by the asking prices of the nearest flats with as many rooms."""
    return nearest.value_by_comparables(spark, _listings(spark, folder), k)


def building_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, price level and position per building."""
    return market.building_summary(_listings(spark, folder))


def stored_table_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health check of the stored table."""
    return market.stored_table_quality_report(_listings(spark, folder))


def recompute_centre_distance(spark: SparkSession, folder: str,
                              centre: tuple[float, float] | None = None) -> DataFrame:
    """Every stored row with its distance to ``centre`` recomputed."""
    return market.recompute_centre_distance(_listings(spark, folder), centre)
