"""Reports over the snapshot history of landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens import workspace
from flatlens.operators import history, normalize
from flatlens.plans.ingest import locations
from flatlens.sources import versioned
from flatlens.sources.tables import read_table


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized rows of every valid landed line (rejects are not written here).

    No report here changes with copies of a line, so no shuffle removes them first.
    """
    judged = normalize.judge_records(read_table(spark, folder, "listing_records"), locations(spark, folder), dedupe=False)
    return normalize.split_judged(judged)[0]


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """(id, snapshot_ts, price) per listing and snapshot."""
    return history.observations(normalized(spark, folder))


def snapshot_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: listings, newly appeared and gone."""
    return history.snapshot_turnover(workspace.stage(spark, observations(spark, folder)))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change between consecutive observations of a listing."""
    return history.price_change_events(observations(spark, folder))


def listing_time_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, sightings and first and last price per listing."""
    return history.listing_time_on_market(observations(spark, folder))


def price_drops(spark: SparkSession, folder: str, percent: float = 5.0) -> DataFrame:
    """Listings whose latest price is at least ``percent`` below the first."""
    return history.price_drops(listing_time_on_market(spark, folder), percent)


def daily_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active, appeared and last-seen listings."""
    return history.daily_supply(workspace.stage(spark, observations(spark, folder)))


def approx_distinct_listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listings per day."""
    return history.approx_distinct_per_day(normalized(spark, folder))


def weekly_district_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly median price per m² by district."""
    return history.weekly_district_price_index(normalized(spark, folder))


def listing_price_history_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m² of every building in every snapshot."""
    return history.building_price_history(normalized(spark, folder))


def district_supply_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that appeared, stayed and disappeared per week and district."""
    return history.district_supply_flow(normalized(spark, folder))


def matched_listing_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price index from listings on sale in successive weeks, which a changing mix of flats doesn't move."""
    return history.matched_price_index(observations(spark, folder))


def time_to_delisting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flats still on sale after so many days, by number of rooms."""
    return history.delisting_curve(normalized(spark, folder))


def listing_version_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every version of every listing with its period of validity, written as the stored ``table``."""
    table = table or workspace.job_folder(spark, "versions")
    if versioned.current_version(spark, table) is None:
        versioned.create(spark, table)
    versioned.replace(spark, history.listing_versions(normalized(spark, folder)), table)
    return versioned.read(spark, table)
