"""Landing, validation, normalization and geocoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.operators import geocode, normalize
from flatlens.sources import records
from flatlens.sources.tables import read_table


def resolve_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    """One location (or failure reason) per requested address."""
    return geocode.resolve_geocodes(read_table(spark, folder, "geocode_responses"))


def geocode_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoder requests and addresses per status and outcome."""
    return geocode.geocode_failure_report(read_table(spark, folder, "geocode_responses"))


def locations(spark: SparkSession, folder: str) -> DataFrame:
    """Usable coordinates per address from the stored geocoder responses.

    Written once: many jobs join them more than once, and a join with a stored
    table can split the address of a promoted listing.
    """
    return workspace.stage(spark, geocode.latest_locations(read_table(spark, folder, "geocode_responses")))


def validate_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and reasons for every distinct landed line."""
    return normalize.validate_raw_records(read_table(spark, folder, "listing_records"), locations(spark, folder))


def normalize_listings(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed, geocoded listing rows of every valid landed line.

    Rejected lines are written with their reasons to ``quarantine`` (a new
    folder under the shared checkpoint directory when not given).
    """
    judged = workspace.stage(
        spark, normalize.judge_records(read_table(spark, folder, "listing_records"), locations(spark, folder))
    )
    rows, rejects = normalize.split_judged(judged)
    rejects.write.mode("overwrite").parquet(quarantine or workspace.job_folder(spark, "rejects"))
    return rows


def addresses_to_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of otherwise valid records that still lack coordinates."""
    return normalize.addresses_to_geocode(
        read_table(spark, folder, "listing_records"), resolve_geocodes(spark, folder)
    )


def field_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """How often each mapped numeric label is present, unparsable or zero."""
    return normalize.field_parse_failures(read_table(spark, folder, "listing_records"))


def label_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every label in the landed records, with counts and whether cleaning maps it."""
    return normalize.label_inventory(read_table(spark, folder, "listing_records"))


def land_raw_records(spark: SparkSession, folder: str, table: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Land the stored record lines into a raw-record table and return its contents."""
    base = workspace.job_folder(spark, "landing")
    table = table or f"{base}/raw_records"
    quarantine = quarantine or f"{base}/quarantine"
    records.land_lines(spark, read_table(spark, folder, "listing_records"), table, quarantine)
    return records.read_raw_table(spark, table)


def import_snapshot_arrays(spark: SparkSession, files: str, table: str | None = None,
                           quarantine: str | None = None) -> DataFrame:
    """Land snapshots stored as one JSON array per file, and return them with each record's place in its array.

    ``files`` is a folder as :func:`flatlens.sources.records.read_array_files` takes it.
    Records go to the raw-record ``table``, bad files and elements to ``quarantine``.
    """
    base = workspace.job_folder(spark, "arrays")
    table = table or f"{base}/raw_records"
    records.land_array_files(spark, files, table, quarantine or f"{base}/quarantine")
    return records.read_raw_table(spark, table).select(
        "source_file", "snapshot_ts", (F.col("line_no") - 1).alias("pos"), "id", "last_price", "fingerprint", "attrs")
