"""Loading and refreshing the stored listings table.

The stored table is a versioned Parquet table (:mod:`flatlens.sources.versioned`):
every load or refresh writes a complete new version and then moves the
pointer, so readers see the old table or the new one and a failed job
leaves the old one current.  Jobs run as reports adopt the given
``flat_listings`` folder as the table's first version without copying
it, and write new versions under the shared checkpoint directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.functions.times import ntz
from flatlens.operators import history, merge, normalize
from flatlens.plans import pages
from flatlens.plans.ingest import locations
from flatlens.schema import LISTING_COLUMNS, LISTING_SCHEMA
from flatlens.sources import versioned
from flatlens.sources.tables import read_table, table_path

def _snapshot(lines: DataFrame, snapshot: datetime | None) -> datetime | None:
    if snapshot is not None:
        return snapshot
    return lines.agg(F.max("snapshot_ts")).first()[0]


def snapshot_batch(spark: SparkSession, folder: str, snapshot: datetime | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """The normalized rows (seventeen columns) of one snapshot, default the latest.

    Rejected lines of the snapshot are written to ``quarantine``.
    """
    lines = read_table(spark, folder, "listing_records")
    s = _snapshot(lines, snapshot)
    picked = lines.where(F.col("snapshot_ts") == ntz(s)) if s is not None else lines.limit(0)
    judged = workspace.stage(spark, normalize.judge_records(picked, locations(spark, folder)))
    rows, rejects = normalize.split_judged(judged)
    rejects.write.mode("overwrite").parquet(quarantine or workspace.job_folder(spark, "rejects"))
    return normalize.conform_schema(rows)


def stored_table(spark: SparkSession, folder: str, table: str | None = None) -> str:
    """A versioned table whose first version is the given ``flat_listings`` folder."""
    table = table or workspace.job_folder(spark, "listings")
    if versioned.current_version(spark, table) is None:
        versioned.create(spark, table, initial=table_path(folder, "flat_listings"))
    return table


def full_load(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Replace the stored table with ``batch`` as it is (duplicates kept)."""
    if versioned.current_version(spark, table) is None:
        versioned.create(spark, table)
    versioned.replace(spark, normalize.conform_schema(batch), table)
    return versioned.read(spark, table, LISTING_SCHEMA)


def refresh(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Merge ``batch`` into the stored table by id and make the result the new version."""
    main = normalize.conform_schema(versioned.read(spark, table, LISTING_SCHEMA))
    merged = merge.upsert(main, normalize.conform_schema(batch))
    versioned.replace(spark, merged, table)
    return versioned.read(spark, table, LISTING_SCHEMA)


def full_load_listings(spark: SparkSession, folder: str, snapshot: datetime | None = None,
                       table: str | None = None) -> DataFrame:
    """First load: the stored table becomes one snapshot's normalized rows."""
    table = stored_table(spark, folder, table)
    return full_load(spark, snapshot_batch(spark, folder, snapshot), table)


def refresh_listings(spark: SparkSession, folder: str, snapshot: datetime | None = None,
                     table: str | None = None) -> DataFrame:
    """Periodic refresh: merge one snapshot into the stored table and replace it."""
    table = stored_table(spark, folder, table)
    return refresh(spark, snapshot_batch(spark, folder, snapshot), table)


def refresh_listings_from_crawl(spark: SparkSession, folder: str, table: str | None = None,
                                crawl_folder: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The whole refresh: stored crawl pages to raw records, to listing rows, merged into the stored table.

    The crawl's records and its lost links stay in ``crawl_folder``, rejected
    records go to ``quarantine`` with their reasons.
    """
    crawl_folder = crawl_folder or workspace.job_folder(spark, "crawl")
    pages.extract_listings_from_pages(spark, folder, crawl_folder)
    # A promoted listing is linked from every page: its equal records are one line here.
    lines = spark.read.text(f"{crawl_folder}/jsonl").distinct().select(
        F.lit(crawl_folder).alias("source_file"), F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"), F.col("value").alias("payload"))
    judged = workspace.stage(spark, normalize.judge_records(lines, locations(spark, folder), dedupe=False))
    rows, rejects = normalize.split_judged(judged)
    rejects.write.mode("overwrite").parquet(quarantine or workspace.job_folder(spark, "rejects"))
    return refresh(spark, rows, stored_table(spark, folder, table))


def listings_absent_from_snapshot(spark: SparkSession, folder: str, snapshot: datetime | None = None) -> DataFrame:
    """Stored rows whose id the snapshot does not show (kept as they are by a refresh)."""
    main = read_table(spark, folder, "flat_listings")
    return merge.retained_rows(main, snapshot_batch(spark, folder, snapshot))


def listings_seen_again(spark: SparkSession, folder: str, snapshot: datetime | None = None) -> DataFrame:
    """Snapshot rows whose id is already stored: the rows a refresh puts in place of stored ones."""
    main = read_table(spark, folder, "flat_listings")
    return merge.matched_rows(snapshot_batch(spark, folder, snapshot), main)


def new_listings_in_snapshot(spark: SparkSession, folder: str, snapshot: datetime | None = None) -> DataFrame:
    """Snapshot rows whose id is not stored yet."""
    main = read_table(spark, folder, "flat_listings")
    return merge.inserted_rows(snapshot_batch(spark, folder, snapshot), main)


def rebuild_listings_from_history(spark: SparkSession, folder: str, table: str | None = None,
                                  quarantine: str | None = None) -> DataFrame:
    """Rebuild the table from every snapshot: each id's rows from its latest snapshot."""
    judged = workspace.stage(
        spark, normalize.judge_records(read_table(spark, folder, "listing_records"), locations(spark, folder))
    )
    rows, rejects = normalize.split_judged(judged)
    rejects.write.mode("overwrite").parquet(quarantine or workspace.job_folder(spark, "rejects"))
    table = table or workspace.job_folder(spark, "rebuilt")
    if versioned.current_version(spark, table) is None:
        versioned.create(spark, table)
    versioned.replace(spark, history.rebuild_from_history(rows), table)
    return versioned.read(spark, table).select(*LISTING_COLUMNS, "snapshot_ts")


def replace_listings_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the stored table with its own distinct rows, computed by reading it."""
    table = stored_table(spark, folder, table)
    current = versioned.read(spark, table, LISTING_SCHEMA)
    versioned.replace(spark, current.distinct(), table)
    return versioned.read(spark, table, LISTING_SCHEMA)


# Reference SQL for DuckDB: one snapshot's rows (the latest), and the jobs built on them.
def _tables_sql() -> dict[str, str]:
    from flatlens.operators.normalize import NORMALIZE_LISTINGS_SQL

    cols = ", ".join(LISTING_COLUMNS)
    batch = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
batch AS (SELECT {cols} FROM n WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM listing_records))"""
    return {
        "full_load_listings": batch + f"\nSELECT {cols} FROM batch",
        "refresh_listings": batch + f"""
SELECT {cols} FROM batch UNION
SELECT {cols} FROM flat_listings m WHERE m.id IS NULL OR m.id NOT IN (SELECT id FROM batch)""",
        "listings_absent_from_snapshot": batch + f"""
SELECT {cols} FROM flat_listings m WHERE m.id IS NULL OR m.id NOT IN (SELECT id FROM batch)""",
        "listings_seen_again": batch + f"""
SELECT {cols} FROM batch b WHERE EXISTS (SELECT 1 FROM flat_listings m WHERE m.id = b.id)""",
        "new_listings_in_snapshot": batch + f"""
SELECT {cols} FROM batch b WHERE NOT EXISTS (SELECT 1 FROM flat_listings m WHERE m.id = b.id)""",
        "replace_listings_table": f"SELECT DISTINCT {cols} FROM flat_listings",
    }


TABLES_SQL = _tables_sql()
FULL_LOAD_SQL = TABLES_SQL["full_load_listings"]
REFRESH_SQL = TABLES_SQL["refresh_listings"]
ABSENT_FROM_SNAPSHOT_SQL = TABLES_SQL["listings_absent_from_snapshot"]
SEEN_AGAIN_SQL = TABLES_SQL["listings_seen_again"]
NEW_IN_SNAPSHOT_SQL = TABLES_SQL["new_listings_in_snapshot"]
REPLACE_TABLE_SQL = TABLES_SQL["replace_listings_table"]
