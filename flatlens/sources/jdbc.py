"""The listings table in a relational database, read and written over JDBC.

Reads are split into ``num_partitions`` range scans on ``id`` so each
executor task fetches its own slice.  Spark's range split sends rows below
the first boundary, rows with a NULL key and rows above the last boundary
to the first and last slices, so bounds narrower than the data (or stale
ones) change only the balance of the tasks, never the rows returned.
When no bounds are given they are taken from one ``MIN``/``MAX`` query the
database answers itself.

Writes insert from every partition of the DataFrame in batches.  The save
mode is Spark's: the default ``errorifexists`` fails, leaving the target as
it was, when the table already exists.  Replacing a table that the new
rows were computed from is :func:`replace_table`, which stages the rows
first because an overwrite would otherwise drop its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatlens.schema import LISTING_COLUMNS


def id_bounds(spark: SparkSession, url: str, table: str, column: str = "id",
              properties: dict | None = None) -> tuple[int, int] | None:
    """(min, max) of ``column`` in ``table``, computed by the database; None if it has no keys."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    if row is None or row[0] is None:  # by position: databases differ in the case of aliases
        return None
    return int(row[0]), int(row[1])


def read_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int = 8,
              lower: int | None = None, upper: int | None = None, column: str = "id",
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table`` in ``num_partitions`` parallel slices on ranges of ``column``.

    Bounds only place the slice boundaries: every stored row, NULL keys and
    repeated rows included, comes back exactly once whatever they are.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = id_bounds(spark, url, table, column, props)
        if bounds is None:
            return spark.read.jdbc(url, table, properties=props)
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if upper <= lower:
        upper = lower + 1
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper + 1,
                           numPartitions=num_partitions, properties=props)


def read_listings_jdbc(spark: SparkSession, url: str, table: str = "flat_listings", num_partitions: int = 8,
                       lower: int | None = None, upper: int | None = None,
                       properties: dict | None = None) -> DataFrame:
    """The stored listings table, in its column order, split on ``id`` ranges."""
    df = read_jdbc(spark, url, table, num_partitions, lower, upper, "id", properties)
    by_name = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_name[c]].alias(c) for c in LISTING_COLUMNS])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
               properties: dict | None = None, batch_size: int = 10_000,
               max_connections: int | None = None) -> None:
    """Insert ``df`` into ``table`` in batches from each partition.

    ``max_connections`` caps how many partitions write at once (Spark
    coalesces to it), so a large cluster does not open more connections
    than the database accepts.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if max_connections:
        props.setdefault("numPartitions", str(max_connections))
    df.write.jdbc(url, table, mode=mode, properties=props)


def write_listings_jdbc(spark: SparkSession, listings: DataFrame, url: str, table: str = "flat_listings",
                        mode: str = "errorifexists", properties: dict | None = None,
                        max_connections: int | None = None) -> DataFrame:
    """Write the listings rows into ``table`` and return what the target then holds."""
    write_jdbc(listings.select(*LISTING_COLUMNS), url, table, mode, properties, max_connections=max_connections)
    return read_listings_jdbc(spark, url, table, properties=properties)


def replace_table(spark: SparkSession, rows: DataFrame, url: str, table: str, staging: str,
                  properties: dict | None = None) -> DataFrame:
    """Replace ``table`` with ``rows``, which may be computed from ``table`` itself.

    The rows are written to the Parquet folder ``staging`` first (a
    location on the shared file system the caller owns), so the overwrite
    reads the staged copy rather than the table it truncates; the staged
    copy stays behind as the recovery point should the overwrite fail.
    """
    rows.write.mode("errorifexists").parquet(staging)
    write_jdbc(spark.read.parquet(staging), url, table, mode="overwrite", properties=properties)
    return read_jdbc(spark, url, table, properties=properties)
