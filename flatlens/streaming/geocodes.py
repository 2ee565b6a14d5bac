"""Keeping the address-to-location table current as geocoder responses arrive.

Resolution is a per-address aggregate that merges: the latest usable
response and the latest response of any kind.  As a streaming
aggregation its state is those two structs per address; each micro-batch
emits the addresses it touched, already resolved over every response so
far, and upserts them into a versioned location table by address.  New responses are
for addresses from all over the table, so each micro-batch writes it anew as a whole, in
as few files as its size needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flatlens import workspace
from flatlens.operators import geocode, merge
from flatlens.sources import versioned
from flatlens.streaming import sinks
from flatlens.streaming.sources import geocode_response_stream

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def create_location_table(spark: SparkSession, table: str) -> None:
    """Start an empty location table."""
    versioned.create(spark, table)
    versioned.replace(spark, spark.createDataFrame([], LOCATION_SCHEMA), table)


def read_locations(spark: SparkSession, table: str) -> DataFrame:
    """The current location table: (address, lat, lon, error)."""
    return versioned.read(spark, table, LOCATION_SCHEMA).select(*LOCATION_SCHEMA.names)


def upsert_locations(spark: SparkSession, resolved: DataFrame, table: str) -> None:
    """Replace the rows of the resolved addresses and keep the others, as a new version."""
    resolved = workspace.stage(spark, resolved.select(*LOCATION_SCHEMA.names))
    if not resolved.isEmpty():
        versioned.replace(spark, merge.upsert(read_locations(spark, table), resolved, keys=("address",)), table)


def start_location_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Resolve geocoder responses landing under ``source`` into the location table at ``table``.

    A replayed micro-batch emits the same resolved rows again, and the
    upsert by address makes applying them twice the same as once.
    """
    if versioned.current_version(spark, table) is None:
        create_location_table(spark, table)
    resolved = geocode.resolve_geocodes(geocode_response_stream(spark, source, max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_locations(batch.sparkSession, batch, table)

    return sinks.start(resolved, process, checkpoint, trigger, output_mode="update")
