"""Stored geocoder answers → one location per address.

Addresses are resolved by a join against stored responses rather than by
calling a service per row.  Each response is classified once; the latest
usable answer per address wins.  Both steps are hash aggregates with
map-side combine, so an address asked for very often (a hot key) is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens.functions.geo import parse_position

# Just the part of a response body the resolution reads.
_BODY_SCHEMA = (
    "struct<response:struct<GeoObjectCollection:struct<"
    "featureMember:array<struct<GeoObject:struct<Point:struct<pos:string>>>>>>>"
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` ('ok', 'not_found', 'bad_body', 'http_error'), ``lat`` and ``lon``.

    'ok' needs status 200 and a JSON body whose first candidate has a
    position ``"<lon> <lat>"``; the position is split on one space and the
    numbers swapped into (lat, lon).  A cut-off body parses to nothing and
    counts as 'bad_body'.
    """
    members = F.from_json(F.col("body"), _BODY_SCHEMA)["response"]["GeoObjectCollection"]["featureMember"]
    step = responses.withColumn("_members", members)
    step = step.withColumns(
        {
            "_pos": F.get(F.col("_members"), 0)["GeoObject"]["Point"]["pos"],
            "_empty": F.col("_members").isNotNull() & (F.size(F.col("_members")) == 0),
        }
    )
    lat, lon = parse_position(F.col("_pos"))
    step = step.withColumns({"_lat": lat, "_lon": lon})
    outcome = (
        F.when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("_lat").isNotNull(), F.lit("ok"))
        .when(F.col("_empty"), F.lit("not_found"))
        .otherwise(F.lit("bad_body"))
    )
    ok = outcome == "ok"
    return step.select(
        *responses.columns,
        outcome.alias("outcome"),
        F.when(ok, F.col("_lat")).alias("lat"),
        F.when(ok, F.col("_lon")).alias("lon"),
    )


def _latest(cond: Column | None, *payload: str) -> Column:
    order = F.struct("requested_at", "request_id", *payload)
    return F.max(order if cond is None else F.when(cond, order))


def resolve_geocodes(responses: DataFrame) -> DataFrame:
    """One row per address: (address, lat, lon, error).

    Of the usable responses the latest (requested_at, then request_id) gives
    the coordinates; with none, ``error`` is the outcome of the address's
    latest response.
    """
    classified = classify_responses(responses)
    agg = classified.groupBy("address").agg(
        _latest(F.col("outcome") == "ok", "lat", "lon").alias("good"),
        _latest(None, "outcome").alias("last"),
    )
    return agg.select(
        "address",
        F.col("good.lat").alias("lat"),
        F.col("good.lon").alias("lon"),
        F.when(F.col("good").isNull(), F.col("last.outcome")).alias("error"),
    )


def geocode_failure_report(responses: DataFrame) -> DataFrame:
    """Requests and distinct addresses per (status, outcome)."""
    return (
        classify_responses(responses)
        .groupBy("status", "outcome")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("address").alias("addresses"))
    )


def latest_locations(responses: DataFrame) -> DataFrame:
    """Usable locations only: (address, lat, lon)."""
    return resolve_geocodes(responses).where(F.col("lat").isNotNull()).select("address", "lat", "lon")


# Reference SQL for DuckDB over the table ``geocode_responses``.
RESOLVE_GEOCODES_SQL = r"""
WITH c AS (
  SELECT *,
    try(json_extract_string(body, '$.response.GeoObjectCollection.featureMember[0].GeoObject.Point.pos')) AS pos,
    try(json_array_length(json_extract(body, '$.response.GeoObjectCollection.featureMember'))) AS n_members,
    try(json_valid(body)) AS ok_json
  FROM geocode_responses
), k AS (
  SELECT *,
    CASE WHEN ok_json THEN TRY_CAST(split_part(pos, ' ', 2) AS DOUBLE) END AS plat,
    CASE WHEN ok_json THEN TRY_CAST(split_part(pos, ' ', 1) AS DOUBLE) END AS plon,
    len(string_split(pos, ' ')) AS n_parts
  FROM c
), o AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN n_parts = 2 AND plat IS NOT NULL AND plon IS NOT NULL THEN 'ok'
         WHEN ok_json AND n_members = 0 THEN 'not_found'
         ELSE 'bad_body' END AS outcome
  FROM k
)
SELECT address,
  max_by(CASE WHEN outcome = 'ok' THEN plat END, CASE WHEN outcome = 'ok' THEN (requested_at, request_id) END) AS lat,
  max_by(CASE WHEN outcome = 'ok' THEN plon END, CASE WHEN outcome = 'ok' THEN (requested_at, request_id) END) AS lon,
  CASE WHEN count(*) FILTER (WHERE outcome = 'ok') = 0 THEN max_by(outcome, (requested_at, request_id)) END AS error
FROM o
GROUP BY address
"""

GEOCODE_FAILURE_REPORT_SQL = r"""
WITH c AS (
  SELECT *,
    try(json_extract_string(body, '$.response.GeoObjectCollection.featureMember[0].GeoObject.Point.pos')) AS pos,
    try(json_array_length(json_extract(body, '$.response.GeoObjectCollection.featureMember'))) AS n_members,
    try(json_valid(body)) AS ok_json
  FROM geocode_responses
), o AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN ok_json AND len(string_split(pos, ' ')) = 2
              AND TRY_CAST(split_part(pos, ' ', 1) AS DOUBLE) IS NOT NULL
              AND TRY_CAST(split_part(pos, ' ', 2) AS DOUBLE) IS NOT NULL THEN 'ok'
         WHEN ok_json AND n_members = 0 THEN 'not_found'
         ELSE 'bad_body' END AS outcome
  FROM c
)
SELECT status, outcome, count(*)::BIGINT AS requests, count(DISTINCT address)::BIGINT AS addresses
FROM o GROUP BY status, outcome
"""
