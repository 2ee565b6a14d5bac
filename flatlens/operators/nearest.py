"""Exact nearest neighbours on the sphere, and what is built on them: missing districts and price estimates.

Places are unit vectors, whose chord grows with their distance on the sphere, and
a pyramid of cubes covers them: each level cuts a cube into 64, and holds for every cube
how many references lie in it.  The cube around a target that holds enough of
them bounds its search.  From there, the search goes down the pyramid.  At each level it
drops the cubes that are farther away than the best references known so far must be,
and cuts up the others, until few places are left to compare.  So a
target beside a crowded district, or on the far side of the earth, still meets only a few
dozen places.

Both sides are reduced to distinct places first, so a building listed a thousand times
is one place with a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.functions.geo import haversine_km
from flatlens.operators import merge
from flatlens.operators.medians import ranked_in_groups
from flatlens.schema import HOUSING

LEVELS = 14  # the finest cubes are 0.2 m wide
FEW = 8  # cubes with so few places are compared, not cut up
ROUNDING_KM = 0.0011  # distances that differ by less may be equal once rounded to metres
_PLACE = ["kind", "lat", "lon"]
_CUBE = ["kind", "level", "cx", "cy", "cz"]


def _on_sphere(df: DataFrame) -> DataFrame:
    phi, lmb = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(phi) * F.cos(lmb), "y": F.cos(phi) * F.sin(lmb), "z": F.sin(phi)})


def _index(x: Column) -> Column:
    """Which cube of its ``level`` a coordinate falls into."""
    return F.floor((x + 1) * F.pow(F.lit(4.0), "level") / 2)


def _length(term) -> Column:
    """The length of the vector whose components are ``term(x, low)``, given where the cube starts."""
    return F.sqrt(sum((F.pow(term(F.col(a), F.col(f"c{a}") * F.col("side") - 1), 2) for a in "xyz"), F.lit(0.0)))


def _gap() -> Column:
    """The straight distance from (x, y, z) to a cube that is ``side`` wide, 0 within it."""
    return _length(lambda x, low: F.greatest(low - x, x - low - F.col("side"), F.lit(0.0)))


def _with_bounds(cubes: DataFrame) -> DataFrame:
    """Add the least and greatest angle between (x, y, z) and points of the sphere in each cube.

    They follow from the nearest and farthest corners, and from the direction of the cube's
    centre, which is the sharper of the two on the far side of the sphere.
    """
    side = F.col("side")
    farthest = _length(lambda x, low: F.greatest(F.abs(x - low), F.abs(x - low - side)))
    cubes = cubes.withColumn("side", 2 / F.pow(F.lit(4.0), "level")).withColumn(
        "norm", F.greatest(_length(lambda x, low: low + side / 2), F.lit(1e-9)))
    apart = _length(lambda x, low: x - (low + side / 2) / F.col("norm"))
    across = _length(lambda x, low: x + (low + side / 2) / F.col("norm"))

    def angle(chord: Column) -> Column:
        return 2 * F.asin(F.least(chord / 2, F.lit(1.0)))

    centre, width = 2 * F.atan2(apart, across), angle(side * 3 ** 0.5)
    return cubes.withColumns({"near": F.greatest(angle(_gap()), centre - width),
                              "far": F.least(angle(farthest), centre + width)}).drop("side", "norm")


def _first_cubes(targets: DataFrame, cubes: DataFrame) -> DataFrame:
    """The cubes that can hold the references a target needs, one level above the one that holds enough of them.

    ``reach`` is the angle within which that many references lie for certain.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    own = targets.withColumn("level", levels).withColumns({f"c{a}": _index(F.col(a)) for a in "xyz"})
    columns = [*_PLACE, "needed", "x", "y", "z"]
    enough = F.max(F.when(F.col("weight") >= F.col("needed"), F.struct("level", "cx", "cy", "cz")))
    start = own.join(cubes, _CUBE, "left").groupBy(*columns).agg(enough.alias("own")).select(
        *columns, F.coalesce("own.level", F.lit(0)).alias("level"), *[F.col(f"own.c{a}").alias(f"c{a}") for a in "xyz"])
    # Without such a cube, all references are needed.
    start = _with_bounds(start).withColumn("far", F.coalesce("far", F.lit(4.0)))
    start = start.withColumn("level", F.greatest(F.col("level") - 1, F.lit(0))).drop("cx", "cy", "cz")
    start = start.withColumn("reach", F.col("far"))
    last = F.pow(F.lit(4.0), "level").cast("long")
    for a in "xyz":
        low, high = _index(F.col(a) - F.col("far")), _index(F.col(a) + F.col("far"))
        start = start.withColumn(f"c{a}", F.explode(F.sequence(F.greatest(low, F.lit(0)), F.least(high, last))))
    return start.select(*columns, "reach", "level", "cx", "cy", "cz").join(cubes, _CUBE)


def nearest_places(spark: SparkSession, targets: DataFrame, references: DataFrame,
                   radius_km: float = HOUSING.earth_radius_km) -> DataFrame:
    """Every reference place that may be among the nearest to a target, with its distance.

    ``targets`` has distinct (kind, lat, lon), and ``needed``, the weight of references
    wanted there.  ``references`` has distinct (kind, lat, lon), a ``weight`` and any
    other columns.  Only places of one kind are compared.  The result has the target's
    columns, ``distance_km``, and ``place``, a struct of the reference's columns.  It holds at least
    the nearest places whose weights add up to ``needed``, with all that are as far away as the last one to the metre,
    or all places of the kind if they weigh less.
    """
    placed = _on_sphere(workspace.stage(spark, references)).withColumn("place", F.struct(*references.columns))
    placed = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    placed = placed.select("kind", "level", *[_index(F.col(a)).alias(f"c{a}") for a in "xyz"], "place")
    cubes = workspace.stage(spark, placed.groupBy(*_CUBE).agg(
        F.sum("place.weight").alias("weight"), F.count(F.lit(1)).alias("places")))
    inside = cubes.select("kind", "level", *[F.floor(F.col(f"c{a}") / 4).alias(f"p{a}") for a in "xyz"],
                          "cx", "cy", "cz", "weight", "places")

    target = Window.partitionBy(*_PLACE)
    limit = F.col("reach") + ROUNDING_KM / radius_km
    found, open_cubes = [], _first_cubes(_on_sphere(targets), cubes)
    while True:
        # Cubes beyond the last level's reach needn't be brought together with the target's others.  The
        # straight distance, never more than the angle, is quick to tell; a filter on the bounds would work them out many times over.
        open_cubes = open_cubes.withColumn("side", 2 / F.pow(F.lit(4.0), "level")).where(_gap() <= limit)
        bounded = _with_bounds(open_cubes)
        within = F.sum("weight").over(target.orderBy("far").rangeBetween(Window.unboundedPreceding, 0))
        bounded = bounded.withColumn("within", within)
        reach = F.min(F.when(F.col("within") >= F.col("needed"), F.col("far"))).over(target)
        kept = bounded.withColumn("reach", F.least("reach", reach)).where(F.col("near") <= limit)
        kept = kept.withColumn("cut", (F.col("places") > FEW) & (F.col("level") < LEVELS - 1))
        kept = workspace.stage(spark, kept.withColumn("unfinished", F.max("cut").over(target)).drop(
            "near", "far", "within"))
        found.append(kept.where("NOT unfinished").select(*_PLACE, "needed", "reach", "level", "cx", "cy", "cz"))
        rest = kept.where("unfinished").drop("unfinished")
        if rest.isEmpty():
            break
        parents = rest.where("cut").select(*_PLACE, "needed", "x", "y", "z", "reach", (F.col("level") + 1).alias("level"),
                                           *[F.col(f"c{a}").alias(f"p{a}") for a in "xyz"])
        finer = parents.join(inside, ["kind", "level", "px", "py", "pz"]).drop("px", "py", "pz")
        open_cubes = finer.unionByName(rest.where("NOT cut").drop("cut"))
    near = merge.append_batches(spark, found, found[0].schema).join(placed, _CUBE)
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("place.lat"), F.col("place.lon"), radius_km)
    near = near.select(*_PLACE, "needed", "reach", distance.alias("distance_km"), "place")
    # Twice the rounding, as distances to the far side of the earth are a little less exact.
    return near.where(F.col("distance_km") <= F.col("reach") * radius_km + 2 * ROUNDING_KM).drop("reach")


def impute_missing_district(spark: SparkSession, listings: DataFrame,
                            radius_km: float = HOUSING.earth_radius_km) -> DataFrame:
    """(id, lat, lon, district, distance_km) for listing rows without a district.

    The district comes from the nearest listing that has one; ties go to
    the smaller id, then the smaller district text.
    """
    rows = listings.where("id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").withColumn("kind", F.lit(0))
    targets = rows.where("district IS NULL").select("id", *_PLACE).distinct()
    known = rows.where("district IS NOT NULL").groupBy(*_PLACE).agg(
        F.min(F.struct("id", "district")).alias("first"), F.lit(1).alias("weight"))
    near = nearest_places(spark, targets.select(*_PLACE, F.lit(1).alias("needed")).distinct(), known, radius_km)
    best = near.groupBy("lat", "lon").agg(F.min(F.struct("distance_km", "place.first")).alias("best"))
    return targets.join(best, ["lat", "lon"]).select(
        "id", "lat", "lon", F.col("best.first.district").alias("district"), F.col("best.distance_km").alias("distance_km"))


def value_by_comparables(spark: SparkSession, listings: DataFrame, k: int = 10,
                         radius_km: float = HOUSING.earth_radius_km) -> DataFrame:
    """(id, last_price, total_area, comparables, estimated_price) for every flat with a place, rooms and an area.

    A flat's comparables are the nearest ``k`` priced flats of other ids with as many
    rooms, and all others as far away as the last of them, to the metre.  The estimate is the median
    of their prices per square metre times the flat's area, NULL without comparables.
    Different rows of one id are each valued, and never by each other.

    Flats are compared with places, not with each other.  A place lists its prices in order, and a flat
    looks up only those ranks that can be the median of all its comparables.  So
    the flats of one large building look up a few prices each.
    """
    flats = listings.where(
        "id IS NOT NULL AND number_of_rooms IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND total_area > 0"
    ).distinct().withColumnRenamed("number_of_rooms", "kind")
    flats = workspace.stage(spark, flats.select("id", *_PLACE, "last_price", "total_area").withColumn(
        "flat", F.monotonically_increasing_id()))
    priced = flats.where("last_price IS NOT NULL").withColumn("value", F.col("last_price") / F.col("total_area"))
    values = workspace.stage(spark, ranked_in_groups(
        priced.select(*_PLACE, "value", "flat", "id"), _PLACE, ["value", "flat"]))
    own = values.groupBy("id", *_PLACE).agg(F.array_sort(F.collect_list("rank")).alias("own"))
    own_total = values.groupBy("id", "kind").agg(F.count(F.lit(1)).alias("n_own"))

    wanted = flats.join(own_total, ["id", "kind"], "left").groupBy(*_PLACE).agg(
        (F.lit(k) + F.coalesce(F.max("n_own"), F.lit(0))).alias("needed"))
    places = values.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("weight"))
    near = nearest_places(spark, wanted, places, radius_km).select(
        *_PLACE, F.round(F.round("distance_km", 3) * 1000).cast("long").alias("metres"), "needed", F.col("place.lat").alias("p_lat"),
        F.col("place.lon").alias("p_lon"), F.col("place.weight").alias("n"))
    # No flat needs places behind which the target's full need is already met.
    by_distance = Window.partitionBy(*_PLACE).orderBy("metres")
    nearer = F.coalesce(F.sum("n").over(by_distance.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    near = workspace.stage(spark, near.withColumn("nearer", nearer).where("nearer < needed"))

    own = own.withColumnsRenamed({"lat": "p_lat", "lon": "p_lon"})
    seen = flats.select("flat", "id", *_PLACE).join(near, _PLACE).join(own, ["id", "kind", "p_lat", "p_lon"], "left")
    seen = seen.select("flat", "id", "kind", "p_lat", "p_lon", "metres", "n",
                       F.coalesce("own", F.array().cast("array<long>")).alias("own"))
    flat = Window.partitionBy("flat")
    others = F.sum(F.col("n") - F.size("own")).over(flat.orderBy("metres").rangeBetween(Window.unboundedPreceding, -1))
    seen = seen.withColumn("nearer", F.coalesce(others, F.lit(0))).where(F.col("nearer") < k)
    seen = seen.withColumns({"total": F.sum("n").over(flat), "n_own": F.sum(F.size("own")).over(flat)})
    # The two middle places among the comparables, and the ranks here that may take one of them.
    count = F.col("total") - F.col("n_own")
    seen = seen.withColumns({"comparables": count, "low": F.floor((count + 1) / 2), "high": F.floor(count / 2) + 1})
    seen = seen.withColumns({
        "first": F.greatest(F.lit(1), F.col("low") - F.col("total") + F.col("n")),
        "last": F.least(F.col("n"), F.col("high") + F.col("n_own"))})
    below = F.col("first") - 1 - F.size(F.filter("own", lambda r: r < F.col("first")))
    seen = workspace.stage(spark, seen.where("comparables > 0").withColumn("below", F.sum(below).over(flat)))
    asked = seen.where("first <= last").select(
        "flat", "id", "kind", F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"), "comparables", "low", "high", "below",
        F.explode(F.sequence("first", "last")).alias("rank"))
    prices = values.select(*_PLACE, "rank", "value", F.col("id").alias("other_id"))
    middle = asked.join(prices, [*_PLACE, "rank"]).where("other_id <> id").groupBy(
        "flat", "comparables", "low", "high", "below").agg(F.array_sort(F.collect_list("value")).alias("values"))
    median = (F.get("values", F.col("low") - F.col("below") - 1) + F.get("values", F.col("high") - F.col("below") - 1)) / 2
    medians = middle.select("flat", "comparables", median.alias("median"))
    return flats.join(medians, "flat", "left").select(
        "id", "last_price", "total_area", F.coalesce("comparables", F.lit(0)).alias("comparables"),
        (F.col("median") * F.col("total_area")).alias("estimated_price"))


# DuckDB reference SQL: every target against every reference, nearest kept.
IMPUTE_MISSING_DISTRICT_SQL = """
WITH d AS (
  SELECT DISTINCT id, lat, lon, district FROM flat_listings
  WHERE id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), t AS (SELECT DISTINCT id, lat, lon FROM d WHERE district IS NULL),
r AS (SELECT id, lat, lon, district FROM d WHERE district IS NOT NULL),
c AS (
  SELECT t.id, t.lat, t.lon, r.district, r.id AS rid,
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - t.lat) / 2), 2)
      + cos(radians(t.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - t.lon) / 2), 2)))) AS distance_km
  FROM t, r
)
SELECT id, lat, lon, district, distance_km FROM c
QUALIFY row_number() OVER (PARTITION BY id, lat, lon ORDER BY distance_km, rid, district) = 1"""


# DuckDB reference SQL: every flat against every other one with as many rooms.
VALUE_BY_COMPARABLES_SQL = """
WITH f AS (
  SELECT row_number() OVER () AS flat, * FROM (SELECT DISTINCT * FROM flat_listings
    WHERE id IS NOT NULL AND number_of_rooms IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND total_area > 0)
), c AS (
  SELECT t.flat, r.last_price / r.total_area AS value, round(
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - t.lat) / 2), 2)
      + cos(radians(t.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - t.lon) / 2), 2)))), 3) AS km
  FROM f t JOIN f r ON r.number_of_rooms = t.number_of_rooms AND r.id <> t.id AND r.last_price IS NOT NULL
), m AS (
  SELECT flat, count(*) AS comparables, median(value) AS value
  FROM (SELECT * FROM c QUALIFY rank() OVER (PARTITION BY flat ORDER BY km) <= 10) GROUP BY flat
)
SELECT id, last_price, total_area, coalesce(comparables, 0) AS comparables, value * total_area AS estimated_price
FROM f LEFT JOIN m USING (flat)"""
