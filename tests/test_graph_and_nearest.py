"""Connected components, relisted-flat grouping and nearest-reference search on built rows,
each checked against a brute-force answer computed in plain Python."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import types as T

from flatlens.operators import components, nearest
from tests.oracle import assert_same_rows

LISTING_PART = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("house_num", T.StringType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("number_of_rooms", T.IntegerType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("district", T.StringType()),
    ]
)


def _brute_components(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), set()).add(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    # A long path (diameter 300), a star, random sparse edges and self loops.
    edges = [(i, i + 1) for i in range(1000, 1300)]
    edges += [(5000, 5000 + k) for k in range(1, 60)]
    edges += [(rng.randrange(20000, 20400), rng.randrange(20000, 20400)) for _ in range(300)]
    edges += [(7, 7), (8, 8), (8, 9)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in components.connected_components(spark, df).collect()}
    want = _brute_components(edges)
    assert got == {n: c for n, (c, _) in want.items()}


def _row(id_, street, house, floor, rooms, area, lat=None, lon=None, district=None):
    return (id_, street, house, floor, rooms, area, lat, lon, district)


def test_relisted_flat_components_on_built_rows(spark):
    rows = [
        # Chain 10.0 - 10.9 - 11.8 - 12.8 links ids 1-4 though 1 and 4 differ by 2.8 m².
        _row(1, "A", "1", 2, 3, 10.0), _row(2, "A", "1", 2, 3, 10.9), _row(3, "A", "1", 2, 3, 11.8),
        _row(4, "A", "1", 2, 3, 12.8),
        # 14.9 is 2.1 m² away: alone.
        _row(5, "A", "1", 2, 3, 14.9),
        # Exactly 1.0 apart links; id 6 also has a row in another block, bridging to id 8.
        _row(6, "B", "2", 1, 1, 30.0), _row(7, "B", "2", 1, 1, 31.0),
        _row(6, "C", "3", 5, 2, 50.0), _row(8, "C", "3", 5, 2, 50.5), _row(8, "C", "3", 5, 2, 50.5),
        # Another floor, NULL fields and a NULL id never link.
        _row(9, "B", "2", 2, 1, 30.0), _row(10, "B", "2", None, 1, 30.0), _row(None, "B", "2", 1, 1, 30.0),
        _row(11, None, "2", 1, 1, 30.2),
        # One id twice in one block is not a pair.
        _row(12, "D", "4", 1, 1, 40.0), _row(12, "D", "4", 1, 1, 40.4),
    ]
    df = spark.createDataFrame(rows, LISTING_PART)
    got = {r.id: (r.component_id, r.size) for r in components.relisted_flat_components(spark, df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 6: (6, 3), 7: (6, 3), 8: (6, 3)}


def _haversine(a, b, c, d, r=6371.0088):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_impute_missing_district_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        # Clustered city points, a few far-away ones, and repeated coordinates.
        if i % 50 == 0:
            lat, lon = rng.uniform(-60, 60), rng.uniform(-170, 170)
        else:
            lat, lon = 53.9 + rng.gauss(0, 0.05), 27.56 + rng.gauss(0, 0.08)
        district = None if i % 4 == 0 else f"d{i % 7}"
        rows.append(_row(i, "S", "1", 1, 1, 50.0, lat, lon, district))
    rows.append(_row(1000, "S", "1", 1, 1, 50.0, rows[5][6], rows[5][7], None))
    rows.append(_row(1001, "S", "1", 1, 1, 50.0, rows[5][6], rows[5][7], "zz"))
    rows.append(_row(1002, "S", "1", 1, 1, 50.0, None, 27.5, None))
    rows.append(_row(4, "S", "1", 1, 1, 50.0, rows[4][6], rows[4][7], None))
    df = spark.createDataFrame(rows, LISTING_PART)
    got = {(r.id, r.lat, r.lon): (r.district, r.distance_km)
           for r in nearest.impute_missing_district(spark, df).collect()}
    usable = {(r[0], r[6], r[7], r[8]) for r in rows if r[0] is not None and r[6] is not None and r[7] is not None}
    refs = [u for u in usable if u[3] is not None]
    want = {}
    for t in {u[:3] for u in usable if u[3] is None}:
        best = min(refs, key=lambda r: (_haversine(t[1], t[2], r[1], r[2]), r[0], r[3]))
        want[t] = (best[3], _haversine(t[1], t[2], best[1], best[2]))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0], k
        assert math.isclose(got[k][1], want[k][1], rel_tol=1e-9, abs_tol=1e-9)


FLAT = T.StructType([LISTING_PART[c] for c in ("id", "number_of_rooms", "total_area", "lat", "lon")]
                    + [T.StructField("last_price", T.IntegerType())])


def _valued(rows, k):
    flats = [r for r in set(rows) if None not in r[:5] and r[2] > 0]
    found = []
    for f in flats:
        near = sorted((round(_haversine(f[3], f[4], r[3], r[4]), 3), r[5] / r[2]) for r in flats
                      if r[1] == f[1] and r[0] != f[0] and r[5] is not None)
        values = [v for km, v in near if km <= near[min(k, len(near)) - 1][0]]
        found.append((f[0], f[5], f[2], len(values), statistics.median(values) * f[2] if values else None))
    return found


def test_values_by_comparables_match_brute_force(spark):
    rng = random.Random(4)

    def flat(i, rooms, lat, lon):
        return (i, rooms, rng.choice([30.0, 40.0, 50.5]), lat, lon, rng.choice([None, *range(40_000, 90_000, 1_000)]))

    # Made-up flats: a crowded building, places a metre apart, a scattered city, and a few on other continents.
    rows = [flat(i, 1 + i % 2, 53.9, 27.5) for i in range(150)]
    rows += [flat(200 + i, 1, 53.91, 27.5 + i * 1e-5) for i in range(40)]
    rows += [flat(300 + i, 1 + i % 2, 53.9 + rng.gauss(0, 0.05), 27.56 + rng.gauss(0, 0.08)) for i in range(150)]
    rows += [flat(500 + i, 1, rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(6)]
    rows += [flat(600 + i, 3, 53.9, 27.5 + i) for i in range(4)] + [flat(700, 4, 1.0, 2.0)]
    # One id with many different rows, repeated rows, and rows that take no part.
    rows += [flat(7, 1, 53.9, 27.5 + i % 2 * 0.001) for i in range(30)] + rows[:5]
    rows += [(800, None, 30.0, 53.9, 27.5, 1), (801, 1, 0.0, 53.9, 27.5, 1), (None, 1, 30.0, 53.9, 27.5, 1),
             (802, 1, 30.0, None, 27.5, 1)]
    for k in (1, 10):
        got = nearest.value_by_comparables(spark, spark.createDataFrame(rows, FLAT), k)
        assert_same_rows(got.collect(), _valued(rows, k), f"k = {k}")


def test_far_targets_meet_few_places(spark):
    # Made-up places: a dense town of 3,000, seen from close by and from the other side of the earth.
    rng = random.Random(6)
    town = [(0, 53.9 + rng.gauss(0, 0.01), 27.5 + rng.gauss(0, 0.01), 1) for _ in range(3000)]
    away = [(0, 53.95, 27.6, 5), (0, -53.0, -150.0, 5), (0, 27.5, 53.9, 5), (0, 90.0, 0.0, 5)]
    near = nearest.nearest_places(spark, spark.createDataFrame(away, "kind int, lat double, lon double, needed int"),
                                  spark.createDataFrame(town, "kind int, lat double, lon double, weight int")).collect()
    for _, lat, lon, needed in away:
        met = sorted(r.distance_km for r in near if r.lat == lat)
        assert needed <= len(met) < 300
        best = sorted(_haversine(lat, lon, p[1], p[2]) for p in town)[:needed]
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(met, best))


def test_places_beyond_a_sure_one_are_left_out(spark):
    # Made-up places, both in one coarse cube with the target: one is 56 m away, the other much farther.
    near = nearest.nearest_places(
        spark, spark.createDataFrame([(0, 53.9116, 27.429, 1)], "kind int, lat double, lon double, needed int"),
        spark.createDataFrame([(0, 53.9121, 27.429, 1), (0, 53.9207, 27.4249, 1)], "kind int, lat double, lon double, weight int"))
    assert [r.place.lat for r in near.collect()] == [53.9121]


def test_nothing_to_compare_with(spark):
    empty = spark.createDataFrame([], FLAT)
    assert nearest.value_by_comparables(spark, empty).collect() == []
    alone = spark.createDataFrame([(1, 2, 50.0, 53.9, 27.5, 70_000)], FLAT)
    assert [tuple(r) for r in nearest.value_by_comparables(spark, alone).collect()] == [(1, 70_000, 50.0, 0, None)]
    assert nearest.impute_missing_district(spark, spark.createDataFrame([], LISTING_PART)).collect() == []
