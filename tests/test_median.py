"""Exact medians per group against a plain-Python median.

Small tables fill a single range of values; the second case keeps eight ranges,
so that groups are spread over several.
"""

from __future__ import annotations

import random
import statistics

import pytest

from flatlens.operators.medians import exact_median


def _rows():
    rng = random.Random(7)
    rows = []
    # A hot group holding most rows: repeats, a tight cluster and a wide tail.
    for _ in range(4000):
        rows.append(("hot", float(rng.randint(1, 300))))
    for _ in range(1500):
        rows.append(("hot", 1000.0 + rng.random() * 1e-6))
    for _ in range(50):
        rows.append(("hot", rng.uniform(-1e9, 1e9)))
    rows += [(None, 5.0), (None, 1.0), (None, 3.0), (None, 3.0)]
    rows += [("single", 42.0)]
    rows += [("same", 7.5)] * 9
    rows += [("even", x) for x in (4.0, -2.0, 10.0, 1.0, 3.5, 3.5)]
    rows += [("spread", x) for x in (1e-300, 2e-300, 1.0, 1e300, -3.0, 0.0, 5e-324)]
    rows += [("hot", None), ("nothing", None)]
    rng.shuffle(rows)
    return rows


def _expected(rows):
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    return {g: (statistics.median(vs), len(vs), sum(vs) / len(vs)) for g, vs in by.items()}


@pytest.fixture(params=["true", "false"], ids=["one range", "eight ranges"])
def ranges(spark, request):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, request.param)
    yield
    spark.conf.unset(setting)


def test_exact_median_matches_python(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(4)
    got = {r["g"]: (r["med"], r["n"], r["avg"])
           for r in exact_median(df, ["g"], "v", "med", count="n", mean="avg").collect()}
    want = _expected(rows)
    assert got.keys() == want.keys()
    for g, (med, n, avg) in want.items():
        assert got[g][0] == med, (g, got[g][0], med)
        assert got[g][1] == n
        assert got[g][2] == pytest.approx(avg, rel=1e-9, abs=1e-6)
