"""Price model, clustering, sketches and sampling checked against brute force.

The least-squares fit is restated with numpy over the same training rows;
approximate quantiles and heavy hitters are checked against exact ranks and
counts computed in plain Python; the sample is checked for its error bound,
reproducibility and that it returns rows of the table unchanged.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from flatlens.operators.models import PRICE_TERMS
from flatlens.plans import models as model_jobs

SUBSETS = ["sf0.01", "odd"]


def _table(folder: str, name: str):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cols = [c[0] for c in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _training(folder: str):
    cols, rows = _table(folder, "flat_listings")
    idx = {c: i for i, c in enumerate(cols)}
    need = ["last_price", *PRICE_TERMS]
    kept = sorted({r for r in rows if all(r[idx[c]] is not None for c in need)}, key=repr)
    x = np.array([[1.0] + [float(r[idx[t]]) for t in PRICE_TERMS] for r in kept])
    y = np.array([float(r[idx["last_price"]]) for r in kept])
    return cols, kept, x, y


@pytest.mark.parametrize("subset", SUBSETS)
def test_price_model_matches_least_squares(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    _, _, x, y = _training(folder)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ beta
    r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["term"]: r for r in model_jobs.hedonic_price_model(spark, folder).collect()}
    assert list(got) == ["intercept", *PRICE_TERMS]
    for term, b in zip(["intercept", *PRICE_TERMS], beta):
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-6, abs_tol=1e-4), term
        assert math.isclose(got[term]["r2"], r2, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("subset", SUBSETS)
def test_underpriced_rows_are_below_two_sigma(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    cols, kept, x, y = _training(folder)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s = resid.std()
    expected = sorted(repr(r) for r, e in zip(kept, resid) if e < -2 * s)
    out = model_jobs.underpriced_listings(spark, folder)
    assert out.columns == cols + ["predicted", "residual"]
    rows = out.collect()
    assert sorted(repr(tuple(r)[: len(cols)]) for r in rows) == expected
    for r in rows:
        assert math.isclose(r["residual"], r["last_price"] - r["predicted"], rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("subset", SUBSETS)
def test_location_clusters_cover_every_located_listing(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    cols, rows = _table(folder, "flat_listings")
    idx = {c: i for i, c in enumerate(cols)}
    located = {r for r in rows if r[idx["id"]] is not None and r[idx["lat"]] is not None and r[idx["lon"]] is not None}
    out = model_jobs.location_clusters(spark, folder, k=4).collect()
    assert len(out) == len(located)
    sizes = Counter(r["cluster"] for r in out)
    assert all(r["cluster_listings"] == sizes[r["cluster"]] for r in out)
    assert set(sizes) <= set(range(4))
    for r in out:
        # every listing sits at least as close to its own centre as to any other
        own = (r["lat"] - r["centre_lat"]) ** 2 + (r["lon"] - r["centre_lon"]) ** 2
        others = {(o["centre_lat"], o["centre_lon"]) for o in out}
        assert all(own <= (r["lat"] - a) ** 2 + (r["lon"] - b) ** 2 + 1e-9 for a, b in others)


@pytest.mark.parametrize("subset", SUBSETS)
def test_quartile_ranks_within_one_percent(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    cols, rows = _table(folder, "flat_listings")
    idx = {c: i for i, c in enumerate(cols)}
    groups: dict = {}
    for r in rows:
        p, a = r[idx["last_price"]], r[idx["total_area"]]
        if p is not None and a is not None and a > 0:
            groups.setdefault(r[idx["district"]], []).append(p / a)
    got = {r["district"]: r for r in model_jobs.approx_price_per_sqm_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for district, values in groups.items():
        values.sort()
        n = len(values)
        assert got[district]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            target = math.ceil(q * n)
            v = got[district][col]
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (district, col)


@pytest.mark.parametrize("subset", SUBSETS)
def test_stratified_sample_bounds_and_repeatability(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    cols, rows = _table(folder, "flat_listings")
    idx = {c: i for i, c in enumerate(cols)}
    f = 0.3
    first = [tuple(r) for r in model_jobs.stratified_listing_sample(spark, folder, fraction=f, seed=5).collect()]
    again = [tuple(r) for r in model_jobs.stratified_listing_sample(spark, folder, fraction=f, seed=5).collect()]
    assert sorted(first, key=repr) == sorted(again, key=repr)
    remaining = Counter(rows)
    for r in first:
        assert remaining[r] > 0
        remaining[r] -= 1
    per = Counter(r[idx["district"]] for r in rows)
    kept = Counter(r[idx["district"]] for r in first)
    for d, n in per.items():
        assert abs(kept[d] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, d


@pytest.mark.parametrize("subset", SUBSETS)
def test_heavy_ids_against_exact_counts(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    cols, rows = _table(folder, "listing_records")
    p = cols.index("payload")
    counts: Counter = Counter()
    for r in rows:
        try:
            rec = json.loads(r[p])
        except ValueError:
            continue
        if isinstance(rec, dict) and rec.get("id") is not None:
            counts[str(rec["id"])] += 1
    total = sum(counts.values())
    phi = 0.01
    got = {r["id"]: r["count"] for r in model_jobs.approx_heavy_listing_ids(spark, folder, phi).collect()}
    assert {i for i, c in counts.items() if c >= phi * total} <= set(got)
    assert all(counts[i] >= phi * total / 2 for i in got)
    assert all(abs(got[i] - counts[i]) <= 0.001 * total for i in got)


@pytest.mark.parametrize("subset", SUBSETS)
def test_approx_distinct_listings_per_day_within_five_percent(spark, data_dir, subset):
    from flatlens.plans import history as history_jobs

    folder = f"{data_dir}/{subset}"
    exact = {r["day"]: r["active"] for r in history_jobs.daily_supply(spark, folder).collect()}
    approx = {r["day"]: r["listings"] for r in history_jobs.approx_distinct_listings_per_day(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_stratified_sample_does_not_depend_on_file_splits(spark, scratch):
    from flatlens.operators import sketches

    spark.range(60_000).selectExpr("id", "'a' AS district").coalesce(1).write.option(
        "parquet.block.size", 64 * 1024).parquet(f"{scratch}/t")
    kept = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "32k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = sketches.stratified_sample(spark.read.parquet(f"{scratch}/t"), "district", 0.1, 3)
        kept.append((rows.rdd.getNumPartitions(), sorted(r.id for r in rows.collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept[0][0] < kept[1][0] and kept[0][1] == kept[1][1] and 5_000 < len(kept[0][1]) < 7_000
