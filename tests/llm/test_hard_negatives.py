"""Hard negatives against a search that compares every pair in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from flatlens.llm import hard_negatives as H
from tests.oracle import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label long, score long, rank string"


def _expected(rows):
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (math.inf,)), (label, [math.floor(256 * x) for x in v]))
    found = []
    for anchor in (i for i in usable if i % 5 == 0):
        label, v = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label)
                        for i, (other, w) in usable.items() if i != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            near = [(-n, i) for n, i, same in scores if not same and -50 * p <= -100 * n <= -95 * p][:3]
            found += [(anchor, positive, k + 1, i, -p, n) for k, (n, i) in enumerate(near)]
    return found


def _rows(scale: float, spread: float, n: int = 300):
    """Made-up vectors around a common direction, many of them equal, and odd ones."""
    rng = random.Random(3)
    rows = [(i, [scale * (1 + rng.gauss(0, spread)) for _ in range(4)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[i % 3][1], i % 4) for i in range(60)]
    odd = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf, 1.0, 1.0, 1.0], [scale, scale],
           [scale / 2, scale], [-scale] * 4]
    rows += [(1000 + i, v, label) for i, v in enumerate(odd) for label in (0, 1, None)]
    return rows + [(None, [scale] * 4, 1), rows[5], (7, [scale] * 4, 0)]


@pytest.mark.parametrize("tile", [H.TILE_NUMBERS, 64], ids=["one tile", "many tiles"])
@pytest.mark.parametrize("scale, spread", [(0.1, 0.9), (0.01, 0.5), (1e6, 0.5)], ids=["spread", "ties", "large"])
def test_negatives_match_all_pairs(spark, monkeypatch, scale, spread, tile):
    monkeypatch.setattr(H, "TILE_NUMBERS", tile)
    rows = _rows(scale, spread)
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = H.hard_negatives(spark, vectors, F.col("vec_id") % 5 == 0)
    expected = _expected(rows)
    assert len(expected) > 100
    assert_same_rows(got.collect(), expected)


def test_no_vectors_or_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(spark, empty, F.lit(True)).collect() == []
    some = spark.createDataFrame([(1, [1.0], 0, 1, "x"), (2, [1.0], 1, 1, "x")], SCHEMA)
    assert H.hard_negatives(spark, some, F.lit(False)).collect() == []
    assert H.hard_negatives(spark, some, F.lit(True)).collect() == []
