"""Mines hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Each positive of an anchor asks for the best negatives within a window of scores,
and the windows of one anchor overlap.  Their upper limits cut the scores into
disjoint slots.  Tasks keep only the best few negatives of each slot, which are
merged over all tasks; the answer to a window is then read from its own slot
and those below it.

Anchors meet all rows in tiles of bounded size, so no task holds more than one
tile and the work spreads over any number of tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import workspace

TILE_NUMBERS = 1 << 19  # vector components on the longer side of a tile
LARGEST_SCORE = 2**63 - 1


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) with components ``floor(scale * x)``; one row for each usable id."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & (v > float("-inf")) & (v < float("inf")))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(finite)
    row = F.struct("label", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _tiles(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(anchors, rows, scores)`` over tiles that pair every anchor with every row of as many components."""
    widest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    length = max(4, TILE_NUMBERS // widest)
    sides = []
    for side, size in ((anchors, length // 4), (rows, length)):
        sides.append((side, max(1, math.ceil(side.count() / size))))
    (anchors, down), (rows, across) = sides

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    key = ["components", "down", "across"]
    left = anchors.withColumns({"components": F.size("vector"), "down": part(down), "across": each(across)})
    right = rows.withColumns({"components": F.size("vector"), "across": part(across), "down": each(down)})

    # New names for the columns of one side, which may come from the same table as the other.
    left = left.select(*[F.col(c).alias(c) for c in left.columns])
    names = pa.schema([(name.split()[0], pa.int64()) for name in schema.split(", ")])

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(compare(left, right, _scores(_matrix(left), _matrix(right)))) if len(left) and len(right) else []
        columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
        return pa.Table.from_arrays(columns, schema=names) if found else names.empty_table()

    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(tile, schema)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, cut to ``LARGEST_SCORE`` either way."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if np.abs(x).max() * np.abs(y).max() * x.shape[1] < 2**53:
        return (x @ y.T).astype(np.int64)
    exact = a.astype(object) @ b.T.astype(object)
    return np.clip(exact, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, ties going to smaller ids."""
    if len(rows) > k:
        found = scores[rows]
        rows = rows[found >= np.partition(found, len(rows) - k)[len(rows) - k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def _rank(df: DataFrame, by: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def closest_positives(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(anchor_id, other_id, score, rank): the ``k`` best other rows of each anchor's label."""

    def compare(left: pa.Table, right: pa.Table, scores: np.ndarray):
        ids, labels = right.column("vec_id").to_numpy(), right.column("label").to_numpy()
        for anchor, label, row in zip(left.column("vec_id").to_numpy(), left.column("label").to_numpy(), scores):
            best = _best(row, ids, np.flatnonzero((labels == label) & (ids != anchor)), k)
            yield np.full(len(best), anchor), ids[best], row[best]

    return _rank(_tiles(anchors, rows, compare, "anchor_id long, other_id long, score long"), ["anchor_id"], k)


def best_of_slots(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(anchor_id, slot, other_id, score, rank): the ``k`` best rows of other labels in each slot of scores.

    ``anchors`` has the ascending limits of its slots in ``limits``: slot i holds the
    scores above limit i up to limit i + 1.
    """

    def compare(left: pa.Table, right: pa.Table, scores: np.ndarray):
        ids, labels = right.column("vec_id").to_numpy(), right.column("label").to_numpy()
        sides = zip(left.column("vec_id").to_numpy(), left.column("label").to_numpy(), left.column("limits"), scores)
        for anchor, label, limits, row in sides:
            limits = np.array(limits.as_py())
            others = np.flatnonzero((labels != label) & (row > limits[0]) & (row <= limits[-1]))
            slots = np.searchsorted(limits, row[others]) - 1
            for slot in np.unique(slots):
                best = _best(row, ids, others[slots == slot], k)
                yield np.full(len(best), anchor), np.full(len(best), slot), ids[best], row[best]

    schema = "anchor_id long, slot long, other_id long, score long"
    return _rank(_tiles(anchors, rows, compare, schema), ["anchor_id", "slot"], k)


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``vectors``.

    ``vectors`` has (vec_id, embedding, label), and ``is_anchor`` tells the anchors among
    them.  A score is the inner product of two vectors with components
    ``floor(scale * x)``; higher scores come first, then smaller ids.  An anchor's
    positives are the best other rows of its label.  For each of them, the result
    holds the best rows of other labels that score between ``least_percent`` and
    ``most_percent`` of what the positive scores.

    Rows without an id or a label, and vectors that are NULL, empty, or hold a NULL or
    non-finite number, take no part.  Of several rows with one id, the one with the
    least label, then vector, counts.  Vectors of different lengths aren't compared.
    """
    rows = workspace.stage(spark, scaled_vectors(vectors, scale))
    anchors = rows.where(is_anchor)
    close = closest_positives(anchors, rows, positives)
    # No score lies between two percentages of a negative number, the lower one being the greater.
    windows = workspace.stage(spark, close.where("score >= 0").select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(CAST(score AS DECIMAL(20)) * {int(least_percent)} + 99) div 100").alias("least"),
        F.expr(f"CAST(score AS DECIMAL(20)) * {int(most_percent)} div 100").alias("most")))
    limits = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.array_union(F.array(F.min("least") - 1), F.collect_set("most"))).alias("limits"))
    best = best_of_slots(anchors.join(limits, "vec_id"), rows, negatives)
    # At most ``negatives`` for each of ``positives`` slots, from the highest slot down.
    merged = best.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "other_id"))).alias("best"))
    below = F.slice(F.filter("best", lambda n: -n["minus"] <= F.col("most")), 1, negatives)
    answers = windows.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score",
        F.posexplode(F.filter(below, lambda n: -n["minus"] >= F.col("least"))).alias("place", "negative"))
    return answers.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.other_id").alias("negative_id"),
        "positive_score", (-F.col("negative.minus")).alias("negative_score"))
