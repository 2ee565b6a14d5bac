"""Links and groups embeddings with a cosine similarity of 0.9 or more.

Cross-polytope hashing: a vector is turned by random signs and fast Hadamard
transforms, three times over, and hashed to the signed axis it then lies nearest
to.  A key joins three such hashes.  Each vector is also filed under the
keys in which one hash is replaced by its second-nearest axis, so that fewer
rotations reach the same recall.  Vectors that share a key are compared exactly,
in double precision; hashing only decides who is compared.

Equal vectors are one class that is compared once and counted with its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm.near_duplicates import by_unit, comparison_units
from flatlens.operators.components import connected_components

LEAST_COSINE = 0.9
TABLES, HASHES, TURNS = 24, 3, 3
BLOCK = 512


def fast_hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of the last axis, whose length is a power of two."""
    size, half = x.shape[-1], 1
    while half < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * half), 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(x.shape)
        half *= 2
    return x


def hash_keys(unit: np.ndarray) -> np.ndarray:
    """Keys of unit vectors: per table the nearest axes, then each hash's second choice."""
    n, size = unit.shape
    padded = np.zeros((n, 1 << max(1, (size - 1).bit_length())))
    padded[:, :size] = unit
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, HASHES, TURNS, padded.shape[1]))
    keys = np.empty((n, TABLES, 1 + HASHES), np.int64)
    for table in range(TABLES):
        best, second = [], []
        for hashed in range(HASHES):
            x = padded
            for turn in range(TURNS):
                x = fast_hadamard(x * signs[table, hashed, turn])
            axes = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            for choice, axis in ((best, axes[:, 0]), (second, axes[:, 1])):
                choice.append(2 * axis + (np.take_along_axis(x, axis[:, None], 1)[:, 0] > 0))
        for probe in range(1 + HASHES):
            key = np.full(n, size * TABLES + table)
            for hashed in range(HASHES):
                key = key * (2 * padded.shape[1]) + (second if probe == hashed + 1 else best)[hashed]
            keys[:, table, probe] = key
    return keys.reshape(n, -1)


def unit_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, unit vectors) for each length of vector, without those that have no direction."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        x = values.astype(np.float64).reshape(-1, size)
        largest = np.abs(x).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        x = x[usable] / largest[usable, None]
        yield rows[usable], x / np.linalg.norm(x, axis=1)[:, None]


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, unit in unit_vectors(batch.column(1)):
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(v.tobytes()) for v in unit), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.array(list(hash_keys(unit)), pa.list_(pa.int64())), pa.array([v.tobytes() for v in unit], pa.binary())],
                ["vec_id", "high", "low", "keys", "vector"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in by_unit(batches):
        ids, vectors = unit.column("vec_id").to_numpy(), unit.column("vector")
        sizes = pc.binary_length(vectors).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = np.frombuffer(b"".join(vectors.take(pa.array(rows)).to_pylist())).reshape(len(rows), -1)
            for start in range(0, len(x), BLOCK):
                a, b = np.nonzero(x[start:start + BLOCK] @ x.T >= LEAST_COSINE)
                a, b = ids[rows[a + start]], ids[rows[b]]
                yield pa.RecordBatch.from_arrays([pa.array(a[a < b]), pa.array(b[a < b])], ["src", "dst"])


def link_embeddings(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least 0.9;
    ``component_id`` is the least id that chains of links reach.  A vector that is
    NULL, empty or zero, or holds a NULL or non-finite number, links with nothing, and
    vectors of different lengths don't link.  Repeats of a row count once.  A row
    without an id has no links and no component, and is kept.
    """
    rows = vectors.select("vec_id", "embedding")
    hashed = workspace.stage(spark, rows.where("vec_id IS NOT NULL").mapInArrow(
        _hash, "vec_id long, high long, low long, keys array<long>, vector binary"))
    named = hashed.select("vec_id", "high", "low").distinct()
    classes = workspace.stage(
        spark, named.groupBy("high", "low").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("n")))
    least = hashed.join(classes.select("high", "low", F.col("least_id").alias("vec_id")), ["high", "low", "vec_id"],
                        "left_semi").dropDuplicates(["vec_id"])
    keys = least.select("vec_id", F.explode(F.array_distinct("keys")).alias("key"))
    units = workspace.stage(spark, comparison_units(keys, "vec_id"))
    compared = least.select("vec_id", "vector").join(units, "vec_id").select("unit", "vec_id", "vector")
    links = workspace.stage(spark, compared.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _links, "src long, dst long").distinct())
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    sizes = classes.select(F.col("least_id").alias("dst"), "n")
    linked = both.join(sizes, "dst").groupBy(F.col("src").alias("least_id")).agg(F.sum("n").alias("others"))
    groups = connected_components(spark, links).select(F.col("node").alias("least_id"), "component")
    of_class = classes.join(linked, "least_id", "left").join(groups, "least_id", "left").select(
        "high", "low", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "least_id").alias("component"))
    found = named.join(of_class, ["high", "low"]).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def link_stored_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links among all embeddings of ``folder``."""
    return link_embeddings(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
