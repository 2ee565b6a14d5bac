"""Groups documents whose word shingles overlap by three quarters or more.

MinHash with odd sketches.  A document's set of five-word shingles gives 128
MinHash samples.  Bands of four samples bring similar documents together: a pair
at the threshold misses all 32 bands about once in 200,000 times.  The samples
also fold into a 512-bit parity bitmap, the odd sketch; the number of bits in
which two sketches differ tells how many samples differ, which rules out most pairs of
a band without touching their sets.  What remains is confirmed on the full sets.

Groups of copies stay cheap.  Documents with equal sets are one class and only its
least id takes part.  Within a band's bucket the confirmed links are searched
breadth-first, so a bucket yields at most one link per member, not one per pair.
Buckets with the same members are searched once.  A bucket too large for one
task is cut into chunks, and every two chunks are searched together, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables
from flatlens.operators.components import connected_components

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 32, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Links need ``OVERLAP[0] * intersection >= OVERLAP[1] * union``.
OVERLAP = (100, 75)
#: Sketches may differ in as many bits as samples of pairs at the threshold do, plus five standard deviations.
MOST_DIFFERENT_BITS = int(2 * (SAMPLES * 0.25 + 5 * (SAMPLES * 0.25 * 0.75) ** 0.5))
#: Members of a bucket that are compared in one piece; two such chunks meet in one task.
CHUNK = 2000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of all words together if there are fewer."""
    words = text.encode().lower().split()  # lowers A-Z and cuts at ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i:i + len(runs)])
    return np.unique(runs)


def samples(shingle_set: np.ndarray) -> np.ndarray:
    """The set's MinHash samples."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingle_set), 2048):  # bounds the table of products
        np.minimum(least, (shingle_set[start:start + 2048, None] * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band, equal for sets that agree in all its samples."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_SAMPLES).T:
        keys = _mixed(keys * _MIX + column)
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Bitmap in which a bit is set if an odd number of samples falls on it."""
    places = _mixed(least + np.arange(SAMPLES, dtype=np.uint64) * _MIX) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


_SKETCHES = "doc_id long, text_hash long, n_shingles long, set_high long, set_low long, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        rows = []
        for text in batch.column(2):
            found = shingles(text.as_py())
            high, low = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64).tolist()
            rows.append((len(found), high, low, band_keys(samples(found)) if len(found) else []))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *map(pa.array, columns, kinds)],
            ["doc_id", "text_hash", "n_shingles", "set_high", "set_low", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (unit, member, text) to (unit, member, shingle hashes, odd sketch)."""
    for batch in tables.slices(batches):
        sets = [shingles(t.as_py()) for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([odd_sketch(samples(s)).tobytes() for s in sets], pa.binary())],
            ["unit", "member", "shingles", "sketch"])


def search(ids: list[int], sets: list[np.ndarray], sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Confirmed links that connect all members which any chain of confirmed links connects."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    present = np.zeros(codes.max() + 1, bool)
    waiting, queue = np.arange(len(ids)), []
    while len(waiting):
        if not queue:
            queue, waiting = [waiting[0]], waiting[1:]
        at = queue.pop()
        differ = np.bitwise_count(sketches[waiting] ^ sketches[at]).sum(axis=1)
        own = codes[ends[at] - sizes[at]:ends[at]]
        present[own] = True
        near = []
        for i in np.flatnonzero(differ <= MOST_DIFFERENT_BITS):
            other = waiting[i]
            common = np.count_nonzero(present[codes[ends[other] - sizes[other]:ends[other]]])
            if OVERLAP[0] * common >= OVERLAP[1] * (sizes[at] + sizes[other] - common):
                near.append(i)
                yield ids[at], ids[other]
        present[own] = False
        queue.extend(waiting[near])
        waiting = np.delete(waiting, near)


def by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, from batches ordered by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        units = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1), len(units)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                if held and held[0].column(0)[0].as_py() != units[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in by_unit(batches):
        unit = unit.take(np.unique(unit.column("member").to_numpy(), return_index=True)[1])  # repeated rows count once
        sets = [np.frombuffer(s, np.uint64) for s in unit.column("shingles").to_pylist()]
        sketches = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), np.uint64).reshape(len(sets), -1)
        links = list(search(unit.column("member").to_pylist(), sets, sketches))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["src", "dst"])


def comparison_units(keys: DataFrame, member: str, chunk: int = CHUNK) -> DataFrame:
    """(unit, ``member``) such that any two members with a common key meet in a unit.

    ``keys`` holds distinct (key, ``member``) rows.  Keys of one member are dropped, and of keys
    with the same members all but one.  A key with up to ``chunk`` members is one unit.
    """
    buckets = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(member)).alias("x"), F.bit_xor(F.hash(member)).alias("y"))
    needed = buckets.where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    chunks = F.ceil(F.col("n") / chunk)
    mine = F.pmod(F.xxhash64(member, F.lit(1)), chunks)
    return keys.join(needed.select("key", "n"), "key").withColumn("mine", mine).withColumn(
        "other", F.explode(F.sequence(F.lit(0), chunks - 1))).select(
        F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("unit"), member)


def near_duplicates(spark: SparkSession, docs: DataFrame, with_key: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.75, and grouped by chains of links; ``component_id``
    is the least id of the group, whose document is the one kept.  A text with
    fewer than five words is one shingle.  A NULL, empty or blank text has none and
    stays alone.  Repeats of a row count as one document; different texts that share
    an id are grouped apart.  A row without an id gets no component and is kept.
    Other columns are ignored.  ``with_key`` adds the row's ``tables.doc_key`` as ``key``.
    """
    keyed = tables.texts(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = workspace.stage(spark, keyed.mapInArrow(_sketch, _SKETCHES))
    member = F.xxhash64("doc_id", "text_hash").alias("member")
    # Equal sets have equal bands, so those of any row will do.
    classes = workspace.stage(spark, sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "set_high", "set_low").agg(F.min(F.struct("doc_id", "text_hash")).alias("least"), F.first("bands").alias("bands")
    ).select("set_high", "set_low", "least.*", "bands").withColumn("member", member).withColumnRenamed("doc_id", "least_id"))
    keys = classes.select(F.explode(F.array_distinct("bands")).alias("key"), "member")
    units = workspace.stage(spark, comparison_units(keys, "member"))
    # Merged, not broadcast: the units grow with the corpus.
    sets = keyed.select(member, "text").join(units.hint("merge"), "member").select("unit", "member", "text").mapInArrow(
        _with_sets, "unit long, member long, shingles binary, sketch binary")
    links = workspace.stage(
        spark, sets.repartition("unit").sortWithinPartitions("unit").mapInArrow(_links, "src long, dst long"))
    # Staged, so that the join by group reads two plain tables and Spark can split a large group.
    linked = workspace.stage(spark, connected_components(spark, links).withColumnRenamed("node", "member").join(
        classes.select("member", "least_id"), "member"))
    names = workspace.stage(spark, linked.groupBy("component").agg(F.min("least_id").alias("group_id")))
    groups = linked.join(names, "component").select("member", "group_id")
    grouped = classes.join(groups, "member", "left").select(
        "set_high", "set_low", F.coalesce("group_id", "least_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return sketches.join(grouped, ["set_high", "set_low"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        *([F.struct("doc_id", "text_hash").alias("key")] if with_key else [])
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of ``folder``."""
    return near_duplicates(spark, tables.documents(spark, folder))
