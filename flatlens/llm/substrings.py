"""Removes passages that repeat an earlier text, whole sentences at a time.

Every run of several consecutive sentences with at least 25 words is hashed: the
shortest such run from each sentence on, and the shortest up to each sentence.  A
run seen more than once stays where it comes first, by doc_id and place; the
sentences it covers elsewhere are removed.  Shorter repeats, such as a common
closing line, stay.  Longer sentences are cut up where the words say so, not by their
number from the start.  A passage is then cut alike wherever it stands, also in the middle of a
sentence or in text without any sentence ends; up to a few words at its ends may stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables

RUN_WORDS = 25
RUN_SENTENCES = 2

_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*\s*|[.!?\n]+\s*")
_WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+[ \t-\r]*")
LONG_SENTENCE = 12  # words
NEAR = 3
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def _cut(sentence: str) -> Iterator[str]:
    """The sentence, if it is long, cut after each word whose hash is the least among the three words on either side."""
    hashes = list(map(zlib.crc32, sentence.encode().lower().split()))
    words, start = None, 0
    for i in range(NEAR, len(hashes) - NEAR if len(hashes) > LONG_SENTENCE else 0):
        h = hashes[i]
        # Equal words in a row are cut as well, every few words.
        if hashes[i - 1] >= h <= hashes[i + 1] and h == min(hashes[i - NEAR:i + NEAR + 1]) and i - start >= NEAR:
            words = words or _WORD.findall(sentence)
            yield "".join(words[start:i + 1])
            start = i + 1
    yield "".join(words[start:]) if words else sentence


def sentences(text: str) -> list[str]:
    """The text cut after sentence ends and line feeds, and long sentences by their words; joined, they are the text."""
    found = []
    for sentence in _SENTENCE.findall(text):
        if len(sentence) > 2 * LONG_SENTENCE:
            found.extend(_cut(sentence))
        else:
            found.append(sentence)
    return found


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, hash) of the runs to look for; case of A-Z and white space don't count."""
    words = [s.encode().lower().split() for s in sentences(text)]
    n = len(words)
    if n < RUN_SENTENCES:
        return (np.empty(0, np.int64),) * 3
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words), np.uint64, n)
    so_far = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    each = np.arange(n)
    last = np.maximum(np.searchsorted(so_far, so_far[:-1] + RUN_WORDS) - 1, each + RUN_SENTENCES - 1)
    first = np.minimum(np.searchsorted(so_far, so_far[1:] - RUN_WORDS, "right") - 1, each - RUN_SENTENCES + 1)
    forward, backward = last < n, (first >= 0) & (so_far[1:] >= RUN_WORDS)
    starts, ends = np.divmod(np.unique(np.concatenate([(each * n + last)[forward], (first * n + each)[backward]])), n)
    # Differences of a polynomial's partial sums, moved to power 0, hash each run by its sentences alone.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n)[:n], dtype=np.uint64)])
    moved = (sums[ends + 1] - sums[starts]) * _powers(_UNBASE, n)[starts]
    moved ^= moved >> np.uint64(32)
    return starts, ends, moved.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tables.slices(batches):
        found = [runs(t.as_py()) for t in batch.column(2)]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows),
             *(pa.array(np.concatenate(c) if c else [], kind)
               for c, kind in zip(zip(*found), (pa.int32(), pa.int32(), pa.int64())))],
            ["doc_id", "text_hash", "first", "last", "run"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text, covered runs) to (doc_id, text without them, n_sentences, n_removed)."""
    for batch in tables.slices(batches):
        texts, totals, removed = [], [], []
        for text, covered in zip(batch.column("text"), batch.column("covered")):
            if not covered.is_valid:
                texts.append(text.as_py())
                totals.append(len(sentences(texts[-1])))
                removed.append(0)
                continue
            parts = sentences(text.as_py())
            keep = np.ones(len(parts), bool)
            for run in covered.as_py():
                keep[run["first"]:run["last"] + 1] = False
            texts.append("".join(p for p, k in zip(parts, keep) if k))
            totals.append(len(parts))
            removed.append(int(len(parts) - keep.sum()))
        fresh = {"text": pa.array(texts, pa.string()), "n_sentences": pa.array(totals, pa.int64()),
                 "n_removed": pa.array(removed, pa.int64())}
        names = [n for n in batch.schema.names if n != "covered"]
        yield pa.RecordBatch.from_arrays([fresh.get(n, batch.column(n)) for n in names], names)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, with_row: bool = False) -> DataFrame:
    """Every row of ``docs`` as (doc_id, text, n_sentences, n_removed), without repeated passages.

    ``with_row`` adds the row's other columns as a struct named ``row``.
    A text that repeats others from end to end becomes empty; its row stays.  A NULL
    text reads as empty.  Rows with the same id and text count as one document and
    are treated alike.  Rows without an id come before all others.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"),
                        *([F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row")] if with_row else []))
    carried = ["row"] if with_row else []
    found = workspace.stage(spark, keyed.select("doc_id", "text_hash", "text").mapInArrow(
        _runs, "doc_id long, text_hash long, first int, last int, run long"))
    # Staged, here and below, so that each join reads two plain tables and Spark can split a run with many copies.
    repeated = workspace.stage(spark, found.groupBy("run").count().where("count > 1").select("run"))
    # Merged, not broadcast: these tables grow with the corpus.
    copies = workspace.stage(spark, found.join(repeated.hint("merge"), "run"))
    place = F.struct("doc_id", "text_hash", "first")
    origins = workspace.stage(spark, copies.groupBy("run").agg(F.min(place).alias("origin")))
    covered = copies.join(origins, "run").where(place != F.col("origin")).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("covered"))
    keys = covered.select(F.struct("doc_id", "text_hash").alias("key"), "covered")
    marked = keyed.withColumn("key", F.struct("doc_id", "text_hash")).join(keys.hint("merge"), "key", "left").select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_sentences"), F.lit(0).cast("long").alias("n_removed"),
        *carried, "covered")
    return marked.mapInArrow(_without_repeats, marked.drop("covered").schema)


def deduplicate_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` without passages that repeat earlier ones."""
    return remove_repeated_passages(spark, tables.documents(spark, folder))
