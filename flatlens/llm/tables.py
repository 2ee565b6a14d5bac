"""The columns the corpus operators read, under fixed names and free of NULL text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of every row; NULL text reads as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def doc_key():
    """A join key of a row with doc_id and text, equal only for repeats of the row.

    It tells rows apart that share an id, and as a struct it also joins rows whose
    id is NULL.
    """
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_key`` is not among the keys (column ``key``) of ``rejected``; repeats count once."""
    keys = rejected.select(F.col("key").alias("_key")).distinct()
    # Merged, not broadcast: what is rejected grows with the corpus.  The join leaves repeats side by side.
    kept = docs.withColumn("_key", doc_key()).join(keys.hint("merge"), "_key", "left_anti")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of a batch stays small."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(start, rows)
