"""Groups documents of equal text and keeps one of each group.

Documents are grouped by a 128-bit hash of their text.  The texts behind each
hash are then compared byte by byte, and documents whose different texts share a
hash are grouped by the text itself.

Only hashes and ids are joined.  Texts are shuffled once, after each task has
dropped its own copies, so a text that a third of all documents hold costs one row
per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_group(docs: DataFrame, same: list[str]) -> DataFrame:
    """``docs`` with the greatest id and the number of those that agree in the columns ``same``."""
    groups = docs.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return docs.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, docs: DataFrame,
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are equal when they agree after lower-casing A-Z; NULL text reads as empty.
    The greatest ``doc_id`` of a group stays, and ``text_sha256`` is that of the
    lower-cased text.  Rows that repeat both id and text are one document.  A document
    without an id stays only if no document with an id has its text.
    """
    texts = tables.texts(docs).select("doc_id", F.translate("text", UPPER, LOWER).alias("text"))
    texts = texts.withColumn("content", content_hash(F.col("text")))
    hashed = workspace.stage(
        spark, texts.select("doc_id", "content", F.sha2("text", 256).alias("text_sha256")).distinct())
    clashes = workspace.stage(
        spark, texts.select("content", "text").distinct().groupBy("content").count().where("count > 1").select("content"))
    if clashes.isEmpty():
        return _with_group(hashed, ["content"])
    clashing = texts.join(clashes, "content", "left_semi").select(
        "doc_id", "text", F.sha2("text", 256).alias("text_sha256")).distinct()
    return _with_group(hashed.join(clashes, "content", "left_anti"), ["content"]).unionByName(
        _with_group(clashing, ["text"]))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal text among all documents of ``folder``."""
    return exact_duplicates(spark, tables.documents(spark, folder))


# Reference SQL for DuckDB.
EXACT_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT doc_id, translate(coalesce(text, ''), '{UPPER}', '{LOWER}') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM d WINDOW same AS (PARTITION BY text)"""
