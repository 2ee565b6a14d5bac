"""Finds benchmark text in training documents, with Spark's own functions only.

A window of ten consecutive words of a benchmark item is looked for everywhere.
Documents are screened by winnowing: of the three runs of eight words within any
ten, the one with the least hash is the window's fingerprint.  Equal windows have
equal fingerprints, so every shared window survives the screen, while neighbouring
windows mostly share theirs, which leaves about half as many as there are words.  Only documents
that share a fingerprint with an item are then compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables

WINDOW = 10
RUN = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """The words of a text: A-Z lowered, and cut at every ASCII character that is neither letter nor digit."""
    plain = F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.filter(F.split(plain, " +"), lambda w: w != "")


def _runs(size: int, hashed) -> Column:
    """``hashed`` of every ``size`` consecutive elements of the column ``words``; empty if there are fewer."""
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return F.when(F.size("words") >= size, F.transform(starts, lambda i: hashed(F.slice("words", i, size)))).otherwise(
        F.array().cast("array<bigint>"))


def _fingerprints(rows: DataFrame, short: list[int]) -> DataFrame:
    """Adds ``fingerprint`` rows: the least run hash of each window, and all runs of the ``short`` sizes."""
    hashed = rows.withColumn("runs", _runs(RUN, F.xxhash64))
    ends = F.sequence(F.lit(1), F.size("runs") - (WINDOW - RUN))
    least = F.when(F.size("runs") > WINDOW - RUN, F.transform(ends, lambda i: F.least(
        *[F.element_at("runs", (i + k).cast("int")) for k in range(WINDOW - RUN + 1)])))
    marks = F.concat(F.coalesce(least, F.array().cast("array<bigint>")), *[_runs(n, F.xxhash64) for n in short])
    return hashed.withColumn("fingerprint", F.explode(F.array_distinct(marks))).drop("runs", "words")


def _windows(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Adds every window of the given sizes: its place, its size, and two independent hashes of its words."""
    def of_size(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))),
                          lambda i: i <= F.size("words") - n + 1)
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(n).alias("size"), F.xxhash64(F.slice("words", i, n)).alias("h1"),
            F.hash(F.slice("words", i, n)).alias("h2")))

    # The words themselves must not be needed after the explode: each window would carry them all.
    window = F.explode(F.flatten(F.array(*map(of_size, sizes)))).alias("w")
    return rows.select(*[c for c in rows.columns if c != "words"], window).select(
        *[c for c in rows.columns if c != "words"], "w.*")


def _covered(starts_and_sizes: Column) -> Column:
    """Number of places that sorted (at, size) intervals cover together."""
    return F.aggregate(
        starts_and_sizes, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, w: F.struct(
            (a["n"] + F.greatest(w["at"] + w["size"] - F.greatest(w["at"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], w["at"] + w["size"]).alias("end")),
        lambda a: a["n"].cast("long"))


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, with_key: bool = False) -> DataFrame:
    """How much of each document is benchmark text, and whose.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  An item's windows are its runs of ten words, or the whole item if it
    has fewer; a document's word is hit if it lies within any occurrence of a window.
    One row per row of ``docs``: doc_id, n_words, n_hit, n_items (items with windows
    in it), items_sha256 (of their ids, sorted as strings and comma-joined) and
    contaminated.  A NULL or empty text has no words: such documents aren't hit and
    such items hit nothing.  Rows that share an id are judged apart; repeated items
    count once.  An item with a NULL id hits words but isn't among the counted ids.
    ``with_key`` adds the row's ``tables.doc_key`` as ``key``.
    """
    benchmark = workspace.stage(spark, items.select("item_id", words(F.coalesce("text", F.lit(""))).alias("words"))
                                .where(F.size("words") > 0))
    # At most nine sizes, however many items there are.
    short = sorted(r.n for r in benchmark.where(F.size("words") < WINDOW).select(F.size("words").alias("n"))
                   .distinct().collect())
    long_items = benchmark.where(F.size("words") >= WINDOW)
    item_windows = _windows(long_items, [WINDOW])
    item_marks = _fingerprints(long_items, []).select("fingerprint")
    for n in short:
        of_size = benchmark.where(F.size("words") == n)
        item_windows = item_windows.unionByName(_windows(of_size, [n]))
        item_marks = item_marks.unionByName(of_size.select(F.xxhash64("words").alias("fingerprint")))
    item_windows = workspace.stage(spark, item_windows.select("item_id", "size", "h1", "h2").distinct())
    item_marks = workspace.stage(spark, item_marks.distinct())

    keyed = docs.select(tables.doc_key().alias("key"), words(F.coalesce("text", F.lit(""))).alias("words"))
    suspects = workspace.stage(
        spark, _fingerprints(keyed, short).join(item_marks, "fingerprint", "left_semi").select("key").distinct())
    hits = workspace.stage(
        spark, _windows(keyed.join(suspects, "key", "left_semi").dropDuplicates(["key"]), [*short, WINDOW])
        .join(item_windows.select("size", "h1", "h2").distinct(), ["size", "h1", "h2"], "left_semi"))
    hit_words = hits.groupBy("key").agg(
        _covered(F.array_sort(F.collect_list(F.struct("at", "size")))).alias("n_hit"))
    found = hits.select("key", "size", "h1", "h2").distinct().join(item_windows, ["size", "h1", "h2"])
    hit_items = found.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    result = docs.select("doc_id", tables.doc_key().alias("key"),
                         F.size(words(F.coalesce("text", F.lit("")))).cast("long").alias("n_words"))
    return result.join(hit_words.join(hit_items, "key"), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), *(["key"] if with_key else []))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in all documents of ``folder``."""
    return contamination(spark, tables.documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
