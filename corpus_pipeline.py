"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Each stage reads what the one before it kept, works on all of it, and is written
as Parquet before the next begins, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import decontamination, near_duplicates, packing, quality, substrings, tables, tokens


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    verdicts = quality.classify(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), with_key=True)
    return tables.without(docs, verdicts.where("NOT accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id."""
    return tables.without(docs, near_duplicates.near_duplicates(spark, docs, with_key=True).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; those of which nothing is left go."""
    cut = substrings.remove_repeated_passages(spark, docs, with_row=True).where(
        F.col("text").rlike(r"\S") | (F.col("n_removed") == 0))
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return tables.without(docs, decontamination.contamination(spark, docs, benchmark, with_key=True).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences of 1024 tokens."""
    definition = tokens.read_definition(tokens.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(spark, docs, definition, with_ids=True)


STAGES = [
    ("drop low quality", drop_low_quality),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("drop benchmark text", drop_benchmark_text),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.stage(spark, stage(spark, docs, sf_dir))
    return docs
