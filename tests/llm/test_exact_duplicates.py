"""Exact duplicates against reference SQL and against groups found in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flatlens.llm import exact_duplicates as D
from flatlens.llm import tables
from tests.oracle import assert_same_rows, duck_rows

LOWER = str.maketrans(D.UPPER, D.LOWER)
COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def _expected(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].add(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return found


# Made-up documents: copies in other case, empty and very long texts, and rows that repeat.
ROWS = [(1, "Abc"), (2, "aBC"), (3, "abc "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 3_000_000),
        (9, "X" * 3_000_000), (9, "X" * 3_000_000), (10, "xyz"), (None, "abc"), (None, "alone"), (None, "alone"),
        (11, "one"), (11, "two"), *[(i, "copied") for i in range(100, 600)]]


@pytest.mark.parametrize("content_hash", [F.md5, F.length, lambda text: F.lit(0)], ids=["md5", "length", "constant"])
def test_equal_texts_are_grouped_whatever_the_hash(spark, content_hash):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, content string, count int")
    got = D.exact_duplicates(spark, docs.repartition(5), content_hash)
    assert got.columns == COLUMNS
    assert_same_rows(got.collect(), _expected(ROWS))


def test_no_documents(spark):
    got = D.exact_duplicates(spark, spark.createDataFrame([], "doc_id long, text string"))
    assert got.columns == COLUMNS and got.collect() == []


@pytest.mark.parametrize("subset", ["sf0.01", "odd"])
def test_stored_documents_match_reference_sql(spark, data_dir, subset):
    folder = f"{data_dir}/{subset}"
    got = D.exact_duplicate_documents(spark, folder)
    assert_same_rows(got.collect(), duck_rows(D.EXACT_DUPLICATES_SQL, folder, ("documents",)))


def test_removed_documents_go_by_id_and_text_and_repeats_count_once(spark):
    # Made-up documents: repeated rows, ids with two texts, and rows without an id.
    rows = [(1, "a", 5), (1, "a", 5), (1, "b", 5), (2, "c", 6), (None, "d", 7), (None, "d", 7), (None, None, 8), (3, "e", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    rejected = docs.where("text = 'b' OR doc_id = 3").select(tables.doc_key().alias("key"))
    kept = tables.without(docs, rejected)
    assert kept.columns == docs.columns
    assert_same_rows(kept.collect(), [(1, "a", 5), (2, "c", 6), (None, "d", 7), (None, None, 8)])
