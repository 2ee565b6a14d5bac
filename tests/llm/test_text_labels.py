"""Licence notices, the quality model, reply threads, and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flatlens.llm import licenses, quality, threads
from flatlens.operators import membership


def test_plain_phrases_match_a_word_by_word_search(spark):
    texts = ["The MIT\nLicense, mit license MIT-license!", "general public license", "Apache License, Version 2.0", None, "",
             "permit license", "ÉMIT license", "Licensed under the GNU Lesser General Public License v3.",
             "mit " * 5000 + "license", "Released under CC BY-NC 4.0."]
    rows = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(
            c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        places = [k for p in licenses.PHRASES for k in range(len(words))
                  if words[k:k + len(p.split())] == p.decode().split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == (min(places, default=None), max(places, default=None))
    assert (rows[7].base_labels, rows[7].labels) == ("gpl", "gpl,lgpl") and rows[9].labels == "cc-by-nc"
    assert rows[3].labels == "" and rows[3].score == 0 and 0 < rows[2].score <= 1


def _examples(pattern: str) -> set[str]:
    """Two texts that a rule's pattern matches: with all its optional parts and with none."""
    found = set()
    for full in (True, False):
        text = pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])").replace("[^ ]+", "x").replace("[a-z]+", "x")
        text = re.sub(r"\[(\w)\w*\]", r"\1", re.sub(r"\\d\+?", "3", text))
        while group := re.search(r"\(\?:([^()]*)\)(\?|\*|\{(\d+),\d+\}\??)?", text):
            choices = [re.sub(r"(\w)\?", r"\1" if full else "", c) for c in group[1].split("|")]
            times = int(group[3]) if group[3] else 1 if full or not group[2] else 0
            text = text[:group.start()] + choices[-1 if full else 0] * times + text[group.end():]
        found.add(re.sub(r"\[(\w)\w*\]", r"\1", text))
    return found


def test_every_rule_finds_its_notice():
    scanner = licenses.Scanner()
    for rule in licenses.signature_rules():
        for notice in _examples(rule.pattern.pattern.decode()):
            assert rule.pattern.search(notice.encode()), (rule, notice)
            words = frozenset(notice.encode().split())
            assert rule.keywords & words, (rule, notice)
            assert scanner.scan(notice)[5], notice


def test_short_forms_and_wordings_are_found():
    scanner = licenses.Scanner()
    short = {"EPL-2.0": "epl", "BSL-1.0": "boost", "BUSL-1.1": "busl", "SSPL-1.0": "sspl", "CPL-1.0": "cpl", "IPL-1.0": "ipl",
             "OSL-3.0": "osl", "AFL-3.0": "afl", "GFDL-1.3-or-later": "gfdl", "LPPL-1.3c": "latex", "MS-PL": "ms-pl",
             "MS-RL": "ms-rl", "NCSA": "ncsa", "ODbL-1.0": "odbl", "PSF-2.0": "psf", "0BSD": "bsd", "MIT": "mit"}
    assert {s: scanner.scan(f"SPDX-License-Identifier: {s}")[5] for s in short} == short
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"
    assert scanner.scan(mit)[5] == "mit"
    assert scanner.scan(mit + ' (the "Software"), to deal with the Software without restriction')[5] == "ncsa"
    assert scanner.scan("Redistribution and use in source and binary forms, with or without modification")[5] == "bsd"
    assert scanner.scan("Released under GPLv3.")[5] == "gpl"


def _perplexity(texts: list[str], text: str) -> float | None:
    """Modified Kneser-Ney by the book, word by word; pairs that ``texts`` hold once are unseen."""
    def framed(s):
        words = re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\W_\u3040-\u30ff\u4e00-\u9fff]+|(?:[^\w\s]|_)+", s)
        return ["", *words, ""]

    def discount(counts):
        return lambda n, d=quality.discounts(*(sum(c == k for c in counts) for k in (1, 2, 3, 4))): d[min(n, 3) - 1]

    pairs = Counter(p for s in texts for p in pairwise(framed(s)))
    before = Counter(w for _, w in pairs)
    of_pair, of_word = discount(pairs.values()), discount(before.values())
    total = 1.0
    for v, w in pairwise(framed(text)):
        p = sum(map(of_word, before.values())) / before.total() / quality.VOCABULARY
        p += (before[w] - of_word(before[w])) / before.total() if w in before else 0
        after = [n for (u, _), n in pairs.items() if u == v]
        if after:
            p *= sum(map(of_pair, after)) / sum(after)
            p += (pairs[v, w] - of_pair(pairs[v, w])) / sum(after) if pairs[v, w] > 1 else 0
        total *= p ** (-1 / (len(framed(text)) - 1))
    return total if len(framed(text)) > 2 else None


def test_perplexities_match_a_model_by_the_book(spark, monkeypatch):
    # Made-up texts, with a script written without blanks.
    trusted = ["the cat sat on the mat.", "the cat sat, the dog sat", "a dog on the mat", "the mat", "\u732b\u304c\u5ea7\u308b", "the cat"]
    others = ["the cat", "on the dog...", "x y z", "\u732b\u304c", "%%% $$$", " \n", "", None, "\n  the   cat ", "the cat sat on " * 30]
    docs = spark.createDataFrame(list(enumerate(trusted + others)), "doc_id long, text string").selectExpr("*", "'en' AS lang", "1 AS n")
    labelled = docs.where(f"doc_id < {len(trusted)}").selectExpr("false AS toxic", "text")
    # A full bitmap lets more through, and fewer words and pairs may travel with the tasks; neither changes anything.
    for bits, common in ((quality.BITS, quality.COMMON), (1 << 15, 12), (quality.BITS, 0)):
        monkeypatch.setattr(quality, "BITS", bits)
        monkeypatch.setattr(quality, "COMMON", common)
        found = {r.doc_id: r.perplexity for r in quality.perplexities(spark, docs, labelled).collect()}
        assert len(found) == docs.count()
        for i, text in enumerate(trusted + others):
            expected = _perplexity(trusted, text or "")
            assert found[i] == (expected and pytest.approx(expected, rel=1e-6)), text


def test_every_text_ends_with_an_empty_word():
    # Made-up texts; with a blank at either end, many fill a whole number of 64-byte blocks.
    texts = [mark * n + "." for n in range(60, 64 * 40, 64) for mark in ("a", "a ", "b c ")] + ["", " \n", "a", None]
    for text in texts * 20:
        starts, words = quality.word_hashes(pa.array([text], pa.string()))
        expected = re.findall(r"\w+|\.", text or "")
        assert len(words) == starts[-1] == len(expected) + 2, text
        assert words[0] == words[-1] and words[0] not in words[1:-1], text


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    verdicts = quality.classify(spark, docs, labels.where("doc_id % 2 = 0"))
    kept = {(r.quality, r.toxic): r.share for r in verdicts.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy(
        "quality", "toxic").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert kept[1, 0] > 0.99 and kept[0, 0] < 0.05 and kept[1, 1] < 0.15 and kept[0, 1] < 0.05, kept


def test_one_label_does_not_narrow_a_language_to_one_text(spark):
    rng = random.Random(6)

    def text(letters):
        words = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(12)]
        return " ".join(rng.choices(words, k=60))

    # Made-up words; the second language has other letters, and one label only.
    rows = [(i, "aa", text("abcdefgh")) for i in range(60)] + [(100 + i, "bb", text("mnopq")) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(60), 100]], "doc_id long, quality int, toxic int")
    found = {r.doc_id: (r.perplexity, r.accepted) for r in quality.classify(spark, docs, labels).where("lang = 'bb'").collect()}
    assert found[100][1] and sum(ok for _, ok in found.values()) >= 18, found


def test_labelled_texts_are_found_without_a_join_of_the_texts(spark, monkeypatch):
    # With a bitmap of so few bits nearly every row seems to have a label.
    rows = [(i % 40 if i else None, f"text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kinds = {3: True, 4: False, 39: True, -7: False, 1 << 40: True}
    labels = spark.createDataFrame(list(kinds.items()), "doc_id long, toxic boolean")
    for bits in (membership.BITS, 8):
        monkeypatch.setattr(membership, "BITS", bits)
        found = quality.labelled_texts(spark, docs, labels).collect()
        assert sorted(map(tuple, found)) == sorted((kinds[i], text) for i, text in rows if i in kinds)


def test_no_labels_accept_every_text(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, None, "en"), (None, "b", "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.accepted for r in quality.classify(spark, docs, none).collect()} == {1: True, 2: False, None: True}


def test_replies_join_the_message_they_quote(spark):
    # Made-up mails for the test.
    messages = [
        (1, "user", "Hello there\nhow are you?"),
        (2, "user", "Another start"),
        (3, "bot", "Fine.\n> Hello there\n> how are  you?"),
        (4, "user", "Good\n> Fine.\n>> hello there\n>> how are you?"),
        (5, "bot", "Bye\n> Good"),
        (6, "bot", "Who?\n> never said"),
        (7, "bot", None), (7, "bot", None), (None, "bot", "lost"),
    ]
    found = threads.conversations(spark, spark.createDataFrame(messages, "message_id long, role string, text string"))
    rows = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in found.collect()}
    assert rows == {1: (1, 0, None, "Hello there\nhow are you?"), 2: (2, 0, None, "Another start"),
                    3: (1, 1, 1, "Fine."), 4: (1, 2, 3, "Good"), 5: (1, 3, 4, "Bye"), 6: (6, 0, None, "Who?"), 7: (7, 0, None, "")}


def test_replies_may_quote_parts_and_deeper_quotes_tell_equal_messages_apart(spark):
    # Made-up mails for the test.
    messages = [
        (1, "Shall we meet?\nBring the plans.\n\nThe room is booked."),
        (2, "Where is the key?\n\nI need it today."),
        (3, "Good.\n> The room is booked."),
        (4, "I will.\n> Bring the plans.\nSee you."),
        (5, "Yes.\n> Good.\n>> The room is booked."),
        (6, "Yes.\n> Where is the key?\n>\n> I need it today."),
        (7, "Thanks.\n> Yes.\n>> Where is the key?\n>>\n>> I need it today."),
        (8, "Both then.\n> I need it today.\nand\n> See you."),
        (9, "Lost the rest.\n>> Where is the key?"),
    ]
    found = threads.parents(spark, spark.createDataFrame([(i, "user", t) for i, t in messages], "message_id long, role string, text string"))
    assert {r.message_id: r.parent_id for r in found.collect()} == {
        1: None, 2: None, 3: 1, 4: 1, 5: 3, 6: 2, 7: 6, 8: 4, 9: 2}


def test_filters_judge_each_row_by_its_own_text(spark, tmp_path):
    good = [f"Plain words about house number {i} and the street it stands in, told at some length." for i in range(3)]
    benchmark = "one two three four five six seven eight nine ten"
    rows = [(None, good[0]), (None, ""), (None, benchmark), (4, good[1]), (4, benchmark), (4, None), (1, good[2]), (5, good[2]), (5, good[0])]
    docs = spark.createDataFrame([(i, "en", t) for i, t in rows], "doc_id long, lang string, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_text):
        docs = stage(spark, docs, str(tmp_path))
    # Of the near-duplicates only the copy under id 5 goes; rows without an id stay apart.
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(None, good[0]), (4, good[1]), (1, good[2]), (5, good[0])}


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/odd")
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()


def test_licence_names_used_as_plain_words_give_no_label(spark):
    # Made-up sentences that use licence names for other things, and a few real notices.
    plain = ["Can be used under Python 3.8 or later.", "Available under Vim and Emacs.", "Released under general public pressure.",
             "Published under the Eclipse public relations team.", "Offered under Ruby 3 and Perl 5.", "Used under JSON 2.",
             "It is covered under the artistic direction of the house.", "Provided under elastic conditions."]
    notices = {"Released under the Apache 2.0 terms.": "apache", "Licensed under the Python licence.": "psf",
               "Used under GPLv3.": "gpl", "Available under the MIT.": "mit"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*plain, *notices])], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(found))] == [""] * len(plain) + list(notices.values())
