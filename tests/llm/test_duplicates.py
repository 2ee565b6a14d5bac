"""Near-duplicates, repeated passages, embeddings and benchmark text against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np

from flatlens.llm import decontamination, embeddings, near_duplicates, substrings

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(seed: int, n: int = 60) -> list[str | None]:
    """Made-up documents: copies with a few changed words, a shared passage, and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(900)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([4, 5, 30, 80, 400]))] for _ in range(12)]
    found: list[str | None] = [None, "", " \n ", "one", "one", "One", "a b c d e"]
    for _ in range(n):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        found.append("".join(w + rng.choice([" ", " ", " ", ". ", "\n", "\t"]) for w in words))
    return found


def _frame(spark, texts):
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "w1 w2", 0, "x")] + [(7, texts[7], 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, key string").repartition(4)


def _components(n, linked):
    component = list(range(n))
    for _ in range(n):
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    return component


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts(1)
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = _components(len(sets), linked)
    rows = near_duplicates.near_duplicates(spark, _frame(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)


def test_near_copies_are_linked_where_every_row_occurs_twice(spark):
    once = _frame(spark, _texts(1))
    expected = {tuple(r) for r in near_duplicates.near_duplicates(spark, once).collect()}
    twice = near_duplicates.near_duplicates(spark, once.unionByName(once)).collect()
    assert {tuple(r) for r in twice} == expected and len(twice) == 2 * once.count()


def test_texts_that_share_an_id_are_grouped_apart(spark):
    copied, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(3, copied), (5, copied + " end"), (5, other)], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert found == {(3, 46): (3, True), (5, 47): (3, False), (5, 56): (5, True)}


def test_large_buckets_are_compared_in_chunks_without_losing_pairs(spark):
    keys = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1), (2, 2), (3, 9)], "key long, id long")
    units = {}
    for r in near_duplicates.comparison_units(keys, "id", chunk=10).collect():
        units.setdefault(r.unit, set()).add(r.id)
    assert all(any({a, b} <= u for u in units.values()) for a in range(50) for b in range(a))


def test_repeated_passages_stay_only_where_they_come_first(spark):
    passage = " ".join(f"Part {i} of a passage that many pages share, word for word." for i in range(6))
    own = [" ".join(f"Only page {n} says this, sentence {i} of it." for i in range(4)) for n in range(3)]
    texts = [own[0] + "\n" + passage, own[1] + "\n" + passage.upper() + "\nThe end.", own[2], None]
    docs = _frame(spark, texts + [None] * 3 + [own[0] + "\nLicence A."])
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(spark, docs, with_row=True).collect()}
    assert found[0].text == texts[0] and found[2].text == own[2] and found[3].text == ""
    assert found[1].text == own[1] + "\nThe end." and found[1].n_removed == 6 and found[1].row.key == "x"
    assert found[7].text == "Licence A."


def test_passages_are_found_wherever_they_stand(spark):
    # Made-up texts without sentence ends, or with few: each passage of 51 to 90 words stands in two of them.
    rng = random.Random(5)
    for stops in (0, 0.08):
        def some(least, most):
            return " ".join(f"w{rng.randrange(5000)}" + "." * (rng.random() < stops) for _ in range(rng.randint(least, most)))

        passages = [some(51, 90) for _ in range(150)]
        texts = [f"{some(5, 60)} {p} {some(5, 60)}" for p in passages * 2]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r for r in substrings.remove_repeated_passages(spark, docs).collect()}
        assert all(found[i].text == texts[i] for i in range(150))
        cut = [len(texts[150 + i].split()) - len(found[150 + i].text.split()) for i in range(150)]
        lengths = [len(p.split()) for p in passages]
        assert sum(c > 0 for c in cut) >= 0.95 * 150 and all(c <= n for c, n in zip(cut, lengths))
        assert sum(cut) > 0.7 * sum(lengths)
    assert "".join(substrings.sentences("a " * 100_000)) == "a " * 100_000


def test_benchmark_text_is_found_in_a_very_long_document(spark):
    # A made-up text of a million words; in proportion to its length, this takes seconds.
    item = " ".join(f"b{i}" for i in range(40))
    text = " ".join(f"w{i % 9973}" for i in range(1_000_000))
    docs = spark.createDataFrame([(1, f"{text} {item} {text[:1000]}"), (2, "short")], "doc_id long, text string")
    start = time.monotonic()
    rows = decontamination.contamination(spark, docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_hit, r.contaminated) for r in rows) == [(1, 40, True), (2, 0, False)]
    assert time.monotonic() - start < 120


def test_benchmark_windows_match_brute_force(spark):
    texts = _texts(2)
    items = [(1, texts[20]), (2, "w3 w4"), (2, "w3 w4"), (3, None), (4, "..."), (None, texts[30]), (10, texts[25][:300])]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    rows = decontamination.contamination(
        spark, _frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(texts) + 2 and any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    for r in rows:
        words = word.findall(("w1 w2" if r.doc_id is None else texts[r.doc_id] or "").translate(LOWER))
        hit, ids = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    ids |= {str(x) for x in found if x is not None}
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(ids), digest, bool(hit))


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    x = centres[rng.integers(0, 20, 300)] + rng.normal(size=(300, 24)) * rng.choice([0, .1, .25], (300, 1))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    component = _components(300, [(a, b) for a, b in zip(*np.nonzero(linked)) if a > b])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 24)]
    found = embeddings.link_embeddings(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.vec_id is None or r.vec_id >= 300:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            assert (r.n_links, r.component_id) == (linked[r.vec_id].sum() - 1, component[r.vec_id])


def test_empty_tables(spark):
    none = _frame(spark, _texts(3)).where("false")
    assert near_duplicates.near_duplicates(spark, none).isEmpty()
    assert substrings.remove_repeated_passages(spark, none).isEmpty()
    assert decontamination.contamination(spark, none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert embeddings.link_embeddings(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
