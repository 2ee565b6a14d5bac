"""Rejects texts that a language model of trusted text finds unlikely for their language, and toxic ones.

The model is an interpolated modified Kneser-Ney model of pairs of words.  Its counts
cover all trusted documents and stay distributed tables, and every text is scored by
joining its words and pairs with them.  As in a back-off table, each word and each pair has
one weight, and the weights add up to the likelihood of the text.  Every task gets the weights
of the commonest words and pairs, up to a fixed number (48 MB), and adds them up while it reads a
text.  Only the others leave it, for a single join with the rest of the model.
A pair that trusted text holds only once tells nothing of other texts, and counts as unseen.

A bitmap of fixed size (16 MB) shows tasks which words and pairs that rest may hold.  It spares
the shuffle of most that it doesn't; the join decides, however full the bitmap is.

A document's perplexity is compared with that of trusted documents in its
language: above nearly all of them it is noise, below nearly all of them it repeats
itself.  A few documents don't show how much the texts of a language differ, so the fewer
there are, the more the spread of all trusted documents counts.

A second model, of the words of documents labelled toxic, tells toxic texts.  Words much likelier
in it than in trusted text are evidence, which adds up over a text: a few insults make a
long text toxic too.  No more of it is accepted than nearly all trusted documents have, and
no larger share of words that stand next to themselves, which the first model can't see.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables
from flatlens.operators.membership import likely_among

#: Words that a text could hold.
VOCABULARY = 1_000_000
#: A pair of words counts as seen from so many occurrences in trusted text on.
SEEN_PAIR = 2
#: Shares of trusted documents with a perplexity below the accepted range and up to its end.
ACCEPTED_RANGE = (0.001, 0.998)
#: The range is widened by this share, since texts the model hasn't counted surprise it a little more.
MARGIN = 0.05
#: With so many trusted documents, a language's own range counts as much as the common spread.
HALF_OWN = 20
#: A word is evidence if toxic text holds it so many times (as a logarithm) more often than trusted text...
TOXIC_RATIO = 2.0
#: ... where words rarer than this in trusted text count as if they had this probability.
RARE_WORD = 1e-5

#: So many of the commonest words and pairs, at most, travel with the tasks.
COMMON = 1 << 21
BITS = 1 << 27
#: Pairs are counted in so many passes over the trusted texts, since nearly each has to be shuffled.
PASSES = 2
#: Runs of marks are words, and so is each character of scripts written without blanks.
_SINGLE = r"([^\pL\pM\pN\s]+|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


def _hash(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False).view(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts, and the hashes of all words; each text has an empty word before and after it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.utf8_trim_whitespace(pc.replace_substring_regex(texts, _SINGLE, r" \1 "))
    # The empty words are added afterwards: Arrow may take the last mark and a blank after it for one word.
    words = pc.utf8_split_whitespace(spaced)
    distinct = words.flatten().dictionary_encode()
    hashes = _hash(distinct.dictionary.to_numpy(zero_copy_only=False))[distinct.indices.to_numpy()]
    offsets = words.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    blank = pc.equal(spaced, "").to_numpy(zero_copy_only=False).astype(np.int64)  # split into one empty word already
    starts = np.concatenate([[0], np.cumsum(sizes + 2 - blank)])
    framed = np.full(starts[-1], _hash(np.array([""], object))[0])
    framed[np.arange(len(hashes)) + np.repeat(starts[:-1] + 1 - offsets[:-1], sizes)] = hashes
    return starts, framed


def _pair(before, word):
    """The hash of a pair of words, from theirs."""
    return (before << 1) ^ word


def _count(part: int):
    """A mapInArrow function from (toxic, text) to the pairs of words of each kind of text whose first word is in ``part``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            for toxic in (False, True):
                starts, words = word_hashes(batch.filter(pc.equal(batch.column(0), toxic)).column(1))
                inner = np.ones(len(words), bool)
                inner[starts[:-1]] = False
                ends = np.flatnonzero(inner)
                ends = ends[words[ends - 1] % PASSES == part]
                _, first, n = np.unique(_pair(words[ends - 1], words[ends]), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), toxic)), pa.array(words[ends[first] - 1]), pa.array(words[ends[first]]), pa.array(n)],
                    ["toxic", "before", "word", "n"])

    return count


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What to take from counts of one, two, and three or more, given how many n-grams have each count."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.1), most) for d, most in zip(found, (1, 2, 3))]


def _words(words: DataFrame) -> tuple[DataFrame, float]:
    """Adds the probability ``p`` to words that stand after ``n`` different ones, and tells that of an unseen word."""
    one, two, more = discounts(*words.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
    taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    total, left = words.agg(F.sum("n"), F.sum(taken)).first()
    unseen = left / total / VOCABULARY if total else 1 / VOCABULARY
    return words.withColumn("p", (F.col("n") - taken) / F.lit(total or 1) + unseen), unseen


def _counts(spark: SparkSession, labelled: DataFrame, part: int) -> DataFrame:
    """The counts of pairs whose first word is in ``part``, stored: (toxic, word, n, total, ...) of words, and pairs seen often enough."""
    pairs = labelled.select("toxic", "text").where("text IS NOT NULL").mapInArrow(
        _count(part), "toxic boolean, before long, word long, n long").groupBy("toxic", "before", "word").agg(F.sum("n").alias("n"))
    # Most pairs occur once.  They only count for their words, so only sums and the other pairs are stored, from one shuffle.
    one, no = F.lit(1), F.lit(0)
    of_word = pairs.select("toxic", F.explode(F.array(
        F.struct(F.col("word").alias("word"), one.alias("n"), no.alias("followed")),
        F.struct(F.col("before").alias("word"), no.alias("n"), F.col("n").alias("followed")))).alias("w")).select("toxic", "w.*")
    words = of_word.groupBy("toxic", "word").agg(
        F.sum("n").alias("n"), F.sum("followed").alias("total"),
        *[F.count_if(F.col("followed") == k).alias(f"n{k}") for k in (1, 2, 3, 4)], F.count_if(F.col("followed") > 2).alias("more"))
    seen = pairs.where(F.col("n") >= SEEN_PAIR)  # with toxic pairs: a filter on them would be pushed below the shuffle
    return workspace.stage(spark, words.unionByName(seen, allowMissingColumns=True))


def fit(spark: SparkSession, labelled: DataFrame) -> tuple[DataFrame, float]:
    """(gram, weight, evidence, uses) of all words and pairs, and the logarithm of an unseen word's probability.

    ``labelled`` has toxic and text.  The log-likelihood of a text is that of as many unseen
    words, plus the weights of its words and pairs.  ``uses`` tells how often the labelled texts hold one.
    """
    stored = reduce(DataFrame.unionByName, [_counts(spark, labelled, part) for part in range(PASSES)])
    sums = "n", "total", "n1", "n2", "n3", "n4", "more"
    words = workspace.stage(spark, stored.where("before IS NULL").groupBy("toxic", "word").agg(*[F.sum(c).alias(c) for c in sums]))
    seen = stored.where("before IS NOT NULL AND NOT toxic").select("before", "word", "n")
    known, unseen = _words(words.where("NOT toxic"))
    toxic_words, _ = _words(words.where("toxic"))
    ones, twos, others = discounts(*[n or 0 for n in known.agg(*[F.sum(f"n{k}") for k in (1, 2, 3, 4)]).first()])
    # Every word has one after it, if only the empty one at the end, so each is a history too.
    left = (F.col("n1") * ones + F.col("n2") * twos + F.col("more") * others) / F.col("total")
    known = known.select("word", "p", "total", left.alias("left"))
    likelier = F.log(F.col("q") / F.greatest(F.coalesce("p", F.lit(unseen)), F.lit(RARE_WORD))) - TOXIC_RATIO
    of_words = known.join(toxic_words.where("n > 1").select("word", F.col("p").alias("q"), F.col("total").alias("toxic_total")), "word", "full").select(
        F.col("word").alias("gram"), F.coalesce(F.log(F.col("p") / unseen * F.col("left")), F.lit(0.0)).alias("weight"),
        F.greatest(F.coalesce(likelier, F.lit(0.0)), F.lit(0.0)).alias("evidence"),
        (F.coalesce("total", F.lit(0)) + F.coalesce("toxic_total", F.lit(0))).alias("uses"))
    held = F.col("n") - F.when(F.col("n") == 1, ones).when(F.col("n") == 2, twos).otherwise(others)
    of_pairs = seen.join(known.select("word", "p"), "word").join(
        known.select(F.col("word").alias("before"), "total", "left"), "before").select(
        F.shiftleft("before", 1).bitwiseXOR(F.col("word")).alias("gram"),
        F.log1p(held / F.col("total") / (F.col("left") * F.col("p"))).alias("weight"), F.lit(0.0).alias("evidence"),
        F.col("n").alias("uses"))
    return workspace.stage(spark, of_words.unionByName(of_pairs)), math.log(unseen)


def _split(weights: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The weights of the commonest words and pairs, at most ``COMMON``, in the order of their hashes, and all others."""
    rank = F.floor(F.log2("uses") * 8)  # a few hundred ranks, however large the corpus is
    least, held = 1 << 20, 0
    for row in weights.groupBy(rank.alias("rank")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("rank")).collect():
        held += row.n
        if held > COMMON:
            break
        least = row.rank
    columns = "gram", "weight", "evidence"
    return weights.where(rank >= least).select(*columns).toArrow().sort_by("gram"), weights.where(rank < least).select(*columns)


def _bitmap(weights: DataFrame) -> np.ndarray:
    """A bit for each remainder of a word's or pair's hash; of fixed size, whatever the model holds."""
    bit = F.pmod("gram", F.lit(BITS)) + 1  # Spark numbers the bits from 1
    parts = weights.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((BITS >> 15, 4096), np.uint8)
    for row in parts.toLocalIterator():  # at most BITS / 32768 parts of 4 KB
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


_KEY = "struct<doc_id:long,text_hash:long>"
_SCORED = f"row long, key {_KEY}, lang string, n_words long, doubled double, weight double, evidence double, others array<long>"


def _score(model: Broadcast):
    """A mapInArrow function from (key, lang, text) to texts with the sums of their common words' and pairs' weights.

    ``others`` are the words and pairs that the rest of the model may hold, as often as the text has them.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, weights, evidence, bits = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in tables.slices(batches):
            n = batch.num_rows
            starts, words = word_hashes(batch.column(2))
            sizes = np.diff(starts)
            inner = np.ones(len(words), bool)
            inner[starts[:-1]] = False
            ends = np.flatnonzero(inner)
            text = np.repeat(np.arange(n), sizes)[ends]
            before, word = words[ends - 1], words[ends]
            sums, others, texts = np.zeros((2, n)), [], []
            for grams in (word, _pair(before, word)):
                distinct, places = np.unique(grams, return_inverse=True)
                at = np.minimum(np.searchsorted(common, distinct), max(len(common) - 1, 0))
                found = common[at] == distinct if len(common) else np.zeros(len(distinct), bool)
                for total, values in zip(sums, (weights, evidence)):
                    known = np.zeros(len(distinct))
                    known[found] = values[at[found]]
                    total += np.bincount(text, known[places], n)
                bit = distinct % (len(bits) * 8)
                rest = (~found & ((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1))[places]
                others.append(grams[rest])
                texts.append(text[rest])
            others, texts = np.concatenate(others), np.concatenate(texts)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=n))])
            n_words = sizes - 1
            doubled = np.bincount(text, before == word, n) / np.maximum(n_words, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), batch.column(0), batch.column(1), pa.array(n_words), pa.array(doubled), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(others[np.argsort(texts, kind="stable")]))],
                ["row", "key", "lang", "n_words", "doubled", "weight", "evidence", "others"])
            row += n

    return score


def perplexities(spark: SparkSession, docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, key, lang, perplexity, toxicity, doubled) of every row of ``docs`` under the models of ``labelled`` texts."""
    weights, unseen = fit(spark, labelled)
    common, rest = _split(weights)
    model = spark.sparkContext.broadcast((*(common[c].to_numpy() for c in common.column_names), _bitmap(rest)))
    scored = workspace.stage(spark, docs.select(tables.doc_key().alias("key"), "lang", "text").mapInArrow(_score(model), _SCORED))
    # Merged, not broadcast: the model grows with the corpus.
    found = scored.select(F.explode("others").alias("gram"), "row").join(rest.hint("merge"), "gram").groupBy("row").agg(
        F.sum("weight").alias("more_weight"), F.sum("evidence").alias("more_evidence"))
    weight, evidence = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("weight", "evidence"))
    return scored.drop("others").join(found.hint("merge"), "row", "left").select(
        "key.doc_id", "key", "lang", F.when(F.col("n_words") > 1, F.exp(-(weight / F.col("n_words") + unseen))).alias("perplexity"),
        evidence.alias("toxicity"), "doubled")


def labelled_texts(spark: SparkSession, docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """(toxic, text) of the rows of ``docs`` whose doc_id ``kinds`` holds, with its toxic; no id is there twice.

    Texts aren't shuffled to their labels.  Bitmaps find them, and only the ids found are
    compared with the labels, to leave out the few that have none.
    """
    def key():
        return F.shiftleft(F.col("doc_id").cast("long"), 1).bitwiseOR(F.col("toxic").cast("long"))

    either = docs.select("doc_id", "text", F.explode(F.array(F.lit(False), F.lit(True))).alias("toxic"))
    likely = likely_among(either, key(), kinds, key())
    ids = ["doc_id", "toxic"]
    wrong = workspace.stage(spark, likely.select(*ids).join(kinds.select(*ids), ids, "left_anti").distinct())
    return likely.join(wrong, ids, "left_anti").select("toxic", "text")


def classify(spark: SparkSession, docs: DataFrame, labels: DataFrame, with_key: bool = False) -> DataFrame:
    """(doc_id, lang, perplexity, toxicity, accepted) for every row of ``docs``.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns are
    ignored.  Documents labelled 1 and 0 are trusted, unless another label calls them toxic.  A NULL, empty or blank text has no perplexity and
    isn't accepted.  A language without trusted documents, NULL included, is held to the
    range of all trusted documents, and one with few to a range between that and its own;
    without any, every text is accepted.  Repeated
    rows are scored alike.  ``with_key`` adds the row's ``tables.doc_key`` as ``key``.
    """
    kinds = workspace.stage(spark, labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"),
        F.coalesce(F.bool_or(F.expr("quality = 1 AND toxic = 0")), F.lit(False)).alias("good")).where("toxic OR good"))
    good = kinds.where("NOT toxic").select("doc_id")
    scores = workspace.stage(spark, perplexities(spark, docs, labelled_texts(spark, docs, kinds)))
    measured = scores.join(good.hint("merge"), "doc_id", "left_semi").where("perplexity IS NOT NULL")
    ends = F.percentile_approx("perplexity", list(ACCEPTED_RANGE), 10_000)
    overall, *most = measured.agg(ends, *[F.percentile_approx(c, ACCEPTED_RANGE[1], 10_000) for c in ("toxicity", "doubled")]).first()
    low, high = overall or [0.0, float("inf")]
    harmless, fluent = (float("inf") if m is None else m * (1 + MARGIN) for m in most)
    own, typical = F.col("own"), F.col("typical")
    # The common range, moved to the language.  The median is that of all its documents, since the model knows a few
    # trusted ones by heart and finds others less likely; as it may lie anywhere in the language's range, the range
    # reaches its full width either way.
    common = F.least(F.lit(low), typical * (low / high)), F.greatest(F.lit(high), typical * (high / low if low else 1.0))
    medians = scores.groupBy("lang").agg(F.percentile_approx("perplexity", 0.5, 10_000).alias("typical"))
    weight = F.col("n") / (F.col("n") + HALF_OWN)
    ranges = measured.groupBy("lang").agg(ends.alias("own"), F.count(F.lit(1)).alias("n")).join(medians, "lang").select(
        "lang", F.least(own.getItem(0), own.getItem(0) * weight + common[0] * (1 - weight)).alias("least"),
        F.greatest(own.getItem(1), own.getItem(1) * weight + common[1] * (1 - weight)).alias("most"))
    limits = F.coalesce("least", F.lit(low)), F.coalesce("most", F.lit(high))
    # One row per language, so safe to broadcast; a language may hold most documents.
    return scores.join(F.broadcast(ranges), "lang", "left").select(
        "doc_id", "lang", "perplexity", "toxicity",
        F.coalesce(F.col("perplexity").between(limits[0] * (1 - MARGIN), limits[1] * (1 + MARGIN))
                   & (F.col("toxicity") <= harmless) & (F.col("doubled") <= fluent), F.lit(False)).alias("accepted"),
        *(["key"] if with_key else []))


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all documents of ``folder``, by its trusted labels."""
    return classify(spark, tables.documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
