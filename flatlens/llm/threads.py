"""Rebuilds conversations from single messages by the text they quote, with Spark's own functions only.

A reply repeats words of the message it answers with ``>`` before each line, and that
message's own quotes with ``>>``.  Every quoted passage, be it a paragraph or a line, is
looked up among the words that earlier messages wrote themselves, so a reply may
quote a part of a message or parts of several.

Many messages may hold the same passage.  So it is also looked up together with each
deeper level of quotes, and with all of them, which an answered message has one level
higher.  What the fewest messages share decides.  Chains of parents then lead to
each conversation's first message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import workspace

_MARKS = r"^((?:\s*>)*)"


def _leveled(line: Column) -> Column:
    """Number of quote marks a line starts with, and the line without them."""
    return F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("text"))


def _hash(passage: Column) -> Column:
    """Hash of a passage whatever its case and white space; NULL if it is blank."""
    plain = F.trim(F.regexp_replace(F.lower(passage), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def _paragraphs(lines: Column) -> Column:
    """(level, words, lines) of each run of lines at one level without a blank one: its hash, and those of its lines."""
    def cut(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        goes_on = (before["level"] == line["level"]) & (F.trim(before["text"]) != "") & (F.trim(line["text"]) != "")
        text = F.translate(line["text"], "\x01\x02", "  ")
        return F.when(goes_on, F.concat(F.lit("\n"), text)).otherwise(
            F.concat(F.lit("\x01"), line["level"].cast("string"), F.lit("\x02"), text))

    def hashed(paragraph: Column) -> Column:
        text = F.substring_index(paragraph, "\x02", -1)
        return F.struct(F.substring_index(paragraph, "\x02", 1).alias("level"), _hash(text).alias("words"),
                        F.transform(F.split(text, "\n"), _hash).alias("lines"))

    found = F.transform(F.split(F.array_join(F.transform(lines, cut), ""), "\x01"), hashed)
    return F.filter(found, lambda p: p["words"].isNotNull())


def _keys(levels: Column, base: int) -> Column:
    """(depth, key) of what to look up, where the levels from ``base`` on are a message and its quotes."""
    present = F.filter(levels, lambda v: v["level"] >= base)
    own = F.flatten(F.transform(F.filter(levels, lambda v: v["level"] == base), lambda v: v["passages"]))
    deeper = F.filter(levels, lambda v: v["level"] > base)
    shape = F.transform(present, lambda v: F.struct((v["level"] - base).alias("level"), v["words"].alias("words")))
    whole = F.when(F.size(own) > 0, F.array(F.xxhash64(shape))).otherwise(F.array().cast("array<bigint>"))
    together = F.flatten(F.transform(deeper, lambda v: F.transform(
        own, lambda p: F.xxhash64(p, v["level"] - base, v["words"]))))
    return F.transform(F.array_distinct(F.concat(own, together, whole)), lambda k: F.struct(
        F.lit(base).alias("depth"), k.alias("key")))


def parents(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, role, text) of distinct messages: what each answers, and its text without quotes."""
    distinct = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(
        F.min("role").alias("role"), F.min("text").alias("text"))
    lines = distinct.select(
        "message_id", "role", F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), _leveled).alias("lines"))
    written = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["text"])
    own = workspace.stage(spark, lines.select(
        "message_id", "role", F.trim(F.array_join(written, "\n")).alias("text"), _paragraphs(F.col("lines")).alias("paragraphs")))
    levels = own.select("message_id", F.posexplode("paragraphs").alias("at", "p")).repartition("message_id").groupBy(
        "message_id", F.col("p.level").cast("int").alias("level")).agg(
        F.array_sort(F.collect_list(F.struct("at", "p.words"))).alias("found"), F.flatten(F.collect_list("p.lines")).alias("lines"))
    passages = F.array_distinct(F.filter(F.concat("found.words", "lines"), lambda h: h.isNotNull()))
    leveled = workspace.stage(spark, levels.select(
        "message_id", F.struct("level", F.xxhash64("found.words").alias("words"), passages.alias("passages")).alias("of_level")
    ).groupBy("message_id").agg(F.array_sort(F.collect_list("of_level")).alias("levels")))
    # One original per key, so a common passage can't multiply its answers.
    originals = workspace.stage(spark, leveled.select("message_id", F.explode(_keys(F.col("levels"), 0)).alias("k")).groupBy(
        F.col("k.key").alias("key")).agg(F.min("message_id").alias("original_id"), F.count(F.lit(1)).alias("n")))
    # Where the answered words themselves are unknown, the deeper quotes still lead to the conversation.
    further = F.flatten(F.transform(F.filter("levels", lambda v: v["level"] > 1), lambda v: F.transform(
        v["passages"], lambda p: F.struct(v["level"].alias("depth"), p.alias("key")))))
    # Staged, so that the join reads two plain tables and Spark can split a common passage.
    quotes = workspace.stage(spark, leveled.where(F.exists("levels", lambda v: v["level"] > 0)).select(
        "message_id", F.explode(F.concat(_keys(F.col("levels"), 1), further)).alias("k")).select("message_id", "k.*"))
    # The least depth, then the rarest key; of equally rare ones, that of the latest message.
    linked = quotes.join(originals.hint("merge"), "key").where("original_id < message_id").groupBy("message_id").agg(
        F.min(F.struct("depth", "n", (-F.col("original_id")).alias("later"))).alias("best"))
    return own.select("message_id", "role", "text").join(
        linked.select("message_id", (-F.col("best.later")).alias("parent_id")), "message_id", "left")


def conversations(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """(conversation_id, turn, message_id, parent_id, role, text) of every message.

    ``messages`` has message_id, role and text; ids ascend with time.  A conversation
    is named after its first message; ``turn`` counts the answers from there, so
    ordering by turn and message_id gives the conversation in reply order.  ``text``
    is without quotes.  A message that quotes nothing known, or has no text, starts a
    conversation.  Equal messages that quote the same can't be told apart by their
    answers, which all go to the earliest.  Repeated ids are one message, with the
    least of their texts and roles; rows without an id are left out.
    """
    linked = workspace.stage(spark, parents(spark, messages))
    settled = linked.where("parent_id IS NULL").select(
        "message_id", F.col("message_id").alias("first_id"), F.lit(0).cast("long").alias("turn"))
    moving = linked.where("parent_id IS NOT NULL").select(
        "message_id", F.col("parent_id").alias("first_id"), F.lit(1).cast("long").alias("turn"))
    # Every round doubles the number of answers a pointer skips; those at a first message rest.
    while not moving.isEmpty():
        ahead = settled.withColumn("rests", F.lit(True)).unionByName(moving.withColumn("rests", F.lit(False))).select(
            F.col("message_id").alias("first_id"), F.col("first_id").alias("next_id"), F.col("turn").alias("more"), "rests")
        longer = workspace.stage(spark, moving.join(ahead, "first_id").select(
            "message_id", F.col("next_id").alias("first_id"), (F.col("turn") + F.col("more")).alias("turn"), "rests"))
        settled = settled.unionByName(longer.where("rests").drop("rests"))
        moving = longer.where("NOT rests").drop("rests")
    return linked.join(settled, "message_id").select(
        F.col("first_id").alias("conversation_id"), "turn", "message_id", "parent_id", "role", "text")
