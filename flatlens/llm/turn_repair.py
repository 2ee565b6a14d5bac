"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation.  Turns can be kept, given another role, deleted or
inserted.  The possible edits form a lattice of (turns read, role of the last turn
written), and the cheapest way through it is searched from both ends at once
(bidirectional Dijkstra).  The searches go on until no crossing as cheap as the best
can be missing.  Of equally cheap ways, the one whose edits spell the least text wins.

Turns are dealt out by conversation and turn, so that a very long conversation spreads
over many tasks.  It is searched in segments of bounded length, from each role that may
precede a segment to each that may end it, and the segments' answers are chained.  The
search reads two characters for each turn; texts are only hashed, and joined with the
edits at the end.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables

SPACE = r"\x20\x09-\x0D"
SEGMENT_BITS = 10  # segments have up to 1024 turns
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # what edits cost, and a truncated turn that stays
# Initials of the last turn written ("" at the start) and what may follow.
LAST = ("", "s", "u", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
WRITTEN = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role that a changed or inserted turn gets
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = ("", "a")
BLANK, DUPLICATE, CUT, FINE = "bdt-"


# ------------------------------------------------------------ the search


@lru_cache(maxsize=4096)
def _edits(role: str, fault: str) -> tuple[tuple[str, str, int, str], ...]:
    """(last role before, after, cost, edit) for every way to deal with one turn."""
    found = [(last, last, DELETE, "D") for last in LAST]
    if fault not in (BLANK, DUPLICATE):
        stays = TRUNCATED if fault == CUT else 0
        found += [(last, role, stays, "K") for last in LAST if role in FOLLOWS[last]]
        found += [(last, WRITTEN[last], REROLE + stays, "R") for last in LAST]
    return tuple(found)


_INSERTS = tuple((last, WRITTEN[last], INSERT, "I") for last in LAST)


def cheapest_edits(roles: str, faults: str, start: str, ends: tuple[str, ...], closing: bool) -> tuple[float, str]:
    """(cost, edits) of the cheapest way from the role ``start`` over all turns to one of ``ends``.

    Turns are inserted before others, and after the last one only if ``closing``.
    """
    n = len(roles)
    # From each end: the cheapest known cost and edits of each node, and the nodes still to visit.
    known = [{(0, start): (0, "")}, {(n, end): (0, "") for end in ends}]
    heaps = [[(0, 0, start)], [(0, 0, end) for end in ends]]
    visited: list[set] = [set(), set()]
    best = 0 if (0, start) in known[1] else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0] < heaps[0][0]
        cost, read, last = heapq.heappop(heaps[back])
        node = (n - read if back else read, last)
        if node in visited[back]:
            continue
        visited[back].add(node)
        i, edits = node[0], known[back][node][1]
        steps = [(i, e) for e in _INSERTS] if i < n or closing else []
        if read < n:
            row = i - 1 if back else i
            steps += [(i - 1 if back else i + 1, e) for e in _edits(roles[row], faults[row])]
        for j, (before, after, step, edit) in steps:
            if last != (after if back else before):
                continue
            to = (j, before if back else after)
            way = (cost + step, edit + edits if back else edits + edit)
            if way < known[back].get(to, (inf,)):
                known[back][to] = way
                # Equal costs are visited in reading order, so a node's edits are final when it is.
                heapq.heappush(heaps[back], (way[0], n - j if back else j, to[1]))
                if to in known[not back]:
                    best = min(best, way[0] + known[not back][to][0])
    if best == inf:
        return inf, ""
    shared = known[0].keys() & known[1].keys()
    return best, min(known[0][v][1] + known[1][v][1] for v in shared if known[0][v][0] + known[1][v][0] == best)


def _search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``ways`` to each segment: the cheapest edits from every role before it to every one that ends it."""
    for batch in batches:
        ways = []
        for s in batch.to_pylist():
            ends = [SOUND_ENDS] if s["closing"] else [(end,) for end in LAST]
            found = [(start, end[0], *cheapest_edits(s["roles"], s["faults"], start, end, s["closing"]))
                     for start in (LAST[:1] if s["opening"] else LAST) for end in ends]
            ways.append([dict(zip(("start", "end", "cost", "edits"), way)) for way in found if way[2] < inf])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, _WAYS)], [*batch.schema.names, "ways"])


_WAYS = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
_CHAINED = [*[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
            ("segments", pa.list_(pa.struct([("place", pa.int64()), ("turn", pa.int64()), ("start", pa.string()),
                                             ("roles", pa.string()), ("edits", pa.string())])))]


def _chain_segments(segments: Iterator[dict]) -> dict:
    """The cheapest edits over all segments of a conversation, and counts of its faults.

    Edits of a segment end with its last turn, so those to different roles never begin with
    one another.  Hence the order of the ways so far decides before what follows.
    """
    live = {"": (0, 0, None)}  # last role: cost, place in the order of edits, chain of edits
    counts = dict.fromkeys((BLANK, DUPLICATE, CUT), 0)
    illegal, previous = 0, ""
    for s in segments:
        for fault in counts:
            counts[fault] += s["faults"].count(fault)
        roles = previous + s["roles"]
        illegal += sum(b not in FOLLOWS.get(a, "") for a, b in zip(roles, roles[1:]))
        previous = roles[-1]
        reached: dict = {}
        for way in s["ways"]:
            if way["start"] in live:
                cost, place, before = live[way["start"]]
                option = (cost + way["cost"], place, way["edits"])
                if option < reached.get(way["end"], ((inf,),))[0]:
                    reached[way["end"]] = option, (before, s["place"], way["start"], s["roles"], way["edits"])
        order = sorted(reached, key=lambda end: reached[end][0][1:])
        live = {end: (reached[end][0][0], order.index(end), reached[end][1]) for end in reached}
    (cost, _, way), pieces = live[SOUND_ENDS[0]], []
    while way:
        way, *piece = way
        pieces.append(piece)
    turn, edits = 0, []
    for place, start, roles, spelled in reversed(pieces):
        edits.append({"place": place, "turn": turn, "start": start, "roles": roles, "edits": spelled})
        turn += len(spelled) - spelled.count("D")
    return {"blank": counts[BLANK], "duplicate": counts[DUPLICATE], "truncated": counts[CUT], "illegal": illegal,
            "cost": cost, "audit": "".join(e["edits"] for e in edits), "segments": edits}


def _by_conversation(batches: Iterator[pa.RecordBatch], summarise, fields: list) -> Iterator[pa.RecordBatch]:
    """``summarise(rows)`` of each conversation, whose rows come one after another, in order."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("conv_id"), *fields])
    rows = (row for batch in tables.slices(chain([first], batches)) for row in batch.to_pylist())
    found = ({"conv_id": conv_id, **summarise(own)} for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]))
    for some in batched(found, 256):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def _written_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits of each segment leave: the place of their text, and their role if it is new."""
    schema = pa.schema([("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])
    for batch in batches:
        for s, conv_id in zip(batch.column("s").to_pylist(), batch.column("conv_id")):
            turns, last, read = [], s["start"], 0
            for edit in s["edits"]:
                if edit != "D":
                    last = s["roles"][read] if edit == "K" else WRITTEN[last]
                    place = None if edit == "I" else s["place"] + read
                    turns.append((place, s["turn"] + len(turns), edit, None if edit == "K" else ROLES[last]))
                read += edit != "I"
            columns = zip(*turns) if turns else [()] * 4
            table = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            ids = pa.repeat(conv_id, len(turns))
            yield pa.RecordBatch.from_arrays([ids, *table.columns], ["conv_id", *schema.names])


# ------------------------------------------------------------ the tables


def ordered_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place), stored, with places that ascend in reading order.

    The rows of a conversation that lie together have consecutive places.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumns({"head": F.substring("text", 1, 32), "content": F.md5("text"),
                             "copy": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "head", "content", "copy"]
    # Copies are told apart, so that any number of them can be dealt out.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return workspace.stage(spark, rows.select("conv_id", "turn", "role", "text", "content",
                                              F.monotonically_increasing_id().alias("place")))


def _segments(rows: DataFrame) -> DataFrame:
    """(conv_id, segment, place, roles, faults, opening, closing): up to 1024 turns as two strings."""
    said = F.struct("conv_id", "role", "content")
    firsts = rows.groupBy(said.alias("said")).agg(F.min("place").alias("first"))
    fault = F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(
        ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), CUT).otherwise(FINE)
    judged = rows.select("conv_id", "place", F.rpad("role", 1, " ").alias("role"), fault.alias("fault"), said.alias("said"))
    fault = F.when((F.col("place") > F.col("first")) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    turn = F.struct("place", "role", fault.alias("fault"))
    packed = judged.join(firsts, "said").groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    order = Window.partitionBy("conv_id").orderBy("segment")
    return packed.select(
        "conv_id", "segment", F.col("turns")[0]["place"].alias("place"), F.array_join("turns.role", "").alias("roles"),
        F.array_join("turns.fault", "").alias("faults"), F.lag("segment").over(order).isNull().alias("opening"),
        F.lead("segment").over(order).isNull().alias("closing"))


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    ``turns`` has (conv_id, turn, role, text).  Its conversations are read by turn, NULL
    first; rows of one turn are read by role, then text.  NULL roles and texts read as one space.

    The first result has a row for each conversation: conv_id; gaps, the turn numbers
    missing between its first and last; the turns that are blank, that repeat an earlier
    role and text (duplicate), or that don't end with a full stop, exclamation or question
    mark (truncated), each turn under the first that applies; illegal, the neighbours whose
    roles can't follow each other; and the cost and the letters (audit) of the edits: keep,
    rerole, delete, insert.  Blank and duplicate turns are always deleted.

    The second has the turns that remain: conv_id, turn from 0, edit, role, text.  Inserted
    turns have an empty text.  A conversation of which nothing remains has no turns there.
    """
    rows = ordered_turns(spark, turns)
    segments = _segments(rows)
    conv_id = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    searched = segments.repartition("conv_id", "segment").mapInArrow(
        _search_segments,
        f"{conv_id}, segment long, place long, roles string, faults string, opening boolean, closing boolean, "
        "ways array<struct<start:string,end:string,cost:long,edits:string>>")
    chained = workspace.stage(spark, searched.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        lambda batches: _by_conversation(batches, _chain_segments, _CHAINED),
        f"{conv_id}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "segments array<struct<place:long,turn:long,start:string,roles:string,edits:string>>"))
    numbers = rows.select("conv_id", "turn").distinct().groupBy(F.struct("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = chained.withColumn("id", F.struct("conv_id")).join(numbers, "id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    written = chained.select("conv_id", F.explode("segments").alias("s")).mapInArrow(
        _written_turns, f"{conv_id}, place long, turn long, edit string, new_role string")
    texts = rows.select("place", "role", "text")
    kept = written.where("place IS NOT NULL").join(texts, "place").select(
        "conv_id", "turn", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    added = written.where("place IS NULL").select(
        "conv_id", "turn", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(added)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text`` in the order of turns.

    Conversations pass through a task turn by turn, so their length doesn't matter.
    """

    def digest(rows: Iterator[dict]) -> dict:
        found = hashlib.sha256()
        for i, row in enumerate(rows):
            found.update(("\n" * (i > 0) + row["role"] + ":" + row["text"]).encode())
        return {"sha256": found.hexdigest()}

    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return rows.mapInArrow(lambda batches: _by_conversation(batches, digest, [("sha256", pa.string())]),
                           f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, sha256 string")
