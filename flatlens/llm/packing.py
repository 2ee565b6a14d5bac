"""Packs tokenised documents into training sequences of a fixed length with little padding.

Best-fit decreasing over the whole corpus.  Documents are first cut into full
windows and one rest.  Then pieces go, longest first, into the open sequence
with the least room that still holds them; a segment tree over the room left
finds it.  Pieces of one length are interchangeable, so the fit needs only the
number of pieces of each length (at most one number per possible length) and
places whole runs of equal pieces at once.  It returns runs in terms of ranks
among pieces of a length, and Spark gives every piece its rank and its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables, tokens

SEQUENCE_LENGTH = 1024
END_ID = 0

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, task_rank long"
_RUNS = ("length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long")


class RoomTree:
    """Open sequences by room left; a segment tree finds the least room that is enough."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._filled = [False] * (2 * self._leaves)
        self._groups: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self._leaves
        self._filled[node] = filled
        while node > 1:
            node //= 2
            self._filled[node] = self._filled[2 * node] or self._filled[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` now have ``room`` tokens left."""
        if room and count:
            self._groups[room].append((first, count))
            self._mark(room, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of sequences with the least room >= ``length``."""
        node = length + self._leaves
        while not self._filled[node]:
            while node & 1:  # a right child: what follows lies right of its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._filled[2 * node] else 2 * node + 1
        room = node - self._leaves
        first, count = self._groups[room].pop()
        if not self._groups[room]:
            self._mark(room, False)
        return room, first, count


@dataclass(frozen=True)
class Run:
    """Pieces of one length, by rank, that fill consecutive sequences from one offset on."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces go, given how many there are of each length (1 to ``capacity``)."""
    rooms, sequences, runs = RoomTree(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            found = rooms.take(length)
            if found is None:
                fresh = -(-(end - rank) // (capacity // length))
                rooms.add(capacity, sequences, fresh)
                sequences += fresh
                continue
            room, first, count = found
            # The sequence just filled has the least room, so it takes pieces until none fits.
            each = min(room // length, end - rank)
            used = min(count, (end - rank) // each)
            runs.append(Run(length, rank, rank + used * each, first, each, capacity - room))
            rank += used * each
            rooms.add(room - each * length, first, used)
            rooms.add(room, first + used, count - used)
    return runs


def _cut(definition: str, capacity: int, end_id: int, with_ids: bool):
    """A mapInArrow function from (doc_id, text) to pieces, ranked by length within their task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = tokens.id_encoder(definition), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in tables.slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, seen[len(piece)])
                    rows.append((*row, piece) if with_ids else row)
                    seen[len(piece)] += 1
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names)

    return cut


def pack(spark: SparkSession, docs: DataFrame, definition: str, capacity: int = SEQUENCE_LENGTH,
         end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it was cut from and where it lies in the sequences.

    ``docs`` has doc_id and text; other columns are ignored.  Each text is encoded
    with the tokenizer in ``definition`` (the JSON text of its file) and closed with
    ``end_id``; a NULL or empty text gives the end id alone.  Repeated rows and
    repeated or NULL ids are packed as documents of their own; an empty table gives
    no rows.  Sequence numbers and offsets start at 0, and pieces fill a sequence
    without gaps.  ``with_ids`` adds the token ids of each piece.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")
    pieces = workspace.stage(
        spark, tables.texts(docs).mapInArrow(_cut(definition, capacity, end_id, with_ids), schema))
    by_task = workspace.stage(spark, pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # A few runs per possible length, whatever the size of the corpus.
    runs = spark.createDataFrame([astuple(r) for r in best_fit_decreasing(counts, capacity)], _RUNS)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    ranked = pieces.join(first, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("task_rank"))
    place = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(runs), "length").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of 1024 tokens."""
    definition = tokens.read_definition(tokens.tokenizer_file("byte_bpe_50k.json"))
    return pack(spark, tables.documents(spark, folder), definition)
