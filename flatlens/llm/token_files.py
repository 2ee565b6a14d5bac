"""Training tokens as Arrow files of equal-length sequences, and their reader.

A shard is a pair of Arrow IPC files.  ``sequences-*`` holds record batches of
two fixed-size-list columns: ``ids``, and ``mask``, which is true for tokens and
false for the padding after a shard's last document.  Every batch but the last
has the same number of sequences, so sequence *i* is found by arithmetic and,
from a memory-mapped file, read without copying.  ``documents-*`` holds each
document's id, its first token in the shard, and its length.  Shards follow one
another in ascending doc_id order.

Tasks write under names of their own and report them; only shards in the
resulting manifest count, so a task that is lost or repeated does no harm.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.llm import tables, tokens

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 2

_MANIFEST = "shard long, name string, n_documents long, n_tokens long"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _place(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder given as Hadoop writes it (``file:/...`` included)."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


class SequenceWriter:
    """Writes a stream of ids as batches of equal-length sequences with masks."""

    def __init__(self, sink, id_type: pa.DataType, length: int, batch_sequences: int):
        self._length, self._batch, self._type = length, batch_sequences * length, id_type
        self._schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._held = 0

    def write(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= self._batch:
            held = np.concatenate(self._waiting)
            whole = len(held) - len(held) % self._batch
            for start in range(0, whole, self._batch):
                self._put(held[start:start + self._batch])
            self._waiting, self._held = [held[whole:]], len(held) - whole

    def _put(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self._length) * self._length, self._type.to_pandas_dtype())
        padded[:len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        self._file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(a), self._length) for a in (padded, mask)],
            schema=self._schema))

    def close(self) -> None:
        if self._held:
            self._put(np.concatenate(self._waiting))
        self._file.close()


class SequenceReader:
    """Random access to the sequences, and to any stretch of the tokens, of a shard file."""

    def __init__(self, source):
        self._file = pa.ipc.open_file(source)
        self._length = self._file.schema.field("ids").type.list_size
        self._rows = self._file.get_batch(0).num_rows if self._file.num_record_batches else 1

    @functools.lru_cache(maxsize=2)
    def _ids(self, batch: int) -> np.ndarray:
        return self._file.get_batch(batch).column("ids").flatten().to_numpy()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``."""
        row = self._file.get_batch(i // self._rows).slice(i % self._rows, 1)
        return row.column("ids").flatten().to_numpy(), row.column("mask").flatten().to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` tokens from token ``start`` of the shard on."""
        size, parts = self._rows * self._length, []
        while n > 0:
            part = self._ids(start // size)[start % size:start % size + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return np.concatenate(parts) if parts else np.empty(0, "u4")


def _write_shard(folder: str, definition: str, end_id: int, length: int):
    """A mapInArrow function that writes its ordered (doc_id, text) rows as one shard."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = tokens.id_encoder(definition), TaskContext.get().partitionId()
        size = max(encoder.n_ids, end_id + 1)
        name = f"{shard:06d}-{uuid.uuid4().hex}.arrow"
        fs, path = _place(folder)
        fs.create_dir(path, recursive=True)
        documents = total = 0
        with fs.open_output_stream(f"{path}/sequences-{name}") as sink, \
                fs.open_output_stream(f"{path}/documents-{name}") as index_sink, \
                pa.ipc.new_file(index_sink, _DOCUMENTS) as index:
            sequences = SequenceWriter(sink, pa.uint16() if size <= 1 << 16 else pa.uint32(), length, BATCH_SEQUENCES)
            for batch in tables.slices(batches):
                starts, lengths = [], []
                for text in batch.column(1):
                    ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
                    sequences.write(ids)
                    starts.append(total)
                    lengths.append(len(ids))
                    total += len(ids)
                index.write_batch(pa.record_batch(
                    [batch.column(0), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())], schema=_DOCUMENTS))
                documents += batch.num_rows
            sequences.close()
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "name": [name], "n_documents": [documents], "n_tokens": [total]})

    return write


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, definition: str, end_id: int = END_ID,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write all documents as shards under ``folder``; returns the manifest (shard, name, n_documents, n_tokens).

    Texts are encoded with the tokenizer in ``definition`` (the JSON text of its
    file) and closed with ``end_id``; a NULL or empty text gives the end id alone.
    Rows with a NULL id come first; rows with one id follow each other in text
    order.  An empty table gives shards without sequences, or none.
    ``folder`` must be one that all executors reach.
    """
    ordered = tables.texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return workspace.stage(spark, ordered.mapInArrow(_write_shard(folder, definition, end_id, length), _MANIFEST))


def _read_shard(folder: str):
    """A mapInArrow function from manifest rows to the documents their files hold."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _place(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with fs.open_input_file(f"{path}/sequences-{row['name']}") as source, \
                        fs.open_input_file(f"{path}/documents-{row['name']}") as index:
                    sequences = SequenceReader(source)
                    file = pa.ipc.open_file(index)
                    for i in range(file.num_record_batches):
                        docs = file.get_batch(i)
                        spans = zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist())
                        crcs = [zlib.crc32(sequences.tokens(start, n).astype("<u4").tobytes()) for start, n in spans]
                        starts = pa.array(docs.column("start").to_numpy() + row["first_token"], pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [docs.column("doc_id"), starts, docs.column("n_tokens"), pa.array(crcs, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files.

    ``start`` counts the tokens of all documents before it, across shards.
    """
    # One row per shard, not per document: a single task can number them.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.where("n_documents > 0").select(
        "name", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first_token"))
    tasks = max(1, manifest.count())
    return placed.repartition(tasks).mapInArrow(
        _read_shard(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of ``folder`` as token files and return what the files hold per document."""
    target = workspace.job_folder(spark, "token-files")
    definition = tokens.read_definition(tokens.tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(write_token_files(spark, tables.documents(spark, folder), target, definition), target)
