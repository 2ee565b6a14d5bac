"""Token counts of documents under a SentencePiece vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flatlens.llm import tables, tokens

TOKEN_LIMIT = 4096


def _count(model: bytes, whole: frozenset[str] | None, limit: int):
    """A mapInArrow function from (doc_id, text) to byte and token counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = tokens.piece_counter(model, whole)
        for batch in tables.slices(batches):
            texts = [t.as_py() for t in batch.column(1)]
            n = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n, pa.int64()),
                 pa.array([k > limit for k in n], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return count


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``model`` holds the bytes of a SentencePiece model file.  Which words are one
    piece is proved here, once, and the list travels with the tasks.  A NULL or
    empty text has no bytes and no tokens; repeated rows and NULL ids are counted
    like any other; other columns are ignored.
    """
    whole = tokens.whole_words(model)
    return tables.texts(docs).mapInArrow(
        _count(model, whole, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of ``folder``, with a mark on those over 4096 tokens."""
    return count_tokens(tables.documents(spark, folder), tokens.read_model(tokens.tokenizer_file("piece_bpe_32k.model")))
