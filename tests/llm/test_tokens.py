"""Packing, token files and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from flatlens.llm import packing, token_counts, token_files, tokens

# Made-up texts with white space, control characters and special-token strings in odd places.
ODD_TEXTS = ["", " ", "  ", "\n", " \n a", "a  b  c", "\x1c a", "<|endoftext|> x <|endoftext|>", "a  \n  b\t\tc ",
             "x" * 5000, "▁a ▁", "é è\n\nb  ", "\x00a b", "日本語 テキスト", "😀 😀😀", "it's we'll 's", "<s> </s>", None,
             "word " * 3000, "a　b  c"]


@pytest.fixture(scope="module")
def definition():
    return tokens.read_definition(tokens.tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x", 1), (3, "\n", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, start int").repartition(3)


def _expected(docs, definition, end_id):
    library = tokens.IdEncoder(definition).library
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    return [(i, library.encode(t, add_special_tokens=False).ids + [end_id]) for i, t in rows]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:])))


def test_pieces_restore_every_token_and_fill_sequences_without_gaps(spark, docs, definition):
    pieces = packing.pack(spark, docs, definition, with_ids=True).collect()
    expected = [(i, s, len(ids[s:s + 1024]), _crc(ids[s:s + 1024]), len(ids))
                for i, ids in _expected(docs, definition, 0) for s in range(0, len(ids), 1024)]
    assert _sorted((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == _sorted(expected)
    assert all(_crc(p.ids) == p.ids_crc32 for p in pieces)
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + p.length
    assert sorted(by_sequence) == list(range(len(by_sequence))) and max(by_sequence.values()) <= 1024


def test_long_runs_of_white_space_are_encoded_whole(definition):
    encoder = tokens.IdEncoder(definition)
    for run in (" " * 2_000_000, "\n" * 2_000_000):
        text = "a" + run + "b"
        ids = encoder.encode(text)
        assert ids.dtype == np.uint32 and encoder.library.decode(ids.tolist(), skip_special_tokens=False) == text


def test_best_fit_matches_placing_pieces_one_by_one():
    rng = np.random.default_rng(3)
    for capacity in (1, 7, 16, 100):
        lengths = sorted(rng.integers(1, capacity + 1, 500).tolist(), reverse=True)
        rooms = []
        for n in lengths:
            fitting = [r for r in rooms if r >= n]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else capacity) - n)
        runs = packing.best_fit_decreasing({n: lengths.count(n) for n in lengths}, capacity)
        used = {}
        for r in runs:
            for rank in range(r.end_rank - r.first_rank):
                sequence = r.first_sequence + rank // r.per_sequence
                used[sequence] = used.get(sequence, 0) + r.length
        assert sorted(capacity - u for u in used.values()) == sorted(rooms)


def test_token_files_hold_all_documents_in_id_order(spark, docs, definition, scratch):
    manifest = token_files.write_token_files(spark, docs, scratch, definition, length=64)
    found = sorted(token_files.read_token_files(manifest, scratch).collect(), key=lambda r: r.start)
    ordered = sorted(_expected(docs, definition, 2), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in found] == [i for i, _ in ordered]
    assert found[0].start == 0 and all(b.start == a.start + a.n_tokens for a, b in zip(found, found[1:]))
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == _sorted(
        (i, len(ids), _crc(ids)) for i, ids in ordered)


def test_sequences_and_masks_are_read_at_random(tmp_path):
    import pyarrow as pa

    ids = np.arange(1000, dtype=np.uint32)
    path = str(tmp_path / "shard.arrow")
    with pa.OSFile(path, "wb") as sink:
        writer = token_files.SequenceWriter(sink, pa.uint16(), 64, 4)
        for start in range(0, 1000, 77):
            writer.write(ids[start:start + 77])
        writer.close()
    reader = token_files.SequenceReader(pa.memory_map(path))
    assert reader.tokens(250, 300).tolist() == list(range(250, 550))
    last, mask = reader.sequence(15)
    assert last[mask].tolist() == list(range(960, 1000)) and len(last) == 64


def test_counts_equal_the_library(docs):
    model = tokens.read_model(tokens.tokenizer_file("piece_bpe_32k.model"))
    library = tokens.PieceCounter(model, None).library
    found = token_counts.count_tokens(docs, model, limit=100).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect()]
    assert _sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == _sorted(expected)
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)


def test_empty_tables(spark, docs, definition, scratch):
    none = docs.where("false")
    assert packing.pack(spark, none, definition).isEmpty()
    assert token_files.read_token_files(token_files.write_token_files(spark, none, scratch, definition), scratch).isEmpty()
