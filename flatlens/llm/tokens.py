"""Token ids and token counts of whole texts, equal to what the tokenizer libraries return.

Ids come from a tokenizers JSON file.  If the file describes a byte-level BPE
whose merge order is its id order, tiktoken encodes with the same vocabulary at
about four times the speed; any other file is left to the tokenizers library, and so is
a text that tiktoken can't split, such as one with a million blanks in a row.

Piece counts come from a SentencePiece model.  In a BPE model in which no piece
has a blank after another character, no merge reaches across the start of a
word.  So it can be proved once, for every word in the vocabulary, whether it
encodes alone as one piece.  Texts then look such words up and merge only the rest.

Tokenizer files are read where the job is started and travel with the tasks, so
executors need no copy.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level pre-tokenizer splits words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _same_in_tiktoken(definition: str) -> tiktoken.Encoding | None:
    """The tokenizer as a tiktoken encoding, or None if that could give other ids."""
    spec = json.loads(definition)
    words, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (words.get("type") != "ByteLevel" or not words.get("use_regex", True) or words.get("add_prefix_space")
            or spec.get("normalizer") or model.get("type") != "BPE" or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        return None
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in merges]
    if made != sorted(set(made)) or len(made) + 256 != len(model["vocab"].keys() - special.keys()):
        return None
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class IdEncoder:
    """Encodes texts with a tokenizer given as the JSON text of its file."""

    def __init__(self, definition: str):
        self._definition = definition
        self._fast = _same_in_tiktoken(definition)

    @functools.cached_property
    def library(self) -> Tokenizer:
        """The tokenizer itself; loaded only if it is needed."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def n_ids(self) -> int:
        """One more than the largest id."""
        return self._fast.n_vocab if self._fast else self.library.get_vocab_size()

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text as unsigned 32-bit integers; special tokens in it count as such."""
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # the splitting pattern ran out of stack
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "u4")


@functools.lru_cache(maxsize=1)
def id_encoder(definition: str) -> IdEncoder:
    """One encoder per Python worker, kept between tasks."""
    return IdEncoder(definition)


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file."""
    with open(path, "rb") as f:
        return f.read()


def whole_words(model: bytes) -> frozenset[str] | None:
    """Words that, after a blank, the model turns into one piece each.

    Found by encoding every vocabulary word alone, since merges need not lead to
    a string merely because it is in the vocabulary.  None if a piece has a blank
    after another character, or if the model rewrites texts before it merges:
    words can't be counted one by one then.
    """
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    # The probe holds what normalisers change: wide and composed letters, tabs, double and outer blanks.
    probe = "  Ａ é\t x "
    if any("▁" in p.lstrip("▁") for p in pieces) or sp.normalize(probe) != "▁" + probe.replace(" ", "▁"):
        return None
    words = [p[1:] for p in pieces if p.startswith("▁") and len(p) > 1 and p[1] != "▁"]
    return frozenset(w for w, ids in zip(words, sp.encode(words, num_threads=1)) if len(ids) == 1)


class PieceCounter:
    """Counts the pieces of texts under a SentencePiece model given as the bytes of its file."""

    def __init__(self, model: bytes, whole: frozenset[str] | None):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._whole = whole

    def count(self, text: str) -> int:
        """Number of pieces of the whole text."""
        if not text or self._whole is None or "▁" in text or "  " in text or text[0] == " " or text[-1] == " ":
            return len(self.library.encode(text))
        words = text.split(" ")
        rest = [w for w in words if w not in self._whole]
        return len(words) - len(rest) + (len(self.library.encode(" ".join(rest))) if rest else 0)


@functools.lru_cache(maxsize=1)
def piece_counter(model: bytes, whole: frozenset[str] | None) -> PieceCounter:
    """One counter per Python worker, kept between tasks."""
    return PieceCounter(model, whole)
