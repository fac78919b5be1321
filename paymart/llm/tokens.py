"""Encode texts with a stored tokenizer, reusing the ids of words met before."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"
#: Words remembered per Python worker, some 150 bytes each; the memory starts anew beyond.
MEMORY = 2_000_000
#: White space next to more white space, where a text can't be cut at spaces.
_RUN = re.compile(r"\s\s")
#: Marks that may follow a word without changing how it is split from them.
_ENDS = ".,;:!?"
#: Letters below this one are Latin, and letters to every version of Unicode.
_LATIN_END = "\u0250"


def _byte_chars() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_BYTE_CHARS = _byte_chars()
_SPACE = chr(_BYTE_CHARS[ord(" ")])


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class Encoder:
    """A byte-level BPE tokenizer that encodes each word once and looks it up afterwards.

    The texts' pre-tokens never reach across a lone space or line break between
    visible characters, nor from a letter to a full stop or comma. So
    ``"to be."`` has the ids of ``"to"``, ``" be"`` and ``"."`` put together.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        size = self._tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self.dtype = np.dtype("<u2" if self.bits <= 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._known: dict[str, bytes] = {}

    def _word(self, piece: str) -> bytes:
        """Ids of a piece that is one pre-token."""
        chars = piece.replace(" ", _SPACE) if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array(self._code, [t.id for t in self._model.tokenize(chars)]).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        known, others = self._known, []
        new = pieces.difference(known)
        if len(known) + len(new) > MEMORY:
            known.clear()
            new = pieces
        for piece in new:
            stem = piece.rstrip(_ENDS)
            word = stem[1:] if stem[:1] == " " else stem
            if not word.isalpha() or not word.isascii() and max(word) >= _LATIN_END:
                others.append(piece)
                continue
            ids = known.get(stem)
            if ids is None:
                ids = known[stem] = self._word(stem)
            if len(stem) < len(piece):
                tail = piece[len(stem) :]
                if tail not in known:
                    known[tail] = self._word(tail)
                known[piece] = ids + known[tail]
        for start in range(0, len(others), 10_000):
            part = others[start : start + 10_000]
            for piece, found in zip(part, self._tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[piece] = array(self._code, found.ids).tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text, without special tokens; a missing text has none."""
        split = [_pieces(t or "") for t in texts]
        self._learn(set().union(*split))
        known = self._known.__getitem__
        return [np.frombuffer(b"".join(map(known, pieces)), self.dtype) for pieces in split]


def _pieces(text: str) -> list[str]:
    """Cut a text before lone spaces and around lone line breaks; one with longer gaps stays whole."""
    if "\0" in text or _RUN.search(text):
        return [text]
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file; it stays between tasks."""
    return Encoder(path)
