"""Token ids of whole texts, encoded piece by piece with a cache.

The tokenizers used here never merge across the start of a run of white
space, nor from a letter to an ASCII mark, so a text's ids are those of its
pieces (blanks plus the word or marks after them) one after another. Words
repeat, so most pieces come from the cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# The code points that Unicode calls white space.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PIECE = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_RARE = "\0" + _SPACE.replace(" ", "").replace("\n", "")
_CACHED_PIECES = 1_000_000
_LONGEST_CACHED = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pieces(text: str) -> list[str]:
    """``text`` cut before every run of white space."""
    if any(c in text for c in _RARE):
        return _PIECE.findall(text)
    # A null character marks each blank, then goes again where a blank stands before it.
    text = text.replace(" ", "\0 ").replace("\n", "\0\n").replace(" \0", " ").replace("\n\0", "\n")
    return text.split("\0")


class PieceEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes.

    The strings of special tokens are ordinary text here. The cache is emptied
    when it is full, so memory stays bounded whatever the vocabulary.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        (self.bar,) = self.tokenizer.encode(" |", add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters alone, read as one text with a bar after each word."""
        ids = self.tokenizer.encode_batch_fast([" |".join(words) + " |"], add_special_tokens=False)[0].ids
        ids, start = np.array(ids, "<u4"), 0
        data = ids.tobytes()
        for end in (np.flatnonzero(ids == self.bar) * ids.itemsize).tolist():
            yield data[start:end]
            start = end + ids.itemsize

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of ``pieces``; marks after a letter are looked up by themselves."""
        marked, new = {}, set()
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            if word != piece and word[-1:].isalpha():
                marked[piece] = parts = (word, piece[len(word) :])
                new.update(parts)
            else:
                new.add(piece)
        words, others = [], []
        for piece in new.difference(self.known):
            (words if piece.removeprefix(" ").isalpha() else others).append(piece)
        if words:
            self.known.update(zip(words, self._encode_words(words)))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(others, found))
        self.known.update((p, self.known[word] + self.known[marks]) for p, (word, marks) in marked.items())

    def encode(self, text: str) -> bytes:
        pieces = _pieces(text)
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        ids = list(map(self.known.get, pieces))
        new = {p for p, i in zip(pieces, ids) if i is None}
        if new:
            self._learn(new)
            ids = [self.known[p] if i is None else i for p, i in zip(pieces, ids)]
            for piece in new:
                if len(piece) > _LONGEST_CACHED:
                    del self.known[piece]
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python process, kept between tasks."""
    return PieceEncoder(path)
