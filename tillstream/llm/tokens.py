"""Token ids of whole texts, fast enough for a full corpus.

Byte-pair tokenizers cut a text into words before they merge letters, so the
ids of a text are the ids of its words one after another. Each Python worker
remembers the words it has met and asks the tokenizer only about new ones.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np

KEPT_WORDS = 1 << 19
ID_TYPE = np.dtype("<u4")
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

# The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TouchingSpace(Exception):
    """The piece has white space at its edge, so its neighbours decide its ids."""


class TextEncoder(dict):
    """Maps pieces of text to their ids, as bytes of little-endian unsigned 32-bit numbers.

    ``encode`` gives the ids that the tokenizer gives for the whole text
    without special tokens added.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def whole(self, text: str) -> bytes:
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype=ID_TYPE).tobytes()

    def merged(self, letters: str, before: str = "") -> bytes:
        """Ids of one run of letters or of punctuation, straight from the merge table."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_CHARS)
        return b"".join([token.id.to_bytes(4, "little") for token in self.merge(before + letters)])

    def learn(self, piece: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        ids = self.learn(piece)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[piece] = ids
        return ids


class SpacedEncoder(TextEncoder):
    """For byte-level tokenizers, which join a space to the word after it.

    A piece stands for a space and itself; one that starts with a line break
    stands for itself.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.line_break = self.whole("\n")

    def learn(self, piece: str) -> bytes:
        own = piece[1:] if piece[:1] == "\n" else piece
        if not own or own[0].isspace() or own[-1].isspace():
            raise TouchingSpace
        letters = own.rstrip(PUNCTUATION)
        if letters.isalpha():
            if letters != own:
                return self[piece[: len(piece) - len(own) + len(letters)]] + self.merged(own[len(letters) :])
            return self.merged(own, "Ġ") if own is piece else self.line_break + self.merged(own)
        return self.whole(" " + own) if own is piece else self.line_break + self.whole(own)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        first, *pieces = text.replace("\n", " \n").split(" ")
        try:
            return self["\n" + first][len(self.line_break) :] + b"".join(map(self.__getitem__, pieces))
        except TouchingSpace:
            return self.whole(text)


class WordEncoder(TextEncoder):
    """For tokenizers that drop white space and case and mark word ends."""

    def learn(self, piece: str) -> bytes:
        letters = piece.rstrip(PUNCTUATION)
        if letters.isalpha():
            if letters != piece:
                return self[letters] + self.merged(piece[len(letters) :])
            if letters.isascii():
                return self.merged(letters.lower())
            lowered = "".join([c.lower() for c in letters])
            if lowered.isalpha() and unicodedata.is_normalized("NFC", letters):
                return self.merged(lowered)
        return self.whole(piece)

    def encode(self, text: str) -> bytes:
        if text.isascii():
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(kind: type[TextEncoder], path: str) -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    return kind(path)
