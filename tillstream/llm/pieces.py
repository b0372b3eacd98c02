"""Encodes texts with a sentencepiece byte-pair model and decodes them again.

The library merges the best pair of neighbouring pieces again and again. Here
each word is read once from left to right instead: every prefix of it has one
last piece, found among the pieces that an automaton sees ending there. A piece
is the last one exactly if it and the last piece of the prefix before it would
both survive the merging side by side. The pieces of the whole word follow
backwards from its end. Workers remember the words they have met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import row_slices
from tillstream.llm.tokens import ID_TYPE, KEPT_WORDS, PUNCTUATION, tokenizer_path
from tillstream.tables import read_table

#: How models write a space.
SPACE = "▁"
KEPT_PAIRS = 1 << 19
DECODED_BYTES = 1 << 22
NEVER = 1 << 62


class PieceEncoder(dict):
    """Maps words, each standing for a space and itself, to their ids as little-endian 32-bit numbers.

    ``encode`` gives the ids that ``encode`` of the library gives without begin
    and end ids. It is for byte-pair models with byte fallback that leave
    letters as they are, put a space before every text and hold no piece in
    which a space follows another letter.
    """

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        self.bytes = {int(self.library.id_to_piece(i)[1:-1], 16): i for i in ids if self.library.is_byte(i)}
        special = {i for i in ids if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        self.pieces = {i: self.library.id_to_piece(i) for i in ids if i not in special}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        ranks = {score: rank for rank, score in enumerate(sorted({self.library.get_score(i) for i in self.pieces}, reverse=True))}
        # When a piece is merged. In a tie the leftmost pair goes first, so there is a moment before and after each rank.
        self.merged_at = {i: 2 * ranks[self.library.get_score(i)] + 1 if len(piece) > 1 else -1 for i, piece in self.pieces.items()}
        self.matches = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            if len(piece) > 1:
                self.matches.add_word(piece, (len(piece), i))
        self.matches.make_automaton()
        self.touching = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.halves: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[int, bool] = {}

    def split(self, piece: int) -> tuple[int, int]:
        """The two pieces that a piece is merged from."""
        if piece not in self.halves:
            parts = [self.ids[letter] for letter in self.pieces[piece]]
            while len(parts) > 2:
                joined = [self.ids.get(self.pieces[a] + self.pieces[b]) for a, b in zip(parts, parts[1:])]
                at = min(range(len(joined)), key=lambda i: NEVER if joined[i] is None else self.merged_at[joined[i]])
                parts[at : at + 2] = [joined[at]]
            self.halves[piece] = tuple(parts)
        return self.halves[piece]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces side by side.

        Walks back through the merges on both sides of their border, latest
        first, and looks for a moment when a merge across it would have won.
        """
        until = NEVER
        while True:
            joined = self.ids.get(self.pieces[left] + self.pieces[right])
            if joined is not None and self.merged_at[joined] < until:
                return False
            a, b = self.merged_at[left], self.merged_at[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                until, left = a - 1, self.split(left)[1]
            else:
                until, right = b + 1, self.split(right)[0]

    def merge(self, text: str) -> bytes:
        """Ids of a text in which spaces are written as the model writes them."""
        # The last piece of each prefix; where none is noted, it is the last letter alone.
        last: list[int | None] = [None] * (len(text) + 1)
        letters, neighbours = self.ids, self.neighbours
        for end, (length, piece) in self.matches.iter(text):
            end += 1
            if last[end] is not None:
                continue
            start = end - length
            before = last[start] or (letters.get(text[start - 1]) if start else None)
            if before is not None:
                pair = before << 32 | piece
                if pair not in neighbours:
                    if len(neighbours) >= KEPT_PAIRS:
                        neighbours.clear()
                    neighbours[pair] = self.compatible(before, piece)
                if not neighbours[pair]:
                    continue
            last[end] = piece
        found, end = [], len(text)
        while end:
            piece = last[end]
            if piece is not None:
                found.append(piece)
                end -= len(self.pieces[piece])
                continue
            end -= 1
            if text[end] in letters:
                found.append(letters[text[end]])
            else:
                found += [self.bytes[byte] for byte in reversed(text[end].encode())]
        return b"".join([piece.to_bytes(4, "little") for piece in reversed(found)])

    def learn(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if word[0] in " \n":
            return self.merge(word.replace(" ", SPACE))
        if letters and letters != word and letters[-1] + word[len(letters)] not in self.touching:
            return self[letters] + self.merge(word[len(letters) :])
        return self.merge(SPACE + word)

    def __missing__(self, word: str) -> bytes:
        ids = self.learn(word)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        """Cuts a text where no piece can cross; a word that starts with neither space nor line break stands for a space and itself."""
        text = text.replace(SPACE, " ")
        words = text.replace("\n", " \n").split(" ")
        if "" not in words:
            return words
        # Spaces side by side or at an edge belong together.
        return [word[1:] if word[1:2].strip() else word for word in re.findall(" +[^ ]*", " " + text)] if text else []

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words(text)))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Adds ``ids`` and ``decoded`` to ``doc_id``: all ids with begin and end ids as binary, and the text they decode to.

    A null text counts as empty. Rows stay as they are, repeated ones included.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        decode = encoder.library.decode
        begin, end = (i.to_bytes(4, "little") for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch in batches:
            for part in row_slices(batch, 1, DECODED_BYTES):
                ids = [begin + encoder.encode(text or "") + end for text in part.column(1).to_pylist()]
                decoded = [decode(np.frombuffer(own, ID_TYPE).tolist()) for own in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
