"""Packs documents into fixed-length token sequences with as little padding as possible.

Documents longer than a sequence are cut; every piece then goes whole into one
sequence. Pieces are placed best fit first, longest first. Where the result is
above the least possible number of sequences, a local search exchanges pieces
between underfull sequences so that the sum of squared fills grows, until
whole sequences run empty.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tokens import SpacedEncoder, encoder, tokenizer_path
from tillstream.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
PIECES_PER_BLOCK = 1 << 17
PATIENCE = 64

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``size``: the first takes the remainder, the others are full.

    ``with_ids`` adds the ids themselves, as little-endian 32-bit numbers.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(SpacedEncoder, tokenizer).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = encode(text.as_py() or "") + end
                total = len(data) // 4
                cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(data[4 * a : 4 * b]))
                    if with_ids:
                        ids.append(data[4 * a : 4 * b])
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
            columns += [pa.array(values, pa.int64()) for values in (starts, lengths, sums)]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(ids, pa.binary())] * with_ids], names=names)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(cut, PIECE_SCHEMA + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Places pieces, longest first, into the fullest bin that still has room; returns the pieces of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(piece)
        else:
            room, at = size, len(bins)
            bins.append([piece])
        left = room - length
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(at)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, size: int, patience: int = PATIENCE) -> list[list[int]]:
    """Local search: empties the least filled bins by moves and exchanges with other underfull bins.

    A step moves a piece, or exchanges it for one or two shorter ones, and
    always shifts fill from the emptier bin to the fuller one. Ends when the
    free room is less than one bin or ``patience`` bins in a row resist.
    """
    fill = [int(lengths[b].sum()) for b in bins]
    underfull = [(f, i) for i, f in enumerate(fill) if f < size]
    room = sum(size - f for f, _ in underfull)
    heapq.heapify(underfull)
    resisted = 0
    while room >= size and underfull and resisted < patience:
        _, source = heapq.heappop(underfull)
        others = np.array([i for _, i in underfull], dtype=np.int64)
        free = size - np.array([fill[i] for i in others], dtype=np.int64)
        entries = [(o, p) for o, i in enumerate(others.tolist()) for p in bins[i]]
        owner = np.array([o for o, _ in entries], dtype=np.int64)
        given = lengths[[p for _, p in entries]] if entries else np.zeros(0, np.int64)
        changed = True
        while bins[source] and changed:
            changed = False
            for piece in sorted(bins[source], key=lambda p: -lengths[p]):
                own = int(lengths[piece])
                fits = np.flatnonzero(free >= own)
                if len(fits):
                    target, back = int(fits[np.argmin(free[fits])]), []
                else:
                    gain = own - given
                    gain[(gain <= 0) | (gain > free[owner])] = 0
                    best = int(np.argmax(gain)) if len(gain) else 0
                    if not len(gain) or not gain[best]:
                        target, back = _two_for_one(own, bins, others, free, lengths)
                    else:
                        target, back = int(owner[best]), [entries[best][1]]
                    if target < 0:
                        continue
                at = int(others[target])
                bins[source].remove(piece)
                bins[at].append(piece)
                for p in back:
                    bins[at].remove(p)
                    bins[source].append(p)
                shift = own - int(lengths[back].sum()) if back else own
                fill[source] -= shift
                fill[at] += shift
                free[target] -= shift
                entries = [(o, p) for o, i in enumerate(others.tolist()) for p in bins[i]]
                owner = np.array([o for o, _ in entries], dtype=np.int64)
                given = lengths[[p for _, p in entries]]
                changed = True
                break
        if bins[source]:
            resisted += 1
        else:
            resisted, room = 0, room - size
        underfull = [(fill[i], i) for i in others.tolist() if fill[i] < size]
        heapq.heapify(underfull)
    return [b for b in bins if b]


def _two_for_one(own: int, bins: list[list[int]], others: np.ndarray, free: np.ndarray, lengths: np.ndarray) -> tuple[int, list[int]]:
    """The bin and the two pieces whose exchange for a piece of length ``own`` fills the bin most."""
    best, found = 0, (-1, [])
    for target, at in enumerate(others.tolist()):
        pieces = sorted(bins[at], key=lambda p: lengths[p])
        if len(pieces) >= 2:
            shift = own - int(lengths[pieces[0]] + lengths[pieces[1]])
            if best < shift <= free[target]:
                best, found = shift, (target, pieces[:2])
    return found


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Piece numbers of each sequence."""
    bins = best_fit(lengths, size)
    least = -(-int(lengths.sum()) // size)
    return empty_bins(bins, lengths, size) if len(bins) > least else bins


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block: int = PIECES_PER_BLOCK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Pieces are dealt out by document and packed in blocks, so no task ever
    holds more than a block; a block leaves at most a few sequences underfull.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            table = pa.Table.from_batches(held).combine_chunks()
            lengths = table.column("length").to_numpy()
            ids, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for members in pack(lengths, size):
                ids[members] = sequence
                offsets[members] = np.cumsum(lengths[members]) - lengths[members]
                sequence += 1
            held.clear()
            table = table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))
            return table.to_batches()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= block:
                yield from placed()
        if sum(b.num_rows for b in held):
            yield from placed()

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition("doc_id", "piece").mapInArrow(place, fields + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document, with its sequence and its place there.

    A null or empty text is a piece of just the end id. Repeated rows are
    packed once each; other columns are ignored.
    """
    return place_pieces(cut_documents(docs, tokenizer, size, end_id, with_ids), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
