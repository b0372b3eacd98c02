"""Writes token ids to binary files and reads single documents back.

A file holds the ids of its documents one after another, then the document
boundaries and the document ids. Both are rising sequences, stored in
Elias-Fano form: the low bits of each value packed together, the high bits in
unary. That takes about two bits a value more than the low bits, and a short
table of sampled positions lets ``select`` find one value without decoding the
others.

Layout: ids | boundaries | document ids | footer of fixed size.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tokens import ID_TYPE, WordEncoder, encoder, tokenizer_path
from tillstream.session import new_work_dir
from tillstream.tables import read_table

END_OF_TEXT = 1
MAGIC = b"TOKFILE1"
FOOTER = "<8sBqqqqqq"
SEQUENCE_HEAD = "<qBqqq"
SAMPLED = 256
READ_IDS = 1 << 21


@dataclass
class EliasFano:
    """A rising sequence of numbers from 0 on."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(count)
        high = np.zeros((top >> low_bits) + count + 1, dtype=np.uint8)
        high[places] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::SAMPLED].astype("<u8"))

    def decode(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((places - np.arange(self.count)) << self.low_bits) | low

    def select(self, i: int) -> int:
        """Value ``i``, from the sampled position before it on."""
        place, ahead = int(self.samples[i // SAMPLED]), i % SAMPLED
        byte = place // 8
        seen = -int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: place % 8].sum())
        while True:
            bits = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little"))
            if seen + len(bits) > ahead:
                break
            seen, byte = seen + len(bits), byte + 64
        high = 8 * byte + int(bits[ahead - seen]) - i
        at = np.arange(i * self.low_bits, (i + 1) * self.low_bits)
        low = (self.low[at // 8] >> (at % 8).astype(np.uint8)) & 1
        return (high << self.low_bits) | int(low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64)))

    def to_bytes(self) -> bytes:
        head = struct.pack(SEQUENCE_HEAD, self.count, self.low_bits, len(self.low), len(self.high), len(self.samples))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high, samples = struct.unpack_from(SEQUENCE_HEAD, data)
        a = struct.calcsize(SEQUENCE_HEAD)
        return cls(count, low_bits, np.frombuffer(data, np.uint8, low, a), np.frombuffer(data, np.uint8, high, a + low),
                   np.frombuffer(data, "<u8", samples, a + low + high))


class TokenFile:
    """Reads a token file; the boundaries and document ids fit in memory, the ids stay in the file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        self.file.seek(self.file.size() - struct.calcsize(FOOTER))
        magic, width, self.n_ids, a, b, self.first_doc, self.n_null, _ = struct.unpack(FOOTER, self.file.read())
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.id_type = np.dtype(f"<u{width}")
        self.file.seek(width * self.n_ids)
        self.boundaries = EliasFano.from_bytes(self.file.read(a))
        self.doc_ids = EliasFano.from_bytes(self.file.read(b))

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` to ``end``."""
        self.file.seek(self.id_type.itemsize * start)
        return np.frombuffer(self.file.read(self.id_type.itemsize * (end - start)), self.id_type)

    def document(self, i: int) -> np.ndarray:
        """The ids of document number ``i`` of the file."""
        return self.ids(self.boundaries.select(i), self.boundaries.select(i + 1))

    def all_doc_ids(self) -> list[int | None]:
        return [None] * self.n_null + (self.doc_ids.decode() + self.first_doc).tolist()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_OF_TEXT) -> list:
    """Writes the ids of all documents in rising ``doc_id`` order and returns one row per file, in that order.

    ``folder`` is a new folder on storage that all executors share. A file gets
    its name only when it is complete, so a repeated task replaces nothing by
    half. Null ids come first; a null text counts as empty and gives just the
    end id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(WordEncoder, tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        system, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, draft = f"{root}/part-{part:06d}.tokens", f"{root}/{uuid.uuid4().hex}.unfinished"
        system.create_dir(root, recursive=True)
        boundaries, doc_ids = [0], []
        with system.open_output_stream(draft) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode.encode(text.as_py() or "") + end_id.to_bytes(4, "little"), ID_TYPE)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    boundaries.append(boundaries[-1] + len(ids))
                    doc_ids.append(doc_id)
            known = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
            first = int(known[0]) if len(known) else 0
            a = EliasFano.encode(np.array(boundaries, dtype=np.int64)).to_bytes()
            b = EliasFano.encode(known - first).to_bytes()
            out.write(a + b + struct.pack(FOOTER, MAGIC, width, boundaries[-1], len(a), len(b), first, len(doc_ids) - len(known), 0))
        system.move(draft, name)
        row = {"part": [part], "file": [f"part-{part:06d}.tokens"], "n_docs": [len(doc_ids)], "n_ids": [boundaries[-1]]}
        yield pa.RecordBatch.from_pydict(row)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # Sorted here, not by Spark, which would run the whole job once more to sample the parts.
    return sorted(ordered.mapInArrow(write, "part long, file string, n_docs long, n_ids long").collect(), key=lambda row: row.part)


def read_token_files(spark: SparkSession, folder: str, files: list) -> DataFrame:
    """One row per document: its place among all ids, its number of ids and their checksum.

    ``files`` is what ``write_token_files`` returned.
    """
    starts = np.cumsum([0, *[f.n_ids for f in files]]).tolist()
    places = [(f"{folder}/{f.file}", start) for f, start in zip(files, starts) if f.n_docs]
    listed = spark.createDataFrame(places, "path string, start long").repartition(max(1, len(places)), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = TokenFile(path)
                bounds, doc_ids = tokens.boundaries.decode(), tokens.all_doc_ids()
                i = 0
                while i < len(doc_ids):
                    j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + READ_IDS, side="right")) - 1)
                    ids = tokens.ids(bounds[i], bounds[j]).astype(ID_TYPE)
                    own = bounds[i : j + 1] - bounds[i]
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(own, own[1:])]
                    columns = [doc_ids[i:j], bounds[i:j] + start, np.diff(own), sums]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])
                    i = j

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all of ``documents`` as token files and reads every document's place back."""
    folder = new_work_dir(spark, "token-files")
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder, files)
