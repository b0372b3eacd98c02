"""Aligns the tokens that two tokenizers make of the same texts.

Texts are first brought together by their full text, so that each distinct text
is tokenized and aligned once, however often it occurs. Its pairs of
overlapping tokens then count once for each document that holds the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import row_slices
from tillstream.llm.pieces import SPACE, PieceEncoder
from tillstream.llm.tokens import ID_TYPE, SpacedEncoder, TouchingSpace, tokenizer_path
from tillstream.session import new_work_dir
from tillstream.tables import read_table

ALIGNED_BYTES = 1 << 20
#: Words whose ids a worker remembers for either tokenizer.
REMEMBERED = 3 << 18
#: Pairs of ids whose counts are held in memory at once, about 24 bytes each.
COUNTS_AT_ONCE = 1 << 21

ALIGNED = "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Aligner:
    """Tokenizes texts, each after a space, with a byte-level tokenizer (a) and a sentencepiece model (b), and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: str):
        self.a, self.b = SpacedEncoder(byte_level), PieceEncoder(pieces)
        self.a.tokenizer.encode_special_tokens = True
        a_tokens = {i: len(token) for token, i in self.a.tokenizer.get_vocab().items()}
        b_tokens = {i: len(piece.replace(SPACE, " ").encode()) for i, piece in self.b.pieces.items()} | dict.fromkeys(self.b.bytes.values(), 1)
        self.a_sizes, self.b_sizes = (np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)]) for sizes in (a_tokens, b_tokens))
        # How an id is written inside its group and at the end of its side.
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.written = [b"%d%s" % (i, mark) for i in ids for mark in (b",", b"|", b";")]

    def tokens(self, text: str) -> tuple[bytes, bytes]:
        """The ids of both tokenizers.

        None for an empty text and for one with the letter that the model writes
        for a space, the only one that it doesn't give back.
        """
        if not text or SPACE in text:
            return b"", b""
        for side in (self.a, self.b):
            if len(side) > REMEMBERED:
                side.clear()
        words = self.b.words(text)
        try:
            a = b"".join(map(self.a.__getitem__, words))
        except TouchingSpace:
            a = self.a.whole(" " + text)
        return a, b"".join(map(self.b.__getitem__, words))

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text: ids of either side, groups, links, the digest of the groups, its distinct links and how often each occurs.

        All texts are laid out one after another, and every byte where a token
        ends is marked for its side. A link ends at each mark, a group where
        both sides have one.
        """
        found = [self.tokens(text) for text in texts]
        a, b = (np.frombuffer(b"".join(side), ID_TYPE).astype(np.int64) for side in zip(*found))
        n_a, n_b = (np.array([len(own) // ID_TYPE.itemsize for own in side]) for side in zip(*found))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        marks = np.zeros((a_ends[-1] if len(a) else 0) + 1, dtype=np.uint8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        ends = np.flatnonzero(marks)
        ends_a, ends_b = (marks[ends] & 1).astype(np.int64), (marks[ends] >> 1).astype(np.int64)
        a_done, b_done = np.cumsum(ends_a), np.cumsum(ends_b)
        links = a[a_done - ends_a] << 32 | b[b_done - ends_b]
        cuts = np.flatnonzero(ends_a & ends_b)

        # Groups are written as the ids of a, then those of b; so a token of a stands behind the b tokens of all groups before.
        a_last, b_last = a_done[cuts], b_done[cuts]
        a_sizes, b_sizes = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        a_written, b_written = 3 * a, 3 * b
        a_written[a_last - 1] += 1
        b_written[b_last - 1] += 2
        order[np.arange(len(a)) + np.repeat(b_last - b_sizes, a_sizes)] = a_written
        order[np.arange(len(b)) + np.repeat(a_last, b_sizes)] = b_written

        text_ends = np.concatenate([[0], np.cumsum(n_a)])
        link_ends = np.where(text_ends > 0, np.searchsorted(a_done, text_ends) + 1, 0)
        group_ends, written_ends = np.searchsorted(cuts, link_ends), text_ends + np.concatenate([[0], np.cumsum(n_b)])
        for i in range(len(texts)):
            pairs, times = np.unique(links[link_ends[i] : link_ends[i + 1]], return_counts=True)
            written = b"".join(map(self.written.__getitem__, order[written_ends[i] : written_ends[i + 1]].tolist()))
            digest = hashlib.sha256(written[:-1]).hexdigest() if written else ""
            yield int(n_a[i]), int(n_b[i]), int(group_ends[i + 1] - group_ends[i]), int(times.sum()), digest, pairs, times.astype(np.int32)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per Python worker, kept from task to task."""
    return Aligner(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row for each distinct text, with the pairs of ids that overlap in it and how often each does.

    ``key`` is the SHA-256 digest of the text and ``copies`` the number of its
    documents. A text that is empty, or that either tokenizer doesn't give back
    byte for byte after a space, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = aligner(byte_level, pieces)
        for batch in batches:
            for part in row_slices(batch, 0, ALIGNED_BYTES):
                columns = map(pa.array, zip(*find.align(part.column(0).to_pylist())))
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), *columns],
                                                 names=["key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    texts = docs.select(F.col("text").cast("string")).filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select("text", text_key(), "copies").mapInArrow(align, ALIGNED)


def text_key():
    return F.unhex(F.sha2("text", 256)).alias("key")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, ``count``, ``best``: in how many documents two ids overlap, and whether that is the most for ``a``."""
    pair = F.col("pair")
    counts = (
        aligned.select(F.explode("pairs").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("count"))
        .select(F.shiftright(pair, 32).alias("a"), pair.bitwiseAND(0xFFFFFFFF).alias("b"), "count")
    )
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_measures(aligned: DataFrame, counts: DataFrame, pairs_at_once: int = COUNTS_AT_ONCE) -> DataFrame:
    """``key``, ``n_best``, ``count_sum``: over a text's links, how many are the best of their first id, and the sum of their counts.

    ``counts`` is a written result of ``pair_counts``. The texts are read once
    for every ``pairs_at_once`` pairs, so that memory is bounded whatever the
    number of pairs.
    """
    coded = counts.select((F.shiftleft("a", 32).bitwiseOR(F.col("b"))).alias("pair"), "count", "best")
    blocks = max(1, -(-counts.count() // pairs_at_once))
    share = F.pmod(F.xxhash64("pair"), F.lit(blocks))
    measured = [_measure(aligned, coded.filter(share == block)) for block in range(blocks)]
    if len(measured) == 1:
        return measured[0]
    return reduce(DataFrame.union, measured).groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _measure(aligned: DataFrame, block: DataFrame) -> DataFrame:
    known = block.orderBy("pair").toArrow()
    spark = aligned.sparkSession
    shared = spark.sparkContext.broadcast([known[name].to_numpy() for name in ("pair", "count", "best")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            lists, times = batch.column(1), batch.column(2).flatten().to_numpy()
            links, row = lists.flatten().to_numpy(), lists.value_parent_indices().to_numpy()
            at = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
            held = pairs[at] == links if len(pairs) else np.zeros(len(links), dtype=bool)
            at, row, times = at[held], row[held], times[held].astype(np.int64)
            sums = np.zeros((2, len(batch)), dtype=np.int64)
            np.add.at(sums[0], row, times * best[at])
            np.add.at(sums[1], row, times * counts[at])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums[0]), pa.array(sums[1])], names=["key", "n_best", "count_sum"])

    return aligned.select("key", "pairs", "times").mapInArrow(measure, "key binary, n_best long, count_sum long")


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer agree on every document."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "alignment")
    align_texts(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    measured = link_measures(aligned, spark.read.parquet(f"{folder}/pairs"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    found = docs.select("doc_id", text_key()).join(aligned.drop("pairs", "times").join(measured, "key"), "key", "left")
    return found.select(
        F.col("doc_id").cast("long"),
        *(F.coalesce(F.col(name), F.lit(0)).alias(name) for name in numbers),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
