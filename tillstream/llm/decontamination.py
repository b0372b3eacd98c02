"""Finds benchmark items inside documents, however long the documents are.

The smallest hash of an item's shingles belongs to a shingle that is in a
document with a chance equal to the share of the item that the document holds,
whatever the document's size. So an item is searched by the shingles that are
smallest under several hash functions. Items are partitioned by size: small
ones are searched by every shingle, larger ones by ``SIGNATURE`` of them, and
a document is only held against items small enough to fit into it. Every
candidate is then verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.shingles import mix, text_groups
from tillstream.tables import read_table

MIN_CONTAINMENT_PERCENT = 75
SIGNATURE = 16
ITEMS_PER_PASS = 50_000

_SEEDS = np.random.default_rng(6).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64)


class ItemIndex:
    """Shingle sets of benchmark items and the signature shingles that lead to them."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.sets = [], []
        for group in text_groups(pa.array(texts, pa.string()), lower=True):
            hashes, firsts = group.shingles()
            for i in range(len(group)):
                if firsts[i] < firsts[i + 1]:
                    self.ids.append(ids[group.first_row + i])
                    self.sets.append(np.unique(hashes[firsts[i] : firsts[i + 1]]))
        self.needed = np.array([-(-MIN_CONTAINMENT_PERCENT * len(s) // 100) for s in self.sets], dtype=np.int64)
        keys = [s if len(s) <= SIGNATURE else self._signature(s) for s in self.sets]
        owners = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    @staticmethod
    def _signature(shingles: np.ndarray) -> np.ndarray:
        return np.unique(shingles[[int(np.argmin(mix(shingles ^ seed))) for seed in _SEEDS]])

    def matches(self, shingles: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) for the items that a text holds."""
        likely = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        found = shingles[likely]
        left, right = np.searchsorted(self.keys, found), np.searchsorted(self.keys, found, side="right")
        texts = np.searchsorted(firsts, likely, side="right") - 1
        candidates = {
            (int(text), int(owner))
            for text, a, b in zip(texts[left < right], left[left < right], right[left < right])
            for owner in self.owners[a:b]
        }
        last, own = -1, None
        for text, item in sorted(candidates):
            if text != last:
                last, own = text, np.unique(shingles[firsts[text] : firsts[text + 1]])
            if self.needed[item] <= len(own):
                shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
                if shared >= self.needed[item]:
                    yield text, item, shared


def _indexes(benchmark: DataFrame, items_per_pass: int) -> Iterator[ItemIndex]:
    """The items in blocks that fit into every worker's memory."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator()
    while block := list(islice(rows, items_per_pass)):
        yield ItemIndex([r[0] for r in block], [r[1] for r in block])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row per document and benchmark item whose shingles the document holds to 75% or more.

    ``containment`` is the held share. Null and empty texts match nothing, on
    either side; items of fewer than five words match documents that consist
    of just those words. Repeated rows each give their own matches.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id string, n_shared long, containment double"
    found = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, items_per_pass):
        shared_index = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared_index=shared_index) -> Iterator[pa.RecordBatch]:
            index = shared_index.value
            for batch in batches:
                for group in text_groups(batch.column(1), lower=True):
                    hits = list(index.matches(*group.shingles()))
                    ids = batch.column(0).take(pa.array([group.first_row + text for text, _, _ in hits], pa.int64()))
                    items = pa.array([index.ids[item] for _, item, _ in hits], pa.string())
                    shared = [n for _, _, n in hits]
                    shares = [n / len(index.sets[item]) for _, item, n in hits]
                    columns = [ids, items, pa.array(shared, pa.int64()), pa.array(shares, pa.float64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "n_shared", "containment"])

        found = found.union(docs.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    spark, at = docs.sparkSession, docs.columns.index("text")
    for index in _indexes(benchmark, items_per_pass):
        shared_index = spark.sparkContext.broadcast(index)

        def select(batches: Iterator[pa.RecordBatch], shared_index=shared_index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for group in text_groups(batch.column(at), lower=True):
                    clean[[group.first_row + text for text, _, _ in shared_index.value.matches(*group.shingles())]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(select, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of ``benchmark`` that occur in ``documents``."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
