"""Market-basket analysis over stored invoices.

A basket is the set of distinct non-null stock codes on one invoice (rows
with an invoice number; invoices without items are empty baskets and still
count in N). Frequent sets are found level by level, as in Apriori (Agrawal
and Srikant, 1994): a set can only be frequent if all its subsets are. Baskets
are kept as blocks with one bit row per frequent code, so a task counts a
candidate set by joining bit rows and holds one block at a time, however many
baskets there are. Only the frequent sets themselves pass from level to level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import new_work_dir

# Candidates whose bit rows are joined at once.
CHUNK = 2_000


def baskets(store: DataFrame) -> DataFrame:
    codes = F.coalesce(F.col("Items.StockCode"), F.array().cast("array<string>"))
    return store.filter(F.col("InvoiceNo").isNotNull()).select(
        F.array_distinct(F.filter(codes, lambda c: c.isNotNull())).alias("items")
    )


def _bit_rows(data: DataFrame, codes: list[str]) -> DataFrame:
    """The baskets in blocks: ``bits`` has a row for each of ``codes``, with a bit for each basket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0)
            code = pc.index_in(pc.list_flatten(items), value_set=pa.array(codes, items.type.value_type))
            known = code.is_valid()
            held = np.zeros((len(codes), len(batch)), dtype=bool)
            held[code.filter(known).to_numpy(), pc.list_parent_indices(items).filter(known).to_numpy()] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], names=["bits"])

    spark = data.sparkSession
    path = f"{new_work_dir(spark, 'baskets')}/blocks"
    data.mapInArrow(pack, "bits binary").repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    return spark.read.parquet(path)


def _candidates(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one code more all of whose subsets are among ``sets``, which are in ascending order."""
    known = set(sets)
    joined = ((*a, b[-1]) for _, group in groupby(sets, lambda s: s[:-1]) for a, b in combinations(list(group), 2))
    return [s for s in joined if all(s[:i] + s[i + 1 :] in known for i in range(len(s) - 2))]


def _count(blocks: DataFrame, n_codes: int, candidates: list[tuple[int, ...]], least: int) -> dict[tuple[int, ...], int]:
    """The candidates that at least ``least`` baskets hold, in ascending order, with their counts."""
    sets = np.array(candidates, dtype=np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), dtype=np.int64)
        for batch in batches:
            for block in batch.column(0):
                bits = np.frombuffer(block.as_buffer(), dtype=np.uint8).reshape(n_codes, -1)
                for start in range(0, len(sets), CHUNK):
                    chunk = sets[start : start + CHUNK]
                    shared = bits[chunk[:, 0]]
                    for codes in chunk.T[1:]:
                        shared &= bits[codes]
                    total[start : start + CHUNK] += np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["candidate", "n"])

    counted = blocks.mapInArrow(count, "candidate long, n long").groupBy("candidate").agg(F.sum("n").alias("n"))
    return {candidates[row.candidate]: row.n for row in sorted(counted.filter(F.col("n") >= least).collect())}


def frequent_itemsets(store: DataFrame, min_support: float = 0.02, largest: int | None = None) -> DataFrame:
    """Every code set in at least ``min_support`` of baskets, with its count and support.

    ``largest`` leaves out sets of more codes.
    """
    data = baskets(store)
    n = data.count()
    least = max(math.ceil(min_support * n), 1)
    single = data.select(F.explode("items").alias("code")).groupBy("code").count().filter(F.col("count") >= least)
    counts = dict(sorted((row["code"], row["count"]) for row in single.collect()))
    codes = list(counts)
    level = {(i,): count for i, count in enumerate(counts.values())}
    found, blocks = dict(level), None
    while (largest is None or len(next(iter(level), ())) < largest) and (candidates := _candidates(list(level))):
        blocks = blocks or _bit_rows(data, codes)
        level = _count(blocks, len(codes), candidates, least)
        found |= level
    rows = [([codes[i] for i in items], len(items), count, count / n) for items, count in found.items()]
    return store.sparkSession.createDataFrame(rows, "items array<string>, size int, count long, support double")


def association_rules(store: DataFrame, min_support: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """Rules A -> c from the frequent sets, with support, confidence and lift."""
    sets = frequent_itemsets(store, min_support)
    split = sets.filter("size > 1").select("items", "count", "support", F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("count").alias("antecedent_count"))
    single = sets.filter("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("consequent_support"))
    rules = split.join(antecedents, "antecedent").join(single, "consequent")
    rules = rules.withColumn("confidence", F.col("count") / F.col("antecedent_count")).filter(F.col("confidence") >= min_confidence)
    lift = F.col("confidence") / F.col("consequent_support")
    return rules.select("antecedent", "consequent", "support", "confidence", lift.alias("lift"))


def frequent_item_pairs(store: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Unordered pairs of codes bought together in at least ``min_share`` of baskets."""
    sets = frequent_itemsets(store, min_share, largest=2).filter(F.col("size") == 2)
    return sets.select(
        F.element_at("items", 1).alias("code_a"),
        F.element_at("items", 2).alias("code_b"),
        F.col("count").alias("invoices"),
        F.col("support").alias("share"),
    )
