"""Phrases whose words stand together more often than chance would have it, per language.

The corpus is read once, as a graph: a node is a pair of neighbouring words, an
edge joins the node (x, y) to the node (y, z) and weighs as much as ``x y z``
occurs. Only edges are counted in the texts. Every occurrence of a shorter
phrase runs on into one edge or ends with its piece of text, so the count of a
pair is the flow out of its node plus its piece ends, and the count of a word
is the flow of the pairs it begins plus its own piece ends.

Words travel as 64-bit hashes, 0 for none, beside one row that spells each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import row_slices
from tillstream.llm.shingles import hash_texts
from tillstream.session import new_work_dir
from tillstream.tables import read_table

PIECE_BREAK = r"[.,;:!?\x0A-\x0D]"
WORD_BREAK = r"[\x20\x09]+"
#: Bytes of text whose edges are combined at once.
COMBINED_BYTES = 1 << 24
#: Bytes of text that are split into words at once.
SPLIT_BYTES = 1 << 20
EDGES_PER_BATCH = 1 << 16
#: Rankings are first cut within this many shares of a language's phrases, so that no task ranks them all.
SHARES = 64

PHRASE = ["lang", "x", "y", "z"]


def _split(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """The non-empty parts of all texts, and for each part the row of its text."""
    parts = pc.split_pattern_regex(texts, pattern)
    rows, values = pc.list_parent_indices(parts), pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(values), 0)
    return values.filter(filled), rows.filter(filled).to_numpy()


def _words_in_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of some texts, the row of each, and how many words follow it in its piece, 2 at most."""
    pieces, text_of = _split(pc.ascii_lower(texts), PIECE_BREAK)
    words, piece_of = _split(pieces, WORD_BREAK)
    ahead = np.zeros(len(words), np.int8)
    for step in (1, 2):
        ahead[:-step] += piece_of[step:] == piece_of[:-step]
    return words.dictionary_encode(), text_of[piece_of], ahead


def combined_edges(langs: pa.Array, texts: pa.Array) -> Iterator[pa.Table]:
    """The edges of some texts with the number of their occurrences, and a row without language for each word."""
    langs = langs.dictionary_encode()
    spelled, hashes, numbers, lang, ahead = [], [], [], [], []
    for part in row_slices(pa.record_batch([langs.indices, texts], names=["lang", "text"]), 1, SPLIT_BYTES):
        words, rows, follow = _words_in_pieces(part.column(1))
        spelled.append(words.dictionary)
        hashes.append(hash_texts(words.dictionary).view(np.int64))
        numbers.append(words.indices.to_numpy())
        lang.append(part.column(0).to_numpy()[rows])
        ahead.append(follow)
    if not spelled:
        return
    hashes, firsts, places = np.unique(np.concatenate([np.zeros(1, np.int64), *hashes]), return_index=True, return_inverse=True)
    none, starts = places[0], 1 + np.cumsum([0, *map(len, spelled)])
    x = np.concatenate([places[start + own] for start, own in zip(starts, numbers)])
    ahead = np.concatenate(ahead)
    # Two word numbers share a sort key, so equal edges come to lie side by side, and so do equal words, which
    # compress well in the shuffle.
    y, z = (np.where(ahead >= step, np.roll(x, -step), none) for step in (1, 2))
    pair, last = (x << 32) | y, (z << 32) | np.concatenate(lang)
    del numbers, lang, ahead, x, y, z
    order = np.lexsort((last, pair))
    pair, last = pair[order], last[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(pair), 1), bool), (pair[1:] != pair[:-1]) | (last[1:] != last[:-1])]))
    n = np.diff(np.append(first, len(pair)))
    pair, last = pair[first], last[first]
    low = (1 << 32) - 1
    for start in range(0, len(n), EDGES_PER_BATCH):
        some = slice(start, start + EDGES_PER_BATCH)
        words = [pa.array(hashes[found]) for found in (pair[some] >> 32, pair[some] & low, last[some] >> 32)]
        columns = [langs.dictionary.take(pa.array(last[some] & low)), *words, pa.array(n[some]), pa.nulls(len(n[some]), pa.string())]
        yield pa.table(columns, names=[*PHRASE, "n", "word"])
    at = firsts[firsts > 0]
    spelled = pa.concat_arrays(spelled).take(pa.array(at - 1))
    nothing = np.zeros(len(spelled), dtype=np.int64)
    yield pa.table([pa.nulls(len(spelled), pa.string()), hashes[firsts > 0], nothing, nothing, nothing, spelled], names=[*PHRASE, "n", "word"])


def count_edges(docs: DataFrame) -> DataFrame:
    """``lang``, ``x``, ``y``, ``z``, ``n``, ``word``: how often each word runs on into the next two within a piece.

    ``z`` is 0 where the piece ends after ``y``, ``y`` as well where it ends
    after ``x``; so every word of the corpus begins exactly one of them. Counts
    are complete: one row for each edge. Rows with a ``word`` spell the word
    ``x``. A null language counts as ``und``, a null text as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1, COMBINED_BYTES):
                for table in combined_edges(*part.columns):
                    yield from table.to_batches(max_chunksize=1 << 16)

    found = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("string"), F.lit("")))
    edges = found.mapInArrow(count, "lang string, x long, y long, z long, n long, word string")
    # Dealt by node, so that a node's flow needs no further shuffle.
    return edges.repartition("lang", "x", "y").groupBy(*PHRASE, "word").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, min_count: int = 10) -> DataFrame:
    """The phrases of one to three words that occur ``min_count`` times or more, as ``count_edges`` names them.

    Shorter phrases have 0 in ``z`` or in ``y`` and ``z``; the row without any
    word holds the number of words of its language. ``onward`` is the weight of
    a pair's heaviest edge. Rows with a ``word`` spell all words.
    """
    none = F.lit(0).cast("long")
    is_edge, is_pair, is_frequent = F.col("z") != 0, F.col("y") != 0, F.col("n") >= min_count
    # The flow into the next shorter phrase goes on beside the phrases that are frequent themselves.
    edge = F.struct("z", none.alias("onward"))
    flow = F.struct(none.alias("z"), F.when(is_edge, F.col("n")).otherwise(none).alias("onward"))
    pairs = (
        count_edges(docs)
        .select("lang", "x", "y", "word", "n", F.explode(F.when(is_edge & is_frequent, F.array(edge, flow)).otherwise(F.array(flow))).alias("part"))
        .groupBy("lang", "x", "y", F.col("part.z").alias("z"), "word")
        .agg(F.sum("n").alias("n"), F.max("part.onward").alias("onward"))
    )
    itself = F.struct("x", "y", "z", "onward")
    word = F.struct("x", none.alias("y"), none.alias("z"), none.alias("onward"))
    any_word = F.struct(none.alias("x"), none.alias("y"), none.alias("z"), none.alias("onward"))
    parts = (
        F.when(is_edge | F.col("word").isNotNull(), F.array(itself))
        .when(is_pair & is_frequent, F.array(itself, word, any_word))
        .otherwise(F.array(word, any_word))
    )
    return (
        pairs.select("lang", "word", "n", F.explode(parts).alias("part"))
        .groupBy("lang", "part.x", "part.y", "part.z", "word")
        .agg(F.sum("n").alias("n"), F.max("part.onward").alias("onward"))
        .filter(is_frequent | (F.col("x") == 0) | F.col("word").isNotNull())
    )


def rank_phrases(counts: DataFrame, min_count: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by ``score``.

    ``counts`` is the written result of ``count_phrases``. A phrase cut in two
    after any of its words scores ``1000000 * a * a / (l * r)``, rounded down,
    from its own count ``a`` and those of both parts; its lowest score counts.
    A pair is left out where one frequent longer phrase makes up ``covered``
    percent of its occurrences or more.
    """
    phrases = counts.filter("word is null and x != 0").drop("word")
    longer, pairs = phrases.filter("z != 0"), phrases.filter("y != 0 and z = 0")

    def covers(longest: str):
        return (F.col(longest) >= min_count) & (100 * F.col(longest) >= covered * F.col("n"))

    # A pair whose occurrences run on into one edge lies on an unbranched path and is merged into that edge.
    inward = longer.groupBy("lang", F.col("y").alias("x"), F.col("z").alias("y")).agg(F.max("n").alias("inward"))
    branching = pairs.filter(~covers("onward")).join(inward, ["lang", "x", "y"], "left").filter(F.col("inward").isNull() | ~covers("inward"))

    def cut(k: int, first: list, rest: list):
        return F.struct(F.lit(k).alias("k"), F.struct(*(c.alias(n) for c, n in zip(first, "xyz"))).alias("first"),
                        F.struct(*(c.alias(n) for c, n in zip(rest, "xyz"))).alias("rest"))

    x, y, z, none = F.col("x"), F.col("y"), F.col("z"), F.lit(0).cast("long")
    after_one, after_two = cut(1, [x, none, none], [y, z, none]), cut(2, [x, y, none], [z, none, none])
    sizes = phrases.select("lang", F.struct("x", "y", "z").alias("part"), F.col("n").alias("size"))
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    scored = (
        longer.select(*PHRASE, "n").unionByName(branching.select(*PHRASE, "n"))
        .select(*PHRASE, F.col("n").alias("a"), F.explode(F.when(z != 0, F.array(after_one, after_two)).otherwise(F.array(after_one))).alias("cut"))
        .select(*PHRASE, "a", "cut.*")
        .join(sizes.select("lang", F.col("part").alias("first"), F.col("size").alias("l")), ["lang", "first"])
        .join(sizes.select("lang", F.col("part").alias("rest"), F.col("size").alias("r")), ["lang", "rest"])
        .withColumns({"squared": a * a * 1000000, "product": l * r})
        .groupBy(*PHRASE, "a")
        .agg(F.min(F.struct(F.expr("squared div product").alias("score"), "k", "l", "r")).alias("cut"))
        .select(*PHRASE, "a", "cut.l", "cut.r", "cut.score")
    )
    spelled = counts.filter("word is not null")
    scored = reduce(lambda found, c: found.join(spelled.select(F.col("x").alias(c), F.col("word").alias(f"{c}_word")), c, "left"), "xyz", scored)
    scored = scored.withColumn("phrase", F.concat_ws(" ", "x_word", "y_word", "z_word"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    totals = counts.filter("word is null and x = 0").select("lang", F.col("n").alias("total"))
    return (
        scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", F.pmod("x", F.lit(SHARES))).orderBy(*order)))
        .filter(F.col("place") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of ``documents``."""
    path = f"{new_work_dir(spark, 'collocations')}/phrases"
    count_phrases(read_table(spark, tables_dir, "documents")).write.parquet(path)
    return rank_phrases(spark.read.parquet(path))
