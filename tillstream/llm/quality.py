"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects documents for one fault. A document that one rule rejects is
not looked at by the next, so the order of the rules decides what the cascade
costs, never what it keeps. The order comes from a sample: rules that reject
most per second of work run first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.shingles import SHINGLE_WORDS, SPACE, TextGroup, mix, text_groups
from tillstream.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_ROWS = 500


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
LETTERS = UPPER | LOWER | (np.arange(256) >= 0x80)
NOT_CONTINUED = (np.arange(256) & 0xC0) != 0x80


def _distinct_per_text(hashes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.bincount(texts[np.unique(keys, return_index=True)[1]], minlength=n)


def _duplicate_lines(group: TextGroup) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that repeat an earlier line, and all lines with a word, per text."""
    starts, ends, bounds = group.runs(group.data == 0x0A)
    texts = np.repeat(np.arange(len(group)), np.diff(bounds))
    words = group.words[0]
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    texts = texts[filled]
    lines = np.bincount(texts, minlength=len(group))
    hashes = group.hash_spans(starts[filled], ends[filled])
    return lines - _distinct_per_text(hashes, texts, len(group)), lines


def _repeated_words(group: TextGroup) -> np.ndarray:
    """Words that lie in a five-word window found twice or more in the text, per text."""
    hashes, firsts = group.shingles()
    bounds = group.words[2]
    sizes = np.diff(firsts)
    texts = np.repeat(np.arange(len(group)), sizes)
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    windows = (np.arange(len(hashes)) + np.repeat(bounds[:-1] - firsts[:-1], sizes))[counts[inverse] > 1]
    change = np.zeros(bounds[-1] + SHINGLE_WORDS + 1, dtype=np.int64)
    change[windows] += 1
    change[windows + SHINGLE_WORDS] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[: bounds[-1]] > 0)])
    return np.diff(covered[bounds])


def signals(group: TextGroup) -> dict[str, np.ndarray]:
    """The measurements that are reported for every document."""
    n_words = np.diff(group.words[2])
    n_repeat_words = _repeated_words(group)
    return {
        "n_words": n_words,
        "word_chars": group.count((NOT_CONTINUED & ~SPACE)[group.data]),
        "n_symbols": group.count(SYMBOLS[group.data]),
        "n_dup_lines": _duplicate_lines(group)[0],
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words),
    }


def many_symbols(group: TextGroup) -> np.ndarray:
    """More than one markup or currency symbol for every five words."""
    return 5 * group.count(SYMBOLS[group.data]) > np.diff(group.words[2])


def mostly_capitals(group: TextGroup) -> np.ndarray:
    """More than half of the ASCII letters are capitals."""
    upper = group.count(UPPER[group.data])
    return upper > group.count(LOWER[group.data])


def few_letters(group: TextGroup) -> np.ndarray:
    """Less than half of the characters outside white space are letters."""
    chars = group.count((NOT_CONTINUED & ~SPACE)[group.data])
    return 2 * group.count((LETTERS & NOT_CONTINUED)[group.data]) < chars


def odd_word_length(group: TextGroup) -> np.ndarray:
    """Words average under 2 or over 15 characters."""
    words = np.diff(group.words[2])
    chars = group.count((NOT_CONTINUED & ~SPACE)[group.data])
    return (chars < 2 * words) | (chars > 15 * words)


def many_repeated_lines(group: TextGroup) -> np.ndarray:
    """At least four lines, more than 30% of which repeat an earlier line."""
    repeated, lines = _duplicate_lines(group)
    return (lines >= 4) & (10 * repeated > 3 * lines)


def stuttering(group: TextGroup) -> np.ndarray:
    """More than three words in ten repeat the word right before them."""
    starts, ends, bounds = group.words
    hashes = group.hash_spans(starts, ends)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, dtype=bool)
    same[bounds[:-1][np.diff(bounds) > 0]] = False
    repeats = np.diff(np.concatenate([[0], np.cumsum(same)])[bounds])
    return 10 * repeats > 3 * np.diff(bounds)


Rule = Callable[[TextGroup], np.ndarray]
RULES: tuple[Rule, ...] = (many_symbols, mostly_capitals, few_letters, odd_word_length, many_repeated_lines, stuttering)


def run_cascade(group: TextGroup, rules: Sequence[Rule], alive: np.ndarray) -> np.ndarray:
    """The rows of ``alive`` that no rule rejects; each rule sees only what the earlier ones left."""
    part = group if len(alive) == len(group) else group.take(alive)
    for rule in rules:
        good = np.flatnonzero(~rule(part))
        if len(good) < len(alive):
            alive, part = alive[good], part.take(good)
        if not len(alive):
            break
    return alive


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Orders the rules by rejected documents per second, measured on ``sample_rows`` documents.

    The sample only steers the order; what the cascade keeps is the same in any order.
    """
    sample = [row[0] for row in docs.select(F.col("text").cast("string")).take(sample_rows)]
    worth = dict.fromkeys(range(len(rules)), 0.0)
    for i, rule in enumerate(rules):
        groups = list(text_groups(pa.array(sample, pa.string())))
        began = time.perf_counter()
        rejected = sum(int(rule(group).sum()) for group in groups)
        worth[i] = rejected / max(time.perf_counter() - began, 1e-9)
    return [rules[i] for i in sorted(worth, key=lambda i: -worth[i])]


QUALITY_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean"
)


def quality_signals(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its measurements and whether it passes every rule.

    A null or empty text has no words and fails. Repeated rows and repeated ids
    each get their own row; other columns are ignored.
    """
    ordered = order_rules(docs, rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(1)):
                found = signals(group)
                kept = np.zeros(len(group), dtype=bool)
                kept[run_cascade(group, ordered, np.flatnonzero(~found["base_failed"]))] = True
                ids = batch.column(0).slice(group.first_row, len(group))
                columns = [ids, *(pa.array(v) for v in found.values()), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *found, "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, QUALITY_SCHEMA)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass the length and repetition limits and every rule, with all their columns."""
    ordered = order_rules(docs, rules)
    at = docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(at)):
                words = np.diff(group.words[2])
                long_enough = np.flatnonzero(words >= MIN_WORDS)
                alive = run_cascade(group, ordered, long_enough)
                part = group.take(alive)
                alive = alive[100 * _repeated_words(part) <= MAX_REPEATED_PERCENT * np.diff(part.words[2])]
                yield batch.take(pa.array(alive + group.first_row))

    return docs.mapInArrow(select, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of every document in ``documents``."""
    return quality_signals(read_table(spark, tables_dir, "documents"))
