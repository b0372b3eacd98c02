"""Phrase mining against a plain count of every phrase."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.conftest import prose
from tillstream.llm.batches import row_slices
from tillstream.llm import collocations
from tillstream.llm.collocations import combined_edges, count_phrases, rank_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(rows, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in own.items() if len(phrase) > 1 and n >= 10}
        covered = {part for phrase, n in frequent.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * n >= 50 * frequent[part]}
        scored = []
        for phrase in frequent.keys() - covered:
            a = frequent[phrase]
            parts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        ranked = enumerate(sorted(scored)[:top], 1)
        found += [(lang, rank, phrase.decode(), -a, l, r, total, -score) for rank, (score, a, phrase, l, r) in ranked]
    return sorted(found)


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_a_plain_count(spark, scratch, odd_rows, top):
    filler = prose(3, 12).split()
    rows = [(None, text) for _, text in odd_rows] + [("de", None)]
    for i in range(40):
        a, b = filler[i % 12], filler[i * 5 % 12]
        rows.append(("en" if i % 3 else "de", f"New  York\tCity {a} {b}. red herring, {a} red herring {b}; the the the the\nNEW YORK {a}\x0bÜber {a} {a}"))
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "lang string, text string, x int, word string")
    count_phrases(docs).write.parquet(f"{scratch}/phrases")
    found = sorted(tuple(row) for row in rank_phrases(spark.read.parquet(f"{scratch}/phrases"), top=top).collect())
    assert found == plain_ranking(rows, top) and {"en", "de"} <= {row[0] for row in found}


def test_no_documents_give_no_phrases(frame, scratch, spark):
    count_phrases(frame([])).write.parquet(f"{scratch}/phrases")
    assert rank_phrases(spark.read.parquet(f"{scratch}/phrases")).collect() == []


def test_edges_of_any_slice_of_a_batch(frame):
    import pyarrow as pa

    texts = [prose(i, 9) for i in range(30)]
    batch = pa.record_batch([pa.array(["en"] * 30), pa.array(texts)], names=["lang", "text"])
    parts = list(row_slices(batch, 1, 100))
    assert len(parts) > 5 and sum(map(len, parts)) == 30
    assert sum(sum(next(combined_edges(*part.columns))["n"].to_pylist()) for part in parts) == 30 * 9


def test_texts_are_split_into_words_a_little_at_a_time(monkeypatch):
    langs, texts = pa.array(["en", "de", "en", "fr"] * 20), pa.array(["a b a b. c", "a b a b", "", "d, a b a b"] * 20)

    def edges():
        *found, words = combined_edges(langs, texts)
        rows = pa.concat_tables(found).drop_columns("word").to_pylist()
        return sorted(tuple(row.values()) for row in rows), dict(zip(words["word"].to_pylist(), words["x"].to_pylist()))

    whole, seen, split = edges(), [], collocations._words_in_pieces
    monkeypatch.setattr(collocations, "SPLIT_BYTES", 30)
    monkeypatch.setattr(collocations, "_words_in_pieces", lambda part: seen.append(sum(map(len, part.to_pylist()))) or split(part))
    assert edges() == whole
    assert sum(n for *_, n in whole[0]) == 20 * (5 + 4 + 5) and len(whole[1]) == 4
    assert len(seen) > 1 and max(seen) <= 30
