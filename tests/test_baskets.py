"""Basket analysis against brute force on small made-up baskets (with odd rows)."""

from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillstream.operators import baskets
from tillstream.schema import STORE

# Made-up baskets: repeated codes, null codes, an empty list, a null list and
# a row without an invoice number (not a basket).
BASKETS = [
    ["A", "B", "C"], ["A", "B"], ["A", "B", "B"], ["A", "C"], ["B", "C", None], ["A", "B", "C", "D"],
    ["D"], [], None, ["a", "A"], ["A", "B", "C"], ["C", "D"],
]


def store_rows(spark):
    rows = []
    for i, codes in enumerate(BASKETS):
        items = None if codes is None else [(c, "X", 1, Decimal("1.0000"), Decimal("1.0000")) for c in codes]
        rows.append((i, 0, f"N{i}", 1, None, "France", items, Decimal("1.0000"), None, None))
    rows.append((99, 0, None, 1, None, "France", [("A", "X", 1, Decimal(1), Decimal(1))], Decimal(1), None, None))
    return spark.createDataFrame(rows, STORE)


def brute_force(min_support):
    sets = [set(c for c in codes if c is not None) if codes else set() for codes in BASKETS]
    n = len(sets)
    counts = Counter()
    for s in sets:
        for size in range(1, len(s) + 1):
            for combo in combinations(sorted(s), size):
                counts[combo] += 1
    return n, {k: v for k, v in counts.items() if v >= min_support * n}


@pytest.mark.parametrize("min_support", [0.1, 0.2, 0.3])
def test_frequent_itemsets_equal_brute_force(spark, min_support):
    n, expected = brute_force(min_support)
    got = {tuple(r.items): (r["count"], r.size, r.support) for r in baskets.frequent_itemsets(store_rows(spark), min_support).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(size == len(k) and abs(support - expected[k] / n) < 1e-12 for k, (_, size, support) in got.items())


def test_rules_and_pairs_follow_the_counts(spark):
    n, counts = brute_force(0.2)
    rules = baskets.association_rules(store_rows(spark), 0.2, 0.5).collect()
    expected = set()
    for items, c in counts.items():
        if len(items) < 2:
            continue
        for consequent in items:
            antecedent = tuple(x for x in items if x != consequent)
            if c / counts[antecedent] >= 0.5:
                expected.add((antecedent, consequent))
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == expected
    for r in rules:
        s = counts[tuple(sorted([*r.antecedent, r.consequent]))]
        assert abs(r.confidence - s / counts[tuple(r.antecedent)]) < 1e-12
        assert abs(r.lift - r.confidence / (counts[(r.consequent,)] / n)) < 1e-9
    pairs = {(r.code_a, r.code_b): r.invoices for r in baskets.frequent_item_pairs(store_rows(spark), 0.2).collect()}
    assert pairs == {k: v for k, v in counts.items() if len(k) == 2}


def test_candidates_need_every_subset():
    assert baskets._candidates([(0,), (1,), (2,)]) == [(0, 1), (0, 2), (1, 2)]
    assert baskets._candidates([(0, 1), (0, 2), (1, 2), (1, 3)]) == [(0, 1, 2)]
    assert baskets._candidates([]) == []


def test_many_different_baskets_are_counted_in_blocks_of_bounded_size(spark):
    """Made-up baskets that are all different; each is held as bits, not as a path of its own."""
    n = 30_000
    items = F.expr("transform(filter(sequence(0, 14), i -> getbit(id, i) = 1), i -> named_struct('StockCode', format_string('P%02d', i)))")
    store = spark.range(n).select(F.col("id").cast("string").alias("InvoiceNo"), items.alias("Items"))
    blocks = baskets._bit_rows(baskets.baskets(store), [f"P{i:02d}" for i in range(15)]).select(F.length("bits").alias("size")).collect()
    assert len(blocks) >= 3 and max(row["size"] for row in blocks) <= 15 * 10_000 / 8
    found = {tuple(r["items"]): r["count"] for r in baskets.frequent_itemsets(store, 0.2).collect()}
    expected = {}
    for size in (1, 2, 3):
        for combo in combinations(range(15), size):
            mask = sum(1 << i for i in combo)
            count = sum(1 for i in range(n) if i & mask == mask)
            if count >= 0.2 * n:
                expected[tuple(f"P{i:02d}" for i in combo)] = count
    assert found == expected
