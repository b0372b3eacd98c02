"""Returns, prices and reorder dates against plain Python versions, on the sample store and on made-up odd rows."""

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.conftest import normalize
from tillstream.operators import purchases
from tillstream.schema import STORE
from tillstream.sources.store import read_store

# Made-up invoices: (number, customer, time, items as (code, quantity, price)).
NOON = dt.datetime(2023, 3, 1, 12)
ODD = [
    ("1", 7, NOON, [("A", 2, "1.50"), ("A", 1, "1.50"), ("A", 1, "1.25"), ("B", 1, None)]),
    ("2", 7, NOON, [("A", 5, "1.25")]),  # ties with the first in time
    ("3", 7, NOON, [("A", -1, "1.50")]),  # at the same moment: not later
    ("4", 7, NOON + dt.timedelta(days=31, seconds=-1), [("A", -2, "1.50"), ("A", -1, "1.50"), ("a", -1, "1.50"), ("B", 0, "2")]),
    ("5", 7, NOON + dt.timedelta(days=40), [("A", 1, "1.25"), ("A", -3, "1.50")]),
    ("6", 7, NOON + dt.timedelta(days=43), [("A", 1, "0"), (None, -1, "1"), (None, 1, "1"), ("A", None, "1")]),
    ("7", None, NOON + dt.timedelta(days=44), [("A", -1, "1"), ("A", 1, "3.00")]),
    (None, 7, None, [("A", -1, "1"), ("A", 1, "9")]),
    ("8", 7, NOON + dt.timedelta(days=300), None),
    ("9", 7, NOON + dt.timedelta(days=301), []),
    ("10", 7, NOON + dt.timedelta(days=302), [("A", -1, "1"), ("A", 1, "1.25")]),
]


@pytest.fixture(params=["sample", "odd"])
def store(request, spark, sf001):
    if request.param == "sample":
        return read_store(spark, f"{sf001}/stored_invoices.parquet")
    rows = []
    for seq, (number, customer, when, items, *_) in enumerate(ODD):
        lines = items and [(code, "ITEM", units, price and Decimal(price), None) for code, units, price in items]
        rows.append((seq, 0, number, customer, when, "France", lines, None, when, None))
    return spark.createDataFrame(rows, STORE)


@pytest.fixture
def invoices(store):
    return [(r[0], r.InvoiceNo, r.CustomerID, normalize(r.InvoiceDate), r.Items or []) for r in store.collect()]


def rows_of(df):
    return sorted((normalize(r) for r in df.collect()), key=repr)


def test_returns_find_the_latest_earlier_purchase(store, invoices):
    bought = defaultdict(set)
    for seq, number, customer, when, items in invoices:
        for item in items:
            if (item.Quantity or 0) > 0 and None not in (customer, when, item.StockCode):
                bought[customer, item.StockCode].add((when, seq, number))
    expected = []
    for seq, number, customer, when, items in invoices:
        for place, item in enumerate(items, 1):
            if (item.Quantity or 0) < 0:
                earlier = [p for p in bought[customer, item.StockCode] if when and p[0] < when]
                time, *match = max(earlier, key=lambda p: p[:2]) if earlier else (None, None, None)
                expected.append((seq, place, number, item.StockCode, -item.Quantity, *match, (when - time).days if time else None))
    found = rows_of(purchases.match_returns(store))
    assert found == sorted(expected, key=repr) and any(row[5] is not None for row in found)


def test_price_periods_follow_the_commonest_price_of_each_day(store, invoices):
    prices = defaultdict(Counter)
    for _, _, _, when, items in invoices:
        for item in items:
            if when and item.StockCode is not None and (item.Quantity or 0) > 0 and (item.UnitPrice or 0) > 0:
                prices[item.StockCode, when.date()][item.UnitPrice] += 1
    expected = []
    for code, day in sorted(prices):
        price = min(prices[code, day].items(), key=lambda p: (-p[1], p[0]))[0]
        last = expected[-1] if expected and expected[-1][0] == code else None
        if last and last[3] == price:
            last[4] += 1
            continue
        if last:
            last[2] = day - dt.timedelta(days=1)
        expected.append([code, day, None, price, 1])
    found = rows_of(purchases.price_history(store))
    assert found == sorted(((*row[:3], float(row[3]), row[4]) for row in expected), key=repr)


@pytest.mark.parametrize("min_days", [2, 3])
def test_reorders_fall_due_after_the_usual_gap(store, invoices, min_days):
    days = defaultdict(set)
    for _, _, customer, when, items in invoices:
        for item in items:
            if None not in (customer, when, item.StockCode) and (item.Quantity or 0) > 0:
                days[customer, item.StockCode].add(when.date())
    expected = []
    for key, own in days.items():
        if len(own) >= min_days:
            own = sorted(own)
            gap = float(statistics.median((b - a).days for a, b in zip(own, own[1:])))
            expected.append((*key, len(own), own[-1], gap, own[-1] + dt.timedelta(days=math.ceil(gap))))
    assert rows_of(purchases.reorder_due(store, min_days)) == sorted(expected, key=repr) and expected


def test_no_invoices_give_no_rows(spark):
    empty = spark.createDataFrame([], STORE)
    for report in (purchases.match_returns, purchases.price_history, purchases.reorder_due):
        assert report(empty).collect() == []
