"""Document and message checks against plain-Python versions of the same rules, on whole tables."""

import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from tillstream.operators import messages as msg

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INTEGRAL_TEXT = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")
NUMERIC_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHITE = " \t\n\r\f\v"


def strict_json(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def money(d):
    try:
        q = Decimal(d).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return q if abs(q) < Decimal(10) ** 14 else None


def lax_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, float):
        if math.isfinite(v) and v.is_integer() and LONG_MIN <= v <= LONG_MAX:
            return int(v)
        return None
    if isinstance(v, str):
        t = v.strip(WHITE)
        if INTEGRAL_TEXT.fullmatch(t):
            d = Decimal(t)
            if d == d.to_integral_value() and LONG_MIN <= d <= LONG_MAX:
                return int(d)
    return None


def lax_money(v):
    if isinstance(v, bool):
        return Decimal(int(v))
    if isinstance(v, int):
        return money(v)
    if isinstance(v, float):
        return money(repr(v)) if math.isfinite(v) else None
    if isinstance(v, str):
        t = v.strip(WHITE)
        if NUMERIC_TEXT.fullmatch(t):
            return money(t)
    return None


def lax_document(text):
    """(accepted, InvoiceNo, CustomerID, InvoiceTotal, item tuples) under the lax rules."""
    try:
        d = strict_json(text)
    except (ValueError, TypeError):
        return (False,)
    if not isinstance(d, dict):
        return (False,)
    no, date, country = d.get("InvoiceNo"), d.get("InvoiceDate"), d.get("Country")
    customer, total, items = lax_int(d.get("CustomerID")), lax_money(d.get("InvoiceTotal")), d.get("Items")
    ok = all(isinstance(x, str) for x in (no, date, country)) and customer is not None and total is not None
    ok = ok and isinstance(items, list)
    typed = []
    for it in items if isinstance(items, list) else []:
        if not isinstance(it, dict):
            ok = False
            continue
        row = (it.get("StockCode"), it.get("Description"), lax_int(it.get("Quantity")),
               lax_money(it.get("UnitPrice")), lax_money(it.get("TotalPrice")))
        ok = ok and isinstance(row[0], str) and isinstance(row[1], str) and all(x is not None for x in row[2:])
        typed.append(row)
    return (True, no, customer, total, tuple(typed)) if ok else (False,)


def strict_type(v, kind):
    if v is None:
        return True
    if kind == "string":
        return isinstance(v, str)
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX
    return isinstance(v, int | float) and not isinstance(v, bool)


HEADER = {"CustomerID": "integer", "InvoiceTotal": "number", "InvoiceDate": "string", "Country": "string",
          "received_at": "string"}
ITEM = {"StockCode": "string", "Description": "string", "Quantity": "integer", "UnitPrice": "number",
        "TotalPrice": "number"}


def strict_message(key, value):
    """(valid, InvoiceNo, CustomerID, InvoiceTotal) under the strict rules."""
    if key is None or value is None:
        return (False,)
    try:
        d = strict_json(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return (False,)
    if not isinstance(d, dict) or not isinstance(d.get("InvoiceNo"), str):
        return (False,)
    if not all(strict_type(d.get(k), t) for k, t in HEADER.items()):
        return (False,)
    items = d.get("Items")
    if items is not None:
        if not isinstance(items, list):
            return (False,)
        for it in items:
            if not isinstance(it, dict) or not all(strict_type(it.get(k), t) for k, t in ITEM.items()):
                return (False,)
    def amount(v):
        return None if v is None else money(repr(v) if isinstance(v, float) else v)

    typed = None if items is None else tuple(
        (it.get("StockCode"), it.get("Description"), it.get("Quantity"), amount(it.get("UnitPrice")), amount(it.get("TotalPrice")))
        for it in items
    )
    return (True, d["InvoiceNo"], d.get("CustomerID"), amount(d.get("InvoiceTotal")), typed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_checks_equal_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder, "invoice_messages.parquet")
    rows = pq.read_table(path).to_pylist()
    expected = {(r["partition"], r["offset"]): strict_message(r["key"], r["value"]) for r in rows}
    parsed = msg.parse_messages(spark.read.parquet(path)).collect()
    assert len(parsed) == len(rows)
    for r in parsed:
        want = expected[(r.partition, r.offset)]
        assert (not r.corrupt) == want[0], (r.partition, r.offset, r.reason)
        if want[0]:
            items = None if r.Items is None else tuple(
                (i.StockCode, i.Description, i.Quantity, i.UnitPrice, i.TotalPrice) for i in r.Items
            )
            assert (r.InvoiceNo, r.CustomerID, r.InvoiceTotal, items) == want[1:]


def content(d):
    items = d.get("Items")
    if isinstance(items, list):
        items = tuple(tuple(it.get(k) for k in ITEM) for it in items)
    return (d.get("CustomerID"), d.get("InvoiceDate"), d.get("Country"), items, d.get("InvoiceTotal"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resend_conflicts_equal_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder, "invoice_messages.parquet")
    groups = {}
    for r in sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["partition"], r["offset"])):
        if strict_message(r["key"], r["value"])[0]:
            d = strict_json(r["value"].decode("utf-8"))
            groups.setdefault(d["InvoiceNo"], []).append(d)
    expected = {}
    for no, ds in groups.items():
        distinct = []
        for c in (content(d) for d in ds):
            if c not in distinct:
                distinct.append(c)
        if len(distinct) > 1:
            expected[no] = (len(ds), len(distinct))
    parsed = msg.parse_messages(spark.read.parquet(path), with_digest=True)
    got = {r.InvoiceNo: (r.messages, r.contents) for r in msg.resend_conflicts(parsed).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_country_variants_equal_plain_python(spark, data_root, folder):
    from collections import Counter

    from tillstream.operators.reports import country_variants

    path = os.path.join(data_root, folder, "stored_invoices.parquet")
    countries = [c for c in pq.read_table(path, columns=["Country"]).column("Country").to_pylist() if c is not None]
    groups = {}
    for c in countries:
        groups.setdefault(c.strip(" \t\n\r\f\v").lower(), Counter())[c] += 1
    expected = {}
    for norm, counts in groups.items():
        if len(counts) > 1:
            variants = sorted(counts)
            top = max(variants, key=lambda v: (counts[v], [-ord(ch) for ch in v]))
            total = sum(counts.values())
            expected[norm] = (variants, total, total - counts[top])
    got = {r.normalized: (r.variants, r.invoices, r.variant_invoices)
           for r in country_variants(spark.read.parquet(path)).collect()}
    assert got == expected


def test_arrival_delay_profile_matches_exact_delays(spark, sf001):
    import datetime as dt

    path = os.path.join(sf001, "invoice_messages.parquet")
    firsts = {}
    for r in sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["partition"], r["offset"])):
        if strict_message(r["key"], r["value"])[0]:
            d = strict_json(r["value"].decode("utf-8"))
            firsts.setdefault(d["InvoiceNo"], d)

    def when(text, formats):
        for f in formats:
            try:
                return dt.datetime.strptime(text, f)
            except (TypeError, ValueError):
                continue
        return None

    iso = ["%Y-%m-%dT%H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S"]
    by_month = {}
    for d in firsts.values():
        date, arrived = when(d.get("InvoiceDate"), [*iso, "%m/%d/%Y %H:%M"]), when(d.get("received_at"), iso)
        if date and arrived:
            by_month.setdefault(arrived.date().replace(day=1), []).append((arrived - date).total_seconds() / 86400)
    rows = {r.month: r for r in msg.arrival_delay_profile(msg.parse_messages(spark.read.parquet(path))).collect()}
    assert set(rows) == set(by_month)
    for month, delays in by_month.items():
        r, n = rows[month], len(delays)
        assert r.invoices == n and abs(r.max_days - max(delays)) < 1e-9
        assert r.over_30_days == sum(1 for x in delays if x > 30)
        for p, value in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert any(abs(value - x) < 1e-9 for x in delays)
            rank = sum(1 for x in delays if x <= value + 1e-12)
            assert rank >= p * n - 1 and rank <= p * n + 1 + n * 1e-4
