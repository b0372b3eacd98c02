"""Topic messages: strict parsing, status log, resends, encoding round trip, merge."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstream.operators import messages as msg
from tillstream.operators.ordering import with_position
from tillstream.schema import MESSAGE, STORE


def invoice(no, total, **extra):
    body = {"InvoiceNo": no, "CustomerID": 7, "InvoiceDate": "1/2/2023 10:00", "Country": "France",
            "Items": [{"StockCode": "S1", "Description": "PEN", "Quantity": 2, "UnitPrice": total / 2,
                       "TotalPrice": total}],
            "InvoiceTotal": total, "received_at": "2023-03-01T00:00:00.000001"}
    body.update(extra)
    return json.dumps(body)


def envelope(spark, values, partition=0):
    rows = []
    for i, (key, value) in enumerate(values):
        rows.append((
            None if key is None else key.encode(),
            None if value is None else value.encode(),
            "invoice-events", partition, i, dt.datetime(2023, 3, 1, 0, 0, i), 0,
        ))
    return spark.createDataFrame(rows, MESSAGE)


def test_envelope_cases(spark):
    cases = [
        ("v", invoice("v", 10.0)),
        ("b1", "{bad"), ("b2", "null"), ("b3", "[]"), ("b4", ""), ("b5", None), (None, "{}"), ("b6", "{}"),
        ("tq", invoice("tq", 1.0, Items=[{"StockCode": "S", "Description": "D", "Quantity": "2", "UnitPrice": 1, "TotalPrice": 2}])),
        ("tc", invoice("tc", 1.0, CustomerID="17")),
        (None, invoice("nk", 1.0)),
        ("short", json.dumps({"InvoiceNo": "short", "CustomerID": 1, "Country": "X"})),
    ]
    parsed = {r.offset: r for r in msg.parse_messages(envelope(spark, cases)).collect()}
    assert [parsed[i].corrupt for i in range(len(cases))] == [False] + [True] * 10 + [False]
    assert parsed[0].InvoiceTotal == Decimal("10.0000") and parsed[0].Items[0].Quantity == 2
    assert all(parsed[i].InvoiceNo is None for i in range(1, 11))
    assert parsed[11].InvoiceDate is None and parsed[11].Items is None


def test_status_balances_and_first_arrival_wins(spark):
    values = [("a", invoice("a", 10.0)), ("b", invoice("b", 20.0)), ("a", invoice("a", 99.0)),
              ("s", invoice("s", 5.0)), ("x", "{bad")]
    messages = envelope(spark, values)
    store = spark.createDataFrame([(1, 0, "s", None, None, None, None, None, None, None)], STORE)
    log = msg.message_status(msg.parse_messages(messages), store)
    status = {r.offset: r.status for r in log.collect()}
    assert status == {0: "stored", 1: "stored", 2: "duplicate", 3: "duplicate", 4: "rejected"}
    unique = {r.InvoiceNo: (r.offset, r.InvoiceTotal, r.resends) for r in msg.unique_invoices(msg.parse_messages(messages)).collect()}
    assert unique["a"] == (0, 10.0, 1)
    conflicts = msg.resend_conflicts(msg.parse_messages(messages, with_digest=True)).collect()
    assert [(r.InvoiceNo, r.messages, r.contents, r.first_total, r.last_total) for r in conflicts] == [("a", 2, 2, 10.0, 99.0)]


def test_resend_with_equal_content_is_not_a_conflict(spark):
    same = invoice("a", 10.0, Country=None)
    respelled = same.replace('"InvoiceTotal": 10.0', '"InvoiceTotal": 10.00').replace('"received_at": "2023-03-01T00:00:00.000001"', '"received_at": "2024-01-01T00:00:00"')
    absent = json.loads(respelled)
    del absent["Country"]
    parsed = msg.parse_messages(envelope(spark, [("a", same), ("a", respelled), ("a", json.dumps(absent))]), with_digest=True)
    assert msg.resend_conflicts(parsed).count() == 0


def test_encode_then_parse_gives_back_the_store(spark, sf001):
    store = spark.read.parquet(f"{sf001}/stored_invoices.parquet")
    encoded = msg.encode_messages(store).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    encoded = encoded.withColumn("offset", F.col("ingest_seq")).withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
    parsed = msg.typed_for_store(msg.parse_messages(encoded.drop("ingest_seq")))
    cols = ["InvoiceNo", "CustomerID", "InvoiceDate", "Country", "Items", "InvoiceTotal", "received_at"]
    back = parsed.filter(~F.col("corrupt")).select(F.col("offset").alias("ingest_seq"), *cols)
    original = store.filter(F.col("InvoiceNo").isNotNull() & (F.col("InvoiceNo") != "")).select("ingest_seq", *cols)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_merge_is_idempotent(spark, sf001):
    store = spark.read.parquet(f"{sf001}/stored_invoices.parquet")
    messages = spark.read.parquet(f"{sf001}/invoice_messages.parquet")
    once = store.unionByName(msg.merge_new(store, msg.parse_messages(messages))).persist()
    twice = once.unionByName(msg.merge_new(once, msg.parse_messages(messages)))
    assert twice.count() == once.count()
    keys = once.filter(F.col("InvoiceNo").isNotNull()).groupBy("InvoiceNo").count()
    assert keys.filter("count > 1").count() == 0
    assert once.agg(F.max("ingest_seq")).first()[0] == once.count()


@pytest.mark.parametrize("rows_per_range", [7, 1000])
def test_positions_are_exact_across_ranges(spark, rows_per_range):
    df = spark.range(0, 500).select((F.col("id") * 3 + 1).alias("k"))
    got = [(r.k, r.position) for r in with_position(df, "k", rows_per_range=rows_per_range).orderBy("k").collect()]
    assert got == [(i * 3 + 1, i + 1) for i in range(500)]
