"""Documents followed to the store, and rejected messages recovered, on made-up invoices and the samples."""

import datetime as dt
import json
from tillstream.plans import deliver
from tillstream.schema import STORE
from tillstream.sources.store import append_store, read_store

WHEN = dt.datetime(2023, 5, 1, 10)


def invoice(number="1", **changes):
    """A made-up invoice document."""
    item = {"StockCode": "A1", "Description": "LAMP", "Quantity": 2, "UnitPrice": 1.5, "TotalPrice": 3.0}
    return {"InvoiceNo": number, "CustomerID": 7, "InvoiceDate": "5/1/2023 9:30", "Country": "Peru", "Items": [item], "InvoiceTotal": 3.0} | changes


def stored(spark, path, *numbers):
    rows = [(i, 0, number, 7, WHEN, "Peru", [], None, WHEN, None) for i, number in enumerate(numbers, 1)]
    append_store(spark.createDataFrame(rows, STORE), path, 0)


def test_each_file_is_followed_to_its_outcome(spark, scratch, capsys):
    stored(spark, f"{scratch}/known", "old")
    folder = f"{scratch}/in"
    texts = {"a": invoice("1"), "b": invoice("1", Country="Chad"), "c": invoice("old"), "d": invoice(""), "e": invoice("2", CustomerID=" 8 "), "f": invoice(3)}
    import os

    os.makedirs(folder)
    for i, (name, document) in enumerate(texts.items()):
        with open(f"{folder}/{name}.json", "w") as file:
            json.dump(document, file)
        os.utime(f"{folder}/{name}.json", (1_700_000_000 - (name == "b"),) * 2)
    deliver.main([folder, f"{scratch}/known", f"{scratch}/out"])
    found = {row.path[-6]: (row.InvoiceNo, row.outcome) for row in spark.read.parquet(f"{scratch}/out/deliveries").collect()}
    assert found == {"a": ("1", "duplicate"), "b": ("1", "stored"), "c": ("old", "duplicate"), "d": ("", "rejected"), "e": ("2", "stored"), "f": (None, "refused")}
    assert "duplicate: 2\nrefused: 1\nrejected: 1\nstored: 2\n" in capsys.readouterr().out
    store = read_store(spark, f"{scratch}/out/store")
    assert {(row.InvoiceNo, row.Country, row.CustomerID) for row in store.collect()} == {("1", "Chad", 7), ("2", "Peru", 8)}

    # The same files again: the topic goes on, and all of them are known by now.
    deliver.main([folder, f"{scratch}/known", f"{scratch}/out"])
    outcomes = [row.outcome for row in spark.read.parquet(f"{scratch}/out/deliveries").collect()]
    assert outcomes.count("stored") == 2 and outcomes.count("duplicate") == 2 + 4
    assert read_store(spark, f"{scratch}/out/store").count() == 2
