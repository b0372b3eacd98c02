"""Compacting a made-up store of many small batches."""

import datetime as dt
import glob
import os

import pytest

from tillstream.plans import compact
from tillstream.schema import STORE
from tillstream.sources.store import append_store, read_store

NUMBERS = ["1", "1 ", "", None, "c1", "C1", "1", None, "2", "", "2", None]


def test_compacting_keeps_first_rows_and_loses_none(spark, scratch, capsys):
    when = dt.datetime(2023, 1, 1)
    for i, number in enumerate(NUMBERS):
        row = (i, i, number, i, when, None, [] if i % 2 else None, None, when, when if i % 3 else None)
        append_store(spark.createDataFrame([row], STORE), f"{scratch}/old", i)
    compact.main([f"{scratch}/old", f"{scratch}/new"])
    assert "stored invoices: 7, set aside: 5" in capsys.readouterr().out
    old, kept, aside = (read_store(spark, f"{scratch}/{name}") for name in ("old", "new/store", "new/set_aside"))
    assert sorted(row.ingest_seq for row in kept.collect()) == [0, 1, 2, 3, 4, 5, 8]
    assert old.exceptAll(kept.unionAll(aside)).count() == kept.unionAll(aside).exceptAll(old).count() == 0
    assert len(glob.glob(f"{scratch}/new/store/*.parquet")) < len(NUMBERS)
    assert not [name for name in os.listdir(f"{scratch}/new") if name not in ("store", "set_aside") and glob.glob(f"{scratch}/new/{name}/*")]

    compact.main([f"{scratch}/new/store", f"{scratch}/again"])
    again = read_store(spark, f"{scratch}/again/store")
    assert kept.exceptAll(again).count() == again.exceptAll(kept).count() == read_store(spark, f"{scratch}/again/set_aside").count() == 0
    with pytest.raises(FileExistsError):
        compact.main([f"{scratch}/old", f"{scratch}/new"])


def test_the_stored_sample_splits_without_loss(spark, sf001):
    store = read_store(spark, f"{sf001}/stored_invoices.parquet")
    kept = compact.compact_store(spark, sf001)
    assert kept.columns == store.columns and kept.count() == store.select("InvoiceNo").distinct().count()
    assert compact.split_store(kept).filter("not kept").count() == 0
