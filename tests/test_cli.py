"""Command-line jobs, run in-process on files they read and write."""

import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.test_lines import EXPORT, write_export
from tillstream.plans import documents, export, prepare


def test_prepare_command_writes_documents_and_reports(spark, scratch, capsys):
    source = write_export(scratch)
    prepare.main([source, os.path.join(scratch, "out")])
    printed = capsys.readouterr().out
    assert "raw rows: 10" in printed and "invoices kept: 6" in printed
    assert "columns: line_no, InvoiceNo, StockCode" in printed
    docs = [json.loads(line) for p in glob.glob(f"{scratch}/out/invoices/*.json") for line in open(p, encoding="utf-8")]
    assert sorted(d["InvoiceNo"] for d in docs) == ["1001", "1002", "1005", "1006", "1007", "C1003"]
    lamp = next(d for d in docs if d["InvoiceNo"] == "1007")
    assert lamp["Country"] is None and "Country" in lamp
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/out/invoices/*.json"))
    assert "CAFÉ SIGN" in text


def test_prepare_command_one_file_per_invoice(spark, scratch):
    source = write_export(scratch)
    prepare.main([source, os.path.join(scratch, "out"), "--one-file-per-invoice"])
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/out/invoices/invoice=*"))
    assert folders == ["invoice=1001", "invoice=1002", "invoice=1005", "invoice=1006", "invoice=1007", "invoice=C1003"]


def test_load_command_writes_the_store(spark, scratch, capsys):
    source = write_export(scratch, EXPORT + "1008,H8,BAD QTY,x,1/1/2011 1:00,1.00,505,France\n")
    prepare.main([source, os.path.join(scratch, "out"), "--load"])
    assert "stored invoices: 6" in capsys.readouterr().out
    store = spark.read.parquet(f"{scratch}/out/store")
    # 1005 lacks a description and 1007 a country, which are stored as "nan";
    # 1008 has no usable quantity and is quarantined.
    assert sorted(r.InvoiceNo for r in store.collect()) == ["1001", "1002", "1005", "1006", "1007", "C1003"]
    assert store.filter("InvoiceNo = '1007'").first().Country == "nan"
    assert spark.read.parquet(f"{scratch}/out/rejected").count() == 0
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == 1


def test_load_command_can_write_missing_text_as_nan(spark, scratch, capsys):
    source = write_export(scratch)
    prepare.main([source, os.path.join(scratch, "out"), "--load", "--missing-text", "nan"])
    assert "stored invoices: 6" in capsys.readouterr().out
    store = {r.InvoiceNo: r for r in spark.read.parquet(f"{scratch}/out/store").collect()}
    assert store["1007"].Country == "nan" and store["1005"].Items[0].Description == "nan"


def test_prepared_documents_can_be_submitted(spark, scratch):
    source = write_export(scratch)
    prepare.main([source, os.path.join(scratch, "prepared")])
    documents.main([os.path.join(scratch, "prepared", "invoices"), os.path.join(scratch, "submitted"), "--json-lines"])
    receipts = spark.read.parquet(f"{scratch}/submitted/receipts")
    status = {r.InvoiceNo: r.status for r in receipts.filter(F.col("status") == "accepted").collect()}
    # 1005 lacks a description and 1007 a country: both are rejected by the check.
    assert sorted(status) == ["1001", "1002", "1006", "C1003"]
    assert receipts.count() == 6
    published = spark.read.parquet(f"{scratch}/submitted/messages")
    assert sorted(m.key.decode() for m in published.collect()) == ["1001", "1002", "1006", "C1003"]
