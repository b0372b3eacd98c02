"""Jobs end to end: files written and read back, models, and plan invariants."""

import csv
import glob
import json
import os


from pyspark.sql import functions as F

from tillstream.operators import reports
from tillstream.plans import dashboard, documents, export, line_reports, prepare, store_reports
from tillstream.sources.documents import read_invoice_files
from tillstream.sources.lines import read_lines_table
from tillstream.sources.store import read_store


def test_prepare_writes_documents_and_quarantine(spark, sf001, scratch):
    lines = read_lines_table(spark, f"{sf001}/retail_lines.parquet")
    profile = prepare.prepare(spark, lines, scratch)
    docs = spark.read.json(f"{scratch}/invoices")
    assert docs.count() == profile["kept_invoices"] - spark.read.parquet(f"{scratch}/rejects").select("InvoiceNo").subtract(
        line_reports.clean_lines(spark, sf001).select("InvoiceNo")).distinct().count()
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/invoices/*.json"))
    assert "\\u" not in text
    first = json.loads(text.splitlines()[0])
    assert list(first) == ["InvoiceNo", "CustomerID", "InvoiceDate", "Country", "Items", "InvoiceTotal"]


def test_load_writes_a_store_with_one_row_per_invoice(spark, sf001, scratch):
    lines = read_lines_table(spark, f"{sf001}/retail_lines.parquet")
    store = prepare.load(spark, lines, scratch)
    assert store.count() == prepare.load_lines_to_store(spark, sf001).count()
    assert store.groupBy("InvoiceNo").count().filter("count > 1").count() == 0
    assert store.agg(F.max("ingest_seq")).first()[0] == store.count()
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_export_csv_round_trip(spark, sf001, scratch):
    export.export(spark, f"{sf001}/stored_invoices.parquet", f"{scratch}/all", country="France")
    files = glob.glob(f"{scratch}/all/*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["InvoiceNo", "CustomerID", "Country", "InvoiceTotal", "ItemCount", "InvoiceDate", "ReceivedAt"]
    expected = export.export_selection(spark, sf001, country="France")
    assert len(rows) - 1 == expected.count()
    assert all(r[2] == "France" for r in rows[1:])


def test_export_of_an_empty_selection_has_the_header(spark, sf001, scratch):
    export.export(spark, f"{sf001}/stored_invoices.parquet", f"{scratch}/none", country="Nowhere")
    files = glob.glob(f"{scratch}/none/*.csv")
    lines = [line for p in files for line in open(p, encoding="utf-8").read().splitlines()]
    assert lines == ["InvoiceNo,CustomerID,Country,InvoiceTotal,ItemCount,InvoiceDate,ReceivedAt"]


def test_document_folder_is_read_one_row_per_file(spark, scratch):
    folder = os.path.join(scratch, "docs", "invoices")
    os.makedirs(folder)
    # Made-up documents: a good one, a CRLF copy, a truncated one and a non-JSON file.
    good = {"InvoiceNo": "9", "CustomerID": 1, "InvoiceDate": "1/1/2020 1:00", "Country": "Österreich",
            "Items": [], "InvoiceTotal": 0}
    with open(os.path.join(folder, "invoice_9.json"), "w", encoding="utf-8") as f:
        json.dump(good, f, ensure_ascii=False, indent=2)
    with open(os.path.join(folder, "invoice_9 (1).json"), "w", encoding="utf-8", newline="") as f:
        f.write(json.dumps(good, indent=2).replace("\n", "\r\n"))
    with open(os.path.join(folder, "invoice_10.json"), "w", encoding="utf-8") as f:
        f.write('{"InvoiceNo": "10", "Custo')
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("not a document")
    files = read_invoice_files(spark, os.path.join(scratch, "docs"))
    assert sorted(r.path for r in files.collect()) == [
        "invoices/invoice_10.json", "invoices/invoice_9 (1).json", "invoices/invoice_9.json", "invoices/notes.txt"]
    log = documents.submit(spark, files, os.path.join(scratch, "out"))
    status = {r.path: r.status for r in log.collect()}
    assert status == {"invoices/invoice_9.json": "accepted", "invoices/invoice_9 (1).json": "accepted",
                      "invoices/invoice_10.json": "rejected"}
    published = spark.read.parquet(os.path.join(scratch, "out", "messages")).collect()
    assert len(published) == 2 and all(m.key == b"9" for m in published)
    value = json.loads(published[0].value.decode("utf-8"))
    assert value["Country"] == "Österreich" and "received_at" in value


def test_results_do_not_depend_on_the_partition_count(spark, sf001):
    store = read_store(spark, f"{sf001}/stored_invoices.parquet")
    one = reports.revenue_by_country(store.coalesce(1)).collect()
    many = reports.revenue_by_country(store.repartition(13)).collect()
    assert sorted(one) == sorted(many)
    lines = read_lines_table(spark, f"{sf001}/retail_lines.parquet")
    from tillstream.operators import lines as ops

    assert sorted(ops.prepare_invoices(lines.repartition(11)).collect()) == sorted(ops.prepare_invoices(lines).collect())


def test_country_revenue_sums_to_total_and_bins_sum_to_totals(spark, sf001):
    kpis = store_reports.overview_kpis(spark, sf001).first()
    by_country = store_reports.revenue_by_country(spark, sf001).agg(F.sum("Revenue")).first()[0]
    assert abs(by_country - kpis.TotalRevenue) < 1e-6
    bins = store_reports.total_histogram(spark, sf001).agg(F.sum("count")).first()[0]
    store = read_store(spark, f"{sf001}/stored_invoices.parquet")
    assert bins == store.filter(F.col("InvoiceTotal").isNotNull()).count()


def test_dashboard_writes_every_report(spark, sf001):
    manifest = {(r.page, r.report): r.rows for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    assert manifest[("overview", "kpis")] == 1
    assert manifest[("overview", "top_countries")] == 10
    assert manifest[("details", "invoice")] == 1
    assert manifest[("analytics", "histogram")] == 50
    assert manifest[("raw_data", "view")] == read_store(spark, f"{sf001}/stored_invoices.parquet").count()


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = store_reports.sample_invoices(spark, sf001, fraction=0.1, seed=3)
    b = store_reports.sample_invoices(spark, sf001, fraction=0.1, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    n = read_store(spark, f"{sf001}/stored_invoices.parquet").count()
    assert abs(a.count() - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1


def test_approximate_distinct_customers_within_five_percent(spark, sf001):
    approx = {r.Country: r.customers for r in store_reports.approx_distinct_customers(spark, sf001).collect()}
    store = read_store(spark, f"{sf001}/stored_invoices.parquet")
    exact = store.groupBy(F.coalesce("Country", F.lit("Unknown")).alias("Country")).agg(F.count_distinct("CustomerID").alias("n"))
    for r in exact.collect():
        assert abs(approx[r.Country] - r.n) <= 0.05 * r.n


def test_quantiles_are_stored_totals_within_rank_error(spark, sf001):
    store = read_store(spark, f"{sf001}/stored_invoices.parquet").filter(F.col("InvoiceTotal").isNotNull())
    totals = sorted(float(r[0]) for r in store.select("InvoiceTotal").collect())
    n = len(totals)
    for r in store_reports.approx_total_quantiles(spark, sf001).collect():
        assert r.value in totals
        rank = sum(1 for t in totals if t <= r.value)
        assert (r.p - 0.01) * n <= rank <= (r.p + 0.01) * n


def test_a_missing_store_reads_as_empty_and_reports_give_zeros(spark, scratch):
    from tillstream.operators import reports as R

    store = read_store(spark, os.path.join(scratch, "no-store-yet"))
    assert store.count() == 0
    kpis = R.overview_kpis(store).first()
    assert (kpis.TotalInvoices, kpis.TotalRevenue, kpis.TotalItems, kpis.UniqueCustomers, kpis.Countries) == (0, 0.0, 0, 0, 0)
    assert R.total_histogram(store).count() == 0
    assert R.selection_stats(store).first().max_total is None


def test_export_quotes_text_with_commas_quotes_and_spaces(spark, scratch):
    from decimal import Decimal as D

    from tillstream.schema import STORE
    from tillstream.sources.store import export_csv

    # Made-up store rows whose text needs CSV quoting.
    rows = [(1, 0, 'A"1', 7, None, 'Korea, Republic of ', None, D("1.5000"), None, None),
            (2, 0, "A2", None, None, " padded", [], None, None, None)]
    store = spark.createDataFrame(rows, STORE)
    export_csv(reports_view(store), os.path.join(scratch, "quoted"))
    (path,) = glob.glob(os.path.join(scratch, "quoted", "*.csv"))
    with open(path, newline="", encoding="utf-8") as f:
        got = list(csv.reader(f))
    assert got[1][:5] == ['A"1', "7", "Korea, Republic of ", "1.5", "0"]
    assert got[2][:5] == ["A2", "", " padded", "0.0", "0"]


def reports_view(store):
    from tillstream.operators import reports as R

    return R.raw_selection(store, None, None, None)
