"""Plan shape and invariants: no Python per row, pushed filters, top-k without a global sort."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstream.operators import lines as ops
from tillstream.plans import  store_reports
from tillstream.sources.lines import read_lines_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_the_number_to_the_scan(spark, sf001):
    plan = physical(store_reports.lookup_invoice(spark, sf001, invoice_no="5400001"))
    assert "PushedFilters: [IsNotNull(InvoiceNo), EqualTo(InvoiceNo,5400001)]" in plan


def test_top_k_uses_take_ordered_not_a_global_sort(spark, sf001):
    for job in (store_reports.top_countries, store_reports.top_customers, store_reports.recent_invoices):
        plan = physical(job(spark, sf001))
        assert "TakeOrderedAndProject" in plan, job.__name__
        assert "Exchange rangepartitioning" not in plan, job.__name__


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = physical(store_reports.top_countries(spark, sf001))
    assert "ReadSchema: struct<Country:string,InvoiceTotal:decimal(18,4)>" in plan
    plan = physical(store_reports.overview_kpis(spark, sf001))
    assert "Items:array<struct<Quantity:bigint>>" in plan


def test_nesting_then_exploding_gives_back_the_clean_lines(spark, sf001):
    lines = read_lines_table(spark, f"{sf001}/retail_lines.parquet")
    fields = ["StockCode", "Description", "Quantity", "UnitPrice", "TotalPrice"]
    exploded = ops.prepare_invoices(lines).select("InvoiceNo", F.posexplode("Items").alias("pos", "item")).select(
        "InvoiceNo", "pos", *[F.col("item")[f].alias(f) for f in fields]
    )
    clean = ops.clean_lines(lines).select(
        "InvoiceNo",
        (F.row_number().over(Window.partitionBy("InvoiceNo").orderBy("line_no")) - 1).alias("pos"),
        *fields,
    )
    assert exploded.exceptAll(clean).count() == 0
    assert clean.exceptAll(exploded).count() == 0
