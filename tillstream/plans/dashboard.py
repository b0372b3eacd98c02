"""Recomputing every dashboard page from the store in one run.

::

    python -m tillstream.plans.dashboard STORE TARGET

Pages and their reports:

* overview: the five numbers, top countries, top customers, recent invoices;
* details: the invoice numbers, the default invoice and its items;
* analytics: the summary table, the total histogram, country statistics
  ranked by revenue, and the country shares;
* raw data: the country list, the selection numbers, the raw-data view.

The narrow summary columns are read once and persisted for the reports that
share them; item lists are read only for the invoice details. Reports are
written concurrently (Spark runs jobs from several threads), each to
``TARGET/<page>/<report>``, and the run returns one row per report with its
row count.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import items, reports
from tillstream.session import build_session, configure, new_work_dir
from tillstream.sources.store import read_store
from tillstream.tables import table_path

SUMMARY_COLUMNS = ["ingest_seq", "InvoiceNo", "CustomerID", "Country", "InvoiceDate", "InvoiceTotal", "received_at"]


def pages(store: DataFrame, narrow: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Every report of every page, as lazy DataFrames.

    Reports that need no item lists read ``narrow``, the persisted summary
    columns; the others read the store.
    """
    return {
        "overview": {
            "kpis": reports.overview_kpis(store),
            "top_countries": reports.top_countries(narrow),
            "top_customers": reports.top_customers(narrow),
            "recent_invoices": reports.recent_invoices(store),
        },
        "details": {
            "invoice_numbers": reports.invoice_numbers(narrow),
            "invoice": reports.lookup_invoice(store),
            "items": items.invoice_items(
                store.join(reports.lookup_invoice(store).select("InvoiceNo"), "InvoiceNo", "left_semi")
            ),
        },
        "analytics": {
            "summary": reports.invoice_summary(store),
            "histogram": reports.total_histogram(narrow),
            "country_stats": reports.ranked_country_stats(narrow),
            "country_shares": reports.country_shares(narrow),
        },
        "raw_data": {
            "countries": reports.distinct_countries(narrow),
            "selection": reports.selection_stats(store),
            "view": reports.raw_invoice_view(store),
        },
    }


def refresh(spark: SparkSession, store: DataFrame, target: str, threads: int = 4) -> DataFrame:
    narrow = store.select(*SUMMARY_COLUMNS).persist()
    try:
        jobs = [(page, name, df) for page, reports_ in pages(store, narrow).items() for name, df in reports_.items()]

        def write(job):
            page, name, df = job
            path = f"{target}/{page}/{name}"
            df.write.mode("errorifexists").parquet(path)
            return page, name, spark.read.parquet(path).count()

        with ThreadPoolExecutor(max_workers=threads) as pool:
            done = list(pool.map(write, jobs))
    finally:
        narrow.unpersist()
    return spark.createDataFrame(done, "page string, report string, rows bigint")


def dashboard_refresh(spark, tables_dir):
    """Recompute every dashboard page from the store; one row per report written."""
    configure(spark)
    store = read_store(spark, table_path(tables_dir, "stored_invoices"))
    return refresh(spark, store, new_work_dir(spark, "dashboard"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Recompute every dashboard report from the store.")
    parser.add_argument("store")
    parser.add_argument("target")
    args = parser.parse_args(argv)
    spark = build_session("dashboard-refresh")
    configure(spark)
    refresh(spark, read_store(spark, args.store), args.target).show(truncate=False)


if __name__ == "__main__":
    main()
