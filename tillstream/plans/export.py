"""Exporting the raw-data selection of the dashboard as CSV.

::

    python -m tillstream.plans.export STORE TARGET [--country C] [--lo 0] [--hi H]

The store is read with the fixed schema; the country filter is an exact
match and the total range is inclusive (the default lower bound 0 hides
negative totals). The CSV has one header line and no index column; an empty
selection gives a header-only file.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import reports
from tillstream.session import build_session, configure
from tillstream.sources.store import export_csv, read_store
from tillstream.tables import table_path


def selection(store: DataFrame, country: str | None = None, lo: float | None = 0, hi: float | None = None) -> DataFrame:
    return reports.raw_selection(store, country, lo, hi)


def export_selection(spark, tables_dir, country: str | None = None, lo: float | None = 0, hi: float | None = None):
    """The raw-data selection (country, inclusive total range) that the CSV export writes."""
    configure(spark)
    return selection(read_store(spark, table_path(tables_dir, "stored_invoices")), country, lo, hi)


def export(spark: SparkSession, store_path: str, target: str, country=None, lo=0, hi=None) -> None:
    configure(spark)
    export_csv(selection(read_store(spark, store_path), country, lo, hi), target)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Export a filtered invoice summary as CSV.")
    parser.add_argument("store")
    parser.add_argument("target")
    parser.add_argument("--country", default=None)
    parser.add_argument("--lo", type=float, default=0.0)
    parser.add_argument("--hi", type=float, default=None)
    args = parser.parse_args(argv)
    export(build_session("export-selection"), args.store, args.target, args.country, args.lo, args.hi)


if __name__ == "__main__":
    main()
