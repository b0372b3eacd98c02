"""From the raw line export to invoice documents and to the invoice store.

Preparing::

    python -m tillstream.plans.prepare SOURCE_CSV TARGET [--one-file-per-invoice]

reads the export (Latin-1 CSV with a header, columns picked by name), drops
lines lacking an invoice number or customer, quarantines lines without a
usable quantity or price (``TARGET/rejects``), writes one UTF-8 JSON document
per invoice with non-ASCII text unescaped and null fields kept
(``TARGET/invoices``, JSON Lines), and reports the raw row count, the column
names and the number of invoices kept.

Loading::

    python -m tillstream.plans.prepare SOURCE_CSV TARGET --load

runs the same preparation, writes missing text as ``nan``, checks each invoice
as the ingest check would, logs the rejected invoices (``TARGET/rejected``) and
writes the store table (``TARGET/store``), one row per invoice number.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import parse_time
from tillstream.operators import lines as ops
from tillstream.operators.ordering import with_position
from tillstream.schema import STORE
from tillstream.session import build_session, configure
from tillstream.sources.lines import NA_TOKENS, read_lines_csv, read_lines_table
from tillstream.sources.store import write_invoice_json
from tillstream.tables import table_path

#: What a missing text field is stored as.
MISSING_TEXT = "nan"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_lines_table(spark, table_path(tables_dir, "retail_lines"))


def checked_invoices(lines: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Prepared invoices with their first line number and validation errors."""
    return ops.invoice_problems(ops.nest_invoices(ops.exact_lines(lines, missing_text), with_first_line=True))


def load_lines_to_store(spark, tables_dir):
    """Invoices from the raw lines that pass validation, as stored rows; missing text is stored as ``nan``."""
    checked = checked_invoices(_lines(spark, tables_dir), MISSING_TEXT)
    return ops.store_rows(checked.filter(F.size("errors") == 0))


def prepare(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    one_file_per_invoice: bool = False,
    missing_text: str | None = None,
) -> dict:
    """Write documents and quarantined lines; return the profile of the export."""
    configure(spark)
    ops.line_rejects(lines).write.mode("errorifexists").parquet(f"{target}/rejects")
    invoices = ops.prepare_invoices(lines, missing_text)
    if one_file_per_invoice:
        # A copy of the key as the folder name gives one small file per invoice;
        # meant for small exports, since each invoice becomes its own file.
        invoices.withColumn("invoice", F.col("InvoiceNo")).repartition("invoice").write.mode("errorifexists").option(
            "ignoreNullFields", False
        ).partitionBy("invoice").json(f"{target}/invoices")
    else:
        write_invoice_json(invoices, f"{target}/invoices")
    profile = ops.profile_lines(lines).first()
    return profile.asDict()


def load(spark: SparkSession, lines: DataFrame, target: str, missing_text: str | None = MISSING_TEXT) -> DataFrame:
    """Write quarantined lines, rejected invoices and the store; return the store.

    Missing text becomes ``missing_text``, so that it keeps no invoice out of
    the store; None leaves it missing, and the check rejects such invoices.
    """
    configure(spark)
    ops.line_rejects(lines).write.mode("errorifexists").parquet(f"{target}/rejects")
    checked = checked_invoices(lines, missing_text).persist()
    try:
        checked.filter(F.size("errors") > 0).select("InvoiceNo", "first_line_no", "errors").write.mode(
            "errorifexists"
        ).parquet(f"{target}/rejected")
        good = with_position(checked.filter(F.size("errors") == 0), "first_line_no", "ingest_seq")
        rows = good.select(
            "ingest_seq",
            F.lit(0).cast("bigint").alias("batch_id"),
            "InvoiceNo",
            "CustomerID",
            parse_time(F.col("InvoiceDate")).alias("InvoiceDate"),
            "Country",
            "Items",
            "InvoiceTotal",
            F.current_timestamp().alias("received_at"),
            F.lit(None).cast("timestamp").alias("inserted_at"),
        )
        rows.select(*[F.col(f.name).cast(f.dataType) for f in STORE.fields]).sortWithinPartitions(
            "InvoiceNo"
        ).write.mode("errorifexists").parquet(f"{target}/store")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{target}/store")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Prepare invoice documents (or a store) from a raw line export.")
    parser.add_argument("source", help="the line export: a CSV file or folder")
    parser.add_argument("target", help="output folder")
    parser.add_argument("--load", action="store_true", help="write the invoice store instead of documents")
    parser.add_argument("--one-file-per-invoice", action="store_true")
    parser.add_argument("--parquet", action="store_true", help="the export is a Parquet table with line_no")
    parser.add_argument("--multi-line", action="store_true", help="quoted fields of the export may hold line breaks")
    parser.add_argument("--missing-as-null", action="store_true", help="read NA, N/A, NULL and empty text as missing")
    parser.add_argument("--missing-text", default=None, help=f"text to write for missing text fields; {MISSING_TEXT} with --load")
    args = parser.parse_args(argv)
    spark = build_session("prepare-invoices")
    if args.parquet:
        lines = read_lines_table(spark, args.source)
    else:
        lines = read_lines_csv(spark, args.source, na_tokens=NA_TOKENS if args.missing_as_null else None, multi_line=args.multi_line)
    if args.load:
        print(f"stored invoices: {load(spark, lines, args.target, args.missing_text or MISSING_TEXT).count()}")
    else:
        profile = prepare(spark, lines, args.target, args.one_file_per_invoice, args.missing_text)
        print(f"raw rows: {profile['raw_rows']}")
        print(f"columns: {', '.join(profile['column_names'])}")
        print(f"invoices kept: {profile['kept_invoices']}")


if __name__ == "__main__":
    main()
