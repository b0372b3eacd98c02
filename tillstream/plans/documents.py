"""Jobs over a folder of invoice documents (the ``invoice_files`` table).

``submit`` is the bulk ingest path: check every '.json' file, publish the
accepted ones as topic messages keyed by invoice number with an arrival
stamp, and log one receipt per file. Rejected files are counted and the run
goes on. Run it as::

    python -m tillstream.plans.documents SOURCE_DIR TARGET_DIR [--topic NAME]
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.dates import iso_text
from tillstream.operators import documents as docs
from tillstream.operators.rows import keep
from tillstream.schema import INVOICE_FIELDS, ITEM_FIELDS
from tillstream.session import build_session, configure, new_work_dir
from tillstream.sources.documents import read_invoice_files, read_invoice_lines
from tillstream.sources.messages import publish_messages
from tillstream.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "invoice_files")


def validate_invoices(spark, tables_dir):
    """Per '.json' document: accepted or not, and every failing field."""
    return docs.validate_invoices(_files(spark, tables_dir))


def conform_invoices(spark, tables_dir):
    """Accepted documents with exactly the declared fields, typed; undeclared fields dropped."""
    return docs.conform_invoices(_files(spark, tables_dir))


def ingest_receipts(spark, tables_dir, topic: str = docs.DEFAULT_TOPIC):
    """The receipt the ingest step returns for each accepted document."""
    return docs.ingest_receipts(_files(spark, tables_dir), topic)


def submit_invoice_files(spark, tables_dir):
    """Per '.json' file: accepted or rejected, with the coerced number, customer, total and item count."""
    return docs.submission_status(docs.check_documents(_files(spark, tables_dir)))


def to_messages(accepted: DataFrame, topic: str, clock=None, keep: list[str] | None = None) -> DataFrame:
    """Accepted documents as topic messages: the UTF-8 number as key (null when
    empty), the declared fields plus ``received_at`` as UTF-8 JSON value.

    ``clock`` is the arrival time column, by default the current time. Columns
    in ``keep`` stay beside the message's own.
    """
    received = clock if clock is not None else F.current_timestamp()
    doc = F.struct(
        *[F.col(c) for c in INVOICE_FIELDS if c != "Items"],
        F.transform("Items", lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS])).alias("Items"),
        iso_text(received).alias("received_at"),
    )
    return accepted.select(
        *(keep or []),
        F.nullif(F.col("InvoiceNo"), F.lit("")).cast("binary").alias("key"),
        F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        received.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def submit(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    topic: str = docs.DEFAULT_TOPIC,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Check documents, publish the accepted ones, and write the receipt log.

    Writes ``target/messages`` (when publishing to files) and
    ``target/receipts``; returns the receipt log as read back.
    """
    checked = docs.check_documents(files).persist()
    try:
        receipts = docs.submission_status(checked).join(checked.select("path", "errors"), "path")
        # The receipts refuse a target that was used before, so nothing is published twice.
        receipts.write.mode("errorifexists").parquet(f"{target}/receipts")
        publish_messages(to_messages(keep(checked, "accepted"), topic), f"{target}/messages", fmt, **options)
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{target}/receipts")


def load_report(spark, tables_dir, limit: int | None = None):
    """Run a bulk load of the document folder and report files, successes, errors, time and rates.

    With a ``limit``, only the first ``limit`` '.json' files in path order are tried.
    """
    files = docs.json_documents(_files(spark, tables_dir))
    if limit:
        files = files.orderBy("path").limit(limit)
    target = new_work_dir(spark, "load")
    start = time.monotonic()
    log = submit(spark, files, target)
    elapsed = time.monotonic() - start
    return log.agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("status") == "accepted").alias("succeeded")
    ).select(
        "files",
        "succeeded",
        (F.col("files") - F.col("succeeded")).alias("failed"),
        F.lit(elapsed).alias("elapsed_seconds"),
        F.try_divide(F.col("files").cast("double"), F.lit(elapsed)).alias("attempt_rate"),
        F.try_divide(F.col("succeeded").cast("double"), F.lit(elapsed)).alias("success_rate"),
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Check a folder of invoice documents and publish the accepted ones.")
    parser.add_argument("source", help="folder of invoice documents")
    parser.add_argument("target", help="folder for published messages and the receipt log")
    parser.add_argument("--topic", default=docs.DEFAULT_TOPIC)
    parser.add_argument("--json-lines", action="store_true", help="the folder holds JSON Lines files, one document per line")
    args = parser.parse_args(argv)
    spark = build_session("submit-invoice-files")
    files = read_invoice_lines(spark, args.source) if args.json_lines else read_invoice_files(spark, args.source)
    log = submit(spark, files, args.target, args.topic)
    row = log.agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("status") == "rejected").alias("rejected")).first()
    print(f"files checked: {row['files']}, rejected: {row['rejected']}")


if __name__ == "__main__":
    main()
