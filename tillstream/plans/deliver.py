"""Invoice documents on their whole way: checked, published, ingested from the topic, and accounted for.

::

    python -m tillstream.plans.deliver SOURCE_FOLDER STORE TARGET

checks every '.json' file below SOURCE_FOLDER, appends the accepted ones to the
topic ``TARGET/messages``, ingests that topic into ``TARGET/store`` beside the
invoices of STORE, and appends what became of each file to
``TARGET/deliveries``. Run again with new files, it goes on with the same topic.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import documents as docs
from tillstream.plans.documents import to_messages
from tillstream.plans.streams import ingest
from tillstream.session import build_session, configure, new_work_dir
from tillstream.sources.documents import read_invoice_files
from tillstream.sources.messages import place_messages, stream_messages, write_messages
from tillstream.tables import read_table, table_path


def deliver(spark: SparkSession, files: DataFrame, store: str | None, target: str, topic: str = docs.DEFAULT_TOPIC) -> DataFrame:
    """Publishes and ingests the documents; returns ``path``, ``InvoiceNo`` and ``outcome`` of each.

    Files are sent in the order of ``modified_at`` and ``path``, so the first of
    several with one number is stored. Each file is followed by its message's
    place in the topic to the entry that the ingest logged for that place.
    """
    configure(spark)
    topic_files, work = f"{target.rstrip('/')}/messages", new_work_dir(spark, "deliver")
    docs.check_documents(files).drop("content", "errors").write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    accepted = checked.filter("accepted").orderBy("modified_at", "path")
    place_messages(to_messages(accepted, topic, keep=["path"]), topic_files).write.parquet(f"{work}/sent")
    sent = spark.read.parquet(f"{work}/sent")
    write_messages(sent, topic_files)
    ingest(spark, stream_messages(spark, topic_files), store, target, available_now=True).awaitTermination()

    places = ["partition", "offset"]
    logged = spark.read.parquet(f"{target.rstrip('/')}/log").select(*places, "status")
    followed = sent.select("path", *places).join(logged, places, "left").select("path", "status")
    outcome = F.when(F.col("accepted"), F.col("status")).otherwise(F.lit("refused"))
    return checked.join(followed, "path", "left").select("path", "InvoiceNo", outcome.alias("outcome"))


def deliver_documents(spark, tables_dir):
    """Where each invoice document ended up: refused, rejected, duplicate or stored."""
    files = read_table(configure(spark), tables_dir, "invoice_files")
    return deliver(spark, files, table_path(tables_dir, "stored_invoices"), new_work_dir(spark, "delivery"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Publish a folder of invoice documents, ingest them, and report each file's outcome.")
    parser.add_argument("source", help="folder of invoice documents")
    parser.add_argument("store", help="store of the invoices known so far; it is only read")
    parser.add_argument("target", help="folder for the topic, the new store rows, the ingest log and the outcomes")
    parser.add_argument("--topic", default=docs.DEFAULT_TOPIC)
    args = parser.parse_args(argv)
    spark = build_session("deliver-documents")
    outcomes = deliver(spark, read_invoice_files(spark, args.source), args.store, args.target, args.topic)
    outcomes.write.mode("append").parquet(f"{args.target}/deliveries")
    for row in outcomes.groupBy("outcome").count().orderBy("outcome").collect():
        print(f"{row['outcome']}: {row['count']}")


if __name__ == "__main__":
    main()
