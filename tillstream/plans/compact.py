"""Rewriting the store's many small batch files as few larger ones.

::

    python -m tillstream.plans.compact STORE TARGET

writes ``TARGET/store``, one row per invoice number, and ``TARGET/set_aside``,
the later rows of numbers that occur more than once. STORE stays as it is.
Neither folder has its final name before it is complete, and ``store`` gets
its name last, so readers can change over as soon as they see it.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.store_reports import _store
from tillstream.session import build_session, configure
from tillstream.sources.store import read_store


def split_store(store: DataFrame) -> DataFrame:
    """All rows with ``kept``, true for the row of each invoice number that was stored first.

    Numbers are compared as exact text, with null as one value. The first rows
    are found by number and then looked up by ``ingest_seq``, which no two rows
    share, so rows without a number never gather in one task.
    """
    first = store.groupBy("InvoiceNo").agg(F.min("ingest_seq").alias("ingest_seq")).select("ingest_seq", F.lit(True).alias("_first"))
    return store.join(first, "ingest_seq", "left").withColumn("kept", F.col("_first").isNotNull()).drop("_first")


def compact_store(spark, tables_dir):
    """The store with one row per invoice number, the one stored first, unchanged."""
    return split_store(_store(spark, tables_dir)).filter("kept").drop("kept")


def compact(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Writes the compacted store and the set-aside rows below ``target``; returns their numbers of rows."""
    configure(spark)
    store = read_store(spark, source)
    draft = f"{target.rstrip('/')}/_unfinished-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(f"{target}/store")):
        raise FileExistsError(f"{target}/store exists")
    rows = split_store(store)
    # Spark chooses the number of files by their size; sorted numbers let a lookup skip most of a file.
    for name, part in (("set_aside", rows.filter("not kept")), ("store", rows.filter("kept"))):
        part.drop("kept").hint("rebalance").sortWithinPartitions("InvoiceNo").write.parquet(f"{draft}/{name}")
    written = {name: spark.read.parquet(f"{draft}/{name}").count() for name in ("set_aside", "store")}
    for name in written:
        if not files.rename(path(f"{draft}/{name}"), path(f"{target}/{name}")):
            raise OSError(f"could not name {target}/{name}")
    return written


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Rewrite a store as few larger files with one row per invoice number.")
    parser.add_argument("store", help="the store to read")
    parser.add_argument("target", help="folder for the new store and the set-aside rows")
    args = parser.parse_args(argv)
    written = compact(build_session("compact-store"), args.store, args.target)
    print(f"stored invoices: {written['store']}, set aside: {written['set_aside']}")


if __name__ == "__main__":
    main()
