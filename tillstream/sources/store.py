"""The invoice store: reading it, appending to it, and exporting from it.

The store is a Parquet table with one row per invoice number. Writers append
one folder per write batch (``batch_id=N``), rewritten whole on a replay, so
a batch that is retried after a failure never duplicates rows. Readers apply
the fixed store schema, so an empty or missing store reads as an empty table
and undeclared fields are ignored. Other formats (for example a document
database with a Spark connector) go through ``fmt`` and ``options``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillstream.schema import STORE
from tillstream.sources.batches import write_batch


def read_store(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Every stored invoice, with the fixed store schema."""
    try:
        df = spark.read.format(fmt).options(**options).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], STORE)
        raise
    cols = []
    for field in STORE.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_store(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch of store rows as folder ``batch_id=N``; a retry rewrites the same folder.

    Rows are sorted by invoice number within each file, so that Parquet
    row-group statistics let a lookup by number skip most of the store.
    """
    write_batch(df.sortWithinPartitions("InvoiceNo"), path, batch_id)


def export_csv(df: DataFrame, path: str) -> None:
    """A CSV with one header line: quotes doubled, text untrimmed, no index column.

    The rows are written by the executors as one file; an empty input still
    gets its header line. An existing ``path`` is never replaced.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def write_invoice_json(df: DataFrame, path: str) -> None:
    """Invoice documents as UTF-8 JSON Lines, one invoice per line, nulls kept.

    Spark writes JSON with non-ASCII characters unescaped. An existing
    ``path`` is never replaced.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
