"""Reading a folder of invoice documents, one JSON document per file.

Each file becomes one row (``path``, ``modified_at``, ``content``), read whole
with ``wholetext``; ``path`` is relative to the folder. Every file is listed,
whatever its name, so that the check can count what it skips.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _relative(root: str):
    """The file path below ``root``; Spark reports paths as URIs (file:/..., s3a://...)."""
    folder = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    # The URI escapes characters such as blanks ("%20"); a literal "+" stays "+".
    decoded = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return F.regexp_replace(decoded, "^.*?" + re.escape(folder), "")


def read_invoice_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as one row: relative path, modification time, text."""
    raw = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return raw.select(
        _relative(path).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files below ``path``, one document per non-empty line.

    ``path`` is the file's relative path with the line's id appended
    (``invoices/part-0.json#12``); files are split across tasks as usual.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path)
    return raw.filter(F.length(F.trim("value")) > 0).select(
        F.concat(_relative(path), F.lit("#"), F.monotonically_increasing_id().cast("string")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def stream_invoice_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a file stream, oldest files first."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(path, wholetext=True)
    return raw.select(
        _relative(path).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )

