"""Reading the raw line export.

The export is a Latin-1 CSV with a header. Columns are picked by header name,
never by position, and every field stays text until the cleaning step types
it. ``multiLine`` is off by default because it stops Spark from splitting a
large file across tasks.

CSV has no row index, so the reader numbers lines itself. Each scan split is
read in file order by one task, so a row's place is (file, split start, row
within the split). Rows are counted per split, the counts are summed over all
earlier splits, and each row adds its offset within its split: ``line_no``
is then 1, 2, 3, ... in file order across all files, computed without moving
rows between tasks except for the split table, one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.schema import LINE_COLUMNS

# Text that marks a missing value in exports written by spreadsheet and data tools.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_lines_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    multi_line: bool = False,
    na_tokens=None,
) -> DataFrame:
    """The export's columns by name, as text, plus ``line_no`` in file order.

    Text is kept as written unless ``na_tokens`` lists values to read as null;
    the cleaning step rejects unusable numbers either way.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    present = set(raw.columns)
    cols = []
    for name in LINE_COLUMNS:
        c = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        if na_tokens:
            c = F.when(~c.isin(list(na_tokens)), c)
        cols.append(c.alias(name))
    scan = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        *cols,
    )
    splits = scan.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")
    )
    numbered = scan.join(splits, ["_file", "_start"]).withColumn(
        "line_no", F.col("_base") + (F.col("_row") - F.col("_first")) + F.lit(1)
    )
    return numbered.select("line_no", *LINE_COLUMNS)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """The export as a Parquet table that already carries ``line_no``."""
    return spark.read.parquet(path).select("line_no", *LINE_COLUMNS)
