"""Reading a folder of sales exports, each a CSV file of its own form.

The files' columns stand in different orders and quoted texts hold line
breaks, so a file can neither be read by position nor cut into lines. Each is
read as a whole by one task, and its records are found by their quotes.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schema import LINE_COLUMNS
from tillstream.sources.lines import NA_TOKENS

RECORDS_AT_ONCE = 10_000
EXPORT_LINES = "path string, record_no long, " + ", ".join(f"{name} string" for name in LINE_COLUMNS)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of every CSV file below ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    return files.select("path", "content")


def records(content: bytes, missing: frozenset[str]) -> Iterator[list[str | None]]:
    """The records of one file with the fields of ``LINE_COLUMNS`` in order; fields that are missing or absent are None."""
    rows = filter(None, csv.reader(io.StringIO(content.decode("latin-1"), newline="")))
    header = next(rows, [])
    places = [header.index(name) if name in header else len(header) for name in LINE_COLUMNS]
    for row in rows:
        yield [row[i] if i < len(row) and i < len(header) and row[i] not in missing else None for i in places]


def export_lines(files: DataFrame, missing: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """One row per record, numbered from 1 in each file, with every value as text just as it was written.

    Fields that are empty or hold a mark for missing values are null, as are
    those after the end of a short record. Lines without any text are skipped.
    """
    marks = frozenset(missing)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows: list = []
                for number, record in enumerate(records(content.as_py(), marks), 1):
                    rows.append((path, number, *record))
                    if len(rows) == RECORDS_AT_ONCE:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    return files.select("path", "content").mapInArrow(parse, EXPORT_LINES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["path", "record_no", *LINE_COLUMNS]
    types = [pa.string(), pa.int64(), *[pa.string()] * len(LINE_COLUMNS)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=names)
