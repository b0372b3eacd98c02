"""Parsing invoice and arrival times.

Invoice dates arrive as free text. The accepted forms are tried in order and
the first that matches the whole text wins; text that matches none gives
null and the row is kept. Times are read as UTC (see ``session.configure``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice-date forms, in the order they are tried (Spark datetime patterns).
INVOICE_DATE_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]",
    "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]",
    "M/d/yyyy H:mm",
)

# ISO-8601 arrival stamps, with or without a fraction, 'T' or blank separated.
ISO_FORMATS = INVOICE_DATE_FORMATS[:2]


def parse_time(text: Column, formats: Sequence[str] = INVOICE_DATE_FORMATS) -> Column:
    """Timestamp from the first format matching the whole text, else null."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def parse_iso(text: Column) -> Column:
    return parse_time(text, ISO_FORMATS)


def iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds, e.g. '2024-01-02T03:04:05.000000'."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
