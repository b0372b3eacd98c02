"""Reading numbers that arrive as text.

The line export holds every field as text, with variants such as ``17850.0``,
`` 17850``, ``12.0``, ``2,10``, ``£1.25``, ``N/A`` or ``nan``. A value is usable
only when the trimmed text is a plain number; anything else is null here and
the caller decides whether the row is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal text, optionally with an exponent: "12", "-3.50", ".5", "1e3".
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed decimal text without an exponent: "2.55", "-0.001", "3.".
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


# White space removed around numbers and keys: blank, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space text."""
    return col.isNull() | (strip(col) == "")


def numeric_value(text: Column) -> Column:
    """The number a trimmed numeric text stands for, as decimal(38,6), else null.

    Plain integer text, the common case, takes the fast integer cast; other
    numeric text is parsed as an exact decimal.
    """
    t = strip(text)
    return F.coalesce(
        t.try_cast("bigint").cast("decimal(38,6)"),
        F.when(t.rlike(NUMERIC_TEXT), t.try_cast("decimal(38,6)")),
    )


def integral(d: Column) -> Column:
    """A decimal as a 64-bit integer when it has no fraction and fits, else null."""
    return F.when((d == F.floor(d)) & d.between(F.lit(LONG_MIN), F.lit(LONG_MAX)), d).try_cast("bigint")


def integral_value(text: Column) -> Column:
    """The 64-bit integer a numeric text stands for, else null.

    ``'17850.0'`` and ``' 17850'`` give 17850; ``'1.5'``, ``'x'`` and values
    beyond 64 bits give null.
    """
    return F.when(~_has_fraction(strip(text)), integral(numeric_value(text)))


def _has_fraction(text: Column) -> Column:
    """Whether decimal places remain after the exponent moved the point; decided on the text, so no digit is too small."""
    places = F.length(F.rtrim(F.regexp_extract(text, r"\.([0-9]*)", 1), F.lit("0")))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    return (places > 0) & (places > exponent)


def decimal_value(text: Column) -> Column:
    """The amount a finite decimal text stands for, with 10 places, else null."""
    t = strip(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,10)")).try_cast("decimal(24,10)")
