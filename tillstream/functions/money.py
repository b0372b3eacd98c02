"""Money for display.

Amounts are rounded half-to-even to cents on the exact decimal value, then
written with a leading '$' and the sign after it: '$-5.10'. The grouped form
adds a comma every three integer digits: '$1,234.50'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0).cast("decimal(18,4)"))


def cents(amount: Column) -> Column:
    """Half-even rounding to two places, exact on decimals."""
    return F.bround(amount, 2)


def dollars(amount: Column) -> Column:
    """'$' and the amount with exactly two decimals, no separators."""
    return F.concat(F.lit("$"), cents(amount).cast("decimal(38,2)").cast("string"))


def dollars_grouped(amount: Column) -> Column:
    """'$' and the amount with two decimals and thousands separators."""
    return F.concat(F.lit("$"), F.format_number(cents(amount).cast("decimal(38,2)"), 2))
