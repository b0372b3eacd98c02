"""Column functions on small made-up values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstream.functions.dates import parse_time
from tillstream.functions.money import dollars, dollars_grouped
from tillstream.functions.numbers import decimal_value, integral_value, is_blank


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_integral_value_accepts_integral_text_only(spark):
    values = ["17850", "17850.0", " 17850", "12.0 ", "-3", "1.5", "x", "", "N/A", "2,10", "£1.25", "nan", None,
              "99999999999999999999"]
    got = [r[0] for r in one_column(spark, values).select(integral_value(F.col("v"))).collect()]
    assert got == [17850, 17850, 17850, 12, -3, None, None, None, None, None, None, None, None, None]


def test_decimal_value_reads_finite_decimals(spark):
    values = ["2.55", " 0.001", "-1.5", "10", "1e3", "nan", "inf", "£1.25", "2,10", "", None]
    got = [r[0] for r in one_column(spark, values).select(decimal_value(F.col("v"))).collect()]
    assert got == [Decimal("2.5500"), Decimal("0.0010"), Decimal("-1.5000"), Decimal("10.0000"),
                   None, None, None, None, None, None, None]


def test_is_blank(spark):
    got = [r[0] for r in one_column(spark, ["", " ", "\t", "a", None]).select(is_blank(F.col("v"))).collect()]
    assert got == [True, True, True, False, True]


def test_parse_time_tries_formats_in_order(spark):
    values = ["12/1/2010 8:26", "2024-01-02T03:04:05", "2024-01-02 03:04:05.123456", "soon", "",
              "2022-13-45 10:00:00", "31/13/2022 25:61", None]
    got = [r[0] for r in one_column(spark, values).select(parse_time(F.col("v"))).collect()]
    assert got == [
        dt.datetime(2010, 12, 1, 8, 26),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
        None, None, None, None, None,
    ]


def test_money_text_rounds_half_even_with_sign_after_dollar(spark):
    values = [Decimal("-5.1"), Decimal("1234.5"), Decimal("0.125"), Decimal("0.135"), Decimal("0"),
              Decimal("1234567.891")]
    df = one_column(spark, values, "decimal(18,4)")
    got = [(r[0], r[1]) for r in df.select(dollars(F.col("v")), dollars_grouped(F.col("v"))).collect()]
    assert got == [
        ("$-5.10", "$-5.10"),
        ("$1234.50", "$1,234.50"),
        ("$0.12", "$0.12"),
        ("$0.14", "$0.14"),
        ("$0.00", "$0.00"),
        ("$1234567.89", "$1,234,567.89"),
    ]
