"""Operators over the raw line export: cleaning, quarantine, headers, nesting and audits.

A line is *usable* when its invoice number and customer are present and not
blank, the customer and quantity are integral numbers after trimming
(``17850.0`` counts) and the unit price is a finite decimal. Lines that have
both keys but no usable quantity or price are quarantined; lines lacking a key
are dropped. The export's order is meaningful: ``line_no`` gives it, and the
first usable line of an invoice decides its header.

Nesting groups lines by invoice number in one shuffle, with partial
aggregation before the shuffle. Items keep file order through ``line_no``,
never through the order in which rows happen to be collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import parse_time
from tillstream.functions.numbers import decimal_value, integral_value, is_blank
from tillstream.operators.ordering import top_k, with_position
from tillstream.operators.rows import keep
from tillstream.schema import LINE_COLUMNS, MONEY_SQL


def _typed(lines: DataFrame) -> DataFrame:
    # Parsed numbers are staged as their own columns so that each text is
    # trimmed and cast once per line.
    return (
        lines.withColumn("_has_keys", ~is_blank(F.col("InvoiceNo")) & ~is_blank(F.col("CustomerID")))
        .withColumn("_price", decimal_value(F.col("UnitPrice")))
        .withColumn("_customer", integral_value(F.col("CustomerID")))
        .withColumn("_quantity", integral_value(F.col("Quantity")))
    )


# Raw lines that one task compares with each other in memory.
LINES_PER_TASK = 500_000

TEXT_COLUMNS = ("StockCode", "Description", "InvoiceDate", "Country")


def usable_lines(lines: DataFrame, *texts: str) -> DataFrame:
    """Usable lines with the text columns asked for, typed numbers and the exact line total.

    Only columns that are used reach the scan, and lines without keys end there.
    """
    lines = lines.select("line_no", "InvoiceNo", "Quantity", "UnitPrice", "CustomerID", *texts)
    t = _typed(lines.filter(F.col("InvoiceNo").isNotNull() & F.col("CustomerID").isNotNull()))
    good = F.col("_has_keys") & F.col("_customer").isNotNull() & F.col("_quantity").isNotNull() & F.col("_price").isNotNull()
    exact = (F.col("_quantity").cast("decimal(20,0)") * F.col("_price")).cast("decimal(38,10)")
    return keep(t, good).select(
        "line_no",
        "InvoiceNo",
        F.col("_customer").alias("CustomerID"),
        F.col("_quantity").alias("Quantity"),
        F.col("_price").alias("UnitPrice"),
        exact.alias("exact_total"),
        *texts,
    )


def clean_lines(lines: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Usable lines, typed, with the line total.

    Text passes unchanged and missing text stays null, unless
    ``missing_text`` is given (for example ``"nan"``, as spreadsheet
    tools write it), which then fills missing stock codes, descriptions,
    dates and countries.
    """
    return exact_lines(lines, missing_text).drop("exact_total")


def exact_lines(lines: DataFrame, missing_text: str | None = None) -> DataFrame:
    """Clean lines and ``exact_total``, the line total before rounding, for sums. An amount too large for its column is an error."""
    if missing_text is not None:
        lines = lines.fillna(missing_text, subset=list(TEXT_COLUMNS))
    return usable_lines(lines, *TEXT_COLUMNS).select(
        "line_no",
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "InvoiceDate",
        F.col("UnitPrice").cast(MONEY_SQL).alias("UnitPrice"),
        "CustomerID",
        "Country",
        F.col("exact_total").cast(MONEY_SQL).alias("TotalPrice"),
        "exact_total",
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines with both keys and a valid customer but no usable quantity or price."""
    t = _typed(lines)
    t = t.withColumn("bad_quantity", F.col("_quantity").isNull()).withColumn("bad_price", F.col("_price").isNull())
    flag = F.col("_has_keys") & F.col("_customer").isNotNull() & (F.col("bad_quantity") | F.col("bad_price"))
    return keep(t, flag).select(
        "line_no", "InvoiceNo", "Quantity", "UnitPrice", "bad_quantity", "bad_price"
    )


def invoice_headers(clean: DataFrame) -> DataFrame:
    """Header fields of each invoice, from its first usable line in file order."""
    return clean.groupBy("InvoiceNo").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by(F.struct("CustomerID", "InvoiceDate", "Country"), "line_no").alias("h"),
    ).select("InvoiceNo", "first_line_no", "h.CustomerID", "h.InvoiceDate", "h.Country")


def nest_invoices(clean: DataFrame, with_first_line: bool = False) -> DataFrame:
    """One invoice document per invoice number: header, ordered items, exact total.

    The date stays raw text, as in the export; repeated lines stay. With
    ``with_first_line``, the invoice's first line number is kept too, from
    the same aggregation.
    """
    item = F.struct("line_no", "StockCode", "Description", "Quantity", "UnitPrice", "TotalPrice")
    grouped = clean.groupBy("InvoiceNo").agg(
        F.min_by(F.struct("CustomerID", "InvoiceDate", "Country"), "line_no").alias("h"),
        F.array_sort(F.collect_list(item)).alias("_items"),
        F.sum("exact_total").alias("_total"),
        F.min("line_no").alias("first_line_no"),
    )
    extra = ["first_line_no"] if with_first_line else []
    return grouped.select(
        "InvoiceNo",
        "h.CustomerID",
        "h.InvoiceDate",
        "h.Country",
        F.transform(
            "_items",
            lambda x: F.struct(
                x["StockCode"].alias("StockCode"),
                x["Description"].alias("Description"),
                x["Quantity"].alias("Quantity"),
                x["UnitPrice"].alias("UnitPrice"),
                x["TotalPrice"].alias("TotalPrice"),
            ),
        ).alias("Items"),
        F.col("_total").cast(MONEY_SQL).alias("InvoiceTotal"),
        *extra,
    )


def prepare_invoices(lines: DataFrame, missing_text: str | None = None) -> DataFrame:
    return nest_invoices(exact_lines(lines, missing_text))


def profile_lines(lines: DataFrame) -> DataFrame:
    """Raw row count, column names in table order, and invoices left after dropping keyless lines."""
    has_keys = ~is_blank(F.col("InvoiceNo")) & ~is_blank(F.col("CustomerID"))
    return lines.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct(F.when(has_keys, F.col("InvoiceNo"))).alias("kept_invoices"),
    ).select(
        "raw_rows",
        F.array(*[F.lit(c) for c in lines.columns]).alias("column_names"),
        "kept_invoices",
    )


def preview_lines(lines: DataFrame, n: int | None = 5) -> DataFrame:
    """The first ``n`` lines in file order (all when n is null or 0), with a position."""
    cols = ["line_no", *LINE_COLUMNS]
    if n:
        out = top_k(lines.select(*cols), n, [F.col("line_no")], name="position")
    else:
        out = with_position(lines.select(*cols), "line_no").withColumn("position", F.col("position").cast("int"))
    return out.select("position", *cols)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but ``line_no``; null equals null.

    Nearly all lines differ, so counting them where they are read would fill a
    task's memory with its whole part of the file. They are dealt out first.
    """
    tasks = math.ceil(lines.count() / LINES_PER_TASK) or 1
    return (
        lines.repartition(tasks, *LINE_COLUMNS)
        .groupBy(*LINE_COLUMNS)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("first_line_no", "copies", "InvoiceNo", "StockCode")
    )


def header_conflicts(clean: DataFrame) -> DataFrame:
    """Invoices whose usable lines disagree on customer, date text or country.

    Null is a value and text is compared exactly.
    """
    return (
        clean.groupBy("InvoiceNo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("CustomerID").alias("customer_values"),
            F.count_distinct(F.struct("InvoiceDate")).alias("date_values"),
            F.count_distinct(F.struct("Country")).alias("country_values"),
        )
        .filter((F.col("customer_values") > 1) | (F.col("date_values") > 1) | (F.col("country_values") > 1))
    )


def _invoice_totals(clean: DataFrame) -> DataFrame:
    """Per invoice: header fields and the exact total, in one aggregation."""
    return clean.groupBy("InvoiceNo").agg(
        F.min_by(F.struct("InvoiceDate", "Country"), "line_no").alias("h"),
        F.sum("exact_total").alias("total"),
    )


def top_countries_from_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The countries with the most revenue, invoices built from the raw lines."""
    inv = _invoice_totals(usable_lines(lines, "InvoiceDate", "Country"))
    by_country = inv.groupBy(F.coalesce(F.col("h.Country"), F.lit("Unknown")).alias("Country")).agg(
        F.sum("total").alias("_revenue")
    )
    ranked = top_k(by_country, k, [F.col("_revenue").desc(), F.col("Country").asc()])
    return ranked.select("rank", "Country", F.col("_revenue").cast("double").alias("Revenue"))


def product_sales_from_lines(lines: DataFrame) -> DataFrame:
    """Units, revenue, lines and invoices per stock code over usable lines."""
    return (
        usable_lines(lines, "StockCode")
        .groupBy("StockCode")
        .agg(
            F.sum("Quantity").alias("units"),
            F.sum("exact_total").cast("double").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("InvoiceNo").alias("invoices"),
        )
    )


def daily_revenue_from_lines(lines: DataFrame) -> DataFrame:
    """Revenue and invoices per invoice day, the day taken from each invoice's header."""
    inv = _invoice_totals(usable_lines(lines, "InvoiceDate", "Country"))
    return inv.groupBy(F.to_date(parse_time(F.col("h.InvoiceDate"))).alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("double").alias("revenue")
    )


def invoice_problems(invoices: DataFrame) -> DataFrame:
    """Prepared invoices with the reasons they would fail the document check.

    Text fields must be present (the export leaves missing text null), as must
    every item's stock code and description. ``errors`` is empty for invoices
    that can be stored.
    """
    header = [
        F.when(F.col(c).isNull(), F.lit(f"{c}: null")) for c in ("InvoiceNo", "CustomerID", "InvoiceDate", "Country", "InvoiceTotal")
    ]

    def item_errors(x, i):
        return F.array(
            *[
                F.when(x[f].isNull(), F.concat(F.lit("Items."), i.cast("string"), F.lit(f".{f}: null")))
                for f in ("StockCode", "Description", "Quantity", "UnitPrice", "TotalPrice")
            ]
        )

    errors = F.concat(F.array(*header), F.flatten(F.transform("Items", item_errors)))
    return invoices.withColumn("errors", F.filter(errors, lambda e: e.isNotNull()))


def store_rows(invoices: DataFrame) -> DataFrame:
    """Prepared invoices as store rows: the date parsed as UTC, items counted."""
    return invoices.select(
        "InvoiceNo",
        "CustomerID",
        parse_time(F.col("InvoiceDate")).alias("InvoiceDate"),
        "Country",
        F.size("Items").cast("int").alias("ItemCount"),
        "InvoiceTotal",
    )


def description_variants(clean: DataFrame) -> DataFrame:
    """Stock codes whose usable lines carry more than one description text.

    Lines are first counted per (code, description), so the grouping by code
    sees one row per text. Text is compared exactly (case and trailing
    spaces count); missing codes and descriptions are left out.
    ``most_common`` is the text on most lines, ties going to the larger text.
    """
    per_text = (
        clean.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_text.groupBy("StockCode").agg(
        F.array_sort(F.collect_list("Description")).alias("variants"),
        F.sum("n").alias("lines"),
        F.max_by("Description", F.struct("n", F.col("Description"))).alias("most_common"),
        F.max("n").alias("top_lines"),
    )
    return grouped.filter(F.array_size("variants") > 1).select(
        "StockCode",
        "variants",
        F.array_size("variants").cast("int").alias("variant_count"),
        "lines",
        "most_common",
        "top_lines",
    )
