"""Jobs over the raw line export table ``retail_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import lines as ops
from tillstream.session import configure
from tillstream.sources.lines import read_lines_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_lines_table(spark, f"{tables_dir.rstrip('/')}/retail_lines.parquet")


def clean_lines(spark, tables_dir):
    """Usable lines, typed, with the unrounded line total."""
    return ops.clean_lines(_lines(spark, tables_dir))


def line_rejects(spark, tables_dir):
    """Lines with both keys but no usable quantity or price, with the raw text, for quarantine."""
    return ops.line_rejects(_lines(spark, tables_dir))


def invoice_headers(spark, tables_dir):
    """Each invoice's header fields from its first usable line in file order."""
    return ops.invoice_headers(ops.usable_lines(_lines(spark, tables_dir), "InvoiceDate", "Country"))


def prepare_invoices(spark, tables_dir):
    """One invoice document per invoice number: header, ordered items and exact total."""
    return ops.prepare_invoices(_lines(spark, tables_dir))


def profile_lines(spark, tables_dir):
    """Row count, column names and invoices left after dropping keyless lines."""
    return ops.profile_lines(_lines(spark, tables_dir))


def preview_lines(spark, tables_dir, n: int | None = 5):
    """The first ``n`` lines in file order (all when ``n`` is null or 0)."""
    return ops.preview_lines(_lines(spark, tables_dir), n)


def repeated_lines(spark, tables_dir):
    """Lines that repeat another line exactly apart from their position, for a quality audit."""
    return ops.repeated_lines(_lines(spark, tables_dir))


def header_conflicts(spark, tables_dir):
    """Invoices whose usable lines disagree on customer, date text or country."""
    return ops.header_conflicts(ops.usable_lines(_lines(spark, tables_dir), "InvoiceDate", "Country"))


def top_countries_from_lines(spark, tables_dir, k: int = 10):
    """The ten countries with the most revenue, invoices built from the raw lines."""
    return ops.top_countries_from_lines(_lines(spark, tables_dir), k)


def product_sales_from_lines(spark, tables_dir):
    """Units, revenue, lines and invoices per stock code over usable lines."""
    return ops.product_sales_from_lines(_lines(spark, tables_dir))


def daily_revenue_from_lines(spark, tables_dir):
    """Revenue and invoices per invoice day, the day from each invoice's header."""
    return ops.daily_revenue_from_lines(_lines(spark, tables_dir))


# Reference SQL (DuckDB, over the export registered as view ``retail_lines``).
# A usable line has both keys, an integral customer and quantity, and a
# finite decimal price, all after trimming white space.

USABLE_LINES_CTE = r"""
typed AS (
  SELECT *,
         regexp_replace(InvoiceNo, '^\s+|\s+$', '', 'g') AS n_txt,
         regexp_replace(CustomerID, '^\s+|\s+$', '', 'g') AS c_txt,
         regexp_replace(Quantity, '^\s+|\s+$', '', 'g') AS q_txt,
         regexp_replace(UnitPrice, '^\s+|\s+$', '', 'g') AS p_txt
  FROM retail_lines),
parsed AS (
  SELECT *,
         coalesce(n_txt <> '' AND c_txt <> '', false) AS has_keys,
         CASE WHEN regexp_full_match(c_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(c_txt AS DOUBLE) END AS c_num,
         CASE WHEN regexp_full_match(q_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(q_txt AS DOUBLE) END AS q_num,
         CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(p_txt AS DECIMAL(18, 4)) END AS p_num
  FROM typed),
checked AS (
  SELECT *,
         has_keys AND c_num IS NOT NULL AND c_num = floor(c_num) AS good_keys,
         q_num IS NOT NULL AND q_num = floor(q_num) AS good_quantity,
         p_num IS NOT NULL AS good_price
  FROM parsed),
usable AS (
  SELECT line_no, InvoiceNo, StockCode, Description, CAST(q_num AS BIGINT) AS Quantity, InvoiceDate,
         p_num AS UnitPrice, CAST(c_num AS BIGINT) AS CustomerID, Country,
         CAST(CAST(q_num AS BIGINT) * p_num AS DECIMAL(18, 4)) AS TotalPrice
  FROM checked
  WHERE good_keys AND good_quantity AND good_price)
"""

CLEAN_LINES_SQL = "WITH " + USABLE_LINES_CTE + "SELECT * FROM usable\n"

LINE_REJECTS_SQL = "WITH " + USABLE_LINES_CTE + """
SELECT line_no, InvoiceNo, Quantity, UnitPrice, NOT good_quantity AS bad_quantity, NOT good_price AS bad_price
FROM checked
WHERE good_keys AND NOT (good_quantity AND good_price)
"""

INVOICE_HEADERS_SQL = "WITH " + USABLE_LINES_CTE + """
SELECT InvoiceNo, min(line_no) AS first_line_no, arg_min(CustomerID, line_no) AS CustomerID,
       arg_min_null(InvoiceDate, line_no) AS InvoiceDate, arg_min_null(Country, line_no) AS Country
FROM usable
GROUP BY InvoiceNo
"""

PROFILE_LINES_SQL = "WITH " + USABLE_LINES_CTE + """
SELECT count(*) AS raw_rows,
       ['line_no', 'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
        'CustomerID', 'Country'] AS column_names,
       count(DISTINCT InvoiceNo) FILTER (WHERE has_keys) AS kept_invoices
FROM parsed
"""

PREVIEW_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position, line_no, InvoiceNo, StockCode,
       Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM retail_lines
QUALIFY position <= 5
"""

TOP_COUNTRIES_FROM_LINES_SQL = "WITH " + USABLE_LINES_CTE + """,
invoices AS (
  SELECT InvoiceNo, arg_min_null(Country, line_no) AS Country, sum(TotalPrice) AS total
  FROM usable GROUP BY InvoiceNo),
countries AS (
  SELECT coalesce(Country, 'Unknown') AS Country, sum(total) AS revenue FROM invoices GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, Country) AS INTEGER) AS rank,
       Country, CAST(revenue AS DOUBLE) AS Revenue
FROM countries
QUALIFY rank <= 10
"""

PRODUCT_SALES_FROM_LINES_SQL = "WITH " + USABLE_LINES_CTE + """
SELECT StockCode, sum(Quantity) AS units, CAST(sum(TotalPrice) AS DOUBLE) AS revenue,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM usable
GROUP BY StockCode
"""

REPEATED_LINES_SQL = """
SELECT min(line_no) AS first_line_no, count(*) AS copies, InvoiceNo, StockCode
FROM retail_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) > 1
"""

HEADER_CONFLICTS_SQL = "WITH " + USABLE_LINES_CTE + """,
g AS (
  SELECT InvoiceNo, count(*) AS lines,
         count(DISTINCT CustomerID) AS customer_values,
         count(DISTINCT InvoiceDate) + max(CASE WHEN InvoiceDate IS NULL THEN 1 ELSE 0 END) AS date_values,
         count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS country_values
  FROM usable GROUP BY InvoiceNo)
SELECT * FROM g WHERE customer_values > 1 OR date_values > 1 OR country_values > 1
"""

DAILY_REVENUE_FROM_LINES_SQL = "WITH " + USABLE_LINES_CTE + """,
invoices AS (
  SELECT InvoiceNo, arg_min_null(InvoiceDate, line_no) AS date_text, sum(TotalPrice) AS total
  FROM usable GROUP BY InvoiceNo)
SELECT CAST(try_strptime(date_text, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%d %H:%M:%S',
                                      '%Y-%m-%d %H:%M:%S.%f', '%m/%d/%Y %H:%M']) AS DATE) AS day,
       count(*) AS invoices, CAST(sum(total) AS DOUBLE) AS revenue
FROM invoices
GROUP BY 1
"""


def description_variants(spark, tables_dir):
    """Stock codes whose usable lines carry more than one description text, for catalogue cleaning."""
    return ops.description_variants(ops.usable_lines(_lines(spark, tables_dir), "StockCode", "Description"))


DESCRIPTION_VARIANTS_SQL = "WITH " + USABLE_LINES_CTE + """,
per_text AS (
  SELECT StockCode, Description, count(*) AS n
  FROM usable
  WHERE StockCode IS NOT NULL AND Description IS NOT NULL
  GROUP BY 1, 2)
SELECT StockCode, list_sort(list(Description)) AS variants, CAST(count(*) AS INTEGER) AS variant_count,
       sum(n) AS lines, arg_max(Description, (n, Description)) AS most_common, max(n) AS top_lines
FROM per_text
GROUP BY StockCode
HAVING count(*) > 1
"""
