"""Report jobs over the invoice store table ``stored_invoices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import approx, items, reports
from tillstream.session import configure
from tillstream.sources.store import read_store


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_store(spark, f"{tables_dir.rstrip('/')}/stored_invoices.parquet")


def overview_kpis(spark, tables_dir):
    """Invoices, revenue, item lines, distinct customers and countries over the store."""
    return reports.overview_kpis(_store(spark, tables_dir))


def revenue_by_country(spark, tables_dir):
    """Revenue per country, a missing country reported as Unknown."""
    return reports.revenue_by_country(_store(spark, tables_dir))


def top_countries(spark, tables_dir, k: int = 10):
    """The ``k`` countries with the most revenue."""
    return reports.top_countries(_store(spark, tables_dir), k)


def spend_by_customer(spark, tables_dir):
    """Total spend per customer; invoices without a customer form one group."""
    return reports.spend_by_customer(_store(spark, tables_dir))


def top_customers(spark, tables_dir, k: int = 10):
    """The ``k`` customers with the highest spend."""
    return reports.top_customers(_store(spark, tables_dir), k)


def recent_invoices(spark, tables_dir, k: int = 10):
    """The ``k`` invoices stored last, by arrival order, with a formatted total."""
    return reports.recent_invoices(_store(spark, tables_dir), k)


def invoice_numbers(spark, tables_dir):
    """Every stored invoice number in arrival order, to pick one to inspect."""
    return reports.invoice_numbers(_store(spark, tables_dir))


def lookup_invoice(spark, tables_dir, invoice_no: str | None = None):
    """One stored invoice by exact number (by default the last to arrive)."""
    return reports.lookup_invoice(_store(spark, tables_dir), invoice_no)


def invoice_items(spark, tables_dir):
    """One row per stored item, in invoice order."""
    return items.invoice_items(_store(spark, tables_dir))


def invoice_summary(spark, tables_dir):
    """One flat row per stored invoice, items reduced to a count."""
    return reports.invoice_summary(_store(spark, tables_dir))


def raw_invoice_view(spark, tables_dir):
    """The raw-data table: the summary plus the arrival time."""
    return reports.raw_invoice_view(_store(spark, tables_dir))


def total_histogram(spark, tables_dir, n: int = 50):
    """Invoices per bin of the total: ``n`` equal bins from smallest to largest."""
    return reports.total_histogram(_store(spark, tables_dir), n)


def country_stats(spark, tables_dir):
    """Revenue and invoice count per known country."""
    return reports.country_stats(_store(spark, tables_dir))


def ranked_country_stats(spark, tables_dir, k: int = 10):
    """Country statistics ranked by revenue, top ``k``."""
    return reports.ranked_country_stats(_store(spark, tables_dir), k)


def country_shares(spark, tables_dir, k: int = 10):
    """Shares of revenue and invoices within the top ten countries by revenue."""
    return reports.country_shares(_store(spark, tables_dir), k, rank_by="revenue")


def country_shares_by_count(spark, tables_dir, k: int = 10):
    """Shares of invoices and revenue within the ten countries with the most invoices."""
    return reports.country_shares(_store(spark, tables_dir), k, rank_by="count")


def distinct_countries(spark, tables_dir):
    """Distinct country names, ascending, for the country filter."""
    return reports.distinct_countries(_store(spark, tables_dir))


def filter_country(spark, tables_dir, country: str | None = None):
    """The raw-data view for one country (exact match), or all rows."""
    return reports.filter_country(reports.raw_invoice_view(_store(spark, tables_dir)), country)


def filter_total_range(spark, tables_dir, country: str | None = None, lo: float | None = 0, hi: float | None = None):
    """The raw-data view after the country filter, kept to an inclusive total range."""
    return reports.raw_selection(_store(spark, tables_dir), country, lo, hi)


def selection_stats(spark, tables_dir, country: str | None = None, lo: float | None = 0, hi: float | None = None):
    """The largest total after the country filter and the rows shown after the range filter."""
    return reports.selection_stats(_store(spark, tables_dir), country, lo, hi)


def fill_defaults(spark, tables_dir):
    """Store rows with total 0, empty items and Unknown country where missing."""
    return reports.fill_defaults(_store(spark, tables_dir))


def format_amounts(spark, tables_dir):
    """Display strings for each total, with and without thousands separators."""
    return reports.format_amounts(_store(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    """Revenue, invoices and distinct customers per calendar month."""
    return reports.monthly_revenue(_store(spark, tables_dir))


def product_sales(spark, tables_dir):
    """Units, item lines, invoices and revenue per stock code."""
    return items.product_sales(_store(spark, tables_dir))


def returns_by_product(spark, tables_dir):
    """Returned units and refunds per stock code."""
    return items.returns_by_product(_store(spark, tables_dir))


def total_mismatch_audit(spark, tables_dir):
    """Invoices whose stated total differs from the sum of their item totals."""
    return items.total_mismatch_audit(_store(spark, tables_dir))


def customer_rfm(spark, tables_dir, as_of=None):
    """Recency, frequency and monetary value per customer."""
    return reports.customer_rfm(_store(spark, tables_dir), as_of)


def country_variants(spark, tables_dir):
    """Country names that differ only in case or surrounding white space."""
    return reports.country_variants(_store(spark, tables_dir))


def approx_distinct_customers(spark, tables_dir):
    """Approximate distinct customers per country (HyperLogLog++)."""
    return approx.approx_distinct_customers(_store(spark, tables_dir))


def approx_total_quantiles(spark, tables_dir):
    """Approximate quantiles of the invoice total."""
    return approx.approx_total_quantiles(_store(spark, tables_dir))


def approx_top_products(spark, tables_dir, phi: float = 0.01):
    """Stock codes on at least ``phi`` of all item lines."""
    return approx.approx_top_products(_store(spark, tables_dir), phi)


def sample_invoices(spark, tables_dir, fraction: float = 0.01, seed: int = 17):
    """A reproducible Bernoulli sample of stored invoices."""
    return approx.sample_invoices(_store(spark, tables_dir), fraction, seed)


# Reference SQL (DuckDB, over the store registered as view ``stored_invoices``)
# stating what each report returns; tests compare the jobs with it.

INVOICE_SUMMARY_SQL = """
SELECT InvoiceNo, CustomerID, Country,
       CAST(coalesce(InvoiceTotal, 0) AS DOUBLE) AS InvoiceTotal,
       CAST(coalesce(len(Items), 0) AS INTEGER) AS ItemCount,
       InvoiceDate
FROM stored_invoices
"""

RAW_INVOICE_VIEW_SQL = """
SELECT InvoiceNo, CustomerID, Country,
       CAST(coalesce(InvoiceTotal, 0) AS DOUBLE) AS InvoiceTotal,
       CAST(coalesce(len(Items), 0) AS INTEGER) AS ItemCount,
       InvoiceDate, received_at AS ReceivedAt
FROM stored_invoices
"""

FILTER_TOTAL_RANGE_SQL = RAW_INVOICE_VIEW_SQL + "WHERE coalesce(InvoiceTotal, 0) >= 0\n"

SELECTION_STATS_SQL = """
SELECT CAST(max(coalesce(InvoiceTotal, 0)) AS DOUBLE) AS max_total,
       count(*) FILTER (WHERE coalesce(InvoiceTotal, 0) >= 0) AS shown
FROM stored_invoices
"""

COUNTRY_STATS_SQL = """
SELECT Country, CAST(sum(coalesce(InvoiceTotal, 0)) AS DOUBLE) AS TotalRevenue,
       count(InvoiceNo) AS NumberOfInvoices
FROM stored_invoices
WHERE Country IS NOT NULL
GROUP BY Country
"""

RANKED_COUNTRY_STATS_SQL = """
WITH s AS (
  SELECT Country, sum(coalesce(InvoiceTotal, 0)) AS rev, count(InvoiceNo) AS n
  FROM stored_invoices WHERE Country IS NOT NULL GROUP BY Country)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, Country) AS INTEGER) AS rank,
       Country, CAST(rev AS DOUBLE) AS TotalRevenue, n AS NumberOfInvoices
FROM s
QUALIFY rank <= 10
"""

COUNTRY_SHARES_SQL = """
WITH s AS (
  SELECT Country, sum(coalesce(InvoiceTotal, 0)) AS rev, count(InvoiceNo) AS n
  FROM stored_invoices WHERE Country IS NOT NULL GROUP BY Country),
top AS (SELECT * FROM s ORDER BY rev DESC, Country LIMIT 10)
SELECT Country, CAST(rev AS DOUBLE) AS TotalRevenue,
       CAST(rev AS DOUBLE) / nullif(sum(CAST(rev AS DOUBLE)) OVER (), 0) AS revenue_share,
       n AS NumberOfInvoices,
       CAST(n AS DOUBLE) / nullif(sum(n) OVER (), 0) AS invoice_share
FROM top
"""

COUNTRY_SHARES_BY_COUNT_SQL = """
WITH s AS (
  SELECT Country, sum(coalesce(InvoiceTotal, 0)) AS rev, count(InvoiceNo) AS n
  FROM stored_invoices WHERE Country IS NOT NULL GROUP BY Country),
top AS (SELECT * FROM s ORDER BY n DESC, Country LIMIT 10)
SELECT Country, n AS NumberOfInvoices,
       CAST(n AS DOUBLE) / nullif(sum(n) OVER (), 0) AS invoice_share,
       CAST(rev AS DOUBLE) AS TotalRevenue,
       CAST(rev AS DOUBLE) / nullif(sum(CAST(rev AS DOUBLE)) OVER (), 0) AS revenue_share
FROM top
"""

DISTINCT_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Country) AS INTEGER) AS position, Country
FROM (SELECT DISTINCT Country FROM stored_invoices WHERE Country IS NOT NULL)
"""

OVERVIEW_KPIS_SQL = """
SELECT count(*) AS TotalInvoices,
       CAST(coalesce(sum(coalesce(InvoiceTotal, 0)), 0) AS DOUBLE) AS TotalRevenue,
       CAST(coalesce(sum(coalesce(len(Items), 0)), 0) AS BIGINT) AS TotalItems,
       count(DISTINCT CustomerID) + coalesce(max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END), 0) AS UniqueCustomers,
       count(DISTINCT Country) + coalesce(max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END), 0) AS Countries
FROM stored_invoices
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT coalesce(Country, 'Unknown') AS Country, CAST(sum(coalesce(InvoiceTotal, 0)) AS DOUBLE) AS Revenue
FROM stored_invoices
GROUP BY 1
"""

TOP_COUNTRIES_SQL = """
WITH s AS (
  SELECT coalesce(Country, 'Unknown') AS Country, sum(coalesce(InvoiceTotal, 0)) AS rev
  FROM stored_invoices GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, Country) AS INTEGER) AS rank,
       Country, CAST(rev AS DOUBLE) AS Revenue
FROM s
QUALIFY rank <= 10
"""

SPEND_BY_CUSTOMER_SQL = """
SELECT CustomerID, CAST(sum(coalesce(InvoiceTotal, 0)) AS DOUBLE) AS TotalSpent
FROM stored_invoices
GROUP BY CustomerID
"""

TOP_CUSTOMERS_SQL = """
WITH s AS (
  SELECT CustomerID, sum(coalesce(InvoiceTotal, 0)) AS spent
  FROM stored_invoices GROUP BY CustomerID)
SELECT CAST(row_number() OVER (ORDER BY spent DESC, CustomerID ASC NULLS FIRST) AS INTEGER) AS rank,
       CustomerID, CAST(spent AS DOUBLE) AS TotalSpent
FROM s
QUALIFY rank <= 10
"""

RECENT_INVOICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingest_seq DESC) AS INTEGER) AS rank,
       InvoiceNo, CustomerID, Country,
       CAST(coalesce(len(Items), 0) AS INTEGER) AS ItemCount,
       '$' || CAST(CAST(round_even(coalesce(InvoiceTotal, 0), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS Total,
       InvoiceDate
FROM stored_invoices
QUALIFY rank <= 10
"""

INVOICE_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY ingest_seq) AS position, InvoiceNo
FROM stored_invoices
"""

LOOKUP_INVOICE_SQL = """
SELECT InvoiceNo, CustomerID, Country, InvoiceDate,
       CAST(coalesce(len(Items), 0) AS INTEGER) AS ItemCount,
       CAST(coalesce(InvoiceTotal, 0) AS DOUBLE) AS InvoiceTotal,
       '$' || CAST(CAST(round_even(coalesce(InvoiceTotal, 0), 2) AS DECIMAL(38, 2)) AS VARCHAR) AS Total
FROM stored_invoices
WHERE InvoiceNo = (SELECT max_by(InvoiceNo, ingest_seq) FROM stored_invoices WHERE InvoiceNo IS NOT NULL)
ORDER BY ingest_seq
LIMIT 1
"""

INVOICE_ITEMS_SQL = """
SELECT InvoiceNo, CAST(pos AS INTEGER) AS position,
       Items[pos].StockCode AS StockCode, Items[pos].Description AS Description,
       Items[pos].Quantity AS Quantity,
       CAST(Items[pos].UnitPrice AS DOUBLE) AS UnitPrice,
       CAST(Items[pos].TotalPrice AS DOUBLE) AS TotalPrice
FROM (SELECT InvoiceNo, Items, unnest(generate_series(1, len(Items))) AS pos
      FROM stored_invoices WHERE len(Items) > 0)
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', InvoiceDate)) AS DATE) AS month,
       count(*) AS invoices,
       CAST(sum(coalesce(InvoiceTotal, 0)) AS DOUBLE) AS revenue,
       count(DISTINCT CustomerID) AS customers
FROM stored_invoices
GROUP BY 1
"""

PRODUCT_SALES_SQL = """
SELECT it.StockCode AS StockCode, sum(it.Quantity) AS units, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices, CAST(sum(it.TotalPrice) AS DOUBLE) AS revenue
FROM (SELECT InvoiceNo, unnest(Items) AS it FROM stored_invoices)
GROUP BY 1
"""

RETURNS_BY_PRODUCT_SQL = """
SELECT it.StockCode AS StockCode, -sum(it.Quantity) AS returned_units, count(*) AS return_lines,
       CAST(-sum(it.TotalPrice) AS DOUBLE) AS refund
FROM (SELECT unnest(Items) AS it FROM stored_invoices)
WHERE it.Quantity < 0
GROUP BY 1
"""

TOTAL_MISMATCH_AUDIT_SQL = """
SELECT InvoiceNo, InvoiceTotal, items_total, CAST(InvoiceTotal - items_total AS DECIMAL(28, 4)) AS difference
FROM (
  SELECT InvoiceNo, InvoiceTotal,
         CAST(coalesce(list_sum(list_transform(Items, lambda x: x.TotalPrice)), 0) AS DECIMAL(28, 4)) AS items_total
  FROM stored_invoices
  WHERE InvoiceTotal IS NOT NULL AND Items IS NOT NULL
    AND len(list_filter(Items, lambda x: x.TotalPrice IS NULL)) = 0)
WHERE InvoiceTotal <> items_total
"""

CUSTOMER_RFM_SQL = """
SELECT CustomerID, max(InvoiceDate) AS last_invoice,
       CAST(floor((epoch_us((SELECT max(InvoiceDate) FROM stored_invoices)) - epoch_us(max(InvoiceDate)))
                  / 86400000000.0) AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency,
       CAST(sum(coalesce(InvoiceTotal, 0)) AS DOUBLE) AS monetary
FROM stored_invoices
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
"""

TOTAL_HISTOGRAM_SQL = """
WITH t AS (SELECT InvoiceTotal AS x FROM stored_invoices WHERE InvoiceTotal IS NOT NULL),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM t),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin FROM range(50) r(i)
  WHERE (SELECT lo FROM bounds) IS NOT NULL AND (i = 0 OR (SELECT lo <> hi FROM bounds))),
c AS (
  SELECT CASE WHEN (SELECT hi = lo FROM bounds) THEN 0
              ELSE least(CAST(CAST((x - (SELECT lo FROM bounds)) * 10000 AS HUGEINT) * 50
                              // CAST((SELECT hi - lo FROM bounds) * 10000 AS HUGEINT) AS INTEGER), 49)
         END AS bin,
         count(*) AS n
  FROM t GROUP BY 1)
SELECT bins.bin,
       CAST((SELECT lo FROM bounds) AS DOUBLE) + bins.bin * CAST((SELECT hi - lo FROM bounds) AS DOUBLE) / 50 AS lower,
       CASE WHEN (SELECT lo = hi FROM bounds) THEN CAST((SELECT lo FROM bounds) AS DOUBLE)
            ELSE CAST((SELECT lo FROM bounds) AS DOUBLE) + (bins.bin + 1) * CAST((SELECT hi - lo FROM bounds) AS DOUBLE) / 50
       END AS upper,
       coalesce(c.n, 0) AS count
FROM bins LEFT JOIN c ON c.bin = bins.bin
"""

APPROX_TOP_PRODUCTS_SQL = """
WITH codes AS (SELECT unnest(Items).StockCode AS StockCode FROM stored_invoices),
c AS (SELECT StockCode, count(*) AS lines FROM codes WHERE StockCode IS NOT NULL GROUP BY 1)
SELECT StockCode, lines FROM c WHERE lines >= 0.01 * (SELECT sum(lines) FROM c)
"""


def customer_cohorts(spark, tables_dir):
    """Customers by month of first invoice and their activity in each later month."""
    return reports.customer_cohorts(_store(spark, tables_dir))


CUSTOMER_COHORTS_SQL = """
WITH per_month AS (
  SELECT CustomerID, CAST(date_trunc('month', timezone('UTC', InvoiceDate)) AS DATE) AS month,
         count(*) AS invoices, sum(coalesce(InvoiceTotal, 0)) AS revenue
  FROM stored_invoices WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
  GROUP BY 1, 2),
firsts AS (SELECT CustomerID, min(month) AS cohort_month FROM per_month GROUP BY 1),
cells AS (
  SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, p.month) AS INTEGER) AS months_since,
         count(*) AS customers, sum(p.invoices) AS invoices, CAST(sum(p.revenue) AS DOUBLE) AS revenue
  FROM per_month p JOIN firsts f USING (CustomerID)
  GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, s.customers AS cohort_size, c.customers, c.invoices, c.revenue,
       c.customers / s.customers AS retention
FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""
