"""Reports over the invoice store.

Every report is one lazy plan over the store; only its small result reaches
the Spark driver. Grouped reports aggregate partially before the shuffle, so a
customer or country holding a large share of invoices is combined map-side
rather than in one task. Sums run on exact decimals and become doubles last.

Report defaults: a missing total counts as 0, missing items as an empty list,
and a missing country as 'Unknown' where a report groups by country. Country
text is compared exactly, so 'France' and 'france ' are different groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import dollars, dollars_grouped, zero_if_null
from tillstream.operators.ordering import top_k, with_position
from tillstream.schema import ITEMS, MONEY_SQL


def item_count(items: Column) -> Column:
    """Number of items, 0 when the list is missing.

    Counted on the quantities, one bigint per item, so that Parquet reads
    that one nested field rather than every item's text.
    """
    return F.coalesce(F.array_size(items["Quantity"]), F.lit(0)).cast("int")


def total_or_zero() -> Column:
    return zero_if_null(F.col("InvoiceTotal"))


def country_or_unknown() -> Column:
    return F.coalesce(F.col("Country"), F.lit("Unknown"))


# ------------------------------------------------------------------ summaries


def invoice_summary(store: DataFrame) -> DataFrame:
    """One flat row per stored invoice, items reduced to a count."""
    return store.select(
        "InvoiceNo",
        "CustomerID",
        "Country",
        total_or_zero().cast("double").alias("InvoiceTotal"),
        item_count(F.col("Items")).alias("ItemCount"),
        "InvoiceDate",
    )


def raw_invoice_view(store: DataFrame) -> DataFrame:
    """The raw-data table: the summary plus the arrival time."""
    return store.select(
        "InvoiceNo",
        "CustomerID",
        "Country",
        total_or_zero().cast("double").alias("InvoiceTotal"),
        item_count(F.col("Items")).alias("ItemCount"),
        "InvoiceDate",
        F.col("received_at").alias("ReceivedAt"),
    )


def fill_defaults(store: DataFrame) -> DataFrame:
    """Store rows with total 0, an empty item list and 'Unknown' where missing."""
    return store.select(
        "ingest_seq",
        "InvoiceNo",
        "CustomerID",
        "InvoiceDate",
        country_or_unknown().alias("Country"),
        F.coalesce(F.col("Items"), F.array().cast(ITEMS)).alias("Items"),
        total_or_zero().cast(MONEY_SQL).alias("InvoiceTotal"),
        "received_at",
    )


def format_amounts(store: DataFrame) -> DataFrame:
    """Display strings for each total: '$-5.10' and '$1,234.50', and the cent-rounded value."""
    t = total_or_zero()
    return store.select(
        "ingest_seq",
        F.bround(t, 2).cast("double").alias("rounded"),
        dollars(t).alias("Total"),
        dollars_grouped(t).alias("TotalGrouped"),
    )


# ------------------------------------------------------------------- overview


def overview_kpis(store: DataFrame) -> DataFrame:
    """Invoices, revenue, item lines, distinct customers and countries, in one scan.

    Null counts as one distinct value where present; an empty store gives zeros.
    """
    return store.agg(
        F.count(F.lit(1)).alias("TotalInvoices"),
        F.coalesce(F.sum(total_or_zero()), F.lit(0)).cast("double").alias("TotalRevenue"),
        F.coalesce(F.sum(item_count(F.col("Items"))), F.lit(0)).cast("bigint").alias("TotalItems"),
        F.count_distinct(F.struct("CustomerID")).alias("UniqueCustomers"),
        F.count_distinct(F.struct("Country")).alias("Countries"),
    )


def _revenue_by_country(store: DataFrame) -> DataFrame:
    return store.groupBy(country_or_unknown().alias("Country")).agg(F.sum(total_or_zero()).alias("_revenue"))


def revenue_by_country(store: DataFrame) -> DataFrame:
    return _revenue_by_country(store).select("Country", F.col("_revenue").cast("double").alias("Revenue"))


def top_countries(store: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(_revenue_by_country(store), k, [F.col("_revenue").desc(), F.col("Country").asc()])
    return ranked.select("rank", "Country", F.col("_revenue").cast("double").alias("Revenue"))


def _spend_by_customer(store: DataFrame) -> DataFrame:
    return store.groupBy("CustomerID").agg(F.sum(total_or_zero()).alias("_spent"))


def spend_by_customer(store: DataFrame) -> DataFrame:
    return _spend_by_customer(store).select("CustomerID", F.col("_spent").cast("double").alias("TotalSpent"))


def top_customers(store: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(_spend_by_customer(store), k, [F.col("_spent").desc(), F.col("CustomerID").asc_nulls_first()])
    return ranked.select("rank", "CustomerID", F.col("_spent").cast("double").alias("TotalSpent"))


def recent_invoices(store: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` invoices to arrive in the store (not the latest by invoice date)."""
    ranked = top_k(store, k, [F.col("ingest_seq").desc()])
    return ranked.select(
        "rank",
        "InvoiceNo",
        "CustomerID",
        "Country",
        item_count(F.col("Items")).alias("ItemCount"),
        dollars(total_or_zero()).alias("Total"),
        "InvoiceDate",
    )


# -------------------------------------------------------------------- details


def invoice_numbers(store: DataFrame) -> DataFrame:
    """Every stored invoice number in arrival order."""
    return with_position(store.select("ingest_seq", "InvoiceNo"), "ingest_seq").select("position", "InvoiceNo")


def lookup_invoice(store: DataFrame, invoice_no: str | None = None) -> DataFrame:
    """The stored invoice with exactly this number; by default the last to arrive."""
    if invoice_no is None:
        wanted = store.filter(F.col("InvoiceNo").isNotNull()).agg(F.max_by("InvoiceNo", "ingest_seq")).scalar()
    else:
        wanted = F.lit(invoice_no)
    hit = store.filter(F.col("InvoiceNo") == wanted).orderBy("ingest_seq").limit(1)
    return hit.select(
        "InvoiceNo",
        "CustomerID",
        "Country",
        "InvoiceDate",
        item_count(F.col("Items")).alias("ItemCount"),
        total_or_zero().cast("double").alias("InvoiceTotal"),
        dollars(total_or_zero()).alias("Total"),
    )


# ------------------------------------------------------------------ analytics


def _country_stats(store: DataFrame) -> DataFrame:
    return (
        store.filter(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.sum(total_or_zero()).alias("_revenue"), F.count("InvoiceNo").alias("NumberOfInvoices"))
    )


def country_stats(store: DataFrame) -> DataFrame:
    """Revenue and invoice count per known country; rows without a country are left out."""
    return _country_stats(store).select(
        "Country", F.col("_revenue").cast("double").alias("TotalRevenue"), "NumberOfInvoices"
    )


def ranked_country_stats(store: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(_country_stats(store), k, [F.col("_revenue").desc(), F.col("Country").asc()])
    return ranked.select(
        "rank", "Country", F.col("_revenue").cast("double").alias("TotalRevenue"), "NumberOfInvoices"
    )


def _shares(top: DataFrame) -> DataFrame:
    everything = Window.partitionBy()
    revenue = F.col("_revenue").cast("double")
    return (
        top.withColumn("TotalRevenue", revenue)
        .withColumn("revenue_share", F.try_divide(revenue, F.sum(revenue).over(everything)))
        .withColumn(
            "invoice_share",
            F.try_divide(
                F.col("NumberOfInvoices").cast("double"), F.sum("NumberOfInvoices").over(everything).cast("double")
            ),
        )
    )


def country_shares(store: DataFrame, k: int = 10, rank_by: str = "revenue") -> DataFrame:
    """Shares of revenue and invoices within the top ``k`` countries.

    The countries are ranked by revenue (``rank_by="revenue"``, the dashboard's
    choice for both charts) or by invoice count (``rank_by="count"``). The
    share windows see only those k rows.
    """
    if rank_by == "revenue":
        order = [F.col("_revenue").desc(), F.col("Country").asc()]
    elif rank_by == "count":
        order = [F.col("NumberOfInvoices").desc(), F.col("Country").asc()]
    else:
        raise ValueError(f"rank_by must be 'revenue' or 'count', not {rank_by!r}")
    out = _shares(_country_stats(store).orderBy(*order).limit(k))
    if rank_by == "revenue":
        return out.select("Country", "TotalRevenue", "revenue_share", "NumberOfInvoices", "invoice_share")
    return out.select("Country", "NumberOfInvoices", "invoice_share", "TotalRevenue", "revenue_share")


def total_histogram(store: DataFrame, n: int = 50) -> DataFrame:
    """Invoices per bin of the total: exactly ``n`` equal bins from the smallest to the largest.

    A total x falls in bin floor((x - lo) * n / (hi - lo)), found by integral
    division of amounts scaled to whole 1/10000 units, so no rounding moves a
    total across an edge. The largest total falls in the last bin; if all
    totals are equal, one bin holds them all. The two bounds come from one
    aggregate and enter the binning plan as literals; the bin index range is
    ``n`` rows.
    """
    spark = store.sparkSession
    totals = store.select(F.col("InvoiceTotal").alias("x")).filter(F.col("x").isNotNull())
    bounds = totals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = bounds["lo"], bounds["hi"]
    span = int((hi - lo) * 10000)
    if span == 0:
        return totals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(0).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(lo)).alias("upper"), "count"
        )
    units = (F.col("x") * 10000).cast("decimal(38,0)") - F.lit(int(lo * 10000)).cast("decimal(38,0)")
    binned = totals.withColumn("_units", units).select(
        F.least(F.expr(f"(_units * {n}) div {span}"), F.lit(n - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spread_ = float(hi - lo)
    bins = spark.range(n).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(spread_) / F.lit(n)).alias("lower"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(spread_) / F.lit(n)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


# ------------------------------------------------------------------- raw data


def distinct_countries(store: DataFrame) -> DataFrame:
    """Distinct non-null country texts, ascending by code point, with a position."""
    countries = store.select("Country").filter(F.col("Country").isNotNull()).distinct()
    return top_k(countries, None, [F.col("Country").asc()], name="position").select("position", "Country")


def filter_country(summary: DataFrame, country: str | None = None) -> DataFrame:
    """Rows whose country equals ``country`` exactly; no filter when it is None."""
    if country is None:
        return summary
    return summary.filter(F.col("Country") == F.lit(country))


def filter_total_range(summary: DataFrame, lo: float | None = 0, hi: float | None = None) -> DataFrame:
    """Rows with lo <= InvoiceTotal <= hi; a None bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("InvoiceTotal") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("InvoiceTotal") <= F.lit(hi))
    return summary.filter(cond)


def raw_selection(store: DataFrame, country: str | None = None, lo: float | None = 0, hi: float | None = None) -> DataFrame:
    """The raw-data view after the country filter and then the range filter."""
    return filter_total_range(filter_country(raw_invoice_view(store), country), lo, hi)


def selection_stats(store: DataFrame, country: str | None = None, lo: float | None = 0, hi: float | None = None) -> DataFrame:
    """The largest total after the country filter, and the rows shown after the range filter."""
    rows = filter_country(invoice_summary(store), country)
    t = F.col("InvoiceTotal")
    in_range = F.lit(True)
    if lo is not None:
        in_range = in_range & (t >= F.lit(lo))
    if hi is not None:
        in_range = in_range & (t <= F.lit(hi))
    return rows.agg(F.max(t).alias("max_total"), F.count_if(in_range).alias("shown"))


# ------------------------------------------------------------------ customers


def monthly_revenue(store: DataFrame) -> DataFrame:
    """Revenue, invoices and distinct customers per calendar month of the invoice date."""
    return store.groupBy(F.trunc(F.to_date("InvoiceDate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(total_or_zero()).cast("double").alias("revenue"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def customer_rfm(store: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    ``as_of`` defaults to the latest invoice date in the whole store.
    """
    if as_of is None:
        ref = store.agg(F.max("InvoiceDate")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    per = (
        store.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.max("InvoiceDate").alias("last_invoice"),
            F.count_distinct("InvoiceNo").alias("frequency"),
            F.sum(total_or_zero()).cast("double").alias("monetary"),
        )
    )
    micros = F.unix_micros(ref) - F.unix_micros(F.col("last_invoice"))
    return per.select(
        "CustomerID",
        "last_invoice",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def country_variants(store: DataFrame) -> DataFrame:
    """Country names that differ only in case or surrounding white space."""
    normalized = F.lower(F.regexp_replace(F.col("Country"), r"^\s+|\s+$", ""))
    per_text = (
        store.filter(F.col("Country").isNotNull())
        .groupBy(normalized.alias("normalized"), "Country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_text.groupBy("normalized").agg(
        F.array_sort(F.collect_list("Country")).alias("variants"),
        F.sum("n").alias("invoices"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("Country"))).alias("top"),
    )
    return grouped.filter(F.array_size("variants") > 1).select(
        "normalized",
        "variants",
        "invoices",
        (F.col("invoices") + F.col("top.neg")).alias("variant_invoices"),
    )


def customer_cohorts(store: DataFrame) -> DataFrame:
    """Customers by the month of their first invoice, and their activity in each later month.

    Invoices are first reduced to one row per (customer, month), so a customer
    with very many invoices adds only one row per month to the shuffles.
    ``months_since`` is 0 for the first month; ``retention`` is the share of
    the cohort active in that month.
    """
    dated = store.filter(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    per_month = dated.groupBy("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(total_or_zero()).alias("revenue")
    )
    first = per_month.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    joined = per_month.join(first, "CustomerID").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    cells = joined.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("invoices").alias("invoices"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    sizes = cells.filter(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").withColumn(
        "retention", F.col("customers") / F.col("cohort_size")
    ).select("cohort_month", "months_since", "cohort_size", "customers", "invoices", "revenue", "retention")
