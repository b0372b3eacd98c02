"""Reports that follow a customer's or a product's purchases through time.

All of them read the items nested in stored invoices. An item with a positive
quantity is a purchase, one with a negative quantity a return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def dated_items(store: DataFrame, *fields: str) -> DataFrame:
    """One row per item with its invoice's fields, its place from 1 on and the named item fields; others are not read."""
    zipped = F.arrays_zip(*[F.col("Items")[name].alias(name) for name in fields])
    items = store.select("ingest_seq", "InvoiceNo", "CustomerID", "InvoiceDate", F.posexplode(zipped).alias("_place", "_item"))
    return items.select(
        "ingest_seq", "InvoiceNo", "CustomerID", "InvoiceDate", (F.col("_place") + 1).cast("int").alias("position"), "_item.*"
    )


def match_returns(store: DataFrame) -> DataFrame:
    """Every returned item with the same customer's latest earlier purchase of that product.

    Purchases and returns lie on one time line per customer and product, and
    each return looks back to the last purchase on it, so no pairs are formed.
    Lines are cut into months to spread busy customers over many tasks; each
    month begins with the last purchase of the months before it.
    """
    items = dated_items(store, "StockCode", "Quantity")
    key = ["CustomerID", "StockCode"]
    complete = F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull() & F.col("InvoiceDate").isNotNull()
    purchase = F.struct(F.col("InvoiceDate").alias("time"), F.col("ingest_seq").alias("seq"), F.col("InvoiceNo").alias("invoice"))
    returned = F.struct("ingest_seq", "position", "InvoiceNo", (-F.col("Quantity")).alias("units"))
    is_purchase = F.col("Quantity") > 0
    events = items.filter(complete & (F.col("Quantity") != 0)).select(
        *key,
        F.date_trunc("month", "InvoiceDate").alias("month"),
        F.col("InvoiceDate").alias("time"),
        F.when(is_purchase, purchase).alias("purchase"),
        F.when(~is_purchase, returned).alias("returned"),
    )

    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy(*key, "month").agg(F.max("purchase").alias("latest"), F.count("returned").alias("returns"))
        .withColumn("purchase", F.max("latest").over(earlier))
        .filter((F.col("returns") > 0) & F.col("purchase").isNotNull())
        .select(*key, "month", F.col("purchase.time").alias("time"), "purchase", F.lit(None).cast(events.schema["returned"].dataType).alias("returned"))
    )
    # Returns come before purchases of the same moment, which are not earlier; of equal times the largest sequence is last.
    line = Window.partitionBy(*key, "month").orderBy("time", F.col("purchase").isNotNull(), "purchase.seq")
    matched = (
        events.unionByName(carried)
        .withColumn("match", F.last("purchase", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(F.col("returned").isNotNull())
        .select("StockCode", "returned", "time", "match")
    )
    incomplete = items.filter(~complete & (F.col("Quantity") < 0)).select(
        "StockCode", returned.alias("returned"), F.col("InvoiceDate").alias("time"), F.lit(None).cast(matched.schema["match"].dataType).alias("match")
    )
    waited = F.unix_micros("time") - F.unix_micros("match.time")
    return matched.unionByName(incomplete).select(
        "returned.ingest_seq",
        "returned.position",
        "returned.InvoiceNo",
        "StockCode",
        F.col("returned.units").alias("returned_units"),
        F.col("match.seq").alias("purchase_seq"),
        F.col("match.invoice").alias("purchase_invoice"),
        F.floor(waited / MICROS_PER_DAY).cast("int").alias("days_to_return"),
    )


def price_history(store: DataFrame) -> DataFrame:
    """Periods of each product's unit price, from the price that most of a day's items have.

    Of equally common prices the lowest counts. Days without a sale don't end a
    period; it ends the day before the next price begins.
    """
    sold = dated_items(store.filter(F.col("InvoiceDate").isNotNull()), "StockCode", "Quantity", "UnitPrice")
    sold = sold.filter(F.col("StockCode").isNotNull() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    days = (
        sold.groupBy("StockCode", F.to_date("InvoiceDate").alias("day"), "UnitPrice").agg(F.count("*").alias("n"))
        .groupBy("StockCode", "day")
        .agg(F.max(F.struct("n", (-F.col("UnitPrice")).alias("below"), "UnitPrice"))["UnitPrice"].alias("UnitPrice"))
    )
    by_day = Window.partitionBy("StockCode").orderBy("day")
    is_new = ~F.col("UnitPrice").eqNullSafe(F.lag("UnitPrice").over(by_day))
    periods = (
        days.withColumn("is_new", is_new)
        .withColumn("period", F.count_if("is_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("StockCode", "period", "UnitPrice")
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("sale_days"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("StockCode").orderBy("valid_from"))
    return periods.select("StockCode", "valid_from", F.date_sub(following, 1).alias("valid_to"), "UnitPrice", "sale_days")


def reorder_due(store: DataFrame, min_days: int = 3) -> DataFrame:
    """When each customer's next purchase of a product is due, from the median gap between purchase days.

    Only products bought on ``min_days`` days or more count. The date may lie in the past.
    """
    bought = dated_items(store.filter(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()), "StockCode", "Quantity")
    days = (
        bought.filter(F.col("StockCode").isNotNull() & (F.col("Quantity") > 0))
        .select("CustomerID", "StockCode", F.to_date("InvoiceDate").alias("day"))
        .distinct()
    )
    before = F.lag("day").over(Window.partitionBy("CustomerID", "StockCode").orderBy("day"))
    return (
        days.withColumn("gap", F.date_diff("day", before))
        .groupBy("CustomerID", "StockCode")
        .agg(F.count("*").alias("purchase_days"), F.max("day").alias("last_purchase"), F.median("gap").alias("usual_gap_days"))
        .filter(F.col("purchase_days") >= min_days)
        .withColumn("due_date", F.date_add("last_purchase", F.ceil("usual_gap_days").cast("int")))
    )
