"""Line-level reports over the items nested in stored invoices.

Items are exploded next to their invoice number; the aggregations combine
partially before shuffling on the stock code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def invoice_items(store: DataFrame) -> DataFrame:
    """One row per item, in invoice order; null or empty lists give no rows."""
    return store.select("InvoiceNo", F.posexplode("Items").alias("pos", "item")).select(
        "InvoiceNo",
        (F.col("pos") + 1).cast("int").alias("position"),
        "item.StockCode",
        "item.Description",
        "item.Quantity",
        F.col("item.UnitPrice").cast("double").alias("UnitPrice"),
        F.col("item.TotalPrice").cast("double").alias("TotalPrice"),
    )


def item_fields(store: DataFrame, fields: list[str]) -> DataFrame:
    """One row per item with the named fields only; other nested fields are not read."""
    zipped = F.arrays_zip(*[F.col("Items")[f].alias(f) for f in fields])
    keys = [c for c in ("InvoiceNo", "CustomerID") if c in store.columns]
    return store.select(*keys, F.explode(zipped).alias("item")).select(*keys, *[F.col("item")[f].alias(f) for f in fields])


def product_sales(store: DataFrame) -> DataFrame:
    """Units, item lines, invoices and revenue per stock code."""
    return item_fields(store, ["StockCode", "Quantity", "TotalPrice"]).groupBy("StockCode").agg(
        F.sum("Quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("TotalPrice").cast("double").alias("revenue"),
    )


def returns_by_product(store: DataFrame) -> DataFrame:
    """Returned units and refunds per stock code, from items with a negative quantity."""
    return (
        item_fields(store, ["StockCode", "Quantity", "TotalPrice"])
        .filter(F.col("Quantity") < 0)
        .groupBy("StockCode")
        .agg(
            (-F.sum("Quantity")).alias("returned_units"),
            F.count(F.lit(1)).alias("return_lines"),
            (-F.sum("TotalPrice")).cast("double").alias("refund"),
        )
    )


def total_mismatch_audit(store: DataFrame) -> DataFrame:
    """Invoices whose stated total differs from the exact sum of their item totals.

    Only rows with a total, an item list and every item total present are judged.
    """
    judged = store.filter(
        F.col("InvoiceTotal").isNotNull()
        & F.col("Items").isNotNull()
        & F.forall("Items", lambda x: x["TotalPrice"].isNotNull())
    )
    items_total = F.aggregate(
        "Items", F.lit(0).cast("decimal(28,4)"), lambda acc, x: (acc + x["TotalPrice"]).cast("decimal(28,4)")
    )
    return (
        judged.select("InvoiceNo", "InvoiceTotal", items_total.alias("items_total"))
        .filter(F.col("InvoiceTotal") != F.col("items_total"))
        .withColumn("difference", (F.col("InvoiceTotal") - F.col("items_total")).cast("decimal(28,4)"))
    )

