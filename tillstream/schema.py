"""The invoice data model, declared once.

Money is ``decimal(18,4)`` so that sums are exact and independent of the
order in which Spark adds partial results. Identifiers are text, so leading
zeros survive.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SQL = "decimal(18,4)"

ITEM = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("TotalPrice", MONEY),
    ]
)
ITEMS = T.ArrayType(ITEM)

# Header fields of an invoice document, in document order.
INVOICE_FIELDS = ["InvoiceNo", "CustomerID", "InvoiceDate", "Country", "Items", "InvoiceTotal"]
ITEM_FIELDS = ["StockCode", "Description", "Quantity", "UnitPrice", "TotalPrice"]

# An invoice document as it travels: the date is still text.
INVOICE = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Items", ITEMS),
        T.StructField("InvoiceTotal", MONEY),
    ]
)

# A row of the invoice store.
STORE = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Items", ITEMS),
        T.StructField("InvoiceTotal", MONEY),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)

# The envelope of a topic message, with the Kafka source's columns.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A directory of documents, one file per row.
DOCUMENT_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# The raw line export: every field is text as read from the file.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
