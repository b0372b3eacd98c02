"""Topic messages: decoding, strict parsing, encoding, and deciding what is stored.

A message is *valid* when its key is non-null and its UTF-8 value is a JSON
object with a string ``InvoiceNo`` in which every other declared field is
absent, null or of its JSON type: strings for the dates, country, stock code
and description; integer tokens within 64 bits for the customer and
quantities; numbers for prices and totals; ``Items`` an array of objects.
Anything else is *corrupt*: it is logged as rejected with a reason instead of
being stored as a row of nulls.

The arrival order of messages is (partition, offset); all messages of one
invoice number share a partition because the number is the message key. The
first valid message of a number wins and later resends are duplicates, as
are numbers already in the store. "First" is found with a grouped ``min``
that combines map-side, never with a window over the whole group, so an
invoice number that is resent very often does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_types as J
from tillstream.functions.dates import INVOICE_DATE_FORMATS, iso_text, parse_iso, parse_time
from tillstream.operators.ordering import with_position
from tillstream.operators.rows import keep
from tillstream.schema import ITEM_FIELDS, ITEMS, MONEY_SQL

INVOICE_COLUMNS = ["InvoiceNo", "CustomerID", "InvoiceDate", "Country", "Items", "InvoiceTotal", "received_at"]
_ITEM_KINDS = {"StockCode": "string", "Description": "string", "Quantity": "integer", "UnitPrice": "number", "TotalPrice": "number"}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, with the partition, offset and broker time."""
    return messages.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        "timestamp",
    )


_HEADER_KINDS = {
    "InvoiceNo": "string",
    "CustomerID": "integer",
    "InvoiceTotal": "number",
    "InvoiceDate": "string",
    "Country": "string",
    "received_at": "string",
}
_FIELDS = ["InvoiceNo", "CustomerID", "InvoiceDate", "Country", "Items", "InvoiceTotal", "received_at"]


def _item_ok(x: Column) -> Column:
    f, k = x["f"], x["k"]
    checks = [J.strict_ok(k[n], kind) for n, kind in _ITEM_KINDS.items()]
    return f.isNotNull() & F.forall(F.array(*checks), lambda b: b)


def _item_problems(x: Column, i: Column) -> Column:
    f, k = x["f"], x["k"]
    where = F.concat(F.lit("Items["), i.cast("string"), F.lit("]"))
    checks = [
        F.when(~J.strict_ok(k[n], kind), F.concat(where, F.lit(f".{n} not of type {kind}")))
        for n, kind in _ITEM_KINDS.items()
    ]
    return F.when(f.isNull(), F.array(F.concat(where, F.lit(" not an object")))).otherwise(F.array(*checks))


TYPED_ITEMS = ITEMS.simpleString()


def parse_messages(messages: DataFrame, with_digest: bool = False) -> DataFrame:
    """Every message with ``corrupt``, ``reason`` and the typed invoice fields.

    Invoice fields are null on corrupt messages. Prices are rounded half away
    from zero to 4 places; dates stay text. Undeclared fields are ignored.
    The envelope columns that are present (partition, offset, timestamp, ...)
    are kept, with the raw key and value as text. Each field is fetched and
    typed once, in staged columns; reasons are only built for corrupt rows.
    With ``with_digest``, ``content_hash`` digests the invoice content other
    than the arrival time, compared as JSON values (key order and number
    spelling do not matter).
    """
    item_names = list(_ITEM_KINDS)
    df = messages.withColumn("key_text", F.col("key").cast("string")).withColumn(
        "value_text", F.col("value").cast("string")
    )
    df = df.withColumn("_v", J.parse(F.col("value_text")))
    df = df.withColumn("_h", J.object_fields(F.col("_v"), _FIELDS))
    df = df.withColumn("_hk", J.kinds(F.col("_h"), list(_HEADER_KINDS)))
    df = df.withColumn("_list", J.array_elements(F.col("_h.Items")))
    df = df.withColumn(
        "_items",
        F.transform(
            F.transform("_list", lambda e: J.object_fields(e, item_names)),
            lambda f: F.struct(f.alias("f"), J.kinds(f, item_names).alias("k")),
        ),
    )
    items_field_ok = (
        F.col("_h.Items").isNull() | F.is_variant_null(F.col("_h.Items")) | F.col("_list").isNotNull()
    )
    header_ok = F.coalesce(F.col("_hk.InvoiceNo") == "STRING", F.lit(False))
    for name, kind in _HEADER_KINDS.items():
        if name != "InvoiceNo":
            header_ok = header_ok & J.strict_ok(F.col(f"_hk.{name}"), kind)
    items_ok = F.coalesce(F.forall("_items", _item_ok), F.lit(True))
    good = (
        F.col("key").isNotNull() & F.col("_h").isNotNull() & header_ok & items_field_ok & items_ok
    )
    df = df.withColumn("corrupt", ~good)

    def header_problem(name, kind):
        if name == "InvoiceNo":
            return F.when(~F.coalesce(F.col("_hk.InvoiceNo") == "STRING", F.lit(False)), F.lit("InvoiceNo missing or not a string"))
        return F.when(~J.strict_ok(F.col(f"_hk.{name}"), kind), F.lit(f"{name} not of type {kind}"))

    problems = [header_problem(n, k) for n, k in _HEADER_KINDS.items()]
    problems.append(F.when(~items_field_ok, F.lit("Items not an array")))
    item_problems = F.coalesce(F.flatten(F.transform("_items", _item_problems)), F.array().cast("array<string>"))
    reason = (
        F.when(good, F.lit(None).cast("string"))
        .when(F.col("key").isNull(), F.lit("null key"))
        .when(F.col("value").isNull(), F.lit("null value"))
        .when(F.col("value_text") == "", F.lit("empty value"))
        .when(F.col("_v").isNull(), F.lit("not valid JSON"))
        .when(F.col("_h").isNull(), F.lit("not a JSON object"))
        .otherwise(F.array_join(F.filter(F.concat(F.array(*problems), item_problems), lambda x: x.isNotNull()), "; "))
    )
    df = df.withColumn("reason", reason)
    ok = ~F.col("corrupt")
    typed = [
        F.when(ok, J.as_string(F.col("_h.InvoiceNo"))).alias("InvoiceNo"),
        F.when(ok, J.as_long(F.col("_h.CustomerID"))).alias("CustomerID"),
        F.when(ok, J.as_string(F.col("_h.InvoiceDate"))).alias("InvoiceDate"),
        F.when(ok, J.as_string(F.col("_h.Country"))).alias("Country"),
        # Field types are verified by now, so one cast in the JVM types the
        # whole list; prices round half away from zero to 4 places.
        F.when(ok, F.try_variant_get(F.col("_h.Items"), "$", TYPED_ITEMS)).alias("Items"),
        F.when(ok, J.as_money(F.col("_h.InvoiceTotal"))).alias("InvoiceTotal"),
        F.when(ok, J.as_string(F.col("_h.received_at"))).alias("received_at"),
    ]
    envelope = [c for c in messages.columns if c not in ("key", "value")]
    extra = []
    if with_digest:
        # JSON null and an absent field digest alike (both left out); amounts
        # are compared as doubles, so 10.50, 10.5 and 1.05e1 agree.
        def value(v: Column) -> Column:
            return F.when(~F.is_variant_null(v), v)

        def amount(v: Column) -> Column:
            return F.try_variant_get(v, "$", "double")

        def item_value(x: Column, name: str) -> Column:
            return (amount if name in ("UnitPrice", "TotalPrice") else value)(x["f"][name]).alias(name)

        items = F.transform("_items", lambda x: F.struct(*[item_value(x, n) for n in item_names]))
        content = F.struct(
            *[value(F.col(f"_h.{n}")).alias(n) for n in ("CustomerID", "InvoiceDate", "Country")],
            items.alias("Items"),
            amount(F.col("_h.InvoiceTotal")).alias("InvoiceTotal"),
        )
        extra.append(F.when(ok, F.sha2(F.to_json(content), 256)).alias("content_hash"))
    return df.select(*envelope, "key_text", "value_text", "corrupt", "reason", *typed, *extra)


def valid_messages(parsed: DataFrame) -> DataFrame:
    return keep(parsed, ~F.col("corrupt"))


def typed_for_store(parsed: DataFrame) -> DataFrame:
    """Invoice columns with the invoice date and arrival time parsed as UTC timestamps."""
    return parsed.withColumn("InvoiceDate", parse_time(F.col("InvoiceDate"), INVOICE_DATE_FORMATS)).withColumn(
        "received_at", parse_iso(F.col("received_at"))
    )


# Offsets stay below 2**44 per partition, so (partition, offset) packs into one bigint.
ARRIVAL_SHIFT = 1 << 44


def arrival(partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    """One bigint ordering messages by (partition, offset)."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return p.cast("bigint") * F.lit(ARRIVAL_SHIFT) + o


def first_keys(valid: DataFrame) -> DataFrame:
    """Per invoice number: the arrival key of its first valid message, and the message count.

    Only fixed-width values are aggregated, so Spark combines them in a hash
    aggregate before the shuffle.
    """
    return valid.groupBy("InvoiceNo").agg(
        F.min(arrival()).alias("_first"), F.count(F.lit(1)).alias("messages")
    )


def first_arrivals(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per invoice number: its first valid message, and how many it had.

    ``keep`` lists the columns carried from the first message (all by default).
    """
    cols = keep or [c for c in valid.columns if c != "InvoiceNo"]
    order = F.struct("partition", "offset")
    return valid.groupBy("InvoiceNo").agg(
        F.min_by(F.struct(*cols), order).alias("_first"), F.count(F.lit(1)).alias("messages")
    ).select("InvoiceNo", "_first.*", "messages")


def new_arrivals(valid: DataFrame, store_keys: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """First arrivals whose invoice number is not already stored."""
    firsts = first_arrivals(valid, keep)
    keys = store_keys.select("InvoiceNo").filter(F.col("InvoiceNo").isNotNull())
    return firsts.join(keys, "InvoiceNo", "left_anti")


def message_status(parsed: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Each message as 'stored', 'duplicate' or 'rejected': the ingest log.

    The stored messages are found per invoice number and joined back on
    (partition, offset), which is unique, so the join carries no skew.
    """
    keys = store_keys.select("InvoiceNo").filter(F.col("InvoiceNo").isNotNull())
    stored = (
        first_keys(valid_messages(parsed))
        .join(keys, "InvoiceNo", "left_anti")
        .select(F.col("_first").alias("_arrival"), F.lit(True).alias("_stored"))
    )
    logged = parsed.withColumn("_arrival", arrival()).join(stored, "_arrival", "left").drop("_arrival")
    status = (
        F.when(F.col("corrupt"), F.lit("rejected"))
        .when(F.col("_stored"), F.lit("stored"))
        .otherwise(F.lit("duplicate"))
    )
    return logged.withColumn("status", status).drop("_stored")


def unique_invoices(parsed: DataFrame) -> DataFrame:
    """One row per invoice number: its first message, and how often it was resent."""
    firsts = valid_messages(parsed).groupBy("InvoiceNo").agg(
        F.min(arrival()).alias("_first"),
        F.min_by("InvoiceTotal", arrival()).alias("InvoiceTotal"),
        F.count(F.lit(1)).alias("messages"),
    )
    return firsts.select(
        "InvoiceNo",
        F.floor(F.col("_first") / F.lit(ARRIVAL_SHIFT)).cast("int").alias("partition"),
        F.pmod(F.col("_first"), F.lit(ARRIVAL_SHIFT)).alias("offset"),
        F.col("InvoiceTotal").cast("double").alias("InvoiceTotal"),
        (F.col("messages") - 1).alias("resends"),
    )


def resend_conflicts(parsed: DataFrame) -> DataFrame:
    """Invoice numbers sent more than once with differing content (arrival time ignored).

    Content is compared as JSON values through a digest of the canonical
    variant form, so key order and number spelling do not matter.
    """
    if "content_hash" not in parsed.columns:
        raise ValueError("parse the messages with with_digest=True to audit resends")
    grouped = valid_messages(parsed).groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("content_hash").alias("contents"),
        F.min_by("InvoiceTotal", arrival()).cast("double").alias("first_total"),
        F.max_by("InvoiceTotal", arrival()).cast("double").alias("last_total"),
    )
    return grouped.filter(F.col("contents") > 1)


def parse_timestamps(messages: DataFrame) -> DataFrame:
    """Date texts of JSON-object messages and their UTC timestamps; unparsable dates give null."""
    df = messages.withColumn("_h", J.object_fields(J.parse(F.col("value").cast("string")), ["InvoiceDate", "received_at"]))
    df = df.filter(F.col("_h").isNotNull())

    def text(name: str) -> Column:
        v = F.col(f"_h.{name}")
        return F.when(J.kind(v) == "STRING", J.as_string(v))

    df = df.select("partition", "offset", text("InvoiceDate").alias("InvoiceDate_text"), text("received_at").alias("received_at_text"))
    return df.select(
        "partition",
        "offset",
        "InvoiceDate_text",
        parse_time(F.col("InvoiceDate_text")).alias("InvoiceDate"),
        "received_at_text",
        parse_time(F.col("received_at_text")).alias("received_at"),
    )


def late_invoices(parsed: DataFrame, days: float = 30) -> DataFrame:
    """First arrivals that came more than ``days`` after their invoice date, with the lag in days."""
    firsts = typed_for_store(first_arrivals(valid_messages(parsed), keep=["partition", "offset", "InvoiceDate", "received_at"]))
    lag_micros = F.unix_micros("received_at") - F.unix_micros("InvoiceDate")
    return firsts.filter(lag_micros > F.lit(int(days * 86_400_000_000))).select(
        "InvoiceNo", "InvoiceDate", "received_at", (lag_micros / F.lit(86_400_000_000.0)).alias("lag_days")
    )


def ingest_counters(parsed: DataFrame) -> DataFrame:
    """Accepted messages (resends counted again), their revenue to the cent, and rejects."""
    ok = ~F.col("corrupt")
    return parsed.agg(
        F.count_if(ok).alias("total_invoices_sent"),
        F.bround(F.coalesce(F.sum(F.when(ok, F.coalesce("InvoiceTotal", F.lit(0).cast(MONEY_SQL)))), F.lit(0)), 2)
        .cast("double")
        .alias("total_revenue"),
        F.count_if(~ok).alias("errors"),
    )


def encode_messages(store: DataFrame) -> DataFrame:
    """Stored invoices as topic messages: UTF-8 number as key, UTF-8 JSON invoice as value.

    Nulls are written as JSON null, timestamps as ISO-8601 UTC text with
    microseconds, decimals as exact JSON numbers. An empty number gives a null key.
    """
    doc = F.struct(
        "InvoiceNo",
        "CustomerID",
        iso_text(F.col("InvoiceDate")).alias("InvoiceDate"),
        "Country",
        F.transform("Items", lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS])).alias("Items"),
        "InvoiceTotal",
        iso_text(F.col("received_at")).alias("received_at"),
    )
    return store.select(
        "ingest_seq",
        F.nullif(F.col("InvoiceNo"), F.lit("")).cast("binary").alias("key"),
        F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def merge_new(store: DataFrame, parsed: DataFrame, batch_id: int | None = None) -> DataFrame:
    """New first arrivals, typed as store rows, with arrival keys above every stored row.

    New rows are numbered in (partition, offset) order with exact range
    numbering, so no single task sees all of them.
    """
    new = typed_for_store(new_arrivals(valid_messages(parsed), store, keep=["partition", "offset", *INVOICE_COLUMNS[1:]]))
    new = new.withColumn("_arrival", F.col("partition").cast("bigint") * F.lit(1 << 44) + F.col("offset"))
    new = with_position(new, "_arrival", "_pos")
    top = store.agg(F.coalesce(F.max("ingest_seq"), F.lit(0))).scalar()
    top_batch = store.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).scalar()
    batch = F.lit(batch_id) if batch_id is not None else top_batch + 1
    return new.select(
        (top + F.col("_pos")).cast("bigint").alias("ingest_seq"),
        batch.cast("bigint").alias("batch_id"),
        *INVOICE_COLUMNS,
        F.lit(None).cast("timestamp").alias("inserted_at"),
    )


def arrival_delay_profile(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long invoices take to arrive, per calendar month of arrival.

    Each invoice number counts once, at its first valid message. The delay
    is the arrival time minus the invoice date, in days; rows where either
    time does not parse are left out. Quantiles are approximate (rank error
    about 1/``accuracy``) and are delays that occur.
    """
    firsts = typed_for_store(first_arrivals(valid_messages(parsed), keep=["partition", "offset", "InvoiceDate", "received_at"]))
    delay = (F.unix_micros("received_at") - F.unix_micros("InvoiceDate")) / F.lit(86_400_000_000.0)
    dated = firsts.filter(F.col("InvoiceDate").isNotNull() & F.col("received_at").isNotNull()).select(
        F.trunc(F.to_date("received_at"), "month").alias("month"), delay.alias("delay_days")
    )
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices"),
        q.alias("_q"),
        F.max("delay_days").alias("max_days"),
        F.count_if(F.col("delay_days") > 30).alias("over_30_days"),
    ).select(
        "month",
        "invoices",
        F.col("_q")[0].alias("p50_days"),
        F.col("_q")[1].alias("p90_days"),
        F.col("_q")[2].alias("p99_days"),
        "max_days",
        "over_30_days",
    )
