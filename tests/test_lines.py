"""The raw line export: reading CSV by header name in file order, cleaning, nesting."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillstream.operators import lines as ops
from tillstream.operators import reports
from tillstream.schema import LINE_COLUMNS
from tillstream.sources.lines import read_lines_csv

# Made-up export lines: scattered invoice lines, a doubled quote, a Latin-1
# accent, a return, keyless lines, a repeated line and a bad date.
EXPORT = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,6,12/1/2010 8:26,2.55,501,United Kingdom
1002,B2,"7"" FRAME, OAK",2,12/1/2010 9:05,10.00,502.0,France
1001,C3,CAFÉ SIGN,1,12/1/2010 8:27,4.70,599,Spain
C1003,A1,RED MUG,-2,12/2/2010 10:00,2.55,501,United Kingdom
1004,D4,NO CUSTOMER,5,12/2/2010 11:00,1.00,,France
,D4,NO INVOICE,5,12/2/2010 11:00,1.00,503,France
1005,E5,,3,12/3/2010 14:30,0.00,503,Germany
1006,F6,PAD,4,12/13/2010 7:00,0.001,502,France
1006,F6,PAD,4,12/13/2010 7:00,0.001,502,France
1007,G7,LAMP,1,not a date,20.00,504,
"""


def write_export(folder, text=EXPORT, name="lines.csv"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="latin-1") as f:
        f.write(text)
    return path


def test_csv_is_read_by_name_with_latin1_and_doubled_quotes(spark, scratch):
    lines = read_lines_csv(spark, write_export(scratch)).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, 11))
    assert lines[1].Description == '7" FRAME, OAK'
    assert lines[2].Description == "CAFÉ SIGN"
    assert lines[1].CustomerID == "502.0"
    assert lines[9].Country is None


def test_columns_are_picked_by_header_not_position(spark, scratch):
    reordered = "Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo\nFrance,7,1.5,1/2/2020 3:04,2,PEN,P1,9\n"
    row = read_lines_csv(spark, write_export(scratch, reordered)).first()
    assert (row.InvoiceNo, row.StockCode, row.Quantity, row.UnitPrice, row.CustomerID) == ("9", "P1", "2", "1.5", "7")


def test_line_numbers_follow_file_order_across_many_splits(spark, scratch):
    body = "".join(f"{i},S{i},ITEM {i},1,1/1/2020 0:00,1.00,{i},France\n" for i in range(1, 2001))
    path = write_export(scratch, EXPORT.splitlines()[0] + "\n" + body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines_csv(spark, path)
        assert lines.rdd.getNumPartitions() > 5
        got = [(r.line_no, r.InvoiceNo) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, str(i)) for i in range(1, 2001)]


def test_prepared_invoices_match_the_fixture(spark, scratch):
    lines = read_lines_csv(spark, write_export(scratch))
    invoices = {r.InvoiceNo: r for r in ops.prepare_invoices(lines).collect()}
    assert sorted(invoices) == ["1001", "1002", "1005", "1006", "1007", "C1003"]
    first = invoices["1001"]
    assert (first.CustomerID, first.InvoiceDate, first.Country) == (501, "12/1/2010 8:26", "United Kingdom")
    assert [i.StockCode for i in first.Items] == ["A1", "C3"]
    assert first.InvoiceTotal == Decimal("20.0000")
    assert invoices["1002"].CustomerID == 502
    assert invoices["C1003"].InvoiceTotal == Decimal("-5.1000")
    assert invoices["1005"].Items[0].Description is None
    assert invoices["1006"].InvoiceTotal == Decimal("0.0080") and len(invoices["1006"].Items) == 2
    assert invoices["1007"].InvoiceDate == "not a date" and invoices["1007"].Country is None


def test_store_rows_from_lines_give_the_fixture_reports(spark, scratch):
    lines = read_lines_csv(spark, write_export(scratch))
    rows = ops.store_rows(ops.prepare_invoices(lines)).withColumn("Items", F.lit(None).cast("array<struct<StockCode:string>>"))
    revenue = {r.Country: r.Revenue for r in reports.revenue_by_country(rows).collect()}
    assert revenue == {"France": 20.008, "Unknown": 20.0, "United Kingdom": 14.9, "Germany": 0.0}
    top = [(r.rank, r.Country) for r in ops.top_countries_from_lines(lines).collect()]
    assert top == [(1, "France"), (2, "Unknown"), (3, "United Kingdom"), (4, "Germany")]


def test_rejects_and_profile(spark, scratch):
    text = EXPORT + "1008,H8,BAD QTY,x,1/1/2011 1:00,1.00,505,France\n1009,I9,BAD PRICE,1,1/1/2011 1:00,N/A,505,France\n"
    lines = read_lines_csv(spark, write_export(scratch, text))
    rejects = {r.InvoiceNo: (r.bad_quantity, r.bad_price) for r in ops.line_rejects(lines).collect()}
    assert rejects == {"1008": (True, False), "1009": (False, True)}
    profile = ops.profile_lines(lines).first()
    assert profile.raw_rows == 12
    assert profile.kept_invoices == 8
    assert profile.column_names[0] == "line_no"


def test_repeated_lines_and_header_conflicts(spark, scratch):
    lines = read_lines_csv(spark, write_export(scratch))
    repeated = [(r.first_line_no, r.copies, r.InvoiceNo) for r in ops.repeated_lines(lines).collect()]
    assert repeated == [(8, 2, "1006")]
    conflicts = {r.InvoiceNo: r for r in ops.header_conflicts(ops.clean_lines(lines)).collect()}
    assert set(conflicts) == {"1001"}
    assert (conflicts["1001"].customer_values, conflicts["1001"].date_values, conflicts["1001"].country_values) == (2, 2, 2)


def test_lines_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ops, "LINES_PER_TASK", 10)
    text = F.when(F.col("id") % 10 > 0, F.col("id")).otherwise(F.col("id") % 20).cast("string")
    lines = spark.range(40).select(F.col("id").alias("line_no"), *[text.alias(name) for name in ops.LINE_COLUMNS])
    repeated = ops.repeated_lines(lines)
    assert repeated.rdd.getNumPartitions() == 4
    assert sorted((r.first_line_no, r.copies) for r in repeated.collect()) == [(0, 2), (10, 2)]


def test_missing_value_tokens_can_be_read_as_null(spark, scratch):
    from tillstream.sources.lines import NA_TOKENS

    text = EXPORT.splitlines()[0] + "\n2001,N/A,NA,1,1/1/2020 0:00,1.00,9,NULL\n"
    plain = read_lines_csv(spark, write_export(scratch, text)).first()
    assert (plain.StockCode, plain.Description, plain.Country) == ("N/A", "NA", "NULL")
    nulls = read_lines_csv(spark, write_export(scratch, text), na_tokens=NA_TOKENS).first()
    assert (nulls.StockCode, nulls.Description, nulls.Country) == (None, None, None)


def test_numbers_are_exact(spark):
    # Made-up lines: a quantity with a tiny fraction, and a price below the fourth decimal place.
    columns = ["line_no", *LINE_COLUMNS]
    values = {"InvoiceNo": "9", "StockCode": "A", "Description": "d", "InvoiceDate": "1/2/2023 3:04", "CustomerID": "1e1", "Country": "Chile"}
    rows = [
        tuple({**values, "line_no": n, "Quantity": q, "UnitPrice": p}[c] for c in columns)
        for n, q, p in [(1, "1.0000001", "2"), (2, "1000", "0.00005"), (3, "12.0", "1")]
    ]
    frame = spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in columns[1:]))
    assert [r.line_no for r in ops.line_rejects(frame).collect()] == [1]
    [invoice] = ops.prepare_invoices(frame).collect()
    assert float(invoice.InvoiceTotal) == 12.05 and invoice.CustomerID == 10


def test_ranking_reads_only_the_columns_it_uses(spark, sf001):
    from tillstream.plans import line_reports

    plan = line_reports.top_countries_from_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "InvoiceNo" in schema and "Description" not in schema and "StockCode" not in schema
