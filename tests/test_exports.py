"""Importing made-up export files of every odd form, and the sample exports against pandas."""

import os

import pandas as pd
import pytest

from tillstream.plans import exports
from tillstream.schema import LINE_COLUMNS

HEADER = ",".join(LINE_COLUMNS)
FILES = {
    "a/plain.csv": f'{HEADER}\r\n001,A, x ,NA,,"",17,"nan"\r\n\r\n002,"B ""C"", D","two\r\nlines\nand ""more""",1,now,0.5,7,CAF\xc9\r\n003,short\r\n'.encode("latin-1"),
    "a/mixed.csv": b'Country,TillNote,InvoiceNo,StockCode\nPeru,"x\ny",9,"None"\nPeru,note,9,none\n\n\n"",,"",last',
    "b/header.csv": HEADER.encode(),
    "b/empty.csv": b"",
    "b/notes.txt": b"InvoiceNo\n5\n",
}


def test_records_keep_their_text_and_place(spark, scratch, capsys):
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as file:
            file.write(content)
    exports.main([f"{scratch}/in", f"{scratch}/lines"])
    assert "imported lines: 6" in capsys.readouterr().out
    rows = spark.read.parquet(f"{scratch}/lines").collect()
    found = {(os.path.basename(row.path), row.record_no): tuple(row)[2:] for row in rows}
    none = None
    assert found == {
        ("plain.csv", 1): ("001", "A", " x ", none, none, none, "17", none),
        ("plain.csv", 2): ("002", 'B "C", D', 'two\r\nlines\nand "more"', "1", "now", "0.5", "7", "CAFÉ"),
        ("plain.csv", 3): ("003", "short", none, none, none, none, none, none),
        ("mixed.csv", 1): ("9", none, none, none, none, none, none, "Peru"),
        ("mixed.csv", 2): ("9", "none", none, none, none, none, none, "Peru"),
        ("mixed.csv", 3): (none, "last", none, none, none, none, none, none),
    }
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.main([f"{scratch}/in", f"{scratch}/lines"])


def test_sample_exports_equal_pandas(spark, sf001):
    import io

    found = exports.import_line_exports(spark, sf001).toPandas().astype(object)
    found = found.where(found.notna(), None).sort_values(["path", "record_no"])
    for row in spark.read.parquet(f"{sf001}/export_files.parquet").collect():
        own = pd.read_csv(io.BytesIO(row.content), dtype=str, encoding="latin-1").reindex(columns=LINE_COLUMNS).astype(object)
        own = own.where(own.notna(), None)
        mine = found[found.path == row.path]
        assert mine.record_no.tolist() == list(range(1, len(own) + 1))
        # pandas turns quoted CRLF line breaks into nothing else, so values are equal as they are.
        assert mine[LINE_COLUMNS].values.tolist() == own.values.tolist()
