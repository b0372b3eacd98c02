"""From a folder of sales exports to one line table.

::

    python -m tillstream.plans.exports SOURCE_FOLDER TARGET

reads every CSV file below SOURCE_FOLDER and writes their records as the
Parquet table TARGET, which must not exist yet.
"""

from __future__ import annotations

import argparse

from tillstream.session import build_session, configure
from tillstream.sources.exports import export_lines, read_export_files
from tillstream.tables import read_table


def import_line_exports(spark, tables_dir):
    """The records of all export files as text, with quoted line breaks kept and missing-value marks read as null."""
    configure(spark)
    return export_lines(read_table(spark, tables_dir, "export_files"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Import a folder of CSV sales exports into one line table.")
    parser.add_argument("source", help="folder of CSV files, searched with its subfolders")
    parser.add_argument("target", help="folder of the new Parquet table")
    args = parser.parse_args(argv)
    spark = build_session("import-exports")
    export_lines(read_export_files(spark, args.source)).write.mode("errorifexists").parquet(args.target)
    print(f"imported lines: {spark.read.parquet(args.target).count()}")


if __name__ == "__main__":
    main()
