"""Jobs: each reads named tables from a folder and returns or writes a result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, configures the
session (UTC, last-key-wins JSON) and returns a lazy DataFrame. Command-line
entry points live next to the jobs that write files.
"""
