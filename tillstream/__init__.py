"""tillstream: retail invoice processing on Apache Spark.

Raw sales lines are cleaned and nested into invoice documents; documents and
topic messages are validated, typed and ingested into an invoice store that
keeps one row per invoice number; reports, audits and models read the store.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch and streaming input.
"""

__version__ = "0.1.0"
