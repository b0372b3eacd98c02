"""Session settings the library relies on, and the shared work folder.

Times are read and written as UTC, and JSON objects with a repeated key keep
the last value, as most JSON readers do. ``configure`` applies both to a
session; every job calls it first.

Jobs that must cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster (HDFS, S3, ...). Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "tillstream", master: str | None = None) -> SparkSession:
    """Session for the command-line jobs; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate data, without a trailing slash.

    ``spark.checkpoint.dir`` names it; where that is unset, a folder in the
    session's warehouse, which all executors share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints").rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillstream/{name}-{uuid.uuid4().hex[:12]}"
