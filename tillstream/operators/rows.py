"""Keeping rows by a computed flag, and writing shared results once.

A plain ``filter`` on a computed column is pushed by the optimizer below the
projection that computes it, with the column's expression inlined: every
row's parsing then runs twice, once to decide and once to output. ``keep``
packs each row with its flag into a one-element array and expands it again
with an outer generator; the filter on the flag sits above the generator,
where the optimizer can neither move it down nor infer one below it, so each
computed column is evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep(df: DataFrame, flag: Column | str) -> DataFrame:
    """The rows where ``flag`` is true, each computed column evaluated once."""
    cols = df.columns
    cond = F.col(flag) if isinstance(flag, str) else flag
    packed = df.select(F.array(F.struct(*cols, F.coalesce(cond, F.lit(False)).alias("_keep"))).alias("_row"))
    return packed.select(F.inline_outer("_row")).filter(F.col("_keep")).select(*cols)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For a result that two branches of a plan would otherwise recompute (such
    as parsed messages that are both aggregated and joined back): the
    expensive work runs once, and the lineage is cut, so a lost executor
    re-reads the files instead of re-running the parse.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    from tillstream.session import new_work_dir

    path = new_work_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Adds ``name``, which counts the rows from 0 in the order they have, without gaps.

    Rows are numbered within their task and each task starts where the one
    before it ended. They are written to the session's shared folder first: a
    task that runs again could otherwise number them differently.
    """
    from tillstream.session import new_work_dir

    spark = df.sparkSession
    draft = new_work_dir(spark, "numbered")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(draft)
    placed = spark.read.parquet(draft).withColumn("_task", F.shiftright("_row", 33))
    # One row per task.
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_row").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), "_task").withColumn(name, position).drop("_row", "_task", "_start")
