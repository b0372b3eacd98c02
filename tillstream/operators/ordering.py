"""Exact row positions without funnelling every row through one task.

A window ordered over a whole table runs in a single task. Instead, rows are
cut into key ranges at approximate quantiles, each range is numbered in its
own task, and each range is offset by the count of all earlier ranges. The
quantiles only balance the ranges; the numbering is exact either way. Keys
are compared as doubles to pick a range, which keeps ranges in key order
(the conversion never reverses two keys); rows are numbered by the exact key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(
    df: DataFrame,
    key: str,
    name: str = "position",
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """Add a 1-based position in ascending order of the non-null ``key``.

    Keys should be unique; ties get distinct positions in an arbitrary order.
    Rows are assigned to key ranges by binary search over the split points
    (Spark ML's ``Bucketizer``, in the JVM), each range is numbered by its
    own task, and the per-range counts give each range's offset.
    """
    n = df.select(key).count()
    ranges = max(2, math.ceil(n / rows_per_range))
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 20 * ranges)
    splits = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, accuracy).alias("s")).first()["s"]
    bounds = [-math.inf, *sorted(set(splits or [0.0])), math.inf]
    keyed = df.withColumn("_k", F.col(key).cast("double"))
    ranged = Bucketizer(splits=bounds, inputCol="_k", outputCol="_range").transform(keyed).drop("_k")
    # One row per range: a proven bound of len(bounds) - 1 rows.
    offsets = (
        ranged.groupBy("_range")
        .count()
        .withColumn(
            "_offset",
            F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_range", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        name,
        (F.row_number().over(Window.partitionBy("_range").orderBy(F.col(key))) + F.col("_offset")).cast("bigint"),
    )
    return numbered.drop("_range", "_offset")


def top_k(df: DataFrame, k: int | None, order: list[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; all rows when k is null or 0.

    With a k, Spark plans a top-k (TakeOrderedAndProject) and the window only
    sees k rows.
    """
    if k:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
