"""How likely each customer is to stay away, learned from what customers did after earlier dates."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "tenure", "purchases_log", "recent_log", "spend_log", "overdue"]
#: One customer in this many is kept out of the training to measure the model.
HELD_OUT = 5

log = logging.getLogger(__name__)


def purchase_rows(store: DataFrame, as_of=None) -> DataFrame:
    """Invoices with a positive total up to ``as_of``, by default the latest; ``as_of`` is added as a column."""
    bought = store.filter(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & (F.col("InvoiceTotal") > 0))
    bought = bought.select("CustomerID", "InvoiceDate", "InvoiceTotal")
    if as_of is None:
        as_of = bought.agg(F.max("InvoiceDate")).first()[0]
    return bought.withColumn("as_of", F.lit(as_of).cast("timestamp")).filter(F.col("InvoiceDate") <= F.col("as_of"))


def customers_at(purchases: DataFrame, horizon_days: int, cuts: range) -> DataFrame:
    """Each customer as they stood ``cut`` half horizons before ``as_of``, for every cut, and whether they then stayed away.

    Only purchases up to that moment describe a customer; those of the
    following ``horizon_days`` just decide ``stayed_away``.
    """
    half = F.make_dt_interval(hours=F.lit(12 * horizon_days))
    horizon = F.make_dt_interval(days=F.lit(horizon_days))
    seen = purchases.withColumn("cut", F.explode(F.array(*[F.lit(i) for i in cuts]))).withColumn("at", F.col("as_of") - half * F.col("cut"))
    age = (F.unix_micros("at") - F.unix_micros("InvoiceDate")) / 86_400e6
    known = F.col("InvoiceDate") <= F.col("at")
    follows = ~known & (F.col("InvoiceDate") <= F.col("at") + horizon)
    customers = seen.groupBy("CustomerID", "cut").agg(
        F.count_if(known).alias("purchases"),
        F.max(F.when(known, F.col("InvoiceDate"))).alias("last_purchase"),
        F.min(F.when(known, age)).alias("recency"),
        F.max(F.when(known, age)).alias("tenure"),
        F.count_if(known & (age < horizon_days)).alias("recent"),
        F.sum(F.when(known, F.col("InvoiceTotal"))).cast("double").alias("spend"),
        (F.count_if(follows) == 0).cast("double").alias("stayed_away"),
    )
    usual_gap = (F.col("tenure") - F.col("recency")) / F.greatest(F.col("purchases") - 1, F.lit(1))
    return customers.filter(F.col("purchases") > 0).withColumns({
        "purchases_log": F.log1p("purchases"),
        "recent_log": F.log1p("recent"),
        "spend_log": F.log1p("spend"),
        "overdue": F.log1p(F.col("recency") / (usual_gap + 1)),
    })


def _quality(scored: DataFrame) -> dict:
    """Mean squared error of the probabilities, and that of always giving the customers' share."""
    error = (F.col("churn_probability") - F.col("stayed_away")) ** 2
    row = scored.agg(F.count("*").alias("examples"), F.avg(error).alias("error"), F.var_pop("stayed_away").alias("share_error")).first()
    return row.asDict()


def churn_scores(store: DataFrame, as_of=None, horizon_days: int = 90, examples_per_customer: int = 6) -> tuple[DataFrame, dict]:
    """The chance that a customer buys nothing in the ``horizon_days`` after ``as_of``, and how good such chances proved.

    Examples stand half a horizon apart and end a whole one before ``as_of``, so
    that what followed is known. The quality comes from customers who took no
    part in the training. Without any past to learn from every chance is 0.5.
    """
    purchases = purchase_rows(store, as_of)
    past = customers_at(purchases, horizon_days, range(2, 2 + examples_per_customer))
    now = customers_at(purchases, horizon_days, range(1))
    columns = ["CustomerID", "last_purchase", "purchases"]
    is_held_out = F.pmod(F.xxhash64("CustomerID"), F.lit(HELD_OUT)) == 0
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = vectors.transform(past).select("CustomerID", "features", "stayed_away").persist()
    try:
        training = examples.filter(~is_held_out)
        outcomes = training.select("stayed_away").distinct().count()
        if outcomes < 2:
            alone = training.agg(F.coalesce(F.first("stayed_away"), F.lit(0.5))).first()[0]
            return now.select(*columns, F.lit(alone).alias("churn_probability")), {"examples": 0, "error": None, "share_error": None}
        model = LogisticRegression(labelCol="stayed_away", regParam=0.001).fit(training)

        def scored(customers: DataFrame) -> DataFrame:
            return model.transform(customers).withColumn("churn_probability", vector_to_array("probability")[1])

        quality = _quality(scored(examples.filter(is_held_out)))
    finally:
        examples.unpersist()
    log.info("churn model on %(examples)d held-out examples: squared error %(error)s, of the plain share %(share_error)s", quality)
    return scored(vectors.transform(now)).select(*columns, "churn_probability"), quality
