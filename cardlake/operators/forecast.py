"""Which customers will go on using their cards, learned from what earlier customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNALS = ["last_30", "last_90", "last_365", "idle", "known", "missed"]


def daily_activity(transactions: DataFrame) -> DataFrame:
    """``(client_id, day, n)``: transactions per customer and day; those without a customer or date are left out."""
    dated = transactions.where("client_id IS NOT NULL AND transaction_date IS NOT NULL")
    return dated.groupBy("client_id", F.col("transaction_date").alias("day")).agg(F.count("*").alias("n"))


def customers_at(activity: DataFrame, moments: list[dt.date], horizon: int) -> DataFrame:
    """One row per moment and customer known by then: ``SIGNALS`` of the time up to it, and ``active`` in the ``horizon`` days after it."""
    moment = F.explode(F.array(*[F.lit(m) for m in moments])).alias("moment")
    ago = F.date_diff("moment", "day")
    near = activity.select("*", moment).where(ago >= -horizon).withColumn("ago", ago)
    within = lambda days: F.log1p(F.sum(F.when(F.col("ago").between(0, days - 1), F.col("n")).otherwise(0)))
    past = F.when(F.col("ago") >= 0, F.col("ago"))
    seen = near.groupBy("moment", "client_id").agg(
        *[within(days).alias(f"last_{days}") for days in (30, 90, 365)],
        F.log1p(F.min(past)).alias("idle"),
        F.log1p(F.max(past)).alias("known"),
        F.bool_or(F.col("ago") < 0).alias("active"),
    )
    # How many transactions the customer would have made since the last one at last year's pace.
    missed = F.log1p(F.expm1("idle") * F.expm1("last_365") / 365)
    return seen.where("idle IS NOT NULL").withColumn("missed", missed)


def customer_activity_forecast(activity: DataFrame, as_of: dt.date | None = None, horizon: int = 90, snapshots: int = 4) -> DataFrame:
    """``(client_id, was_active, p_active)`` for every customer with a transaction on or before ``as_of``.

    ``activity`` comes from ``daily_activity``. ``p_active`` is the chance of a
    transaction in the ``horizon`` days after ``as_of``, which is that many days
    before the latest transaction unless given; ``was_active`` tells whether there was one.

    A logistic regression learns from the same customers at ``snapshots`` earlier
    moments, ``horizon`` days apart. The last of them looks ahead to ``as_of`` only, so
    nothing later has any influence. Without earlier customers every chance is 0.5.
    """
    if as_of is None:
        latest = activity.agg(F.max("day")).first()[0]
        if latest is None:
            return activity.select("client_id", F.lit(False).alias("was_active"), F.lit(0.5).alias("p_active"))
        as_of = latest - dt.timedelta(days=horizon)
    now = customers_at(activity, [as_of], horizon)
    earlier = customers_at(activity.where(F.col("day") <= F.lit(as_of)), [as_of - dt.timedelta(days=horizon * k) for k in range(1, snapshots + 1)], horizon)
    earlier = earlier.withColumn("label", F.col("active").cast("double"))
    if earlier.isEmpty():
        return now.select("client_id", F.col("active").alias("was_active"), F.lit(0.5).alias("p_active"))
    model = Pipeline(stages=[VectorAssembler(inputCols=SIGNALS, outputCol="features"), LogisticRegression(regParam=1e-4)]).fit(earlier)
    return model.transform(now).select("client_id", F.col("active").alias("was_active"), vector_to_array("probability")[1].alias("p_active"))
