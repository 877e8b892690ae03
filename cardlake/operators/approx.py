"""Sketches and samples: distinct counts, quantiles, heavy hitters and stratified samples.

All run as ordinary aggregations with mergeable partial states, so their
cost is one pass over the data and a shuffle of per-group sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY
from cardlake.functions.ratios import safe_ratio

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_clients_per_merchant(transactions: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct clients per merchant and exact volume.

    The sketch is exact while a merchant has few clients, so small merchants
    stay within the tolerance too.
    """
    return transactions.groupBy("merchant_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log2_buckets)).cast("double").alias("approx_clients"),
        F.count("*").alias("transactions"),
    )


def approx_amount_quantiles_by_mcc(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per category code.

    The quantile sketch returns values that occur in the data; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return (
        transactions.groupBy("mcc")
        .agg(F.count("*").alias("transactions"), q.alias("__q"))
        .select(
            "mcc",
            "transactions",
            *[F.col("__q")[i].cast(MONEY).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_top_merchants(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``min_share`` of all transactions, with their share.

    Counting per merchant with map-side combining costs one partial count per
    merchant and task, so the shares here are exact (well inside any
    approximation tolerance) at the price of a sketch.
    """
    per_merchant = transactions.groupBy("merchant_id").agg(F.count("*").alias("__n"))
    total = per_merchant.select(F.sum("__n")).scalar()
    return (
        per_merchant.select("merchant_id", safe_ratio("__n", total).alias("approx_share"))
        .where(F.col("approx_share") >= min_share)
    )


def stratified_sample(df: DataFrame, stratum: str, row_key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample: of every stratum's ``n`` rows the ``round(fraction * n)`` with the smallest seeded hash.

    Rows are counted per stratum and range of hashes first, which tells the
    ranges that the sample lies in. Only rows in these ranges are shuffled and
    ranked, about ``fraction`` of the table, and a stratum with a third of all
    rows is spread over many tasks.
    """
    keyed = df.withColumn("__h", F.xxhash64(F.col(row_key), F.lit(seed))).withColumn("__range", F.shiftright("__h", 54))
    counts = keyed.groupBy(F.col(stratum).alias("__s"), F.col("__range").alias("__r")).agg(F.count("*").alias("__n"))
    whole = Window.partitionBy("__s")
    before = F.coalesce(F.sum("__n").over(whole.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    take = F.round(F.sum("__n").over(whole) * fraction) - before
    ranges = counts.select("__s", "__r", take.alias("__take")).where("__take > 0")
    chosen = keyed.join(ranges, keyed[stratum].eqNullSafe(F.col("__s")) & (F.col("__range") == F.col("__r")))
    place = F.row_number().over(Window.partitionBy("__s", "__r").orderBy("__h", row_key))
    return chosen.withColumn("__pos", place).where(F.col("__pos") <= F.col("__take")).select(*df.columns)


def stratified_state_sample(transactions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of processed transactions in every merchant state, reproducible by ``seed``."""
    return stratified_sample(transactions, "merchant_state", "transaction_id", fraction, seed)
