"""The layered batch run: raw -> processed -> curated Parquet, with a manifest.

Processed tables are written first and read back, so the curated tables are
built from the published files (their lineage starts at the Parquet scan,
not at the raw parse) and a lost executor during the curated stage only
recomputes from the processed files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.operators import cleaning, marts
from cardlake.operators.behavior import global_rank
from cardlake.plans import jobs
from cardlake.session import scratch_dir
from cardlake.sources.sinks import write_parquet, write_partitioned
from cardlake.plans.jobs import write_processed
from cardlake.sources.tables import RawTables, Source

PROCESSED = ("transactions", "users", "cards")
CURATED = ("customer_financial_metrics", "card_usage_risk_metrics", "merchant_geography_metrics")


def run_layers(
    spark: SparkSession,
    source_dir: Source | str,
    out_dir: str,
    as_of: dt.date | str | None = None,
    mode: str = "error",
    compat: bool = False,
) -> DataFrame:
    """Write the processed and curated layers under ``out_dir``; return the manifest.

    ``source_dir`` is a folder of raw Parquet tables, or a ``Source`` for CSV files.

    ``mode="error"`` fails if a target exists; ``"overwrite"`` replaces it,
    and a rerun then yields the same contents and manifest. The manifest has
    one row per written table (layer, table_name, row_count), counted from
    the written files.
    """
    root = out_dir.rstrip("/")
    done = write_processed(spark, replace(Source.of(source_dir), as_of=as_of or Source.of(source_dir).as_of), root, mode, compat)
    txns, users, cards = done.transactions(), done.users(), done.cards()
    curated = {
        "customer_financial_metrics": marts.customer_financial_metrics(users, txns, cards, compat),
        "card_usage_risk_metrics": marts.card_usage_risk_metrics(cards, txns),
        "merchant_geography_metrics": marts.merchant_geography_metrics(txns),
    }
    for name, df in curated.items():
        write_parquet(df, f"{root}/curated/{name}", mode)
    return manifest(spark, root)


def manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row counts of the written layers (Parquet footers make these counts cheap)."""
    parts = []
    for layer, names in (("processed", PROCESSED), ("curated", CURATED)):
        for name in names:
            parts.append(
                spark.read.parquet(f"{out_dir}/{layer}/{name}").agg(
                    F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count("*").alias("row_count")
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def layered_batch_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run both layers into a fresh folder of the shared checkpoint storage; return the manifest."""
    return run_layers(spark, source_dir, scratch_dir(spark, "layers"))


def _numbered(report: DataFrame, name: str, item: str, count: str | None, total: str, average: str, descending: bool) -> DataFrame:
    """A report's rows with their place in its order: by its leading column, then by item."""
    lead = F.col(count if count in ("total_transactions", "total_card_value") else total).cast("decimal(32,2)")
    last = F.lit("9" * 30).cast("decimal(32,2)")
    ranked = global_rank(report, F.coalesce(-lead if descending else lead, last), "first")
    among_equals = F.row_number().over(Window.partitionBy("first").orderBy(item))
    return ranked.select(
        F.lit(name).alias("report"),
        (F.col("first") + among_equals - 1).alias("position"),
        F.col(item).cast("string").alias("item"),
        (F.col(count) if count else F.lit(None)).cast("bigint").alias("item_count"),
        F.col(total).cast("decimal(32,2)").alias("total"),
        F.col(average).alias("average"),
    )


def run_reports(spark: SparkSession, source_dir: Source | str, out_dir: str, as_of: dt.date | str | None = None, mode: str = "error") -> DataFrame:
    """The whole run: both layers as in ``run_layers``, then the four business reports from the written processed layer.

    The reports are written under ``<out_dir>/reports`` and returned in one table:
    ``report``, the row's ``position`` in that report's order, its ``item`` (a city,
    card type or age), ``item_count``, ``total`` and ``average``.
    """
    root = out_dir.rstrip("/")
    run_layers(spark, source_dir, root, as_of, mode)
    done = Source(root, "processed")
    reports = {
        "city_transaction_metrics": (jobs.city_transaction_metrics, "merchant_city", "total_transactions", "total_spent", "avg_transaction_value", True),
        "card_type_credit_metrics": (jobs.card_type_credit_metrics, "card_type", "total_card_value", "total_credit_limit", "avg_credit_value", True),
        "credit_score_by_age": (jobs.credit_score_by_age, "current_age", None, "total_credit_score", "avg_credit_score", False),
        "card_type_spend_metrics": (jobs.card_type_spend_metrics, "card_type", "transaction_count", "total_transaction_amount", "avg_transaction_value", True),
    }
    numbered = []
    for name, (report, *columns) in reports.items():
        path = f"{root}/reports/{name}"
        write_parquet(report(spark, done), path, mode)
        numbered.append(_numbered(spark.read.parquet(path), name, *columns))
    return reduce(DataFrame.unionByName, numbered)


def with_month(transactions: DataFrame) -> DataFrame:
    """Processed transactions plus ``txn_month``, the first day of the transaction's month."""
    return transactions.withColumn("txn_month", F.trunc("transaction_date", "month"))


def write_transactions_by_month(transactions: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write processed transactions partitioned by month; overwrite replaces only the months present."""
    write_partitioned(with_month(transactions), path, "txn_month", mode)


def read_transactions_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the month-partitioned table; filters on ``txn_month`` prune whole directories."""
    return spark.read.parquet(path).withColumn("txn_month", F.col("txn_month").cast("date"))


def partitioned_transaction_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed transactions written by month into a fresh folder, read back."""
    path = scratch_dir(spark, "transactions-by-month")
    write_transactions_by_month(cleaning.clean_transactions(RawTables(spark, source_dir).transactions), path)
    return read_transactions_by_month(spark, path)
