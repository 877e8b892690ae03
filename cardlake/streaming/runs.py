"""Run the streaming loads to completion over what has landed (``availableNow``).

These are the batch-style entry points for scheduled runs: each call picks
up where the previous run's checkpoints stopped, so running them hourly or
daily processes only new files. ``out_dir`` holds the processed table, the
derived tables and their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.ratios import safe_ratio
from cardlake.operators import marts
from cardlake.sources.sinks import write_parquet
from cardlake.streaming import derived
from cardlake.streaming.incremental import read_processed, start_incremental_load


def _paths(out_dir: str) -> dict[str, str]:
    root = out_dir.rstrip("/")
    return {
        "processed": f"{root}/processed/transactions",
        "curated": f"{root}/curated",
        "derived": f"{root}/derived",
        "checkpoints": f"{root}/_checkpoints",
    }


def load_transactions(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed raw transactions to the processed table and return the table."""
    p = _paths(out_dir)
    query = start_incremental_load(
        spark, landing_dir, p["processed"], f"{p['checkpoints']}/incremental_load", max_files_per_trigger
    )
    query.awaitTermination()
    return read_processed(spark, p["processed"])


def _summed_up(spark: SparkSession, paths: dict[str, str], totals: derived.PartialTotals, name: str) -> DataFrame:
    """The current totals, with the loads that they did not hold yet."""
    totals.refresh(spark, paths["processed"], f"{paths['derived']}/{name}")
    return totals.current(spark, paths["processed"], f"{paths['derived']}/{name}")


def refresh_curated(spark: SparkSession, out_dir: str, users: DataFrame, cards: DataFrame) -> None:
    """Rebuild the curated tables (overwrite) from totals of each load; only new loads are read."""
    p = _paths(out_dir)
    clients, used, places = (
        _summed_up(spark, p, totals, name)
        for totals, name in ((derived.CLIENT_TOTALS, "client_totals"), (derived.CARD_TOTALS, "card_totals"), (derived.PLACE_TOTALS, "place_totals"))
    )
    write_parquet(marts.customer_metrics_from_totals(users, clients, cards), f"{p['curated']}/customer_financial_metrics", "overwrite")
    write_parquet(marts.card_metrics_from_totals(cards, used), f"{p['curated']}/card_usage_risk_metrics", "overwrite")
    places = places.withColumn("error_rate", safe_ratio("error_count", "transaction_count"))
    write_parquet(places, f"{p['curated']}/merchant_geography_metrics", "overwrite")


def incremental_transaction_load(
    spark: SparkSession, landing_dir: str, out_dir: str, users: DataFrame, cards: DataFrame
) -> DataFrame:
    """Load new transactions, refresh the curated tables, return the processed table."""
    txns = load_transactions(spark, landing_dir, out_dir)
    refresh_curated(spark, out_dir, users, cards)
    return txns


def _refreshed(spark: SparkSession, landing_dir: str, out_dir: str, totals: derived.PartialTotals, name: str) -> DataFrame:
    """Load new transactions, sum up what was loaded and return the current totals."""
    load_transactions(spark, landing_dir, out_dir)
    return _summed_up(spark, _paths(out_dir), totals, name)


def city_running_totals(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Load new transactions, then advance the per-city running totals; return the current totals."""
    return _refreshed(spark, landing_dir, out_dir, derived.CITY_TOTALS, "city_running_totals")


def card_error_alerts(spark: SparkSession, landing_dir: str, out_dir: str, threshold: int = 3) -> DataFrame:
    """Load new transactions, emit the alerts that became due (``derived/card_alerts``); return all alerts."""
    counts = _refreshed(spark, landing_dir, out_dir, derived.CARD_ERRORS, "card_error_counts")
    return derived.emit_card_alerts(spark, counts, f"{_paths(out_dir)['derived']}/card_alerts_{threshold}", threshold)


def hourly_merchant_volume(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Load new transactions, append closed hours (``derived/closed_merchant_hours``); return all hours, open ones too."""
    p = _paths(out_dir)
    volume = _refreshed(spark, landing_dir, out_dir, derived.HOURLY_VOLUME, "hourly_merchant_volume")
    derived.LATEST_ARRIVAL.refresh(spark, p["processed"], f"{p['derived']}/latest_arrival")
    arrivals = derived.LATEST_ARRIVAL.current(spark, p["processed"], f"{p['derived']}/latest_arrival")
    derived.append_closed_hours(spark, volume, arrivals, f"{p['derived']}/closed_merchant_hours")
    return volume


def upsert_customer_metrics(
    spark: SparkSession, landing_dir: str, out_dir: str, users: DataFrame, cards: DataFrame
) -> DataFrame:
    """Load new transactions, then merge their per-client totals into the customer table; return it."""
    p = _paths(out_dir)
    _refreshed(spark, landing_dir, out_dir, derived.CLIENT_TOTALS, "client_totals")
    return derived.merge_customers(spark, users, cards, f"{p['derived']}/client_totals", f"{p['derived']}/customer_financial_metrics")
