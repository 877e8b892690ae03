"""Tables kept current from the incremental load, by partial totals.

Every load of transactions is summed up once, per key, in a ``load=<name>``
directory beside the table; the current table is the sum of these partials.
``refresh`` sums up the loads that have none yet. Partials are named after the
load, not after files or a batch count, so retries, restarts and replays
neither lose a transaction nor count one twice, and no watermark decides what
is late.

* running totals per city,
* authorization errors per card and day, which become alerts at a threshold,
* volume per merchant and hour,
* totals per client, merged into the curated customer table,
* totals per card and per merchant place and category, for the other curated tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardlake.functions.money import MONEY_SUM
from cardlake.operators import marts
from cardlake.sources.sinks import write_parquet, write_partitioned
from cardlake.streaming.incremental import LOAD_COLUMN, read_loads

LATE_TOLERANCE_HOURS = 48
HOUR_SECONDS = 3600


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_names(spark: SparkSession, table_dir: str) -> set[str]:
    """Names of the loads in a table, from its file names alone."""
    table = read_if_written(spark, table_dir)
    folders = (folder for file in (table.inputFiles() if table is not None else []) for folder in file.split("/"))
    return {unquote(folder.removeprefix(f"{LOAD_COLUMN}=")) for folder in folders if folder.startswith(f"{LOAD_COLUMN}=")}


def _named(totals: dict[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in totals.items()]


@dataclass(frozen=True)
class PartialTotals:
    """Totals per ``keys`` of every load.

    ``rows`` chooses what counts. ``first`` has the SQL that sums up a load's
    rows, by column, and ``merged`` the SQL that sums up these totals.
    """

    keys: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]
    first: dict[str, str]
    merged: dict[str, str]

    def refresh(self, spark: SparkSession, processed_dir: str, table_dir: str) -> None:
        """Sum up the loads that ``table_dir`` does not hold yet; only their folders are read."""
        new = load_names(spark, processed_dir) - load_names(spark, table_dir)
        if not new:
            return
        loads = read_loads(spark, processed_dir).where(F.col(LOAD_COLUMN).isin(*new))
        partials = self.rows(loads).groupBy(LOAD_COLUMN, *self.keys).agg(*_named(self.first))
        writer = partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(LOAD_COLUMN).parquet(table_dir)
        for load in new - load_names(spark, table_dir):  # nothing in it counts: remember that it was looked at
            partials.where("false").drop(LOAD_COLUMN).write.mode("overwrite").parquet(f"{table_dir}/{LOAD_COLUMN}={load}")

    def current(self, spark: SparkSession, processed_dir: str, table_dir: str) -> DataFrame:
        """Totals over all loads summed up so far (no rows before the first)."""
        partials = read_if_written(spark, table_dir)
        if partials is None:
            partials = self.rows(read_loads(spark, processed_dir).limit(0)).groupBy(*self.keys).agg(*_named(self.first))
        return partials.groupBy(*self.keys).agg(*_named(self.merged))


# --------------------------------------------------------------------------- city totals

CITY_TOTALS = PartialTotals(
    keys=("merchant_city",),
    rows=lambda loads: loads.where(F.col("merchant_city").isNotNull()),
    first={"total_transactions": "count(*)", "total_spent": f"CAST(sum(amount) AS {MONEY_SUM.simpleString()})"},
    merged={"total_transactions": "sum(total_transactions)", "total_spent": f"CAST(sum(total_spent) AS {MONEY_SUM.simpleString()})"},
)

# --------------------------------------------------------------------------- error alerts

CARD_ERRORS = PartialTotals(
    keys=("card_id", "alert_date"),
    rows=lambda loads: loads.where("has_error AND card_id IS NOT NULL AND transaction_date IS NOT NULL").withColumnRenamed(
        "transaction_date", "alert_date"
    ),
    first={"error_transactions": "count(*)", "first_error_id": "min(transaction_id)"},
    merged={"error_transactions": "sum(error_transactions)", "first_error_id": "min(first_error_id)"},
)


def emit_card_alerts(spark: SparkSession, counts: DataFrame, alerts_dir: str, threshold: int = 3) -> DataFrame:
    """Append the alerts that became due and return all that are due.

    An alert is a (card, day) with at least ``threshold`` error transactions.
    It is appended once, as it was then, when it first becomes due; the
    returned rows hold the counts of today.
    """
    due = counts.where(F.col("error_transactions") >= threshold)
    emitted = read_if_written(spark, alerts_dir)
    new = due if emitted is None else due.join(emitted.select("card_id", "alert_date"), ["card_id", "alert_date"], "left_anti")
    write_parquet(new, alerts_dir, "append")
    return due


# --------------------------------------------------------------------------- hourly merchant volume


def on_time(loads: DataFrame, late_hours: int = LATE_TOLERANCE_HOURS) -> DataFrame:
    """Rows with their UTC hour of purchase that were received at most ``late_hours`` after the hour's end."""
    start = F.timestamp_seconds(F.floor(F.col("event_time").cast("long") / HOUR_SECONDS) * HOUR_SECONDS)
    hours = loads.where("event_time IS NOT NULL").withColumns({"window_start": start, "window_end": start + F.expr("INTERVAL 1 HOUR")})
    return hours.where(F.col("received_at") <= F.col("window_end") + F.expr(f"INTERVAL {late_hours} HOURS"))


HOURLY_VOLUME = PartialTotals(
    keys=("merchant_id", "window_start", "window_end"),
    rows=on_time,
    first={"transactions": "count(*)", "spend": f"CAST(sum(amount) AS {MONEY_SUM.simpleString()})"},
    merged={"transactions": "sum(transactions)", "spend": f"CAST(sum(spend) AS {MONEY_SUM.simpleString()})"},
)


#: When the latest record of each load was received.
LATEST_ARRIVAL = PartialTotals(keys=(), rows=lambda loads: loads, first={"latest": "max(received_at)"}, merged={"latest": "max(latest)"})


def append_closed_hours(spark: SparkSession, volume: DataFrame, arrivals: DataFrame, closed_dir: str, late_hours: int = LATE_TOLERANCE_HOURS) -> None:
    """Append the hours that can no longer change: records received after the ``latest`` of ``arrivals`` come too late for them."""
    latest = arrivals.first()["latest"]
    if latest is None:
        return
    closed = volume.where(F.col("window_end") + F.expr(f"INTERVAL {late_hours} HOURS") < F.lit(latest))
    known = read_if_written(spark, closed_dir)
    if known is not None:
        same = [closed[k].eqNullSafe(known[k]) for k in ("merchant_id", "window_start")]
        closed = closed.join(known, same[0] & same[1], "left_anti")
    write_parquet(closed, closed_dir, "append")


# --------------------------------------------------------------------------- customer upsert

CLIENT_TOTALS = PartialTotals(
    keys=("client_id",),
    rows=lambda loads: loads,
    first={
        "total_transactions": "count(transaction_id)",
        "total_spent": "sum(amount)",
        "first_transaction_date": "min(transaction_date)",
        "last_transaction_date": "max(transaction_date)",
    },
    merged={
        "total_transactions": "sum(total_transactions)",
        "total_spent": f"CAST(sum(total_spent) AS {MONEY_SUM.simpleString()})",
        "first_transaction_date": "min(first_transaction_date)",
        "last_transaction_date": "max(last_transaction_date)",
    },
)

# --------------------------------------------------------------------------- curated cards and merchant places

CARD_TOTALS = PartialTotals(
    keys=("card_id",),
    rows=lambda loads: loads.where("card_id IS NOT NULL"),
    first={
        "transaction_count": "count(transaction_id)",
        "total_spend": "sum(amount)",
        "chip_transactions": "count_if(use_chip = 'Yes')",
        "error_transactions": "count_if(has_error)",
    },
    merged={
        "transaction_count": "sum(transaction_count)",
        "total_spend": f"CAST(sum(total_spend) AS {MONEY_SUM.simpleString()})",
        "chip_transactions": "sum(chip_transactions)",
        "error_transactions": "sum(error_transactions)",
    },
)

PLACE_TOTALS = PartialTotals(
    keys=("merchant_city", "merchant_state", "mcc"),
    rows=lambda loads: loads,
    first={"transaction_count": "count(*)", "total_spend": "sum(amount)", "error_count": "count_if(has_error)"},
    merged={
        "transaction_count": "sum(transaction_count)",
        "total_spend": f"CAST(sum(total_spend) AS {MONEY_SUM.simpleString()})",
        "error_count": "sum(error_count)",
    },
)

# --------------------------------------------------------------------------- customer merge

CUSTOMER_PARTS = 256


def merge_customers(spark: SparkSession, users: DataFrame, cards: DataFrame, totals_dir: str, table_dir: str, parts: int = CUSTOMER_PARTS) -> DataFrame:
    """Merge the clients of loads that ``table_dir`` does not know yet into the curated customer table, and return it.

    The table is laid out in ``parts`` by a hash of the client. Only parts with a
    client of a new load are computed and replaced; the others are not touched.
    A load is marked as merged after that, so a run that breaks off is made up for
    by the next. ``users`` and ``cards`` are taken as they were at the first run.
    """
    merged_dir = f"{table_dir.rstrip('/')}_merged"
    new = load_names(spark, totals_dir) - load_names(spark, merged_dir)
    part = F.pmod(F.xxhash64("client_id"), F.lit(parts)).cast("int")
    partials = read_if_written(spark, totals_dir)
    if partials is None:
        partials = spark.createDataFrame([], f"client_id long, total_transactions long, total_spent {MONEY_SUM.simpleString()}, first_transaction_date date, last_transaction_date date")
    stored = read_if_written(spark, table_dir)
    if new or stored is None:
        inside = F.lit(True)
        if stored is not None:
            changed = partials.where(F.col(LOAD_COLUMN).isin(*new)).select(part.alias("part")).distinct().collect()
            inside = part.isin(*[row["part"] for row in changed])
        totals = partials.where(inside).groupBy("client_id").agg(*_named(CLIENT_TOTALS.merged))
        customers = marts.customer_metrics_from_totals(users.where(inside), totals, cards.where(inside))
        write_partitioned(customers.withColumn("part", part), table_dir, "part", "overwrite")
        for load in new:
            spark.range(1).write.mode("overwrite").parquet(f"{merged_dir}/{LOAD_COLUMN}={load}")
    return spark.read.parquet(table_dir).drop("part")
