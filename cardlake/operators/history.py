"""Transactions as they were known at any time, and how late knowledge changes closed months.

Records of a transaction arrive one after the other: the purchase, repeated
deliveries, corrections. ``transaction_versions`` keeps what each of them
changed, with the time from which it was known, so that any past report can be
computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY_SUM
from cardlake.operators import cleaning
from cardlake.operators.cleaning import CLEAN_CTES_SQL, TYPED_TRANSACTIONS_SQL
from cardlake.operators.dedup import keep_first, smallest_row_order
from cardlake.schemas import TRANSACTION_COLUMNS

DAY_SECONDS = 86_400


def transaction_versions(raw: DataFrame) -> DataFrame:
    """One row per transaction and state it was in: ``version`` from 1, known from ``valid_from`` until ``valid_to``.

    The rows with ``valid_from`` <= T and ``valid_to`` null or after T are the
    processed transactions of the records received up to T. Records count if they
    are valid as processed transactions are. Of those received at the same time
    the smallest by output columns counts, nulls last, and one that changes nothing
    adds no version. ``valid_to`` is null for the latest version.
    """
    values = [c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "received_at")]
    valid = cleaning.valid_transactions(cleaning.type_transactions(raw)).select(*TRANSACTION_COLUMNS)
    arrivals = keep_first(valid, ["transaction_id", "received_at"], smallest_row_order(values))
    in_order = Window.partitionBy("transaction_id").orderBy("received_at")
    state = F.struct(*values)
    changed = arrivals.withColumn("__same", F.lag(state).over(in_order).eqNullSafe(state)).where("NOT __same")
    return changed.select(
        "transaction_id",
        F.row_number().over(in_order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        *values,
    )


def month_close_restatement(versions: DataFrame, close_days: int = 2) -> DataFrame:
    """Per month of purchase, what was reported at its closing and what is known now, from ``transaction_versions``.

    A month closes ``close_days`` days after the first day of the next one, at
    00:00 UTC. ``late_transactions`` were not in the month then but are now;
    ``corrected_transactions`` were, with another amount. Purchases without a date
    are left out.

    Both states come from one pass: a version was reported if it was the known one
    when its own month closed. Counts per transaction need no shuffle beyond that of
    the versions; only sums per month are exchanged after it.
    """
    dated = versions.where("transaction_date IS NOT NULL").withColumn("txn_month", F.trunc("transaction_date", "month"))
    closing = F.timestamp_seconds((F.unix_date(F.add_months("txn_month", 1)) + close_days) * DAY_SECONDS)
    reported = (F.col("valid_from") < closing) & (F.col("valid_to").isNull() | (F.col("valid_to") >= closing))
    each = dated.groupBy("transaction_id", "txn_month").agg(
        F.max(F.when(reported, F.col("amount"))).alias("closed"), F.max(F.when(F.col("valid_to").isNull(), F.col("amount"))).alias("final")
    )
    spend = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    months = each.where("closed IS NOT NULL OR final IS NOT NULL").groupBy("txn_month").agg(
        F.count("closed").alias("closed_transactions"),
        spend("closed").alias("closed_spend"),
        F.count("final").alias("final_transactions"),
        spend("final").alias("final_spend"),
        F.count_if(F.col("final").isNotNull() & F.col("closed").isNull()).alias("late_transactions"),
        F.count_if(F.col("final") != F.col("closed")).alias("corrected_transactions"),
    )
    return months.withColumn("spend_change", (F.col("final_spend") - F.col("closed_spend")).cast(MONEY_SUM))


_STATE = ", ".join(c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "received_at"))

TRANSACTION_VERSIONS_SQL = f"""WITH valid AS (
    SELECT * FROM ({TYPED_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL AND client_id IS NOT NULL AND amount > 0),
arrivals AS (
    SELECT *, row({_STATE})::VARCHAR AS state FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id, received_at
        ORDER BY {", ".join(f"{c} NULLS LAST" for c in _STATE.split(", "))}) = 1),
changed AS (
    SELECT * FROM arrivals
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY received_at))
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, {_STATE}
FROM changed WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at)"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH {CLEAN_CTES_SQL},
valid AS (
    SELECT * FROM ({TYPED_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL AND client_id IS NOT NULL AND amount > 0),
months AS (SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS m FROM valid WHERE transaction_date IS NOT NULL),
known AS (
    SELECT m, v.* FROM months JOIN valid v ON v.received_at < m + INTERVAL 1 MONTH + INTERVAL 2 DAYS
    QUALIFY row_number() OVER (PARTITION BY m, transaction_id
        ORDER BY received_at DESC, {", ".join(f"{c} NULLS LAST" for c in _STATE.split(", "))}) = 1),
closed AS (SELECT m, transaction_id, amount FROM known WHERE date_trunc('month', transaction_date)::DATE = m),
final AS (SELECT date_trunc('month', transaction_date)::DATE AS m, transaction_id, amount FROM clean_transactions WHERE transaction_date IS NOT NULL)
SELECT m AS txn_month, count(c.amount) AS closed_transactions, CAST(coalesce(sum(c.amount), 0) AS DECIMAL(22,2)) AS closed_spend,
       count(f.amount) AS final_transactions, CAST(coalesce(sum(f.amount), 0) AS DECIMAL(22,2)) AS final_spend,
       count(*) FILTER (WHERE c.amount IS NULL) AS late_transactions,
       count(*) FILTER (WHERE c.amount != f.amount) AS corrected_transactions,
       CAST(coalesce(sum(f.amount), 0) - coalesce(sum(c.amount), 0) AS DECIMAL(22,2)) AS spend_change
FROM closed c FULL JOIN final f USING (m, transaction_id) GROUP BY m"""
