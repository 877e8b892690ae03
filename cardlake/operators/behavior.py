"""Spending behaviour over time: running totals, gaps, rolling windows, bursts, outliers, cohorts, RFM.

Per-card and per-client orderings go through ``sequences`` so that a heavy
card or client never lands in one task; rolling windows run over one row
per (client, day); global rankings use ``global_rank``, which never puts all
rows in one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.dates import event_time_utc, utc_date
from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import safe_ratio
from cardlake.operators.cleaning import CLEAN_CTES_SQL
from cardlake.operators.sequences import previous_in_sequence, running_totals
from cardlake.session import checkpoint_root

SESSION_GAP_SECONDS = 30 * 60
DAY_SECONDS = 24 * 60 * 60


def card_running_spend(transactions: DataFrame) -> DataFrame:
    """Per transaction: the card's cumulative count and spend in (date, id) order."""
    base = transactions.where(F.col("card_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "card_id", "transaction_date", "amount"
    )
    out = running_totals(
        base,
        "card_id",
        "transaction_date",
        ["transaction_date", "transaction_id"],
        {"running_count": F.lit(1).cast("bigint"), "running_spend": F.col("amount").cast(MONEY_SUM)},
    )
    return out.select(
        "transaction_id",
        "card_id",
        "transaction_date",
        "amount",
        F.col("running_count").cast("bigint").alias("running_count"),
        F.col("running_spend").cast(MONEY_SUM).alias("running_spend"),
    )


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Per transaction: the card's previous transaction and the days since it."""
    base = transactions.where(F.col("card_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "card_id", "transaction_date"
    )
    prev = previous_in_sequence(
        base, "card_id", "transaction_date", ["transaction_date", "transaction_id"], ["transaction_id", "transaction_date"]
    )
    return prev.select(
        "transaction_id",
        "card_id",
        "transaction_date",
        F.col("previous_transaction_id"),
        F.datediff("transaction_date", "previous_transaction_date").alias("days_since_previous"),
    )


def rolling_30day_client_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per (client, day with transactions): that day's spend, and count and spend over the last ``days`` days."""
    daily = (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("client_id", "transaction_date")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("day_spend"))
        .withColumn("__day", F.unix_date("transaction_date"))
    )
    trailing = Window.partitionBy("client_id").orderBy("__day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "client_id",
        "transaction_date",
        F.col("day_spend").cast(MONEY_SUM).alias("day_spend"),
        F.sum("n").over(trailing).cast("bigint").alias("transactions_30d"),
        F.sum("day_spend").over(trailing).cast(MONEY_SUM).alias("spend_30d"),
    )


def _hour_start(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(ts.cast("long") / 3600) * 3600)


def timed_transactions(transactions_with_date: DataFrame) -> DataFrame:
    """Processed transactions with a card and a readable UTC purchase time (``event_time``).

    Input carries the surviving record's raw ``date`` text as ``raw_date``.
    """
    return transactions_with_date.withColumn("event_time", event_time_utc("raw_date")).where(
        F.col("card_id").isNotNull() & F.col("event_time").isNotNull()
    )


def card_velocity_alerts(transactions_with_date: DataFrame, threshold: int = 3) -> DataFrame:
    """(card, UTC clock hour) pairs with at least ``threshold`` transactions."""
    timed = timed_transactions(transactions_with_date)
    return (
        timed.groupBy("card_id", _hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").cast(MONEY_SUM).alias("spend"),
            F.count_distinct("client_id").alias("clients"),
        )
        .where(F.col("transactions") >= threshold)
    )


def card_usage_sessions(transactions_with_date: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of a card's use: a new session starts more than ``gap_seconds`` after the previous transaction.

    A card's transactions are joined day by day first, so that a busy card is spread
    over many tasks. Only sessions close to midnight can go on in another day, so
    only these are brought together by card.
    """
    timed = timed_transactions(transactions_with_date).select(
        "card_id",
        utc_date("event_time").alias("__day"),
        F.col("event_time").alias("session_start"),
        F.lit(1).cast("bigint").alias("transactions"),
        F.col("amount").alias("spend"),
    )
    by_day = _joined_sessions(timed, ["card_id", "__day"], gap_seconds, end="session_start").drop("__day")
    begins, ends = (F.pmod(F.unix_seconds(c), F.lit(DAY_SECONDS)) for c in ("session_start", "session_end"))
    near_midnight = (begins <= gap_seconds) | (ends >= DAY_SECONDS - gap_seconds)
    across_days = _joined_sessions(by_day.where(near_midnight), ["card_id"], gap_seconds)
    # With a key column of its own, this part has the same plan below as the other, so Spark shuffles the transactions once for both.
    within_days = by_day.where(~near_midnight).withColumn("card_id", F.col("card_id"))
    return within_days.unionByName(across_days)


def _joined_sessions(sessions: DataFrame, keys: list[str], gap_seconds: int, end: str = "session_end") -> DataFrame:
    """Join sessions of the same ``keys`` that begin at most ``gap_seconds`` after the end of the one before.

    ``end`` names the column with their end; a single transaction ends as it starts.
    Those that begin at the same time are never apart, so their order does not matter.
    """
    with_prev = previous_in_sequence(sessions, keys, None, ["session_start"], [end])
    before = F.col(f"previous_{end}")
    gap = F.col("session_start").cast("long") - before.cast("long")
    starts = with_prev.withColumn("__start", F.when(before.isNull() | (gap > gap_seconds), 1).otherwise(0))
    numbered = running_totals(starts, keys, None, ["session_start"], {"__session": F.col("__start")})
    return numbered.groupBy(*keys, "__session").agg(
        F.min("session_start").alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum("transactions").alias("transactions"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
    ).drop("__session")


def impossible_travel_alerts(transactions_with_date: DataFrame, max_hours: float = 2) -> DataFrame:
    """In-person uses of a card in another state or country than its last one, at most ``max_hours`` after it.

    Uses are in order of time, then id; only the directly preceding one counts.
    """
    timed = timed_transactions(transactions_with_date).where(F.col("merchant_state") != "ONLINE")
    timed = timed.select("transaction_id", "card_id", "merchant_state", "event_time", utc_date("event_time").alias("__day"))
    previous = previous_in_sequence(timed, "card_id", "__day", ["event_time", "transaction_id"], ["transaction_id", "merchant_state", "event_time"])
    seconds = F.unix_seconds("event_time") - F.unix_seconds("previous_event_time")
    moved = F.col("merchant_state") != F.col("previous_merchant_state")
    return previous.withColumn("seconds_between", seconds).where(moved & (seconds <= max_hours * 3600)).select(
        "transaction_id", "card_id", "merchant_state", "previous_transaction_id", F.col("previous_merchant_state").alias("previous_state"), "seconds_between"
    )


def client_amount_outliers(transactions: DataFrame, z_limit: float = 3.0, min_history: int = 10) -> DataFrame:
    """Transactions more than ``z_limit`` sample standard deviations from the client's mean amount."""
    stats = (
        transactions.groupBy("client_id")
        .agg(
            F.count("*").alias("__n"),
            F.avg(F.col("amount").cast("double")).alias("client_mean"),
            F.stddev_samp(F.col("amount").cast("double")).alias("client_stddev"),
        )
        .where((F.col("__n") >= min_history) & (F.col("client_stddev") > 0))
        .drop("__n")
    )
    checkpoint_root(transactions.sparkSession)
    stats = stats.checkpoint()  # a join with stored rows lets Spark split a heavy client over several tasks
    z = (F.col("amount").cast("double") - F.col("client_mean")) / F.col("client_stddev")
    return (
        transactions.select("transaction_id", "client_id", "amount")
        .join(stats, "client_id")
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > z_limit)
        .select("transaction_id", "client_id", "amount", "client_mean", "client_stddev", "z_score")
    )


def first_month_cohorts(transactions: DataFrame) -> DataFrame:
    """Retention: per first-transaction month and months since, active clients of that cohort."""
    active = (
        transactions.where(F.col("transaction_date").isNotNull())
        .select("client_id", F.trunc("transaction_date", "month").alias("month"))
        .distinct()
    )
    cohort = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    pairs = active.join(cohort, "client_id").select("cohort_month", months.cast("int").alias("months_since"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        pairs.groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_clients"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_clients",
            safe_ratio("active_clients", "cohort_size").alias("retention"),
        )
    )


def global_rank(df: DataFrame, value: Column, name: str, buckets: int = 256) -> DataFrame:
    """Add ``name``: 1 + the number of rows with a strictly smaller ``value`` (ties share the lowest rank).

    Equivalent to ``rank()`` over a window with no partition, which would put
    every row in one task. Instead distinct values are counted, cut into
    value ranges at approximate quantiles, ranked inside each range, and
    offset by the sizes of the lower ranges (one row per range). ``value``
    must be numeric and non-NULL.
    """
    counts = df.groupBy(value.alias("__v")).agg(F.count("*").alias("__c"))
    cut_points = [i / buckets for i in range(1, buckets)]
    splits = counts.select(F.percentile_approx(F.col("__v").cast("double"), cut_points, 10000)).first()[0] or []
    splits = sorted(set(splits))
    if splits:
        split_array = F.array(*[F.lit(float(s)) for s in splits])
        bucket = F.size(F.filter(split_array, lambda s: s < F.col("__v").cast("double")))
    else:
        bucket = F.lit(0)
    counted = counts.withColumn("__b", bucket)
    per_bucket = counted.groupBy("__b").agg(F.sum("__c").alias("__bn"))
    lower = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("__b", F.coalesce(F.sum("__bn").over(lower), F.lit(0)).alias("__off"))
    before = Window.partitionBy("__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counted.select("__v", "__b", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__before")).join(
        offsets, "__b"
    )
    ranks = ranked.select("__v", (F.col("__off") + F.col("__before") + 1).cast("bigint").alias(name))
    return df.withColumn("__v", value).join(ranks, "__v").drop("__v")


def customer_rfm_segments(transactions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per client (5 best) and the joined segment code."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    per_client = (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("client_id")
        .agg(
            F.max("transaction_date").alias("__last"),
            F.count("*").alias("frequency"),
            F.sum("amount").cast(MONEY_SUM).alias("monetary"),
        )
        .withColumn("recency_days", F.datediff(ref, F.col("__last")))
        .drop("__last")
    )
    checkpoint_root(transactions.sparkSession)
    per_client = per_client.checkpoint()  # ranked three times; the transactions are read once
    n = per_client.select(F.count("*")).scalar()
    ranked = global_rank(per_client, -F.col("recency_days"), "__r")
    ranked = global_rank(ranked, F.col("frequency"), "__f")
    ranked = global_rank(ranked, F.col("monetary"), "__m")

    def score(r: str) -> Column:
        return (F.floor(F.lit(5) * (F.col(r) - 1) / n) + 1).cast("int")

    return ranked.select(
        "client_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("__r").alias("r_score"),
        score("__f").alias("f_score"),
        score("__m").alias("m_score"),
    ).withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


def card_spend_rank_within_client(transactions: DataFrame) -> DataFrame:
    """Each client's cards ranked by spend (ties share a rank) with each card's share of the client's spend."""
    per_card = (
        transactions.where(F.col("card_id").isNotNull())
        .groupBy("client_id", "card_id")
        .agg(F.count("*").alias("transactions"), F.sum("amount").cast(MONEY_SUM).alias("spend"))
    )
    client = Window.partitionBy("client_id")
    return per_card.select(
        "client_id",
        "card_id",
        "transactions",
        "spend",
        F.rank().over(client.orderBy(F.col("spend").desc())).cast("int").alias("spend_rank"),
        safe_ratio("spend", F.sum("spend").over(client)).alias("spend_share"),
    )


# --------------------------------------------------------------------------- DuckDB statements used as test oracles


CARD_RUNNING_SPEND_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT transaction_id, card_id, transaction_date, amount,
       count(*) OVER w AS running_count, CAST(sum(amount) OVER w AS DECIMAL(22,2)) AS running_spend
FROM clean_transactions WHERE card_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY transaction_date, transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TRANSACTION_GAPS_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT transaction_id, card_id, transaction_date, lag(transaction_id) OVER w AS previous_transaction_id,
       CAST(transaction_date - lag(transaction_date) OVER w AS INTEGER) AS days_since_previous
FROM clean_transactions WHERE card_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY card_id ORDER BY transaction_date, transaction_id)"""

ROLLING_30DAY_CLIENT_SPEND_SQL = f"""WITH {CLEAN_CTES_SQL},
daily AS (SELECT client_id, transaction_date, count(*) AS n, sum(amount) AS s
          FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT client_id, transaction_date, CAST(s AS DECIMAL(22,2)) AS day_spend,
       CAST(sum(n) OVER w AS BIGINT) AS transactions_30d, CAST(sum(s) OVER w AS DECIMAL(22,2)) AS spend_30d
FROM daily
WINDOW w AS (PARTITION BY client_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

_TIMED = """timed AS (
    SELECT *, timezone('UTC', CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                   THEN try_strptime(raw_date, '%Y-%m-%d %H:%M:%S') END) AS event_time
    FROM clean_transactions)"""

CARD_VELOCITY_ALERTS_SQL = f"""WITH {CLEAN_CTES_SQL}, {_TIMED}
SELECT card_id, date_trunc('hour', event_time) AS hour_start, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend, count(DISTINCT client_id) AS clients
FROM timed WHERE card_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3"""

IMPOSSIBLE_TRAVEL_ALERTS_SQL = f"""WITH {CLEAN_CTES_SQL}, {_TIMED}
SELECT transaction_id, card_id, merchant_state, lag(transaction_id) OVER w AS previous_transaction_id, lag(merchant_state) OVER w AS previous_state,
       CAST(epoch(event_time) - epoch(lag(event_time) OVER w) AS BIGINT) AS seconds_between
FROM timed WHERE card_id IS NOT NULL AND event_time IS NOT NULL AND merchant_state != 'ONLINE'
WINDOW w AS (PARTITION BY card_id ORDER BY event_time, transaction_id)
QUALIFY merchant_state != lag(merchant_state) OVER w AND epoch(event_time) - epoch(lag(event_time) OVER w) <= 7200"""

CARD_USAGE_SESSIONS_SQL = f"""WITH {CLEAN_CTES_SQL}, {_TIMED},
marked AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800 THEN 1 ELSE 0 END AS starts
    FROM timed WHERE card_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY card_id ORDER BY event_time, transaction_id)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY event_time, transaction_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marked)
SELECT card_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS spend
FROM numbered GROUP BY card_id, session_no"""

CLIENT_AMOUNT_OUTLIERS_SQL = f"""WITH {CLEAN_CTES_SQL},
stats AS (SELECT client_id, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS client_mean,
                 stddev_samp(CAST(amount AS DOUBLE)) AS client_stddev
          FROM clean_transactions GROUP BY client_id)
SELECT t.transaction_id, t.client_id, t.amount, s.client_mean, s.client_stddev,
       (CAST(t.amount AS DOUBLE) - s.client_mean) / s.client_stddev AS z_score
FROM clean_transactions t JOIN stats s ON t.client_id = s.client_id
WHERE s.n >= 10 AND s.client_stddev > 0
  AND abs((CAST(t.amount AS DOUBLE) - s.client_mean) / s.client_stddev) > 3.0"""

FIRST_MONTH_COHORTS_SQL = f"""WITH {CLEAN_CTES_SQL},
active AS (SELECT DISTINCT client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m
           FROM clean_transactions WHERE transaction_date IS NOT NULL),
cohort AS (SELECT client_id, min(m) AS cohort_month FROM active GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_clients, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN cohort c ON a.client_id = c.client_id JOIN sizes s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2, 3"""

CARD_SPEND_RANK_WITHIN_CLIENT_SQL = f"""WITH {CLEAN_CTES_SQL},
per_card AS (SELECT client_id, card_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(22,2)) AS spend
             FROM clean_transactions WHERE card_id IS NOT NULL GROUP BY 1, 2)
SELECT client_id, card_id, transactions, spend,
       CAST(rank() OVER (PARTITION BY client_id ORDER BY spend DESC) AS INTEGER) AS spend_rank,
       CAST(spend AS DOUBLE) / nullif(CAST(sum(spend) OVER (PARTITION BY client_id) AS DOUBLE), 0) AS spend_share
FROM per_card"""
