"""Card reports: types, brands, chip use, expiry, dark-web exposure, PIN age, sharing.

Transactions are always aggregated per ``card_id`` (or per card and day)
before they meet card rows, so the fact table is never joined row by row
and a heavy card costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import mean_of, safe_ratio
from cardlake.operators.cleaning import CLEAN_COMPAT_CTES_SQL, CLEAN_CTES_SQL
from cardlake.operators.reports import entry_method_split, error_types

CARD_KEY = ["card_id", "client_id"]


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def card_type_credit_metrics(cards: DataFrame) -> DataFrame:
    """Per non-NULL card type: count, sum and mean of credit limits.

    ``total_card_value`` is the number of cards with a known limit (a count,
    as the legacy report names it). Sorted by that count descending, ties
    by type.
    """
    return (
        cards.where(F.col("card_type").isNotNull())
        .groupBy("card_type")
        .agg(F.count("credit_limit").alias("total_card_value"), F.sum("credit_limit").alias("total_credit_limit"))
        .select(
            "card_type",
            "total_card_value",
            F.col("total_credit_limit").cast(MONEY_SUM).alias("total_credit_limit"),
            mean_of("total_credit_limit", "total_card_value").alias("avg_credit_value"),
        )
        .orderBy(F.col("total_card_value").desc(), F.col("card_type").asc())
    )


def _spend_per_type(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(F.col("card_type").isNotNull())
        .groupBy("card_type")
        .agg(F.sum("n").alias("transaction_count"), F.sum("spend").alias("total_transaction_amount"))
        .select(
            "card_type",
            F.col("transaction_count").cast("bigint").alias("transaction_count"),
            F.col("total_transaction_amount").cast(MONEY_SUM).alias("total_transaction_amount"),
            mean_of("total_transaction_amount", "transaction_count").alias("avg_transaction_value"),
        )
    )


def card_type_spend_metrics(cards: DataFrame, transactions: DataFrame, compat: bool = False) -> DataFrame:
    """Per non-NULL card type: matched transactions, their spend and mean.

    A transaction counts once per processed card row with its ``card_id``
    (a card id held by two clients counts twice). ``compat=True`` reproduces
    the legacy report, which matched on the client instead, crediting each
    transaction to every card its client holds. Either way transactions are
    first summed per join key, so the join never builds transaction × card
    pairs. Sorted by amount descending, ties by type.
    """
    key = "client_id" if compat else "card_id"
    per_key = (
        transactions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n"), F.sum("amount").alias("spend"))
    )
    pairs = cards.select(key, "card_type").join(per_key, key, "inner")
    return _spend_per_type(pairs).orderBy(F.col("total_transaction_amount").desc_nulls_last(), F.col("card_type"))


def most_used_card_type(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Card types ranked by number of matched transactions (ties by type)."""
    return (
        card_type_spend_metrics(cards, transactions)
        .select("card_type", "transaction_count", "total_transaction_amount")
        .orderBy(F.col("transaction_count").desc(), F.col("card_type"))
    )


def chip_vs_non_chip(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per card row: count and spend of chip, non-chip (swipe, online) and unknown entry."""
    chip = F.col("use_chip")
    methods = {"chip": chip == "Yes", "non_chip": chip == "No", "unknown": chip.isNull()}
    per_card = transactions.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(*entry_method_split(methods))
    joined = cards.select(*CARD_KEY).join(per_card, "card_id", "left")
    out = [*CARD_KEY]
    for prefix in methods:
        out.append(F.coalesce(F.col(f"{prefix}_count"), F.lit(0)).cast("bigint").alias(f"{prefix}_count"))
        out.append(F.col(f"{prefix}_spend"))
    return joined.select(*out)


def daily_card_activity(transactions: DataFrame) -> DataFrame:
    """Per (card_id, transaction_date): count, spend and error count.

    The pre-aggregate behind date-conditioned card joins: it shrinks the fact
    table to card-days before any join, so a hot card adds at most one row
    per day.
    """
    return (
        transactions.where(F.col("card_id").isNotNull())
        .groupBy("card_id", "transaction_date")
        .agg(
            F.count("*").alias("n"),
            F.sum("amount").alias("spend"),
            F.count_if(F.col("has_error")).alias("errors"),
        )
    )


def expired_card_usage(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Card rows used after their expiry date: count, spend and last such use."""
    days = daily_card_activity(transactions).where(F.col("transaction_date").isNotNull())
    return (
        cards.where(F.col("expires").isNotNull())
        .select(*CARD_KEY, "expires")
        .join(days, "card_id", "inner")
        .where(F.col("transaction_date") > F.col("expires"))
        .groupBy(*CARD_KEY, "expires")
        .agg(
            F.sum("n").cast("bigint").alias("transactions_after_expiry"),
            F.sum("spend").cast(MONEY_SUM).alias("spend_after_expiry"),
            F.max("transaction_date").alias("last_use_after_expiry"),
        )
    )


def card_brand_metrics(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per card brand (NULL is a group): cards, chip cards, dark-web cards, matched transactions, spend."""
    per_card = (
        transactions.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("spend"))
    )
    return (
        cards.select("card_id", "card_brand", "has_chip", "card_on_dark_web")
        .join(per_card, "card_id", "left")
        .groupBy("card_brand")
        .agg(
            F.count("*").alias("cards"),
            F.count_if(F.col("has_chip")).alias("chip_cards"),
            F.count_if(F.col("card_on_dark_web")).alias("dark_web_cards"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
            F.sum("spend").cast(MONEY_SUM).alias("spend"),
        )
    )


def dark_web_card_exposure(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Activity on card rows reported on the dark web."""
    exposed = cards.where(F.col("card_on_dark_web")).select(*CARD_KEY, "is_expired")
    per_card = (
        transactions.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("amount").alias("spend"),
            F.count_if(F.col("has_error")).alias("errors"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )
    return exposed.join(per_card, "card_id", "left").select(
        *CARD_KEY,
        "is_expired",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("transactions"),
        F.col("spend").cast(MONEY_SUM).alias("spend"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("error_transactions"),
        "last_transaction_date",
    )


def card_expiry_calendar(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per expiry month end: cards expiring, how many are in use, and the credit they carry."""
    used_ids = transactions.where(F.col("card_id").isNotNull()).select("card_id").distinct()
    flagged = cards.where(F.col("expires").isNotNull()).join(
        used_ids.withColumn("used", F.lit(True)), "card_id", "left"
    )
    return flagged.groupBy("expires").agg(
        F.count("*").alias("cards"),
        F.count_if(F.coalesce(F.col("used"), F.lit(False))).alias("used_cards"),
        F.sum("credit_limit").cast(MONEY_SUM).alias("credit_limit"),
    )


def card_activation_lag(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Days from account opening to a card's first use (NULL if never used)."""
    first_use = (
        transactions.where(F.col("card_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("card_id")
        .agg(F.min("transaction_date").alias("first_use_date"))
    )
    return (
        cards.where(F.col("acct_open_date").isNotNull())
        .select(*CARD_KEY, "acct_open_date")
        .join(first_use, "card_id", "left")
        .withColumn("days_to_first_use", F.datediff("first_use_date", "acct_open_date"))
    )


def stale_pin_cards(
    cards: DataFrame, transactions: DataFrame, as_of: dt.date | str | None = None, max_age: int = 5
) -> DataFrame:
    """Unexpired card rows whose PIN is at least ``max_age`` years old, with recent use."""
    ref = _as_of(as_of)
    stale = cards.where(
        (F.col("is_expired") == F.lit(False)) & (F.col("year_pin_last_changed") <= F.year(ref) - max_age)
    ).select(*CARD_KEY, "year_pin_last_changed", "card_on_dark_web")
    recent = (
        transactions.where(
            F.col("card_id").isNotNull() & F.col("transaction_date").between(F.date_sub(ref, 89), ref)
        )
        .groupBy("card_id")
        .agg(F.count("*").alias("recent"))
    )
    return stale.join(recent, "card_id", "left").select(
        *CARD_KEY,
        "year_pin_last_changed",
        (F.year(ref) - F.col("year_pin_last_changed")).cast("int").alias("pin_age_years"),
        "card_on_dark_web",
        F.coalesce(F.col("recent"), F.lit(0)).cast("bigint").alias("transactions_last_90d"),
    )


def shared_card_ids(cards: DataFrame) -> DataFrame:
    """Card ids given to two or more clients, with the sorted client ids."""
    return (
        cards.groupBy("card_id")
        .agg(F.count_distinct("client_id").alias("client_count"), F.array_sort(F.collect_set("client_id")).alias("client_ids"))
        .where(F.col("client_count") >= 2)
    )


def brand_type_cube(cards: DataFrame) -> DataFrame:
    """Card counts and credit per (brand, type) with every subtotal.

    ``brand_total``/``type_total`` mark rolled-up columns, which are then
    NULL; a real NULL brand or type has its flag false.
    """
    return cards.cube("card_brand", "card_type").agg(
        (F.grouping("card_brand") == 1).alias("brand_total"),
        (F.grouping("card_type") == 1).alias("type_total"),
        F.count("*").alias("cards"),
        F.sum("credit_limit").cast(MONEY_SUM).alias("credit_limit"),
    ).select("card_brand", "card_type", "brand_total", "type_total", "cards", "credit_limit")


def card_type_error_rates(cards: DataFrame, transactions_with_errors: DataFrame) -> DataFrame:
    """Error rate and error mix per card type and brand.

    A transaction counts once for each card row with its card id. Input carries
    the surviving record's error text as ``raw_errors``. One row per product and
    error type; a product without errors has one row with a NULL type.
    Transactions are summed up per card before they meet the cards.
    """
    used = transactions_with_errors.where("card_id IS NOT NULL")
    per_card = used.groupBy("card_id").agg(F.count("*").alias("n"), F.count_if("has_error").alias("bad"))
    per_type = used.select("card_id", F.explode(error_types("raw_errors")).alias("error_type")).groupBy("card_id", "error_type").agg(F.count("*").alias("listed"))
    products = cards.where("card_type IS NOT NULL").select("card_id", "card_type", "card_brand")
    totals = products.join(per_card, "card_id").groupBy("card_type", "card_brand").agg(F.sum("n").alias("transactions"), F.sum("bad").alias("error_transactions"))
    mix = products.join(per_type, "card_id").groupBy("card_type", "card_brand", "error_type").agg(F.sum("listed").alias("type_transactions"))
    same = F.expr("t.card_type = m.card_type AND t.card_brand <=> m.card_brand")
    return totals.alias("t").join(mix.alias("m"), same, "left").select(
        "t.card_type",
        "t.card_brand",
        "error_type",
        "transactions",
        "error_transactions",
        safe_ratio("error_transactions", "transactions").alias("error_rate"),
        F.coalesce("type_transactions", F.lit(0)).cast("bigint").alias("type_transactions"),
        F.expr("try_divide(coalesce(type_transactions, 0), double(error_transactions))").alias("type_share"),
    )


# --------------------------------------------------------------------------- DuckDB statements used as test oracles

CARD_TYPE_CREDIT_METRICS_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT card_type, count(credit_limit) AS total_card_value,
       CAST(sum(credit_limit) AS DECIMAL(22,2)) AS total_credit_limit,
       CAST(sum(credit_limit) AS DOUBLE) / nullif(count(credit_limit), 0) AS avg_credit_value
FROM clean_cards WHERE card_type IS NOT NULL GROUP BY card_type
ORDER BY total_card_value DESC, card_type"""

_TYPE_SPEND_SELECT = """
SELECT c.card_type, count(*) AS transaction_count, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_transaction_amount,
       CAST(sum(t.amount) AS DOUBLE) / count(*) AS avg_transaction_value
FROM clean_cards c JOIN clean_transactions t ON c.{key} = t.{key}
WHERE c.card_type IS NOT NULL GROUP BY c.card_type
ORDER BY total_transaction_amount DESC NULLS LAST, card_type"""

CARD_TYPE_SPEND_METRICS_SQL = f"WITH {CLEAN_CTES_SQL} {_TYPE_SPEND_SELECT.format(key='card_id')}"
CARD_TYPE_SPEND_METRICS_COMPAT_SQL = f"WITH {CLEAN_COMPAT_CTES_SQL} {_TYPE_SPEND_SELECT.format(key='client_id')}"

MOST_USED_CARD_TYPE_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT c.card_type, count(*) AS transaction_count, CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_transaction_amount
FROM clean_cards c JOIN clean_transactions t ON c.card_id = t.card_id
WHERE c.card_type IS NOT NULL GROUP BY c.card_type
ORDER BY transaction_count DESC, card_type"""

CHIP_VS_NON_CHIP_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT c.card_id, c.client_id,
       count(t.transaction_id) FILTER (WHERE t.use_chip = 'Yes') AS chip_count,
       CAST(sum(t.amount) FILTER (WHERE t.use_chip = 'Yes') AS DECIMAL(22,2)) AS chip_spend,
       count(t.transaction_id) FILTER (WHERE t.use_chip = 'No') AS non_chip_count,
       CAST(sum(t.amount) FILTER (WHERE t.use_chip = 'No') AS DECIMAL(22,2)) AS non_chip_spend,
       count(t.transaction_id) FILTER (WHERE t.transaction_id IS NOT NULL AND t.use_chip IS NULL) AS unknown_count,
       CAST(sum(t.amount) FILTER (WHERE t.use_chip IS NULL) AS DECIMAL(22,2)) AS unknown_spend
FROM clean_cards c LEFT JOIN clean_transactions t ON c.card_id = t.card_id
GROUP BY c.card_id, c.client_id"""

EXPIRED_CARD_USAGE_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT c.card_id, c.client_id, c.expires, count(*) AS transactions_after_expiry,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS spend_after_expiry, max(t.transaction_date) AS last_use_after_expiry
FROM clean_cards c JOIN clean_transactions t ON c.card_id = t.card_id
WHERE t.transaction_date > c.expires
GROUP BY c.card_id, c.client_id, c.expires"""

CARD_BRAND_METRICS_SQL = f"""WITH {CLEAN_CTES_SQL},
per_card AS (SELECT card_id, count(*) AS n, sum(amount) AS spend FROM clean_transactions GROUP BY card_id)
SELECT c.card_brand, count(*) AS cards, count(*) FILTER (WHERE c.has_chip) AS chip_cards,
       count(*) FILTER (WHERE c.card_on_dark_web) AS dark_web_cards, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS transactions,
       CAST(sum(p.spend) AS DECIMAL(22,2)) AS spend
FROM clean_cards c LEFT JOIN per_card p ON c.card_id = p.card_id
GROUP BY c.card_brand"""

DARK_WEB_CARD_EXPOSURE_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT c.card_id, c.client_id, c.is_expired, count(t.transaction_id) AS transactions,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS spend,
       count(t.transaction_id) FILTER (WHERE t.has_error) AS error_transactions,
       max(t.transaction_date) AS last_transaction_date
FROM clean_cards c LEFT JOIN clean_transactions t ON c.card_id = t.card_id
WHERE c.card_on_dark_web
GROUP BY c.card_id, c.client_id, c.is_expired"""

CARD_EXPIRY_CALENDAR_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT expires, count(*) AS cards,
       count(*) FILTER (WHERE card_id IN (SELECT card_id FROM clean_transactions WHERE card_id IS NOT NULL))
           AS used_cards,
       CAST(sum(credit_limit) AS DECIMAL(22,2)) AS credit_limit
FROM clean_cards WHERE expires IS NOT NULL GROUP BY expires"""

CARD_ACTIVATION_LAG_SQL = f"""WITH {CLEAN_CTES_SQL},
first_use AS (SELECT card_id, min(transaction_date) AS first_use_date FROM clean_transactions
              WHERE transaction_date IS NOT NULL GROUP BY card_id)
SELECT c.card_id, c.client_id, c.acct_open_date, f.first_use_date,
       CAST(f.first_use_date - c.acct_open_date AS INTEGER) AS days_to_first_use
FROM clean_cards c LEFT JOIN first_use f ON c.card_id = f.card_id
WHERE c.acct_open_date IS NOT NULL"""

STALE_PIN_CARDS_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT c.card_id, c.client_id, c.year_pin_last_changed,
       CAST(year(current_date) - c.year_pin_last_changed AS INTEGER) AS pin_age_years, c.card_on_dark_web,
       (SELECT count(*) FROM clean_transactions t WHERE t.card_id = c.card_id
          AND t.transaction_date BETWEEN current_date - 89 AND current_date) AS transactions_last_90d
FROM clean_cards c
WHERE c.is_expired = false AND c.year_pin_last_changed <= year(current_date) - 5"""

SHARED_CARD_IDS_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT card_id, count(DISTINCT client_id) AS client_count, list_sort(list(DISTINCT client_id)) AS client_ids
FROM clean_cards GROUP BY card_id HAVING count(DISTINCT client_id) >= 2"""

BRAND_TYPE_CUBE_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT card_brand, card_type, grouping(card_brand) = 1 AS brand_total, grouping(card_type) = 1 AS type_total,
       count(*) AS cards, CAST(sum(credit_limit) AS DECIMAL(22,2)) AS credit_limit
FROM clean_cards GROUP BY CUBE (card_brand, card_type)"""

CARD_TYPE_ERROR_RATES_SQL = f"""WITH {CLEAN_CTES_SQL},
matches AS (
    SELECT card_type, card_brand, transaction_id, has_error, raw_errors, row_number() OVER () AS match
    FROM clean_cards JOIN clean_transactions USING (card_id) WHERE card_type IS NOT NULL
),
totals AS (
    SELECT card_type, card_brand, count(*) AS transactions, count(*) FILTER (has_error) AS error_transactions FROM matches GROUP BY ALL
),
pieces AS (SELECT DISTINCT card_type, card_brand, match, trim(piece) AS error_type FROM matches, unnest(string_split(raw_errors, ',')) AS u(piece)),
mix AS (SELECT card_type, card_brand, error_type, count(*) AS n FROM pieces WHERE error_type <> '' GROUP BY ALL)
SELECT t.card_type, t.card_brand, error_type, transactions, error_transactions,
       CAST(error_transactions AS DOUBLE) / transactions AS error_rate, coalesce(n, 0) AS type_transactions,
       CAST(coalesce(n, 0) AS DOUBLE) / nullif(error_transactions, 0) AS type_share
FROM totals t LEFT JOIN mix m ON t.card_type = m.card_type AND t.card_brand IS NOT DISTINCT FROM m.card_brand"""
