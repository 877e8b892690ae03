"""Merchants: who and where they are, how their months compare, and those where stolen cards were used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import safe_ratio
from cardlake.operators.cleaning import CLEAN_CTES_SQL


def merchant_directory(transactions: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """One row per merchant with its usual city, state, postal code and category.

    Each is the most frequent non-null value over the merchant's transactions, on
    its own; of equally frequent ones the smallest. Counts per value are merged from
    all tasks, so a merchant with a third of all transactions is no bottleneck.
    """
    usual = [F.mode(c, True).alias(c) for c in ("merchant_city", "merchant_state", "zip_code", "mcc")]
    merchants = transactions.where("merchant_id IS NOT NULL").groupBy("merchant_id").agg(
        *usual,
        F.count("*").alias("transactions"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return merchants.join(mcc_codes.select("mcc", "description", "category_group"), "mcc", "left").select(
        "merchant_id", "merchant_city", "merchant_state", "zip_code", "mcc", "description", "category_group", "transactions", "first_transaction_date", "last_transaction_date"
    )


def merchant_monthly_performance(transactions: DataFrame) -> DataFrame:
    """One row per merchant and month with transactions, against the merchant's month before and its category's month.

    ``mcc`` is the merchant's usual code, as in ``merchant_directory``; merchants
    without one form a category of their own. ``spend_ratio`` is null if the calendar
    month before had no transactions. Merchants with equal spend share a rank.

    Transactions are summed up before anything is compared, so the windows run over
    one row per merchant and month.
    """
    known = transactions.where("merchant_id IS NOT NULL")
    usual = known.groupBy("merchant_id").agg(F.mode("mcc", True).alias("mcc"))
    months = known.where("transaction_date IS NOT NULL").groupBy("merchant_id", F.trunc("transaction_date", "month").alias("txn_month")).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("client_id").alias("customers"),
        F.sum("amount").cast(MONEY_SUM).alias("spend"),
        safe_ratio(F.count_if("has_error"), F.count("*")).alias("error_rate"),
    )
    in_order = Window.partitionBy("merchant_id").orderBy("txn_month")
    follows = F.lag("txn_month").over(in_order) == F.add_months("txn_month", -1)
    category = Window.partitionBy("mcc", "txn_month")
    before = months.withColumn("spend_ratio", F.when(follows, safe_ratio(F.col("spend"), F.lag("spend").over(in_order))))
    return before.join(usual, "merchant_id").select(
        "merchant_id", "txn_month", "mcc", "transactions", "customers", "spend", "error_rate", "spend_ratio",
        safe_ratio(F.col("spend"), F.sum("spend").over(category)).alias("category_share"),
        F.rank().over(category.orderBy(F.desc("spend"))).alias("category_rank"),
    )


def common_purchase_points(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per merchant, how many of the cards used there are exposed, and how that compares with all cards.

    A card is exposed if any of its records is on the dark web. ``lift`` is the
    merchant's share of exposed cards over the share among all cards used at any
    merchant: well above 1 marks a possible place of theft. It is null if no card is
    exposed. A card counts once per merchant, and cards without a record not at all.
    """
    known = cards.groupBy("card_id").agg(F.coalesce(F.bool_or("card_on_dark_web"), F.lit(False)).alias("exposed"))
    used = transactions.where("merchant_id IS NOT NULL AND card_id IS NOT NULL").select("merchant_id", "card_id").distinct().join(known, "card_id")
    merchants = used.groupBy("merchant_id").agg(F.count("*").alias("cards"), F.count_if("exposed").alias("exposed_cards"))
    every_card = used.select("card_id", "exposed").distinct()
    base = every_card.agg(safe_ratio(F.count_if("exposed"), F.count("*"))).scalar()
    share = safe_ratio(F.col("exposed_cards"), F.col("cards"))
    return merchants.select("merchant_id", "cards", "exposed_cards", share.alias("exposed_share"), F.try_divide(share, base).alias("lift"))


_USUAL = ", ".join(
    f"(SELECT {c} FROM clean_transactions t WHERE t.merchant_id = m.merchant_id AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    for c in ("merchant_city", "merchant_state", "zip_code", "mcc")
)

MERCHANT_DIRECTORY_SQL = f"""WITH {CLEAN_CTES_SQL},
m AS (SELECT merchant_id, count(*) AS transactions, min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
      FROM clean_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
usual AS (SELECT *, {_USUAL} FROM m)
SELECT merchant_id, merchant_city, merchant_state, zip_code, mcc, description, category_group, transactions, first_transaction_date, last_transaction_date
FROM usual LEFT JOIN mcc_codes USING (mcc)"""

COMMON_PURCHASE_POINTS_SQL = f"""WITH {CLEAN_CTES_SQL},
exposed AS (SELECT DISTINCT card_id FROM clean_cards WHERE card_on_dark_web),
used AS (SELECT DISTINCT merchant_id, card_id, card_id IN (SELECT card_id FROM exposed) AS e FROM clean_transactions
         WHERE merchant_id IS NOT NULL AND card_id IN (SELECT card_id FROM clean_cards)),
base AS (SELECT count(DISTINCT card_id) FILTER (WHERE e) / count(DISTINCT card_id) AS share FROM used)
SELECT merchant_id, count(*) AS cards, count(*) FILTER (WHERE e) AS exposed_cards, count(*) FILTER (WHERE e) / count(*) AS exposed_share,
       count(*) FILTER (WHERE e) / count(*) / nullif((SELECT share FROM base), 0) AS lift
FROM used GROUP BY merchant_id"""

MERCHANT_MONTHLY_PERFORMANCE_SQL = f"""WITH {CLEAN_CTES_SQL},
usual AS (SELECT merchant_id, (SELECT mcc FROM clean_transactions t WHERE t.merchant_id = m.merchant_id AND mcc IS NOT NULL GROUP BY mcc ORDER BY count(*) DESC, mcc LIMIT 1) AS mcc
          FROM (SELECT DISTINCT merchant_id FROM clean_transactions WHERE merchant_id IS NOT NULL) m),
months AS (SELECT merchant_id, date_trunc('month', transaction_date)::DATE AS txn_month, count(*) AS transactions, count(DISTINCT client_id) AS customers,
                  sum(amount)::DECIMAL(22,2) AS spend, count(*) FILTER (WHERE has_error) / count(*) AS error_rate
           FROM clean_transactions WHERE merchant_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL),
placed AS (SELECT * FROM months JOIN usual USING (merchant_id))
SELECT a.merchant_id, a.txn_month, a.mcc, a.transactions, a.customers, a.spend, a.error_rate, a.spend::DOUBLE / b.spend::DOUBLE AS spend_ratio,
       a.spend::DOUBLE / (SELECT sum(c.spend) FROM placed c WHERE c.txn_month = a.txn_month AND c.mcc IS NOT DISTINCT FROM a.mcc)::DOUBLE AS category_share,
       (1 + (SELECT count(*) FROM placed c WHERE c.txn_month = a.txn_month AND c.mcc IS NOT DISTINCT FROM a.mcc AND c.spend > a.spend))::INT AS category_rank
FROM placed a LEFT JOIN months b ON b.merchant_id = a.merchant_id AND b.txn_month = a.txn_month - INTERVAL 1 MONTH"""
