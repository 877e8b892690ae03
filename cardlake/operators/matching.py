"""Transactions matched with other tables and with each other: wide rows for analysis, and refunds with their purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators import cleaning
from cardlake.operators.cleaning import CLEAN_CTES_SQL, TYPED_TRANSACTIONS_SQL
from cardlake.operators.dedup import keep_first
from cardlake.schemas import TRANSACTION_COLUMNS

HOLDER_COLUMNS = ("current_age", "gender", "credit_score", "yearly_income")
CARD_ATTRIBUTES = ("card_brand", "card_type", "credit_limit", "card_on_dark_web")


def enriched_transactions(transactions: DataFrame, users: DataFrame, cards: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Every transaction with what is known of its customer, card and category; none is lost or repeated.

    ``card_match`` is ``own`` if the transaction's client holds the card, ``other
    client`` if only others do (then the one with the smallest id counts), and
    ``none`` for a null or unknown card. What has no match is null.

    Holders and cards are looked up once for each client and card that occur
    together, not for each transaction. These pairs then join the transactions,
    null cards included, which their clients spread over all tasks. The table of
    transactions is read twice, so pass one that is stored.
    """
    pairs = transactions.select("client_id", "card_id").distinct()
    own = cards.select("card_id", "client_id", *CARD_ATTRIBUTES, F.lit("own").alias("card_match"))
    first = F.min_by(F.struct(*CARD_ATTRIBUTES), "client_id").alias("first")
    held = cards.groupBy("card_id").agg(first)
    found = pairs.join(own, ["card_id", "client_id"], "left").join(held, "card_id", "left")
    other = F.when(F.col("first").isNotNull(), "other client").otherwise("none")
    is_own = F.col("card_match").isNotNull()
    known = found.select(
        "client_id",
        "card_id",
        *[F.when(is_own, F.col(c)).otherwise(F.col("first")[c]).alias(c) for c in CARD_ATTRIBUTES],
        F.coalesce("card_match", other).alias("card_match"),
    ).join(users.select("client_id", *HOLDER_COLUMNS), "client_id", "left")
    same = (F.col("t.client_id") == F.col("k.client_id")) & F.col("t.card_id").eqNullSafe(F.col("k.card_id"))
    wide = transactions.alias("t").join(known.alias("k"), same, "left")
    own_columns = ("transaction_id", "client_id", "card_id", "merchant_id", "transaction_date", "amount", "use_chip", "merchant_city", "merchant_state", "mcc", "has_error")
    attributes = (*HOLDER_COLUMNS, *CARD_ATTRIBUTES, "card_match")
    wide = wide.select(*[F.col(f"t.{c}") for c in own_columns], *[F.col(f"k.{c}") for c in attributes])
    codes = mcc_codes.select("mcc", "description", "category_group")
    return wide.join(codes, "mcc", "left").select(*own_columns, *attributes, "description", "category_group")


def clean_refunds(raw: DataFrame, purchases: DataFrame) -> DataFrame:
    """Refunds, cleaned as purchases are but with a negative amount; an id that also is a purchase is none."""
    typed = cleaning.type_transactions(raw)
    valid = typed.where("transaction_id IS NOT NULL AND client_id IS NOT NULL AND amount < 0")
    refunds = keep_first(valid, ["transaction_id"], cleaning.transaction_survivor_order(valid)).select(*TRANSACTION_COLUMNS)
    return refunds.join(purchases.select("transaction_id"), "transaction_id", "left_anti")


def refund_matching(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each refund with the latest purchase that it can reverse: same card and merchant, no later, and at least as large.

    Of purchases on one day the largest id counts. One purchase may answer several
    refunds. Without a match the last three columns are null.

    A refund is never paired with all purchases of its card and merchant. It looks
    for the latest day whose largest purchase suffices: first in its own month, then
    in the latest earlier month that has one. These are at most 31 days and one row
    a month. On the chosen day purchases and refunds are sorted by amount, and the
    largest id seen so far is the answer.
    """
    key = ["card_id", "merchant_id"]
    complete = "card_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL"
    month = F.trunc("transaction_date", "month").alias("month")
    bought = purchases.where(complete).select("transaction_id", *key, month, "transaction_date", "amount")
    days = bought.groupBy(*key, "month", "transaction_date").agg(F.max("amount").alias("largest"))
    months = days.groupBy(*key, F.col("month").alias("bought_month")).agg(F.max("largest").alias("largest"))

    refunds = refunds.withColumn("refund_amount", (-F.col("amount")).cast("decimal(12,2)"))
    asked = refunds.where(complete).select(F.col("transaction_id").alias("refund_id"), *key, month, F.col("transaction_date").alias("refund_date"), "refund_amount")
    enough = F.col("refund_amount") <= F.col("largest")
    own_month = asked.join(days, [*key, "month"], "left")
    latest = F.max(F.when(enough & (F.col("transaction_date") <= F.col("refund_date")), F.col("transaction_date")))
    own_month = own_month.groupBy("refund_id", *key, "month", "refund_amount").agg(latest.alias("day"))
    earlier = own_month.where("day IS NULL").drop("day").join(months, key).where(enough & (F.col("bought_month") < F.col("month")))
    earlier = earlier.groupBy("refund_id", *key, "refund_amount").agg(F.max("bought_month").alias("month"))
    earlier = earlier.join(days, [*key, "month"]).where(enough).groupBy("refund_id", *key, "refund_amount").agg(F.max("transaction_date").alias("day"))
    chosen = own_month.where("day IS NOT NULL").select("refund_id", *key, "refund_amount", "day").unionByName(earlier)

    # On one day, a purchase answers all refunds that follow it in order of falling amount.
    offers = bought.select(*key, F.col("transaction_date").alias("day"), "amount", "transaction_id", F.lit(None).cast("long").alias("refund_id"))
    asks = chosen.select(*key, "day", F.col("refund_amount").alias("amount"), F.lit(None).cast("long").alias("transaction_id"), "refund_id")
    wanted = offers.join(chosen.select(*key, "day").distinct(), [*key, "day"], "left_semi")
    so_far = Window.partitionBy(*key, "day").orderBy(F.desc("amount"), F.col("refund_id").asc_nulls_first())
    best = F.max(F.when(F.col("refund_id").isNull(), F.struct("transaction_id", "amount"))).over(so_far)
    answers = wanted.unionByName(asks).withColumn("best", best).where("refund_id IS NOT NULL")
    answers = answers.select("refund_id", F.col("best.transaction_id").alias("purchase_id"), F.col("best.amount").alias("purchase_amount"), "day")
    return refunds.join(answers, refunds["transaction_id"] == answers["refund_id"], "left").select(
        "transaction_id",
        "client_id",
        *key,
        F.col("transaction_date").alias("refund_date"),
        "refund_amount",
        "purchase_id",
        "purchase_amount",
        F.datediff("transaction_date", "day").alias("days_to_refund"),
    )


ENRICHED_TRANSACTIONS_SQL = f"""WITH {CLEAN_CTES_SQL},
holding AS (
    SELECT t.transaction_id, c.*, c.client_id = t.client_id AS own
    FROM clean_transactions t JOIN clean_cards c USING (card_id)
    QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY c.client_id = t.client_id DESC, c.client_id) = 1)
SELECT t.transaction_id, t.client_id, t.card_id, t.merchant_id, t.transaction_date, t.amount, t.use_chip, t.merchant_city,
       t.merchant_state, t.mcc, t.has_error, u.current_age, u.gender, u.credit_score, u.yearly_income, h.card_brand, h.card_type,
       h.credit_limit, h.card_on_dark_web, CASE WHEN h.own THEN 'own' WHEN NOT h.own THEN 'other client' ELSE 'none' END AS card_match,
       m.description, m.category_group
FROM clean_transactions t LEFT JOIN clean_users u USING (client_id) LEFT JOIN holding h ON h.transaction_id = t.transaction_id
     LEFT JOIN mcc_codes m ON m.mcc = t.mcc"""

_REST = ", ".join(f"{c} NULLS LAST" for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "received_at"))

REFUND_MATCHING_SQL = f"""WITH {CLEAN_CTES_SQL},
refunds AS (
    SELECT * FROM ({TYPED_TRANSACTIONS_SQL}) WHERE transaction_id IS NOT NULL AND client_id IS NOT NULL AND amount < 0
        AND transaction_id NOT IN (SELECT transaction_id FROM clean_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, {_REST}) = 1)
SELECT r.transaction_id, r.client_id, r.card_id, r.merchant_id, r.transaction_date AS refund_date,
       CAST(-r.amount AS DECIMAL(12,2)) AS refund_amount, p.transaction_id AS purchase_id, p.amount AS purchase_amount,
       CAST(r.transaction_date - p.transaction_date AS INTEGER) AS days_to_refund
FROM refunds r LEFT JOIN clean_transactions p
     ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.transaction_date <= r.transaction_date AND p.amount >= -r.amount
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.transaction_date DESC NULLS LAST, p.transaction_id DESC) = 1"""
