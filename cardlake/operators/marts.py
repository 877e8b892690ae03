"""Curated tables: one row per customer, per card, and per merchant place and category.

Each child table is aggregated on its own key before it is joined, so a
customer's transactions never multiply with the customer's cards and the
joins are one-to-one on aggregated data. Aggregations run partially on the
map side, so a heavy customer or card costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import MONEY_SUM
from cardlake.functions.ratios import mean_of, safe_ratio
from cardlake.operators.cleaning import CLEAN_COMPAT_CTES_SQL, CLEAN_CTES_SQL

CUSTOMER_COLUMNS = [
    "client_id",
    "total_transactions",
    "total_spent",
    "avg_transaction_value",
    "current_age",
    "gender",
    "credit_score",
    "total_credit_limit",
    "num_cards",
    "card_on_dark_web",
    "yearly_income",
    "per_capita_income",
    "total_debt",
    "first_transaction_date",
    "last_transaction_date",
]

CARD_METRIC_COLUMNS = [
    "card_id",
    "client_id",
    "card_brand",
    "card_type",
    "is_expired",
    "transaction_count",
    "total_spend",
    "chip_transactions",
    "total_transactions",
    "error_transactions",
    "error_rate",
]

MERCHANT_COLUMNS = [
    "merchant_city",
    "merchant_state",
    "mcc",
    "transaction_count",
    "total_spend",
    "error_count",
    "error_rate",
]


def transactions_by_client(transactions: DataFrame) -> DataFrame:
    """Per client: transaction count, spend and first/last dates.

    Processed transactions are unique by id, so counting ids counts distinct
    ids without a second, distinct-only shuffle.
    """
    return transactions.groupBy("client_id").agg(
        F.count("transaction_id").alias("total_transactions"),
        F.sum("amount").alias("total_spent"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def cards_by_client(cards: DataFrame) -> DataFrame:
    """Per client: credit limit total, number of cards and dark-web exposure.

    Processed cards are unique by (card_id, client_id), so card ids within a
    client are distinct.
    """
    return cards.groupBy("client_id").agg(
        F.sum("credit_limit").alias("total_credit_limit"),
        F.count("card_id").alias("num_cards"),
        F.bool_or("card_on_dark_web").alias("card_on_dark_web"),
    )


def customer_financial_metrics(
    users: DataFrame, transactions: DataFrame, cards: DataFrame, compat: bool = False
) -> DataFrame:
    """One row per processed user: lifetime spend, activity dates, credit and income.

    With no transactions the count is 0 and spend, mean and dates are NULL;
    with no cards ``num_cards`` is 0 and the limit NULL. ``compat=True``
    reproduces the legacy computation, which joined transactions and cards
    before summing: spend is multiplied by the number of cards and the limit
    by the number of transactions (computed, never materialised as pairs).
    """
    return customer_metrics_from_totals(users, transactions_by_client(transactions), cards, compat)


def customer_metrics_from_totals(users: DataFrame, txn: DataFrame, cards: DataFrame, compat: bool = False) -> DataFrame:
    """``customer_financial_metrics`` from totals per client, as ``transactions_by_client`` gives them."""
    crd = cards_by_client(cards)
    base = users.select(
        "client_id", "current_age", "gender", "credit_score", "yearly_income", "per_capita_income", "total_debt"
    )
    joined = base.join(txn, "client_id", "left").join(crd, "client_id", "left")
    n_txn = F.coalesce(F.col("total_transactions"), F.lit(0))
    n_cards = F.coalesce(F.col("num_cards"), F.lit(0))
    spent = F.col("total_spent")
    limit = F.col("total_credit_limit")
    if compat:
        spent = (spent * F.greatest(n_cards, F.lit(1))).cast(MONEY_SUM)
        limit = (limit * F.greatest(n_txn, F.lit(1))).cast(MONEY_SUM)
    return joined.select(
        "client_id",
        n_txn.cast("bigint").alias("total_transactions"),
        spent.cast(MONEY_SUM).alias("total_spent"),
        mean_of("total_spent", "total_transactions").alias("avg_transaction_value"),
        "current_age",
        "gender",
        "credit_score",
        limit.cast(MONEY_SUM).alias("total_credit_limit"),
        n_cards.cast("bigint").alias("num_cards"),
        "card_on_dark_web",
        "yearly_income",
        "per_capita_income",
        "total_debt",
        "first_transaction_date",
        "last_transaction_date",
    )


def transactions_by_card(transactions: DataFrame) -> DataFrame:
    """Per card id: count, spend, chip and error counts."""
    return (
        transactions.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.sum("amount").alias("total_spend"),
            F.count_if(F.col("use_chip") == "Yes").alias("chip_transactions"),
            F.count_if(F.col("has_error")).alias("error_transactions"),
        )
    )


def card_usage_risk_metrics(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per processed card row: usage, spend, chip use, errors and error rate.

    Transactions match by ``card_id`` whatever their client, so an id held by
    two clients gives two rows that each carry all of the id's transactions.
    An unused card has counts 0, spend NULL and an error rate of 0.0. With
    compat inputs ``use_chip = 'Yes'`` marks swipe and online payments, as in
    the legacy arithmetic.
    """
    return card_metrics_from_totals(cards, transactions_by_card(transactions))


def card_metrics_from_totals(cards: DataFrame, usage: DataFrame) -> DataFrame:
    """``card_usage_risk_metrics`` from totals per card, as ``transactions_by_card`` gives them."""
    joined = cards.select("card_id", "client_id", "card_brand", "card_type", "is_expired").join(
        usage, "card_id", "left"
    )
    count = F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint")
    errors = F.coalesce(F.col("error_transactions"), F.lit(0)).cast("bigint")
    return joined.select(
        "card_id",
        "client_id",
        "card_brand",
        "card_type",
        "is_expired",
        count.alias("transaction_count"),
        F.col("total_spend").cast(MONEY_SUM).alias("total_spend"),
        F.coalesce(F.col("chip_transactions"), F.lit(0)).cast("bigint").alias("chip_transactions"),
        count.alias("total_transactions"),
        errors.alias("error_transactions"),
        F.coalesce(safe_ratio(errors, count), F.lit(0.0)).alias("error_rate"),
    )


def merchant_geography_metrics(transactions: DataFrame) -> DataFrame:
    """Volume, spend and errors per (merchant_city, merchant_state, mcc); NULL is a group."""
    return (
        transactions.groupBy("merchant_city", "merchant_state", "mcc")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").cast(MONEY_SUM).alias("total_spend"),
            F.count_if(F.col("has_error")).alias("error_count"),
        )
        .withColumn("error_rate", safe_ratio("error_count", "transaction_count"))
    )


# --------------------------------------------------------------------------- DuckDB statements used as test oracles
#
# Stated independently of the DataFrame code: the compat customer statement
# multiplies through the plain two-table join, as the legacy computation did,
# so it also checks the multiplication shortcut above.

CUSTOMER_METRICS_SELECT_SQL = """
SELECT u.client_id,
       coalesce(t.n, 0) AS total_transactions,
       CAST(t.spent AS DECIMAL(22,2)) AS total_spent,
       CAST(t.spent AS DOUBLE) / t.n AS avg_transaction_value,
       u.current_age, u.gender, u.credit_score,
       CAST(c.lim AS DECIMAL(22,2)) AS total_credit_limit,
       coalesce(c.cards, 0) AS num_cards,
       c.dark AS card_on_dark_web,
       u.yearly_income, u.per_capita_income, u.total_debt,
       t.first_date AS first_transaction_date, t.last_date AS last_transaction_date
FROM clean_users u
LEFT JOIN (SELECT client_id, count(DISTINCT transaction_id) AS n, sum(amount) AS spent,
                  min(transaction_date) AS first_date, max(transaction_date) AS last_date
           FROM clean_transactions GROUP BY client_id) t ON u.client_id = t.client_id
LEFT JOIN (SELECT client_id, sum(credit_limit) AS lim, count(DISTINCT card_id) AS cards,
                  bool_or(card_on_dark_web) AS dark
           FROM clean_cards GROUP BY client_id) c ON u.client_id = c.client_id
"""

CUSTOMER_FINANCIAL_METRICS_SQL = f"WITH {CLEAN_CTES_SQL} {CUSTOMER_METRICS_SELECT_SQL}"

CUSTOMER_FINANCIAL_METRICS_COMPAT_SQL = f"""WITH {CLEAN_COMPAT_CTES_SQL},
inflated AS (
    SELECT u.client_id, sum(t.amount) AS spent, sum(c.credit_limit) AS lim
    FROM clean_users u
    LEFT JOIN clean_transactions t ON u.client_id = t.client_id
    LEFT JOIN clean_cards c ON u.client_id = c.client_id
    GROUP BY u.client_id
),
base AS ({CUSTOMER_METRICS_SELECT_SQL})
SELECT b.client_id, b.total_transactions, CAST(i.spent AS DECIMAL(22,2)) AS total_spent, b.avg_transaction_value,
       b.current_age, b.gender, b.credit_score, CAST(i.lim AS DECIMAL(22,2)) AS total_credit_limit, b.num_cards,
       b.card_on_dark_web, b.yearly_income, b.per_capita_income, b.total_debt,
       b.first_transaction_date, b.last_transaction_date
FROM base b JOIN inflated i ON b.client_id = i.client_id
"""

_CARD_SELECT = """
SELECT c.card_id, c.client_id, c.card_brand, c.card_type, c.is_expired,
       count(t.transaction_id) AS transaction_count,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS total_spend,
       count(*) FILTER (WHERE t.use_chip = 'Yes') AS chip_transactions,
       count(t.transaction_id) AS total_transactions,
       count(*) FILTER (WHERE t.has_error) AS error_transactions,
       coalesce(CAST(count(*) FILTER (WHERE t.has_error) AS DOUBLE) / nullif(count(t.transaction_id), 0), 0.0)
           AS error_rate
FROM clean_cards c LEFT JOIN clean_transactions t ON c.card_id = t.card_id
GROUP BY c.card_id, c.client_id, c.card_brand, c.card_type, c.is_expired
"""

CARD_USAGE_RISK_METRICS_SQL = f"WITH {CLEAN_CTES_SQL} {_CARD_SELECT}"
CARD_USAGE_RISK_METRICS_COMPAT_SQL = f"WITH {CLEAN_COMPAT_CTES_SQL} {_CARD_SELECT}"

_MERCHANT_SELECT = """
SELECT merchant_city, merchant_state, mcc, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_spend,
       count(*) FILTER (WHERE has_error) AS error_count,
       CAST(count(*) FILTER (WHERE has_error) AS DOUBLE) / count(*) AS error_rate
FROM clean_transactions GROUP BY merchant_city, merchant_state, mcc
"""

MERCHANT_GEOGRAPHY_METRICS_SQL = f"WITH {CLEAN_CTES_SQL} {_MERCHANT_SELECT}"
MERCHANT_GEOGRAPHY_METRICS_COMPAT_SQL = f"WITH {CLEAN_COMPAT_CTES_SQL} {_MERCHANT_SELECT}"
